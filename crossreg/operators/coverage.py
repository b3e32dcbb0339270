"""Registry coverage: how many enrolled people appear in each registry, per group.

The hub is the roster of enrolled people, each row paired with the sex code of
every personal-details row of the same person. Every measure counts distinct
people, so the hub is first reduced to distinct ``(group keys, person)`` rows
and registry presence is attached from one per-person bit mask
(:func:`crossreg.operators.keys.key_bits`). Counting flags over distinct rows
replaces eight ``COUNT(DISTINCT ...)`` over a fanned-out join, which Spark
would plan with an ``Expand`` multiplying every row eight times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossreg.catalog import COVERAGE_REGISTRIES, KEY
from crossreg.functions.labels import sex_label, sex_label_strict
from crossreg.operators.keys import bit, has_bit, key_bits, left_join_spreading_null_keys

TOTAL = "TOTAL"


def registry_sources(tables: dict[str, DataFrame]) -> list[tuple[str, DataFrame]]:
    """The seven coverage registries as ``(measure, rows)`` from landed tables by name."""
    out = []
    for measure, table, registry in COVERAGE_REGISTRIES:
        df = tables[table]
        if registry is not None:
            df = df.where(F.col("registry") == registry)
        out.append((measure, df))
    return out


def registry_bits(registries: list[tuple[str, DataFrame]], extra: list[tuple[DataFrame, Column]] = (),
                  by: tuple[str, ...] = ()) -> DataFrame:
    """``(id_persona, bits)``: bit ``i`` set when the person is in the ``i``-th registry."""
    return key_bits([(df, bit(i)) for i, (_, df) in enumerate(registries)] + list(extra), by=by)


def _sex_hub(enrollees: DataFrame, persons: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Enrollee rows paired with every sex code the person has (null when unmatched)."""
    codes = (persons.where(F.col(KEY).isNotNull())
             .select(*by, KEY, F.col("sexo").alias("sexo_code")).distinct())
    hub = enrollees.select(*by, KEY, F.col("prov_actividad").alias("provincia"), "localidad").distinct()
    return hub.join(codes, [*by, KEY], "left")


def coverage_counts(enrollees: DataFrame, persons: DataFrame,
                    registries: list[tuple[str, DataFrame]], drop_null_keys: bool = False,
                    approximate: bool = False, lg_config_k: int = 14,
                    by: tuple[str, ...] = ()) -> DataFrame:
    """Per (provincia, localidad, sexo_code): distinct enrolled people and, per registry,
    distinct enrolled people present in it.

    With ``drop_null_keys`` groups with any null key are left out. With
    ``approximate`` the distinct counts come from HyperLogLog sketches
    (Apache DataSketches, ``2**lg_config_k`` buckets: about 0.8% relative
    error at 14) merged map-side, so no distinct step is needed. The sketches
    stay in their compact sparse form for small groups, so partial aggregates
    remain small even with many groups.
    """
    keys = [*by, "provincia", "localidad", "sexo_code"]
    hub = _sex_hub(enrollees, persons, by)
    if drop_null_keys:
        hub = hub.where(F.col("provincia").isNotNull() & F.col("localidad").isNotNull()
                        & F.col("sexo_code").isNotNull())
    bits = registry_bits(registries, by=by)
    names = [m for m, _ in registries]

    if approximate:
        rows = hub.join(bits, [*by, KEY], "left")

        def approx(c: Column) -> Column:
            return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k))

        aggs = [approx(F.col(KEY)).alias("efectores")] + [
            approx(F.when(has_bit(F.col("bits"), i), F.col(KEY))).alias(m)
            for i, m in enumerate(names)
        ]
    else:
        # plain joins on the person id: the hub stays partitioned by id, so the
        # distinct step and the registry join need no further shuffle
        rows = hub.select(*keys, KEY).distinct().join(bits, [*by, KEY], "left")
        person = F.col(KEY).isNotNull()
        aggs = [F.count(KEY).alias("efectores")] + [
            F.count_if(person & has_bit(F.col("bits"), i)).alias(m) for i, m in enumerate(names)
        ]
    return rows.groupBy(*keys).agg(*aggs).select(
        *keys, *[F.col(m).cast("long").alias(m) for m in ["efectores"] + names])


def label_sex(counts: DataFrame, mode: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Replace ``sexo_code`` by the report's ``sexo`` column.

    ``label``: 'M' for 1, 'F' otherwise; ``strict``: 'M' for 1, 'F' for 2, null
    otherwise; ``raw``: the code itself.
    """
    code = F.col("sexo_code")
    sexo = {"label": sex_label(code), "strict": sex_label_strict(code), "raw": code}[mode]
    cols = [c for c in counts.columns if c not in (*by, "provincia", "localidad", "sexo_code")]
    return counts.select(*by, "provincia", "localidad", sexo.alias("sexo"), "sexo_code", *cols)


def with_total(report: DataFrame, keys: list[str], measures: list[str],
               order: list[str] | None = None, by: tuple[str, ...] = (),
               groups: DataFrame | None = None) -> DataFrame:
    """Append one ``provincia = 'TOTAL'`` row holding the sum of every measure (0 when empty).

    The total is summed from the report rows, so a person in two groups counts
    twice. Output is ordered by the group keys (nulls first) with the total last.
    With ``by`` there is one total per ``by`` group, after that group's rows;
    ``groups`` names groups that get a total even without report rows.

    The report is already aggregated (one row per group), so each row is
    exploded into itself and its contribution to the total and summed once
    more: a small extra aggregation instead of a second pass over the inputs.
    """
    others = [c for c in report.columns if c not in measures and c not in by]
    as_group = F.struct(F.lit(0).alias("_is_total"), *[F.col(c) for c in report.columns])
    as_total = F.struct(
        F.lit(1).alias("_is_total"),
        *[F.col(c) for c in by],
        *[(F.lit(TOTAL) if c == keys[0] else F.lit(None)).cast(report.schema[c].dataType).alias(c)
          for c in others],
        *[F.col(m) for m in measures],
    )
    rows = report.select(F.explode(F.array(as_group, as_total)).alias("_r")).select("_r.*")
    if not by:
        groups = report.sparkSession.range(1)
    if groups is not None:
        zero = groups.select(
            F.lit(1).alias("_is_total"), *by,
            *[(F.lit(TOTAL) if c == keys[0] else F.lit(None)).cast(report.schema[c].dataType).alias(c)
              for c in others],
            *[F.lit(0).cast("long").alias(m) for m in measures])
        rows = rows.unionByName(zero)
    summed = rows.groupBy("_is_total", *by, *others).agg(
        *[F.sum(m).cast("long").alias(m) for m in measures])
    return (summed.orderBy(*by, "_is_total", *(order or keys))
            .select(*report.columns))


def active_coverage(enrollees: DataFrame, active_ids: DataFrame,
                    registries: list[tuple[str, DataFrame]], by: tuple[str, ...] = (),
                    groups: DataFrame | None = None) -> DataFrame:
    """Per activity province: distinct enrolled people per registry, each next to its
    ``_activos`` twin counting hub rows matched to the active tax-id list, and a TOTAL row
    (one for each of ``groups`` with ``by``).

    Every enrollee row pairs with every active-list row of the same tax id, so
    repeated roster rows or tax ids raise the twins. The pairs are counted as
    weights (matches per tax id) instead of being materialised.
    """
    weights = (active_ids.where(F.col("cuit").isNotNull())
               .groupBy("cuit").agg(F.count(F.lit(1)).alias("_w")))
    hub = enrollees.select(*by, KEY, F.col("prov_actividad").alias("provincia"), "cuit")
    hub = left_join_spreading_null_keys(hub, weights, "cuit")
    per_person = hub.groupBy(*by, "provincia", KEY).agg(
        F.coalesce(F.sum("_w"), F.lit(0)).alias("_w"))
    bits = registry_bits(registries, by=by)
    rows = per_person.join(bits, [*by, KEY], "left")

    person = F.col(KEY).isNotNull()
    aggs = [F.count(KEY).alias("efectores"), F.sum("_w").alias("efectores_activos")]
    for i, (m, _) in enumerate(registries):
        inside = person & has_bit(F.col("bits"), i)
        aggs += [F.count_if(inside).alias(m),
                 F.sum(F.when(inside, F.col("_w")).otherwise(F.lit(0))).alias(f"{m}_activos")]
    measures = ["efectores", "efectores_activos"] + [
        c for m, _ in registries for c in (m, f"{m}_activos")]
    report = rows.groupBy(*by, "provincia").agg(*aggs).select(
        *by, "provincia", *[F.col(c).cast("long").alias(c) for c in measures])
    return with_total(report, ["provincia"], measures, by=by, groups=groups)
