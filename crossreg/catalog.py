"""Table catalog: names, columns and types of every table the jobs read or land.

Two families of tables live here.

* **Landed tables** are the typed, per-person registry tables the reports read
  (``enrollees``, ``person_data``, ``wage_jobs`` ...). They are plain Parquet
  datasets with trimmed, lower-case column names and a ``line_no`` column.
* **Delivery members** are the tab-separated files inside a return archive
  (``DATOS``, ``PADRON_AUTOMOTORES`` ...). Their catalog says which columns a
  member should carry and which of them are numbers or dates, so that ingest
  can bind fields by header name and type them.

The catalog is data, not code: every job looks columns and types up here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# --------------------------------------------------------------------------
# Landed registry tables (the reports' inputs)
# --------------------------------------------------------------------------

#: Landed tables read by the reports, keyed by their dataset name.
LANDED_TABLES = (
    "enrollees",
    "person_data",
    "wage_jobs",
    "pension_payments",
    "social_benefits",
    "vehicle_titles",
    "property_titles",
    "death_records",
    "company_roles",
)

#: The list of active tax ids used by the active cross-check.
ACTIVE_IDS_TABLE = "active_tax_ids"

#: Raw delivery lines (one row per line of every archive member).
DELIVERY_LINES_TABLE = "delivery_lines"

#: Raw fixed-width roster lines.
FIXED_WIDTH_TABLE = "fixed_width_lines"

#: Person key shared by every registry.
KEY = "id_persona"

#: Registries counted by the coverage reports, in report column order.
#: Each entry is (measure name, landed table, value of ``registry`` or None).
COVERAGE_REGISTRIES = (
    ("pnc", "social_benefits", "PNC"),
    ("jub_pen", "pension_payments", None),
    ("empleo_dep", "wage_jobs", None),
    ("asig_fam", "social_benefits", "ASIGNACIONES"),
    ("fallecidos", "death_records", None),
    ("juridicas", "company_roles", None),
    ("rubps", "social_benefits", "RUBPS"),
)

COVERAGE_MEASURES = ("efectores",) + tuple(m for m, _, _ in COVERAGE_REGISTRIES)

# --------------------------------------------------------------------------
# Delivery members
# --------------------------------------------------------------------------

#: Text that ingest reads as null (an empty field is null too). These are the
#: default missing-value markers of the common CSV readers the deliveries were
#: produced for.
NULL_TOKENS = (
    "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

#: Code-table members (lookups of two text columns, bound by position).
CODE_TABLES = (
    "TCA_100", "TCA_200", "TCA_302", "TCA_5249", "TCA_5375", "TCA_5396",
    "TCA_5397", "TCA_5399", "TCA_5402", "TCA_5406", "TCA_5407", "TCA_5411",
    "TCA_5453", "TCA_5501", "TCA_5550", "TCA_5588", "TCA_5604", "TCA_5605",
    "TCA_5678",
)

#: Widths of the 38 fields of a fixed-width roster line (872 characters).
FIXED_WIDTHS = (
    15, 9, 50, 50, 8, 1, 2, 10, 20, 40, 6, 5, 5, 5, 5, 20, 20, 30, 8,
    20, 20, 30, 30, 50, 50, 15, 50, 50, 30, 50, 50, 11, 5, 70, 6, 2, 12, 12,
)


@dataclass(frozen=True)
class MemberSpec:
    """How one delivery member becomes a typed table.

    ``columns`` are the catalog columns bound by header name, in output order,
    without ``archive`` and ``line_no``; ``types`` gives the Spark SQL type of
    the non-text ones. ``layout`` is the full output column order, with
    ``archive`` and ``line_no`` placed where the landed table keeps them.
    ``optional`` columns are landed but are not expected in every header, so
    header-drift reports leave them out.
    """

    member: str
    dataset: str
    columns: tuple[str, ...]
    types: dict[str, str] = field(default_factory=dict)
    layout: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    def type_of(self, column: str) -> str:
        return self.types.get(column, "string")

    @property
    def output_columns(self) -> tuple[str, ...]:
        return self.layout or ("archive", "line_no") + self.columns

    @property
    def expected_header(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c not in self.optional)

    @property
    def numeric_columns(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if self.type_of(c) in ("bigint", "int", "double"))


_ROSTER_COLUMNS = (
    "id_persona", "qid", "base", "corte", "cuit", "tdoc", "ndoc", "sexo", "deno", "fnac",
    "monto", "prov", "periodo", "periodo_base", "periodo_act", "base_prov", "pasaporte",
    "tipo_ef", "nro_formulario", "apellido_orig", "nombre_orig", "fnac_orig", "sexo_origen",
    "tdoc_orig", "ndoc_orig", "pais_origen", "calle", "numero", "piso", "depto", "manzana",
    "torre", "tipo_dato_adic", "dato_adicional", "localidad", "cod_post", "municipio",
    "otro_municipio", "prov_orig", "telefono", "ocupacion", "descr_trabajo", "cod_actividad",
    "actividad", "local_actividad", "prov_actividad", "obra", "coop_proyecto", "cuit_orig",
    "resolucion", "campo1", "periodo_original", "prog", "montoprg", "montoredles",
    "monto_orig", "estado_sist", "tipo_prestacion_sist", "tipo_beneficiario_sist",
    "canal_financiacion_sist", "subprograma_sist",
)

_VEHICLE_COLUMNS = (
    "id_persona", "base", "periodo_base", "provincia", "dominio", "fecha_titu_desde", "calle",
    "numero", "piso", "depto", "cod_postal", "localidad", "fecha_inscripcion", "uso_vehiculo",
    "tipo_automotor_nac", "tipo_automotor_imp",
)

_PROPERTY_COLUMNS = (
    "id_persona", "base", "periodo_base", "domicilio_fiscal", "calle", "numero", "piso",
    "apartamento", "cod_postal", "localidad", "departamento", "provincia", "nc_nomenclatura",
    "nc_partido", "nc_departamento", "nc_distrito", "nc_circunscripcion", "nc_seccion",
    "nc_fraccion", "nc_manzana", "nc_parcela", "nc_chacra", "nc_quinta", "nc_lote",
    "nc_unic_funcional", "fecha_inscripcion", "partida", "matricula",
)

_COMPANY_COLUMNS = (
    "id_persona", "base", "periodo_base", "provincia", "fecha_ingreso", "fecha_egreso",
    "domicilio_acc", "calle_acc", "numero_acc", "piso_acc", "depto_acc", "cod_post_acc",
    "localidad_acc", "cod_loc_acc", "departamento_acc", "cod_departamento_acc", "tipo_soc",
    "deno_soc", "cuit_soc", "domicilio_soc", "calle_soc", "numero_soc", "piso_soc", "depto_soc",
    "cod_post_soc", "localidad_soc", "cod_localidad_soc", "departamento_soc",
    "cod_departamento_soc", "provincia_soc", "fecha_constitucion", "nro_legajo",
)

#: Columns of the three stacked social-benefit registries.
BENEFIT_COLUMNS = (
    "id_persona", "tbene", "tipo_prestacion", "tipo_ben", "base", "periodo_base",
    "ley_aplicada", "monto", "desc_bene",
)

#: Delivery members of the fourteen data tables, in manifest order.
DATA_MEMBERS: dict[str, MemberSpec] = {
    s.member: s
    for s in (
        MemberSpec(
            "DATOS", "persons",
            ("id_persona", "cuit", "tdoc", "ndoc", "deno", "sexo", "fnac", "grado_confiab"),
            {"id_persona": "bigint", "cuit": "bigint", "ndoc": "bigint", "sexo": "int",
             "fnac": "date"},
        ),
        MemberSpec(
            "EMBARCACIONES", "boats",
            ("id_persona", "base", "periodo_base", "matricula", "domicilio", "cod_postal",
             "localidad", "prov", "fec_inscripcion", "valuacion", "tipo_embarcacion"),
            {"id_persona": "bigint"},
        ),
        MemberSpec(
            "AERONAVES", "aircraft",
            ("id_persona", "base", "periodo_base", "provincia", "domicilio_part_soc",
             "localidad_part_soc", "matricula", "tipo01", "valuacion"),
            {"id_persona": "bigint"},
        ),
        MemberSpec(
            "EMPLEO_DEPENDIENTE", "wages",
            ("id_persona", "sector", "tipo_empleo_publico", "base", "situacion_laboral",
             "periodo_base", "monto", "cuit_empleador", "deno_empleador"),
            {"id_persona": "bigint", "base": "int", "monto": "double"},
            layout=("archive", "id_persona", "sector", "tipo_empleo_publico", "base",
                    "situacion_laboral", "periodo_base", "monto", "cuit_empleador",
                    "deno_empleador", "line_no"),
        ),
        MemberSpec(
            "EMPLEO_INDEPENDIENTE", "self_employment",
            ("id_persona", "base", "periodo_base", "categoria"),
            {"id_persona": "bigint"},
        ),
        MemberSpec(
            "FALLECIDOS", "deaths",
            ("id_persona", "anio", "acta", "tomo", "folio", "seccional", "ffall", "anoacta",
             "imagen_tiff", "base"),
            {"id_persona": "bigint"},
        ),
        MemberSpec(
            "INMUEBLES", "properties", _PROPERTY_COLUMNS,
            {"id_persona": "bigint", "fecha_inscripcion": "date"},
        ),
        MemberSpec(
            "JUBILACIONES_PENSIONES", "pensions",
            ("id_persona", "tbene", "base", "periodo_base", "ley_aplicada", "monto", "desc_bene"),
            {"id_persona": "bigint", "monto": "double"},
            layout=("archive", "id_persona", "tbene", "base", "periodo_base", "ley_aplicada",
                    "monto", "desc_bene", "line_no"),
        ),
        MemberSpec(
            "PADRON_AUTOMOTORES", "vehicles", _VEHICLE_COLUMNS + ("modelo",),
            {"id_persona": "bigint"},
            layout=("archive",) + _VEHICLE_COLUMNS + ("line_no", "modelo"),
            optional=("modelo",),
        ),
        MemberSpec(
            "PERSONAS_JURIDICAS", "companies", _COMPANY_COLUMNS, {"id_persona": "bigint"},
        ),
        MemberSpec(
            "PNC", "noncontrib_pensions",
            ("id_persona", "tbene", "base", "periodo_base", "ley_aplicada", "monto", "desc_bene"),
            {"id_persona": "bigint", "monto": "double"},
        ),
        MemberSpec(
            "RUBPS", "social_programs",
            ("id_persona", "tipo_prestacion", "base", "periodo_base", "monto"),
            {"id_persona": "bigint", "monto": "double"},
        ),
        MemberSpec(
            "ASIGNACIONES", "family_allowances",
            ("id_persona", "base", "periodo_base", "tipo_ben", "tipo_prestacion"),
            {"id_persona": "bigint"},
        ),
        MemberSpec(
            "B00", "roster", _ROSTER_COLUMNS,
            {"id_persona": "bigint", "qid": "bigint", "cuit": "bigint", "ndoc": "bigint",
             "fnac_orig": "date"},
        ),
    )
}

#: Members stacked into one benefits table, with a ``registry`` column.
BENEFIT_MEMBERS = ("PNC", "RUBPS", "ASIGNACIONES")

#: Every member a delivery is expected to hold, data tables first.
EXPECTED_MEMBERS = tuple(DATA_MEMBERS) + CODE_TABLES


def _spark_types():
    from pyspark.sql import types as T
    return {
        "string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
        "double": T.DoubleType(), "date": T.DateType(), "boolean": T.BooleanType(),
        "timestamp": T.TimestampType(), "binary": T.BinaryType(),
    }


def spark_type(name: str):
    """The Spark data type for a catalog type name (``bigint``, ``string`` ...)."""
    return _spark_types()[name]


def schema_of(ddl: str):
    """A ``StructType`` from ``"name type, name type"`` text, without needing a session."""
    from pyspark.sql.types import StructField, StructType
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, spark_type(type_name)))
    return StructType(fields)
