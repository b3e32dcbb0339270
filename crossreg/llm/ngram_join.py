"""Exact similarity join of documents on their sets of word n-grams.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Documents with equal sets are one class. A class can only link if
enough of its shingles occur in other classes, which two counts decide: first
over the part of each set with the smallest hashes, then over whole sets of
the few classes left. Their shingles are ordered by frequency, rarest first,
so linked sets share a shingle near the start. All classes that share such a
shingle meet at one of them, usually one or two groups a class. There the sets
stand in a prefix tree, each probing it once: partial overlaps are shared by
all sets below a node, and a subtree is left as soon as the tokens remaining
can't reach the threshold. In groups above ``BLOCK`` sets, those that link with
the set they meet at are joined first; only the others meet block by block.

Defined cases: a text of fewer than n words has its whole sequence as its one
shingle; a null text or one without words has none and links with nothing;
rows with equal ids are documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossreg.session import new_run_dir, staged

from .components import connected_components
from .kernels import U64, Words, mix, shingles, slices

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: Sets compared in one task with the sets of another block, or among themselves.
BLOCK = 2000
#: Ids (8 bytes each) that may be broadcast; more are joined by shuffle.
BROADCAST_ROWS = 2_000_000
#: Depths at which the prefix tree has nodes.
DEPTHS = (4, 16, 48, 128, 320, 800, 2000, 8000, 1 << 40)


def _sets(column: pa.Array, words: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per run of rows: first, last, distinct shingles by text and hash, text of each, class key per text."""
    for first, last, data, offsets in slices(column):
        h, owner = shingles(Words(data, offsets), words)
        order = np.lexsort((h, owner))
        h, owner = h[order], owner[order]
        new = np.ones(len(h), bool)
        new[1:] = (h[1:] != h[:-1]) | (owner[1:] != owner[:-1])
        h, owner = h[new], owner[new]
        sums = np.concatenate([np.zeros(1, U64), np.cumsum(mix(h + U64(1)))])
        cuts = np.searchsorted(owner, np.arange(last - first + 1))
        yield first, last, h, owner, mix(sums[cuts[1:]] - sums[cuts[:-1]] + np.diff(cuts).astype(U64)).view(np.int64)


def shingle_sets(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: doc_id, n_shingles, ``key``, equal for equal sets, and ``text_hash``."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, keys = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for first, last, _, owner, key in _sets(batch.column(1), words):
                n[first:last], keys[first:last] = np.bincount(owner, minlength=last - first), key
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(keys), batch.column(2)],
                                             names=["doc_id", "n_shingles", "key", "text_hash"])

    return (_texts(docs, text, doc_id).withColumn("text_hash", F.xxhash64("text"))
            .mapInArrow(describe, "doc_id long, n_shingles long, key long, text_hash long"))


def _texts(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))


def _needed(n, percent: int):
    """The least overlap that a set of n needs with any partner."""
    return -(-percent * n // 100)


def _could_link(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Keys of the classes with enough shared shingles among their smallest hashes.

    Linked sets share at least ``spare(n)`` shingles among the first
    n - needed + spare(n) of each. A shingle found in two classes of one batch
    is known to be shared; of those only two witnesses are shuffled.
    """
    def spare(n):
        return np.maximum(1, n // 10)

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for first, last, h, owner, key in _sets(batch.column(1), words):
                n = np.bincount(owner, minlength=last - first)
                cuts = np.cumsum(n) - n
                take = np.arange(len(h)) - cuts[owner] < (n - _needed(n, percent) + spare(n))[owner]
                found.append((h[take].view(np.int64), key[owner[take]], spare(_needed(n, percent))[owner[take]]))
            if not found:
                continue
            h, key, least = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.lexsort((key, h))
            h, key, least = h[order], key[order], least[order]
            new = np.ones(len(h), bool)
            new[1:] = (h[1:] != h[:-1]) | (key[1:] != key[:-1])
            h, key, least = h[new], key[new], least[new]
            start = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]])) if len(h) else np.zeros(0, int)
            size = np.diff([*start, len(h)])
            alone = np.repeat(size == 1, size)
            local, at, count = np.unique(key[~alone], return_index=True, return_counts=True)
            ends = np.concatenate([start[size > 1], (start + size - 1)[size > 1]])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([h[alone], h[ends], local])),
                pa.array(np.concatenate([key[alone], key[ends], local])),
                pa.array(np.concatenate([np.full(alone.sum(), -1), np.zeros(len(ends)), count]).astype(np.int32)),
                pa.array(np.concatenate([least[alone], least[ends], least[~alone][at]]).astype(np.int32)),
            ], names=["h", "key", "known", "least"])

    rows = texts.mapInArrow(smallest, "h long, key long, known int, least int")
    same = Window.partitionBy("h")
    shared = (F.min("key").over(same) != F.max("key").over(same)).cast("int")
    return (rows.withColumn("n", F.when(F.col("known") < 0, shared).otherwise(F.col("known"))).where("n > 0")
            .groupBy("key").agg(F.sum("n").alias("n"), F.max("least").alias("least"))
            .where("n >= least").select("key"))


def _tree_links(n: np.ndarray, cuts: np.ndarray, tokens: np.ndarray, probes: Iterable[int],
                percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each probing set the sets it links with, by one walk down the prefix tree of all.

    Set i has size n[i] and the ordered tokens tokens[cuts[i]:cuts[i+1]]; its
    other shingles occur nowhere else.
    """
    size = np.diff(cuts)
    _, ids = np.unique(tokens, return_inverse=True)
    mixed = mix(tokens.view(U64) + U64(7))
    node = np.zeros(len(n), np.int64)  # of each set, at the depth reached
    levels, above = [], 0
    for depth in DEPTHS:
        a, b = cuts[:-1] + np.minimum(above, size), cuts[:-1] + np.minimum(depth, size)
        sums = np.concatenate([np.zeros(1, U64), np.cumsum(mixed)])
        label = np.stack([node, (sums[b] - sums[a]).view(np.int64), b - a], axis=1)
        _, first, node_ = np.unique(label, axis=0, return_index=True, return_inverse=True)
        node_ = node_.reshape(-1)
        rest, least = np.zeros(len(first), np.int64), np.full(len(first), 2**62)
        np.maximum.at(rest, node_, size - np.minimum(depth, size))
        np.minimum.at(least, node_, n)
        levels.append((node[first], a[first], b[first] - a[first], rest, least))
        node, above = node_, depth
        if size.max(initial=0) <= depth:
            break
    leaves = np.argsort(node, kind="stable")
    leaf_cuts = np.searchsorted(node[leaves], np.arange(node.max(initial=-1) + 2))
    present = np.zeros(ids.max(initial=0) + 1, bool)
    for x in probes:
        own = ids[cuts[x]:cuts[x + 1]]
        present[own] = True
        matched, alive = np.zeros(1, np.int64), np.ones(1, bool)
        for parent, start, length, rest, least in levels:
            open_ = np.flatnonzero(alive[parent])
            step = np.zeros(len(open_), np.int64)
            long = length[open_] > 0
            if long.any():
                runs = length[open_][long]
                at = np.cumsum(runs) - runs
                flat = np.repeat(start[open_][long] - at, runs) + np.arange(runs.sum())
                step[long] = np.add.reduceat(present[ids[flat]].astype(np.int64), at)
            total = matched[parent[open_]] + step
            most = total + np.minimum(rest[open_], len(own) - total)
            keep = (100 + percent) * most >= percent * (n[x] + least[open_])
            matched, alive = np.zeros(len(parent), np.int64), np.zeros(len(parent), bool)
            matched[open_], alive[open_[keep]] = total, True
        present[own] = False
        ends = np.flatnonzero(alive)
        sets = np.concatenate([leaves[leaf_cuts[e]:leaf_cuts[e + 1]] for e in ends]) if len(ends) else ends
        yield x, sets[(100 + percent) * matched[node[sets]] >= percent * (n[x] + n[sets])]


def links(docs: DataFrame, sets: DataFrame, path: str, text: str = "text", doc_id: str = "doc_id",
          words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Links ``(a, b)`` between class keys that connect exactly the classes the threshold connects."""
    texts = _texts(docs, text, doc_id)
    keys = staged(_could_link(texts, words, percent), f"{path}/could_link")
    chosen = (sets.where("n_shingles > 0").join(keys, "key")
              .groupBy("key").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("row"),
                                  F.first("n_shingles").alias("n"))
              .withColumn("row", F.xxhash64("row.doc_id", "row.text_hash")))
    chosen = staged(chosen, f"{path}/chosen")
    # one document of each class, by a hash that rows without an id have too
    ids = chosen.select("row").distinct()
    ids = F.broadcast(ids) if chosen.count() <= BROADCAST_ROWS else ids

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, h, owner, key in _sets(batch.column(1), words):
                yield pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)), pa.array(key[owner])], names=["h", "key"])

    tokens = texts.withColumn("row", F.xxhash64("doc_id", F.xxhash64("text"))).join(ids, "row", "left_semi").select("doc_id", "text").mapInArrow(whole, "h long, key long")
    often = staged(tokens.groupBy("h").agg(F.count("*").alias("df")).where("df > 1"), f"{path}/frequencies")
    ordered = (tokens.join(often, "h").groupBy("key")
               .agg(F.sort_array(F.collect_set(F.struct("df", "h"))).alias("t")).join(chosen.select("key", "n"), "key")
               .where(F.size("t") * 100 >= F.col("n") * percent).select("key", "n", F.col("t.h").alias("tokens")))
    ordered = staged(ordered, f"{path}/ordered")

    # the first n - needed + 1 shingles, of which those found nowhere else come first and are left out
    reach = F.size("tokens") - F.ceil(F.col("n") * percent / 100) + 1
    starts = ordered.select("key", F.explode(F.slice("tokens", F.lit(1), F.greatest(reach, F.lit(0)).cast("int"))).alias("h"))
    meet = starts.groupBy("h").agg(F.min(F.struct(F.xxhash64("key"), "key"))["key"].alias("home"),
                                   F.count("*").alias("df")).where("df > 1").drop("df")
    homes = staged(starts.join(staged(meet, f"{path}/meet"), "h").select("key", "home").distinct(), f"{path}/homes")
    large = staged(homes.groupBy("home").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
                   .where("parts > 1"), f"{path}/large")
    tied = staged(_tied_to_home(homes, large, ordered, percent), f"{path}/tied")

    # sets that link with their home are joined already; the others of a large group meet every block of it
    def deal(into: str):
        return F.pmod(F.xxhash64("key", F.lit(1)), F.greatest(into, F.lit(1))).cast("int")

    marked = homes.join(tied.withColumn("tied", F.lit(True)), ["key", "home"], "left").fillna(False, ["tied"])
    blocks = (marked.join(large, "home").groupBy("home")
              .agg(F.ceil(F.count_if(~F.col("tied")) / BLOCK).cast("int").alias("loose"),
                   F.ceil(F.count_if("tied") / BLOCK).cast("int").alias("bound")))
    own = F.when(F.col("tied"), F.col("loose") + deal("bound")).otherwise(deal("loose"))
    last = F.when(F.col("tied"), F.col("loose")).otherwise(F.col("loose") + F.col("bound")) - 1
    groups = (marked.join(blocks, "home", "left").fillna({"loose": 1, "bound": 0}).where("loose > 0")
              .select("key", "home", "tied", own.alias("own"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
              .select("key", "home", "tied", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
              .join(ordered, "key"))

    def link(table: pa.Table) -> pa.Table:
        n, key, bound = (table[c].to_numpy() for c in ("n", "key", "tied"))
        lists = table["tokens"].combine_chunks()
        cuts = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]).astype(np.int64)
        root = np.arange(len(n))
        root[bound] = first_bound = bound.argmax()
        for x, found in _tree_links(n, cuts, lists.flatten().to_numpy(), _apart(root), percent):
            # a set with many shingles of its own doesn't find itself
            joined = np.unique(root[np.append(found, x)])
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
        at = np.arange(len(n))
        new = np.flatnonzero((root != at) & (~bound | (at == first_bound)))
        return pa.table({"a": key[new], "b": key[root[new]]})

    return (groups.groupBy("home", "i", "j").applyInArrow(link, "a long, b long")
            .union(tied.where("key <> home")))


def _tied_to_home(homes: DataFrame, large: DataFrame, ordered: DataFrame, percent: int) -> DataFrame:
    """``(key, home)`` of the sets in large groups that link with the set they meet at, and of that set itself.

    In a group of near copies these are most sets, and they need no comparison
    among themselves, so its cost grows with its size and not with the square.
    """
    centres = (large.join(ordered.withColumnRenamed("key", "home"), "home")
               .select("home", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                       F.col("n").alias("home_n"), F.col("tokens").alias("home_tokens")))
    part = F.pmod(F.xxhash64("key", F.lit(1)), "parts").cast("int")
    both = F.size(F.array_intersect("tokens", "home_tokens"))
    return (homes.join(large, "home").select("key", "home", part.alias("part"))
            .join(ordered, "key").join(centres, ["home", "part"])
            .where((F.col("key") == F.col("home"))
                   | ((100 + percent) * both >= percent * (F.col("n") + F.col("home_n"))))
            .select("key", "home"))


def _apart(root: np.ndarray) -> Iterator[int]:
    """Sets to compare with all others, until those left have one root, which the caller keeps up to date.

    Of two sets in different groups it is enough to compare one, so most sets
    of the largest group are never compared.
    """
    left = np.arange(len(root))
    while True:
        roots = root[left]
        apart = np.flatnonzero(roots != np.bincount(roots).argmax()) if len(left) else left
        if not len(apart):
            return
        x = left[apart[0]]
        left = np.delete(left, apart[0])
        yield x


def _groups(docs: DataFrame, path: str, text: str, doc_id: str, words: int,
            percent: int) -> tuple[DataFrame, DataFrame]:
    """The documents' sets, and for keys that several documents or links share: component and its smallest id."""
    sets = staged(shingle_sets(docs, text, doc_id, words), f"{path}/sets")
    found = connected_components(links(docs, sets, path, text, doc_id, words, percent), f"{path}/components")
    classes = (sets.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
               .join(found.withColumnRenamed("node", "key"), "key", "left")
               .withColumn("component", F.coalesce("component", "key")))
    smallest = classes.groupBy("component").agg(F.min("first").alias("component_id"), F.sum("copies").alias("size"))
    # documents that are alone need no lookup
    named = classes.join(smallest.where("size > 1"), "component").select("key", "component", "component_id")
    return sets, staged(named, f"{path}/named")


def similar_documents(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                      words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Per document: doc_id, n_shingles, and component_id, the smallest id reachable by links."""
    sets, named = _groups(docs, new_run_dir(docs.sparkSession, "ngram_join"), text, doc_id, words, percent)
    return (sets.join(named, "key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def one_of_each(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` with one row of each group of similar documents: that with the smallest id.

    Rows without an id come last in their group. Of rows with equal ids each is
    judged by its own text, and of repeated rows one stays. Texts without words
    are in no group, so all of them stay.
    """
    path = new_run_dir(docs.sparkSession, "ngram_join")
    sets, named = _groups(docs, path, text, doc_id, words, percent)
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    members = staged(sets.where("n_shingles > 0").join(named, "key")
                     .groupBy("component", row.alias("row")).agg(F.count("*").alias("n")), f"{path}/members")
    firsts = members.groupBy("component").agg(F.min("row").alias("first"))
    # rows to leave out, and those of which one comes back because they are repeated
    judged = staged(members.join(firsts, "component").withColumn("stays", F.col("row") == F.col("first"))
                    .where("not stays or n > 1")
                    .select(F.col("row.doc_id").alias("__id"), F.col("row.text_hash").alias("__hash"), "stays"),
                    f"{path}/judged")
    same = (docs[doc_id].cast("long").eqNullSafe(F.col("__id"))
            & (F.xxhash64(docs[text].cast("string")) == F.col("__hash")))
    repeated = docs.join(judged.where("stays"), same, "left_semi").dropDuplicates([doc_id, text])
    return docs.join(judged, same, "left_anti").unionByName(repeated)
