"""The operators applied to the tables under a folder: each function takes ``(spark, root)``."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossreg.sources.landed import read_table

from .decontamination import benchmark_hits
from .filter_audit import failure_counts, filter_interactions
from .language_model import text_scores, train_language_model
from .line_dedup import drop_shared_lines
from .manifest import fields_digest, folded, merkle_manifest
from .mixing import mix_sources
from .nearest import nearest
from .ngram_join import similar_documents
from .packing import pack, token_pieces
from .page_text import main_text
from .repeated_bytes import cut_repeats
from .top_products import top_products
from .toxicity import toxicity_scores, train


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, how many were dropped as shared, and a digest of what is kept."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    kept = drop_shared_lines(docs, totals=("n_lines", "n_dropped"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mixing(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes of it."""
    taken = mix_sources(read_table(spark, root, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def sequence_packing(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token pieces with the training sequence and offset each is packed at."""
    return pack(token_pieces(read_table(spark, root, "documents"), keep_ids=False))


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its toxicity score, from a model that has not seen every fifth document's label."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, root, "labels").where(~held_out))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def ngram_jaccard_join(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the size of its shingle set and the smallest id among the documents it is linked with."""
    return similar_documents(read_table(spark, root, "documents"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Per web page: its main text and how many characters it has."""
    return main_text(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest vectors found, by cosine, of every vector whose id is divisible by 50."""
    vectors = read_table(spark, root, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def top_inner_products(spark: SparkSession, root: str) -> DataFrame:
    """The 10 highest integer inner products of every vector whose id is divisible by 100."""
    vectors = read_table(spark, root, "embeddings")
    return top_products(vectors, vectors.where(F.col("vec_id") % 100 == 0), 10)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: log10 probabilities from a model that has not seen every seventh document."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = train_language_model(docs.where(~held_out))
    return text_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how much of it occurred earlier in the corpus, and a digest of the rest."""
    cut = cut_repeats(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def table_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its leaf and proof in the table's Merkle manifest, and whether the root still follows from it.

    Every fifth document or so is checked with its text lower-cased, as if someone had changed it.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0,
                     fields_digest(*fields[:-1], F.translate("text", ascii_uppercase, ascii_lowercase)))
    docs = read_table(spark, root, "documents").select(
        "doc_id", "source", fields_digest(*fields).alias("leaf"), changed.alias("changed"))
    whole = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return (merkle_manifest(docs)
            .withColumn("folded_root", folded(F.coalesce("changed", "leaf"), F.col("proof")))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(whole, 256).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))


def filter_order_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per language, order of the five quality filters and step: documents kept, removed and lost."""
    return filter_interactions(failure_counts(read_table(spark, root, "documents"), read_table(spark, root, "labels")))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many of its words repeat a benchmark passage, and a digest of the items found."""
    hits = benchmark_hits(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
