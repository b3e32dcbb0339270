"""From raw documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, root)`` and works on all that the stage before
it kept. All but the last return rows with the columns of ``documents``:

1. toxicity: documents that the classifier rejects go;
2. line_dedup: lines that many documents share stay in one document only;
3. near_duplicates: one document of each group of similar ones stays;
4. source_mixing: documents are left out or repeated so that sources meet their targets;
5. packing: token pieces of the documents with their places in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossreg.llm.line_dedup import drop_shared_lines
from crossreg.llm.mixing import mix_sources, repeat_documents
from crossreg.llm.ngram_join import one_of_each
from crossreg.llm.packing import pack, token_pieces
from crossreg.llm.toxicity import train, without_toxic
from crossreg.session import new_run_dir, staged
from crossreg.sources.landed import read_table


def toxicity(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return without_toxic(docs, train(docs, read_table(spark, root, "labels")))


def line_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    kept = drop_shared_lines(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return one_of_each(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return repeat_documents(docs, mix_sources(docs))


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return pack(token_pieces(docs))


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply every stage to the documents under ``root``, each written before the next reads it."""
    path, docs = new_run_dir(spark, "corpus"), read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, root), f"{path}/{name}")
    return STAGES[-1][1](spark, docs, root)
