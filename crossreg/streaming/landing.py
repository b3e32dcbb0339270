"""Continuous landing of return archives with Structured Streaming.

Archive lines arrive as a stream (any streaming DataFrame with the line
columns: ``archive, received_at, member_no, member, is_dir, line_no, line``),
in ``received_at`` order. An archive may be spread over several micro-batches,
so it is landed when it seems complete: when a line received later than it has
arrived, or when the caller flushes at the end of input. Lines that come for an
archive already landed have it landed again, from all its lines.

Every micro-batch (``foreachBatch``) does three idempotent steps:

1. its lines are written to an inbox folder of its own (``batch=<id>``),
   overwritten if the batch is replayed;
2. a small arrivals table (one row per archive: first ``received_at``, the
   batches holding its lines, and whether it has landed) is rebuilt from the
   previous version and the batch, and saved as a new version named after the
   batch;
3. archives that became complete are landed with
   :func:`crossreg.plans.landing.land_delivery`, reading only the inbox
   folders of the batches that hold them, so the work per batch does not grow
   with the history. Landing replaces the rows of archives landed before, so
   repeating it after a restart changes nothing.

Structured Streaming's checkpoint records which input was processed; together
with the steps above no line is lost or landed twice after a stop and restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    ArrayType, BooleanType, LongType, StringType, StructField, StructType, TimestampType,
)

from crossreg.catalog import DELIVERY_LINES_TABLE, schema_of
from crossreg.plans.landing import land_delivery, read_summary
from crossreg.session import new_run_dir
from crossreg.sinks import finished_versions, remove_tree
from crossreg.sources.landed import table_path

LINE_SCHEMA = schema_of(
    "archive string, received_at timestamp, member_no int, member string, is_dir boolean, "
    "line_no bigint, line binary")
#: Size of the files that a micro-batch takes when a whole table is landed: each landing has a fixed cost.
BATCH_BYTES = 256 << 20
ARRIVALS_SCHEMA = StructType([
    StructField("archive", StringType()), StructField("received_at", TimestampType()),
    StructField("landed", BooleanType()), StructField("batches", ArrayType(LongType())),
])


class ArchiveStreamLander:
    """Lands archives from a stream of lines under ``out_root``; see the module docstring."""

    def __init__(self, spark: SparkSession, out_root: str):
        self.spark = spark
        self.out_root = out_root
        self.inbox = f"{out_root}/_inbox"
        self.arrivals = f"{out_root}/_arrivals"
        self._written: list[str] = []

    # -- versions of the arrivals table ------------------------------------
    @staticmethod
    def _version(batch_id: int, flush: bool = False) -> str:
        return f"{batch_id:020d}-{1 if flush else 0}"

    def _versions(self) -> list[str]:
        return finished_versions(self.spark, self.arrivals)

    def _arrivals_before(self, version: str) -> DataFrame | None:
        older = [v for v in self._versions() if v < version]
        if not older:
            return None
        return self.spark.read.schema(ARRIVALS_SCHEMA).parquet(f"{self.arrivals}/v={older[-1]}")

    # -- micro-batch work ----------------------------------------------------
    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.select(*LINE_SCHEMA.fieldNames()).write.mode("overwrite").parquet(
            f"{self.inbox}/batch={batch_id}")
        seen = batch.groupBy("archive").agg(
            F.min("received_at").alias("received_at"),
            F.lit(False).alias("landed"),
            F.array(F.lit(batch_id).cast("long")).alias("batches"))
        self._advance(seen, self._version(batch_id), final=False)

    def flush(self) -> None:
        """Land every archive still waiting (call when the input is known to be complete)."""
        versions = self._versions()
        if not versions:
            return
        last = int(versions[-1].split("-")[0])
        self._advance(None, self._version(last, flush=True), final=True)

    def _advance(self, seen: DataFrame | None, version: str, final: bool) -> None:
        previous = self._arrivals_before(version)
        parts = [df for df in (previous, seen) if df is not None]
        state = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        state = state.groupBy("archive").agg(
            F.min("received_at").alias("received_at"),
            F.bool_and("landed").alias("landed"),  # new lines have the archive landed again
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("batches")))).alias("batches"))
        state.write.mode("overwrite").parquet(f"{self.arrivals}/_next")
        state = self.spark.read.schema(ARRIVALS_SCHEMA).parquet(f"{self.arrivals}/_next")

        newest = state.select(F.max("received_at")).scalar()
        waiting = state.where(~F.col("landed") & (F.lit(final) | (F.col("received_at") < newest)))
        ready = waiting.select("archive")
        # batch numbers only (a few per waiting archive): they name the inbox folders to read
        folders = sorted(r[0] for r in waiting.select(F.explode("batches")).distinct().collect())
        if folders:
            inbox = (self.spark.read.schema(LINE_SCHEMA)
                     .parquet(*[f"{self.inbox}/batch={b}" for b in folders])
                     .join(ready, "archive", "left_semi"))
            land_delivery(self.spark, inbox.select(*LINE_SCHEMA.fieldNames()), self.out_root, copy_lines=False)
        done = state.join(ready.withColumn("_now", F.lit(True)), "archive", "left").select(
            "archive", "received_at", (F.col("landed") | F.coalesce("_now", F.lit(False))).alias("landed"),
            "batches")
        done.write.mode("overwrite").parquet(f"{self.arrivals}/v={version}")
        self._retire_old_versions(version)

    def _retire_old_versions(self, version: str) -> None:
        """Delete arrivals versions this lander wrote, except the last two.

        The previous version stays so that a replay of the latest batch still
        finds the state it started from.
        """
        self._written.append(version)
        while len(self._written) > 2:
            remove_tree(self.spark, f"{self.arrivals}/v={self._written.pop(0)}")

    def start(self, lines: DataFrame, checkpoint: str, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
        """Start the stream; with ``available_now`` it processes what is there and stops."""
        writer = lines.writeStream.foreachBatch(self.on_batch).option("checkpointLocation", checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()


def _is_folder(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory()


def stream_lines(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                 files_per_batch: int = 1, bytes_per_batch: int | None = None) -> DataFrame:
    """Archive lines as a stream of Parquet files landing in ``folder``, oldest first.

    With ``bytes_per_batch`` a micro-batch takes files up to that size (at least one), however many they are.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if bytes_per_batch is None else ("maxBytesPerTrigger", bytes_per_batch)
    return (spark.readStream.schema(LINE_SCHEMA)
            .option("pathGlobFilter", pattern)
            .option(*limit)
            .option("latestFirst", "false")
            .parquet(folder))


def delivery_stream_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land ``<root>/delivery_lines.parquet`` as a stream, then flush; returns the landing summary."""
    out_root = new_run_dir(spark, "delivery_stream_landing")
    lander = ArchiveStreamLander(spark, out_root)
    table = table_path(root, DELIVERY_LINES_TABLE)
    folder, pattern = (table, "*.parquet") if _is_folder(spark, table) else (root, f"{DELIVERY_LINES_TABLE}.parquet")
    lines = stream_lines(spark, folder, pattern, bytes_per_batch=BATCH_BYTES)
    query = lander.start(lines, f"{out_root}/_checkpoint")
    query.awaitTermination()
    lander.flush()
    return read_summary(spark, out_root)
