"""Command line: ``python -m crossreg <job> ...``, or ``spark-submit --py-files crossreg.zip crossreg/__main__.py <job> ...``.

Jobs
----
land      land return archives (.tar.gz folder, extracted folders or a line table) as typed tables
reports   run the live, notebook or legacy report job over landed tables
per-archive  land return archives, then run the live reports separately for every archive
stream    land archives continuously from a folder of line files (restartable)

Every job prints the totals of its summary and writes its outputs under ``--out``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossreg.catalog import ACTIVE_IDS_TABLE
from crossreg.plans import landing, runs
from crossreg.sources.archives import read_archives, read_extracted
from crossreg.sources.landed import Tables, read_key_list
from crossreg.streaming.landing import ArchiveStreamLander, stream_lines


def _add_source(parser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--archives", help="folder of .tar.gz archives")
    source.add_argument("--extracted", help="folder of extracted deliveries, one subfolder per archive")
    source.add_argument("--lines", help="Parquet line table")


def _land(spark: SparkSession, args, out: str) -> DataFrame:
    return landing.land_delivery(spark, _lines(spark, args), out, copy_lines=not args.lines)


def _lines(spark: SparkSession, args):
    if args.archives:
        return read_archives(spark, args.archives)
    if args.extracted:
        return read_extracted(spark, args.extracted)
    return spark.read.parquet(args.lines)


def _print_totals(summary: DataFrame, where: str) -> None:
    """Totals over all rows of a job's summary, and where the whole summary is."""
    numbers = [c for c, t in summary.dtypes if t in ("int", "bigint")]
    totals = summary.agg(F.count("*").alias("summary_rows"), *[F.sum(c).alias(c) for c in numbers]).first()
    print(", ".join(f"{k}: {v}" for k, v in totals.asDict().items()), f"(details: {where})")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="crossreg", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    jobs = parser.add_subparsers(dest="job", required=True)

    land = jobs.add_parser("land", help="land return archives as typed tables")
    _add_source(land)
    land.add_argument("--out", required=True, help="landing root")

    rep = jobs.add_parser("reports", help="run a report job over landed tables")
    rep.add_argument("--root", required=True, help="folder of landed tables (<root>/<table>.parquet)")
    rep.add_argument("--out", required=True, help="bundle root")
    rep.add_argument("--kind", choices=["live", "notebook", "legacy"], default="live")
    rep.add_argument("--active-ids", help="tab-separated list of active tax ids (column cuit) for the notebook job")

    per = jobs.add_parser("per-archive", help="land archives and report per archive")
    _add_source(per)
    per.add_argument("--out", required=True, help="output root")

    stream = jobs.add_parser("stream", help="land archives continuously from line files")
    stream.add_argument("--incoming", required=True, help="folder where Parquet line files arrive")
    stream.add_argument("--out", required=True, help="landing root (also holds the checkpoint)")
    stream.add_argument("--every", default="1 minute", help="trigger interval")
    stream.add_argument("--once", action="store_true", help="process what is there, flush and stop")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"crossreg-{args.job}").getOrCreate()

    if args.job == "land":
        _print_totals(_land(spark, args, args.out), f"{args.out}/{landing.SUMMARY}")
    elif args.job == "reports":
        job = {"live": runs.run_live_reports, "notebook": runs.run_notebook_reports,
               "legacy": runs.run_legacy_reports}[args.kind]
        given = {ACTIVE_IDS_TABLE: read_key_list(spark, args.active_ids)} if args.active_ids else {}
        _print_totals(job(spark, Tables(spark, args.root, **given), args.out), args.out)
    elif args.job == "per-archive":
        _land(spark, args, f"{args.out}/landed")
        _print_totals(runs.run_reports_per_archive(spark, landing.LandedDelivery(spark, f"{args.out}/landed"),
                                                   f"{args.out}/reports"), f"{args.out}/reports")
    else:
        lander = ArchiveStreamLander(spark, args.out)
        query = lander.start(stream_lines(spark, args.incoming), f"{args.out}/_checkpoint",
                             available_now=args.once, processing_time=args.every)
        query.awaitTermination()
        if args.once:
            lander.flush()
            _print_totals(landing.read_summary(spark, args.out), f"{args.out}/{landing.SUMMARY}")


if __name__ == "__main__":
    main()
