"""Session helpers: where jobs keep intermediate and output datasets.

Jobs that write (landing, report bundles, TSV exports) or cut lineage need a
folder every executor can reach. The cluster names it in
``spark.checkpoint.dir``; where that is unset, the session's warehouse folder
serves, which is always set and shared as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate datasets: the checkpoint folder, else the warehouse."""
    path = (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
            or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique output folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/crossreg/{job}/{uuid.uuid4().hex}"


def staged(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet under a run folder and read it back, which cuts its lineage.

    A lost executor then costs a read of the files, not a rerun of the plan.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
