"""Session helpers: building a session and locating shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with
# skew-join splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "gradeworks", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables, stream state and checkpoints.

    This is ``spark.checkpoint.dir`` when the session names one; otherwise
    the folder the context checkpoints to; otherwise a folder inside the
    session's warehouse location (``spark.sql.warehouse.dir``), which is
    shared storage on a cluster.  The context's checkpoint folder is set to
    it when the session has none, so ``DataFrame.checkpoint`` works.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base and spark.sparkContext.getCheckpointDir():
        # The context adds a random child folder; write beside it.
        base = spark.sparkContext.getCheckpointDir().rsplit("/", 1)[0]
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_gradeworks"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{base.rstrip('/')}/_checkpoints")
    return base.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, below the shared folder."""
    return f"{shared_dir(spark)}/gradeworks/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    This cuts the lineage of iterative jobs: later steps read the written
    files, which survive the loss of any executor, instead of recomputing
    the whole history of the frame.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
