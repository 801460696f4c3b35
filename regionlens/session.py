"""Spark session settings and the shared output folder of a run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution (runtime broadcast of
# small sides, skew splitting, partition coalescing), UTC time and Arrow.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "regionlens",
                  extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings (master from the launcher if None)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir` (required for writes)."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "jobs write their tables and evidence there"
        )
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of `job` under the shared folder."""
    return f"{shared_dir(spark)}/regionlens-runs/{job}-{uuid.uuid4().hex[:12]}"


def use_shared_checkpoints(spark: SparkSession) -> str:
    """Point `DataFrame.checkpoint()` at the shared folder of the session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    d = shared_dir(spark)
    sc.setCheckpointDir(d + "/checkpoints")
    return sc.getCheckpointDir()


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df`, computed once and read back from Parquet under the shared folder.

    Like a checkpoint, but compressed by column: long tables take a fraction of
    the disk, and readers open only the columns they need.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
