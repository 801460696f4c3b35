"""(spark, data_dir) entry points of the streaming jobs: each reads the
landed site table as a stream and keeps its state under the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import run_dir
from ..streaming import current, ingest
from .inputs import Inputs


def _landing(data_dir: str) -> str:
    # A glob, because the file stream source watches folders, not single files.
    return f"{data_dir.rstrip('/')}/site_records*.parquet"


def incremental_site_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    h = ingest.incremental_site_ingest(spark, _landing(data_dir), run_dir(spark, "ingest"))
    return h.select("file_name", "line_number", "retrieved_at")


def upsert_current_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return current.upsert_current_sites(spark, _landing(data_dir), run_dir(spark, "current"))


def streaming_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return current.streaming_region_counts(spark, _landing(data_dir), Inputs(spark, data_dir).regions,
                                           run_dir(spark, "region-counts"))
