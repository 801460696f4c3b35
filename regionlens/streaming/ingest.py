"""Incremental ingest of landed site lines into the Silver history.

Some flags of a line depend on its whole file. When more lines of a file
arrive, in a later batch or after a restart, the file is cleaned again from
all its stored lines and its part of the history is replaced; the history of
other files is only ever appended to. The result never depends on how the
lines were split or ordered, and a re-landed line counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import cleaning, snapshot
from .landing import landing_stream, run_to_end
from .state import LINE_COLUMNS, LandedLines, replace_partitions


def incremental_site_ingest(spark: SparkSession, landing_path: str, state_dir: str,
                            max_files: int | None = None) -> DataFrame:
    """Run (or resume) the ingest over everything landed so far and return
    the Silver history."""
    landed = LandedLines(spark, state_dir)
    run_to_end(landing_stream(spark, landing_path, max_files), landed.add, f"{landed.dir}/checkpoint", "site_ingest")
    epoch, files = landed.unfinished()
    if not files.isEmpty():
        lines = landed.lines_of(files).select(*LINE_COLUMNS)
        replace_partitions(cleaning.clean_site_lines(snapshot.landed_lines(lines)), f"{landed.dir}/history", "file_name")
        landed.finish(epoch)
    return spark.read.parquet(f"{landed.dir}/history").select(*cleaning.SILVER_COLUMNS)
