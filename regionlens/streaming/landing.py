"""Reading landed site lines as a stream.

The landing table is read with the file stream source, so new landing files
in its folder become new micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def landing_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Stream over a landing table stored as Parquet at `path` (file or folder)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, name: str) -> None:
    """Apply `handler(rows, micro-batch number)` until the input is drained.

    A restarted query repeats its last micro-batch under the same number, so
    the handler must leave the same state when it is repeated. A landing batch
    may be spread over any number of micro-batches.
    """
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).queryName(name).start())
    query.awaitTermination()
