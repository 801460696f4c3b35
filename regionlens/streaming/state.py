"""Durable state of the streaming jobs, in a folder shared by all executors.

Every micro-batch stores its landed lines, and with them a list of all files
landed so far: one row per file, with its retrieval time and the last
micro-batch that brought lines of it. The list tells which files need work, so
stored lines of other files are never opened again. A micro-batch is marked as
finished only after everything derived from it is written. A stop at any point
therefore leaves either finished work or work that the next run does again
with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import SOURCE_COLUMNS

LINE_COLUMNS = ["file_name", "line_number", "retrieved_at", *SOURCE_COLUMNS]
LINE_SCHEMA = ("epoch bigint, file_name string, line_number bigint, retrieved_at timestamp, "
               + ", ".join(f"{c} string" for c in SOURCE_COLUMNS))
FILE_SCHEMA = "file_name string, retrieved_at timestamp, last_epoch bigint"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_names(spark: SparkSession, path: str) -> list[str]:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def touch(spark: SparkSession, path: str) -> None:
    p, fs = _fs(spark, path)
    fs.create(p, True).close()


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at `path`, empty if nothing was written yet."""
    if not list_names(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, column: str) -> None:
    """Replace the partitions of `column` that `df` has rows for; keep the others."""
    df.write.mode("overwrite").option("compression", "zstd").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


class LandedLines:
    """The landed lines of all micro-batches, by micro-batch and file."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark, self.dir = spark, state_dir.rstrip("/")

    def add(self, micro: DataFrame, epoch: int) -> None:
        """Store one micro-batch; storing it again changes nothing."""
        micro.select(*LINE_COLUMNS).write.mode("overwrite").option("compression", "zstd").partitionBy("file_name") \
            .parquet(f"{self.dir}/lines/epoch={epoch}")
        arrived = self.read().where(F.col("epoch") == epoch).select("file_name", "retrieved_at", F.col("epoch").alias("last_epoch"))
        earlier = self.files(max((n for n in self._numbers("files") if n < epoch), default=-1))
        earlier.unionByName(arrived).where("file_name is not null").groupBy("file_name").agg(
            F.max("retrieved_at").alias("retrieved_at"), F.max("last_epoch").alias("last_epoch")
        ).write.mode("overwrite").parquet(f"{self.dir}/files/{epoch}")

    def read(self) -> DataFrame:
        return read_table(self.spark, f"{self.dir}/lines", LINE_SCHEMA)

    def files(self, epoch: int) -> DataFrame:
        """All files landed up to a micro-batch."""
        return read_table(self.spark, f"{self.dir}/files/{epoch}", FILE_SCHEMA)

    def lines_of(self, files: DataFrame) -> DataFrame:
        """All stored lines of `files`. If `files` is a filtered file list, Spark prunes the other files' folders."""
        return self.read().join(files.select("file_name"), "file_name", "left_semi")

    def finished(self) -> int:
        """The newest finished micro-batch, -1 if there is none."""
        return max(self._numbers("finished"), default=-1)

    def unfinished(self) -> tuple[int, DataFrame]:
        """The newest micro-batch, and the files with lines in micro-batches not finished yet."""
        newest = max(self._numbers("files"), default=-1)
        return newest, self.files(newest).where(F.col("last_epoch") > self.finished())

    def finish(self, epoch: int) -> None:
        """Everything derived from micro-batches up to `epoch` is written."""
        if epoch >= 0:
            touch(self.spark, f"{self.dir}/finished/{epoch}")

    def _numbers(self, folder: str) -> list[int]:
        return [int(n) for n in list_names(self.spark, f"{self.dir}/{folder}") if n.isdigit()]
