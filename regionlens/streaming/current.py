"""Current sites per feed and live region counts, kept while batches stream in.

A feed's current file is the newest retrieved one among all its landed files.
It can only change, or gain lines, through lines that just arrived, so a
micro-batch writes new rows for the feeds whose current file it brought lines
of, and reads the stored lines of those files alone. Late older files change
nothing.

Rows are written beside those of earlier micro-batches and count once the
micro-batch is marked as finished. A reader therefore sees all of a micro-batch
or nothing of it, and a feed's superseded rows are no longer read. Folders of
`current` and `region_counts` that no feed refers to may be deleted at any time
when no reader is at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, gold as G, snapshot, spatial as S
from .landing import landing_stream, run_to_end
from .state import LINE_COLUMNS, LINE_SCHEMA, LandedLines, read_table

CURRENT_SCHEMA = LINE_SCHEMA + ", feed string"
COUNT_SCHEMA = ("epoch bigint, feed string, sa4_code string, "
                "site_count bigint, existing_count bigint, existing_dc_count bigint")


class CurrentSites:
    """The current lines of every feed; with `regions` also its region counts."""

    def __init__(self, spark: SparkSession, state_dir: str, regions: DataFrame | None = None):
        self.spark, self.regions = spark, regions
        self.landed = LandedLines(spark, state_dir)
        self.dir = self.landed.dir

    def add(self, micro: DataFrame, epoch: int) -> None:
        """Store a micro-batch and bring the feeds it touches up to date."""
        if epoch <= self.landed.finished():
            return
        self.landed.add(micro, epoch)
        changed = self._current_files(epoch).where(F.col("epoch") == epoch)
        lines = snapshot.landed_lines(self.landed.lines_of(changed)).withColumn("feed", snapshot.feed_of(F.col("file_name")))
        lines.select("feed", *LINE_COLUMNS).write.mode("overwrite").partitionBy("feed").parquet(f"{self.dir}/current/epoch={epoch}")
        if self.regions is not None:
            self._count(epoch)
        self.landed.finish(epoch)

    def _current_files(self, epoch: int) -> DataFrame:
        """Each feed's current file after a micro-batch, and the micro-batch that wrote the feed's rows.

        That is the last one with lines of the file: no file becomes current without new lines.
        """
        best = self.landed.files(epoch).groupBy(snapshot.feed_of(F.col("file_name")).alias("feed")).agg(
            F.max(F.struct("retrieved_at", "file_name", "last_epoch")).alias("best"))
        return best.select("feed", "best.file_name", F.col("best.last_epoch").alias("epoch"))

    def _count(self, epoch: int) -> None:
        """Write the region counts of the feeds whose rows a micro-batch wrote."""
        lines = read_table(self.spark, f"{self.dir}/current", CURRENT_SCHEMA).where(F.col("epoch") == epoch)
        sites = S.assign_sites(cleaning.clean_site_lines(lines.drop("feed", "epoch")), self.regions)
        counts = sites.where("sa4_code is not null").groupBy(
            snapshot.feed_of(F.col("file_name")).alias("feed"), "sa4_code").agg(
            F.count("line_number").alias("site_count"),
            F.count_if(G.is_existing()).alias("existing_count"),
            F.count_if(G.is_existing() & G.is_dc()).alias("existing_dc_count"))
        counts.write.mode("overwrite").parquet(f"{self.dir}/region_counts/epoch={epoch}")

    def _latest(self, table: str, schema: str) -> DataFrame:
        """Rows of a table that the newest finished micro-batch refers to."""
        epoch = self.landed.finished()
        # The comparison holds for every feed; a filtered side lets Spark prune the folders of superseded rows.
        feeds = self._current_files(epoch).where(F.col("epoch") <= epoch).select("feed", "epoch")
        return read_table(self.spark, f"{self.dir}/{table}", schema).join(feeds, ["feed", "epoch"], "left_semi").drop("epoch")

    def lines(self) -> DataFrame:
        return self._latest("current", CURRENT_SCHEMA)

    def summary(self) -> DataFrame:
        return self.lines().groupBy("feed", "file_name").agg(
            F.max("retrieved_at").alias("retrieved_at"), F.count(F.lit(1)).alias("line_count"))

    def region_counts(self) -> DataFrame:
        return self._latest("region_counts", COUNT_SCHEMA).groupBy("sa4_code").agg(
            *[F.sum(c).cast("long").alias(c) for c in ("site_count", "existing_count", "existing_dc_count")])


def upsert_current_sites(spark: SparkSession, landing_path: str, state_dir: str,
                         max_files: int | None = None) -> DataFrame:
    """Run (or resume) the merge and return one row per feed."""
    sites = CurrentSites(spark, state_dir)
    run_to_end(landing_stream(spark, landing_path, max_files), sites.add, f"{sites.dir}/checkpoint", "current_sites")
    return sites.summary()


def streaming_region_counts(spark: SparkSession, landing_path: str, regions: DataFrame, state_dir: str,
                            max_files: int | None = None) -> DataFrame:
    """Run (or resume) live region counts of current sites."""
    sites = CurrentSites(spark, state_dir, regions)
    run_to_end(landing_stream(spark, landing_path, max_files), sites.add, f"{sites.dir}/checkpoint", "region_counts")
    return sites.region_counts()
