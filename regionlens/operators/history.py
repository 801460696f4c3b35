"""All monthly files of a feed as one history with validity periods.

Most lines of a registry recur unchanged month after month. An entry (the 12
source columns as landed, and how often a file repeats them) is stored once for
each unbroken run of files that hold it, and any month's file can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import SOURCE_COLUMNS
from .regions import checked_broadcast
from .snapshot import feed_of, landed_lines, month_of


def site_history(records: DataFrame) -> DataFrame:
    """One row per feed, entry and run of files: copies, valid_from and valid_to.

    `valid_from` is the month of the run's first file, `valid_to` that of the
    feed's next file after the run, or null while the entry is still listed.
    Files count by month, so one that lands late takes its proper place.
    """
    order = Window.partitionBy("feed").orderBy("month")
    files = records.select("file_name").distinct() \
        .select("file_name", feed_of(F.col("file_name")).alias("feed"), month_of(F.col("file_name")).alias("month")) \
        .withColumn("place", F.row_number().over(order)).withColumn("next_month", F.lead("month").over(order))
    entries = landed_lines(records).groupBy("file_name", *SOURCE_COLUMNS).agg(F.count("*").alias("copies")) \
        .join(checked_broadcast(files), "file_name")
    same = ["feed", *SOURCE_COLUMNS, "copies"]
    # Places less their rank are equal exactly within an unbroken run.
    run = F.col("place") - F.row_number().over(Window.partitionBy(*same).orderBy("place"))
    runs = entries.withColumn("run", run).groupBy(*same, "run").agg(
        F.min("month").alias("valid_from"), F.max_by("next_month", "place").alias("valid_to"))
    return runs.select(*same, "valid_from", "valid_to")


def valid_in(month: str) -> Column:
    """Whether a history row belongs to a month's file."""
    return (F.col("valid_from") <= month) & (F.col("valid_to").isNull() | (F.col("valid_to") > month))


def restore_file(history: DataFrame, feed: str, month: str) -> DataFrame:
    """The source columns of every line of a feed's file of one month, in no particular order."""
    rows = history.where((F.col("feed") == feed) & valid_in(month))
    return rows.select(*SOURCE_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("col")
