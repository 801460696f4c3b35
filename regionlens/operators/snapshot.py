"""Landing-table operators: feeds, current snapshot files, landing audits.

A registry feed publishes its complete site list as one file per month.
Files land in batches; a file may span two batches, some chunks land twice
and a month may land late. These operators only ever group by file-level
keys on a column-pruned scan, so the wide site columns are read once, by the
final semi-join.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import parse_decimal
from ..functions.rows import split_by_keys
from ..functions.text import strip_ws
from ..session import use_shared_checkpoints
from ..sources.tables import LANDING_COLUMNS, SOURCE_COLUMNS
from .regions import checked_broadcast

FEED_SUFFIX = r"_[0-9]{6}\.csv$"
MONTH_PATTERN = r"_([0-9]{6})\.csv$"

LINE_KEY = ["file_name", "line_number"]

# Keys of re-landed lines that are broadcast; where there are more, a filter of their hashes is.
MOST_BROADCAST_LINES = 500_000


def feed_of(file_name):
    """Feed of a snapshot file: its name without the trailing '_YYYYMM.csv'."""
    return F.regexp_replace(file_name, FEED_SUFFIX, "")


def month_of(file_name):
    """The 'YYYYMM' month written in a snapshot file name."""
    return F.regexp_extract(file_name, MONTH_PATTERN, 1)


def landed_lines(records: DataFrame) -> DataFrame:
    """One row per distinct (file_name, line_number); re-landed copies once.

    Only the keys are moved to find the lines that landed again, and only those
    lines are gathered. Of copies that differ, the one least in column order stays.
    """
    use_shared_checkpoints(records.sparkSession)
    again = records.groupBy(*LINE_KEY).count().where("count > 1").select(*[F.col(c).alias(f"_{c}") for c in LINE_KEY]).checkpoint()
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LINE_KEY])
    if again.count() <= MOST_BROADCAST_LINES:
        copies, once = (records.join(F.broadcast(again), same, how) for how in ("left_semi", "left_anti"))
    else:
        copies, once = split_by_keys(records, again.select(*[F.col(f"_{c}").alias(c) for c in LINE_KEY]), LINE_KEY)
    others = F.struct(*[c for c in records.columns if c not in LINE_KEY])
    picked = copies.groupBy(*LINE_KEY).agg(F.min(others).alias("_line")).select(*LINE_KEY, "_line.*").select(*records.columns)
    return once.unionByName(picked)


def snapshot_files(records: DataFrame) -> DataFrame:
    """One row per file: feed, retrieval time, first batch and line count."""
    return records.groupBy("file_name").agg(
        F.max("retrieved_at").alias("retrieved_at"),
        F.min("batch_id").alias("first_batch_id"),
        F.count_distinct("line_number").alias("line_count"),
    ).withColumn("feed", feed_of(F.col("file_name")))


def current_files(records: DataFrame) -> DataFrame:
    """The current file of each feed: greatest retrieved_at, then file_name."""
    files = records.groupBy("file_name").agg(F.max("retrieved_at").alias("retrieved_at"))
    files = files.withColumn("feed", feed_of(F.col("file_name")))
    best = files.groupBy("feed").agg(
        F.max(F.struct("retrieved_at", "file_name")).alias("best")
    )
    return best.select(
        "feed",
        F.col("best.file_name").alias("file_name"),
        F.col("best.retrieved_at").alias("retrieved_at"),
    )


def in_current_files(sites: DataFrame, records: DataFrame) -> DataFrame:
    """Rows of `sites` whose file is the current one of its feed in `records`.

    The names of the current files are broadcast after a check of their size. A
    few files hold all lines, so a shuffle by name would gather each in one task.
    """
    return sites.join(checked_broadcast(current_files(records).select("file_name")), "file_name", "left_semi")


def current_snapshot(records: DataFrame) -> DataFrame:
    """Lines of every feed's current file, each landed line once.

    The current-file table has one row per feed and is broadcast after a
    check of its size, so the wide rows are filtered before any shuffle.
    """
    current = checked_broadcast(current_files(records).select("feed", "file_name"))
    lines = records.join(current, "file_name", "inner")
    lines = landed_lines(lines)
    return lines.select(
        "feed", "file_name", "line_number", "retrieved_at", *SOURCE_COLUMNS
    )


def _coordinate_problem(text, limit: float):
    """What keeps a coordinate from being used; null if nothing does."""
    value = parse_decimal(text)
    return (F.when(text.isNull() | (strip_ws(text) == ""), "missing").when(value.isNull() | F.isnan(value), "not_a_number")
            .when(~value.between(-limit, limit), "out_of_range"))


def quarantined_sites(records: DataFrame) -> DataFrame:
    """Current lines that an unusable coordinate keeps out of region
    assignment, as landed, with the problem of each coordinate."""
    lines = current_snapshot(records).select("file_name", "line_number", *SOURCE_COLUMNS)
    return lines.withColumn("latitude_problem", _coordinate_problem(F.col("Latitude"), 90.0)) \
        .withColumn("longitude_problem", _coordinate_problem(F.col("Longitude"), 180.0)) \
        .where("latitude_problem is not null or longitude_problem is not null")


def late_file_audit(records: DataFrame) -> DataFrame:
    """Files that landed after a newer file of the same feed.

    Works on the per-file table only (one row per file), so the self-join
    never touches site lines.
    """
    files = snapshot_files(records)
    a = files.alias("a")
    b = files.alias("b")
    newer = a.join(
        b,
        (F.col("a.feed") == F.col("b.feed"))
        & (F.col("b.file_name") != F.col("a.file_name"))
        & (F.col("b.retrieved_at") > F.col("a.retrieved_at"))
        & (F.col("b.first_batch_id") < F.col("a.first_batch_id")),
        "inner",
    )
    return newer.groupBy(
        F.col("a.file_name").alias("file_name"),
        F.col("a.feed").alias("feed"),
        F.col("a.retrieved_at").alias("retrieved_at"),
        F.col("a.first_batch_id").alias("first_batch_id"),
        F.col("a.line_count").alias("line_count"),
    ).agg(
        F.max(F.struct(F.col("b.retrieved_at"), F.col("b.file_name")))
        .getField("file_name")
        .alias("superseded_by")
    ).select(
        "file_name", "feed", "retrieved_at", "first_batch_id", "superseded_by", "line_count"
    )


def landing_duplicates(records: DataFrame) -> DataFrame:
    """Per file: landed rows, distinct lines, extra copies, batches and
    lines whose copies disagree outside batch_id.

    Lines are first reduced to (file, line) with the range of a 64-bit hash
    of every column but batch_id (copies that agree hash alike), so the
    per-file aggregate runs over pre-combined rows.
    """
    # Null flags keep (x, null) and (null, x) apart, which the hash alone does not.
    columns = [c for c in LANDING_COLUMNS if c != "batch_id"] + SOURCE_COLUMNS
    content = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    per_line = records.groupBy("file_name", "line_number").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(content).alias("h_max"),
        F.min(content).alias("h_min"),
    )
    per_line = per_line.withColumn("conflict", F.col("h_max") != F.col("h_min"))
    batches = records.groupBy("file_name").agg(
        F.count_distinct("batch_id").alias("batch_count")
    )
    per_file = per_line.groupBy("file_name").agg(
        F.sum("copies").alias("landed_rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count_if(F.col("conflict")).alias("conflicting_lines"),
    )
    return per_file.join(batches, "file_name").select(
        "file_name",
        "landed_rows",
        "distinct_lines",
        (F.col("landed_rows") - F.col("distinct_lines")).alias("extra_copies"),
        "batch_count",
        "conflicting_lines",
    )


# Expected-result SQL (DuckDB dialect, tables as views by name) stating what
# current_snapshot, late_file_audit and landing_duplicates return.
CURRENT_SNAPSHOT_SQL = """
WITH files AS (
  SELECT file_name, max(retrieved_at) AS retrieved_at,
         regexp_replace(file_name, '_[0-9]{6}\\.csv$', '') AS feed
  FROM site_records GROUP BY file_name
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY feed ORDER BY retrieved_at DESC, file_name DESC) AS rn
  FROM files
), lines AS (
  SELECT r.*, row_number() OVER (PARTITION BY r.file_name, r.line_number ORDER BY r.batch_id) AS k
  FROM site_records r JOIN ranked c ON c.file_name = r.file_name AND c.rn = 1
)
SELECT regexp_replace(file_name, '_[0-9]{6}\\.csv$', '') AS feed, file_name, line_number, retrieved_at,
       OBJECTID, Station_name, Station_address, Operator, Number_of_plugs, Charger_Type, Charger_rating,
       Latitude, Longitude, LGANAME, PCODE, Source
FROM lines WHERE k = 1
"""

LATE_FILE_AUDIT_SQL = """
WITH files AS (
  SELECT file_name, regexp_replace(file_name, '_[0-9]{6}\\.csv$', '') AS feed,
         max(retrieved_at) AS retrieved_at, min(batch_id) AS first_batch_id,
         count(DISTINCT line_number) AS line_count
  FROM site_records GROUP BY file_name
), newer AS (
  SELECT a.file_name, b.file_name AS newer_file, b.retrieved_at AS newer_at
  FROM files a JOIN files b ON a.feed = b.feed AND a.file_name <> b.file_name
   AND b.retrieved_at > a.retrieved_at AND b.first_batch_id < a.first_batch_id
), best AS (
  SELECT file_name, arg_max(newer_file, (newer_at, newer_file)) AS superseded_by
  FROM newer GROUP BY file_name
)
SELECT f.file_name, f.feed, f.retrieved_at, f.first_batch_id, b.superseded_by, f.line_count
FROM files f JOIN best b USING (file_name)
"""

LANDING_DUPLICATES_SQL = """
WITH per_line AS (
  SELECT file_name, line_number, count(*) AS copies,
         count(DISTINCT (retrieved_at, OBJECTID, Station_name, Station_address, Operator, Number_of_plugs,
                         Charger_Type, Charger_rating, Latitude, Longitude, LGANAME, PCODE, Source)) AS versions
  FROM site_records GROUP BY file_name, line_number
), batches AS (
  SELECT file_name, count(DISTINCT batch_id) AS batch_count FROM site_records GROUP BY file_name
)
SELECT p.file_name, sum(copies)::BIGINT AS landed_rows, count(*) AS distinct_lines,
       (sum(copies) - count(*))::BIGINT AS extra_copies, b.batch_count,
       count(*) FILTER (WHERE versions > 1) AS conflicting_lines
FROM per_line p JOIN batches b USING (file_name)
GROUP BY p.file_name, b.batch_count
"""
