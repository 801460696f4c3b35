"""Changes between consecutive monthly snapshot files of each feed.

Registry sites carry no key, so a site is identified by its cleaned station
name and address, compared case-insensitively. Several lines may share an
identity (or have none), so identities are counted, never reduced to one
line: what a file has more of than the one before is new, what it has less of
is gone. Each line meets only its own group's count, never other lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .gold import is_dc, is_existing
from .snapshot import feed_of, month_of

ATTRIBUTES = ["operator", "number_of_plugs", "charger_type", "charger_rating_raw", "latitude", "longitude"]


def _identity() -> list:
    return [F.lower(F.coalesce("station_name", F.lit(""))).alias("site_name"),
            F.lower(F.coalesce("station_address", F.lit(""))).alias("site_address")]


def consecutive_files(files: DataFrame) -> DataFrame:
    """Each file with its feed, month, and the files before and after it by month."""
    order = Window.partitionBy("feed").orderBy("month", "file_name")
    files = files.select("file_name", feed_of(F.col("file_name")).alias("feed"), month_of(F.col("file_name")).alias("month")).distinct()
    return files.withColumn("previous_file", F.lag("file_name").over(order)) \
        .withColumn("next_file", F.lead("file_name").over(order)).withColumn("next_month", F.lead("month").over(order))


def snapshot_changes(sites: DataFrame) -> DataFrame:
    """Per feed and file: sites added, removed, changed and unchanged
    relative to the feed's previous monthly file."""
    files = consecutive_files(sites)
    # Null flags keep (x, null) and (null, x) apart, which the hash alone does not.
    attributes = F.xxhash64(*ATTRIBUTES, *[F.col(c).isNull() for c in ATTRIBUTES])
    counts = sites.select("file_name", *_identity(), attributes.alias("attributes")) \
        .groupBy("file_name", "site_name", "site_address", "attributes").count().join(files, "file_name")
    now = counts.where("previous_file is not null").select(
        "feed", "previous_file", "file_name", "site_name", "site_address", "attributes",
        F.col("count").alias("now"), F.lit(0).cast("long").alias("before"))
    before = counts.where("next_file is not null").select(
        "feed", F.col("file_name").alias("previous_file"), F.col("next_file").alias("file_name"), "site_name", "site_address",
        "attributes", F.lit(0).cast("long").alias("now"), F.col("count").alias("before"))
    pair = ["feed", "previous_file", "file_name"]
    alike = now.unionByName(before).groupBy(*pair, "site_name", "site_address", "attributes") \
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    sites_of = alike.groupBy(*pair, "site_name", "site_address").agg(
        F.sum("now").alias("now"), F.sum("before").alias("before"), F.sum(F.least("now", "before")).alias("same"))
    kept = F.least("now", "before")
    return sites_of.groupBy(*pair).agg(
        F.sum("before").alias("sites_previous"), F.sum("now").alias("sites_current"),
        F.sum(F.col("now") - kept).alias("added"), F.sum(F.col("before") - kept).alias("removed"),
        F.sum(kept - F.col("same")).alias("changed"), F.sum("same").alias("unchanged"))


def upcoming_outcomes(sites: DataFrame) -> DataFrame:
    """What became of every announced site: opened, still pending or withdrawn.

    A site is a feed, name and address; lines with neither name nor address
    cannot be followed. It opened in the first month after its announcement
    that lists it as existing only.
    """
    site = ["feed", "site_name", "site_address"]
    months = sites.select(feed_of(F.col("file_name")).alias("feed"), month_of(F.col("file_name")).alias("month"),
                          *_identity(), "is_upcoming")
    last = months.groupBy("feed").agg(F.max("month").alias("last_month"))
    months = months.where("site_name != '' or site_address != ''").groupBy(*site, "month").agg(
        F.max(F.coalesce("is_upcoming", F.lit(False))).alias("announced"),
        F.max(F.coalesce(~F.col("is_upcoming"), F.lit(False))).alias("existing"))
    announced = F.min(F.when(F.col("announced"), F.col("month"))).over(Window.partitionBy(*site))
    found = months.withColumn("announced_month", announced).where("announced_month is not null") \
        .groupBy(*site, "announced_month").agg(
            F.min(F.when((F.col("month") > F.col("announced_month")) & F.col("existing") & ~F.col("announced"), F.col("month")))
            .alias("opened_month"), F.max("month").alias("seen")).join(last, "feed")

    def number(month: str):
        return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 5, 2).cast("int")

    outcome = F.when(F.col("opened_month").isNotNull(), "opened").when(F.col("seen") == F.col("last_month"), "pending") \
        .otherwise("withdrawn")
    return found.select("feed", F.col("site_name").alias("station_name"), F.col("site_address").alias("station_address"),
                        "announced_month", "opened_month",
                        (number("opened_month") - number("announced_month")).alias("months_to_open"), outcome.alias("outcome"))


def region_site_changes(enriched: DataFrame, records: DataFrame, regions: DataFrame) -> DataFrame:
    """Existing and DC sites gained and lost per month and region.

    Every monthly file is compared with the one before it of the same feed. A
    region has a row in each month that has such a pair, with zeros where
    nothing changed. `enriched` holds the assigned sites of all files.
    """
    files = consecutive_files(records)
    existing = enriched.where(F.col("sa4_code").isNotNull() & is_existing())
    counts = existing.select("file_name", "sa4_code", *_identity(), is_dc().alias("dc")) \
        .groupBy("file_name", "sa4_code", "site_name", "site_address") \
        .agg(F.count(F.lit(1)).alias("existing"), F.count_if("dc").alias("dc")).join(files, "file_name")
    key = ["feed", "sa4_code", "site_name", "site_address"]
    now = counts.where("previous_file is not null").select("month", *key, "existing", "dc")
    before = counts.where("next_file is not null").select(
        F.col("next_month").alias("month"), *key, (-F.col("existing")).alias("existing"), (-F.col("dc")).alias("dc"))
    change = now.unionByName(before).groupBy("month", *key).agg(F.sum("existing").alias("existing"), F.sum("dc").alias("dc"))
    measures = [F.sum(F.greatest(sign * F.col(c), F.lit(0))).alias(f"{c}_{name}")
                for c in ("existing", "dc") for name, sign in (("gained", 1), ("lost", -1))]
    codes = [r[0] for r in regions.select("sa4_code").distinct().collect()]     # a few dozen study regions
    grid = files.where("previous_file is not null").select("month").distinct() \
        .withColumn("sa4_code", F.explode(F.array(*map(F.lit, codes)).cast("array<string>")))
    return grid.join(change.groupBy("month", "sa4_code").agg(*measures), ["month", "sa4_code"], "left") \
        .fillna(0, ["existing_gained", "existing_lost", "dc_gained", "dc_lost"])
