"""Profiles and audits of landed and Silver site tables.

Each profile is one aggregate pass (or a group-by on the values being
counted) whose partial aggregates combine on the map side; results are
unpivoted into one row per column or check afterwards.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from ..functions.rows import attach
from ..functions.text import strip_ws
from ..sources.tables import SOURCE_COLUMNS
from .cleaning import FLAG_COLUMNS, row_rules


def _stack(row: DataFrame, items: list, names: tuple) -> DataFrame:
    """Unpivot one aggregate row into rows of structs named `names`."""
    arr = F.array(*[F.struct(*[v.alias(n) for v, n in zip(item, names)]) for item in items])
    return row.select(F.explode(arr).alias("_s")).select(*[f"_s.{n}" for n in names])


def null_profile(records: DataFrame) -> DataFrame:
    cols = records.columns
    row = records.agg(F.count(F.lit(1)).alias("_rows"),
                      *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    items = [(F.lit(i + 1), F.lit(c), F.col("_rows"), F.col(f"_n{i}"),
              F.try_divide(F.col(f"_n{i}") * 100.0, F.col("_rows").cast("double"))) for i, c in enumerate(cols)]
    out = _stack(row, items, ("position", "column_name", "rows", "null_count", "null_pct"))
    return out.withColumn("position", F.col("position").cast("int"))


def missingness_patterns(records: DataFrame, columns: list = SOURCE_COLUMNS) -> DataFrame:
    nulls = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull())
    g = records.select(nulls.alias("null_columns")).groupBy("null_columns").agg(F.count(F.lit(1)).alias("row_count"))
    return g.select("null_columns", F.size("null_columns").cast("int").alias("null_column_count"), "row_count")


def duplicate_rows(records: DataFrame, columns: list = SOURCE_COLUMNS) -> DataFrame:
    def scope(name, cols):
        # 128 bits of hashes stand for a row, so a task keeps no texts. Null flags tell (x, null) from (null, x).
        cells = [F.col(c) for c in cols] + [F.col(c).isNull() for c in cols]
        g = records.groupBy(*[F.xxhash64(F.lit(seed), *cells).alias(f"_h{seed}") for seed in (1, 2)]).agg(F.count(F.lit(1)).alias("_c"))
        return g.agg(F.sum("_c").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")) \
            .select(F.lit(name).alias("scope"), "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"))
    return scope("all_columns", records.columns).unionByName(scope("source_columns", columns))


NUMERIC_COLUMNS = ["number_of_plugs", "charger_power_kw", "charger_power_max_kw", "latitude", "longitude",
                   "coordinate_record_count"]


def exact_quantiles(long: DataFrame, group: str, value: str, probs: list[float]) -> DataFrame:
    """Exact quantiles per group with linear interpolation at p * (n - 1).

    No group's values are gathered in one place: values are reduced to
    (group, value, count), sorted across partitions, and given cumulative
    counts from per-partition offsets; the order statistics each quantile
    needs are then found with a join on the group against a small table of
    target ranks. Returns (group, p, q). `group` should have few values (the
    callers use column names): the broadcast offset table has at most
    partitions + groups rows and the target table groups * len(probs) rows.
    """
    counts = long.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    s = counts.orderBy(group, value).withColumn("_id", F.monotonically_increasing_id())
    s = s.withColumn("_pid", F.shiftright(F.col("_id"), 33))
    seg = s.groupBy("_pid", group).agg(F.sum("_c").alias("_seg"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.withColumn("_off", F.coalesce(F.sum("_seg").over(before), F.lit(0)))
    within = Window.partitionBy("_pid", group).orderBy("_id").rowsBetween(Window.unboundedPreceding, 0)
    ranked = s.join(F.broadcast(seg.select("_pid", group, "_off")), ["_pid", group]) \
        .withColumn("_hi", F.col("_off") + F.sum("_c").over(within)) \
        .withColumn("_lo", F.col("_hi") - F.col("_c"))
    n = counts.groupBy(group).agg(F.sum("_c").alias("_n"))
    targets = n.select(group, "_n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
    targets = targets.withColumn("_h", F.col("p") * (F.col("_n") - 1))
    targets = targets.withColumns({"_r0": F.floor("_h"), "_r1": F.ceil("_h")})

    def at(rank_col, name):
        t = targets.select(group, "p", F.col(rank_col).alias("_r"))
        j = ranked.join(F.broadcast(t), group).filter((F.col("_r") >= F.col("_lo")) & (F.col("_r") < F.col("_hi")))
        return j.select(group, "p", F.col(value).alias(name))
    out = targets.join(at("_r0", "_v0"), [group, "p"]).join(at("_r1", "_v1"), [group, "p"])
    q = F.col("_v0") + (F.col("_h") - F.col("_r0")) * (F.col("_v1") - F.col("_v0"))
    return out.select(group, "p", q.alias("q"))


NUMERIC_COLUMNS = ["number_of_plugs", "charger_power_kw", "charger_power_max_kw", "latitude", "longitude",
                   "coordinate_record_count"]


def numeric_profile(sites: DataFrame, columns: list = NUMERIC_COLUMNS) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per column.

    Moments come from one aggregate pass; quartiles from `exact_quantiles`,
    which never holds a column's distinct values in one task.
    """
    def finite(c):
        v = F.col(c).cast("double")
        return F.when(~F.isnan(v) & (F.abs(v) != float("inf")), v)
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), finite(c).alias("v")) for c in columns])
    long = sites.select(F.explode(arr).alias("_x")).select("_x.column_name", "_x.v").filter(F.col("v").isNotNull())
    stats = long.groupBy("column_name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    q = exact_quantiles(long, "column_name", "v", [0.25, 0.5, 0.75]).groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(name)
          for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))])
    names = sites.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(stats, "column_name", "left").join(q, "column_name", "left")
    return out.select("column_name", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
                      "mean", "std", "min", "q25", "q50", "q75", "max")


VALUE_COUNT_COLUMNS = ["operator_standardised", "charger_type", "charger_rating_raw", "lga_name", "postcode", "source"]


def value_counts(sites: DataFrame, columns: list = VALUE_COUNT_COLUMNS) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    g = sites.select(F.explode(arr).alias("_v")).groupBy("_v.column_name", "_v.value") \
        .agg(F.count(F.lit(1)).alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy("column_name"))
    return g.select("column_name", "value", "row_count", (F.col("row_count") / total).alias("share"))


def histogram(sites: DataFrame, column: str = "number_of_plugs", bins: int = 20) -> DataFrame:
    """Equal-width bins over the non-null values; the last bin holds the max."""
    v = F.col(column).cast("double")
    vals = sites.select(v.alias("v")).filter(F.col("v").isNotNull())
    stats = vals.agg(F.min("v").alias("a"), F.max("v").alias("b"))
    same = F.col("a") == F.col("b")
    stats = stats.select(F.when(same, F.col("a") - 0.5).otherwise(F.col("a")).alias("lo"),
                         F.when(same, F.col("b") + 0.5).otherwise(F.col("b")).alias("hi"))
    stats = stats.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    grid = stats.select("lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    grid = grid.select("bin", (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_start"),
                       F.when(F.col("bin") == bins - 1, F.col("lo") + bins * F.col("w"))
                       .otherwise(F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_end"))
    j = attach(vals, stats)
    raw = F.least(F.greatest(F.floor((F.col("v") - F.col("lo")) / F.col("w")), F.lit(0)), F.lit(bins - 1)).cast("int")
    # Move values that floating-point division put across an edge back into
    # the bin whose [start, end) holds them.
    start = F.col("lo") + raw * F.col("w")
    end = F.col("lo") + (raw + 1) * F.col("w")
    b = (F.when((F.col("v") < start) & (raw > 0), raw - 1)
         .when((F.col("v") >= end) & (raw < bins - 1), raw + 1).otherwise(raw))
    counts = j.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("site_count"))
    out = grid.join(counts, "bin", "left")
    return out.select(F.col("bin").cast("int"), "bin_start", "bin_end",
                      F.coalesce(F.col("site_count"), F.lit(0)).cast("long").alias("site_count"))


def cardinality_profile(tables: dict) -> DataFrame:
    """Non-null and exact distinct counts for every column of each table."""
    out = None
    for name, df in tables.items():
        cols = [c for c in df.columns if c != "geometry"]
        row = df.agg(*[F.count(F.col(c)).alias(f"nn{i}") for i, c in enumerate(cols)],
                     *[F.count_distinct(F.col(c)).alias(f"d{i}") for i, c in enumerate(cols)])
        part = _stack(row, [(F.lit(name), F.lit(c), F.col(f"nn{i}"), F.col(f"d{i}")) for i, c in enumerate(cols)],
                      ("table_name", "column_name", "non_null", "distinct_count"))
        out = part if out is None else out.unionByName(part)
    return out


def colocation_summary(sites: DataFrame) -> DataFrame:
    rep = sites.filter(F.col("repeated_coordinate"))

    def joined(c, numeric=False):
        s = F.array_sort(F.collect_set(c))
        if numeric:
            s = F.transform(s, lambda x: x.cast("string"))
        return F.array_join(s, ", ")
    return rep.groupBy("file_name", "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("record_count"),
        joined("operator").alias("operators"),
        joined("number_of_plugs", numeric=True).alias("plug_counts"),
        joined("charger_type").alias("charger_types"))


@pandas_udf(StringType())
def casefold(s: pd.Series) -> pd.Series:
    """Unicode case folding (a per-value helper over distinct labels only)."""
    return s.map(lambda v: v.casefold() if isinstance(v, str) else None)


def case_variants(sites: DataFrame, columns: tuple = ("operator", "lga_name")) -> DataFrame:
    """Labels that differ only by case. Labels are first reduced to their
    distinct values with counts, so folding runs once per distinct label."""
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    labels = sites.select(F.explode(arr).alias("_v")).select("_v.column_name", "_v.value") \
        .filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    labels = labels.withColumn("folded", casefold(F.col("value")))
    g = labels.groupBy("column_name", "folded").agg(
        F.array_sort(F.collect_list("value")).alias("variants"), F.sum("n").alias("row_count"))
    g = g.withColumn("variant_count", F.size("variants").cast("int")).filter(F.col("variant_count") > 1)
    return g.select("column_name", "folded", "variants", "variant_count", F.col("row_count").cast("long"))


def quality_summary(sites: DataFrame) -> DataFrame:
    missing = {"missing_station_name": "station_name", "missing_station_address": "station_address",
               "missing_operator": "operator"}
    row = sites.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(f)).alias(f) for f in FLAG_COLUMNS],
                    *[F.count_if(F.col(c).isNull() | (F.col(c) == "")).alias(k) for k, c in missing.items()])
    names = FLAG_COLUMNS + list(missing)
    items = [(F.lit(n), F.col(n), F.try_divide(F.col(n).cast("double"), F.col("_rows").cast("double"))) for n in names]
    return _stack(row, items, ("check", "row_count", "share"))


def format_audit(lines: DataFrame) -> DataFrame:
    """Stray commas, postcodes that are not four digits, unparsed ratings.

    The address is judged as landed; cleaning stores its result under the
    same name, so the landed one is kept beside it.
    """
    rules = row_rules(lines.withColumn("landed_address", F.col("Station_address")))
    landed = F.col("landed_address")
    addr = strip_ws(landed)
    pc = F.col("PCODE")
    checks = {
        "address_stray_comma": (addr.startswith(",") | addr.endswith(","), landed),
        "postcode_not_four_digits": (pc.isNotNull() & ~strip_ws(pc).rlike("^[0-9]{4}$"), pc),
        "rating_unparsed": (F.col("charger_rating_needs_review"), F.col("Charger_rating")),
    }
    arr = F.array(*[F.struct(F.lit(k).alias("check"), F.coalesce(cond, F.lit(False)).alias("fail"),
                             raw.alias("raw")) for k, (cond, raw) in checks.items()])
    long = rules.select(F.explode(arr).alias("_c")).select("_c.check", "_c.fail", "_c.raw")
    g = long.groupBy("check").agg(F.count_if("fail").alias("row_count"),
                                  F.count_distinct(F.when(F.col("fail"), F.col("raw"))).alias("distinct_values"))
    return g.select("check", F.col("row_count").cast("long"), F.col("distinct_values").cast("long"))


def coordinate_audit(sites: DataFrame) -> DataFrame:
    lat, lon = F.col("latitude"), F.col("longitude")
    valid = ~F.col("coordinate_invalid")
    return sites.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lat.isNull()).alias("missing_latitude"),
        F.count_if(lon.isNull()).alias("missing_longitude"),
        F.count_if(lat.isNotNull() & lon.isNotNull()
                   & (~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0))).alias("out_of_range"),
        F.count_if((lat == 0) & (lon == 0)).alias("zero_zero"),
        F.count_if(F.col("coordinate_direction_suspicious")).alias("suspicious"),
        F.min(F.when(valid, lat)).alias("min_latitude"), F.max(F.when(valid, lat)).alias("max_latitude"),
        F.min(F.when(valid, lon)).alias("min_longitude"), F.max(F.when(valid, lon)).alias("max_longitude"),
    )


def top_records(sites: DataFrame, k: int = 20) -> DataFrame:
    """Top-k highest simple power and top-k plug outliers (ties by line)."""
    def top(name, flt, value):
        order = [F.desc(value), F.asc("file_name"), F.asc("line_number")]
        t = sites.filter(flt).orderBy(*order).limit(k)
        # The window sees at most k rows, those left after the limit.
        return t.select(F.lit(name).alias("list"), F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                        "file_name", "line_number", "station_name", "operator_standardised",
                        F.col(value).cast("double").alias("value"))
    return top("highest_power", F.col("charger_power_kw").isNotNull(), "charger_power_kw").unionByName(
        top("plug_outliers", F.col("number_of_plugs_high_outlier"), "number_of_plugs"))


def approx_distinct_operators(enriched: DataFrame, precision: int = 14) -> DataFrame:
    """Distinct operators per region from a HyperLogLog sketch, which is exact for small counts."""
    a = enriched.filter(F.col("sa4_code").isNotNull())
    label = F.concat(F.lit("="), "operator_standardised")      # a sketch leaves out empty strings, but a blank label counts
    return a.groupBy("sa4_code").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(label, precision)), F.lit(0)).cast("long")
        .alias("approx_operator_count"),
        F.count(F.lit(1)).alias("exact_site_count"))


def approx_plug_quantiles(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quartiles per region; values are observed counts."""
    a = enriched.filter(F.col("sa4_code").isNotNull() & F.col("number_of_plugs").isNotNull())
    q = F.percentile_approx("number_of_plugs", [0.25, 0.5, 0.75], accuracy)
    g = a.groupBy("sa4_code").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("sa4_code", "n", F.col("q")[0].cast("long").alias("q25"),
                    F.col("q")[1].cast("long").alias("q50"), F.col("q")[2].cast("long").alias("q75"))


# Expected-result SQL (DuckDB dialect) for the landed-table profiles.
NULL_PROFILE_SQL = """
SELECT position::INTEGER AS position, column_name, rows, null_count, 100.0 * null_count / rows AS null_pct FROM (
SELECT 1 AS position, 'batch_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE batch_id IS NULL) AS null_count FROM site_records
UNION ALL SELECT 2 AS position, 'file_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE file_name IS NULL) AS null_count FROM site_records
UNION ALL SELECT 3 AS position, 'retrieved_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE retrieved_at IS NULL) AS null_count FROM site_records
UNION ALL SELECT 4 AS position, 'line_number' AS column_name, count(*) AS rows, count(*) FILTER (WHERE line_number IS NULL) AS null_count FROM site_records
UNION ALL SELECT 5 AS position, 'OBJECTID' AS column_name, count(*) AS rows, count(*) FILTER (WHERE OBJECTID IS NULL) AS null_count FROM site_records
UNION ALL SELECT 6 AS position, 'Station_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Station_name IS NULL) AS null_count FROM site_records
UNION ALL SELECT 7 AS position, 'Station_address' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Station_address IS NULL) AS null_count FROM site_records
UNION ALL SELECT 8 AS position, 'Operator' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Operator IS NULL) AS null_count FROM site_records
UNION ALL SELECT 9 AS position, 'Number_of_plugs' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Number_of_plugs IS NULL) AS null_count FROM site_records
UNION ALL SELECT 10 AS position, 'Charger_Type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Charger_Type IS NULL) AS null_count FROM site_records
UNION ALL SELECT 11 AS position, 'Charger_rating' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Charger_rating IS NULL) AS null_count FROM site_records
UNION ALL SELECT 12 AS position, 'Latitude' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Latitude IS NULL) AS null_count FROM site_records
UNION ALL SELECT 13 AS position, 'Longitude' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Longitude IS NULL) AS null_count FROM site_records
UNION ALL SELECT 14 AS position, 'LGANAME' AS column_name, count(*) AS rows, count(*) FILTER (WHERE LGANAME IS NULL) AS null_count FROM site_records
UNION ALL SELECT 15 AS position, 'PCODE' AS column_name, count(*) AS rows, count(*) FILTER (WHERE PCODE IS NULL) AS null_count FROM site_records
UNION ALL SELECT 16 AS position, 'Source' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Source IS NULL) AS null_count FROM site_records
)
"""

MISSINGNESS_PATTERNS_SQL = """
SELECT null_columns, len(null_columns)::INTEGER AS null_column_count, count(*) AS row_count
FROM (SELECT list_filter([CASE WHEN OBJECTID IS NULL THEN 'OBJECTID' END, CASE WHEN Station_name IS NULL THEN 'Station_name' END, CASE WHEN Station_address IS NULL THEN 'Station_address' END, CASE WHEN Operator IS NULL THEN 'Operator' END, CASE WHEN Number_of_plugs IS NULL THEN 'Number_of_plugs' END, CASE WHEN Charger_Type IS NULL THEN 'Charger_Type' END, CASE WHEN Charger_rating IS NULL THEN 'Charger_rating' END, CASE WHEN Latitude IS NULL THEN 'Latitude' END, CASE WHEN Longitude IS NULL THEN 'Longitude' END, CASE WHEN LGANAME IS NULL THEN 'LGANAME' END, CASE WHEN PCODE IS NULL THEN 'PCODE' END, CASE WHEN Source IS NULL THEN 'Source' END], lambda x: x IS NOT NULL) AS null_columns FROM site_records)
GROUP BY null_columns
"""

DUPLICATE_ROWS_SQL = """
SELECT 'all_columns' AS scope, (SELECT count(*) FROM site_records) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM site_records)) AS distinct_rows,
       (SELECT count(*) FROM site_records) - (SELECT count(*) FROM (SELECT DISTINCT * FROM site_records)) AS extra_copies
UNION ALL
SELECT 'source_columns', (SELECT count(*) FROM site_records),
       (SELECT count(*) FROM (SELECT DISTINCT OBJECTID, Station_name, Station_address, Operator, Number_of_plugs, Charger_Type, Charger_rating, Latitude, Longitude, LGANAME, PCODE, Source FROM site_records)),
       (SELECT count(*) FROM site_records)
         - (SELECT count(*) FROM (SELECT DISTINCT OBJECTID, Station_name, Station_address, Operator, Number_of_plugs, Charger_Type, Charger_rating, Latitude, Longitude, LGANAME, PCODE, Source FROM site_records))
"""
