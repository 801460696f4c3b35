"""Gold summaries of assigned sites, population rates and reconciliation.

Every summary is one hash aggregate with map-side partial aggregation, so
even an operator label holding a large share of rows is combined before the
shuffle. Distinct counts are computed from the rows of each group, never
summed from finer summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.numbers import round_half_away, safe_div
from ..sources.tables import ValidationError

REGION_KEYS = ["sa4_code", "sa4_name", "gcc_code", "gcc_name"]
REGION_SUMMARY_COLUMNS = [
    "sa4_code", "sa4_name", "gcc_code", "gcc_name", "sa4_area_sqkm", "charging_location_count",
    "total_plug_count", "avg_plugs_per_location", "operator_count", "avg_charger_power_kw",
    "max_charger_power_kw", "locations_per_1000_sqkm", "fallback_location_count",
]
RATE_COLUMNS = REGION_SUMMARY_COLUMNS + [
    "resident_population", "population_year", "population_reference_date", "population_geography",
    "existing_charging_location_count", "existing_dc_location_count",
    "locations_per_10000_residents", "dc_locations_per_10000_residents",
]


def assigned(enriched: DataFrame) -> DataFrame:
    """Enriched sites that received a region (upcoming sites included)."""
    return enriched.filter(F.col("sa4_code").isNotNull())


def is_existing():
    """Existing site: status known and not upcoming (null status is not existing)."""
    return F.coalesce(F.col("is_upcoming") == F.lit(False), F.lit(False))


def is_dc():
    return F.coalesce(F.col("charger_type") == F.lit("DC"), F.lit(False))


def exact_mean_2dp(c: str):
    """Mean rounded to 2 places, halves away from zero, computed in decimal
    arithmetic so the rounding sees the exact mean of the written values
    (a floating-point sum could land either side of a half)."""
    return F.round(F.try_avg(F.col(c).try_cast("decimal(38,9)")), 2).cast("double")


def core_metrics() -> list:
    """Site count, plug total, mean plugs and power (2 places), max power."""
    return [
        F.count(F.lit(1)).alias("charging_location_count"),
        F.sum("number_of_plugs").cast("long").alias("total_plug_count"),
        exact_mean_2dp("number_of_plugs").alias("avg_plugs_per_location"),
        exact_mean_2dp("charger_power_kw").alias("avg_charger_power_kw"),
        F.max("charger_power_kw").alias("max_charger_power_kw"),
    ]


def fallback_count():
    return F.count_if(F.col("sa4_match_method") == config.METHOD_FALLBACK).alias("fallback_location_count")


def region_aggregates(enriched: DataFrame) -> DataFrame:
    """Region summary plus existing and existing-DC counts in one pass."""
    df = assigned(enriched).groupBy(*REGION_KEYS).agg(
        F.max("sa4_area_sqkm").alias("sa4_area_sqkm"),
        *core_metrics(),
        F.count_distinct("operator_standardised").alias("operator_count"),
        fallback_count(),
        F.count_if(is_existing()).alias("existing_charging_location_count"),
        F.count_if(is_existing() & is_dc()).alias("existing_dc_location_count"),
    )
    density = round_half_away(safe_div(F.col("charging_location_count") * F.lit(1000.0), F.col("sa4_area_sqkm")), 2)
    return df.withColumn("locations_per_1000_sqkm", density)


def region_summary(enriched: DataFrame) -> DataFrame:
    return region_aggregates(enriched).select(*REGION_SUMMARY_COLUMNS)


def group_summary(enriched: DataFrame) -> DataFrame:
    df = assigned(enriched).groupBy("gcc_code", "gcc_name").agg(
        *core_metrics(),
        F.count_distinct("operator_standardised").alias("operator_count"),
        F.count_distinct("sa4_code").alias("sa4_count"),
        fallback_count(),
    )
    return df.select(
        "gcc_code", "gcc_name", "charging_location_count", "total_plug_count",
        "avg_plugs_per_location", "operator_count", "avg_charger_power_kw",
        "max_charger_power_kw", "sa4_count", "fallback_location_count",
    )


def operator_summary(enriched: DataFrame) -> DataFrame:
    df = assigned(enriched).filter(F.col("operator_standardised").isNotNull()) \
        .groupBy(F.col("operator_standardised").alias("operator_name")).agg(
            *core_metrics(),
            F.count_distinct("sa4_code").alias("sa4_coverage_count"),
            F.count_distinct("gcc_code").alias("gcc_coverage_count"),
        )
    return df.select(
        "operator_name", "charging_location_count", "total_plug_count", "avg_plugs_per_location",
        "sa4_coverage_count", "gcc_coverage_count", "avg_charger_power_kw", "max_charger_power_kw",
    )


def type_summary(enriched: DataFrame) -> DataFrame:
    df = assigned(enriched).groupBy(
        F.coalesce(F.col("charger_type"), F.lit("Unknown")).alias("charger_type")).agg(
        *core_metrics(),
        F.count_distinct("sa4_code").alias("sa4_coverage_count"),
    )
    return df.select(
        "charger_type", "charging_location_count", "total_plug_count", "avg_plugs_per_location",
        "avg_charger_power_kw", "max_charger_power_kw", "sa4_coverage_count",
    )


def region_population_rates(enriched: DataFrame, population: DataFrame, strict: bool = True) -> DataFrame:
    """Region summary joined one-to-one to population, with existing and
    existing-DC sites per 10,000 residents (unrounded)."""
    regions = region_aggregates(enriched)
    if strict:
        keys = population.groupBy("sa4_code").agg(
            F.count(F.lit(1)).alias("n"), F.min("resident_population").alias("pmin"))
        chk = regions.select("sa4_code").join(keys, "sa4_code", "left").agg(
            F.count_if(F.col("n").isNull() | ~(F.col("pmin") > 0)).alias("lacking"),
            F.count_if(F.col("n") > 1).alias("dups"),
        ).first()
        if chk["lacking"] or chk["dups"]:
            raise ValidationError(
                f"population join incomplete: {chk['lacking']} regions lack a positive "
                f"population, {chk['dups']} have repeated keys")
    pop = population.drop("sa4_name")
    df = regions.join(pop, "sa4_code", "inner")
    return df.withColumns({
        "locations_per_10000_residents": safe_div(
            F.col("existing_charging_location_count") * F.lit(10000.0), F.col("resident_population")),
        "dc_locations_per_10000_residents": safe_div(
            F.col("existing_dc_location_count") * F.lit(10000.0), F.col("resident_population")),
    }).select(*RATE_COLUMNS)


def reconcile_gold(silver_rows: DataFrame, regions: DataFrame, enriched: DataFrame,
                   region_sum: DataFrame, group_sum: DataFrame, type_sum: DataFrame) -> DataFrame:
    """One row of reconciliation counts; ok when every Gold total (except
    operators) equals the assigned-site count.

    Each input contributes one tagged column to a union that is aggregated
    once, so no one-row frames need to be joined.
    """
    def tagged(df, **cols):
        names = ["silver_rows", "region_rows", "enriched_rows", "gold_sa4_locations",
                 "gold_gcc_locations", "gold_type_locations", "fallback_count"]
        return df.select(*[(cols[n] if n in cols else F.lit(None).cast("long")).cast("long").alias(n)
                           for n in names])
    one = F.lit(1)
    u = (tagged(silver_rows, silver_rows=one)
         .unionByName(tagged(regions, region_rows=one))
         .unionByName(tagged(assigned(enriched), enriched_rows=one))
         .unionByName(tagged(region_sum, gold_sa4_locations=F.col("charging_location_count"),
                             fallback_count=F.col("fallback_location_count")))
         .unionByName(tagged(group_sum, gold_gcc_locations=F.col("charging_location_count")))
         .unionByName(tagged(type_sum, gold_type_locations=F.col("charging_location_count"))))
    names = u.columns
    row = u.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in names])
    ok = ((F.col("enriched_rows") == F.col("gold_sa4_locations"))
          & (F.col("enriched_rows") == F.col("gold_gcc_locations"))
          & (F.col("enriched_rows") == F.col("gold_type_locations")))
    return row.withColumn("ok", ok)


def duplicate_keys(region_sum: DataFrame, group_sum: DataFrame) -> DataFrame:
    """Key values occurring more than once in the region and group tables."""
    a = region_sum.groupBy(F.col("sa4_code").alias("key_value")).count() \
        .withColumn("table_name", F.lit("sa4_ev_summary"))
    b = group_sum.groupBy(F.col("gcc_code").alias("key_value")).count() \
        .withColumn("table_name", F.lit("gcc_ev_summary"))
    u = a.unionByName(b).filter(F.col("count") > 1)
    return u.select("table_name", "key_value", F.col("count").alias("copies"))


def baseline_rankings(region_sum: DataFrame, operator_sum: DataFrame) -> DataFrame:
    """Static Gold rankings: value descending, ties by key ascending."""
    parts = [
        region_sum.select(F.lit("regions_by_density").alias("ranking"), F.col("sa4_code").alias("key_value"),
                          F.col("sa4_name").alias("label"), F.col("locations_per_1000_sqkm").cast("double").alias("value")),
        region_sum.select(F.lit("regions_by_sites").alias("ranking"), F.col("sa4_code").alias("key_value"),
                          F.col("sa4_name").alias("label"), F.col("charging_location_count").cast("double").alias("value")),
        operator_sum.select(F.lit("operators_by_coverage").alias("ranking"), F.col("operator_name").alias("key_value"),
                            F.col("operator_name").alias("label"), F.col("sa4_coverage_count").cast("double").alias("value")),
        operator_sum.select(F.lit("operators_by_sites").alias("ranking"), F.col("operator_name").alias("key_value"),
                            F.col("operator_name").alias("label"), F.col("charging_location_count").cast("double").alias("value")),
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    w = Window.partitionBy("ranking").orderBy(F.desc_nulls_last("value"), F.asc("key_value"))
    return u.withColumn("position", F.row_number().over(w).cast("int")).select(
        "ranking", "position", "key_value", "label", "value")


def _fact_sql() -> str:
    """DuckDB CTEs ending in `fact`: assigned current sites with the cleaned
    values the summaries read (built from the rule SQL of each step)."""
    from .cleaning import CLEAN_TEXT_FIELDS_SQL, PARSE_CHARGER_FIELDS_SQL, VALIDATE_PLUGS_SQL
    from .spatial import ASSIGN_REGIONS_SQL
    return f"""
WITH a AS ({ASSIGN_REGIONS_SQL}), pl AS ({VALIDATE_PLUGS_SQL}), tx AS ({CLEAN_TEXT_FIELDS_SQL}),
ch AS ({PARSE_CHARGER_FIELDS_SQL}),
fact AS (
  SELECT a.*, pl.number_of_plugs, tx.operator_standardised, ch.charger_power_kw, ch.charger_type, ch.is_upcoming
  FROM a JOIN pl USING (file_name, line_number) JOIN tx USING (file_name, line_number)
  JOIN ch USING (file_name, line_number) WHERE a.sa4_code IS NOT NULL
)"""


def _r2(x: str) -> str:
    """Round half away from zero on the shortest decimal text of a double."""
    return f"round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE"


def _mean2(x: str) -> str:
    """Exact mean of non-negative values with up to six decimals, rounded to
    two places half up, in integer arithmetic."""
    s = f"sum(CAST(round({x} * 1000000) AS HUGEINT))"
    n = f"count({x})"
    return f"CASE WHEN {n} > 0 THEN (({s} * 200 + {n} * 1000000) // ({n} * 2000000)) / 100.0 END"


_CORE_SQL = (f"count(*) AS charging_location_count, sum(number_of_plugs)::BIGINT AS total_plug_count, "
             f"{_mean2('number_of_plugs')} AS avg_plugs_per_location")
_POWER_SQL = (f"{_mean2('charger_power_kw')} AS avg_charger_power_kw, "
              f"max(charger_power_kw) AS max_charger_power_kw")

# Expected-result SQL (DuckDB dialect) for the four Gold summaries.
REGION_SUMMARY_SQL = _fact_sql() + f"""
SELECT sa4_code, sa4_name, gcc_code, gcc_name, max(sa4_area_sqkm) AS sa4_area_sqkm, {_CORE_SQL},
       count(DISTINCT operator_standardised) AS operator_count, {_POWER_SQL},
       {_r2('count(*) * 1000.0 / max(sa4_area_sqkm)')} AS locations_per_1000_sqkm,
       count(*) FILTER (WHERE sa4_match_method = 'nearest_fallback') AS fallback_location_count
FROM fact GROUP BY sa4_code, sa4_name, gcc_code, gcc_name
"""

GROUP_SUMMARY_SQL = _fact_sql() + f"""
SELECT gcc_code, gcc_name, {_CORE_SQL}, count(DISTINCT operator_standardised) AS operator_count, {_POWER_SQL},
       count(DISTINCT sa4_code) AS sa4_count,
       count(*) FILTER (WHERE sa4_match_method = 'nearest_fallback') AS fallback_location_count
FROM fact GROUP BY gcc_code, gcc_name
"""

OPERATOR_SUMMARY_SQL = _fact_sql() + f"""
SELECT operator_standardised AS operator_name, {_CORE_SQL}, count(DISTINCT sa4_code) AS sa4_coverage_count,
       count(DISTINCT gcc_code) AS gcc_coverage_count, {_POWER_SQL}
FROM fact WHERE operator_standardised IS NOT NULL GROUP BY operator_standardised
"""

TYPE_SUMMARY_SQL = _fact_sql() + f"""
SELECT coalesce(charger_type, 'Unknown') AS charger_type, {_CORE_SQL}, {_POWER_SQL},
       count(DISTINCT sa4_code) AS sa4_coverage_count
FROM fact GROUP BY coalesce(charger_type, 'Unknown')
"""

# Expected-result SQL (DuckDB dialect) for the region table with population.
def _with_population(sql: str) -> str:
    from .population import _population_sql
    extra = _population_sql().strip()
    assert extra.startswith("WITH ")
    return sql.replace("WITH ", extra + ",\n", 1)


REGION_POPULATION_RATES_SQL = REGION_SUMMARY_SQL.replace(
    "\nSELECT sa4_code, sa4_name, gcc_code, gcc_name, max(sa4_area_sqkm)",
    "\n, summary AS (SELECT sa4_code, sa4_name, gcc_code, gcc_name, max(sa4_area_sqkm)", 1).rstrip() + """)
, counts AS (
  SELECT sa4_code, count(*) FILTER (WHERE is_upcoming = false) AS existing_charging_location_count,
         count(*) FILTER (WHERE is_upcoming = false AND charger_type = 'DC') AS existing_dc_location_count
  FROM fact GROUP BY sa4_code
)
SELECT s.*, p.resident_population, p.population_year, p.population_reference_date, p.population_geography,
       c.existing_charging_location_count, c.existing_dc_location_count,
       c.existing_charging_location_count * 10000.0 / nullif(p.resident_population, 0) AS locations_per_10000_residents,
       c.existing_dc_location_count * 10000.0 / nullif(p.resident_population, 0) AS dc_locations_per_10000_residents
FROM summary s JOIN pop p USING (sa4_code) JOIN counts c USING (sa4_code)
"""
REGION_POPULATION_RATES_SQL = _with_population(REGION_POPULATION_RATES_SQL)
