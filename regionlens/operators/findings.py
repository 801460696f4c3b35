"""Published findings: focus-region coverage, the group DC gap and the
concentration of the largest operators, plus their dashboard sentences.

Findings use the unfiltered fact only. One-row results are built by
aggregating tagged unions or by joining one-row frames on a constant key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.numbers import round_half_away, safe_div
from ..functions.rows import attach, combine
from .gold import assigned, is_dc, is_existing


def existing_sites(enriched: DataFrame) -> DataFrame:
    """Assigned sites that exist (not upcoming; null status excluded)."""
    return assigned(enriched).filter(is_existing())


def focus_region_coverage(enriched: DataFrame, rates: DataFrame,
                          focus: str = config.FOCUS_REGION) -> DataFrame:
    """Existing DC share and DC per 10,000 residents, focus region vs state."""
    ex = existing_sites(enriched)
    facts = ex.select(
        F.lit(1).alias("site"), is_dc().cast("int").alias("dc"),
        (F.col("sa4_code") == focus).cast("int").alias("focus"),
        F.lit(None).cast("long").alias("pop"))
    pops = rates.select(
        F.lit(0).alias("site"), F.lit(0).alias("dc"),
        (F.col("sa4_code") == focus).cast("int").alias("focus"),
        F.col("resident_population").cast("long").alias("pop"))
    u = facts.unionByName(pops)
    row = u.agg(
        F.sum(F.col("site") * F.col("focus")).cast("long").alias("focus_locations"),
        F.sum(F.col("dc") * F.col("focus")).cast("long").alias("focus_dc"),
        F.sum("site").cast("long").alias("state_locations"),
        F.sum("dc").cast("long").alias("state_dc"),
        F.sum(F.when(F.col("focus") == 1, F.col("pop"))).cast("long").alias("focus_population"),
        F.sum("pop").cast("long").alias("state_population"),
    )
    row = row.withColumns({
        "focus_dc_share": safe_div(F.col("focus_dc"), F.col("focus_locations")),
        "state_dc_share": safe_div(F.col("state_dc"), F.col("state_locations")),
        "focus_dc_per_10000": safe_div(F.col("focus_dc") * 10000.0, F.col("focus_population")),
        "state_dc_per_10000": safe_div(F.col("state_dc") * 10000.0, F.col("state_population")),
    })
    row = row.withColumns({
        "relative_dc_share": safe_div(F.col("focus_dc_share"), F.col("state_dc_share")),
        "relative_dc_per_capita": safe_div(F.col("focus_dc_per_10000"), F.col("state_dc_per_10000")),
    })
    return row.select(
        "focus_locations", "focus_dc", "state_locations", "state_dc", "focus_dc_share",
        "state_dc_share", "relative_dc_share", "focus_population", "state_population",
        "focus_dc_per_10000", "state_dc_per_10000", "relative_dc_per_capita")


def group_share_gap(enriched: DataFrame, metro: str = config.METRO_GROUP_NAME,
                    rest: str = config.REST_GROUP_NAME) -> DataFrame:
    """Existing DC share in the two groups and the gap in percentage points."""
    ex = existing_sites(enriched)
    m = F.col("gcc_name") == metro
    r = F.col("gcc_name") == rest
    row = ex.agg(
        F.count_if(m).alias("sydney_locations"),
        F.count_if(m & is_dc()).alias("sydney_dc"),
        F.count_if(r).alias("rest_locations"),
        F.count_if(r & is_dc()).alias("rest_dc"),
    )
    row = row.withColumns({
        "sydney_dc_share": safe_div(F.col("sydney_dc"), F.col("sydney_locations")),
        "rest_dc_share": safe_div(F.col("rest_dc"), F.col("rest_locations")),
    })
    return row.withColumn(
        "dc_gap_percentage_points", (F.col("sydney_dc_share") - F.col("rest_dc_share")) * 100.0)


def operator_counts(enriched: DataFrame, include_null: bool = True) -> DataFrame:
    ex = existing_sites(enriched)
    if not include_null:
        ex = ex.filter(F.col("operator_standardised").isNotNull())
    return ex.groupBy("operator_standardised").agg(F.count(F.lit(1)).alias("locations"))


def operator_coverage_over_time(enriched: DataFrame) -> DataFrame:
    """Per month and operator: existing sites and distinct regions covered.

    `enriched` carries a `month` column and sites of every monthly file. The
    distinct count is a two-level aggregate: rows are first combined per
    (month, operator, region), map-side before the shuffle, so an operator
    holding most of the sites never lands in one task as raw rows. A null
    operator label is its own group, as in the operator rankings.
    """
    per_region = existing_sites(enriched).groupBy("month", "operator_standardised", "sa4_code") \
        .agg(F.count(F.lit(1)).alias("_n"))
    return per_region.groupBy("month", "operator_standardised").agg(
        F.sum("_n").cast("long").alias("existing_locations"),
        F.count(F.lit(1)).cast("long").alias("regions_covered"))


def top_operators(enriched: DataFrame, k: int = config.TOP_K, include_null: bool = True) -> DataFrame:
    """The k labels with most existing sites; ties by label, null last."""
    order = [F.desc("locations"), F.asc_nulls_last("operator_standardised")]
    top = operator_counts(enriched, include_null).orderBy(*order).limit(k)
    # The window runs over the k rows left after the limit only.
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "operator_standardised", "locations")


def top_k_concentration(enriched: DataFrame, k: int = config.TOP_K) -> DataFrame:
    """Existing sites of the top k operators and their share."""
    top = top_operators(enriched, k).select(F.col("locations").alias("top"), F.lit(None).cast("long").alias("all"))
    allx = existing_sites(enriched).select(F.lit(None).cast("long").alias("top"), F.lit(1).cast("long").alias("all"))
    row = top.unionByName(allx).agg(
        F.coalesce(F.sum("top"), F.lit(0)).cast("long").alias("top_locations"),
        F.coalesce(F.sum("all"), F.lit(0)).cast("long").alias("existing_locations"))
    return row.select(F.lit(k).cast("int").alias("k"), "top_locations", "existing_locations",
                      safe_div(F.col("top_locations"), F.col("existing_locations")).alias("top_share"))


FINDINGS_COLUMNS = [
    "existing_locations", "dc_locations", "hunter_locations", "hunter_dc", "sydney_locations",
    "sydney_dc", "rest_locations", "rest_dc", "nsw_population", "hunter_population",
    "hunter_dc_share", "nsw_dc_share", "hunter_relative_dc_share", "sydney_dc_share",
    "rest_dc_share", "dc_gap_percentage_points", "hunter_dc_per_10000_residents",
    "nsw_dc_per_10000_residents", "hunter_relative_dc_per_capita", "top_three_locations",
    "top_three_share",
]


def findings(enriched: DataFrame, rates: DataFrame, focus: str = config.FOCUS_REGION,
             k: int = config.TOP_K) -> DataFrame:
    """The published one-row findings under their published names."""
    row = combine(focus_region_coverage(enriched, rates, focus), group_share_gap(enriched),
                  top_k_concentration(enriched, k))
    return row.select(
        F.col("state_locations").alias("existing_locations"),
        F.col("state_dc").alias("dc_locations"),
        F.col("focus_locations").alias("hunter_locations"),
        F.col("focus_dc").alias("hunter_dc"),
        "sydney_locations", "sydney_dc", "rest_locations", "rest_dc",
        F.col("state_population").alias("nsw_population"),
        F.col("focus_population").alias("hunter_population"),
        F.col("focus_dc_share").alias("hunter_dc_share"),
        F.col("state_dc_share").alias("nsw_dc_share"),
        F.col("relative_dc_share").alias("hunter_relative_dc_share"),
        "sydney_dc_share", "rest_dc_share", "dc_gap_percentage_points",
        F.col("focus_dc_per_10000").alias("hunter_dc_per_10000_residents"),
        F.col("state_dc_per_10000").alias("nsw_dc_per_10000_residents"),
        F.col("relative_dc_per_capita").alias("hunter_relative_dc_per_capita"),
        F.col("top_locations").alias("top_three_locations"),
        F.col("top_share").alias("top_three_share"),
    )


def fixed(v, places: int):
    """Number text rounded half away from zero; '' for null."""
    return F.when(v.isNotNull(), F.format_string(f"%.{places}f", round_half_away(v, places))).otherwise("")


def pct(v):
    """100 * v with one decimal and '%'; '' for null."""
    return F.when(v.isNotNull(), F.concat(fixed(v * 100.0, 1), F.lit("%"))).otherwise("")


def finding_labels(enriched: DataFrame, rates: DataFrame, focus: str = config.FOCUS_REGION,
                   k: int = config.TOP_K) -> DataFrame:
    """The three dashboard sentences, from the unfiltered fact."""
    top = top_operators(enriched, k, include_null=False)
    names = top.agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "operator_standardised"))),
                                 lambda s: s["operator_standardised"]), ", ").alias("names"),
        F.sum("locations").alias("top_sum"))
    ex = existing_sites(enriched).agg(F.count(F.lit(1)).alias("existing"))
    row = combine(focus_region_coverage(enriched, rates, focus), group_share_gap(enriched), names, ex)
    return row.select(
        F.concat(fixed(F.col("focus_dc_per_10000"), 2), F.lit(" DC / 10k residents; "),
                 pct(F.col("relative_dc_per_capita")), F.lit(" of NSW rate")).alias("focus_label"),
        F.concat(F.lit("DC share: Sydney "), pct(F.col("sydney_dc_share")), F.lit(" vs rest "),
                 pct(F.col("rest_dc_share")), F.lit("; "), fixed(F.col("dc_gap_percentage_points"), 1),
                 F.lit(" pp gap")).alias("gap_label"),
        F.concat(F.coalesce(F.col("names"), F.lit("")), F.lit(": "),
                 pct(safe_div(F.col("top_sum"), F.col("existing"))),
                 F.lit(" of existing locations")).alias("top_label"),
    )


def regions_below_state_rate(enriched: DataFrame, rates: DataFrame) -> DataFrame:
    """Regions whose existing DC rate is below the state rate (ratio of sums)."""
    state = focus_region_coverage(enriched, rates).select(F.col("state_dc_per_10000").alias("state_rate"))
    df = attach(rates, state)
    df = df.filter(F.col("dc_locations_per_10000_residents") < F.col("state_rate"))
    return df.select(
        "sa4_code", "sa4_name", "gcc_name",
        F.col("dc_locations_per_10000_residents").alias("rate"), "state_rate",
        safe_div(F.col("dc_locations_per_10000_residents"), F.col("state_rate")).alias("relative_rate"),
        (F.col("state_rate") * F.col("resident_population") / 10000.0
         - F.col("existing_dc_location_count")).alias("shortfall_sites"),
    )


def operator_group_share(enriched: DataFrame) -> DataFrame:
    """Each operator's existing sites per group, share and rank in group."""
    counts = existing_sites(enriched).groupBy("gcc_code", "operator_standardised") \
        .agg(F.count(F.lit(1)).alias("sites"))
    g = Window.partitionBy("gcc_code")
    ranked = Window.partitionBy("gcc_code").orderBy(F.desc("sites"))
    return counts.select(
        "gcc_code", "operator_standardised", "sites",
        (F.col("sites") / F.sum("sites").over(g)).alias("share"),
        F.rank().over(ranked).cast("int").alias("rank_in_group"),
    )


def _existing_sql() -> str:
    from .gold import _fact_sql
    return _fact_sql() + ", ex AS (SELECT * FROM fact WHERE is_upcoming = false)"


# Expected-result SQL (DuckDB dialect) for the findings parts that need no
# population.
GROUP_SHARE_GAP_SQL = _existing_sql() + f"""
SELECT count(*) FILTER (WHERE gcc_name = '{config.METRO_GROUP_NAME}') AS sydney_locations,
       count(*) FILTER (WHERE gcc_name = '{config.METRO_GROUP_NAME}' AND charger_type = 'DC') AS sydney_dc,
       count(*) FILTER (WHERE gcc_name = '{config.REST_GROUP_NAME}') AS rest_locations,
       count(*) FILTER (WHERE gcc_name = '{config.REST_GROUP_NAME}' AND charger_type = 'DC') AS rest_dc,
       sydney_dc / nullif(sydney_locations, 0)::DOUBLE AS sydney_dc_share,
       rest_dc / nullif(rest_locations, 0)::DOUBLE AS rest_dc_share,
       (sydney_dc_share - rest_dc_share) * 100 AS dc_gap_percentage_points
FROM ex
"""

TOP_OPERATORS_SQL = _existing_sql() + f"""
SELECT row_number() OVER (ORDER BY locations DESC, operator_standardised ASC NULLS LAST)::INTEGER AS rank,
       operator_standardised, locations
FROM (SELECT operator_standardised, count(*) AS locations FROM ex GROUP BY operator_standardised)
ORDER BY locations DESC, operator_standardised ASC NULLS LAST
LIMIT {config.TOP_K}
"""

TOP_K_CONCENTRATION_SQL = _existing_sql() + f"""
, top AS (
  SELECT count(*) AS locations FROM ex GROUP BY operator_standardised
  ORDER BY locations DESC, operator_standardised ASC NULLS LAST LIMIT {config.TOP_K}
), totals AS (
  SELECT (SELECT coalesce(sum(locations), 0) FROM top)::BIGINT AS top_locations,
         (SELECT count(*) FROM ex) AS existing_locations
)
SELECT {config.TOP_K}::INTEGER AS k, top_locations, existing_locations,
       top_locations / nullif(existing_locations, 0)::DOUBLE AS top_share
FROM totals
"""

OPERATOR_GROUP_SHARE_SQL = _existing_sql() + """
SELECT gcc_code, operator_standardised, sites, sites / sum(sites) OVER (PARTITION BY gcc_code) AS share,
       rank() OVER (PARTITION BY gcc_code ORDER BY sites DESC)::INTEGER AS rank_in_group
FROM (SELECT gcc_code, operator_standardised, count(*) AS sites FROM ex GROUP BY gcc_code, operator_standardised)
"""


def _focus_sql() -> str:
    from .gold import REGION_POPULATION_RATES_SQL, _fact_sql
    focus = config.FOCUS_REGION
    return f"""
WITH rates AS ({REGION_POPULATION_RATES_SQL}),
ex AS ({_fact_sql()} SELECT * FROM fact WHERE is_upcoming = false),
t AS (
  SELECT count(*) FILTER (WHERE sa4_code = '{focus}') AS focus_locations,
         count(*) FILTER (WHERE sa4_code = '{focus}' AND charger_type = 'DC') AS focus_dc,
         count(*) AS state_locations, count(*) FILTER (WHERE charger_type = 'DC') AS state_dc
  FROM ex
), p AS (
  SELECT sum(resident_population) FILTER (WHERE sa4_code = '{focus}')::BIGINT AS focus_population,
         sum(resident_population)::BIGINT AS state_population
  FROM rates
), v AS (
  SELECT *, focus_dc / nullif(focus_locations, 0)::DOUBLE AS focus_dc_share,
         state_dc / nullif(state_locations, 0)::DOUBLE AS state_dc_share,
         focus_dc * 10000.0 / nullif(focus_population, 0) AS focus_dc_per_10000,
         state_dc * 10000.0 / nullif(state_population, 0) AS state_dc_per_10000
  FROM t, p
)
SELECT focus_locations, focus_dc, state_locations, state_dc, focus_dc_share, state_dc_share,
       focus_dc_share / nullif(state_dc_share, 0) AS relative_dc_share, focus_population, state_population,
       focus_dc_per_10000, state_dc_per_10000,
       focus_dc_per_10000 / nullif(state_dc_per_10000, 0) AS relative_dc_per_capita
FROM v
"""


# Expected-result SQL (DuckDB dialect) for the focus-region coverage.
FOCUS_REGION_COVERAGE_SQL = _focus_sql()


def _every_file_sql() -> str:
    """The existing-site CTEs over the sites of every monthly file."""
    current_only = "FROM site_records r JOIN cur USING (file_name)"
    base = _existing_sql()
    if current_only not in base:
        raise ValueError("assignment SQL no longer selects current files as expected")
    return base.replace(current_only, "FROM site_records r")


def _operator_coverage_sql() -> str:
    from .snapshot import MONTH_PATTERN
    return _every_file_sql() + f"""
SELECT regexp_extract(file_name, '{MONTH_PATTERN}', 1) AS month, operator_standardised,
       count(*) AS existing_locations, count(DISTINCT sa4_code) AS regions_covered
FROM ex GROUP BY ALL
"""


# Expected-result SQL (DuckDB dialect) for monthly operator coverage over
# every file.
OPERATOR_COVERAGE_OVER_TIME_SQL = _operator_coverage_sql()
