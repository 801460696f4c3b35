"""Population workbook cells to Silver population, through the crosswalk.

The workbook arrives as a cell table (file, sheet, row, column, text or
number). Header rows locate the year and code columns by value, so the
job never depends on fixed column positions; data cells are then joined to
those header positions with equi-joins on sheet and column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.rows import combine
from ..sources.tables import ValidationError

REGION_SHEET = "Table 3"
STATE_SHEET = "Table 5"
YEAR_ROW = 5
HEADER_ROW = 6
FIRST_DATA_ROW = 7
LAST_REGION_ROW = 250

POPULATION_COLUMNS = [
    "sa4_code", "sa4_name", "resident_population", "population_year",
    "population_reference_date", "population_geography",
]


def _code_text(v):
    """A numeric code cell as text without decimals (101.0 -> '101')."""
    return v.cast("long").cast("string")


def year_columns(cells: DataFrame, sheet: str) -> DataFrame:
    """(sheet, col_num, year) for row-5 cells holding a whole number."""
    y = cells.filter((F.col("sheet") == sheet) & (F.col("row_num") == YEAR_ROW)
                     & F.col("num_value").isNotNull() & (F.col("num_value") % 1 == 0))
    return y.select("file_name", "sheet", "col_num", F.col("num_value").cast("int").alias("year"))


def region_rows(cells: DataFrame) -> DataFrame:
    """Per data row of the region sheet: state code, 2021 region code, name."""
    t3 = cells.filter(F.col("sheet") == REGION_SHEET)
    head = t3.filter(F.col("row_num") == HEADER_ROW).groupBy("file_name", "sheet").agg(
        F.min(F.when(F.trim("text_value") == "S/T code", F.col("col_num"))).alias("st_col"),
        F.min(F.when(F.trim("text_value") == "SA4 code", F.col("col_num"))).alias("code_col"),
        F.min(F.when(F.trim("text_value") == "SA4 name", F.col("col_num"))).alias("name_col"),
    )
    body = t3.filter(F.col("row_num") >= FIRST_DATA_ROW).join(head, ["file_name", "sheet"])
    rows = body.groupBy("file_name", "sheet", "row_num").agg(
        F.max(F.when(F.col("col_num") == F.col("st_col"), F.col("num_value"))).alias("st"),
        F.max(F.when(F.col("col_num") == F.col("code_col"), F.col("num_value"))).alias("code"),
        F.max(F.when(F.col("col_num") == F.col("name_col"), F.col("text_value"))).alias("name"),
    )
    return rows.filter(F.col("st").isNotNull() & F.col("code").isNotNull())


def parse_population_cells(cells: DataFrame) -> DataFrame:
    """One row per region data row and year column of the region sheet.

    Keeps `row_num` and the raw cell value (`value`) for validation.
    """
    return region_values(cells).drop("file_name")


def region_values(cells: DataFrame) -> DataFrame:
    """The parsed region sheet of every file, with its `file_name`."""
    rows = region_rows(cells)
    years = year_columns(cells, REGION_SHEET)
    vals = cells.filter((F.col("sheet") == REGION_SHEET) & (F.col("row_num") >= FIRST_DATA_ROW)) \
        .join(years, ["file_name", "sheet", "col_num"]) \
        .select("file_name", "sheet", "row_num", "year", F.col("num_value").alias("value"))
    out = rows.join(vals, ["file_name", "sheet", "row_num"])
    return out.select(
        "file_name",
        _code_text(F.col("st")).alias("state_code"),
        _code_text(F.col("code")).alias("sa4_code_2021"),
        F.col("name").alias("sa4_name"),
        "year",
        F.when(F.col("value") % 1 == 0, F.col("value").cast("long")).alias("resident_population"),
        "row_num",
        "value",
    )


def state_total(cells: DataFrame, state: str = config.STUDY_STATE,
                year: int = config.POPULATION_YEAR) -> DataFrame:
    """One row: the state sheet's value for `state` in `year` (state_total)."""
    return state_totals(cells, state, year).agg(F.max("state_total").alias("state_total"))


def state_totals(cells: DataFrame, state: str = config.STUDY_STATE,
                 year: int = config.POPULATION_YEAR) -> DataFrame:
    """The state total of every file that has one."""
    years = year_columns(cells, STATE_SHEET).filter(F.col("year") == year)
    t5 = cells.filter((F.col("sheet") == STATE_SHEET) & (F.col("row_num") >= FIRST_DATA_ROW))
    states = t5.filter((F.col("col_num") == 1) & F.col("num_value").isNotNull()) \
        .filter(_code_text(F.col("num_value")) == state).select("file_name", "sheet", "row_num")
    vals = t5.join(years, ["file_name", "sheet", "col_num"]).join(states, ["file_name", "sheet", "row_num"])
    return vals.groupBy("file_name").agg(F.max(F.col("num_value")).cast("long").alias("state_total"))


def study_population(cells: DataFrame, state: str = config.STUDY_STATE,
                     year: int = config.POPULATION_YEAR, last_row: int | None = LAST_REGION_ROW) -> DataFrame:
    """Region populations of the study state in one year (2021 codes), up to the sheet's `last_row`."""
    p = parse_population_cells(cells)
    p = p.filter((F.col("state_code") == state) & (F.col("year") == year))
    return p if last_row is None else p.filter(F.col("row_num") <= last_row)


def study_mapping(crosswalk: DataFrame, regions: DataFrame) -> DataFrame:
    """Crosswalk rows whose 2026 code is a study region."""
    codes = regions.select(F.col("sa4_code").alias("SA4_CODE_2026")).distinct()
    return crosswalk.join(codes, "SA4_CODE_2026", "left_semi")


def validate_crosswalk(crosswalk: DataFrame, population: DataFrame, regions: DataFrame) -> DataFrame:
    """Violation count per rule that makes a weight-one crosswalk safe."""
    m = study_mapping(crosswalk, regions)
    codes = regions.select("sa4_code").distinct()
    missing = codes.join(m.select(F.col("SA4_CODE_2026").alias("sa4_code")), "sa4_code", "left_anti")
    dup_new = m.groupBy("SA4_CODE_2026").count().agg(F.sum(F.col("count") - 1).alias("v"))
    dup_old = m.groupBy("SA4_CODE_2021").count().agg(F.sum(F.col("count") - 1).alias("v"))
    pop_keys = population.groupBy("sa4_code_2021").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("value").isNull() | (F.col("value") <= 0) | (F.col("value") % 1 != 0)).alias("bad"),
    )
    dup_pop = pop_keys.agg(F.sum(F.col("n") - 1).alias("v"))
    joined = m.join(pop_keys.withColumnRenamed("sa4_code_2021", "SA4_CODE_2021"), "SA4_CODE_2021", "left")
    rules = m.agg(
        F.count_if(F.col("RATIO_FROM_TO").isNull() | (F.col("RATIO_FROM_TO") != 1)).alias("w"),
        F.count_if(~F.coalesce((F.col("INDIV_TO_REGION_QLTY_INDICATOR") == "Good")
                               & (F.col("OVERALL_QUALITY_INDICATOR") == "Good"), F.lit(False))).alias("q"),
        F.count_if(F.col("BMOS_NULL_FLAG").isNull() | (F.col("BMOS_NULL_FLAG") != 0)).alias("g"),
    )
    bad_pop = joined.agg(F.count_if(F.col("n").isNull() | (F.col("bad") > 0)).alias("v"))
    parts = [
        ("missing_destination", missing.agg(F.count(F.lit(1)).alias("v"))),
        ("duplicate_new_code", dup_new),
        ("duplicate_old_code", dup_old),
        ("weight_not_one", rules.select(F.col("w").alias("v"))),
        ("quality_not_good", rules.select(F.col("q").alias("v"))),
        ("null_geography", rules.select(F.col("g").alias("v"))),
        ("duplicate_population_key", dup_pop),
        ("population_not_positive_integer", bad_pop),
    ]
    out = None
    for name, df in parts:
        row = df.select(F.lit(name).alias("check"), F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("violations"))
        out = row if out is None else out.unionByName(row)
    return out


def build_population(cells: DataFrame, crosswalk: DataFrame, regions: DataFrame,
                     state: str = config.STUDY_STATE, year: int = config.POPULATION_YEAR,
                     strict: bool = True, check_total: bool = True) -> DataFrame:
    """Silver population: one row per study region, 2025 residents carried
    through weight-one crosswalk rows. Strict mode fails on crosswalk
    violations and, with `check_total`, when the total differs from the
    published state total (consumers that only read region populations can
    skip the total; reconcile_population reports it)."""
    pop = study_population(cells, state, year)
    if strict:
        bad = validate_crosswalk(crosswalk, pop, regions).filter(F.col("violations") > 0).collect()
        if bad:
            raise ValidationError(f"unsafe population crosswalk: {[tuple(r) for r in bad]}")
    m = study_mapping(crosswalk, regions)
    out = m.join(pop.withColumnRenamed("sa4_code_2021", "SA4_CODE_2021"), "SA4_CODE_2021", "left").select(
        F.col("SA4_CODE_2026").alias("sa4_code"),
        F.col("SA4_NAME_2026").alias("sa4_name"),
        F.col("resident_population").cast("long").alias("resident_population"),
        F.lit(year).cast("long").alias("population_year"),
        F.lit(config.POPULATION_REFERENCE_DATE).alias("population_reference_date"),
        F.lit(config.POPULATION_GEOGRAPHY).alias("population_geography"),
    )
    if strict and check_total:
        total = out.agg(F.sum("resident_population").alias("t")).first()["t"]
        expected = state_total(cells, state, year).first()["state_total"]
        if total is None or expected is None or int(total) != int(expected):
            raise ValidationError(f"population total {total} differs from state total {expected}")
    return out


def reconcile_population(population: DataFrame, cells: DataFrame, region_summary: DataFrame,
                         state: str = config.STUDY_STATE,
                         year: int = config.POPULATION_YEAR) -> DataFrame:
    """One row: region total vs state total, regions lacking a positive
    population and repeated population keys."""
    keys = population.groupBy("sa4_code").agg(
        F.count(F.lit(1)).alias("n"), F.min("resident_population").alias("pmin"))
    lacking = region_summary.select("sa4_code").join(keys, "sa4_code", "left").agg(
        F.count_if(F.col("n").isNull() | ~(F.col("pmin") > 0)).alias("regions_without_population"))
    totals = population.agg(
        F.sum("resident_population").cast("long").alias("region_total"))
    dups = keys.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicate_population_keys"))
    st = state_total(cells, state, year)
    row = combine(totals, st, lacking, dups)
    diff = F.col("region_total") - F.col("state_total")
    return row.select(
        "region_total", "state_total", diff.alias("difference"),
        F.col("regions_without_population").cast("long").alias("regions_without_population"),
        "duplicate_population_keys",
        F.coalesce((diff == 0) & (F.col("regions_without_population") == 0)
                   & (F.col("duplicate_population_keys") == 0), F.lit(False)).alias("ok"),
    )


# Expected-result SQL (DuckDB dialect) for parsing the region sheet.
PARSE_POPULATION_CELLS_SQL = """
WITH t3 AS (SELECT * FROM population_cells WHERE sheet = 'Table 3'),
head AS (
  SELECT file_name,
         min(col_num) FILTER (WHERE trim(text_value) = 'S/T code') AS st_col,
         min(col_num) FILTER (WHERE trim(text_value) = 'SA4 code') AS code_col,
         min(col_num) FILTER (WHERE trim(text_value) = 'SA4 name') AS name_col
  FROM t3 WHERE row_num = 6 GROUP BY file_name
),
years AS (
  SELECT file_name, col_num, num_value::INTEGER AS year FROM t3
  WHERE row_num = 5 AND num_value IS NOT NULL AND num_value = floor(num_value)
),
rows AS (
  SELECT t3.file_name, t3.row_num,
         max(num_value) FILTER (WHERE col_num = st_col) AS st,
         max(num_value) FILTER (WHERE col_num = code_col) AS code,
         max(text_value) FILTER (WHERE col_num = name_col) AS name
  FROM t3 JOIN head USING (file_name) WHERE row_num >= 7 GROUP BY t3.file_name, t3.row_num
)
SELECT st::BIGINT::VARCHAR AS state_code, code::BIGINT::VARCHAR AS sa4_code_2021, name AS sa4_name, y.year,
       CASE WHEN c.num_value = floor(c.num_value) THEN c.num_value::BIGINT END AS resident_population
FROM rows r
JOIN t3 c ON c.file_name = r.file_name AND c.row_num = r.row_num
JOIN years y ON y.file_name = c.file_name AND y.col_num = c.col_num
WHERE r.st IS NOT NULL AND r.code IS NOT NULL
"""


def _population_sql() -> str:
    """DuckDB CTEs ending in `pop`: study-region populations for the year."""
    return f"""
WITH cells AS ({PARSE_POPULATION_CELLS_SQL}),
study AS (
  SELECT SA4_CODE26 AS code FROM boundaries
  WHERE STE_CODE26 = '{config.STUDY_STATE}' AND geometry IS NOT NULL AND len(geometry) > 0
),
pop AS (
  SELECT x.SA4_CODE_2026 AS sa4_code, x.SA4_NAME_2026 AS sa4_name, c.resident_population,
         {config.POPULATION_YEAR}::BIGINT AS population_year,
         '{config.POPULATION_REFERENCE_DATE}' AS population_reference_date,
         '{config.POPULATION_GEOGRAPHY}' AS population_geography
  FROM crosswalk x JOIN study s ON s.code = x.SA4_CODE_2026
  LEFT JOIN cells c ON c.sa4_code_2021 = x.SA4_CODE_2021 AND c.state_code = '{config.STUDY_STATE}'
                   AND c.year = {config.POPULATION_YEAR}
)"""


# Expected-result SQL (DuckDB dialect) for the Silver population rows.
BUILD_POPULATION_SQL = _population_sql() + "\nSELECT * FROM pop\n"
