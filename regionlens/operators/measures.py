"""Filter-aware report measures over the site fact and saved selections.

A selection is a set of (dimension, value) rows per scenario: values of one
dimension are alternatives (OR), dimensions combine (AND), a scenario whose
only row has a null dimension selects everything.

Measures never fan the fact out per scenario. The fact is first reduced to
*cells*, one row per combination of the selectable dimensions with additive
partial aggregates (counts, sums, maxima). Selections are matched once against
the cells and the regions' populations. Each match notes, as a bit mask, which
of the scenario's dimensions it fails, and a measure that replaces a selection
with a rule of its own overlooks that dimension's bit. So one aggregate gives
all measures (including distinct operator and region counts, whose values are
cell keys).
The cell table is bounded by regions x types x operators x statuses, not by
the number of sites. Row-level outputs (selected sites, the detail table)
join the fact to the matched cells on the cell keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.numbers import safe_div
from ..functions.rows import attach
from .gold import assigned
from .ordering import positions
from .regions import checked_broadcast

REPORT_FACT_COLUMNS = [
    "file_name", "line_number", "source", "station_name", "station_address", "operator_standardised",
    "number_of_plugs", "latitude", "longitude", "lga_name", "postcode", "charger_type", "is_upcoming",
    "charger_power_kw", "sa4_code", "sa4_name", "gcc_code", "gcc_name", "sa4_area_sqkm",
    "sa4_match_method", "sa4_match_distance_m", "charger_type_display", "station_display",
]
CELL_KEYS = ["sa4_code", "sa4_name", "gcc_code", "gcc_name", "charger_type_display",
             "operator_standardised", "is_upcoming"]
CELL_MEASURES = ["n", "plugs_sum", "power_sum", "power_n", "power_max"]

# Dimensions that can be selected; dimension n has bit n.
DIMENSIONS = ("gcc_name", "sa4_code", "charger_type", "charger_type_display", "operator_standardised", "is_upcoming")


def _bits(*names: str) -> int:
    return sum(1 << DIMENSIONS.index(n) for n in names)


UNKNOWN_DIMENSION = 1 << len(DIMENSIONS)     # selects nothing
GEOGRAPHY = _bits("sa4_code", "gcc_name")
# Some measure overlooks these two; every other dimension binds all sites.
STATUS, DISPLAY_TYPE = _bits("is_upcoming"), _bits("charger_type_display")
BINDING = 2 * UNKNOWN_DIMENSION - 1 - STATUS - DISPLAY_TYPE


def report_fact(enriched: DataFrame) -> DataFrame:
    """Assigned current sites with the display columns of the report."""
    df = assigned(enriched).withColumns({
        "charger_type_display": F.coalesce(F.col("charger_type"), F.lit("Unknown")),
        "station_display": F.coalesce(F.col("station_name"), F.col("station_address")),
    })
    return df.select(*REPORT_FACT_COLUMNS)


def dimension_values() -> dict:
    """Value text of every selectable dimension.

    'charger_type' selects through the type dimension, keyed by the display
    type; 'is_upcoming' compares the text 'true' or 'false'.
    """
    return {"charger_type": F.col("charger_type_display"), "is_upcoming": F.col("is_upcoming").cast("string"),
            **{n: F.col(n) for n in ("gcc_name", "sa4_code", "charger_type_display", "operator_standardised")}}


def fact_cells(fact: DataFrame) -> DataFrame:
    """One row per combination of selectable dimensions with partial sums."""
    return fact.groupBy(*CELL_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("number_of_plugs").alias("plugs_sum"),
        F.sum("charger_power_kw").alias("power_sum"),
        F.count("charger_power_kw").alias("power_n"),
        F.max("charger_power_kw").alias("power_max"),
    )


def match_selections(rows: DataFrame, selections: DataFrame) -> DataFrame:
    """(scenario, row, failed) wherever a row meets all selections that bind it.

    `rows` is a small table with the dimension columns and `binding`: the bits
    of the dimensions whose selections it has to meet. `failed` has the bits of
    the scenario's other dimensions that it does not meet.
    """
    bit = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for d in DIMENSIONS for x in (d, _bits(d))]), F.col("dimension")),
                     F.when(F.col("dimension").isNull(), 0).otherwise(UNKNOWN_DIMENSION))
    chosen = selections.select("scenario", "dimension", "value", bit.alias("bit"))
    limits = chosen.groupBy("scenario").agg(F.bit_or("bit").alias("limits"))
    # A scenario that binds nothing for some rows reaches them through a pseudo
    # dimension that names their binding, so all rows use one equi-join.
    free = limits.select("scenario", "limits", F.explode(F.array(F.lit(BINDING), F.lit(GEOGRAPHY))).alias("binding")) \
        .where("limits & binding = 0").select("scenario", F.lit("*").alias("dimension"), F.col("binding").cast("string").alias("value"),
                                              F.lit(0).alias("bit"), "limits")
    chosen = checked_broadcast(chosen.where("bit > 0").join(limits, "scenario").unionByName(free).distinct())
    values = {**dimension_values(), "*": F.col("binding").cast("string")}
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), v.alias("value")) for d, v in values.items()])
    return rows.select("*", F.inline(pairs)).join(chosen, ["dimension", "value"]) \
        .groupBy("scenario", "limits", *rows.columns).agg(F.bit_or("bit").alias("met")) \
        .withColumn("failed", F.expr("limits & ~met")).where("failed & binding = 0").drop("limits", "met", "binding")


def selected_cells(cells: DataFrame, selections: DataFrame, overlook: int = 0) -> DataFrame:
    """(scenario, cell) pairs; selections on the dimensions in `overlook` do not count."""
    pairs = match_selections(cells.withColumn("binding", F.lit(BINDING)), selections)
    return pairs.where(F.col("failed").bitwiseAND(~overlook) == 0).drop("failed")


def scenario_measures(selections: DataFrame, cells: DataFrame | None = None, rates: DataFrame | None = None) -> DataFrame:
    """Every measure under every saved selection, one row each.

    Status measures replace a selection on status, and type measures one on the
    fact's display type (one on the type dimension still applies). The
    population counts each region kept by geography selections once, whatever
    else is selected. Measures of `cells` or `rates` are absent without them.
    """
    rows, n = [], F.col("n")
    region, site = F.col("binding_") == GEOGRAPHY, F.col("binding_") == BINDING
    if cells is not None:
        rows.append(cells.withColumn("binding", F.lit(BINDING)))
    if rates is not None:
        rows.append(rates.select("sa4_code", "gcc_name", "resident_population", F.lit(GEOGRAPHY).alias("binding")))
    both = rows[0] if len(rows) == 1 else rows[0].unionByName(rows[1], allowMissingColumns=True)
    missing = [c for c in CELL_KEYS if c not in both.columns]
    both = both.withColumns({c: F.lit(None).cast("boolean" if c == "is_upcoming" else "string") for c in missing})
    pairs = match_selections(both.withColumn("binding_", F.col("binding")), selections)

    def over(rule, overlook=0):
        return F.when(site & (F.col("failed").bitwiseAND(~overlook) == 0) & rule, n)

    def count(column):
        return F.coalesce(F.sum(column), F.lit(0)).cast("long")

    whole, kind, operator = F.lit(True), F.col("charger_type_display"), F.col("operator_standardised")
    selected = over(whole).isNotNull()
    measures = {} if cells is None else {
        "total_charging_locations": count(over(whole)),
        "total_plugs": F.sum(F.when(selected, F.col("plugs_sum"))).cast("long"),
        "power_sum": F.sum(F.when(selected, F.col("power_sum"))), "power_n": F.sum(F.when(selected, F.col("power_n"))),
        "max_charger_power_kw": F.max(F.when(selected, F.col("power_max"))),
        "operator_count": F.count_distinct(F.when(selected & (operator != ""), operator)),
        "sa4_count": F.count_distinct(F.when(selected, F.col("sa4_code"))),
        "existing_locations": count(over(_existing(), STATUS)),
        "upcoming_locations": count(over(F.col("is_upcoming"), STATUS)),
        "existing_dc_locations": count(over(_existing() & (kind == "DC"), STATUS)),
        "ac_locations": count(over(kind == "AC", DISPLAY_TYPE)),
        "dc_locations": count(over(kind == "DC", DISPLAY_TYPE)),
    }
    if rates is not None:
        measures["resident_population"] = F.sum(F.when(region, F.col("resident_population"))).cast("long")
    found = pairs.groupBy("scenario").agg(*[m.alias(name) for name, m in measures.items()])
    out = selections.select("scenario").distinct().join(found, "scenario", "left") \
        .fillna(0, [c for c in measures if c.endswith(("_count", "_locations"))])
    if cells is not None:
        out = out.withColumns({"avg_plugs_per_location": safe_div(F.col("total_plugs"), F.col("total_charging_locations")),
                               "avg_charger_power_kw": safe_div(F.col("power_sum"), F.col("power_n"))})
    if cells is not None and rates is not None:
        population = F.when(F.col("resident_population") > 0, F.col("resident_population"))
        out = out.withColumns({
            "existing_per_10000": safe_div(F.col("existing_locations") * 10000.0, population),
            "existing_dc_per_10000": safe_div(F.col("existing_dc_locations") * 10000.0, population)})
    return out


def _existing():
    return F.coalesce(F.col("is_upcoming") == F.lit(False), F.lit(False))


def kpi_totals(cells: DataFrame, selections: DataFrame) -> DataFrame:
    return scenario_measures(selections, cells).select(
        "scenario", "total_charging_locations", "total_plugs", "avg_plugs_per_location")


def kpi_power(cells: DataFrame, selections: DataFrame) -> DataFrame:
    return scenario_measures(selections, cells).select("scenario", "avg_charger_power_kw", "max_charger_power_kw")


def kpi_distinct(cells: DataFrame, selections: DataFrame) -> DataFrame:
    return scenario_measures(selections, cells).select("scenario", "operator_count", "sa4_count")


def kpi_status(cells: DataFrame, selections: DataFrame) -> DataFrame:
    return scenario_measures(selections, cells).select("scenario", "existing_locations", "upcoming_locations")


def kpi_type(cells: DataFrame, selections: DataFrame) -> DataFrame:
    return scenario_measures(selections, cells).select("scenario", "ac_locations", "dc_locations")


def resident_population_measure(rates: DataFrame, selections: DataFrame) -> DataFrame:
    return scenario_measures(selections, rates=rates).select("scenario", "resident_population")


def per_capita_rates(cells: DataFrame, rates: DataFrame, selections: DataFrame) -> DataFrame:
    return scenario_measures(selections, cells, rates).select("scenario", "existing_per_10000", "existing_dc_per_10000")


def measure_scenarios(cells: DataFrame, rates: DataFrame, selections: DataFrame, labels: DataFrame) -> DataFrame:
    """All report measures under every saved selection, one row each."""
    return attach(scenario_measures(selections, cells, rates), labels).select(
        "scenario", "total_charging_locations", "total_plugs", "avg_plugs_per_location",
        "avg_charger_power_kw", "max_charger_power_kw", "operator_count", "sa4_count",
        "existing_locations", "upcoming_locations", "ac_locations", "dc_locations",
        "resident_population", "existing_per_10000", "existing_dc_per_10000",
        "focus_label", "gap_label", "top_label")


def top_n_in_selection(cells: DataFrame, selections: DataFrame, n: int = config.TOP_N_SELECTION) -> DataFrame:
    """Operators with most selected sites per scenario, ties at the cut kept."""
    pairs = selected_cells(cells, selections).filter(F.col("operator_standardised").isNotNull())
    counts = pairs.groupBy("scenario", "operator_standardised").agg(F.sum("n").cast("long").alias("site_count"))
    w = Window.partitionBy("scenario").orderBy(F.desc("site_count"))
    ranked = counts.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= n)


def ranked_breakdown(cells: DataFrame, rates: DataFrame, selections: DataFrame) -> DataFrame:
    """Bar-chart breakdowns per scenario, ranked by value descending."""
    pairs = selected_cells(cells, selections)
    d = F.col("charger_type_display")

    def by(name, key, value, having=None, source=pairs):
        g = source.groupBy("scenario", F.col(key).alias("category")).agg(*value)
        if having is not None:
            g = g.filter(having)
        return g.select("scenario", F.lit(name).alias("breakdown"), "category", F.col("value").cast("double"))

    parts = [
        by("sites_by_region", "sa4_name", [F.sum("n").alias("value")]),
        by("sites_by_group", "gcc_name", [F.sum("n").alias("value")]),
        by("sites_by_type", "charger_type_display", [F.sum("n").alias("value")],
           source=pairs.filter(d.isin("AC", "DC"))),
        by("power_by_type", "charger_type_display",
           [safe_div(F.sum("power_sum"), F.sum("power_n")).alias("value"), F.sum("power_n").alias("c")],
           having=F.col("c") > 0),
    ]
    pop = rates.select("sa4_code", "resident_population")
    # Existing sites replace a selection on status, as in kpi_status, but only regions with a selected row appear.
    region = ["scenario", "sa4_code", "sa4_name"]
    any_status = selected_cells(cells, selections, overlook=STATUS).groupBy(*region).agg(
        F.sum(F.when(_existing(), F.col("n")).otherwise(0)).alias("e"))
    reg = any_status.join(pairs.select(*region).distinct(), region, "left_semi")
    reg = reg.join(checked_broadcast(pop), "sa4_code", "left")
    parts.append(reg.select("scenario", F.lit("rate_by_region").alias("breakdown"), F.col("sa4_name").alias("category"),
                            safe_div(F.col("e") * 10000.0, F.col("resident_population")).alias("value")))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    w = Window.partitionBy("scenario", "breakdown").orderBy(F.desc_nulls_last("value"))
    return u.withColumn("rank", F.rank().over(w).cast("int"))


def filtered_sites(fact: DataFrame, selections: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """(scenario, fact row) for every selected site; the matched cells are
    the broadcast side of a join on the cell keys."""
    cells = fact_cells(fact) if cells is None else cells
    pairs = selected_cells(cells, selections).select("scenario", *CELL_KEYS)
    pairs = checked_broadcast(pairs.select("scenario", *[F.col(k).alias("_c_" + k) for k in CELL_KEYS]))
    cond = None
    for k in CELL_KEYS:
        c = F.col(k).eqNullSafe(F.col("_c_" + k))
        cond = c if cond is None else cond & c
    out = fact.join(pairs, cond)
    return out.drop(*["_c_" + k for k in CELL_KEYS])


def site_details(fact: DataFrame, selections: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """Nine fields of each selected site, numbered per scenario by display name."""
    rows = filtered_sites(fact, selections, cells=cells).select(
        "scenario", "file_name", "line_number", "station_display", "operator_standardised",
        "charger_type_display", "charger_power_kw", "number_of_plugs", "is_upcoming", "latitude",
        "longitude", "sa4_name")
    out = positions(rows, "scenario", [F.asc_nulls_last("station_display"), F.asc("file_name"),
                                        F.asc("line_number")])
    return out.select("scenario", "position", *[c for c in rows.columns if c != "scenario"])


def distinct_values(fact: DataFrame) -> DataFrame:
    """Slicer domains: distinct non-null values per report dimension."""
    cols = ["gcc_name", "sa4_name", "operator_standardised", "charger_type_display", "is_upcoming"]
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    long = fact.select(F.explode(arr).alias("_v")).select("_v.column_name", "_v.value")
    return long.filter(F.col("value").isNotNull()).groupBy("column_name", "value") \
        .agg(F.count(F.lit(1)).alias("row_count"))
