"""Gold summaries, rates, findings and population on made-up rows worked out by hand."""

from collections import defaultdict

import pytest

from regionlens.operators import findings as FND
from regionlens.operators import gold as G
from regionlens.operators import population as P
from regionlens.sources.tables import ValidationError

ENRICHED = ("station_name string, operator_standardised string, charger_type string, number_of_plugs bigint, "
            "charger_power_kw double, sa4_code string, sa4_name string, gcc_code string, gcc_name string, "
            "sa4_area_sqkm double, sa4_match_method string, sa4_match_distance_m double, is_upcoming boolean")


def enriched(spark, rows):
    return spark.createDataFrame(rows, ENRICHED)


def site(region, operator="Evie", kind="AC", plugs=1, power=None, upcoming=False, area=50.0, distance=None):
    group = ("1GSYD", "Greater Sydney") if region < "400" else ("1RNSW", "Rest of NSW")
    return ("s", operator, kind, plugs, power, region, f"Region {region}", *group, area,
            "within" if distance is None else "nearest_fallback", distance, upcoming)


def test_summaries_and_reconciliation(spark):
    e = enriched(spark, [site("301", plugs=1, power=7.0), site("301", plugs=2, power=50.0, kind="DC", distance=4.2),
                         site("301", "Jolt", plugs=6), site("402", "Ampol", kind=None, plugs=None)])
    r = G.region_summary(e).where("sa4_code = '301'").first()
    assert (r["charging_location_count"], r["total_plug_count"], r["avg_plugs_per_location"]) == (3, 9, 3.0)
    assert (r["avg_charger_power_kw"], r["max_charger_power_kw"], r["locations_per_1000_sqkm"]) == (28.5, 50.0, 60.0)
    assert (r["operator_count"], r["fallback_location_count"]) == (2, 1)
    assert (G.group_summary(e).count(), G.operator_summary(e).count()) == (2, 3)
    assert {x["charger_type"] for x in G.type_summary(e).collect()} == {"AC", "DC", "Unknown"}
    rec = G.reconcile_gold(e, e, e, G.region_summary(e), G.group_summary(e), G.type_summary(e)).first()
    assert (rec["ok"], rec["fallback_count"], rec["gold_sa4_locations"]) == (True, 1, 4)


def test_means_round_halves_up_and_survive_absurd_ratings(spark):
    assert G.region_summary(enriched(spark, [site("301", power=1.005)] * 2)).first()["avg_charger_power_kw"] == 1.01
    absurd = G.region_summary(enriched(spark, [site("301", power=1e35), site("301", power=8.0)])).first()
    assert absurd["charging_location_count"] == 2


def test_state_rates_divide_sums_not_rates(spark):
    # Region 301: 3 existing sites, 1 DC, 5000 residents; region 402: 2 existing, both DC, 45,000 residents.
    e = enriched(spark, [site("301"), site("301"), site("301", kind="DC"), site("301", kind="DC", upcoming=True),
                         site("402", kind="DC"), site("402", kind="DC")])
    population = spark.createDataFrame(
        [("301", "Region 301", 5000, 2025, "d", "g"), ("402", "Region 402", 45000, 2025, "d", "g")],
        "sa4_code string, sa4_name string, resident_population bigint, population_year bigint, "
        "population_reference_date string, population_geography string")
    rates = G.region_population_rates(e, population)
    found = {r["sa4_code"]: (r["locations_per_10000_residents"], r["dc_locations_per_10000_residents"]) for r in rates.collect()}
    assert found == {"301": (6.0, 2.0), "402": (pytest.approx(4 / 9), pytest.approx(4 / 9))}
    state = FND.focus_region_coverage(e, rates, focus="301").first()
    assert (state["state_population"], state["state_dc_per_10000"]) == (50000, pytest.approx(0.6))
    with pytest.raises(ValidationError):
        G.region_population_rates(e, population.where("sa4_code = '301'"))


def test_top_operators_break_ties_by_label(spark):
    e = enriched(spark, [site("301", operator=o) for o in ("Jolt", "Evie", None, None, "Ampol", "Ampol", "Evie", "Jolt")])
    assert [(r["rank"], r["operator_standardised"], r["locations"]) for r in FND.top_operators(e).collect()] == [
        (1, "Ampol", 2), (2, "Evie", 2), (3, "Jolt", 2)]


def test_null_numbers_have_no_text(spark):
    v = FND.F.lit(None).cast("double")
    row = spark.range(1).select(FND.fixed(v, 2), FND.pct(v), FND.fixed(FND.F.lit(2.345), 2), FND.pct(FND.F.lit(0.5))).first()
    assert tuple(row) == ("", "", "2.35", "50.0%")


CELLS = "file_name string, sheet string, row_num int, col_num int, text_value string, num_value double"


def workbook(spark, residents, state_total):
    """A made-up workbook: years 2024 and 2025, regions of state 1, a total row."""
    cells = [("w", "Table 3", 5, 5, None, 2024.0), ("w", "Table 3", 5, 6, None, 2025.0),
             ("w", "Table 3", 6, 1, "S/T code", None), ("w", "Table 3", 6, 3, "SA4 code", None),
             ("w", "Table 3", 6, 4, "SA4 name", None)]
    for row, (code, number) in enumerate(residents, start=7):
        cells += [("w", "Table 3", row, 1, None, 1.0), ("w", "Table 3", row, 3, None, float(code)),
                  ("w", "Table 3", row, 4, f"Area {code}", None), ("w", "Table 3", row, 5, None, 1.0),
                  ("w", "Table 3", row, 6, None, None if number is None else float(number))]
    total = 7 + len(residents)
    cells += [("w", "Table 3", total, 1, None, 1.0), ("w", "Table 3", total, 3, "Total", None),
              ("w", "Table 5", 5, 3, None, 2025.0), ("w", "Table 5", 7, 1, None, 1.0),
              ("w", "Table 5", 7, 3, None, float(state_total))]
    return spark.createDataFrame(cells, CELLS)


CROSS = ("SA4_CODE_2021 string, SA4_CODE_2026 string, SA4_NAME_2026 string, RATIO_FROM_TO double, "
         "INDIV_TO_REGION_QLTY_INDICATOR string, OVERALL_QUALITY_INDICATOR string, BMOS_NULL_FLAG bigint")


def test_population_is_carried_and_must_match_the_state(spark):
    mapping = spark.createDataFrame([("51", "501", "A", 1.0, "Good", "Good", 0), ("52", "502", "B", 1.0, "Good", "Good", 0)], CROSS)
    study = spark.createDataFrame([("501",), ("502",)], "sa4_code string")
    residents = [(51, 700), (52, 1300)]
    found = P.build_population(workbook(spark, residents, 2000), mapping, study).collect()
    assert {r["sa4_code"]: r["resident_population"] for r in found} == {"501": 700, "502": 1300}
    with pytest.raises(ValidationError):
        P.build_population(workbook(spark, residents, 1999), mapping, study)


def test_each_fault_of_a_correspondence_is_counted(spark):
    mapping = spark.createDataFrame([
        ("51", "501", "fine", 1.0, "Good", "Good", 0),
        ("52", "502", "split", 0.6, "Good", "Good", 0),
        ("53", "502", "split", 0.4, "Good", "Fair", 0),
        ("54", "503", "weak", 1.0, "Poor", "Good", 0),
        ("54", "504", "nowhere", 1.0, "Good", "Good", 1),
        ("55", "505", "unpeopled", 1.0, "Good", "Good", 0),
        ("59", "999", "other state", 0.1, "Poor", "Poor", 1),
    ], CROSS)
    study = spark.createDataFrame([(str(c),) for c in range(501, 507)], "sa4_code string")
    # The second row of region 51 stands far down the sheet.
    residents = [(51, 100), (52, 200), (53, 300), (54, 0), *[(600 + i, 1) for i in range(250)], (51, 100)]
    population = P.study_population(workbook(spark, residents, 1), last_row=None)
    assert {r["check"]: r["violations"] for r in P.validate_crosswalk(mapping, population, study).collect()} == {
        "missing_destination": 1, "duplicate_new_code": 1, "duplicate_old_code": 1, "weight_not_one": 2, "quality_not_good": 2,
        "null_geography": 1, "duplicate_population_key": 1, "population_not_positive_integer": 3}


def test_operator_coverage_over_time_matches_brute_force(spark):
    rows = [("2026-01", "Alpha", "101", False), ("2026-01", "Alpha", "101", False),
            ("2026-01", "Alpha", "102", False), ("2026-01", "Alpha", "103", True),
            ("2026-01", None, "101", False), ("2026-01", "Beta", None, False),
            ("2026-01", "Beta", "102", None), ("2026-02", "Alpha", "103", False),
            ("2026-02", "Beta", "102", False), ("2026-02", "Beta", "102", False)]
    df = spark.createDataFrame(rows, "month string, operator_standardised string, sa4_code string, "
                                     "is_upcoming boolean")
    got = {(r["month"], r["operator_standardised"]): (r["existing_locations"], r["regions_covered"])
           for r in FND.operator_coverage_over_time(df).collect()}
    sites, regions = defaultdict(int), defaultdict(set)
    for month, op, code, upcoming in rows:
        if code is not None and upcoming is False:
            sites[(month, op)] += 1
            regions[(month, op)].add(code)
    assert got == {k: (sites[k], len(regions[k])) for k in sites}
    assert got[("2026-01", "Alpha")] == (3, 2) and ("2026-01", "Beta") not in got
