import numpy as np

from regionlens import config
from regionlens.operators import audits, cleaning, gold, profiling

from helpers import site_lines


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [("a", float(v)) for v in rng.integers(0, 50, 997)] + [("b", float(v)) for v in rng.normal(0, 1, 401)] \
        + [("c", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {(r["g"], r["p"]): r["q"] for r in profiling.exact_quantiles(df, "g", "v", [0.25, 0.5, 0.75]).collect()}
    for g in ("a", "b", "c"):
        vals = np.array([v for k, v in rows if k == g])
        for p in (0.25, 0.5, 0.75):
            assert abs(got[(g, p)] - np.percentile(vals, p * 100)) < 1e-9


def test_numeric_profile_columns(spark):
    df = spark.createDataFrame([(1, 2.0), (3, None), (None, float("nan"))], "number_of_plugs bigint, latitude double")
    out = {r["column_name"]: r for r in profiling.numeric_profile(df, ["number_of_plugs", "latitude"]).collect()}
    assert out["number_of_plugs"]["count"] == 2 and out["number_of_plugs"]["q50"] == 2.0
    assert out["latitude"]["count"] == 1 and out["latitude"]["std"] is None and out["latitude"]["q75"] == 2.0


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_value_counts_include_null(spark):
    df = spark.createDataFrame([("x", 1), ("x", None), (None, 1), ("X", 1)], "a string, b long")
    assert rows(profiling.value_counts(df, ["a", "b"]), "column_name", "value") == [
        ("a", None, 1, 0.25), ("a", "X", 1, 0.25), ("a", "x", 2, 0.5), ("b", None, 1, 0.25), ("b", "1", 3, 0.75)]


def test_histogram_bins_hold_their_start_and_the_last_its_end(spark):
    df = spark.createDataFrame([(v,) for v in (0, 4, 5, 15, 20, 20, None)], "number_of_plugs long")
    assert rows(profiling.histogram(df, bins=4), "bin") == [(0, 0.0, 5.0, 2), (1, 5.0, 10.0, 1), (2, 10.0, 15.0, 0), (3, 15.0, 20.0, 3)]
    same = profiling.histogram(df.where("number_of_plugs = 4"), bins=2)
    assert rows(same, "bin") == [(0, 3.5, 4.0, 0), (1, 4.0, 4.5, 1)]


def test_cardinality_counts_values_not_nulls(spark):
    df = spark.createDataFrame([("x", None), ("x", 1), (None, 2)], "a string, b long")
    assert rows(profiling.cardinality_profile({"t": df}), "column_name") == [("t", "a", 2, 1), ("t", "b", 2, 2)]


def test_colocation_summary_lists_what_a_place_holds(spark):
    schema = "file_name string, latitude double, longitude double, repeated_coordinate boolean, operator string, number_of_plugs long, charger_type string"
    df = spark.createDataFrame([("f", 1.0, 2.0, True, "Volt", 10, "AC"), ("f", 1.0, 2.0, True, "Amp", 9, None),
                                ("f", 1.0, 2.0, True, "Amp", 9, "AC"), ("f", 3.0, 2.0, False, "Amp", 1, "DC")], schema)
    assert rows(profiling.colocation_summary(df)) == [("f", 1.0, 2.0, 3, "Amp, Volt", "9, 10", "AC")]


def test_case_variants_fold_beyond_lower_case(spark):
    df = spark.createDataFrame([("Straße", "a"), ("STRASSE", "b"), ("STRASSE", None), ("Amp", "c")], "operator string, lga_name string")
    assert rows(profiling.case_variants(df)) == [("operator", "strasse", ["STRASSE", "Straße"], 2, 3)]


def test_audits_of_landed_formats_and_flags(spark):
    lines = site_lines(spark, [
        dict(Station_name="A", Station_address=" , 1 Road", PCODE="NSW 2000", Charger_rating="fast", Latitude="-33.5", Longitude="151"),
        dict(Station_address="1 Road", PCODE="2000", Charger_rating="22 kW", Latitude="0", Longitude="0", Operator="Amp"),
        dict(Station_name="C", PCODE=" 2000 ", Charger_rating="fast", Latitude="95", Longitude="151"), {}])
    found = {r.check: (r.row_count, r.distinct_values) for r in profiling.format_audit(lines).collect()}
    assert found == {"address_stray_comma": (1, 1), "postcode_not_four_digits": (1, 1), "rating_unparsed": (2, 1)}
    sites = cleaning.clean_site_lines(lines)
    flags = {r.check: (r.row_count, r.share) for r in profiling.quality_summary(sites).collect()}
    assert flags["missing_station_name"] == (2, 0.5) and flags["missing_operator"] == (3, 0.75)
    assert flags["coordinate_invalid"] == (2, 0.5)
    audit = profiling.coordinate_audit(sites).first()
    assert (audit["rows"], audit["missing_latitude"], audit["out_of_range"], audit["zero_zero"]) == (4, 1, 1, 1)
    assert (audit["min_latitude"], audit["max_latitude"], audit["max_longitude"]) == (-33.5, 0.0, 151.0)


def test_top_records_break_ties_by_line(spark):
    schema = ("file_name string, line_number long, station_name string, operator_standardised string, charger_power_kw double, "
              "number_of_plugs long, number_of_plugs_high_outlier boolean")
    df = spark.createDataFrame([("f", 4, "a", "x", 50.0, 90, True), ("f", 3, "b", "x", 50.0, 80, True), ("f", 2, "c", "x", 22.0, 99, False),
                                ("f", 5, "d", "x", None, 1, False)], schema)
    assert [(r["list"], r["rank"], r["line_number"], r["value"]) for r in profiling.top_records(df, 2).orderBy("list", "rank").collect()] == [
        ("highest_power", 1, 3, 50.0), ("highest_power", 2, 4, 50.0), ("plug_outliers", 1, 4, 90.0), ("plug_outliers", 2, 3, 80.0)]


def test_match_audit_shows_every_method(spark):
    df = spark.createDataFrame([(config.METHOD_WITHIN, None)] * 2 + [(config.METHOD_FALLBACK, 3.5), (None, None)],
                               "sa4_match_method string, sa4_match_distance_m double")
    assert rows(audits.match_audit(df)) == [
        (config.METHOD_WITHIN, 2, 0.5, None), (config.METHOD_FALLBACK, 1, 0.25, 3.5), ("unmatched", 1, 0.25, None)]


def test_baseline_rankings_put_missing_values_last(spark):
    regions = spark.createDataFrame([("2", "B", None, 5), ("1", "A", 1.5, 5)],
                                    "sa4_code string, sa4_name string, locations_per_1000_sqkm double, charging_location_count long")
    operators = spark.createDataFrame([("Amp", 1, 7), ("Volt", 2, 3)],
                                      "operator_name string, sa4_coverage_count long, charging_location_count long")
    got = [(r["ranking"], r["key_value"]) for r in gold.baseline_rankings(regions, operators).orderBy("ranking", "position").collect()]
    assert got == [("operators_by_coverage", "Volt"), ("operators_by_coverage", "Amp"), ("operators_by_sites", "Amp"), ("operators_by_sites", "Volt"),
                   ("regions_by_density", "1"), ("regions_by_density", "2"), ("regions_by_sites", "1"), ("regions_by_sites", "2")]


def test_duplicate_rows_are_counted_without_moving_their_texts(spark):
    lines = site_lines(spark, [dict(Operator="A"), dict(Source="A"), dict(Operator="A"), dict()])
    counts = profiling.duplicate_rows(lines)
    assert [tuple(r) for r in counts.orderBy("scope").collect()] == [("all_columns", 4, 4, 0), ("source_columns", 4, 3, 1)]
    plan = counts._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not any("Operator" in line for line in moved)
