from regionlens.operators import measures as M

FACT = ("file_name string, line_number bigint, station_name string, station_address string, "
        "operator_standardised string, number_of_plugs bigint, charger_type string, is_upcoming boolean, "
        "charger_power_kw double, sa4_code string, sa4_name string, gcc_code string, gcc_name string, "
        "latitude double, longitude double")


def fact(spark):
    rows = [
        ("f", 1, "A", "a1", "Op1", 2, "DC", False, 50.0, "101", "R1", "1GSYD", "Greater Sydney", -33.0, 151.0),
        ("f", 2, None, "b1", "Op1", 4, "AC", False, 22.0, "101", "R1", "1GSYD", "Greater Sydney", -33.1, 151.0),
        ("f", 3, "", "c1", "Op2", None, None, True, None, "102", "R2", "1RNSW", "Rest of NSW", -34.0, 150.0),
        ("f", 4, "D", "d1", None, 1, "DC", None, 7.0, "102", "R2", "1RNSW", "Rest of NSW", -34.1, 150.0),
    ]
    df = spark.createDataFrame(rows, FACT)
    return df.withColumns({"charger_type_display": M.F.coalesce("charger_type", M.F.lit("Unknown")),
                           "station_display": M.F.coalesce("station_name", "station_address")})


def selections(spark):
    rows = [("all", None, None), ("syd", "gcc_name", "Greater Sydney"), ("dc", "charger_type", "DC"),
            ("up", "is_upcoming", "true"), ("none", "operator_standardised", "Nobody"),
            ("two", "sa4_code", "101"), ("two", "sa4_code", "102"), ("syd_dc", "gcc_name", "Greater Sydney"),
            ("syd_dc", "charger_type", "DC"), ("disp", "charger_type_display", "DC")]
    return spark.createDataFrame(rows, "scenario string, dimension string, value string")


def as_dict(df, key="scenario"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_filtered_sites(spark):
    got = {(r["scenario"], r["line_number"]) for r in M.filtered_sites(fact(spark), selections(spark)).collect()}
    want = {("all", i) for i in (1, 2, 3, 4)} | {("syd", 1), ("syd", 2), ("dc", 1), ("dc", 4), ("up", 3),
                                                  ("two", 1), ("two", 2), ("two", 3), ("two", 4), ("syd_dc", 1),
                                                  ("disp", 1), ("disp", 4)}
    assert got == want


def test_kpis(spark):
    t = as_dict(M.kpi_totals(M.fact_cells(fact(spark)), selections(spark)))
    assert (t["all"]["total_charging_locations"], t["all"]["total_plugs"]) == (4, 7)
    assert t["all"]["avg_plugs_per_location"] == 7 / 4
    assert (t["none"]["total_charging_locations"], t["none"]["total_plugs"], t["none"]["avg_plugs_per_location"]) \
        == (0, None, None)
    s = as_dict(M.kpi_status(M.fact_cells(fact(spark)), selections(spark)))
    assert (s["up"]["existing_locations"], s["up"]["upcoming_locations"]) == (2, 1)
    k = as_dict(M.kpi_type(M.fact_cells(fact(spark)), selections(spark)))
    assert (k["disp"]["ac_locations"], k["disp"]["dc_locations"]) == (1, 2)
    assert (k["dc"]["ac_locations"], k["dc"]["dc_locations"]) == (0, 2)
    d = as_dict(M.kpi_distinct(M.fact_cells(fact(spark)), selections(spark)))
    assert (d["all"]["operator_count"], d["all"]["sa4_count"]) == (2, 2)
    assert (d["none"]["operator_count"], d["none"]["sa4_count"]) == (0, 0)


def test_each_measure_by_hand(spark):
    """Made-up sites; expected values are worked out from the rows of `fact`."""
    cells = M.fact_cells(fact(spark))
    power = {k: (r["avg_charger_power_kw"], r["max_charger_power_kw"]) for k, r in as_dict(M.kpi_power(cells, selections(spark))).items()}
    assert power == {"all": ((50 + 22 + 7) / 3, 50.0), "syd": (36.0, 50.0), "dc": (28.5, 50.0), "up": (None, None), "none": (None, None),
                     "two": ((50 + 22 + 7) / 3, 50.0), "syd_dc": (50.0, 50.0), "disp": (28.5, 50.0)}
    more = spark.createDataFrame([("both", "is_upcoming", "false"), ("both", "charger_type_display", "AC"), ("odd", "no_such", "x"),
                                  ("odd", "sa4_code", "101"), ("twice", "sa4_code", "101"), ("twice", "sa4_code", "101")],
                                 "scenario string, dimension string, value string")
    rates = spark.createDataFrame([("101", "Greater Sydney", 100), ("102", "Rest of NSW", 300), ("103", "Rest of NSW", 0)],
                                  "sa4_code string, gcc_name string, resident_population bigint")
    labels = spark.createDataFrame([("f", "g", "t")], "focus_label string, gap_label string, top_label string")
    got = {r[0]: tuple(r)[1:] for r in M.measure_scenarios(cells, rates, more, labels).collect()}
    # Status counts overlook the status and type counts the display type, each only its own.
    assert got == {
        "both": (1, 4, 4.0, 22.0, 22.0, 1, 1, 1, 0, 1, 1, 400, 25.0, 0.0, "f", "g", "t"),
        "odd": (0, None, None, None, None, 0, 0, 0, 0, 0, 0, 100, 0.0, 0.0, "f", "g", "t"),
        "twice": (2, 6, 3.0, 36.0, 50.0, 1, 1, 2, 0, 1, 1, 100, 200.0, 100.0, "f", "g", "t"),
    }


def test_population_measure_ignores_type(spark):
    rates = spark.createDataFrame([("101", "Greater Sydney", 100), ("102", "Rest of NSW", 300)],
                                  "sa4_code string, gcc_name string, resident_population bigint")
    p = as_dict(M.resident_population_measure(rates, selections(spark)))
    assert p["all"]["resident_population"] == 400 and p["dc"]["resident_population"] == 400
    assert p["syd"]["resident_population"] == 100 and p["syd_dc"]["resident_population"] == 100
    r = as_dict(M.per_capita_rates(M.fact_cells(fact(spark)), rates, selections(spark)))
    assert r["all"]["existing_per_10000"] == 2 * 10000 / 400
    assert r["all"]["existing_dc_per_10000"] == 1 * 10000 / 400


def test_site_details_positions(spark):
    out = M.site_details(fact(spark), selections(spark)).filter("scenario = 'all'").orderBy("position").collect()
    assert [r["station_display"] for r in out] == ["", "A", "D", "b1"]
    assert [r["position"] for r in out] == [1, 2, 3, 4]


def test_top_n_keeps_ties(spark):
    out = M.top_n_in_selection(M.fact_cells(fact(spark)), selections(spark), n=1).filter("scenario = 'two'").collect()
    assert {(r["operator_standardised"], r["rank"]) for r in out} == {("Op1", 1)}
    out = M.top_n_in_selection(M.fact_cells(fact(spark)), selections(spark), n=1).filter("scenario = 'dc'").collect()
    assert {(r["operator_standardised"], r["rank"]) for r in out} == {("Op1", 1)}
