"""Population workbooks checked one by one, on small made-up cell tables."""

from pyspark.sql import functions as F

from regionlens.operators.workbook_rates import check_workbooks, workbook_rates

CELLS = "workbook_id long, file_name string, sheet string, row_num int, col_num int, text_value string, num_value double"
CROSSWALK = ("SA4_CODE_2021 string, SA4_NAME_2021 string, SA4_CODE_2026 string, SA4_NAME_2026 string, RATIO_FROM_TO double, "
             "INDIV_TO_REGION_QLTY_INDICATOR string, OVERALL_QUALITY_INDICATOR string, BMOS_NULL_FLAG int")


def workbook(number, residents, total):
    """Cells of one workbook: (code, residents) rows and the state total; text stays text."""
    def cell(sheet, row, col, v):
        text = isinstance(v, str)
        return (number, "same name.xlsx", sheet, row, col, v if text else None, None if text else float(v))
    out = [cell("Table 3", 6, c, h) for c, h in ((1, "S/T code"), (3, "SA4 code"), (4, "SA4 name"))]
    out += [cell("Table 3", 5, 6, 2025), cell("Table 5", 5, 3, 2025), cell("Table 5", 9, 1, 1)]
    if total is not None:
        out.append(cell("Table 5", 9, 3, total))
    for row, (code, people) in enumerate(residents, start=8):
        out += [cell("Table 3", row, 1, 1), cell("Table 3", row, 3, code), cell("Table 3", row, 4, "A region"),
                cell("Table 3", row, 6, people)]
    return out


def crosswalk(spark, weight=1.0):
    return spark.createDataFrame([("101", "East", "901", "East", weight, "Good", "Good", 0),
                                  ("102", "West", "902", "West", 1.0, "Good", "Good", 0)], CROSSWALK)


def regions(spark):
    return spark.createDataFrame([("901",), ("902",)], "sa4_code string")


def test_each_workbook_is_judged_by_itself(spark):
    books = [
        workbook(1, [(101, 20000), (102, 5000)], 25000),
        workbook(2, [(101, 20000), (102, "5000")], 25000),             # digits stored as text
        workbook(3, [(101, 20000), (102, 5000)], 25001),
        workbook(4, [(101, 20000)], 20000),                            # a region is missing
        workbook(5, [(101, 20000), (102, 4000), (102, 1000)], 25000),
        workbook(6, [(101, 20000), (102, 5000.5)], 25000),
        workbook(7, [(101, 20000), (102, 5000)], None),
        workbook(8, [], 0),
        workbook(9, [(101, 10000), (102, 40000)], 50000),
    ]
    cells = spark.createDataFrame([c for b in books for c in b], CELLS)
    checks, residents = check_workbooks(cells, crosswalk(spark), regions(spark))
    assert dict(map(tuple, checks.collect())) == {
        1: None, 2: "population_not_positive_integer", 3: "state_total", 4: "population_not_positive_integer",
        5: "duplicate_population_key", 6: "population_not_positive_integer", 7: "state_total",
        8: "population_not_positive_integer", 9: None}

    now = spark.createDataFrame([("901", 16000), ("902", 5000)], "sa4_code string, resident_population long")
    sites = spark.createDataFrame([("901", False, "DC"), ("901", False, "DC"), ("901", True, "DC"), ("901", False, "AC"),
                                   ("902", False, None), (None, False, "DC")],
                                  "sa4_code string, is_upcoming boolean, charger_type string")
    got = workbook_rates(checks, residents, now, sites).orderBy("workbook_id", "sa4_code")
    assert [tuple(r) for r in got.collect()] == [
        (1, "901", 20000, 4000, 1.0, 1.25), (1, "902", 5000, 0, 0.0, 0.0),
        (9, "901", 10000, -6000, 2.0, 1.25), (9, "902", 40000, 35000, 0.0, 0.0)]


def test_an_unsafe_crosswalk_makes_every_workbook_unusable(spark):
    cells = spark.createDataFrame(workbook(1, [(101, 20000), (102, 5000)], 25000), CELLS)
    checks, _ = check_workbooks(cells, crosswalk(spark, weight=0.5), regions(spark))
    assert [tuple(r) for r in checks.collect()] == [(1, "weight_not_one")]
    none, _ = check_workbooks(cells.where(F.lit(False)), crosswalk(spark), regions(spark))
    assert none.count() == 0
