"""Site history restores every monthly file; nearest distances equal a full search."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from regionlens.operators.history import restore_file, site_history
from regionlens.operators import nearest
from regionlens.operators.nearest import nearest_distance
from regionlens.operators.proximity import nearest_dc_distance
from regionlens.sources.tables import SOURCE_COLUMNS

from helpers import site_lines

MONTHS = {"202601": ["a", "a", "b", None], "202602": ["a", "b", None], "202603": ["b", " b"], "202605": ["a", "b", None]}


def test_history_joins_unbroken_runs_and_restores_each_file(spark):
    rows = [{"file_name": f"net_{month}.csv", "line_number": n, "Station_name": name}
            for month in ("202601", "202603", "202605", "202602") for n, name in enumerate(MONTHS[month], 2)]
    records = site_lines(spark, [*rows, rows[0]])       # the last month listed lands late; one line lands twice
    history = site_history(records)
    got = {(r.Station_name, r.copies, r.valid_from, r.valid_to) for r in history.collect()}
    assert got == {("a", 2, "202601", "202602"), ("a", 1, "202602", "202603"), ("a", 1, "202605", None), ("b", 1, "202601", None),
                   (" b", 1, "202603", "202605"), (None, 1, "202601", "202603"), (None, 1, "202605", None)}
    for month, names in MONTHS.items():
        restored = restore_file(history, "net", month)
        assert restored.columns == SOURCE_COLUMNS
        assert Counter(r.Station_name for r in restored.collect()) == Counter(names)


def test_nearest_distance_equals_full_search(spark):
    rng = np.random.default_rng(3)
    # A dense town, a sparse country and one point far away.
    targets = np.concatenate([rng.normal(0, 300, (400, 2)), rng.uniform(-2e6, 2e6, (30, 2))])
    points = np.concatenate([rng.normal(0, 500, (200, 2)), rng.uniform(-3e6, 3e6, (200, 2)), [[2e7, -2e7]], targets[:5]])
    found = nearest_distance(*(spark.createDataFrame(p.tolist(), "X double, Y double") for p in (points, targets))).collect()
    wanted = {tuple(p): np.sqrt(((targets - p) ** 2).sum(axis=1)).min() for p in points}
    assert len(found) == len(wanted)
    assert all(r.distance == wanted[r.X, r.Y] for r in found)


def test_sites_without_dc_charging(spark):
    schema = "file_name string, line_number long, sa4_code string, is_upcoming boolean, charger_type string, longitude double, latitude double"
    sites = spark.createDataFrame([
        ("f", 1, "101", False, "AC", 151.0, -33.0), ("f", 2, "101", False, None, 151.0, -33.1), ("f", 3, "102", False, "DC", 151.0, -33.1),
        ("f", 4, "101", True, "DC", 151.0, -33.0), ("f", 5, None, False, "DC", 151.0, -33.0), ("f", 6, "101", True, "AC", 151.0, -33.0)], schema)
    got = {r.line_number: r.dc_distance_m for r in nearest_dc_distance(sites).collect()}
    assert set(got) == {1, 2} and got[2] == 0 and 10_900 < got[1] < 11_300
    assert [r.dc_distance_m for r in nearest_dc_distance(sites.where(F.col("line_number") == 1)).collect()] == [None]


def test_only_points_without_a_target_nearby_descend(spark, monkeypatch):
    descended, descend = [], nearest.near_cells
    monkeypatch.setattr(nearest, "near_cells", lambda points, *a: descended.extend(points.collect()) or descend(points, *a))
    targets = [(float(x), float(y)) for x in range(0, 4000, 100) for y in range(0, 4000, 100)]
    points = [(x + 30.0, y + 40.0) for x, y in targets] + [(900_000.0, 0.0)]
    found = nearest_distance(*(spark.createDataFrame(p, "X double, Y double") for p in (points, targets))).collect()
    assert {(r["X"], r["Y"]): r["distance"] for r in found} == {p: 50.0 for p in points[:-1]} | {points[-1]: 896_100.0}
    assert [tuple(r) for r in descended] == [points[-1]]
