"""Builders of small landed tables for tests."""

from __future__ import annotations

import datetime as dt

from regionlens.sources.tables import SOURCE_COLUMNS

T0 = dt.datetime(2026, 1, 5, 10, 0, 0)


def site_lines(spark, rows, file_name="sites_001_202601.csv", retrieved_at=T0, batch_id=1):
    """Landed lines from dicts of source fields (missing fields are null)."""
    out = []
    for i, r in enumerate(rows, start=2):
        out.append((batch_id, r.get("file_name", file_name), r.get("retrieved_at", retrieved_at),
                    r.get("line_number", i), *[r.get(c) for c in SOURCE_COLUMNS]))
    schema = ("batch_id bigint, file_name string, retrieved_at timestamp, line_number bigint, "
              + ", ".join(f"{c} string" for c in SOURCE_COLUMNS))
    return spark.createDataFrame(out, schema)


def box(xmin, ymin, xmax, ymax):
    xmin, ymin, xmax, ymax = (float(v) for v in (xmin, ymin, xmax, ymax))
    return [[{"x": xmin, "y": ymin}, {"x": xmax, "y": ymin}, {"x": xmax, "y": ymax},
             {"x": xmin, "y": ymax}, {"x": xmin, "y": ymin}]]


REGION_SCHEMA = ("sa4_code string, sa4_name string, gcc_code string, gcc_name string, ste_code string, "
                 "ste_name string, area_sqkm double, geometry array<array<array<struct<x:double,y:double>>>>, "
                 "srid int")


def regions(spark, rows):
    """Silver regions from (code, group, geometry parts) tuples."""
    data = [(code, f"Region {code}", gcc, "Greater Sydney" if gcc == "1GSYD" else "Rest of NSW", "1",
             "New South Wales", 100.0, parts, 7844) for code, gcc, parts in rows]
    return spark.createDataFrame(data, REGION_SCHEMA)
