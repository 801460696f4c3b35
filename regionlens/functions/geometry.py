"""Geometry expressions on plain columns: projection, WKT, segment tests.

Points are ``struct<x: double, y: double>`` with x the longitude; polygons
are arrays of parts, each an array of rings (the first is the outer ring),
each a closed vertex list. Everything here is a built-in column expression,
so it runs inside generated code on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# EPSG:9473, GDA2020 / Australian Albers: Albers equal-area conic on the
# GRS80 ellipsoid, standard parallels -18 and -36 degrees, latitude of origin
# 0, central meridian 132 degrees, no false easting or northing.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
ALBERS_PARALLEL_1 = -18.0
ALBERS_PARALLEL_2 = -36.0
ALBERS_ORIGIN_LAT = 0.0
ALBERS_CENTRAL_MERIDIAN = 132.0


class AlbersEqualArea:
    """Closed-form ellipsoidal Albers projection (Snyder 1987, eqs. 14-1 to 14-12)."""

    def __init__(self, a=GRS80_A, inv_f=GRS80_INV_F, lat1=ALBERS_PARALLEL_1,
                 lat2=ALBERS_PARALLEL_2, lat0=ALBERS_ORIGIN_LAT, lon0=ALBERS_CENTRAL_MERIDIAN):
        f = 1.0 / inv_f
        self.a = a
        self.e2 = 2 * f - f * f
        self.e = math.sqrt(self.e2)
        self.lon0 = lon0
        m1, m2 = self._m(lat1), self._m(lat2)
        q0, q1, q2 = self._q(lat0), self._q(lat1), self._q(lat2)
        self.n = (m1 * m1 - m2 * m2) / (q2 - q1)
        self.c = m1 * m1 + self.n * q1
        self.rho0 = a * math.sqrt(self.c - self.n * q0) / self.n

    def _m(self, lat):
        s = math.sin(math.radians(lat))
        return math.cos(math.radians(lat)) / math.sqrt(1 - self.e2 * s * s)

    def _q(self, lat):
        s = math.sin(math.radians(lat))
        e = self.e
        return (1 - self.e2) * (s / (1 - self.e2 * s * s)
                                - (1 / (2 * e)) * math.log((1 - e * s) / (1 + e * s)))

    def project(self, lon: float, lat: float) -> tuple[float, float]:
        """Project one coordinate in Python (used by tests and small lookups)."""
        rho = self.a * math.sqrt(self.c - self.n * self._q(lat)) / self.n
        theta = self.n * math.radians(lon - self.lon0)
        return rho * math.sin(theta), self.rho0 - rho * math.cos(theta)

    def columns(self, lon: Column, lat: Column) -> tuple[Column, Column]:
        """Projected (x, y) in metres as column expressions."""
        e, e2 = self.e, self.e2
        s = F.sin(F.radians(lat))
        q = F.lit(1 - e2) * (
            s / (F.lit(1.0) - F.lit(e2) * s * s)
            - F.lit(1 / (2 * e)) * F.log((F.lit(1.0) - F.lit(e) * s) / (F.lit(1.0) + F.lit(e) * s))
        )
        rho = F.lit(self.a) * F.sqrt(F.lit(self.c) - F.lit(self.n) * q) / F.lit(self.n)
        theta = F.lit(self.n) * F.radians(lon - F.lit(self.lon0))
        return rho * F.sin(theta), F.lit(self.rho0) - rho * F.cos(theta)


ALBERS = AlbersEqualArea()


def shortest_decimal(x: Column) -> Column:
    """A double as its shortest round-trip decimal text, without exponent
    and without trailing zeros ('151.2', '-33.86', '150', '0.000012')."""
    plain = x.cast("string")
    sign = F.when(plain.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(F.regexp_extract(plain, r"([0-9.]+)E", 1), r"\.0$|\.", "")
    point = F.regexp_extract(plain, r"E(-?[0-9]+)$", 1).try_cast("int") + 1      # digits before the point
    moved = F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)) \
        .when(point >= F.length(digits), F.rpad(digits, point, "0")) \
        .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, F.length(digits))))
    text = F.when(plain.contains("E"), F.concat(sign, moved)).otherwise(plain)
    return F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


def point_wkt(x: Column, y: Column) -> Column:
    return F.concat(F.lit("POINT ("), shortest_decimal(x), F.lit(" "), shortest_decimal(y), F.lit(")"))


def cross(ax, ay, bx, by, px, py) -> Column:
    """z of (b - a) x (p - a): positive when p is left of a->b."""
    return (bx - ax) * (py - ay) - (by - ay) * (px - ax)


def on_segment(x1, y1, x2, y2, px, py) -> Column:
    """p lies on the closed segment, with exact double arithmetic."""
    return (
        (cross(x1, y1, x2, y2, px, py) == 0)
        & (px >= F.least(x1, x2)) & (px <= F.greatest(x1, x2))
        & (py >= F.least(y1, y2)) & (py <= F.greatest(y1, y2))
    )


def ray_crosses(x1, y1, x2, y2, px, py) -> Column:
    """The horizontal ray from p towards +x crosses the edge (half-open rule).

    Uses the sign of a cross product instead of the x-intercept, so
    horizontal edges never divide by zero.
    """
    straddles = (y1 > py) != (y2 > py)
    c = cross(x1, y1, x2, y2, px, py)
    return straddles & F.when(y2 > y1, c > 0).otherwise(c < 0)


def segment_distance(x1, y1, x2, y2, px, py) -> Column:
    """Euclidean distance from p to the closed segment (x1, y1)-(x2, y2)."""
    dx = x2 - x1
    dy = y2 - y1
    len2 = dx * dx + dy * dy
    t = F.when(len2 == 0, F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), ((px - x1) * dx + (py - y1) * dy) / len2))
    )
    cx = x1 + t * dx
    cy = y1 + t * dy
    return F.sqrt((px - cx) * (px - cx) + (py - cy) * (py - cy))
