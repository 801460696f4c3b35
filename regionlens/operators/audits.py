"""Checks of the enriched site table: rule violations and match summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..sources.tables import ValidationError


def _stack(row: DataFrame, checks: list[tuple[str, object]], name="check", value="violations") -> DataFrame:
    arr = F.array(*[F.struct(F.lit(n).alias(name), F.col(c).cast("long").alias(value)) for n, c in checks])
    return row.select(F.explode(arr).alias("_c")).select(f"_c.{name}", f"_c.{value}")


def validate_assignment(enriched: DataFrame, srid: int = config.POINT_SRID, strict: bool = False) -> DataFrame:
    """Violation count per enriched-site rule, every check present.

    With `strict` any violation fails the job and is named.
    """
    attrs = ["sa4_code", "sa4_name", "gcc_code", "gcc_name", "sa4_area_sqkm"]
    null_region = F.lit(False)
    for c in attrs:
        null_region = null_region | F.col(c).isNull()
    m = F.col("sa4_match_method")
    g = F.col("geometry")
    bad_point = (g.isNull() | g.x.isNull() | g.y.isNull() | F.isnan(g.x) | F.isnan(g.y)
                 | ~g.x.between(-180.0, 180.0) | ~g.y.between(-90.0, 90.0))
    point_srid = F.col("srid") if "srid" in enriched.columns else F.lit(srid)
    row = enriched.agg(
        F.when(F.count(F.lit(1)) == 0, 1).otherwise(0).alias("no_rows"),
        F.count_if(null_region).alias("null_region"),
        F.count_if(m.isNull()).alias("null_method"),
        F.count_if(m.isNotNull() & ~m.isin(config.METHOD_WITHIN, config.METHOD_FALLBACK)).alias("unknown_method"),
        F.count_if(bad_point).alias("invalid_point"),
        F.count_if(point_srid != srid).alias("srid"),
        F.count_if((m == config.METHOD_FALLBACK) & F.col("sa4_match_distance_m").isNull()).alias("fallback_without_distance"),
        F.count_if((m == config.METHOD_WITHIN) & F.col("sa4_match_distance_m").isNotNull()).alias("within_with_distance"),
    )
    names = ["no_rows", "null_region", "null_method", "unknown_method", "invalid_point", "srid",
             "fallback_without_distance", "within_with_distance"]
    checks = _stack(row, [(n, n) for n in names])
    if strict:
        found = {r["check"]: r["violations"] for r in checks.collect() if r["violations"]}
        if found:
            raise ValidationError(f"region assignment breaks its rules: {found}")
    return checks


def match_audit(enriched: DataFrame) -> DataFrame:
    """Count, share and largest distance per match method, unmatched included."""
    m = F.coalesce(F.col("sa4_match_method"), F.lit("unmatched"))
    row = enriched.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(m == n).alias(f"n_{n}") for n in (config.METHOD_WITHIN, config.METHOD_FALLBACK, "unmatched")],
        F.max(F.when(m == config.METHOD_FALLBACK, F.col("sa4_match_distance_m"))).alias("d_fallback"),
    )
    arr = F.array(*[
        F.struct(F.lit(n).alias("method"), F.col(f"n_{n}").cast("long").alias("site_count"),
                 (F.col("d_fallback") if n == config.METHOD_FALLBACK else F.lit(None).cast("double")).alias("max_distance_m"))
        for n in (config.METHOD_WITHIN, config.METHOD_FALLBACK, "unmatched")])
    out = row.select("total", F.explode(arr).alias("_m"))
    return out.select(
        "_m.method", "_m.site_count",
        F.try_divide(F.col("_m.site_count").cast("double"), F.col("total").cast("double")).alias("share"),
        "_m.max_distance_m")
