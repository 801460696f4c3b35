"""Numeric parsing and rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_ws

# A finite decimal number written in plain or exponent notation. Spark's own
# string-to-double cast also accepts 'NaN', 'Infinity' and suffixes such as
# '4d', so text is matched against this pattern before casting.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal(c: Column) -> Column:
    """Trimmed text read as a finite double; anything else gives null."""
    t = strip_ws(c)
    value = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)       # '1e999' is beyond every double


def round_half_away(x: Column, places: int) -> Column:
    """Round to `places` decimals with halves away from zero.

    Spark rounds a double through its shortest decimal text, so 1.005 rounds
    to 1.01 as written rather than to 1.0 as its binary value would.
    """
    return F.round(x, places)


def safe_div(num: Column, den: Column) -> Column:
    """num / den as double; null when either side is null or den is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))
