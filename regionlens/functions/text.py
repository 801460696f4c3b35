"""Text normalisation expressions.

White space means the characters of the Unicode White_Space property
(spaces, tabs, line breaks, no-break spaces). They are listed explicitly:
a plain character class is much faster than a Unicode property lookup, and
stripping uses Spark's character-set trim instead of an anchored regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab to carriage return, space, next
# line, no-break space, ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
WS_CHARS = ("\t\n\u000b\u000c\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
            "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
WS = "[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"


def collapse_ws(c: Column) -> Column:
    """Every run of white space becomes one space; the ends are stripped.

    Null stays null and a blank value becomes ''.
    """
    return F.trim(F.regexp_replace(c, WS + "+", " "))


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (inner runs are kept)."""
    return F.trim(c, F.lit(WS_CHARS))


def nullif_empty(c: Column) -> Column:
    """'' becomes null (used after regexp_extract, which yields '' on no match)."""
    return F.when(c != "", c)


def replace_exact(c: Column, mapping: dict[str, str]) -> Column:
    """Replace exact values by their mapped value; other values pass through."""
    if not mapping:
        return c
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), c)
