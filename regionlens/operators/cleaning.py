"""Flag-don't-drop cleaning of landed site lines into Silver sites.

Row rules are plain column expressions, so they fuse into one generated
projection. The three group-wise rules (plug fence, repeated coordinates,
attribute-identical duplicates) are computed per file with aggregates that
combine on the map side and are joined back; a coordinate that holds a large
share of a file is pre-aggregated before the shuffle and split by adaptive
skew handling in the join, never gathered into one window partition.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.numbers import parse_decimal
from ..functions.rows import split_by_keys
from ..session import stored
from ..functions.text import WS, collapse_ws, nullif_empty, replace_exact, strip_ws
from ..sources.tables import SOURCE_COLUMNS, require_columns
from .regions import checked_broadcast

LINE_KEY = ["file_name", "line_number"]

# Columns of the Silver site table, in order.
SILVER_COLUMNS = [
    "file_name", "line_number", "retrieved_at", "source_object_id",
    "operator_raw", "charger_type_raw", "charger_rating_raw", "lga_name_raw",
    "postcode_raw", "source", "station_name", "station_address", "operator",
    "operator_standardised", "number_of_plugs", "latitude", "longitude",
    "lga_name", "postcode", "charger_type", "is_upcoming", "address_postcode",
    "charger_power_kw", "charger_power_min_kw", "charger_power_max_kw",
    "coordinate_record_count", "address_needs_review", "postcode_conflict",
    "charger_rating_is_complex", "charger_rating_needs_review",
    "number_of_plugs_invalid", "number_of_plugs_high_outlier",
    "coordinate_invalid", "coordinate_direction_suspicious",
    "repeated_coordinate", "potential_duplicate",
]

FLAG_COLUMNS = [
    "address_needs_review", "postcode_conflict", "charger_rating_is_complex",
    "charger_rating_needs_review", "number_of_plugs_invalid",
    "number_of_plugs_high_outlier", "coordinate_invalid",
    "coordinate_direction_suspicious", "repeated_coordinate", "potential_duplicate",
]

# Patterns of the cleaning rules (Java regular expressions).
LOCALITY_ONLY_ADDRESS = r"^[A-Za-z .'-]+,\s*[0-9]{4}$"
FIRST_FOUR_DIGITS = r"([0-9]{4})"
ADDRESS_POSTCODE = r"\b([0-9]{4})\b(?:," + WS + "*Australia)?" + WS + "*$"
SIMPLE_POWER = r"(?i)^([0-9]+(?:\.[0-9]+)?)\s*(?:kW)?$"
COMPLEX_RATING = "(?i)[0-9]+" + WS + "*x" + WS + "*[0-9]+" + WS + "*kW"
POWER_VALUE = r"(?i)([0-9]+(?:\.[0-9]+)?)" + WS + "*kW"
LONG_LIMIT = 9.2e18


def _c(name: str):
    return F.col(name)


def base_columns() -> dict:
    """Stage 1: each raw field is normalised or parsed exactly once."""
    return {
        "station_name": collapse_ws(_c("Station_name")),
        "_address": collapse_ws(_c("Station_address")),
        "source": collapse_ws(_c("Source")),
        "_operator": collapse_ws(_c("Operator")),
        "lga_name": collapse_ws(_c("LGANAME")),
        "_type": F.upper(strip_ws(_c("Charger_Type"))),
        "_rating": collapse_ws(_c("Charger_rating")),
        "_pcode": strip_ws(_c("PCODE")),
        "_plugs": parse_decimal(_c("Number_of_plugs")),
        "latitude": parse_decimal(_c("Latitude")),
        "longitude": parse_decimal(_c("Longitude")),
        "_oid": strip_ws(_c("OBJECTID")),
    }


def text_columns(relabel: dict[str, str] = config.OPERATOR_RELABEL) -> dict:
    """Stage 2: cleaned address and operator labels, parsed rating parts."""
    return {
        "station_address": F.regexp_replace(_c("_address"), r"^[ ,]+|[ ,]+$", ""),
        "operator": replace_exact(_c("_operator"), relabel),
        "_simple": nullif_empty(F.regexp_extract(_c("_rating"), SIMPLE_POWER, 1)).try_cast("double"),
        "charger_rating_is_complex": F.coalesce(_c("_rating").rlike(COMPLEX_RATING), F.lit(False)),
        "_values": F.transform(F.regexp_extract_all(_c("Charger_rating"), F.lit(POWER_VALUE), 1),
                               lambda v: v.try_cast("double")),
    }


def derived_columns(aliases: dict[str, str] = config.OPERATOR_ALIASES) -> dict:
    """Stage 3: flags and values that read the stage-2 columns."""
    address = _c("station_address")
    postcode = nullif_empty(F.regexp_extract(_c("_pcode"), FIRST_FOUR_DIGITS, 1))
    address_postcode = nullif_empty(F.regexp_extract(address, ADDRESS_POSTCODE, 1))
    t = _c("_type")
    is_complex = _c("charger_rating_is_complex")
    simple = _c("_simple")
    v = _c("_plugs")
    valid_plugs = v.isNotNull() & (v > 0) & (v % 1 == 0) & (v < LONG_LIMIT)
    lat, lon = _c("latitude"), _c("longitude")
    oid = _c("_oid")
    return {
        "source_object_id": F.when(oid != "", oid.try_cast("long")),
        "operator_raw": _c("Operator"),
        "charger_type_raw": _c("Charger_Type"),
        "charger_rating_raw": _c("Charger_rating"),
        "lga_name_raw": _c("LGANAME"),
        "postcode_raw": _c("PCODE"),
        "operator_standardised": replace_exact(_c("operator"), aliases),
        "address_needs_review": F.coalesce(address.rlike(LOCALITY_ONLY_ADDRESS), F.lit(False)),
        "postcode": postcode,
        "address_postcode": address_postcode,
        "postcode_conflict": F.coalesce(postcode != address_postcode, F.lit(False)),
        "charger_type": F.when(t.isin("AC", "DC"), t),
        "is_upcoming": t == F.lit("UPCOMING"),
        "charger_power_kw": simple,
        "charger_power_min_kw": F.when(is_complex, F.array_min("_values")),
        "charger_power_max_kw": F.when(is_complex, F.array_max("_values")),
        "charger_rating_needs_review": _c("Charger_rating").isNotNull() & simple.isNull() & ~is_complex,
        "number_of_plugs": F.when(valid_plugs, v.cast("long")),
        "number_of_plugs_invalid": ~F.coalesce(valid_plugs, F.lit(False)),
        "coordinate_invalid": (lat.isNull() | lon.isNull() | ~lat.between(-90.0, 90.0)
                               | ~lon.between(-180.0, 180.0)),
        "coordinate_direction_suspicious": (F.coalesce(lat >= 0, F.lit(False))
                                            | F.coalesce(lon <= 0, F.lit(False))),
    }


TEMP_COLUMNS = ["_address", "_operator", "_type", "_rating", "_pcode", "_plugs", "_oid", "_simple", "_values"]


def row_rules(lines: DataFrame) -> DataFrame:
    """Apply every row-level rule; group-wise flags are added separately.

    Rules run in three projections so that each raw field is normalised
    once and later rules read the stored value instead of re-running the
    expressions that produced it.
    """
    require_columns(lines, SOURCE_COLUMNS, "site lines")
    df = lines.withColumns(base_columns()).withColumns(text_columns()).withColumns(derived_columns())
    return df.drop(*TEMP_COLUMNS)


def plug_fences(df: DataFrame) -> DataFrame:
    """Per file: the upper interquartile fence Q3 + 1.5 * (Q3 - Q1).

    `percentile` is exact with linear interpolation at p * (n - 1) and keeps
    a count per distinct value, so its buffer grows with the number of
    distinct plug counts, not with rows, and combines on the map side.
    """
    q = df.groupBy("file_name").agg(
        F.percentile(_c("number_of_plugs"), F.array(F.lit(0.25), F.lit(0.75))).alias("q")
    )
    q1 = F.col("q")[0]
    q3 = F.col("q")[1]
    return q.select("file_name", (q3 + F.lit(1.5) * (q3 - q1)).alias("plug_fence"))


DUPLICATE_KEY = ["latitude", "longitude", "operator", "number_of_plugs", "charger_type",
                 "charger_rating_raw"]


def shared_positions(df: DataFrame) -> DataFrame:
    """Lines that share a valid coordinate with others of their file, with the
    number of lines there and of those with the same duplicate key.

    Most lines stand alone. They leave after the first count and are not moved
    again, so the longer keys are compared for the others only.
    """
    place = ["file_name", "latitude", "longitude"]
    valid = df.filter(~_c("coordinate_invalid")).select(*LINE_KEY, *DUPLICATE_KEY)
    places = stored(valid.groupBy(*place).agg(
        F.count(F.lit(1)).alias("coordinate_record_count")).where("coordinate_record_count > 1"), "shared-places")
    shared = stored(_join_same(split_by_keys(valid, places, place)[0], places, place, "inner"), "shared-positions")
    keys = ["file_name", *DUPLICATE_KEY]
    twins = shared.groupBy(*keys).agg(F.count(F.lit(1)).alias("dup_count")).where("dup_count > 1")
    return _join_same(shared, twins, keys, "left").select(*LINE_KEY, "coordinate_record_count", "dup_count")


def _join_same(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """`left` with the other columns of `right` where all keys agree; nulls agree with each other."""
    right = right.withColumnsRenamed({k: "_k_" + k for k in keys})
    same = reduce(and_, [F.col(k).eqNullSafe(F.col("_k_" + k)) for k in keys])
    return left.join(right, same, how).drop(*["_k_" + k for k in keys])


def plug_flags(df: DataFrame, fences: DataFrame | None = None) -> DataFrame:
    """Add the flag of plug counts above their file's fence.

    The fences have one row per file and are broadcast after a check of their
    size, so the wide rows are not shuffled by file.
    """
    high = F.coalesce(_c("number_of_plugs") > _c("plug_fence"), F.lit(False))
    return df.join(checked_broadcast(plug_fences(df) if fences is None else fences), "file_name", "left") \
        .withColumn("number_of_plugs_high_outlier", high).drop("plug_fence")


def group_columns(rules: DataFrame) -> DataFrame:
    """The few columns that the group-wise flags need, each computed once and stored."""
    return stored(rules.select(*LINE_KEY, "coordinate_invalid", *DUPLICATE_KEY), "site-groups")


def colocation_flags(lines: DataFrame, sites: DataFrame) -> DataFrame:
    """Add coordinate counts and the flags of repeated coordinates and potential duplicates to `lines`.

    `sites` has the `group_columns` of the same lines. The flags are joined by
    line, so `lines` need no other column and may still be as they landed. Only
    lines that may have flags are moved. The count stays null for lines that
    stand alone; see `coordinate_count`.
    """
    shared = stored(shared_positions(sites), "shared-lines")
    near, alone = split_by_keys(lines, shared, LINE_KEY)
    counts = {c: F.lit(None).cast("long") for c in ("coordinate_record_count", "dup_count")}
    return _join_same(near, shared, LINE_KEY, "left").unionByName(alone.withColumns(counts)).withColumns({
        "repeated_coordinate": _c("coordinate_record_count").isNotNull(),
        "potential_duplicate": _c("dup_count").isNotNull(),
    }).drop("dup_count")


def coordinate_count():
    """Lines of the file at a line's coordinate: 0 without a valid one, 1 where it stands alone."""
    return F.coalesce(_c("coordinate_record_count"), F.when(_c("coordinate_invalid"), 0).otherwise(1)).cast("long")


def clean_site_lines(lines: DataFrame) -> DataFrame:
    """Silver sites from distinct landed lines (one row each, none dropped).

    `lines` must hold whole files: group-wise flags are computed per file.
    They are computed from the few columns that they need. Lines that stand
    alone at their position stay where they were read; the others are moved as
    landed, which is narrower than Silver rows.
    """
    sites = group_columns(row_rules(lines))
    rules = row_rules(colocation_flags(lines, sites)).withColumn("coordinate_record_count", coordinate_count())
    return plug_flags(rules, plug_fences(sites)).select(*SILVER_COLUMNS)


# Expected-result SQL (DuckDB dialect) for the row-level cleaning rules. The
# white-space class is the same character list as in functions.text.
_WS_SQL = "[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
_WS_CHARS_SQL = ("chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(133) || chr(160) || chr(5760)"
                 " || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198)"
                 " || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239)"
                 " || chr(8287) || chr(12288)")

CLEAN_TEXT_FIELDS_SQL = f"""
WITH lines AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_number ORDER BY batch_id) AS k
                 FROM site_records) WHERE k = 1
), c AS (
  SELECT file_name, line_number,
         trim(regexp_replace(Station_name, '{_WS_SQL}+', ' ', 'g'), ' ') AS station_name,
         regexp_replace(trim(regexp_replace(Station_address, '{_WS_SQL}+', ' ', 'g'), ' '),
                        '^[ ,]+|[ ,]+$', '', 'g') AS station_address,
         trim(regexp_replace(Source, '{_WS_SQL}+', ' ', 'g'), ' ') AS source,
         trim(regexp_replace(Operator, '{_WS_SQL}+', ' ', 'g'), ' ') AS op,
         trim(regexp_replace(LGANAME, '{_WS_SQL}+', ' ', 'g'), ' ') AS lga_name
  FROM lines
), o AS (
  SELECT *, CASE WHEN op = 'Non-Networked' THEN 'Non-networked' ELSE op END AS operator FROM c
)
SELECT file_name, line_number, station_name, station_address, source, operator, lga_name,
       CASE operator WHEN 'Tesla Motors' THEN 'Tesla' WHEN 'BP Australia' THEN 'BP'
                     WHEN 'NRMA Electric' THEN 'NRMA' ELSE operator END AS operator_standardised,
       coalesce(regexp_full_match(station_address, '[A-Za-z .''-]+,[ ]*[0-9]{{4}}'), false) AS address_needs_review
FROM o
"""

VALIDATE_COORDINATES_SQL = f"""
WITH lines AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_number ORDER BY batch_id) AS k
                 FROM site_records) WHERE k = 1
), t AS (
  SELECT file_name, line_number, trim(Latitude, {_WS_CHARS_SQL}) AS la, trim(Longitude, {_WS_CHARS_SQL}) AS lo
  FROM lines
), p AS (
  SELECT file_name, line_number,
         CASE WHEN regexp_full_match(la, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(la AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(lo, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(lo AS DOUBLE) END AS longitude
  FROM t
)
SELECT file_name, line_number, latitude, longitude,
       (latitude IS NULL OR longitude IS NULL OR latitude NOT BETWEEN -90 AND 90
        OR longitude NOT BETWEEN -180 AND 180) AS coordinate_invalid,
       (coalesce(latitude >= 0, false) OR coalesce(longitude <= 0, false)) AS coordinate_direction_suspicious
FROM p
"""

VALIDATE_PLUGS_SQL = f"""
WITH lines AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_number ORDER BY batch_id) AS k
                 FROM site_records) WHERE k = 1
), p AS (
  SELECT file_name, line_number, trim(Number_of_plugs, {_WS_CHARS_SQL}) AS t FROM lines
), v AS (
  SELECT file_name, line_number,
         CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(t AS DOUBLE) END AS x
  FROM p
), n AS (
  SELECT file_name, line_number,
         CASE WHEN x > 0 AND x = floor(x) AND x < 9.2e18 THEN x::BIGINT END AS number_of_plugs
  FROM v
), f AS (
  SELECT file_name, quantile_cont(number_of_plugs, 0.25) AS q1, quantile_cont(number_of_plugs, 0.75) AS q3
  FROM n GROUP BY file_name
)
SELECT n.file_name, n.line_number, n.number_of_plugs, n.number_of_plugs IS NULL AS number_of_plugs_invalid,
       coalesce(n.number_of_plugs > f.q3 + 1.5 * (f.q3 - f.q1), false) AS number_of_plugs_high_outlier
FROM n JOIN f USING (file_name)
"""

EXTRACT_POSTCODES_SQL = f"""
WITH lines AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_number ORDER BY batch_id) AS k
                 FROM site_records) WHERE k = 1
), c AS (
  SELECT file_name, line_number,
         nullif(regexp_extract(trim(PCODE, {_WS_CHARS_SQL}), '([0-9]{{4}})', 1), '') AS postcode,
         regexp_replace(trim(regexp_replace(Station_address, '{_WS_SQL}+', ' ', 'g'), ' '),
                        '^[ ,]+|[ ,]+$', '', 'g') AS station_address
  FROM lines
), a AS (
  SELECT file_name, line_number, postcode,
         nullif(regexp_extract(station_address, '\\b([0-9]{{4}})\\b(?:,{_WS_SQL}*Australia)?{_WS_SQL}*$', 1), '')
           AS address_postcode
  FROM c
)
SELECT file_name, line_number, postcode, address_postcode,
       coalesce(postcode <> address_postcode, false) AS postcode_conflict
FROM a
"""

PARSE_CHARGER_FIELDS_SQL = f"""
WITH lines AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_number ORDER BY batch_id) AS k
                 FROM site_records) WHERE k = 1
), c AS (
  SELECT file_name, line_number, Charger_rating AS raw,
         upper(trim(Charger_Type, {_WS_CHARS_SQL})) AS t,
         trim(regexp_replace(Charger_rating, '{_WS_SQL}+', ' ', 'g'), ' ') AS r
  FROM lines
), p AS (
  SELECT *,
         TRY_CAST(nullif(regexp_extract(r, '(?i)^([0-9]+(?:\\.[0-9]+)?)\\s*(?:kW)?$', 1), '') AS DOUBLE) AS simple,
         coalesce(regexp_matches(r, '(?i)[0-9]+{_WS_SQL}*x{_WS_SQL}*[0-9]+{_WS_SQL}*kW'), false) AS complex,
         list_transform(regexp_extract_all(raw, '(?i)([0-9]+(?:\\.[0-9]+)?){_WS_SQL}*kW', 1),
                        lambda v: TRY_CAST(v AS DOUBLE)) AS vals
  FROM c
)
SELECT file_name, line_number, CASE WHEN t IN ('AC', 'DC') THEN t END AS charger_type,
       t = 'UPCOMING' AS is_upcoming, simple AS charger_power_kw, complex AS charger_rating_is_complex,
       CASE WHEN complex THEN list_min(vals) END AS charger_power_min_kw,
       CASE WHEN complex THEN list_max(vals) END AS charger_power_max_kw,
       (raw IS NOT NULL AND simple IS NULL AND NOT complex) AS charger_rating_needs_review
FROM p
"""

FLAG_COLOCATED_SQL = f"""
WITH coords AS ({VALIDATE_COORDINATES_SQL}),
plugs AS ({VALIDATE_PLUGS_SQL}),
texts AS ({CLEAN_TEXT_FIELDS_SQL}),
types AS ({PARSE_CHARGER_FIELDS_SQL}),
raw AS (
  SELECT file_name, line_number, any_value(Charger_rating) AS charger_rating_raw
  FROM site_records GROUP BY file_name, line_number
),
r AS (
  SELECT c.file_name, c.line_number, c.latitude, c.longitude, c.coordinate_invalid, t.operator,
         p.number_of_plugs, y.charger_type, w.charger_rating_raw
  FROM coords c JOIN plugs p USING (file_name, line_number) JOIN texts t USING (file_name, line_number)
  JOIN types y USING (file_name, line_number) JOIN raw w USING (file_name, line_number)
), v AS (
  SELECT *,
         count(*) OVER (PARTITION BY file_name, latitude, longitude) AS n_coord,
         count(*) OVER (PARTITION BY file_name, latitude, longitude, operator, number_of_plugs, charger_type,
                                     charger_rating_raw) AS n_dup
  FROM r WHERE NOT coordinate_invalid
)
SELECT r.file_name, r.line_number, coalesce(v.n_coord, 0)::BIGINT AS coordinate_record_count,
       coalesce(v.n_coord > 1, false) AS repeated_coordinate, coalesce(v.n_dup > 1, false) AS potential_duplicate
FROM r LEFT JOIN v USING (file_name, line_number)
"""
