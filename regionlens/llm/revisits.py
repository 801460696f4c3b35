"""Resolution of "not modified" revisit records of a web archive.

A revisit says that a page had not changed since it was last stored. It is
joined as of its time to the latest earlier full response of the same
canonical URL. If the validators agree, it becomes a full record again: the
stored payload, and the stored headers updated by those that a "not modified"
answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that describe the stored payload or one connection; a revisit never changes them.
KEPT_HEADERS = ["connection", "content-encoding", "content-length", "content-md5", "content-range", "content-type",
                "etag", "keep-alive", "last-modified", "proxy-authenticate", "proxy-authorization", "proxy-connection",
                "te", "trailer", "transfer-encoding", "upgrade"]

# Captures of one URL are put in order period by period, so that no task gets all of them.
PERIOD_SECONDS = 30 * 86400


def canonical_url(url: Column | str) -> Column:
    """The URL without scheme, `www.`, default port and fragment, host in lower case, query fields sorted."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.lower(F.regexp_extract(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r"^www\.", ""), r":(?:80|443)$", "")
    path = F.regexp_extract(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?]*([^?]*)", 1)
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, F.when(path == "", "/").otherwise(path), F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))


def _header(headers: str, name: str) -> Column:
    """A header's value by its lower-case name; null if absent or empty."""
    return F.nullif(F.trim(F.element_at(headers, name)), F.lit(""))


def _lower_names(headers: Column) -> Column:
    """Headers with lower-case names; of equal names the largest value counts, and null is no header."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    lower = F.array_sort(F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value"))))
    last = F.filter(lower, lambda e, i: ~F.exists(F.slice(lower, i + 2, F.size(lower)), lambda later: later["key"] == e["key"]))
    return F.map_from_entries(last)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve every revisit among `records`.

    Takes record_id, url, fetched_at, is_revisit, headers (a map) and payload.
    Returns, for each revisit, record_id, url, fetched_at, original_id,
    outcome, headers and payload. The outcome is `resolved`,
    `no_earlier_response` or `validator_mismatch`; only resolved revisits have
    a payload, the others keep their own headers. An ETag decides where both
    records have one (weak and strong alike), else Last-Modified; without a
    common validator the revisit is taken at its word. Of responses at one
    time, the one with the larger record_id is the latest, and a response at
    the revisit's own time is earlier if its record_id is smaller. Revisits
    with a null URL or time have no earlier response. Rows with one record_id
    are copies of one record: each copy of a revisit gives one row, and copies
    of a response count once. Other columns are ignored, and a table without
    revisits gives no rows.
    """
    rows = records.select("record_id", "url", "fetched_at", F.coalesce("is_revisit", F.lit(False)).alias("is_revisit"),
                          _lower_names(F.col("headers")).alias("headers"), "payload")
    seconds = F.unix_seconds(F.col("fetched_at").cast("timestamp"))
    captures = rows.select("record_id", "fetched_at", "is_revisit", canonical_url(F.col("url")).alias("page"),
                           F.floor(seconds / PERIOD_SECONDS).alias("period")).where("page is not null and period is not null")
    full = F.when(~F.col("is_revisit"), F.col("record_id"))
    earlier = Window.partitionBy("page", "period").orderBy("fetched_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    inside = captures.withColumn("near", F.last(full, ignorenulls=True).over(earlier)).where("is_revisit")

    when = F.struct("fetched_at", "record_id")
    before = Window.partitionBy("page").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    periods = captures.groupBy("page", "period").agg(F.max(F.when(~F.col("is_revisit"), when)).alias("latest")) \
        .select("page", "period", F.last("latest.record_id", ignorenulls=True).over(before).alias("far"))
    linked = inside.join(periods, ["page", "period"]) \
        .groupBy(F.col("record_id").alias("revisit_id")).agg(F.max(F.coalesce("near", "far")).alias("original_id"))

    revisits = rows.where("is_revisit").drop("payload", "is_revisit").join(linked, F.col("record_id") == F.col("revisit_id"), "left")
    stored = rows.where("not is_revisit").groupBy(F.col("record_id").alias("stored_id")).agg(
        F.max_by(F.struct(F.col("headers").alias("stored"), "payload"), F.coalesce("payload", F.lit(""))).alias("response"))
    # Revisits without an earlier response spread by their own id instead of meeting in one task.
    spread = F.coalesce("original_id", "record_id")
    both = revisits.join(stored, (spread == F.col("stored_id")) & F.col("original_id").isNotNull(), "left").select("*", "response.*")

    def strong(headers: str) -> Column:
        return F.regexp_replace(_header(headers, "etag"), r"^W/", "")

    same = F.coalesce(strong("headers") == strong("stored"),
                      _header("headers", "last-modified") == _header("stored", "last-modified"), F.lit(True))
    outcome = F.when(F.col("original_id").isNull(), "no_earlier_response").when(same, "resolved").otherwise("validator_mismatch")
    changes = F.map_filter("headers", lambda k, v: ~k.isin(KEPT_HEADERS))
    kept = F.map_filter("stored", lambda k, v: ~F.map_contains_key(changes, k))
    resolved = F.col("outcome") == "resolved"
    return both.withColumn("outcome", outcome).select(
        "record_id", "url", "fetched_at", "original_id", "outcome",
        F.when(resolved, F.map_concat(kept, changes)).otherwise(F.col("headers")).alias("headers"),
        F.when(resolved, F.col("payload")).alias("payload"))
