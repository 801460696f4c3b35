"""Provenance of landed files: manifests, sidecar checks, catalogue choice.

Checksums are computed by Spark's built-in `sha2` on the binary content
column, so files are hashed on the executors that hold them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from ..functions.text import strip_ws

SIDECAR_FIELDS = ["dataset_id", "resource_id", "resource_name", "resource_format", "source_url",
                  "retrieved_at_utc", "local_filename", "file_size_bytes", "sha256", "http_content_type"]
SIDECAR_SCHEMA = StructType([StructField(f, StringType()) for f in SIDECAR_FIELDS])

RESOURCE_SCHEMA = StructType([StructField(f, StringType()) for f in
                              ("id", "name", "format", "url", "last_modified", "description")])
CATALOGUE_SCHEMA = StructType([
    StructField("success", BooleanType()),
    StructField("result", StructType([StructField("resources", ArrayType(RESOURCE_SCHEMA))])),
])


def base_name(path):
    return F.regexp_extract(path, r"([^/]*)$", 1)


def file_manifest(downloads: DataFrame) -> DataFrame:
    """Name, extension, size, SHA-256 and time of every landed file."""
    name = base_name(F.col("path"))
    ext = F.when(name.contains("."), F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1)))
    return downloads.select(
        "download_id", "path", name.alias("file_name"), ext.alias("extension"),
        F.octet_length("content").cast("long").alias("size_bytes"),
        F.sha2(F.col("content"), 256).alias("sha256"), "modified_at")


def sidecar_path(path):
    """The provenance sidecar of a file: its extension replaced by 'metadata.json'."""
    return F.regexp_replace(path, r"\.[^./]*$", ".metadata.json")


def verify_snapshot(downloads: DataFrame, sidecars: DataFrame) -> DataFrame:
    """Per file (and orphan sidecar): 'ok', 'mismatch', 'missing' or 'orphan'
    with the failing sidecar fields in a fixed order."""
    files = file_manifest(downloads).select(
        "path", "file_name", "size_bytes", "sha256", sidecar_path(F.col("path")).alias("sc_path"))
    sc = sidecars.select(F.col("path").alias("sc_path"), "body").distinct() \
        .withColumn("meta", F.from_json("body", SIDECAR_SCHEMA))
    url = F.col("meta.source_url")
    checks = [
        ("sha256", F.coalesce(F.col("meta.sha256") != F.col("sha256"), F.col("meta.sha256").isNull())),
        ("file_size_bytes", F.coalesce(F.col("meta.file_size_bytes").try_cast("long") != F.col("size_bytes"),
                                       F.lit(True))),
        ("local_filename", F.coalesce(F.col("meta.local_filename") != F.col("file_name"), F.lit(True))),
        ("source_url", url.isNull() | (strip_ws(url) != url)),
    ]
    joined = files.join(sc, "sc_path", "left")
    per_file = joined.groupBy("path").agg(
        F.count("body").alias("n_sidecars"),
        *[F.max(F.when(F.col("body").isNotNull(), c)).alias(f"bad_{n}") for n, c in checks])
    reasons = F.filter(F.array(*[F.when(F.col(f"bad_{n}"), F.lit(n)) for n, _ in checks]), lambda x: x.isNotNull())
    status = (F.when(F.col("n_sidecars") == 0, F.lit("missing"))
              .when(F.size(reasons) > 0, F.lit("mismatch")).otherwise(F.lit("ok")))
    out = per_file.select("path", status.alias("status"),
                          F.when(F.col("n_sidecars") == 0, F.array().cast("array<string>"))
                          .otherwise(reasons).alias("reasons"))
    orphans = sc.select("sc_path").distinct().join(files.select("sc_path"), "sc_path", "left_anti") \
        .select(F.col("sc_path").alias("path"), F.lit("orphan").alias("status"),
                F.array().cast("array<string>").alias("reasons"))
    return out.unionByName(orphans)


def select_current_resource(catalogue: DataFrame) -> DataFrame:
    """First CSV resource whose name does not say 'not updated', per response."""
    res = F.from_json("body", CATALOGUE_SCHEMA)["result"]["resources"]
    indexed = F.transform(F.coalesce(res, F.array().cast(ArrayType(RESOURCE_SCHEMA))),
                          lambda r, i: F.struct(i.alias("pos"), r.alias("r")))
    ok = F.filter(indexed, lambda e: (F.lower(F.coalesce(e["r"]["format"], F.lit(""))) == "csv")
                  & ~F.lower(F.coalesce(e["r"]["name"], F.lit(""))).contains("not updated"))
    first = F.try_element_at(ok, F.lit(1))
    df = catalogue.select("dataset_id", "fetched_at", first.alias("c"))
    return df.select(
        "dataset_id", "fetched_at", F.col("c").isNotNull().alias("found"),
        F.col("c.pos").cast("int").alias("position"), F.col("c.r.id").alias("resource_id"),
        F.col("c.r.name").alias("resource_name"), F.col("c.r.format").alias("resource_format"),
        strip_ws(F.col("c.r.url")).alias("url"))


# Expected-result SQL (DuckDB dialect) for the file manifest.
FILE_MANIFEST_SQL = """
SELECT download_id, path, regexp_extract(path, '([^/]*)$', 1) AS file_name,
       CASE WHEN contains(regexp_extract(path, '([^/]*)$', 1), '.')
            THEN lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '\\.([^.]*)$', 1)) END AS extension,
       octet_length(content)::BIGINT AS size_bytes, sha256(content) AS sha256, modified_at
FROM downloads
"""

# Expected-result SQL (DuckDB dialect) for the catalogue choice.
SELECT_CURRENT_RESOURCE_SQL = """
WITH res AS (
  SELECT dataset_id, fetched_at,
         from_json(json_extract(body, '$.result.resources'),
                   '[{"id":"VARCHAR","name":"VARCHAR","format":"VARCHAR","url":"VARCHAR"}]') AS res
  FROM catalogue
), items AS (
  SELECT dataset_id, fetched_at, generate_subscripts(res, 1) - 1 AS pos, unnest(res) AS r FROM res
), ok AS (
  SELECT dataset_id, fetched_at, min(pos) AS pos FROM items
  WHERE lower(coalesce(r.format, '')) = 'csv' AND NOT contains(lower(coalesce(r.name, '')), 'not updated')
  GROUP BY dataset_id, fetched_at
)
SELECT c.dataset_id, c.fetched_at, ok.pos IS NOT NULL AS found, ok.pos::INTEGER AS position,
       i.r.id AS resource_id, i.r.name AS resource_name, i.r.format AS resource_format, trim(i.r.url) AS url
FROM catalogue c
LEFT JOIN ok ON ok.dataset_id = c.dataset_id AND ok.fetched_at = c.fetched_at
LEFT JOIN items i ON i.dataset_id = ok.dataset_id AND i.fetched_at = ok.fetched_at AND i.pos = ok.pos
"""
