import io
import zipfile
from regionlens.sources import provenance, site_files
from regionlens.sources.tables import SOURCE_COLUMNS

DOWNLOADS = "download_id bigint, path string, content binary, modified_at timestamp"


def test_csv_tokenizer_handles_quotes_and_line_breaks():
    text = 'a,b,c\r\n1,"x, ""y""",\r\n2,"line\nbreak",""\n3,,z'
    rows = list(site_files.csv_records(text))
    assert rows == [["a", "b", "c"], ["1", 'x, "y"', None], ["2", "line\nbreak", ""], ["3", None, "z"]]


def test_load_site_files_from_bytes(spark):
    header = ",".join(SOURCE_COLUMNS)
    body = '\r\n'.join([header, '1,"Stn, A",addr,Op,2,AC,22 kW,-33.8,151.2,LGA,2000,Src',
                        ',"Multi\nline",,,,,,,,,,'])
    bom = ("﻿" + body).encode("utf-8")
    other = b"x,y\n1,2\n"
    df = spark.createDataFrame([(1, "a/sites.csv", bytearray(bom), None), (2, "a/other.csv", bytearray(other), None)],
                               DOWNLOADS)
    rows = site_files.load_site_files(df).orderBy("record_number").collect()
    assert len(rows) == 2 and rows[0]["OBJECTID"] == "1" and rows[0]["Station_name"] == "Stn, A"
    assert rows[1]["OBJECTID"] is None and rows[1]["Station_name"] == "Multi\nline"


def _zip(names):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for n in names:
            z.writestr(n, b"data")
    return buf.getvalue()


def test_verify_snapshot_detects_tampering(spark):
    import hashlib
    content = b"hello"
    sha = hashlib.sha256(content).hexdigest()
    df = spark.createDataFrame([(1, "b/s/f.csv", bytearray(content), None), (2, "b/s/g.csv", bytearray(b"x"), None),
                                (3, "b/s/h.csv", bytearray(b"y"), None)], DOWNLOADS)
    ok = f'{{"sha256": "{sha}", "file_size_bytes": 5, "local_filename": "f.csv", "source_url": "https://e/f"}}'
    # A made-up sidecar with a wrong checksum and a URL with a trailing space.
    bad = '{"sha256": "00", "file_size_bytes": 1, "local_filename": "g.csv", "source_url": "https://e/g "}'
    side = spark.createDataFrame([("b/s/f.metadata.json", ok), ("b/s/f.metadata.json", ok),
                                  ("b/s/g.metadata.json", bad), ("b/s/o.metadata.json", "{}")],
                                 "path string, body string")
    r = {x["path"]: (x["status"], x["reasons"]) for x in provenance.verify_snapshot(df, side).collect()}
    assert r["b/s/f.csv"] == ("ok", [])
    assert r["b/s/g.csv"] == ("mismatch", ["sha256", "source_url"])
    assert r["b/s/h.csv"][0] == "missing" and r["b/s/o.metadata.json"][0] == "orphan"


def test_select_current_resource(spark):
    body = ('{"success": true, "result": {"resources": [{"id": "a", "name": "x (NOT UPDATED)", "format": "CSV"},'
            '{"id": "b", "name": "current", "format": "Csv", "url": " https://e/b "}]}}')
    df = spark.createDataFrame([("d", None, body), ("e", None, '{"result": {"resources": []}}')],
                               "dataset_id string, fetched_at timestamp, body string")
    r = {x["dataset_id"]: x for x in provenance.select_current_resource(df).collect()}
    assert r["d"]["found"] and r["d"]["position"] == 1 and r["d"]["url"] == "https://e/b"
    assert r["e"]["found"] is False and r["e"]["resource_id"] is None


def test_read_table_projects_and_rejects_empty(spark):
    import os
    import tempfile

    import pytest

    from regionlens.sources.tables import SchemaError, ValidationError, read_table
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(1, "a")], "k int, v string").write.parquet(os.path.join(folder, "t.parquet"))
    spark.createDataFrame([], "k int").write.parquet(os.path.join(folder, "e.parquet"))
    assert read_table(spark, folder, "t", columns=["v"]).columns == ["v"]
    with pytest.raises(SchemaError):
        read_table(spark, folder, "t", columns=["missing"])
    with pytest.raises(ValidationError):
        read_table(spark, folder, "e", require_rows=True)
