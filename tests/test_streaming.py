"""Streaming jobs against batch results, across stops and restarts."""

import datetime as dt
import glob
import os
import tempfile

import pytest

from regionlens.operators import cleaning, snapshot
from regionlens.streaming import current, ingest
from tests.helpers import site_lines

T1 = dt.datetime(2026, 1, 5)
T2 = dt.datetime(2026, 2, 5)
T3 = dt.datetime(2026, 3, 5)


def batches(spark):
    """Made-up landing batches: a file split over two batches, a re-landed
    chunk, and an older month landing after a newer one."""
    def lines(name, at, nums, batch, plugs="2"):
        return site_lines(spark, [dict(line_number=n, file_name=name, retrieved_at=at, Number_of_plugs=plugs,
                                       Latitude="-33.5", Longitude=str(150 + n / 100)) for n in nums],
                          batch_id=batch)
    return [
        lines("sites_001_202601.csv", T1, [2, 3, 4], 1),
        lines("sites_001_202601.csv", T1, [5, 6], 2, plugs="40"),
        lines("sites_001_202603.csv", T3, [2, 3], 3),
        lines("sites_001_202603.csv", T3, [2, 3], 4),           # re-landed chunk
        lines("sites_001_202602.csv", T2, [2, 3, 4, 5], 5),     # late, older month
    ]


def land(spark, folder, parts):
    for i, df in enumerate(parts):
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"b{i:03d}"))


def test_ingest_survives_restart_and_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, state = os.path.join(root, "landing"), os.path.join(root, "state")
    parts = batches(spark)
    land(spark, landing, parts[:2])
    ingest.incremental_site_ingest(spark, landing + "/*", state, max_files=1)
    land(spark, landing, parts)
    got = ingest.incremental_site_ingest(spark, landing + "/*", state, max_files=1)
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    want = cleaning.clean_site_lines(snapshot.landed_lines(allrows))
    cols = cleaning.SILVER_COLUMNS
    assert got.count() == want.count() == 11
    assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, want.select(*cols).collect()), key=repr)


def test_current_sites_ignore_late_files(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, state = os.path.join(root, "landing"), os.path.join(root, "state")
    parts = batches(spark)
    land(spark, landing, parts[:3])
    current.upsert_current_sites(spark, landing + "/*", state, max_files=2)
    land(spark, landing, parts)
    out = current.upsert_current_sites(spark, landing + "/*", state, max_files=2).collect()
    assert [(r["feed"], r["file_name"], r["line_count"]) for r in out] == [("sites_001", "sites_001_202603.csv", 2)]


def run_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def summary(sites):
    return [(r["feed"], r["file_name"], r["line_count"]) for r in sites.summary().collect()]


def test_lines_of_superseded_files_are_not_read_again(spark):
    sites = current.CurrentSites(spark, run_folder())
    parts = batches(spark)
    for epoch in range(3):
        sites.add(parts[epoch], epoch)
    old = [f for table in ("lines", "current") for f in glob.glob(f"{sites.dir}/{table}/epoch=[01]/*/*.parquet")]
    assert len(old) >= 4
    for f in old:                                  # from here on, opening one of these files fails
        with open(f, "wb") as out:
            out.write(b"unreadable")
        crc = os.path.join(os.path.dirname(f), f".{os.path.basename(f)}.crc")
        os.truncate(crc, 0)
    with pytest.raises(Exception):
        sites.landed.read().collect()
    sites.add(parts[3], 3)
    sites.add(parts[4], 4)
    assert summary(sites) == [("sites_001", "sites_001_202603.csv", 2)]


def test_readers_see_a_micro_batch_only_when_it_is_finished(spark, monkeypatch):
    sites = current.CurrentSites(spark, run_folder())
    parts = batches(spark)
    sites.add(parts[0], 0)
    before = [("sites_001", "sites_001_202601.csv", 3)]
    assert summary(sites) == before

    def stop(epoch):
        raise RuntimeError("stopped before the mark")
    with monkeypatch.context() as m:
        m.setattr(sites.landed, "finish", stop)
        with pytest.raises(RuntimeError):
            sites.add(parts[2], 1)
    assert summary(sites) == before
    sites.add(parts[2], 1)                         # the restart repeats the micro-batch
    after = [("sites_001", "sites_001_202603.csv", 2)]
    assert summary(sites) == after
    sites.add(parts[2], 1)                         # and may repeat a finished one
    assert summary(sites) == after


def test_a_file_may_become_current_by_later_lines(spark):
    """Earlier lines of the file count too, although they were stored while another file was current."""
    def lines(name, at, nums):
        return site_lines(spark, [dict(line_number=n, file_name=name, retrieved_at=at) for n in nums], batch_id=1)
    sites = current.CurrentSites(spark, run_folder())
    sites.add(lines("sites_001_202602.csv", T2, [2, 3]), 0)
    sites.add(lines("sites_001_202601.csv", T1, [2, 3, 4]), 1)
    assert summary(sites) == [("sites_001", "sites_001_202602.csv", 2)]
    sites.add(lines("sites_001_202601.csv", T3, [5]), 2)
    assert summary(sites) == [("sites_001", "sites_001_202601.csv", 4)]
