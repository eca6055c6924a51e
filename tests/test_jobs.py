"""Writing jobs: idempotent appends, keyed upsert, range backfill, ingest rerun."""

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fleetzones.plans import jobs, sinks
from fleetzones.sources.feeds import pings_union
from fleetzones.sources.tables import read_feeds, read_zones
from fleetzones.sources.schemas import SUMMARY_TABLE_SCHEMA
from tests.conftest import data_root

START, END = datetime(2026, 3, 2, 12, 0), datetime(2026, 3, 2, 12, 30)


@pytest.fixture(scope="module")
def inputs(spark):
    d = os.path.join(data_root(), "sf0.001")
    return pings_union(*read_feeds(spark, d)), read_zones(spark, d), read_feeds(spark, d)


def _table(spark, path, schema=None):
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return sorted((tuple(x) for x in r.parquet(path).collect()), key=str)


def test_rerun_appends_nothing(spark, inputs):
    pings, zones, _ = inputs
    root = tempfile.mkdtemp(prefix="fz-test-")
    s, d = os.path.join(root, "summary"), os.path.join(root, "detail")
    jobs.run_occupancy(spark, pings, zones, START, END, END, s, d)
    first_s, first_d = _table(spark, s), _table(spark, d)
    jobs.run_occupancy(spark, pings, zones, START, END, datetime(2026, 3, 3), s, d)
    assert _table(spark, s) == first_s and _table(spark, d) == first_d
    n_zones = zones.select("bh").distinct().count()
    assert len(first_s) == n_zones
    ids = {r[0] for r in first_s}
    detail = spark.read.parquet(d).collect()
    assert all(r["number_id"] in ids for r in detail)


def test_last_window_rejects_one_bound(spark, inputs):
    pings, zones, _ = inputs
    with pytest.raises(ValueError):
        jobs.occupancy_last_window(spark, pings, zones, start=START)
    with pytest.raises(ValueError):
        jobs.occupancy_last_window(spark, pings, zones, start=END, end=START)
    with pytest.raises(ValueError):
        jobs.occupancy_last_window(spark, pings, zones, start="not a time", end=END)


def test_upsert_changes_only_compute_time(spark, inputs):
    pings, zones, _ = inputs
    path = os.path.join(tempfile.mkdtemp(prefix="fz-test-"), "summary")
    from fleetzones.operators import occupancy as occ
    jobs.upsert_summary(spark, occ.zone_occupancy(pings, zones, START, END, END).summary, path)
    a = spark.read.schema(SUMMARY_TABLE_SCHEMA).parquet(path).collect()
    later = datetime(2026, 3, 5)
    jobs.upsert_summary(spark, occ.zone_occupancy(pings, zones, START, END, later).summary, path)
    b = spark.read.schema(SUMMARY_TABLE_SCHEMA).parquet(path).collect()
    strip = lambda rows: sorted((r["id"], r["aggregated_quantity"], r["window_start"]) for r in rows)  # noqa
    assert strip(a) == strip(b) and len(a) == len(b)
    assert {r["compute_time"] for r in b} == {later}


def test_backfill_replaces_range_only(spark, inputs):
    pings, zones, _ = inputs
    root = tempfile.mkdtemp(prefix="fz-test-")
    s, d = os.path.join(root, "summary"), os.path.join(root, "detail")
    jobs.run_occupancy(spark, pings, zones, datetime(2026, 3, 2, 20, 0), datetime(2026, 3, 2, 20, 30),
                       END, s, d)
    outside = _table(spark, s, SUMMARY_TABLE_SCHEMA)
    rs, re_ = datetime(2026, 3, 2, 6, 0), datetime(2026, 3, 2, 8, 0)
    jobs.backfill(spark, pings, zones, rs, re_, s, d, as_of=END)
    once_s, once_d = _table(spark, s, SUMMARY_TABLE_SCHEMA), _table(spark, d, jobs.DETAIL_TABLE_SCHEMA)
    jobs.backfill(spark, pings, zones, rs, re_, s, d, as_of=END)
    assert _table(spark, s, SUMMARY_TABLE_SCHEMA) == once_s
    assert _table(spark, d, jobs.DETAIL_TABLE_SCHEMA) == once_d
    n_zones = zones.select("bh").distinct().count()
    table = spark.read.schema(SUMMARY_TABLE_SCHEMA).parquet(s)
    in_range = table.where((F.col("window_start") >= rs) & (F.col("window_start") < re_))
    assert in_range.count() == 4 * n_zones
    rest = sorted(tuple(x) for x in table.where(F.col("window_start") < rs).collect()
                  + table.where(F.col("window_start") >= re_).collect())
    assert rest == outside


def test_ingest_rerun_is_stable(spark, inputs):
    _, _, (main, second) = inputs
    root = tempfile.mkdtemp(prefix="fz-test-")
    clean, quar = os.path.join(root, "clean"), os.path.join(root, "quarantine")
    jobs.ingest_pings(spark, main, second, clean, quar)
    a, qa = _table(spark, clean), _table(spark, quar)
    jobs.ingest_pings(spark, main, second, clean, quar)
    assert _table(spark, clean) == a and _table(spark, quar) == qa
    assert len(a) + len(qa) == main.count() + second.count()


def test_append_view_keeps_stored_rows(spark, inputs):
    pings, zones, _ = inputs
    from fleetzones.operators import occupancy as occ
    stored = spark.createDataFrame([("old", "7", datetime(2026, 2, 28), 3)],
                                   "id string, id_bh string, compute_time timestamp, aggregated_quantity int")
    run = occ.zone_occupancy(pings, zones, START, END, END).summary
    after = sinks.summary_after_append(stored, run)
    assert after.count() == run.count() + 1
    assert after.where(F.col("id") == "old").count() == 1
    ids = [r["id"] for r in after.collect()]
    assert len(ids) == len(set(ids))


def test_second_load_keeps_the_first(spark, inputs):
    _, _, (main, second) = inputs
    root = tempfile.mkdtemp(prefix="fz-test-")
    whole, parts = (os.path.join(root, x) for x in ("whole", "parts"))
    jobs.ingest_pings(spark, main, second, f"{whole}/clean", f"{whole}/quarantine")
    late = F.xxhash64("id") % 10 == 0
    for some in (~late, late):
        jobs.ingest_pings(spark, main.where(some), second.where(some), f"{parts}/clean", f"{parts}/quarantine")
    for table in ("clean", "quarantine"):
        assert _table(spark, f"{parts}/{table}") == _table(spark, f"{whole}/{table}")


def test_backfill_keeps_other_windows_and_rows_without_one(spark, inputs):
    pings, zones, _ = inputs
    root = tempfile.mkdtemp(prefix="fz-test-")
    s, d = os.path.join(root, "summary"), os.path.join(root, "detail")
    begin = datetime(2026, 3, 2, 6, 0)
    jobs.run_occupancy(spark, pings, zones, begin, datetime(2026, 3, 2, 6, 10), END, s, d)
    old = [("old", "7", 30.2, 120.1, begin, "made up", None)]
    spark.createDataFrame(old, jobs.DETAIL_TABLE_SCHEMA).write.mode("append").partitionBy("window_start").parquet(d)
    summary, detail = _table(spark, s, SUMMARY_TABLE_SCHEMA), _table(spark, d, jobs.DETAIL_TABLE_SCHEMA)
    end = datetime(2026, 3, 2, 8, 0)
    jobs.backfill(spark, pings, zones, begin, end, s, d, as_of=END)
    # again without any pings: the range's detail goes, the rest stays
    jobs.backfill(spark, pings.limit(0), zones, begin, end, s, d, as_of=END)
    assert set(summary) <= set(_table(spark, s, SUMMARY_TABLE_SCHEMA))
    assert _table(spark, d, jobs.DETAIL_TABLE_SCHEMA) == detail


def test_last_window_returns_the_planned_rows_when_it_writes(spark, inputs):
    pings, zones, _ = inputs
    root = tempfile.mkdtemp(prefix="fz-test-")
    planned = jobs.occupancy_last_window(spark, pings, zones, START, END, END)
    stored = jobs.occupancy_last_window(spark, pings, zones, START, END, END,
                                        summary_path=f"{root}/summary", detail_path=f"{root}/detail")
    assert stored.dtypes == planned.dtypes
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, planned.collect()))
