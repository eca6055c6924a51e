"""JDBC scan and sinks against an in-memory Derby database inside the Spark JVM
(no server, no port)."""

import os
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fleetzones.operators import occupancy as occ
from fleetzones.plans import sinks
from fleetzones.sources.feeds import pings_union
from fleetzones.sources.jdbc import jdbc_append_new, jdbc_append_tables, jdbc_ping_scan, jdbc_zone_scan
from fleetzones.sources.tables import read_feeds, read_zones
from tests.conftest import data_root

START, END = datetime(2026, 3, 2, 12, 0), datetime(2026, 3, 2, 12, 30)
DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


@pytest.fixture(scope="module")
def url():
    return f"jdbc:derby:memory:fz{uuid.uuid4().hex[:8]};create=true"


def test_ping_scan_pushes_window(spark, url):
    d = os.path.join(data_root(), "sf0.001")
    main, second = read_feeds(spark, d)
    # Derby stores text as CLOB by default; the scan only needs comparable columns
    for df, name in ((main, "taxigps"), (second, "k_h_taxigps")):
        df.write.format("jdbc").options(url=url, dbtable=name, **DRIVER,
                                        createTableColumnTypes="id VARCHAR(64)").mode("overwrite").save()
    got = jdbc_ping_scan(spark, url, START, END, properties=DRIVER, num_partitions=3)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "pos_time" in plan
    want = occ.pings_in_window(pings_union(main, second), START, END)
    cols = ["feed", "id", "carno", "pos_time", "pos_lat", "pos_lon"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_sinks_append_once(spark, url):
    d = os.path.join(data_root(), "sf0.001")
    run = occ.zone_occupancy(pings_union(*read_feeds(spark, d)), read_zones(spark, d), START, END, END)
    rows = sinks.summary_rows_for_table(run.summary).drop("window_start", "window_end")
    jdbc_append_new(rows, url, "taxinumber", DRIVER)
    jdbc_append_new(rows, url, "taxinumber", DRIVER)
    stored = spark.read.format("jdbc").options(url=url, dbtable="taxinumber", **DRIVER).load()
    assert stored.count() == run.summary.count()
    assert stored.select("id").distinct().count() == stored.count()
    assert stored.where(F.col("id").isNull()).count() == 0


def test_zone_scan_reads_coordinates_held_as_text(spark, url):
    zones = read_zones(spark, os.path.join(data_root(), "sf0.001"))
    held = zones.withColumns({c: F.col(c).cast("string") for c in ("pos_lon", "pos_lat")})
    held.write.format("jdbc").options(url=url, dbtable="taxi_region", **DRIVER).save()
    got = jdbc_zone_scan(spark, url, properties=DRIVER)
    assert got.schema == zones.schema
    assert sorted(map(str, got.collect())) == sorted(map(str, zones.collect()))


def test_repeated_tasks_and_stopped_runs_add_nothing(spark, url):
    d = os.path.join(data_root(), "sf0.001")
    run = occ.zone_occupancy(pings_union(*read_feeds(spark, d)), read_zones(spark, d), START, END, END)
    summary = sinks.stage_table(spark, sinks.summary_rows_for_table(run.summary), "summary")
    detail = sinks.stage_table(spark, run.detail.select(*sinks.DETAIL_COLUMNS), "detail")

    def stored(table):
        return sorted(map(str, spark.read.format("jdbc").options(url=url, dbtable=table, **DRIVER).load().collect()))

    # a task that runs again leaves its rows twice
    for _ in range(2):
        jdbc_append_tables({"runs": summary.union(summary), "positions": detail.union(detail)}, url, DRIVER)
        assert len(stored("runs")) == summary.count() and len(stored("positions")) == detail.count() > 0
    before = stored("runs"), stored("positions")
    # rows that the second table can't take leave the first as it was
    other = summary.withColumn("id", F.concat(F.lit("x"), "id"))
    refused = detail.withColumn("id", F.concat(F.lit("x"), "id")).withColumn("no_such_column", F.lit(1))
    with pytest.raises(Exception):
        jdbc_append_tables({"runs": other, "positions": refused}, url, DRIVER)
    assert (stored("runs"), stored("positions")) == before
