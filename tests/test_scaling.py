"""What keeps long spans affordable: how often text is parsed and rows are moved."""

import glob
import os
import re
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from fleetzones.functions import parse_decimal
from fleetzones.operators import occupancy as occ
from fleetzones.operators import quality
from fleetzones.operators import zone_analytics as za
from fleetzones.operators.sequences import sessionize, sessions, stretch
from fleetzones.plans import fleet_queries as fq
from fleetzones.plans import occupancy_queries as oq
from fleetzones.sources.feeds import pings_union
from fleetzones.streaming.ingest_stream import IngestStream
from fleetzones.streaming.occupancy_stream import OccupancyStream
from tests.builders import T0, feed, ping, zones
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _executed(df) -> str:
    """The plan as it ran; what was reused stands in it once."""
    df.collect()
    return _plan(df).split("== Initial Plan ==")[0]


def _data() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("query", [oq.zone_dwell_minutes, oq.occupancy_detail_by_window, fq.zone_visits])
def test_conditions_parse_a_coordinate_once(spark, query):
    plan = _plan(query(spark, _data()))
    assert not [line for line in plan.splitlines() if "Filter" in line and "RLIKE(pos_l" in line]
    # once for each of the two feeds, where the columns are made
    assert plan.count("RLIKE(pos_lat") == plan.count("RLIKE(pos_lon") == 2, plan


def test_decimals_between_control_characters(spark):
    texts = {"1.5": 1.5, " \t-2.\n": -2.0, "\x00+.5\x1f": 0.5, "1e3": None, "NaN": None, "0x1p3": None, "1d": None,
             "1 2": None, "": None, " 1": None, "1 ": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_decimal("t").alias("v")).collect()
    assert {r.t: r.v for r in rows} == texts


def test_visits_move_pings_once(spark):
    moved = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", _plan(fq.zone_visits(spark, _data())))
    assert sum("carno" in keys for keys in moved) <= 2, moved


def test_transitions_need_no_merged_pings(spark):
    areas = zones(spark, [(f"{bh}{i}", bh, "r", x + i, float(i), "区域") for bh, x in (("1", 0.0), ("2", 5.0)) for i in (0, 1)])
    route = [("p", 0, 0.5), ("p", 0, 0.5), ("p", 1, 5.5), ("p", 2, None), ("p", 3, 0.5), ("p", 20, 0.5), ("p", 21, 5.5),
             ("q", 0, 0.5), ("q", 5, 5.5), ("r", 0, 5.5), (None, 0, 0.5), (None, 1, 5.5)]
    rows = [ping(str(i), plate, minute, x, 0.5) for i, (plate, minute, x) in enumerate(route)]
    pings = pings_union(feed(spark, rows), feed(spark, rows[:3]))
    merged, unmerged = (za.zone_visits(pings, areas, count_pings=c) for c in (True, False))
    assert sorted(merged.drop("pings").collect()) == sorted(unmerged.collect())
    assert not re.search(r"Exchange hashpartitioning\([^)]*\), REPARTITION", _plan(unmerged))
    found = za.zone_transitions(unmerged).collect()
    assert sorted(map(tuple, found)) == [("1", "2", 3, 2), ("2", "1", 1, 1)]


@pytest.mark.parametrize("gap", [0, 1, 7, 600])
def test_sessions_are_those_of_sessionize(spark, gap):
    times = [0, 1, 1.5, 2, 9, 9, 16, 16.000001, 23.000002, 600, 1200, 1800.5, 2401]
    df = spark.createDataFrame([(k, T0 + timedelta(seconds=s - 1000)) for k in "ab" for s in times if k == "a" or s > 1],
                               "k string, t timestamp").distinct()
    expected = (sessionize(df, ["k"], ["t"], gap).groupBy("k", "session_start")
                .agg(F.max("t").alias("session_end"), F.count("*").alias("rows")))
    found = sessions(df.withColumn("_stretch", stretch("t", gap)), ["k"], "t", gap)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))


@pytest.mark.parametrize("query", [fq.vehicle_trips, fq.vehicle_utilisation, fq.road_speeds])
def test_routes_read_and_move_pings_once(spark, query):
    plan = _executed(query(spark, _data()))
    assert plan.count("FileScan parquet [carno") == 2, plan  # one for each feed
    assert not re.search(r"Exchange hashpartitioning\([^\n]*\bpos_lat", plan), plan


def test_summary_moves_no_times(spark):
    plan = _plan(oq.occupancy_by_window(spark, _data()))
    assert not re.search(r"Exchange hashpartitioning\([^)]*pos_time", plan) and "Window [" not in plan


def test_sketches_are_not_moved(spark):
    plan = _plan(oq.approx_zone_occupancy(spark, _data()))
    finished, begun = plan.index("functions=[approx_count_distinct"), plan.index("functions=[partial_approx_count_distinct")
    assert "Exchange" not in plan[finished:begun]


def test_duplicates_differ_in_any_value(spark):
    same = {"company": "a", "name": "b", "plate_time": T0}
    rows = [ping("1", "p", 0, 1, 2, **same), ping("0", "p", 0, 1, 2, **same),
            ping("2", "p", 0, 1, 2, **same | {"plate_time": T0 + timedelta(microseconds=1)}),
            ping("3", "p", 0, 1, 2, company="ab", name="", plate_time=T0), ping("4", "p", 0, 1, 2, company="ab", plate_time=T0),
            ping("5", "p", 0, 1, 2, name="ab", plate_time=T0), ping("6", None, 0, 1, 2), ping("7", None, 0, 1, 2)]
    found = quality.duplicate_pings(feed(spark, rows), feed(spark, rows[:1]))
    assert sorted((r.feed, r.first_id, r.copies, r.carno) for r in found.collect()) == [
        ("taxigps", "0", 2, "p"), ("taxigps", "6", 2, None)]
    assert not re.search(r"Exchange hashpartitioning\([^)]*company", _plan(found))


def test_ingest_keeps_only_columns_it_writes(spark, tmp_path, monkeypatch):
    kept = []
    clean = quality.clean_pings
    monkeypatch.setattr(quality, "clean_pings", lambda rows: kept.append(rows.columns) or clean(rows))
    job = IngestStream(spark, str(tmp_path))
    job._on_batch(feed(spark, [ping("1", "p", 0, 1, 2), ping("2", "p", 0, "x", 2)]).withColumn("feed", F.lit("taxigps")), 0)
    assert not {"address", "idcard", "telephone", "bz"} & set(kept[0])
    assert [r.id for r in job.read_clean().collect()] == ["1"] and [r.raw_lon for r in job.read_quarantine().collect()] == ["x"]


def test_stream_stores_one_row_per_plate(spark, tmp_path):
    area = zones(spark, [(str(i), "1", "r", x, y, "区域") for i, (x, y) in enumerate([(0.0, 0.0), (1.0, 1.0)])])
    start = T0.replace(tzinfo=timezone.utc)
    job = OccupancyStream(spark, area, start, start + timedelta(hours=1), str(tmp_path))
    for batch in (0, 1):
        rows = [ping(f"{batch}-{i}", "p", i, 0.5, 0.5 + (i == 9) * batch / 10) for i in range(10)]
        job._on_batch(pings_union(feed(spark, rows), feed(spark, [])), batch)
    assert spark.read.parquet(job.layout.partials).count() == 2
    assert len(glob.glob(f"{job.layout.partials}/*/*/*.parquet")) == 2
    job.emit_closed(through=start + timedelta(hours=1))
    assert [r.aggregated_quantity for r in job.read_summary().collect()] == [1]
    # both positions of the latest minute, from different batches
    assert sorted(r.pos_lat for r in job.read_detail().collect()) == [0.5, 0.6]
    assert {r.pos_time for r in job.read_detail().collect()} == {datetime(2024, 1, 1, 0, 9)}


def test_matches_are_sorted_by_a_number_first(spark):
    rows = spark.range(9).selectExpr("string(id % 2) AS bh", "'area' AS kind", "string(id) AS carno", "timestamp_seconds(id) AS pos_time",
                                     "1D AS pos_lat", "1D AS pos_lon")
    assert re.search(r"Window \[.*\], \[_group#", _plan(occ.vehicle_stats(rows)))
