"""Registry, trips, road speeds and the stored history, on small made-up rows with known answers."""

from datetime import datetime, timedelta

import pytest

from fleetzones.operators import history, trips, vehicles, zone_analytics
from fleetzones.operators.occupancy import run_counts
from fleetzones.sources.feeds import pings_union
from fleetzones.sources.schemas import DETAIL_SCHEMA, STORED_SUMMARY_SCHEMA
from tests.builders import T0, feed, ping, zones


def at(minute):
    return T0 + timedelta(minutes=minute)


def test_history_keeps_runs_far_enough_apart(spark):
    rows = [("a", "007", at(0), 1), ("b", "7", at(10), 2), ("c", " 7\t", at(16), 3), ("d", "7", at(25), 4),
            ("e", "7", at(31), 5), ("f", "7", at(300), 6), ("g", "7", at(300), 7), ("h", "-7", at(0), 8),
            ("i", "9" * 20, at(0), 9), ("j", "7x", at(0), 1), ("k", None, at(0), 1), ("l", "7", None, 1),
            ("m", "8", datetime(2999, 1, 1), None)]
    got = history.summary_history_dedupe(spark.createDataFrame(rows, STORED_SUMMARY_SCHEMA)).collect()
    assert sorted((r.id, r.zone) for r in got) == [("a", 7), ("c", 7), ("e", 7), ("f", 7), ("h", -7), ("m", 8)]


def test_audit_and_anomalies(spark):
    summary = spark.createDataFrame([("1", "7", at(0), 2), ("2", "7", at(30), 1), ("3", "7", at(60), None),
                                     ("4", "7", at(90), 0), (None, "7", at(90), 5)], STORED_SUMMARY_SCHEMA)
    detail = spark.createDataFrame([(str(i), n, 30.0, 120.0, at(0), c) for i, (n, c) in enumerate(
        [("1", "A"), ("1", "A"), ("1", "B"), ("2", None), (None, "A")])], DETAIL_SCHEMA)
    got = history.summary_detail_audit(summary, detail).collect()
    assert sorted((r.id, r.detail_vehicles) for r in got) == [("2", 0), ("3", 0)]

    cleaned = spark.createDataFrame([(7, 2), (7, 4), (7, None), (8, 5)], "zone long, aggregated_quantity int")
    windows = spark.createDataFrame([(at(0), "7", 7, 6), (at(0), "007", 7, 7), (at(0), "8", 8, 5), (at(0), "9", 9, 99)],
                                    "window_start timestamp, bh string, id_bh long, aggregated_quantity int")
    (r,) = history.occupancy_anomalies(windows, cleaned).collect()
    assert (r.bh, r.history_mean, r.history_sd) == ("007", 3.0, 1.0)


def test_registry_merges_spellings(spark):
    rows = [ping("1", "浙a1", 5, 120, 30, company="Y"), ping("2", "浙A1 ", 1, 120, 30, company="X"),
            ping("3", "浙A1", 9, None, None), ping("4", " ", 0, 120, 30), ping("5", None, 0, 120, 30),
            ping("6", "B", 0, 120, 30, pos_time=None)]
    got = {r.plate: r for r in vehicles.vehicle_registry(pings_union(feed(spark, rows), feed(spark, rows[:1]))).collect()}
    assert set(got) == {"浙A1", "B"}
    r = got["浙A1"]
    assert (r.spellings, r.pings, r.first_seen, r.last_seen, r.company) == (["浙A1", "浙A1 ", "浙a1"], 4, at(1), at(9), "Y")
    assert (got["B"].first_seen, got["B"].company) == (None, None)


def test_trip_began_where_its_pickup_was_first_reported(spark):
    start = {"getpos_lat": "30.10", "getpos_lon": "120.1"}
    end = {"stoppos_lat": "30.1", "stoppos_lon": "120.2"}
    rows = [ping("0", "A", 0, 120, 30, **start), ping("1", "A", 11, 120, 30, **start),
            ping("2", "A", 21, 120, 30, **start), ping("3", "A", 25, 120, 30, **start, **end, pay_amount="n/a"),
            ping("4", "A", 25, 120, 30, **start, **end, pay_amount=" 12.5 "),
            ping("5", "A", 26, 120, 30, **end), ping("6", None, 26, 120, 30, **start, **end)]
    (r,) = trips.trip_records(pings_union(feed(spark, rows), feed(spark, rows[3:]))).collect()
    assert (r.pickup_time, r.dropoff_time, r.fare) == (at(11), at(25), 12.5)
    assert r.distance_m == pytest.approx(9620, rel=0.01)


def test_vehicle_trips_of_repeated_and_odd_pings(spark):
    rows = [ping("1", "A", 0, 120, "-0"), ping("2", "A", 0, 120, " 0.0"),  # one position, written in two ways
            ping("3", "A", 0, 119, 1), ping("4", "A", 9.5, 120, 2), ping("5", "A", 19.5, 120, 3),
            ping("6", "A", 29.6, 120, 4), ping("7", "A", 3000, 120, 5), ping("8", "A", 3001, 120, 6),
            ping("9", "A", 25, "x", 4), ping("10", "A", 25, 120, None), ping("11", None, 25, 120, 4),
            ping("12", "A", 25, 120, 4, pos_time=None), ping("13", "", 25, 120, 4)]
    got = vehicles.vehicle_trips(pings_union(feed(spark, rows), feed(spark, rows[:4]))).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        ("A", at(0), at(19.5), 4, 0.0, 120.0, 3.0, 120.0), ("A", at(29.6), at(29.6), 1, 4.0, 120.0, 4.0, 120.0),
        ("A", at(3000), at(3001), 2, 5.0, 120.0, 6.0, 120.0), ("", at(25), at(25), 1, 4.0, 120.0, 4.0, 120.0)]))


def test_repeats_of_a_position_bring_their_pickups_together(spark):
    p, q = ({"getpos_lat": lat, "getpos_lon": "120"} for lat in ("30.1", "30.2"))
    rows = [ping("1", "A", 0, 120, 30, **p), ping("2", "A", 1, 120, 30, **q), ping("3", "A", 1, "120.0", 30, **p),
            ping("4", "A", 1, 120, 30), ping("5", "A", 2, 120, 30, **q), ping("6", "A", 5, 120, 30, getpos_lat="30.2"),
            ping("7", None, 6, 120, 30, **q), ping("8", "A", 16, 120, 30, **q)]
    (r,) = vehicles.utilisation(pings_union(feed(spark, rows), feed(spark, rows[:3]))).collect()
    assert (r.carno, r.hired_minutes, r.empty_minutes, r.hired_km, r.hired_share) == ("A", 2.0, 3.0, 0.0, 0.4)


ROAD = [("1", "R", "made up", 120.1, 30.1, "路线"), ("2", "R", "made up", 120.101, 30.1, "路线")]


def test_road_speed(spark):
    rows = [ping("1", "A", 0, 120.1, 30.1), ping("2", "A", 1, 120.101, 30.1),  # on the road, 96 m apart
            ping("3", "A", 2, 120.2, 30.1), ping("4", "A", 3, 120.1, 30.1),    # left it
            ping("5", "A", 14, 120.1, 30.1)]                                   # too late
    (r,) = zone_analytics.road_speeds(pings_union(feed(spark, rows), feed(spark, rows)), zones(spark, ROAD)).collect()
    assert (r.window_start, r.bh, r.legs, r.vehicles) == (T0, "R", 1, 1)
    assert r.mean_speed_kmh == pytest.approx(96.2 * 60 / 1000, rel=0.01)


def test_leg_counts_once_where_squares_of_a_road_overlap(spark):
    road = [(str(i), "R", "made up", 120.1 + i / 20_000, 30.1, "路线") for i in range(3)]
    rows = [ping("1", "A", 29, 120.10003, 30.1), ping("2", "A", 30, 120.10004, 30.1), ping("3", None, 31, 120.1, 30.1),
            ping("4", "A", 31, None, 30.1), ping("5", "B", 29, 120.10003, 30.1), ping("6", "B", 29.5, 120.10004, 30.1)]
    (r,) = zone_analytics.road_speeds(pings_union(feed(spark, rows), feed(spark, rows)), zones(spark, road)).collect()
    assert (r.window_start, r.legs, r.vehicles) == (T0, 2, 2)
    assert r.mean_speed_kmh == pytest.approx(3.6 * 2 * 0.962 / 90, rel=0.01)


def test_run_counts_merge_road_pings_only(spark):
    area = [("3", "Q", "made up", 121.0, 31.0, "区域"), ("4", "Q", "made up", 121.1, 31.1, "区域")]
    rows = [ping("1", "A", 0, 120.1, 30.1), ping("2", None, 0, 120.1, 30.1)]
    rows += [ping(f"a{i}", "A", 1, 121.05, 31.05) for i in range(6)] + [ping("b", "B", 1, 121.05, 31.05)]
    pings = pings_union(feed(spark, rows), feed(spark, rows))
    got = {r.bh: (r.pings_read, r.hits) for r in run_counts(pings, zones(spark, ROAD + area), at(0), at(30)).collect()}
    assert got == {"R": (18, 2), "Q": (18, 12)}
