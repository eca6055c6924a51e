"""The occupancy rules on hand-built edge cases."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fleetzones.operators import occupancy as occ
from fleetzones.operators.zones import zone_catalog
from fleetzones.sources.feeds import pings_union
from tests.builders import feed, ping, zones

START, END = datetime(2024, 1, 1, 0, 0), datetime(2024, 1, 1, 0, 30)


@pytest.fixture(scope="module")
def case(spark):
    z = zones(spark, [
        ("1", "001", "triangle", 10.0, 20.0, "区域"), ("2", "001", "triangle", 11.0, 20.0, "区域"),
        ("3", "001", "triangle", 10.0, 21.0, "区域"),
        ("4", "002", "road", 30.0, 40.0, "路线"), ("5", "002", "road", 30.0002, 40.0, "路线"),
        ("6", "002", "road", 30.01, 40.0, "路线"),
        ("7", "003", "empty", 50.0, 60.0, " 区域\t"), ("8", "003", "empty", 51.0, 61.0, "区域"),
    ])
    main, second = [], []
    for m in range(1, 12):
        main.append(ping(f"A{m}", "A", m, 10.5, 20.5))           # 11 pings: counted
        main.append(ping(f"C{m}", "C", m, 10.9, 20.9))           # inside the box, outside the triangle
        main.append(ping(f"D{m}", "D", m, 10.0, 20.5))           # on the edge: outside
        main.append(ping(f"G{m}", "G", m, 10.5, "n/a"))          # unparsable latitude
        main.append(ping(f"N{m}", None, m, 10.5, 20.5))          # null plate never dwells
    for m in range(1, 11):
        main.append(ping(f"B{m}", "B", m, 10.5, 20.5))           # 10 pings: too few
    for m in range(1, 7):
        e = ping(f"E{m}", "E", m, 10.5, 20.5)                    # in both feeds: counts 12
        main.append(e)
        second.append(dict(e))
    for m in range(0, 31, 3):
        main.append(ping(f"F{m}", "F", m, 10.5, 20.5))           # both window ends included
    main.append(ping("H1", "H", 1, 30.0001, 40.0))               # in two squares, one hit
    main.append(ping("I1", "I", 1, 30.005, 40.0))                # between vertices
    main.append(ping("J1", "J", 1, 30.0, 40.00015))              # inside the single-precision width
    main.append(ping("K1", "K", 1, 30.0, 40.0))                  # tie at the latest time
    main.append(ping("K2", "K", 1, 30.0001, 40.0))
    main.append(ping("R1", None, 1, 30.0, 40.0))                 # null plate on a road counts once
    main.append(ping("R2", None, 2, 30.0002, 40.0))
    main.append(ping("X1", "A", 31, 10.5, 20.5))                 # after the window
    p = pings_union(feed(spark, main), feed(spark, second))
    return p, z


def test_summary_counts(case):
    p, z = case
    got = {r["bh"]: r["aggregated_quantity"] for r in occ.zone_occupancy(p, z, START, END, END).summary.collect()}
    assert got == {"001": 4, "002": 4, "003": 0}


def test_detail_rows_and_ties(case):
    p, z = case
    rows = occ.zone_occupancy(p, z, START, END, END).detail.collect()
    per = {}
    for r in rows:
        per.setdefault((r["bh"], r["carno"]), []).append((r["pos_lat"], r["pos_lon"]))
    assert sorted(per) == [("001", "A"), ("001", "C"), ("001", "E"), ("001", "F"),
                           ("002", "H"), ("002", "J"), ("002", "K")]
    assert len(per[("002", "K")]) == 2
    summary_ids = {r["id"] for r in occ.zone_occupancy(p, z, START, END, END).summary.collect()}
    assert {r["number_id"] for r in rows} <= summary_ids


def test_area_dwell_counts_feed_copies(case):
    p, z = case
    w = occ.pings_in_window(p, START, END)
    dwell = {(r["bh"], r["carno"]): r["pings"] for r in occ.dwell_pairs(occ.area_matches(w, z), 10).collect()}
    assert dwell == {("001", "A"): 11, ("001", "C"): 11, ("001", "E"): 12, ("001", "F"): 11}


def test_keys_are_stable_and_distinct(case):
    p, z = case
    a = occ.zone_occupancy(p, z, START, END, END).summary.select("bh", "id").collect()
    b = occ.zone_occupancy(p, z, START, END, datetime(2025, 1, 1)).summary.select("bh", "id").collect()
    assert sorted(a) == sorted(b)
    assert len({r["id"] for r in a}) == len(a)


def test_window_bounds_are_validated(case):
    p, z = case
    with pytest.raises(ValueError):
        occ.zone_occupancy(p, z, END, START, END)


def test_padded_label_is_area_and_numbers(spark):
    z = zones(spark, [("1", "007", "x", 1.0, 1.0, " 区域\t"), ("2", "7", "y", 1.0, 1.0, "region"),
                      ("3", "008", None, 1.0, 1.0, None)])
    got = {r["bh"]: (r["id_bh"], r["kind"]) for r in zone_catalog(z).collect()}
    assert got == {"007": (7, "area"), "7": (7, "road"), "008": (8, "road")}


def test_non_integer_key_fails(spark):
    z = zones(spark, [("1", "A1", "x", 1.0, 1.0, "区域")])
    with pytest.raises(Exception):
        zone_catalog(z).collect()


def test_run_counts(case):
    p, z = case
    got = {r["bh"]: (r["pings_read"], r["hits"]) for r in occ.run_counts(p, z, START, END).collect()}
    n = occ.pings_in_window(p, START, END).count()
    assert got["003"] == (n, 0)
    assert got["001"][1] == 11 + 11 + 12 + 11
    assert got["002"][1] == 6


def test_by_window_is_half_open(case):
    p, z = case
    rows = occ.occupancy_by_window(p, z, 30).summary.where(F.col("bh") == "001").collect()
    got = {r["window_start"].minute: r["aggregated_quantity"] for r in rows}
    # F's ping at minute 30 moves to the next window, leaving F ten pings in
    # the first one (too few); A's single later ping does not dwell either
    assert got[0] == 3 and got[30] == 0
