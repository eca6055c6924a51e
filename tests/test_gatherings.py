"""Gatherings and vehicle utilisation against plain Python over the same pings."""

from collections import Counter, defaultdict
from math import asin, cos, floor, radians, sin, sqrt

import pytest

from fleetzones.functions import parse_decimal
from fleetzones.operators import gatherings as ga
from fleetzones.operators import vehicles
from fleetzones.operators.zones import zone_boxes
from fleetzones.sources.feeds import pings_union
from fleetzones.sources.tables import read_feeds, read_zones
from tests.conftest import data_root
from tests.builders import feed, ping, zones


@pytest.fixture(scope="module")
def sample(spark):
    d = f"{data_root()}/sf0.01"
    pings = pings_union(*read_feeds(spark, d))
    rows = pings.where("carno is not null and pos_time is not null and pos_lat is not null and pos_lon is not null").select(
        "carno", "pos_time", "pos_lat", "pos_lon", parse_decimal("getpos_lat").alias("a"), parse_decimal("getpos_lon").alias("b"))
    return pings, read_zones(spark, d), rows.collect()


def test_gatherings_equal_a_search_cell_by_cell(sample):
    pings, zone_rows, rows = sample
    sent = defaultdict(list)
    for r in rows:
        window = r.pos_time.replace(minute=r.pos_time.minute // 30 * 30, second=0, microsecond=0)
        sent[window, floor(r.pos_lon / 0.001), floor(r.pos_lat / 0.001), r.carno].append((r.pos_lon, r.pos_lat))
    cells = defaultdict(dict)
    for (*cell, plate), spots in sent.items():
        if len(spots) > 10:
            cells[tuple(cell)][plate] = spots
    boxes = [b for b in zone_boxes(zone_rows).where("kind = 'area'").collect() if b.min_lon is not None]
    want, left = [], set(cells)
    while left:
        first = min(left)
        group, ahead = set(), [first]
        while ahead:
            w, x, y = cell = ahead.pop()
            if cell in left:
                left.remove(cell)
                group.add(cell)
                ahead += [(w, x + i, y + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
        plates = {p for c in group for p in cells[c]}
        spots = {s for c in group for of in cells[c].values() for s in of}
        areas = sorted({b.bh for b in boxes for lon, lat in spots if b.min_lon < lon < b.max_lon and b.min_lat < lat < b.max_lat})
        want.append((*first, len(group), len(plates), areas))
    got = ga.gatherings(ga.standing_positions(pings), zone_rows, least=1).collect()
    assert len(want) > 20
    assert sorted(map(tuple, got)) == sorted(want)
    some = ga.gatherings(ga.standing_positions(pings), zone_rows).collect()
    assert sorted(map(tuple, some)) == sorted(w for w in want if w[4] >= 3)


def test_gathering_across_corners_and_outside_all_areas(spark):
    rows = [ping(f"{p}{i}", p, 1, lon, lat) for p, lon, lat in (("a", 10.0005, 10.0005), ("b", 10.0015, 10.0015), ("c", 10.0025, 10.0005),
                                                                 ("d", 10.0095, 10.0005)) for i in range(11)]
    pings = pings_union(feed(spark, rows), feed(spark, []))
    got = ga.gatherings(ga.standing_positions(pings), zones(spark, [])).collect()
    assert [r[1:] for r in got] == [(10000, 10000, 3, 3, [])]
    assert ga.gatherings(ga.standing_positions(pings.limit(0)), zones(spark, [])).count() == 0


def test_utilisation_adds_up_legs(sample):
    pings, _, rows = sample
    merged = defaultdict(set)
    for r in rows:
        merged[r.carno, r.pos_time, r.pos_lat, r.pos_lon] |= {(r.a, r.b)} if None not in (r.a, r.b) else set()
    want, order = defaultdict(Counter), sorted(merged)
    for one, two in zip(order, order[1:]):
        seconds = (two[1] - one[1]).total_seconds()
        if one[0] != two[0] or not 0 < seconds <= 600:
            continue
        a, b, c, d = map(radians, (*one[2:], *two[2:]))
        metres = 2 * 6371008.8 * asin(min(1, sqrt(sin((c - a) / 2) ** 2 + cos(a) * cos(c) * sin((d - b) / 2) ** 2)))
        if metres / seconds <= 50:
            kind = "hired" if merged[one] & merged[two] else "empty"
            want[one[0], one[1].date()].update({f"{kind}_km": metres / 1000, f"{kind}_minutes": seconds / 60})
    got = vehicles.utilisation(pings).collect()
    assert {(r.carno, r.day) for r in got} == set(want) and len(got) == len(want)
    assert any(r.hired_km > 0 for r in got)
    for r in got:
        for name, value in r.asDict().items():
            if name.endswith(("km", "minutes")):
                assert value == pytest.approx(want[r.carno, r.day][name], rel=1e-6, abs=1e-6)
        assert r.hired_share == pytest.approx(r.hired_minutes / (r.hired_minutes + r.empty_minutes))
