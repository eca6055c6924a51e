"""Small hand-built inputs for the tests (all rows are made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timedelta

from fleetzones.sources.schemas import FEED_COLUMNS, FEED_SCHEMA, ZONE_SCHEMA

T0 = datetime(2024, 1, 1, 0, 0, 0)


def feed(spark, rows):
    """rows: dicts with any of the twenty feed columns; the rest are null."""
    data = [tuple(r.get(c) for c in FEED_COLUMNS) for r in rows]
    return spark.createDataFrame(data, FEED_SCHEMA)


def ping(pid, carno, minute, lon, lat, **extra):
    r = {"id": pid, "carno": carno, "pos_time": T0 + timedelta(minutes=minute),
         "pos_lat": None if lat is None else str(lat), "pos_lon": None if lon is None else str(lon)}
    r.update(extra)
    return r


def zones(spark, rows):
    """rows: (id, bh, regin, lon, lat, leixin)."""
    return spark.createDataFrame(rows, ZONE_SCHEMA)
