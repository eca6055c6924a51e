"""Trip ends and fares: pickups, drop-offs, origin-destination flows, fares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetzones.functions import haversine_m, parse_decimal, utc_date, utc_hour
from fleetzones.operators.boxjoin import join_points_to_boxes
from fleetzones.operators.sequences import sessionize
from fleetzones.operators.zones import zone_boxes


def _area_boxes(zones: DataFrame) -> DataFrame:
    return (zone_boxes(zones).where(F.col("kind") == "area")
            .select("bh", "min_lon", "max_lon", "min_lat", "max_lat"))


def _timed_plates(pings: DataFrame) -> DataFrame:
    return pings.where(F.col("carno").isNotNull() & F.col("pos_time").isNotNull())


def pickups(pings: DataFrame) -> DataFrame:
    """Distinct (plate, pickup text position) with its earliest time and parsed position."""
    return (_timed_plates(pings)
            .where(parse_decimal("getpos_lat").isNotNull() & parse_decimal("getpos_lon").isNotNull())
            .groupBy("carno", "getpos_lat", "getpos_lon").agg(F.min("pos_time").alias("pos_time"))
            .select("carno", "pos_time", parse_decimal("getpos_lat").alias("pos_lat"),
                    parse_decimal("getpos_lon").alias("pos_lon")))


def dropoffs(pings: DataFrame) -> DataFrame:
    """Distinct (plate, time, drop-off text position) with its parsed position."""
    return (_timed_plates(pings)
            .where(parse_decimal("stoppos_lat").isNotNull() & parse_decimal("stoppos_lon").isNotNull())
            .select("carno", "pos_time", "stoppos_lat", "stoppos_lon").distinct()
            .select("carno", "pos_time", parse_decimal("stoppos_lat").alias("pos_lat"),
                    parse_decimal("stoppos_lon").alias("pos_lon")))


def _per_area_hour(points: DataFrame, zones: DataFrame, name: str) -> DataFrame:
    hits = join_points_to_boxes(points, _area_boxes(zones))
    return hits.groupBy("bh", utc_hour("pos_time").alias("hour")).agg(
        F.count(F.lit(1)).alias(name), F.count_distinct("carno").alias("vehicles"))


def pickups_by_zone(pings: DataFrame, zones: DataFrame) -> DataFrame:
    return _per_area_hour(pickups(pings), zones, "pickups")


def dropoffs_by_zone(pings: DataFrame, zones: DataFrame) -> DataFrame:
    return _per_area_hour(dropoffs(pings), zones, "dropoffs")


def pickup_dropoff_matrix(pings: DataFrame, zones: DataFrame) -> DataFrame:
    """Completed trips counted once per (pickup area, drop-off area) pair."""
    texts = ["getpos_lat", "getpos_lon", "stoppos_lat", "stoppos_lon"]
    ok = F.lit(True)
    for c in texts:
        ok = ok & parse_decimal(c).isNotNull()
    trips = (_timed_plates(pings).where(ok).select("carno", "pos_time", *texts).distinct()
             .select("carno", "pos_time", *texts,
                     parse_decimal("getpos_lat").alias("pos_lat"), parse_decimal("getpos_lon").alias("pos_lon"),
                     parse_decimal("stoppos_lat").alias("d_lat"), parse_decimal("stoppos_lon").alias("d_lon")))
    boxes = _area_boxes(zones)
    origin = join_points_to_boxes(trips, boxes.withColumnRenamed("bh", "from_bh"))
    dest = join_points_to_boxes(
        origin.select("carno", "pos_time", *texts, "from_bh", "d_lat", "d_lon"),
        boxes.withColumnRenamed("bh", "to_bh"), lon="d_lon", lat="d_lat")
    return dest.groupBy("from_bh", "to_bh").agg(F.count(F.lit(1)).alias("trips"))


def trip_records(pings: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Completed trips with their distance and fare; repeated rows count once.

    A trip ends at the ping that names its drop-off.  It began with the first
    ping of the unbroken run (no silence longer than the gap) in which the
    plate reports the same pickup position.
    """
    pickup = ["pickup_lat", "pickup_lon"]
    dropoff = ["dropoff_lat", "dropoff_lon"]
    texts = ["getpos_lat", "getpos_lon", "stoppos_lat", "stoppos_lon"]
    rows = (_timed_plates(pings)
            .select("carno", "pos_time", *(parse_decimal(t).alias(c) for t, c in zip(texts, pickup + dropoff)),
                    parse_decimal("pay_amount").alias("_fare"))
            .dropna(subset=pickup))
    times = rows.select("carno", *pickup, "pos_time").distinct()
    began = sessionize(times, ["carno", *pickup], ["pos_time"], gap_minutes * 60)
    ended = (rows.dropna(subset=dropoff).groupBy("carno", "pos_time", *pickup, *dropoff)
             .agg(F.max(F.when(F.col("_fare") > 0, F.col("_fare"))).alias("fare")))
    return (ended.join(began, ["carno", "pos_time", *pickup])
            .select("carno", F.col("session_start").alias("pickup_time"), F.col("pos_time").alias("dropoff_time"),
                    *pickup, *dropoff, haversine_m(*pickup, *dropoff).alias("distance_m"), "fare"))


def fare_by_company_day(pings: DataFrame) -> DataFrame:
    """Fares per company and UTC day; equal (plate, time, fare text) rows count
    once, for the least company that any of them names."""
    amount = parse_decimal("pay_amount")
    fares = (pings.where(F.col("pos_time").isNotNull() & (amount > 0))
             .groupBy("carno", "pos_time", "pay_amount").agg(F.min("company").alias("company"))
             .select("company", utc_date("pos_time").alias("day"), parse_decimal("pay_amount").alias("amt")))
    return fares.groupBy("company", "day").agg(
        F.count(F.lit(1)).alias("fares"), F.sum("amt").alias("total"), F.avg("amt").alias("mean_fare"))
