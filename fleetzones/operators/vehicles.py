"""Per-vehicle analytics over the stacked pings: activity, positions, trips,
reporting cadence, jumps and heavy plates."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetzones.functions import (
    as_timestamp, haversine_m, is_finite, minus_minutes, parse_decimal, strip_ctl, utc_date, utc_hour,
)
from fleetzones.operators.sequences import DEFAULT_BUCKET_SECONDS, by_stretch, previous_in_order, sessionize


def _located():
    return F.col("pos_lat").isNotNull() & F.col("pos_lon").isNotNull()


def usable_pings(pings: DataFrame) -> DataFrame:
    """Pings with a plate, a time and both coordinates parsed."""
    return pings.where(F.col("carno").isNotNull() & F.col("pos_time").isNotNull() & _located())


def distinct_positions(pings: DataFrame, stretch_seconds: int = DEFAULT_BUCKET_SECONDS, **merged: Column) -> DataFrame:
    """Usable pings merged on (carno, pos_time, pos_lat, pos_lon), each plate's
    stretches of time together in one partition and named by ``_stretch``.
    ``merged`` adds columns: aggregates of the pings that were merged.

    Repeats are found in the order of time and position, which what follows a plate's
    route needs as well: rows are sorted once, and no table of them is held in memory."""
    order = ["pos_time", "pos_lat", "pos_lon"]
    # Adding zero turns -0.0 into 0.0, as merging equal numbers does.
    located = usable_pings(pings).withColumns({c: F.col(c) + 0.0 for c in order[1:]})
    rows = by_stretch(located, ["carno"], "pos_time", stretch_seconds)
    along = Window.partitionBy("carno", "_stretch").orderBy(*order)
    repeats = along.rangeBetween(Window.currentRow, Window.currentRow)
    time, lat, lon = (F.lag(c).over(along).eqNullSafe(F.col(c)) for c in order)
    return (rows.select("carno", "_stretch", *order, *(v.over(repeats).alias(c) for c, v in merged.items()),
                        (time & lat & lon).alias("_repeated"))
            .where(~F.col("_repeated")).drop("_repeated"))


def vehicle_daily_activity(pings: DataFrame) -> DataFrame:
    return (pings.where(F.col("carno").isNotNull() & F.col("pos_time").isNotNull())
            .groupBy("carno", utc_date("pos_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("pings"),
                 F.count(F.when(_located(), 1)).alias("located"),
                 F.min("pos_time").alias("first_seen"), F.max("pos_time").alias("last_seen")))


def vehicle_registry(pings: DataFrame) -> DataFrame:
    """One row per vehicle: plates that differ only in outer white space or in
    the case of a-z are one.  The company is the one most of its rows name, the
    least text among equals."""
    plate = F.translate(strip_ctl("carno"), ascii_lowercase, ascii_uppercase)
    span = [F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")]
    spelled = (pings.where(plate != "").groupBy(plate.alias("plate"), "company", "carno")
               .agg(F.count(F.lit(1)).alias("pings"), F.min("pos_time").alias("first_seen"),
                    F.max("pos_time").alias("last_seen")))
    named = spelled.groupBy("plate", "company").agg(
        F.collect_set("carno").alias("spellings"), F.sum("pings").alias("pings"), *span)
    most = F.min(F.when(F.col("company").isNotNull(), F.struct(-F.col("pings"), "company")))
    return (named.groupBy("plate")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spellings")))).alias("spellings"),
                 F.sum("pings").alias("pings"), *span, most["company"].alias("company")))


def vehicle_last_position(pings: DataFrame, as_of) -> DataFrame:
    """Latest usable ping per plate at or before as_of.  Ties: smallest
    latitude, then longitude, then feed name, then id.  One min() over a
    struct, so partial aggregation keeps heavy plates cheap."""
    best = F.struct(
        (-F.unix_micros("pos_time")).alias("t"), F.col("pos_lat").alias("pos_lat"),
        F.col("pos_lon").alias("pos_lon"), F.col("feed").alias("feed"), F.col("id").alias("id"),
        F.col("pos_time").alias("pos_time"))
    return (usable_pings(pings).where(F.col("pos_time") <= as_timestamp(as_of))
            .groupBy("carno").agg(F.min(best).alias("b"))
            .select("carno", "b.pos_time", "b.pos_lat", "b.pos_lon", "b.feed", "b.id"))


def stale_vehicles(pings: DataFrame, as_of, minutes: int = 30) -> DataFrame:
    ts = as_timestamp(as_of)
    last = vehicle_last_position(pings, as_of)
    return (last.where(F.col("pos_time") < minus_minutes(ts, minutes))
            .select("carno", F.col("pos_time").alias("last_seen"),
                    F.floor((F.unix_micros(ts) - F.unix_micros("pos_time")) / 60_000_000)
                    .cast("long").alias("minutes_since")))


def vehicle_trips(pings: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Trips: runs of a plate's distinct pings with no silence longer than the gap."""
    gap = gap_minutes * 60
    d = distinct_positions(pings, gap)
    s = sessionize(d, ["carno"], ["pos_time", "pos_lat", "pos_lon"], gap, stretch_col="_stretch")
    at = F.struct("pos_time", "pos_lat", "pos_lon")
    # A stretch is all of one trip and sorted already; few rows are left to bring trips together.
    parts = s.groupBy("carno", "_stretch").agg(
        F.min("session_start").alias("session_start"), F.min(at).alias("f"), F.max(at).alias("l"),
        F.count(F.lit(1)).alias("pings"))
    return (parts.groupBy("carno", "session_start")
            .agg(F.min("f").alias("f"), F.max("l").alias("l"), F.sum("pings").alias("pings"))
            .select("carno", F.col("f.pos_time").alias("trip_start"), F.col("l.pos_time").alias("trip_end"),
                    "pings", F.col("f.pos_lat").alias("start_lat"), F.col("f.pos_lon").alias("start_lon"),
                    F.col("l.pos_lat").alias("end_lat"), F.col("l.pos_lon").alias("end_lon")))


def gps_jumps(pings: DataFrame, limit_mps: float = 50.0) -> DataFrame:
    """Consecutive distinct pings of a plate implying a speed above the limit."""
    d = distinct_positions(pings)
    p = previous_in_order(d, ["carno"], ["pos_time", "pos_lat", "pos_lon"],
                          ["pos_time", "pos_lat", "pos_lon"], stretch_col="_stretch")
    secs = F.unix_micros("pos_time") / 1e6 - F.unix_micros("prev_pos_time") / 1e6
    dist = haversine_m("prev_pos_lat", "prev_pos_lon", "pos_lat", "pos_lon")
    return (p.where(F.col("prev_pos_time").isNotNull() & (F.col("pos_time") > F.col("prev_pos_time")))
            .select("carno", "pos_time", F.col("prev_pos_time").alias("prev_time"),
                    dist.alias("distance_m"), (dist / secs).alias("speed_mps"))
            .where(F.col("speed_mps") > float(limit_mps)))


def utilisation(pings: DataFrame, gap_minutes: int = 10, limit_mps: float = 50.0) -> DataFrame:
    """Kilometres and minutes driven with a passenger and without, per plate and UTC day.

    A leg leads from one position to the next, at most the gap later.  It is hired when
    both report the same pickup; legs faster than the limit are left out."""
    order = ["pos_time", "pos_lat", "pos_lon"]
    pickup = F.struct(parse_decimal("getpos_lat").alias("lat"), parse_decimal("getpos_lon").alias("lon"))
    known = pickup["lat"].isNotNull() & pickup["lon"].isNotNull()
    positions = distinct_positions(pings.withColumn("pickup", F.when(known, pickup)), pickups=F.collect_set("pickup"))
    seconds = (F.unix_micros("pos_time") - F.unix_micros("prev_pos_time")) / 1e6
    legs = (previous_in_order(positions, ["carno"], order, [*order, "pickups"], stretch_col="_stretch")
            .select("carno", utc_date("prev_pos_time").alias("day"), seconds.alias("s"),
                    haversine_m("prev_pos_lat", "prev_pos_lon", "pos_lat", "pos_lon").alias("m"),
                    F.arrays_overlap("pickups", "prev_pickups").alias("hired"))
            .where((F.col("s") > 0) & (F.col("s") <= 60 * gap_minutes) & (F.col("m") / F.col("s") <= float(limit_mps))))

    def total(value, hired):
        return F.sum(F.when(F.col("hired") == hired, F.col(value)).otherwise(0.0))

    return (legs.groupBy("carno", "day")
            .agg((total("m", True) / 1000).alias("hired_km"), (total("m", False) / 1000).alias("empty_km"),
                 (total("s", True) / 60).alias("hired_minutes"), (total("s", False) / 60).alias("empty_minutes"))
            .withColumn("hired_share", F.col("hired_minutes") / (F.col("hired_minutes") + F.col("empty_minutes"))))


def ping_gaps(pings: DataFrame) -> DataFrame:
    """Seconds between consecutive distinct ping times of each plate."""
    times = (pings.where(F.col("carno").isNotNull() & F.col("pos_time").isNotNull())
             .select("carno", "pos_time").distinct())
    p = previous_in_order(times, ["carno"], ["pos_time"], ["pos_time"])
    return (p.where(F.col("prev_pos_time").isNotNull())
            .select("carno", (F.unix_seconds("pos_time") - F.unix_seconds("prev_pos_time")).alias("gap_s")))


def ping_interval_stats(pings: DataFrame) -> DataFrame:
    return ping_gaps(pings).groupBy("carno").agg(
        F.count(F.lit(1)).alias("gaps"), F.avg("gap_s").alias("mean_gap_s"),
        F.max("gap_s").cast("long").alias("max_gap_s"))


def ping_interval_quantiles(pings: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate gap quantiles (rank error about 1/accuracy), one distributed pass."""
    est = ping_gaps(pings).agg(F.percentile_approx("gap_s", list(qs), accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "gap_s")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("gap_s").cast("long").alias("gap_s"))


def plate_counts(pings: DataFrame) -> DataFrame:
    """Rows per plate (null plates as one group), one partial aggregation."""
    return pings.groupBy("carno").agg(F.count(F.lit(1)).alias("pings"))


def hot_plates(pings: DataFrame, k: int = 10) -> DataFrame:
    counts = plate_counts(pings)
    total = counts.agg(F.sum("pings").alias("_n"))
    top = (counts.where(F.col("carno").isNotNull())
           .orderBy(F.desc("pings"), F.asc("carno")).limit(int(k)))
    ranked = top.select(F.row_number().over(Window.orderBy(F.desc("pings"), F.asc("carno")))
                        .alias("rank"), "carno", "pings")
    return ranked.crossJoin(F.broadcast(total)).select(
        F.col("rank").cast("int"), "carno", "pings", (F.col("pings") / F.col("_n")).alias("share"))


def heavy_plates(pings: DataFrame, support: float = 0.05) -> DataFrame:
    """Plates sending at least ``support`` of all pings.  Counts come from one
    pass with map-side combining, so memory per task is bounded by the plates
    it sees; the reported counts are exact."""
    counts = plate_counts(pings)
    total = counts.agg(F.sum("pings").alias("_n"))
    return (counts.where(F.col("carno").isNotNull()).crossJoin(F.broadcast(total))
            .where(F.col("pings") >= F.lit(float(support)) * F.col("_n"))
            .select("carno", F.col("pings").alias("approx_pings")))


def distinct_vehicles_per_day(pings: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct plates per UTC day."""
    return (pings.where(F.col("pos_time").isNotNull())
            .groupBy(utc_date("pos_time").alias("day"))
            .agg(F.approx_count_distinct("carno", rsd).alias("approx_vehicles")))


def grid_density(pings: DataFrame, cell: float = 0.01) -> DataFrame:
    located = pings.where(F.col("pos_time").isNotNull() & is_finite("pos_lat") & is_finite("pos_lon"))
    return (located.groupBy(F.floor(F.col("pos_lon") / cell).alias("cell_x"),
                            F.floor(F.col("pos_lat") / cell).alias("cell_y"),
                            utc_hour("pos_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("pings"), F.count_distinct("carno").alias("vehicles")))
