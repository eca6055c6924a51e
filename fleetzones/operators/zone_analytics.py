"""Analytics built on zone matching and the per-window occupancy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetzones import defaults
from fleetzones.functions import as_timestamp, haversine_m, hour_of_day, window_floor
from fleetzones.operators import occupancy as occ
from fleetzones.operators.boxjoin import join_points_to_boxes, overlapping_box_pairs
from fleetzones.operators.sequences import previous_in_order, sessions, stretch
from fleetzones.operators.vehicles import distinct_positions
from fleetzones.operators.zones import road_squares, zone_boxes, zone_profile


def zone_hourly_profile(by_window: DataFrame, span_start, span_end) -> DataFrame:
    """Mean occupancy per zone and UTC hour of day over windows inside the span."""
    inside = by_window.where((F.col("window_start") >= as_timestamp(span_start))
                             & (F.col("window_end") <= as_timestamp(span_end)))
    return inside.groupBy("bh", hour_of_day("window_start").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("windows"), F.avg("aggregated_quantity").alias("mean_quantity"))


def zone_peak_windows(by_window: DataFrame) -> DataFrame:
    """Each zone's greatest count, its earliest window and how many windows reach it."""
    peak = by_window.groupBy("bh").agg(F.max("aggregated_quantity").alias("peak_quantity"))
    at = by_window.join(peak, "bh").where(F.col("aggregated_quantity") == F.col("peak_quantity"))
    return at.groupBy("bh", "peak_quantity").agg(
        F.min("window_start").alias("peak_window_start"),
        F.count(F.lit(1)).alias("windows_at_peak"))


def top_zones_per_window(by_window: DataFrame, k: int = 3) -> DataFrame:
    """The k most occupied zones of each window (positive counts only)."""
    w = Window.partitionBy("window_start").orderBy(F.desc("aggregated_quantity"), F.asc("bh"))
    return (by_window.where(F.col("aggregated_quantity") > 0)
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= int(k))
            .select("window_start", F.col("rank").cast("int"), "bh", "aggregated_quantity"))


def road_vertex_load(pings: DataFrame, zones: DataFrame, minutes: int = defaults.WINDOW_MINUTES,
                     half_width: float = defaults.ROAD_HALF_WIDTH) -> DataFrame:
    """Pings and distinct plates (nulls as one) per road vertex square and window."""
    timed = (pings.where(F.col("pos_time").isNotNull())
             .select(window_floor("pos_time", minutes).alias("window_start"), "carno", "pos_lat", "pos_lon"))
    squares = road_squares(zones, half_width)
    m = join_points_to_boxes(timed, squares)
    return m.groupBy("window_start", "id", "bh").agg(
        F.count(F.lit(1)).alias("pings"),
        (F.count_distinct("carno") + F.max(F.col("carno").isNull().cast("int"))).alias("vehicles"))


def dwell_threshold_sensitivity(pings_w: DataFrame, zones: DataFrame, max_threshold: int = 30) -> DataFrame:
    """Vehicles per area for every dwell threshold 0..max, zeros included.

    Per-plate counts are reduced to a histogram per zone; each histogram bar
    then adds to the thresholds below its count."""
    area = occ.area_matches(pings_w, zones).where(F.col("carno").isNotNull())
    per_plate = area.groupBy("bh", "carno").agg(F.count(F.lit(1)).alias("c"))
    hist = per_plate.groupBy("bh", "c").agg(F.count(F.lit(1)).alias("plates"))
    spread = hist.select("bh", "plates", F.explode(F.sequence(
        F.lit(0), F.least(F.col("c") - 1, F.lit(int(max_threshold))))).alias("threshold"))
    counts = spread.groupBy("bh", "threshold").agg(F.sum("plates").alias("_v"))
    areas = zone_profile(zones).where(F.col("kind") == "area").select(
        "bh", F.explode(F.sequence(F.lit(0), F.lit(int(max_threshold)))).alias("threshold"))
    return (areas.join(counts, ["bh", "threshold"], "left")
            .select("bh", F.col("threshold").cast("int"),
                    F.coalesce("_v", F.lit(0)).cast("long").alias("vehicles")))


def company_zone_occupancy(pings_w: DataFrame, zones: DataFrame,
                           params: occ.OccupancyParams | None = None) -> DataFrame:
    """Distinct plates (null as one) per zone and company among the zone hits."""
    p = params or occ.OccupancyParams()
    m = occ.match_zones(pings_w.select("carno", "company", "pos_lat", "pos_lon"), zones, p)
    per = m.groupBy("bh", "kind", "carno", "company").agg(F.count(F.lit(1)).alias("n"))
    plate_total = F.sum("n").over(Window.partitionBy("bh", "carno"))
    per = per.withColumn("_plate_pings", plate_total)
    hits = per.where((F.col("kind") == "road")
                     | (F.col("carno").isNotNull() & (F.col("_plate_pings") > p.threshold)))
    return hits.groupBy("bh", "company").agg(F.count(F.lit(1)).alias("vehicles"))


def zone_overlaps(zones: DataFrame, half_width: float = defaults.ROAD_HALF_WIDTH) -> DataFrame:
    """Pairs of distinct zones whose open matching regions share a point."""
    boxes = zone_boxes(zones, half_width).select("bh", "kind", "min_lon", "max_lon", "min_lat", "max_lat")
    pairs = overlapping_box_pairs(boxes)
    return (pairs.where(F.col("bh_a") < F.col("bh_b"))
            .select("bh_a", "bh_b", "kind_a", "kind_b").distinct())


def zone_visits(pings: DataFrame, zones: DataFrame, gap_minutes: int = 10, count_pings: bool = True) -> DataFrame:
    """Visits of plates to area boxes: runs of distinct pings with no gap above G.

    Repeated pings change only how many a visit has.  Without ``count_pings`` that column
    is left out, and pings need not be brought together to be merged."""
    gap = gap_minutes * 60
    pts = (pings.where(F.col("carno").isNotNull() & F.col("pos_time").isNotNull())
           .select("carno", stretch("pos_time", gap).alias("_stretch"), "pos_time", "pos_lat", "pos_lon"))
    if count_pings:
        # Pings are merged and moved once, before they are matched: all that follows in a
        # stretch of a plate's time happens where its pings then are.
        pts = pts.repartition("carno", "_stretch").distinct()
    inside = occ.match_zones(pts, zones, kinds=("area",))
    v = sessions(inside, ["bh", "carno"], "pos_time", gap)
    return v.select("bh", "carno", F.col("session_start").alias("visit_start"), F.col("session_end").alias("visit_end"),
                    *([F.col("rows").alias("pings")] if count_pings else []),
                    (F.unix_seconds("session_end") - F.unix_seconds("session_start")).alias("dwell_seconds"))


def zone_transitions(visits: DataFrame) -> DataFrame:
    """Counts of consecutive visits of a plate that change area."""
    p = previous_in_order(visits.select("carno", "visit_start", "bh"), ["carno"],
                          ["visit_start", "bh"], ["bh"])
    moves = p.where(F.col("prev_bh").isNotNull() & (F.col("prev_bh") != F.col("bh")))
    return moves.groupBy(F.col("prev_bh").alias("from_bh"), F.col("bh").alias("to_bh")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("carno").alias("vehicles"))


def road_speeds(pings: DataFrame, zones: DataFrame, minutes: int = defaults.WINDOW_MINUTES,
                half_width: float = defaults.ROAD_HALF_WIDTH, gap_minutes: int = 10) -> DataFrame:
    """Mean speed on each road per window, from legs between consecutive pings
    of one plate that both lie on the road, at most ``gap_minutes`` apart."""
    order = ["pos_time", "pos_lat", "pos_lon"]
    micros = F.unix_micros("pos_time") - F.unix_micros("prev_pos_time")
    legs = (previous_in_order(distinct_positions(pings), ["carno"], order, order, stretch_col="_stretch")
            .withColumn("_s", micros / 1e6).where((F.col("_s") > 0) & (F.col("_s") <= gap_minutes * 60)))
    squares = (zone_boxes(zones, half_width).where(F.col("kind") == "road")
               .select("bh", "min_lon", "max_lon", "min_lat", "max_lat"))
    # The plate and the position it leaves name a leg, so of its end only the distance is moved.
    metres = haversine_m("prev_pos_lat", "prev_pos_lon", "pos_lat", "pos_lon")
    ends = (join_points_to_boxes(legs, squares)
            .select("carno", "prev_pos_time", "prev_pos_lat", "prev_pos_lon", "_s", metres.alias("_m"), "bh").distinct())
    both = (join_points_to_boxes(ends, squares.withColumnRenamed("bh", "_from"), lon="prev_pos_lon", lat="prev_pos_lat")
            .where(F.col("_from") == F.col("bh")).select(*ends.columns).distinct())
    return both.groupBy(window_floor("prev_pos_time", minutes).alias("window_start"), "bh").agg(
        F.count(F.lit(1)).alias("legs"), F.count_distinct("carno").alias("vehicles"),
        (3.6 * F.sum("_m") / F.sum("_s")).alias("mean_speed_kmh"))
