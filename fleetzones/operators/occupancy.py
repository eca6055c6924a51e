"""Zone occupancy: which vehicles gathered in each zone, and where each was last seen.

Rules, for a window of pings from both feeds (a ping held by both counts twice):

* An area counts a plate with more than ``threshold`` pings strictly inside its
  bounding box; null plates never count there.
* A road counts every plate with a ping strictly inside one of its vertex
  squares; all null plates together count as one vehicle.
* A zone with no counted vehicle still gets a summary row with 0.
* Detail is each counted non-null plate's latest ping inside the zone; ties in
  time at different positions all survive.

Pings are matched to zone rectangles by the grid join.  Counts come from partial
aggregation per (zone, plate), so a plate that sends a third of all pings never lands
whole in one task.  Latest positions come from a window function over one plate's
pings in one zone and window of time.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetzones import defaults
from fleetzones.functions import as_timestamp, detail_key, summary_key, window_floor
from fleetzones.operators.boxjoin import join_points_to_boxes
from fleetzones.operators.sizing import maybe_broadcast
from fleetzones.operators.zones import zone_boxes, zone_profile
from fleetzones.sources.schemas import PING_COLUMNS


def to_instant(value) -> datetime:
    """A typed, time-zone-aware instant from a datetime (naive means UTC) or ISO text."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.strip())
    if not isinstance(value, datetime):
        raise TypeError(f"expected a timestamp, got {value!r}")
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


def check_window(start, end) -> tuple[datetime, datetime]:
    """Validate window bounds before anything is read."""
    s, e = to_instant(start), to_instant(end)
    if s > e:
        raise ValueError(f"window start {s} is after its end {e}")
    return s, e


def pings_in_window(pings: DataFrame, start, end) -> DataFrame:
    """Pings with start <= pos_time <= end (both ends included; null times excluded)."""
    s, e = check_window(start, end)
    return pings.where(F.col("pos_time").between(as_timestamp(s), as_timestamp(e)))


def pings_in_box(pings: DataFrame, min_lon: float, max_lon: float, min_lat: float,
                 max_lat: float) -> DataFrame:
    """Pings strictly inside a rectangle; edges are outside."""
    if not (min_lon < max_lon and min_lat < max_lat):
        raise ValueError("box needs min_lon < max_lon and min_lat < max_lat")
    return pings.where((F.col("pos_lon") > min_lon) & (F.col("pos_lon") < max_lon)
                       & (F.col("pos_lat") > min_lat) & (F.col("pos_lat") < max_lat))


#: What tells one zone in one window of time from another.
WINDOW_KEYS = ("window_start", "bh", "kind")


@dataclass
class OccupancyParams:
    threshold: int = defaults.DWELL_THRESHOLD
    half_width: float = defaults.ROAD_HALF_WIDTH
    area_label: str = defaults.AREA_LABEL
    cell: float = defaults.GRID_CELL


def match_zones(pings: DataFrame, zones: DataFrame, params: OccupancyParams | None = None,
                kinds: tuple[str, ...] = ("area", "road")) -> DataFrame:
    """Every (ping, zone rectangle) pair with the ping strictly inside: adds
    bh, kind and box_id (the area's key or the road vertex id)."""
    p = params or OccupancyParams()
    boxes = zone_boxes(zones, p.half_width, p.area_label).where(F.col("kind").isin(*kinds))
    return join_points_to_boxes(pings, boxes, cell=p.cell)


def area_matches(pings_w: DataFrame, zones: DataFrame, params: OccupancyParams | None = None) -> DataFrame:
    m = match_zones(pings_w, zones, params, kinds=("area",))
    return m.select("bh", "feed", "id", "carno", "pos_time", "pos_lat", "pos_lon")


def dwell_pairs(area_rows: DataFrame, threshold: int, keys=("bh",)) -> DataFrame:
    """Zone and non-null plate pairs with more than ``threshold`` area pings."""
    return (area_rows.where(F.col("carno").isNotNull())
            .groupBy(*keys, "carno").agg(F.count(F.lit(1)).alias("pings"))
            .where(F.col("pings") > threshold))


def road_matches(road_rows: DataFrame, keys=("bh",)) -> DataFrame:
    """Road matches merged per road and ping content: a ping inside several
    squares of one road, or held by both feeds, appears once."""
    return road_rows.dropDuplicates([*keys, *PING_COLUMNS])


def zone_hits(matches: DataFrame, threshold: int = defaults.DWELL_THRESHOLD) -> DataFrame:
    """Dwelling area pings (feed copies kept) plus road pings (merged), from
    the rows of ``match_zones``.  Three plans read them, so they should be stored."""
    area = matches.where(F.col("kind") == "area")
    dwell = dwell_pairs(area, threshold).select("bh", "carno")
    area_hits = area.join(dwell, ["bh", "carno"], "left_semi")
    road_hits = road_matches(matches.where(F.col("kind") == "road"))
    cols = ["bh", "kind", "id", "carno", "pos_time", "pos_lat", "pos_lon"]
    return area_hits.select(*cols).unionByName(road_hits.select(*cols))


def vehicle_stats(matches: DataFrame, keys=("bh", "kind")) -> DataFrame:
    """Per zone and plate: ping count, latest time and the distinct positions
    at that time.  Matches are moved and sorted once; only the latest are gathered."""
    # sorted by a number first, the texts of two rows are seldom compared
    group = Window.partitionBy("_group", *keys, "carno")
    latest = (matches.withColumn("_group", F.xxhash64(*keys, "carno"))
              .select(*keys, "carno", "pos_time", "pos_lat", "pos_lon",
                      F.count(F.lit(1)).over(group).alias("pings"), F.max("pos_time").over(group).alias("last_time"))
              .where(F.col("pos_time").eqNullSafe(F.col("last_time"))))
    return latest.groupBy(*keys, "carno", "pings", "last_time").agg(
        F.collect_set(F.struct("pos_lat", "pos_lon")).alias("last_positions"))


def finish_stats(per_time: DataFrame, keys=("bh", "kind")) -> DataFrame:
    """Per-(zone, plate) totals from per-(zone, plate, time) partials."""
    return per_time.groupBy(*keys, "carno").agg(
        F.sum("n").alias("pings"),
        F.max("pos_time").alias("last_time"),
        F.max_by("positions", "pos_time").alias("last_positions"))


def vehicle_pings(matches: DataFrame, keys=("bh", "kind")) -> DataFrame:
    """Ping count per zone and plate.  It needs no times, so only one row per zone and
    plate is moved."""
    return matches.groupBy(*keys, "carno").agg(F.count(F.lit(1)).alias("pings"))


def counted_vehicles(stats: DataFrame, threshold: int) -> DataFrame:
    """Plates that count for their zone: roads take all, areas need dwell."""
    return stats.where((F.col("kind") == "road")
                       | (F.col("carno").isNotNull() & (F.col("pings") > threshold)))


def latest_rows(counted: DataFrame, keys=("bh",)) -> DataFrame:
    """Latest positions of counted non-null plates, one row per distinct position."""
    return (counted.where(F.col("carno").isNotNull())
            .select(*keys, "carno", F.col("last_time").alias("pos_time"),
                    F.explode("last_positions").alias("p"))
            .select(*keys, "carno", "pos_time",
                    F.col("p.pos_lat").alias("pos_lat"), F.col("p.pos_lon").alias("pos_lon")))


@dataclass
class Occupancy:
    """The lazily planned results of one occupancy run."""
    summary: DataFrame
    detail: DataFrame
    stats: DataFrame


def _occupancy_stats(pings: DataFrame, zones: DataFrame, p: OccupancyParams, keys) -> DataFrame:
    m = match_zones(pings.select(*[k for k in keys if k not in ("bh", "kind")],
                                 "carno", "pos_time", "pos_lat", "pos_lon"), zones, p)
    return counted_vehicles(vehicle_stats(m, keys), p.threshold)


def zone_occupancy(pings: DataFrame, zones: DataFrame, start, end, as_of=None,
                   params: OccupancyParams | None = None) -> Occupancy:
    """Summary and detail rows of one window [start, end], both ends included."""
    p = params or OccupancyParams()
    s, e = check_window(start, end)
    as_of = to_instant(as_of) if as_of is not None else datetime.now(timezone.utc)
    matches = match_zones(pings_in_window(pings, s, e).select("carno", "pos_time", "pos_lat", "pos_lon"), zones, p)
    counted = counted_vehicles(vehicle_stats(matches), p.threshold)
    counts = counted_vehicles(vehicle_pings(matches), p.threshold).groupBy("bh").agg(F.count(F.lit(1)).alias("_q"))
    catalog = zone_profile(zones, p.area_label).select("bh", "id_bh")
    ws, we = as_timestamp(s), as_timestamp(e)
    summary = (catalog.join(counts, "bh", "left")
               .select(summary_key(ws, we, F.col("bh")).alias("id"),
                       ws.alias("window_start"), we.alias("window_end"), "bh", "id_bh",
                       F.coalesce("_q", F.lit(0)).cast("int").alias("aggregated_quantity"),
                       as_timestamp(as_of).alias("compute_time")))
    latest = latest_rows(counted)
    detail = latest.select(
        detail_key(summary_key(ws, we, F.col("bh")), "carno", "pos_time", "pos_lat", "pos_lon").alias("id"),
        summary_key(ws, we, F.col("bh")).alias("number_id"),
        ws.alias("window_start"), we.alias("window_end"),
        "bh", "carno", "pos_time", "pos_lat", "pos_lon")
    return Occupancy(summary, detail, counted)


def latest_positions(pings: DataFrame, zones: DataFrame, start, end,
                     params: OccupancyParams | None = None) -> DataFrame:
    p = params or OccupancyParams()
    counted = _occupancy_stats(pings_in_window(pings, start, end), zones, p, ("bh", "kind"))
    return latest_rows(counted)


def run_counts(pings: DataFrame, zones: DataFrame, start, end,
               params: OccupancyParams | None = None) -> DataFrame:
    """Pings read by the window, and hits per zone (0 for empty zones)."""
    p = params or OccupancyParams()
    w = pings_in_window(pings, start, end)
    road = F.col("kind") == "road"
    # road pings merge by content, area pings only by plate
    merged = (match_zones(w, zones, p)
              .groupBy("bh", "kind", "carno", F.when(road, F.struct(*PING_COLUMNS)).alias("_ping"))
              .agg(F.count(F.lit(1)).alias("n")))
    plates = merged.groupBy("bh", "kind", "carno").agg(F.sum("n").alias("pings"), F.count(F.lit(1)).alias("_merged"))
    hits = counted_vehicles(plates, p.threshold).groupBy("bh").agg(
        F.sum(F.when(road, F.col("_merged")).otherwise(F.col("pings"))).alias("hits"))
    total = w.agg(F.count(F.lit(1)).alias("pings_read"))
    catalog = zone_profile(zones, p.area_label).select("bh")
    return (catalog.join(hits, "bh", "left").crossJoin(F.broadcast(total))
            .select("bh", "pings_read", F.coalesce("hits", F.lit(0)).cast("long").alias("hits")))


# ---------------------------------------------------------------- per window

def windows_of(pings: DataFrame, minutes: int) -> DataFrame:
    """The windows that hold a ping."""
    return (pings.where(F.col("pos_time").isNotNull())
            .select(window_floor("pos_time", minutes).alias("window_start")).distinct())


def whole_windows(range_start, range_end, minutes: int) -> tuple[datetime, datetime]:
    """The bounds of a range that consists of whole windows."""
    start, end = to_instant(range_start), to_instant(range_end)
    step = int(minutes) * 60
    if not start < end:
        raise ValueError("range_start must be before range_end")
    if int(start.timestamp()) % step or int(end.timestamp()) % step:
        raise ValueError("range bounds must fall on window boundaries")
    return start, end


def dwell_minutes(pings: DataFrame, zones: DataFrame, minutes: int = defaults.WINDOW_MINUTES,
                  stay_minutes: float = 10, params: OccupancyParams | None = None) -> DataFrame:
    """How long each counted vehicle was seen in an area, per window: the time
    from its first to its last ping inside, and whether that is a stay."""
    p = params or OccupancyParams()
    timed = pings.where(F.col("pos_time").isNotNull() & F.col("carno").isNotNull()).select(
        window_floor("pos_time", minutes).alias("window_start"), "carno", "pos_time", "pos_lat", "pos_lon")
    seen = (match_zones(timed, zones, p, kinds=("area",)).groupBy("window_start", "bh", "carno")
            .agg(F.count(F.lit(1)).alias("pings"), F.min("pos_time").alias("first_seen"),
                 F.max("pos_time").alias("last_seen"))
            .where(F.col("pings") > p.threshold))
    dwell = (F.unix_micros("last_seen") - F.unix_micros("first_seen")) / 60e6
    return seen.select("window_start", "bh", "carno", "first_seen", "last_seen",
                       dwell.alias("dwell_minutes"), (dwell >= stay_minutes).alias("stayed"))


def occupancy_by_window(pings: DataFrame, zones: DataFrame,
                        minutes: int = defaults.WINDOW_MINUTES,
                        params: OccupancyParams | None = None) -> Occupancy:
    """Occupancy for every half-open window [k*W, (k+1)*W) holding a ping.

    The summary is every such window times every zone (that grid is the
    output's own size: windows grow with the time span, zones are few).
    """
    p = params or OccupancyParams()
    return planned_windows(pings, windows_of(pings, minutes), zones, minutes, p)


def planned_windows(pings: DataFrame, windows: DataFrame, zones: DataFrame, minutes: int,
                    params: OccupancyParams) -> Occupancy:
    """Occupancy of the given windows, whose two tables are worked out apart: the summary
    without the positions that only the detail needs."""
    m = match_windows(pings, zones, minutes, params)
    return window_tables(counted_vehicles(vehicle_stats(m, WINDOW_KEYS), params.threshold), windows, zones, minutes, params,
                         counted_vehicles(vehicle_pings(m, WINDOW_KEYS), params.threshold))


def match_windows(pings: DataFrame, zones: DataFrame, minutes: int, params: OccupancyParams) -> DataFrame:
    """``match_zones`` of every ping with a time, with the window that holds it."""
    timed = pings.where(F.col("pos_time").isNotNull()).select(
        window_floor("pos_time", minutes).alias("window_start"), "carno", "pos_time", "pos_lat", "pos_lon")
    return match_zones(timed, zones, params)


def counted_by_window(pings: DataFrame, zones: DataFrame, minutes: int, params: OccupancyParams) -> DataFrame:
    """The vehicles that count for a zone in each window, with their latest positions."""
    return counted_vehicles(vehicle_stats(match_windows(pings, zones, minutes, params), WINDOW_KEYS), params.threshold)


def window_tables(counted: DataFrame, windows: DataFrame, zones: DataFrame, minutes: int,
                  params: OccupancyParams, plates: DataFrame | None = None) -> Occupancy:
    """Summary (each of the windows by every zone) and detail rows of the counted vehicles.
    The summary comes from ``plates``, if given: the same vehicles without positions."""
    counts = (counted if plates is None else plates).groupBy("window_start", "bh").agg(F.count(F.lit(1)).alias("_q"))
    catalog = zone_profile(zones, params.area_label).select("bh", "id_bh")
    we = F.col("window_start") + F.make_dt_interval(mins=F.lit(int(minutes)))
    summary = (windows.crossJoin(maybe_broadcast(catalog)).join(counts, ["window_start", "bh"], "left")
               .select("window_start", we.alias("window_end"), "bh", "id_bh",
                       F.coalesce("_q", F.lit(0)).cast("int").alias("aggregated_quantity")))
    detail = latest_rows(counted, keys=("window_start", "bh")).select(
        "window_start", we.alias("window_end"), "bh", "carno", "pos_time", "pos_lat", "pos_lon")
    return Occupancy(summary, detail, counted)


def approx_occupancy_by_window(pings: DataFrame, zones: DataFrame,
                               minutes: int = defaults.WINDOW_MINUTES,
                               params: OccupancyParams | None = None,
                               rsd: float = 0.01) -> DataFrame:
    """Like occupancy_by_window's counts, with distinct plates estimated by
    HyperLogLog++.  Pings are reduced to one row per plate first, for the dwell rule, and
    a zone's plates brought together: a sketch is far larger than the rows it is made from,
    so none is moved."""
    p = params or OccupancyParams()
    timed = pings.where(F.col("pos_time").isNotNull()).withColumn(
        "window_start", window_floor("pos_time", minutes))
    m = match_zones(timed.select("window_start", "carno", "pos_lat", "pos_lon"), zones, p)
    est = (counted_vehicles(vehicle_pings(m, WINDOW_KEYS), p.threshold)
           .select("window_start", "bh", "carno").repartition("window_start", "bh")
           .groupBy("window_start", "bh")
           .agg(F.approx_count_distinct(F.struct("carno"), rsd).alias("_q")))
    catalog = zone_profile(zones, p.area_label).select("bh")
    grid = windows_of(pings, minutes).crossJoin(maybe_broadcast(catalog))
    return (grid.join(est, ["window_start", "bh"], "left")
            .select("window_start", "bh", F.coalesce("_q", F.lit(0)).cast("long").alias("approx_quantity")))
