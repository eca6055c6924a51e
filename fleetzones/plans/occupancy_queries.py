"""Ready-made occupancy queries over a data folder.

Each function takes a SparkSession and the folder holding the tables, reads
what it needs with declared schemas, and returns a lazily planned DataFrame.
Windowed queries use the example window of ``fleetzones.defaults``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetzones import defaults
from fleetzones.functions import as_timestamp, minus_minutes
from fleetzones.operators import occupancy as occ
from fleetzones.operators import zones as zn
from fleetzones.plans.sinks import stage_table
from fleetzones.sources.feeds import pings_union as _pings_union
from fleetzones.sources.tables import read_feeds, read_zones

START, END, AS_OF = defaults.EXAMPLE_START, defaults.EXAMPLE_END, defaults.EXAMPLE_AS_OF


def _pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pings_union(*read_feeds(spark, data_dir))


def pings_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds stacked, fourteen columns, coordinates parsed."""
    return _pings(spark, data_dir)


def pings_time_range(spark: SparkSession, data_dir: str, start=START, end=END) -> DataFrame:
    """Pings of a closed time interval."""
    occ.check_window(start, end)
    return occ.pings_in_window(_pings(spark, data_dir), start, end).select(
        "feed", "id", "carno", "pos_time", "pos_lat", "pos_lon")


def pings_relative_window(spark: SparkSession, data_dir: str, as_of=AS_OF,
                          minutes: int = defaults.WINDOW_MINUTES) -> DataFrame:
    """Pings of the trailing N minutes before as_of."""
    if int(minutes) <= 0:
        raise ValueError("minutes must be a positive integer")
    end = occ.to_instant(as_of)
    from datetime import timedelta
    start = end - timedelta(minutes=int(minutes))
    return occ.pings_in_window(_pings(spark, data_dir), start, end).select(
        as_timestamp(start).alias("window_start"), as_timestamp(end).alias("window_end"),
        "feed", "id", "carno", "pos_time", "pos_lat", "pos_lon")


# Example rectangle for pings_in_box: the busy northwest quarter of the city.
EXAMPLE_BOX = (120.05, 120.20, 30.275, 30.40)


def pings_in_box(spark: SparkSession, data_dir: str, box=EXAMPLE_BOX) -> DataFrame:
    """Pings strictly inside a rectangle."""
    return occ.pings_in_box(_pings(spark, data_dir), *box).select(
        "feed", "id", "carno", "pos_time", "pos_lat", "pos_lon")


def zone_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return zn.zone_catalog(read_zones(spark, data_dir))


def zone_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return zn.zone_bounds(read_zones(spark, data_dir))


def zone_vertices(spark: SparkSession, data_dir: str, bh: str = "001") -> DataFrame:
    return zn.zone_vertices(read_zones(spark, data_dir), bh)


def road_squares(spark: SparkSession, data_dir: str,
                 half_width: float = defaults.ROAD_HALF_WIDTH) -> DataFrame:
    return zn.road_squares(read_zones(spark, data_dir), half_width)


def zone_geometry_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return zn.zone_geometry_issues(read_zones(spark, data_dir))


def zone_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return zn.zone_key_collisions(read_zones(spark, data_dir))


def _window(spark, data_dir, start, end):
    occ.check_window(start, end)
    return occ.pings_in_window(_pings(spark, data_dir), start, end), read_zones(spark, data_dir)


def area_matches(spark: SparkSession, data_dir: str, start=START, end=END) -> DataFrame:
    w, z = _window(spark, data_dir, start, end)
    return occ.area_matches(w, z)


def area_dwell(spark: SparkSession, data_dir: str, start=START, end=END,
               threshold: int = defaults.DWELL_THRESHOLD) -> DataFrame:
    w, z = _window(spark, data_dir, start, end)
    return occ.dwell_pairs(occ.area_matches(w, z), threshold)


def road_matches(spark: SparkSession, data_dir: str, start=START, end=END,
                 half_width: float = defaults.ROAD_HALF_WIDTH) -> DataFrame:
    w, z = _window(spark, data_dir, start, end)
    m = occ.match_zones(w, z, occ.OccupancyParams(half_width=half_width), kinds=("road",))
    return occ.road_matches(m).select("bh", "id", "carno", "pos_time", "pos_lat", "pos_lon")


def zone_hits(spark: SparkSession, data_dir: str, start=START, end=END) -> DataFrame:
    w, z = _window(spark, data_dir, start, end)
    # the feeds are read and matched once, for both rules
    return occ.zone_hits(stage_table(spark, occ.match_zones(w, z), "zone-matches"))


def latest_positions(spark: SparkSession, data_dir: str, start=START, end=END) -> DataFrame:
    occ.check_window(start, end)
    return occ.latest_positions(_pings(spark, data_dir), read_zones(spark, data_dir), start, end)


def run_counts(spark: SparkSession, data_dir: str, start=START, end=END) -> DataFrame:
    occ.check_window(start, end)
    return occ.run_counts(_pings(spark, data_dir), read_zones(spark, data_dir), start, end)


def zone_occupancy(spark: SparkSession, data_dir: str, start=START, end=END,
                   as_of=AS_OF) -> DataFrame:
    """Summary rows of the deployed job for one window (the rows it appends)."""
    occ.check_window(start, end)
    return occ.zone_occupancy(_pings(spark, data_dir), read_zones(spark, data_dir),
                              start, end, as_of).summary


def occupancy_detail(spark: SparkSession, data_dir: str, start=START, end=END,
                     as_of=AS_OF) -> DataFrame:
    occ.check_window(start, end)
    return occ.zone_occupancy(_pings(spark, data_dir), read_zones(spark, data_dir),
                              start, end, as_of).detail


def occupancy_by_window(spark: SparkSession, data_dir: str,
                        minutes: int = defaults.WINDOW_MINUTES) -> DataFrame:
    return occ.occupancy_by_window(_pings(spark, data_dir), read_zones(spark, data_dir), minutes).summary


def zone_dwell_minutes(spark: SparkSession, data_dir: str,
                       minutes: int = defaults.WINDOW_MINUTES) -> DataFrame:
    """Minutes each counted vehicle stayed in an area, per window."""
    return occ.dwell_minutes(_pings(spark, data_dir), read_zones(spark, data_dir), minutes)


def occupancy_detail_by_window(spark: SparkSession, data_dir: str,
                               minutes: int = defaults.WINDOW_MINUTES) -> DataFrame:
    return occ.occupancy_by_window(_pings(spark, data_dir), read_zones(spark, data_dir), minutes).detail


def approx_zone_occupancy(spark: SparkSession, data_dir: str,
                          minutes: int = defaults.WINDOW_MINUTES) -> DataFrame:
    return occ.approx_occupancy_by_window(_pings(spark, data_dir), read_zones(spark, data_dir), minutes)
