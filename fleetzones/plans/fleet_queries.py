"""Ready-made fleet, quality, zone-analytics and history queries over a data folder."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from fleetzones import defaults
from fleetzones.operators import forecast, gatherings, history, quality, trips, vehicles, zone_analytics as za
from fleetzones.operators import occupancy as occ
from fleetzones.operators.regression import score_against_road
from fleetzones.plans.jobs import backfill_rows
from fleetzones.plans.sinks import stage_table
from fleetzones.sources.feeds import pings_union
from fleetzones.sources.tables import DETAIL, SUMMARY, read_feeds, read_table, read_zones

START, END, AS_OF = defaults.EXAMPLE_START, defaults.EXAMPLE_END, defaults.EXAMPLE_AS_OF
# Whole days of the sample span, for the hourly profile.
SPAN_START = datetime(2026, 3, 2, tzinfo=timezone.utc)
SPAN_END = datetime(2026, 3, 4, tzinfo=timezone.utc)
# Run time of the example forecast: the second evening, with a day and a half before it.
FORECAST_AT = datetime(2026, 3, 3, 18, tzinfo=timezone.utc)


def _pings(spark, d):
    return pings_union(*read_feeds(spark, d))


# ------------------------------------------------------------------ vehicles

def vehicle_daily_activity(spark: SparkSession, d: str) -> DataFrame:
    return vehicles.vehicle_daily_activity(_pings(spark, d))


def vehicle_last_position(spark: SparkSession, d: str, as_of=AS_OF) -> DataFrame:
    return vehicles.vehicle_last_position(_pings(spark, d), as_of)


def stale_vehicles(spark: SparkSession, d: str, as_of=AS_OF, minutes: int = 30) -> DataFrame:
    return vehicles.stale_vehicles(_pings(spark, d), as_of, minutes)


def vehicle_trips(spark: SparkSession, d: str, gap_minutes: int = 10) -> DataFrame:
    return vehicles.vehicle_trips(_pings(spark, d), gap_minutes)


def gps_jumps(spark: SparkSession, d: str, limit_mps: float = 50.0) -> DataFrame:
    return vehicles.gps_jumps(_pings(spark, d), limit_mps)


def ping_interval_stats(spark: SparkSession, d: str) -> DataFrame:
    return vehicles.ping_interval_stats(_pings(spark, d))


def ping_interval_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return vehicles.ping_interval_quantiles(_pings(spark, d))


def hot_plates(spark: SparkSession, d: str, k: int = 10) -> DataFrame:
    return vehicles.hot_plates(_pings(spark, d), k)


def heavy_plates_approx(spark: SparkSession, d: str, support: float = 0.05) -> DataFrame:
    return vehicles.heavy_plates(_pings(spark, d), support)


def distinct_vehicles_approx(spark: SparkSession, d: str) -> DataFrame:
    return vehicles.distinct_vehicles_per_day(_pings(spark, d))


def grid_density(spark: SparkSession, d: str, cell: float = 0.01) -> DataFrame:
    return vehicles.grid_density(_pings(spark, d), cell)


# ------------------------------------------------------------------- quality

def ping_ingest(spark: SparkSession, d: str) -> DataFrame:
    """The clean ping table's rows (the ingest job writes them by event date)."""
    return quality.clean_pings(quality.validate_feeds(*read_feeds(spark, d)))


def ping_quarantine(spark: SparkSession, d: str) -> DataFrame:
    return quality.quarantine(quality.validate_feeds(*read_feeds(spark, d)))


def ping_quality_report(spark: SparkSession, d: str) -> DataFrame:
    return quality.ping_quality_report(*read_feeds(spark, d))


def duplicate_pings(spark: SparkSession, d: str) -> DataFrame:
    return quality.duplicate_pings(*read_feeds(spark, d))


def feed_overlap(spark: SparkSession, d: str) -> DataFrame:
    return quality.feed_overlap(*read_feeds(spark, d))


def ping_dedup_union(spark: SparkSession, d: str) -> DataFrame:
    return quality.ping_dedup_union(*read_feeds(spark, d))


# ------------------------------------------------------------- trips, fares

def fare_by_company_day(spark: SparkSession, d: str) -> DataFrame:
    return trips.fare_by_company_day(_pings(spark, d))


def pickups_by_zone(spark: SparkSession, d: str) -> DataFrame:
    return trips.pickups_by_zone(_pings(spark, d), read_zones(spark, d))


def dropoffs_by_zone(spark: SparkSession, d: str) -> DataFrame:
    return trips.dropoffs_by_zone(_pings(spark, d), read_zones(spark, d))


def pickup_dropoff_matrix(spark: SparkSession, d: str) -> DataFrame:
    return trips.pickup_dropoff_matrix(_pings(spark, d), read_zones(spark, d))


# ------------------------------------------------------------ zone analytics

def _by_window(spark, d):
    return occ.occupancy_by_window(_pings(spark, d), read_zones(spark, d)).summary


def zone_hourly_profile(spark: SparkSession, d: str, span_start=SPAN_START, span_end=SPAN_END) -> DataFrame:
    return za.zone_hourly_profile(_by_window(spark, d), span_start, span_end)


def zone_peak_windows(spark: SparkSession, d: str) -> DataFrame:
    return za.zone_peak_windows(_by_window(spark, d))


def top_zones_per_window(spark: SparkSession, d: str, k: int = 3) -> DataFrame:
    return za.top_zones_per_window(_by_window(spark, d), k)


def road_vertex_load(spark: SparkSession, d: str) -> DataFrame:
    return za.road_vertex_load(_pings(spark, d), read_zones(spark, d))


def dwell_threshold_sensitivity(spark: SparkSession, d: str, start=START, end=END) -> DataFrame:
    occ.check_window(start, end)
    return za.dwell_threshold_sensitivity(occ.pings_in_window(_pings(spark, d), start, end),
                                          read_zones(spark, d))


def company_zone_occupancy(spark: SparkSession, d: str, start=START, end=END) -> DataFrame:
    occ.check_window(start, end)
    return za.company_zone_occupancy(occ.pings_in_window(_pings(spark, d), start, end),
                                     read_zones(spark, d))


def zone_overlaps(spark: SparkSession, d: str) -> DataFrame:
    return za.zone_overlaps(read_zones(spark, d))


def zone_visits(spark: SparkSession, d: str, gap_minutes: int = 10) -> DataFrame:
    return za.zone_visits(_pings(spark, d), read_zones(spark, d), gap_minutes)


def zone_transitions(spark: SparkSession, d: str, gap_minutes: int = 10) -> DataFrame:
    visits = za.zone_visits(_pings(spark, d), read_zones(spark, d), gap_minutes, count_pings=False)
    # two plans read the visits
    return za.zone_transitions(stage_table(spark, visits, "visits"))


def road_ping_residuals(spark: SparkSession, d: str, start=START, end=END) -> DataFrame:
    occ.check_window(start, end)
    zones = read_zones(spark, d)
    w = occ.pings_in_window(_pings(spark, d), start, end)
    roads = occ.road_matches(occ.match_zones(w, zones, kinds=("road",))).select(
        "bh", "id", "carno", "pos_time", "pos_lat", "pos_lon")
    return score_against_road(roads, zones)


# ------------------------------------------------------------------- history

def summary_history_dedupe(spark: SparkSession, d: str) -> DataFrame:
    return history.summary_history_dedupe(read_table(spark, d, SUMMARY))


def detail_orphans(spark: SparkSession, d: str) -> DataFrame:
    return history.detail_orphans(read_table(spark, d, DETAIL), read_table(spark, d, SUMMARY))


def occupancy_history_trend(spark: SparkSession, d: str) -> DataFrame:
    return history.occupancy_history_trend(history.summary_history_dedupe(read_table(spark, d, SUMMARY)))


def summary_detail_audit(spark: SparkSession, d: str) -> DataFrame:
    """Stored runs whose vehicle count disagrees with their detail rows."""
    return history.summary_detail_audit(read_table(spark, d, SUMMARY), read_table(spark, d, DETAIL))


def occupancy_anomalies(spark: SparkSession, d: str, k: float = 3.0) -> DataFrame:
    """Windows with far more vehicles in a zone than its stored history suggests."""
    windows = occ.occupancy_by_window(_pings(spark, d), read_zones(spark, d)).summary
    return history.occupancy_anomalies(windows, summary_history_dedupe(spark, d), k)


# ---------------------------------------------------- vehicles, trips and roads

def vehicle_registry(spark: SparkSession, d: str) -> DataFrame:
    """Master list of vehicles, spellings of a plate merged."""
    return vehicles.vehicle_registry(_pings(spark, d))


def trip_records(spark: SparkSession, d: str, gap_minutes: int = 10) -> DataFrame:
    """Ledger of completed trips."""
    return trips.trip_records(_pings(spark, d), gap_minutes)


def road_speeds(spark: SparkSession, d: str, gap_minutes: int = 10) -> DataFrame:
    """Mean taxi speed on each road in every window."""
    return za.road_speeds(_pings(spark, d), read_zones(spark, d), gap_minutes=gap_minutes)


def vehicle_utilisation(spark: SparkSession, d: str, gap_minutes: int = 10) -> DataFrame:
    return vehicles.utilisation(_pings(spark, d), gap_minutes)


def gathering_discovery(spark: SparkSession, d: str) -> DataFrame:
    """Where taxis gather in each window, known as an area or not."""
    standing = stage_table(spark, gatherings.standing_positions(_pings(spark, d)), "standing")
    return gatherings.gatherings(standing, read_zones(spark, d))


def occupancy_forecast(spark: SparkSession, d: str, span_start=SPAN_START, as_of=FORECAST_AT) -> DataFrame:
    """Vehicles expected in each zone in the half hour after ``as_of``."""
    past = backfill_rows(_pings(spark, d), read_zones(spark, d), span_start, as_of).summary
    return forecast.occupancy_forecast(stage_table(spark, past, "past-windows"), as_of)


def fare_estimates(spark: SparkSession, d: str, gap_minutes: int = 10) -> DataFrame:
    """Every trip's fare as similar trips suggest it."""
    return forecast.fare_estimates(stage_table(spark, trip_records(spark, d, gap_minutes), "trips"))
