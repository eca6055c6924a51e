"""Ready-made streaming queries: each reads both feeds of a data folder as
streams, runs to the end of the available input in a fresh folder below the
shared folder (``spark.checkpoint.dir``), and returns the resulting table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from fleetzones.session import new_run_dir
from fleetzones.sources.tables import MAIN_FEED, SECOND_FEED, read_zones, table_path
from fleetzones.streaming.ingest_stream import IngestStream, stream_raw_feeds
from fleetzones.streaming.live_positions import LivePositions
from fleetzones.streaming.occupancy_stream import OccupancyStream, stream_feeds

# The sample data's span: two whole days.
SPAN_START = datetime(2026, 3, 2, tzinfo=timezone.utc)
SPAN_END = datetime(2026, 3, 4, tzinfo=timezone.utc)
# Clocks running ahead of this are ignored by the live position table.
LIVE_MAX_TIME = datetime(2026, 3, 4, tzinfo=timezone.utc)


def _feeds(d):
    return table_path(d, MAIN_FEED), table_path(d, SECOND_FEED)


def _occupancy(spark, d, span_start, span_end, alert_limit=20) -> OccupancyStream:
    job = OccupancyStream(spark, read_zones(spark, d), span_start, span_end,
                          new_run_dir(spark, "occupancy-stream"), alert_limit=alert_limit)
    job.run_to_end(stream_feeds(spark, *_feeds(d)))
    return job


def occupancy_stream(spark: SparkSession, d: str, span_start=SPAN_START, span_end=SPAN_END) -> DataFrame:
    return _occupancy(spark, d, span_start, span_end).read_summary()


def occupancy_stream_detail(spark: SparkSession, d: str, span_start=SPAN_START,
                            span_end=SPAN_END) -> DataFrame:
    return _occupancy(spark, d, span_start, span_end).read_detail()


def zone_alert_stream(spark: SparkSession, d: str, span_start=SPAN_START, span_end=SPAN_END,
                      limit: int = 20) -> DataFrame:
    return _occupancy(spark, d, span_start, span_end, alert_limit=limit).read_alerts()


def ping_ingest_stream(spark: SparkSession, d: str) -> DataFrame:
    job = IngestStream(spark, new_run_dir(spark, "ingest-stream"))
    job.run_to_end(stream_raw_feeds(spark, *_feeds(d)))
    return job.read_clean()


def live_positions_stream(spark: SparkSession, d: str, max_time=LIVE_MAX_TIME) -> DataFrame:
    job = LivePositions(spark, new_run_dir(spark, "live-positions"), max_time)
    job.run_to_end(stream_feeds(spark, *_feeds(d)))
    return job.read()
