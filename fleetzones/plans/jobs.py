"""Jobs that write: the occupancy run, its scheduled entry point, backfill,
upsert and batch ingest.

Rows are written by deterministic ids, so a job that is run again adds nothing.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from fleetzones import defaults
from fleetzones.functions import as_timestamp, detail_key, summary_key
from fleetzones.operators import occupancy as occ
from fleetzones.operators import quality
from fleetzones.plans import sinks
from fleetzones.sources.schemas import DETAIL_SCHEMA, SUMMARY_TABLE_SCHEMA

# Detail rows as written here carry their window so a range can be replaced.
DETAIL_TABLE_SCHEMA = StructType(DETAIL_SCHEMA.fields + [StructField("window_start", TimestampType())])


def resolve_window(start=None, end=None, as_of=None,
                   minutes: int = defaults.WINDOW_MINUTES) -> tuple[datetime, datetime, datetime]:
    """Zero arguments: the trailing N minutes before as_of (default now).  Two
    arguments: used as given.  Anything else, unparsable bounds or start after
    end fail here, before any read or write."""
    if (start is None) != (end is None):
        raise ValueError("give both window bounds or neither")
    run_time = occ.to_instant(as_of) if as_of is not None else datetime.now(timezone.utc)
    if start is None:
        if int(minutes) <= 0:
            raise ValueError("minutes must be positive")
        return run_time - timedelta(minutes=int(minutes)), run_time, run_time
    s, e = occ.check_window(start, end)
    return s, e, run_time


def run_occupancy(spark: SparkSession, pings: DataFrame, zones: DataFrame, start, end, as_of,
                  summary_path: str, detail_path: str,
                  params: occ.OccupancyParams | None = None) -> DataFrame:
    """The deployed job for one window: append summary rows, then detail rows,
    skipping ids already stored.  Returns the window's summary rows."""
    s, e = occ.check_window(start, end)
    result = occ.zone_occupancy(pings, zones, s, e, as_of, params)
    summary = sinks.stage_table(spark, result.summary, "run-summary")
    sinks.append_rows(spark, sinks.summary_rows_for_table(summary), summary_path,
                      SUMMARY_TABLE_SCHEMA, partition_by="window_start")
    sinks.append_rows(spark, result.detail.select(*[f.name for f in DETAIL_TABLE_SCHEMA.fields]),
                      detail_path, DETAIL_TABLE_SCHEMA, partition_by="window_start")
    return summary


def occupancy_last_window(spark: SparkSession, pings: DataFrame, zones: DataFrame,
                          start=None, end=None, as_of=None, minutes: int = defaults.WINDOW_MINUTES,
                          summary_path: str | None = None, detail_path: str | None = None,
                          params: occ.OccupancyParams | None = None) -> DataFrame:
    """Scheduled entry point: the trailing window, or the given one.  Without
    table paths it only plans the summary rows."""
    s, e, run_time = resolve_window(start, end, as_of, minutes)
    if summary_path and detail_path:
        return run_occupancy(spark, pings, zones, s, e, run_time, summary_path, detail_path, params)
    return occ.zone_occupancy(pings, zones, s, e, run_time, params).summary


def backfill_rows(pings: DataFrame, zones: DataFrame, range_start, range_end,
                  minutes: int = defaults.WINDOW_MINUTES,
                  params: occ.OccupancyParams | None = None) -> occ.Occupancy:
    """Summary and detail of every window inside [range_start, range_end),
    windows without pings included (every zone 0)."""
    rs, re_ = occ.whole_windows(range_start, range_end, minutes)
    p = params or occ.OccupancyParams()
    inside = pings.where((F.col("pos_time") >= as_timestamp(rs)) & (F.col("pos_time") < as_timestamp(re_)))
    windows = pings.sparkSession.range(int(rs.timestamp()), int(re_.timestamp()), int(minutes) * 60).select(
        F.timestamp_seconds("id").alias("window_start"))
    return occ.planned_windows(inside, windows, zones, minutes, p)


def backfill(spark: SparkSession, pings: DataFrame, zones: DataFrame, range_start, range_end,
             summary_path: str, detail_path: str, as_of=None,
             minutes: int = defaults.WINDOW_MINUTES,
             params: occ.OccupancyParams | None = None) -> DataFrame:
    """Recompute a range of windows and replace what both tables hold for it.

    Only rows of exactly these windows go: runs over other windows keep theirs,
    even where they begin at the same time, and so do rows without a window.
    New rows are staged first and whole partitions are swapped when a write commits;
    between the two tables' writes a reader can see new summary and old detail rows."""
    run_time = occ.to_instant(as_of) if as_of is not None else datetime.now(timezone.utc)
    res = backfill_rows(pings, zones, range_start, range_end, minutes, params)
    number_id = summary_key("window_start", "window_end", "bh")
    summary = res.summary.select(
        number_id.alias("id"), F.col("id_bh").cast("string").alias("id_bh"),
        as_timestamp(run_time).alias("compute_time"), "aggregated_quantity", "window_start", "window_end")
    detail = res.detail.select(
        detail_key(number_id, "carno", "pos_time", "pos_lat", "pos_lon").alias("id"),
        number_id.alias("number_id"), "pos_lat", "pos_lon", "pos_time", "carno", "window_start")
    rs, re_ = as_timestamp(occ.to_instant(range_start)), as_timestamp(occ.to_instant(range_end))
    in_range = F.coalesce((F.col("window_start") >= rs) & (F.col("window_start") < re_), F.lit(False))

    stored = sinks._read_or_empty(spark, summary_path, SUMMARY_TABLE_SCHEMA).where(in_range)
    same_length = F.col("window_end").eqNullSafe(F.col("window_start") + F.make_dt_interval(mins=F.lit(int(minutes))))
    replaced = sinks.stage_table(spark, stored.where(same_length).select("id").union(summary.select("id")).distinct(),
                                 "backfill-ids")
    new_summary = sinks.stage_table(spark, stored.where(~same_length).unionByName(summary), "backfill-summary")
    sinks.replace_partitions(new_summary.select(*sinks.SUMMARY_COLUMNS), summary_path, "window_start")
    _replace_detail(spark, detail, detail_path, replaced, in_range)
    return res.summary


def _replace_detail(spark: SparkSession, detail: DataFrame, path: str, replaced: DataFrame, in_range) -> None:
    """Replace the detail rows linked to the summary ids in ``replaced``."""
    columns = [f.name for f in DETAIL_TABLE_SCHEMA.fields]
    stored = sinks._read_or_empty(spark, path, DETAIL_TABLE_SCHEMA)
    others = stored.join(replaced.select(F.col("id").alias("number_id")), "number_id", "left_anti").select(*columns)
    rows = sinks.stage_table(spark, others.where(in_range).unionByName(detail.select(*columns)), "backfill-detail")
    emptied = stored.where(in_range).select("window_start").distinct().join(
        rows.select("window_start").distinct(), "window_start", "left_anti")
    if emptied.limit(1).count():
        # a partition that loses all its rows only goes when the table is written anew
        whole = sinks.stage_table(spark, others.where(~in_range).unionByName(rows), "detail-rewrite")
        whole.write.mode("overwrite").partitionBy("window_start").parquet(path)
    else:
        sinks.replace_partitions(rows, path, "window_start")


def upsert_summary(spark: SparkSession, summary: DataFrame, path: str) -> None:
    """Merge a run's summary rows into the table at ``path`` keyed on window and
    zone; only the run's window partition is rewritten."""
    rows = sinks.summary_rows_for_table(summary)
    if sinks._exists(spark, path):
        stored = spark.read.schema(SUMMARY_TABLE_SCHEMA).parquet(path)
        windows = rows.select("window_start").distinct()
        touched = stored.join(windows, "window_start", "left_semi")
        merged = sinks.summary_after_upsert(touched, summary)
        merged = sinks.stage_table(spark, merged, "summary-upsert")
    else:
        merged = rows
    sinks.replace_partitions(merged.select(*sinks.SUMMARY_COLUMNS), path, "window_start")


def ingest_pings(spark: SparkSession, main_feed: DataFrame, second_feed: DataFrame,
                 clean_path: str, quarantine_path: str) -> None:
    """Load both feeds into a clean table partitioned by event date and a
    quarantine table partitioned by feed.  Rows already there, by feed and id,
    are skipped, so late rows join earlier loads and a rerun adds nothing."""
    validated = quality.validate_feeds(main_feed, second_feed)
    sinks.append_missing(spark, quality.clean_pings(validated), clean_path, ["feed", "id"], "event_date")
    sinks.append_missing(spark, quality.quarantine(validated), quarantine_path, ["feed", "id"], "feed")
