"""Continuous occupancy from the two ping feeds read as streams.

Each micro-batch is reduced to partial aggregates per (window, zone, kind,
plate): ping count, latest time and the distinct positions then.  The partials are written
to folders keyed by window and micro-batch id, so a batch replayed after a failure
replaces its own output instead of adding to it, and a window is finished without
reading any other.  A small table tells which windows each batch held.  A window is emitted once it
is closed: when the latest in-span event time seen, minus the allowed
lateness, has passed its end, or when the caller closes the span after the
input is complete.  Emission finishes the counts from the partials of that
window only, writes summary, detail and alert rows by overwriting the window's
partitions, and then records the window in a ledger.  A crash between the
write and the ledger entry re-emits identical rows into the same partitions,
so every window's rows exist exactly once.

The allowed lateness defaults to the length of the span, so no ping inside
the span is ever dropped for arriving late.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetzones import defaults
from fleetzones.functions import as_timestamp, window_floor
from fleetzones.operators import occupancy as occ
from fleetzones.plans.sinks import _exists, replace_partitions, stage_table
from fleetzones.sources.feeds import feed_pings
from fleetzones.sources.schemas import FEED_SCHEMA
from fleetzones.sources.tables import MAIN_FEED, SECOND_FEED, stream_location


def stream_feeds(spark: SparkSession, main_path: str, second_path: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Both feeds as one streaming DataFrame of pings (declared schema)."""
    def read(path):
        r = spark.readStream.schema(FEED_SCHEMA)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
        folder, pattern = stream_location(path)
        if pattern:
            r = r.option("pathGlobFilter", pattern)
        return r.parquet(folder)
    return feed_pings(read(main_path), MAIN_FEED).unionByName(feed_pings(read(second_path), SECOND_FEED))


# windows are named by their start in epoch seconds, whatever the session's time zone
PARTIALS_SCHEMA = ("bh string, kind string, carno string, pos_time timestamp, n long, "
                   "positions array<struct<pos_lat: double, pos_lon: double>>, window long, batch long")
PROGRESS_SCHEMA = "window_start timestamp, latest timestamp, batch long"


@dataclass
class StreamLayout:
    """Folders of one continuous occupancy job, all below ``root``."""
    root: str

    @property
    def checkpoint(self):
        return os.path.join(self.root, "checkpoint")

    @property
    def partials(self):
        return os.path.join(self.root, "partials")

    @property
    def progress(self):
        return os.path.join(self.root, "progress")

    @property
    def ledger(self):
        return os.path.join(self.root, "emitted")

    @property
    def summary(self):
        return os.path.join(self.root, "summary")

    @property
    def detail(self):
        return os.path.join(self.root, "detail")

    @property
    def alerts(self):
        return os.path.join(self.root, "alerts")


class OccupancyStream:
    """Builds and runs the continuous occupancy query."""

    def __init__(self, spark: SparkSession, zones: DataFrame, span_start, span_end, root: str,
                 minutes: int = defaults.WINDOW_MINUTES, lateness_minutes: int | None = None,
                 alert_limit: int = 20, params: occ.OccupancyParams | None = None):
        self.spark = spark
        self.zones = zones
        self.span_start = occ.to_instant(span_start)
        self.span_end = occ.to_instant(span_end)
        if not self.span_start < self.span_end:
            raise ValueError("span_start must be before span_end")
        self.minutes = int(minutes)
        span_minutes = int((self.span_end - self.span_start).total_seconds() // 60) + 1
        self.lateness = int(lateness_minutes) if lateness_minutes is not None else span_minutes
        self.alert_limit = int(alert_limit)
        self.params = params or occ.OccupancyParams()
        self.layout = StreamLayout(root)

    # ---------------------------------------------------------- micro-batch
    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        inside = batch.where(F.col("pos_time").isNotNull()
                             & (F.col("pos_time") >= as_timestamp(self.span_start))
                             & (F.col("pos_time") < as_timestamp(self.span_end)))
        timed = inside.select(window_floor("pos_time", self.minutes).alias("window_start"),
                              "carno", "pos_time", "pos_lat", "pos_lon")
        stats = occ.vehicle_stats(occ.match_zones(timed, self.zones, self.params), occ.WINDOW_KEYS)
        partials = stats.select(*occ.WINDOW_KEYS, "carno", F.col("last_time").alias("pos_time"),
                                F.col("pings").alias("n"), F.col("last_positions").alias("positions"))
        this = F.lit(int(batch_id)).alias("batch")
        replace_partitions(partials.select("*", F.unix_seconds("window_start").alias("window"), this).drop("window_start"),
                           self.layout.partials, ["window", "batch"])
        # last, since only windows listed here are emitted
        replace_partitions(timed.groupBy("window_start").agg(F.max("pos_time").alias("latest")).select("*", this),
                           self.layout.progress, "batch")
        self.emit_closed()

    # ------------------------------------------------------------- emission
    def _read(self, path: str, schema: str) -> DataFrame:
        """What is stored at ``path``; nothing before the first row is."""
        if not _exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def emit_closed(self, through: datetime | None = None) -> None:
        """Emit every window closed by the watermark (or ending by ``through``)
        that the ledger does not hold yet."""
        seen = self._read(self.layout.progress, PROGRESS_SCHEMA)
        if through is not None:
            limit = as_timestamp(occ.to_instant(through))
        else:
            latest = seen.agg(F.max("latest").alias("t")).first()["t"]
            if latest is None:
                return
            limit = as_timestamp(latest) - F.make_dt_interval(mins=F.lit(self.lateness))
        end = F.col("window_start") + F.make_dt_interval(mins=F.lit(self.minutes))
        # a window that begins before the span has only part of its pings here
        closed = seen.select("window_start").distinct().where((end <= limit) & (F.col("window_start") >= as_timestamp(self.span_start)))
        done = self._read(self.layout.ledger, "window_start timestamp")
        # one row per window of the span at most
        todo = closed.join(done, "window_start", "left_anti").select("window_start", F.unix_seconds("window_start").alias("s")).collect()
        if todo:
            self._emit([r["window_start"] for r in todo], [r["s"] for r in todo])

    def _emit(self, windows: list, seconds: list[int]) -> None:
        chosen = self.spark.createDataFrame([(w,) for w in windows], "window_start timestamp")
        rows = self._read(self.layout.partials, PARTIALS_SCHEMA).where(F.col("window").isin(seconds))
        per_time = rows.groupBy(F.timestamp_seconds("window").alias("window_start"), "bh", "kind", "carno", "pos_time").agg(
            F.sum("n").alias("n"),
            F.array_distinct(F.flatten(F.collect_list("positions"))).alias("positions"))
        counted = occ.counted_vehicles(occ.finish_stats(per_time, occ.WINDOW_KEYS), self.params.threshold)
        # three tables are made from these vehicles
        counted = stage_table(self.spark, counted, "closed-windows")
        result = occ.window_tables(counted, chosen, self.zones, self.minutes, self.params)
        replace_partitions(result.summary, self.layout.summary, "window_start")
        replace_partitions(result.detail, self.layout.detail, "window_start")
        alerts = result.summary.where(F.col("aggregated_quantity") >= self.alert_limit).select(
            "window_start", "bh", "aggregated_quantity")
        replace_partitions(alerts, self.layout.alerts, "window_start")
        chosen.write.mode("append").parquet(self.layout.ledger)

    # ----------------------------------------------------------------- run
    def start(self, pings: DataFrame, available_now: bool = True, processing_time: str | None = None):
        writer = (pings.writeStream.foreachBatch(self._on_batch)
                  .option("checkpointLocation", self.layout.checkpoint))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def run_to_end(self, pings: DataFrame) -> None:
        """Process all available input, then close the span."""
        q = self.start(pings, available_now=True)
        q.awaitTermination()
        self.emit_closed(through=self.span_end)

    def read_summary(self) -> DataFrame:
        return self._read(self.layout.summary, "bh string, id_bh bigint, aggregated_quantity int, window_end timestamp, "
                          "window_start timestamp").select("window_start", "window_end", "bh", "id_bh", "aggregated_quantity")

    def read_detail(self) -> DataFrame:
        return self._read(self.layout.detail, "bh string, carno string, pos_time timestamp, pos_lat double, pos_lon double, "
                          "window_end timestamp, window_start timestamp").select(
            "window_start", "window_end", "bh", "carno", "pos_time", "pos_lat", "pos_lon")

    def read_alerts(self) -> DataFrame:
        return self._read(self.layout.alerts, "bh string, aggregated_quantity int, window_start timestamp").select(
            "window_start", "bh", "aggregated_quantity")
