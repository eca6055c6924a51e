"""Continuous ingest of both feeds into the clean ping table and quarantine.

Each micro-batch is validated once and written to both tables, partitioned by
event date (clean) or feed (quarantine) and then by micro-batch id.  Writing
with dynamic partition overwrite makes a replayed batch replace its own
output, and the file source's checkpoint assigns every input file to exactly
one batch, so after any number of stops and restarts each valid row is in the
clean table exactly once and both tables stay in step.  Rows are never
dropped for arriving late: nothing here depends on event time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetzones.operators import quality
from fleetzones.plans.sinks import _exists
from fleetzones.sources.schemas import FEED_COLUMNS, FEED_SCHEMA
from fleetzones.sources.tables import MAIN_FEED, SECOND_FEED, stream_location


def stream_raw_feeds(spark: SparkSession, main_path: str, second_path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Both raw feeds as one stream with a ``feed`` column and all twenty columns."""
    def read(path, name):
        r = spark.readStream.schema(FEED_SCHEMA)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
        folder, pattern = stream_location(path)
        if pattern:
            r = r.option("pathGlobFilter", pattern)
        return r.parquet(folder).select(F.lit(name).alias("feed"), *FEED_COLUMNS)
    return read(main_path, MAIN_FEED).unionByName(read(second_path, SECOND_FEED))


class IngestStream:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.checkpoint = os.path.join(root, "checkpoint")
        self.clean_path = os.path.join(root, "clean")
        self.quarantine_path = os.path.join(root, "quarantine")

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # kept for both tables, so only the columns that one of them holds
        validated = batch.select("feed", "id", "carno", "company", "pos_time", "pos_lat", "pos_lon", "pay_amount",
                                 quality._reason().alias("reason")).persist()
        try:
            clean = quality.clean_pings(validated).withColumn("batch", F.lit(int(batch_id)))
            rejected = quality.quarantine(validated).withColumn("batch", F.lit(int(batch_id)))
            _replace(clean, self.clean_path, ["event_date", "batch"])
            _replace(rejected, self.quarantine_path, ["feed", "batch"])
        finally:
            validated.unpersist()

    def start(self, raw: DataFrame, available_now: bool = True):
        w = raw.writeStream.foreachBatch(self._on_batch).option("checkpointLocation", self.checkpoint)
        return (w.trigger(availableNow=True) if available_now else w).start()

    def run_to_end(self, raw: DataFrame) -> None:
        self.start(raw, available_now=True).awaitTermination()

    def read_clean(self) -> DataFrame:
        if not _exists(self.spark, self.clean_path):
            return self.spark.createDataFrame([], quality_clean_schema())
        return self.spark.read.schema(quality_clean_schema()).parquet(self.clean_path).select(*quality.CLEAN_COLUMNS)

    def read_quarantine(self) -> DataFrame:
        return self.spark.read.schema(
            "feed string, id string, reason string, pos_time timestamp, raw_lat string, raw_lon string"
        ).parquet(self.quarantine_path).select(
            "feed", "id", "reason", "pos_time", "raw_lat", "raw_lon")


def _replace(rows: DataFrame, path: str, partition_by: list[str]) -> None:
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def quality_clean_schema() -> str:
    return ("feed string, id string, carno string, company string, pos_time timestamp, "
            "pos_lat double, pos_lon double, pay_amount string, event_date date")


