"""A table of every vehicle's latest position, kept current as both feeds stream in.

Each micro-batch reduces its pings to one best row per plate (the same rule
as ``vehicle_last_position``: latest time, then smallest latitude, longitude,
feed and id), merges it with the table's current version and writes the
result as the version of that batch.  A replayed batch rebuilds its version
from the previous one, so restarts neither lose nor repeat an update, and an
older ping arriving late never replaces a newer one.  The table holds one row
per plate, so each version is as large as the fleet, not as the feed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetzones.functions import as_timestamp
from fleetzones.operators.vehicles import usable_pings
from fleetzones.plans.sinks import _exists

COLUMNS = ["carno", "pos_time", "pos_lat", "pos_lon", "feed", "id"]


def _best(rows: DataFrame) -> DataFrame:
    best = F.struct((-F.unix_micros("pos_time")).alias("t"), F.col("pos_lat").alias("pos_lat"),
                    F.col("pos_lon").alias("pos_lon"), F.col("feed").alias("feed"),
                    F.col("id").alias("id"), F.col("pos_time").alias("pos_time"))
    return (rows.groupBy("carno").agg(F.min(best).alias("b"))
            .select("carno", "b.pos_time", "b.pos_lat", "b.pos_lon", "b.feed", "b.id"))


class LivePositions:
    def __init__(self, spark: SparkSession, root: str, max_time):
        self.spark = spark
        self.root = root
        self.max_time = max_time
        self.checkpoint = os.path.join(root, "checkpoint")
        self.versions = os.path.join(root, "versions")

    def _version_path(self, batch_id: int) -> str:
        return os.path.join(self.versions, f"v={int(batch_id):012d}")

    def _committed(self, before: int | None = None) -> str | None:
        """The newest complete version (a _SUCCESS marker) older than ``before``."""
        if not _exists(self.spark, self.versions):
            return None
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.versions)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        best = None
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if not name.startswith("v="):
                continue
            n = int(name[2:])
            if before is not None and n >= before:
                continue
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")) and (best is None or n > best):
                best = n
        return None if best is None else self._version_path(best)

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        fresh = usable_pings(batch).where(F.col("pos_time") <= as_timestamp(self.max_time))
        merged = fresh.select(*COLUMNS)
        prev = self._committed(before=batch_id)
        if prev is not None:
            merged = merged.unionByName(self.spark.read.parquet(prev).select(*COLUMNS))
        _best(merged).write.mode("overwrite").parquet(self._version_path(batch_id))

    def start(self, pings: DataFrame, available_now: bool = True):
        w = pings.writeStream.foreachBatch(self._on_batch).option("checkpointLocation", self.checkpoint)
        return (w.trigger(availableNow=True) if available_now else w).start()

    def run_to_end(self, pings: DataFrame) -> None:
        self.start(pings, available_now=True).awaitTermination()

    def read(self) -> DataFrame:
        current = self._committed()
        if current is None:
            return self.spark.createDataFrame(
                [], "carno string, pos_time timestamp, pos_lat double, pos_lon double, feed string, id string")
        return self.spark.read.parquet(current).select(*COLUMNS)
