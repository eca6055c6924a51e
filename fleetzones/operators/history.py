"""Stored summary and detail history: cleaning, broken links and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetzones.functions import strip_ctl, utc_date


def summary_history_dedupe(summary: DataFrame, min_gap_minutes: int = 15) -> DataFrame:
    """Drop rows appended twice by reruns.

    Per zone number, rows are ordered by compute_time then id; the first is
    kept, then each row at least ``min_gap_minutes`` after the last kept one.
    Rows without a time, or whose zone number is no 64-bit integer, are dropped.

    A row that far after the row before it is kept in any case, so the rule
    needs to be followed step by step only through the short chains between.
    """
    gap = min_gap_minutes * 60_000_000
    key = strip_ctl("id_bh")
    rows = (summary.select("id", F.when(key.rlike(r"^[+-]?[0-9]+\z"), key.try_cast("long")).alias("zone"),
                           "compute_time", "aggregated_quantity", F.unix_micros("compute_time").alias("_t"))
            .where("zone is not null and _t is not null"))
    order = Window.partitionBy("zone").orderBy("_t", "id")
    starts = F.coalesce(F.col("_t") - F.lag("_t").over(order) >= gap, F.lit(True))
    chains = (rows.withColumn("_start", F.when(starts, F.col("_t")))
              .withColumn("_start", F.max("_start").over(order))
              .groupBy("zone", "_start")
              .agg(F.array_sort(F.collect_list(F.struct("_t", "id", "compute_time", "aggregated_quantity"))).alias("_runs")))

    def keep(kept, run):
        late = run["_t"] - F.element_at(kept, -1)["_t"] >= gap
        return F.when(late, F.concat(kept, F.array(run))).otherwise(kept)

    kept = F.aggregate(F.slice("_runs", 2, F.size("_runs")), F.slice("_runs", 1, 1), keep)
    return (chains.select("zone", F.explode(kept).alias("r"))
            .select("r.id", "zone", "r.compute_time", "r.aggregated_quantity"))


def detail_orphans(detail: DataFrame, summary: DataFrame) -> DataFrame:
    """Detail rows whose number_id matches no stored summary id."""
    ids = summary.select(F.col("id").alias("number_id")).where(F.col("number_id").isNotNull()).distinct()
    return detail.join(ids, "number_id", "left_anti").select(
        "id", "number_id", "pos_lat", "pos_lon", "pos_time", "carno")


def occupancy_history_trend(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("zone", utc_date("compute_time").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"), F.avg("aggregated_quantity").alias("mean_quantity"),
        F.max("aggregated_quantity").alias("max_quantity"))


def summary_detail_audit(summary: DataFrame, detail: DataFrame) -> DataFrame:
    """Stored summary rows whose vehicle count differs from the distinct plates
    of the detail rows linked to them, or is missing."""
    linked = (detail.where(F.col("number_id").isNotNull()).groupBy(F.col("number_id").alias("id"))
              .agg(F.count_distinct("carno").alias("detail_vehicles")))
    return (summary.where(F.col("id").isNotNull()).join(linked, "id", "left")
            .select("id", "id_bh", "compute_time", "aggregated_quantity",
                    F.coalesce("detail_vehicles", F.lit(0)).alias("detail_vehicles"))
            .where(~F.col("aggregated_quantity").eqNullSafe(F.col("detail_vehicles"))))


def occupancy_anomalies(windows: DataFrame, cleaned: DataFrame, k: float = 3.0) -> DataFrame:
    """Windows whose vehicle count exceeds the mean of the zone's stored history
    by more than ``k`` standard deviations; zones without history give none."""
    usual = (cleaned.where(F.col("aggregated_quantity").isNotNull()).groupBy(F.col("zone").alias("id_bh"))
             .agg(F.avg("aggregated_quantity").alias("history_mean"),
                  F.stddev_pop("aggregated_quantity").alias("history_sd")))
    limit = F.col("history_mean") + float(k) * F.col("history_sd")
    return (windows.join(usual, "id_bh").where(F.col("aggregated_quantity") - limit > 1e-9)
            .select("window_start", "bh", "id_bh", "aggregated_quantity", "history_mean", "history_sd"))
