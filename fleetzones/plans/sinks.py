"""Summary and detail tables: idempotent appends, keyed upserts, range replacement.

Row ids are deterministic (see ``fleetzones.functions.keys``), so an append
first anti-joins against the ids already stored and a rerun adds nothing.
Tables written here are Parquet folders partitioned by ``window_start`` so a
window or a range of windows can be replaced with dynamic partition overwrite,
which swaps whole partition folders at job commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetzones.sources.schemas import DETAIL_SCHEMA, SUMMARY_TABLE_SCHEMA

SUMMARY_COLUMNS = [f.name for f in SUMMARY_TABLE_SCHEMA.fields]
DETAIL_COLUMNS = [f.name for f in DETAIL_SCHEMA.fields]


def summary_rows_for_table(summary: DataFrame) -> DataFrame:
    """Occupancy summary rows in the stored layout: id_bh as decimal text."""
    return summary.select("id", F.col("id_bh").cast("string").alias("id_bh"), "compute_time",
                          "aggregated_quantity", "window_start", "window_end")


def stored_summary_rows(stored: DataFrame) -> DataFrame:
    """Rows left by earlier runs, which carry no window."""
    return stored.select("id", "id_bh", "compute_time", "aggregated_quantity",
                         F.lit(None).cast("timestamp").alias("window_start"),
                         F.lit(None).cast("timestamp").alias("window_end"))


def append_new(existing: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """The table after appending the new rows whose id it does not hold yet."""
    ids = existing.select("id").where(F.col("id").isNotNull()).distinct()
    return existing.select(*columns).unionByName(new.join(ids, "id", "left_anti").select(*columns))


def summary_after_append(stored: DataFrame, summary: DataFrame) -> DataFrame:
    return append_new(stored_summary_rows(stored), summary_rows_for_table(summary), SUMMARY_COLUMNS)


def detail_after_append(stored: DataFrame, detail: DataFrame) -> DataFrame:
    return append_new(stored.select(*DETAIL_COLUMNS), detail.select(*DETAIL_COLUMNS), DETAIL_COLUMNS)


def summary_after_upsert(table: DataFrame, summary: DataFrame) -> DataFrame:
    """Keyed merge: a new row replaces the stored row of the same window and zone
    (same id); rows without a window never match; others are inserted."""
    new = summary_rows_for_table(summary)
    keys = new.select("id", "window_start", "window_end")
    keep = (table.join(keys, ["id", "window_start", "window_end"], "left_anti")
            .select(*SUMMARY_COLUMNS))
    return keep.unionByName(new.select(*SUMMARY_COLUMNS))


# ------------------------------------------------------------------ writers

def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    if _exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def append_rows(spark: SparkSession, rows: DataFrame, path: str, schema,
                partition_by: str | None = None) -> None:
    """Append the rows whose id the table at ``path`` does not hold yet."""
    stored = _read_or_empty(spark, path, schema).select("id").distinct()
    new = rows.join(stored, "id", "left_anti").select(*[f.name for f in schema.fields])
    writer = new.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def replace_partitions(rows: DataFrame, path: str, partition_by: str | list[str]) -> None:
    """Replace exactly the partitions the rows cover, leaving others unchanged.  Rows of
    one partition are brought together first, or every task would write a file to each."""
    columns = [partition_by] if isinstance(partition_by, str) else partition_by
    (rows.hint("rebalance", *map(F.col, columns)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*columns).parquet(path))


def append_missing(spark: SparkSession, rows: DataFrame, path: str, keys: list[str], partition_by: str) -> None:
    """Append the rows whose keys the table does not hold yet, looking only at
    the partitions that the rows belong to."""
    if _exists(spark, path):
        touched = rows.select(partition_by).distinct()
        stored = (spark.read.schema(rows.schema).parquet(path).join(touched, partition_by, "left_semi")
                  .select(*keys).distinct())
        rows = rows.join(stored, keys, "left_anti").select(*rows.columns)
    rows.write.mode("append").partitionBy(partition_by).parquet(path)


def stage_table(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a fresh folder under the shared folder and read them back:
    cuts the lineage (so a lost executor does not recompute the inputs) and
    lets a job overwrite a table it also reads."""
    from fleetzones.session import new_run_dir
    path = new_run_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.parquet(path)
