"""Reading the stored tables of a data folder with their declared schemas.

A data folder holds one Parquet file (or folder) per table, named after the
table: ``taxigps``, ``k_h_taxigps``, ``taxi_region``, ``taxinumber``,
``taxidetail``, ``lr_lines`` and ``libsvm_lines``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetzones.sources import schemas

MAIN_FEED = "taxigps"
SECOND_FEED = "k_h_taxigps"
ZONES = "taxi_region"
SUMMARY = "taxinumber"
DETAIL = "taxidetail"
LR_LINES = "lr_lines"
LIBSVM_LINES = "libsvm_lines"

_SCHEMAS = {
    MAIN_FEED: schemas.FEED_SCHEMA,
    SECOND_FEED: schemas.FEED_SCHEMA,
    ZONES: schemas.ZONE_SCHEMA,
    SUMMARY: schemas.STORED_SUMMARY_SCHEMA,
    DETAIL: schemas.DETAIL_SCHEMA,
    LR_LINES: schemas.LR_LINES_SCHEMA,
    LIBSVM_LINES: schemas.LIBSVM_LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    path = os.path.join(data_dir, f"{name}.parquet")
    return path if os.path.exists(path) or "://" in data_dir else os.path.join(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema (columns missing from the
    file come back null; extra columns are not read)."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, MAIN_FEED), read_table(spark, data_dir, SECOND_FEED)


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ZONES)


def stream_location(path: str) -> tuple[str, str | None]:
    """A streaming file source reads a folder: a table stored as one file is
    read through its folder with a file-name filter."""
    if os.path.isfile(path):
        return os.path.dirname(path), os.path.basename(path)
    return path, None
