"""Intermediate results, kept in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetzones.session import new_run_dir, shared_dir


def settled(df: DataFrame) -> DataFrame:
    """The same rows, computed once and read from the shared checkpoint folder
    from then on, so that a lost executor costs no recomputation."""
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        shared_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """As ``settled``, but as a compressed table, for wide rows with long or
    repetitive strings."""
    path = new_run_dir(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
