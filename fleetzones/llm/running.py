"""Running totals over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def totals_before(df: DataFrame, groups: list[str], order: list[str | Column], block: Column, columns: list[str]) -> DataFrame:
    """Adds ``before_<c>`` for each of ``columns``: its sum over the rows of the
    same ``groups`` that come earlier in ``order``.

    ``block`` is a whole number that never falls along ``order``; a block is
    the most that one task sorts.  Only the totals of the blocks, one row each,
    are added up in sequence.
    """
    keys = [*groups, "_block"]
    df = df.withColumn("_block", block)
    blocks = df.groupBy(*keys).agg(*(F.sum(c).alias(f"_{c}") for c in columns))
    earlier = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*(F.col(k).alias(f"_key_{k}") for k in keys),
                           *(F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in columns))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = {f"before_{c}": F.coalesce(F.sum(c).over(inside), F.lit(0)) + F.col(f"_{c}") for c in columns}
    same = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
    return df.join(blocks, same).withColumns(before).select(*(c for c in df.columns if c != "_block"), *before)
