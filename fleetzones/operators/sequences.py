"""Per-key ordered sequences (previous row, sessions) without whole-key tasks.

A plain ``Window.partitionBy(plate)`` puts every ping of a plate into one task,
and one placeholder plate can hold a third of all rows.  Here the order is cut
into time buckets: windows run per (key, bucket), and the hand-off between
buckets goes through a small per-(key, bucket) summary whose own window holds
one row per bucket.  Each task therefore holds at most one bucket of one key.

Rows are moved once, to their bucket; the summary is made where they then are.
Sessions are found among stretches of time too short to hold a silence, one row
per key and stretch, and only then handed to the rows.  Where only the sessions
themselves are asked for, ``sessions`` does without the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 600
# Sessions are searched in one row per stretch, so a task can hold a longer time of a key.
SESSION_BUCKET_SECONDS = 86_400


def by_stretch(df: DataFrame, keys: list[str], time_col: str, seconds: int = DEFAULT_BUCKET_SECONDS,
               stretch_col: str = "_stretch") -> DataFrame:
    """Bring the rows of each key and ``stretch`` into one partition and add that stretch.
    Rows without a time are left out.

    What then groups, merges or joins rows by the keys, the stretch and more moves nothing."""
    part = stretch(time_col, seconds)
    return df.repartition(*keys, part).withColumn(stretch_col, part).where(F.col(stretch_col).isNotNull())


def previous_in_order(df: DataFrame, keys: list[str], order_cols: list[str], carry: list[str],
                      bucket_seconds: int = DEFAULT_BUCKET_SECONDS, stretch_col: str | None = None) -> DataFrame:
    """Add ``prev_<c>`` for each carried column: its value on the previous row
    of the same key in ``order_cols`` order (null on a key's first row).

    ``order_cols[0]`` must be a timestamp; rows should be distinct in
    ``keys + order_cols``.  Rows that ``by_stretch`` brought together are not moved
    again when ``stretch_col`` names their stretch; it then serves as the bucket.
    """
    bucket = stretch_col or "_bucket"
    fields = list(dict.fromkeys(order_cols + carry))
    rec = F.struct(*[F.col(c).alias(c) for c in fields])
    b = df if stretch_col else by_stretch(df, keys, order_cols[0], bucket_seconds, bucket)
    last = b.groupBy(*keys, bucket).agg(F.max(rec).alias("_last"))
    across = Window.partitionBy(*keys).orderBy(bucket)
    last = last.select(*keys, bucket, F.lag("_last").over(across).alias("_before"))
    within = Window.partitionBy(*keys, bucket).orderBy(*order_cols)
    b = b.withColumn("_prev", F.lag(rec).over(within))
    b = b.join(last, [*keys, bucket]).withColumn("_prev", F.coalesce("_prev", "_before"))
    return b.select(*df.columns, *[F.col(f"_prev.{c}").alias(f"prev_{c}") for c in carry])


def sessionize(df: DataFrame, keys: list[str], order_cols: list[str], gap_seconds: int,
               bucket_seconds: int = SESSION_BUCKET_SECONDS, stretch_col: str | None = None) -> DataFrame:
    """Add ``session_start``: the time of the first row of the row's session,
    where a session starts at a key's first row and after every silence longer
    than ``gap_seconds``.  ``stretch_col`` is as in ``previous_in_order``, for a
    stretch of ``gap_seconds``."""
    time_col, part = order_cols[0], stretch_col or "_stretch"
    rows = df if stretch_col else by_stretch(df, keys, time_col, gap_seconds, part)
    # No silence fits into a stretch, so all its rows are of one session.
    parts = (rows.groupBy(*keys, part).agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
             .select(*keys, "_first", "_last"))
    parts = by_stretch(parts, keys, "_first", bucket_seconds, "_bucket")
    p = previous_in_order(parts, keys, ["_first"], ["_last"], stretch_col="_bucket")
    silence = F.unix_micros("_first") - F.unix_micros("prev__last")
    p = p.withColumn("_start", F.when(silence.isNull() | (silence > int(gap_seconds) * 1_000_000), F.col("_first")))
    upto = (Window.partitionBy(*keys, "_bucket").orderBy("_first")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    per_bucket = p.groupBy(*keys, "_bucket").agg(F.max("_start").alias("_latest"))
    earlier = (Window.partitionBy(*keys).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    per_bucket = per_bucket.select(*keys, "_bucket", F.max("_latest").over(earlier).alias("_carried"))
    found = (p.withColumn("_open", F.max("_start").over(upto)).join(per_bucket, [*keys, "_bucket"])
             .select(*keys, stretch("_first", gap_seconds).alias(part),
                     F.coalesce("_open", "_carried").alias("session_start")))
    return rows.join(found, [*keys, part]).select(*df.columns, "session_start")


def stretch(time_col: str, gap_seconds: int):
    """The start, in epoch microseconds, of the stretch of time that holds the row.  No silence
    longer than ``gap_seconds`` fits between two times of one stretch."""
    micros = F.unix_micros(F.col(time_col))
    return micros - F.pmod(micros, F.lit(max(int(gap_seconds) * 1_000_000, 1)))


def sessions(df: DataFrame, keys: list[str], time_col: str, gap_seconds: int,
             stretch_col: str = "_stretch") -> DataFrame:
    """One row per session of each key: ``session_start``, ``session_end`` and its number of
    ``rows``.  A session starts as in ``sessionize``.  ``stretch_col`` holds the rows'
    ``stretch``; rows already partitioned by it and by some of the keys are not moved."""
    parts = df.groupBy(*keys, stretch_col).agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last"), F.count(F.lit(1)).alias("_rows"))
    order = Window.partitionBy(*keys).orderBy(stretch_col)
    silence = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(order))
    starts = F.when(silence.isNull() | (silence > int(gap_seconds) * 1_000_000), F.col("_first"))
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (parts.withColumn("_start", starts).withColumn("session_start", F.max("_start").over(upto))
            .groupBy(*keys, "session_start").agg(F.max("_last").alias("session_end"), F.sum("_rows").alias("rows")))
