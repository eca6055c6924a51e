"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words.  A document is first taken as many
whole times as every document of its source can be; the fraction that remains is
its chance of one copy more.  Which documents get it is decided by ranking them by
random odds over inclusion odds, ``u / (1 - u) * (1 - p) / p``, and taking the
first ones until the source's words are reached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetzones.llm.running import totals_before
from fleetzones.llm.store import settled

#: Parts into which the ranks of a source are cut; a task sorts one of them.
PARTS = 4096


def source_targets(sizes: DataFrame, weights: list[float], total: float, most: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for the rows ``source``, ``size``.

    Sources in code point order, null last, take the ``weights`` in turn and
    share ``total`` times all words.  A target stops at ``most`` times its
    source's words, and the excess is shared again by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # one row for each source from here on
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    full = F.col("source_size") * F.lit(float(most))
    sources = sources.withColumn("weight", weight).withColumn("full", full)
    # sources fill up in order of full / weight; the level is what the others get for each unit of weight
    upto = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    others = upto.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = upto.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.partitionBy(F.lit(0))
    level = ((F.sum("source_size").over(all_rows) * F.lit(float(total)) - F.coalesce(F.sum("full").over(before), F.lit(0.0)))
             / F.sum("weight").over(others))
    sources = sources.withColumn("level", level)
    # it rises while sources fill up and falls from the first one that does not
    highest = F.max("level").over(all_rows)
    return sources.select("source", "source_size", F.least(F.col("full"), highest * F.col("weight")).alias("target"))


def _drawn(rows: DataFrame) -> DataFrame:
    """Adds ``extra``: whether a document gets one copy more.

    In order of rank, a document is in when that brings the words nearer to what
    is left of the target.  Each pass goes on behind the first one that is not,
    with those short enough for the rest, until nothing fits.
    """
    rows, before = rows.withColumn("extra", F.lit(False)), 0
    while True:
        taken = rows.groupBy(F.col("source").alias("_source")).agg(F.sum(F.when(F.col("extra"), F.col("size")).otherwise(0)).alias("_taken"))
        left = F.col("chance") * F.col("source_size") - F.col("_taken")
        fits = ~F.col("extra") & (F.col("size") > 0) & (F.col("chance") > 0) & (F.col("size") / 2 <= left)
        open_rows = (rows.join(taken, F.col("source").eqNullSafe(F.col("_source")))
                     .withColumn("_left", left).withColumn("_open", F.when(fits, F.col("size")).otherwise(0)))
        # u itself rises with the rank within a source, and spreads it evenly
        ranked = totals_before(open_rows, ["source"], ["rank", "id"], F.floor(F.col("u") * PARTS), ["_open"])
        more = (F.col("_open") > 0) & (F.col("before__open") + F.col("_open") / 2 <= F.col("_left"))
        rows = settled(ranked.withColumn("extra", F.col("extra") | more).select(*rows.columns))
        now = rows.where("extra").count()
        if now == before:
            return rows
        before = now


def mix_sources(docs: DataFrame, weights: list[float] = (3, 1, 2), total: float = 1.5, most: float = 2.0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 7,
                carry: tuple[str, ...] = ()) -> DataFrame:
    """How often each document goes into a mix of ``total`` times all words.

    Returns per row ``id_col``, ``source``, ``size`` (words), ``source_size``,
    ``target``, ``copies`` and ``taken`` (``copies * size``), then the columns
    ``carry`` of the input, whose names must differ from these.  Words are runs of
    characters other than ASCII white space.

    Null and empty texts have size 0 and are never taken.  Null is a source of
    its own.  The draw depends on ``seed``, id and text alone, so reruns agree;
    rows that repeat both are drawn alike except at the cut.
    """
    sizes = settled(docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), id_col, text_col).alias("draw"), *carry))
    targets = source_targets(sizes, list(weights), total, most).withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (sizes.join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .select("id", "source", "size", "draw", "source_size", "target",
                    F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("chance"), *carry))
    u = (F.shiftrightunsigned("draw", 11) + F.lit(0.5)) / F.lit(float(2**53))
    rank = u / (1 - u) * (1 - F.col("chance")) / F.greatest("chance", F.lit(1e-12))
    rows = _drawn(rows.withColumn("rank", rank).withColumn("u", u))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("extra").cast("long")).otherwise(0)
    return rows.select(F.col("id").alias(id_col), "source", "size", "source_size", "target",
                         copies.alias("copies"), (copies * F.col("size")).alias("taken"), *carry)
