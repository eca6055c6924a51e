"""Feed validation and data-quality audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetzones.functions import parse_decimal, utc_date
from fleetzones.sources.feeds import feed_pings
from fleetzones.sources.schemas import FEED_COLUMNS
from fleetzones.sources.tables import MAIN_FEED, SECOND_FEED

CLEAN_COLUMNS = ["feed", "id", "carno", "company", "pos_time", "pos_lat", "pos_lon",
                 "pay_amount", "event_date"]


def _raw_feeds(main_feed: DataFrame, second_feed: DataFrame) -> DataFrame:
    """Both raw feeds stacked with a feed column and all twenty columns."""
    return (main_feed.select(F.lit(MAIN_FEED).alias("feed"), *FEED_COLUMNS)
            .unionByName(second_feed.select(F.lit(SECOND_FEED).alias("feed"), *FEED_COLUMNS)))


def _reason():
    """First failing check of a raw row, or null when the row is valid."""
    return (F.when(F.col("pos_time").isNull(), "null_time")
            .when(parse_decimal("pos_lat").isNull(), "bad_lat")
            .when(parse_decimal("pos_lon").isNull(), "bad_lon"))


def validate_feeds(main_feed: DataFrame, second_feed: DataFrame) -> DataFrame:
    """Raw rows of both feeds with ``reason`` (null when valid); one pass decides
    which output each row lands in."""
    return _raw_feeds(main_feed, second_feed).withColumn("reason", _reason())


def clean_pings(validated: DataFrame) -> DataFrame:
    """Valid rows: time present and both coordinates parsed, with their UTC date."""
    return (validated.where(F.col("reason").isNull())
            .select("feed", "id", "carno", "company", "pos_time",
                    parse_decimal("pos_lat").alias("pos_lat"), parse_decimal("pos_lon").alias("pos_lon"),
                    "pay_amount", utc_date("pos_time").alias("event_date")))


def quarantine(validated: DataFrame) -> DataFrame:
    """Rejected rows with the first reason they fail and their raw coordinates."""
    return (validated.where(F.col("reason").isNotNull())
            .select("feed", "id", "reason", "pos_time",
                    F.col("pos_lat").alias("raw_lat"), F.col("pos_lon").alias("raw_lon")))


def ping_quality_report(main_feed: DataFrame, second_feed: DataFrame) -> DataFrame:
    p = (feed_pings(main_feed, MAIN_FEED).unionByName(feed_pings(second_feed, SECOND_FEED)))
    return p.groupBy("feed", utc_date("pos_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("carno").isNull(), 1)).alias("null_plate"),
        F.count(F.when(F.col("carno") == "", 1)).alias("empty_plate"),
        F.count(F.when(F.col("pos_lat").isNull(), 1)).alias("bad_lat"),
        F.count(F.when(F.col("pos_lon").isNull(), 1)).alias("bad_lon"),
        F.count(F.when((F.col("pos_lat") == 0) & (F.col("pos_lon") == 0), 1)).alias("zero_position"))


def duplicate_pings(main_feed: DataFrame, second_feed: DataFrame) -> DataFrame:
    """Groups of rows within one feed equal in every column but id (null equals null).

    Rows are told apart by plate, time and the SHA-256 digest of the other columns, so a
    task holds no whole rows.  Each value enters it behind its length in bytes."""
    rest = [c for c in FEED_COLUMNS if c not in ("id", "carno", "pos_time")]
    text = [F.unix_micros(c).cast("string") if c == "plate_time" else F.col(c) for c in rest]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return (_raw_feeds(main_feed, second_feed)
            .select("feed", "id", "carno", "pos_time", F.unhex(F.sha2(F.concat(*parts), 256)).alias("_rest"))
            .groupBy("feed", "carno", "pos_time", "_rest")
            .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("feed", "first_id", "copies", "carno", "pos_time"))


def feed_overlap(main_feed: DataFrame, second_feed: DataFrame) -> DataFrame:
    """Ids held by both feeds and whether the two rows agree in all columns."""
    a = main_feed.select(*FEED_COLUMNS)
    b = second_feed.select(*[F.col(c).alias(f"_b_{c}") for c in FEED_COLUMNS])
    same = F.lit(True)
    for c in FEED_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"_b_{c}"))
    return (a.join(b, F.col("id") == F.col("_b_id"))
            .select("id", same.alias("identical"), "pos_time"))


def ping_dedup_union(main_feed: DataFrame, second_feed: DataFrame) -> DataFrame:
    """One row per id over both feeds, the main feed's values winning."""
    cols = ["id", "carno", "pos_time", "pos_lat", "pos_lon", "company", "pay_amount"]
    a = feed_pings(main_feed, MAIN_FEED).select(*cols, F.lit(0).alias("_src"))
    b = feed_pings(second_feed, SECOND_FEED).select(*cols, F.lit(1).alias("_src"))
    pick = F.min(F.struct("_src", *[F.col(c).alias(c) for c in cols[1:]]))
    return (a.unionByName(b).groupBy("id")
            .agg(pick.alias("r"), F.count(F.lit(1)).alias("_n"))
            .select("id", *[F.col(f"r.{c}").alias(c) for c in cols[1:]],
                    (F.col("_n") > 1).alias("in_both")))
