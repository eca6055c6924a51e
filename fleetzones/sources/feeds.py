"""Ping feeds: projection to the used columns, coordinate parsing, stacking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetzones.functions import parse_decimal
from fleetzones.sources.schemas import PING_COLUMNS
from fleetzones.sources.tables import MAIN_FEED, SECOND_FEED

UNION_COLUMNS = ["feed"] + PING_COLUMNS


def feed_pings(feed: DataFrame, feed_name: str) -> DataFrame:
    """One feed's rows as pings: the fourteen used columns, the feed name, and
    pos_lat/pos_lon parsed to doubles (null when not a plain decimal number)."""
    cols = []
    for c in PING_COLUMNS:
        if c in ("pos_lat", "pos_lon"):
            cols.append(parse_decimal(c).alias(c))
        else:
            cols.append(F.col(c))
    return feed.select(F.lit(feed_name).alias("feed"), *cols)


def pings_union(main_feed: DataFrame, second_feed: DataFrame) -> DataFrame:
    """Both feeds stacked as a multiset union; nothing is deduplicated, so a
    ping held by both feeds appears twice (once per feed)."""
    return feed_pings(main_feed, MAIN_FEED).unionByName(feed_pings(second_feed, SECOND_FEED))
