"""Declared schemas of every input and stored table."""

from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)


def _s(name, t=StringType(), nullable=True):
    return StructField(name, t, nullable)


# A raw ping feed: twenty columns, coordinates and fares as text.
FEED_SCHEMA = StructType([
    _s("id"), _s("carno"), _s("company"), _s("pos_time", TimestampType()),
    _s("pos_lat"), _s("pos_lon"), _s("getpos_lat"), _s("getpos_lon"),
    _s("stoppos_lat"), _s("stoppos_lon"), _s("pos_angle"), _s("use_area"),
    _s("pay_amount"), _s("name"), _s("idcard"), _s("sex"), _s("telephone"),
    _s("address"), _s("plate_time", TimestampType()), _s("bz"),
])
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

# The fourteen feed columns the jobs use.
PING_COLUMNS = [
    "id", "carno", "company", "pos_time", "pos_lat", "pos_lon", "getpos_lat", "getpos_lon",
    "stoppos_lat", "stoppos_lon", "pos_angle", "use_area", "pay_amount", "name",
]

# Zone vertices: all rows sharing a bh form one zone.
ZONE_SCHEMA = StructType([
    _s("id"), _s("bh"), _s("regin"), _s("pos_lon", DoubleType()),
    _s("pos_lat", DoubleType()), _s("leixin"),
])

# Summary rows as stored by earlier runs.
STORED_SUMMARY_SCHEMA = StructType([
    _s("id"), _s("id_bh"), _s("compute_time", TimestampType()),
    _s("aggregated_quantity", IntegerType()),
])

# Summary table written by this library: stored columns plus the window.
SUMMARY_TABLE_SCHEMA = StructType(STORED_SUMMARY_SCHEMA.fields + [
    _s("window_start", TimestampType()), _s("window_end", TimestampType()),
])

# Detail rows: a vehicle's latest position in a zone, linked to a summary row.
DETAIL_SCHEMA = StructType([
    _s("id"), _s("number_id"), _s("pos_lat", DoubleType()), _s("pos_lon", DoubleType()),
    _s("pos_time", TimestampType()), _s("carno"),
])

# Text inputs of the regression jobs, one line per row.
LR_LINES_SCHEMA = StructType([_s("line_id", LongType()), _s("file"), _s("line")])
LIBSVM_LINES_SCHEMA = StructType([_s("line_id", LongType()), _s("line")])
