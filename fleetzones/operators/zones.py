"""The zone table: catalogue, bounds, road squares and audits.

A zone is every vertex row sharing one ``bh`` compared as exact text.  Its
type comes from its row with the smallest id; an area is matched by the
bounding box of its usable vertices (edges excluded), a road by open squares
around each usable vertex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetzones import defaults
from fleetzones.functions import strip_ctl


def _usable() -> "F.Column":
    return (F.col("pos_lon").isNotNull() & F.col("pos_lat").isNotNull()
            & ~F.isnan("pos_lon") & ~F.isnan("pos_lat"))


def zone_number(bh) -> "F.Column":
    """The zone key read as a base-10 integer; a non-integer key fails the job."""
    c = F.col(bh) if isinstance(bh, str) else bh
    number = F.when(c.rlike(r"\A[+-]?[0-9]+\z"), c.try_cast("long"))
    failure = F.raise_error(F.concat(F.lit("zone key is not an integer: "), F.coalesce(c, F.lit("null"))))
    return F.when(number.isNotNull(), number).otherwise(failure.cast("long"))


def zone_profile(zones: DataFrame, area_label: str = defaults.AREA_LABEL) -> DataFrame:
    """One aggregate pass over the vertices giving, per zone: type row, kind,
    vertex counts, bounding box of usable vertices and label statistics."""
    usable = _usable()
    prof = zones.groupBy("bh").agg(
        F.min_by(F.struct("leixin", "regin"), "id").alias("_type_row"),
        F.count(F.lit(1)).alias("n_vertices"),
        F.count(F.when(usable, 1)).alias("usable_vertices"),
        F.min(F.when(usable, F.col("pos_lon"))).alias("min_lon"),
        F.max(F.when(usable, F.col("pos_lon"))).alias("max_lon"),
        F.min(F.when(usable, F.col("pos_lat"))).alias("min_lat"),
        F.max(F.when(usable, F.col("pos_lat"))).alias("max_lat"),
    )
    raw_type = F.col("_type_row.leixin")
    return prof.select(
        "bh",
        zone_number("bh").alias("id_bh"),
        F.when(strip_ctl(raw_type) == area_label, "area").otherwise("road").alias("kind"),
        raw_type.alias("raw_type"),
        F.col("_type_row.regin").alias("regin"),
        "n_vertices", "usable_vertices", "min_lon", "max_lon", "min_lat", "max_lat",
    )


def zone_catalog(zones: DataFrame, area_label: str = defaults.AREA_LABEL) -> DataFrame:
    """One row per zone: key, number, kind, raw type label, name, vertex count."""
    return zone_profile(zones, area_label).select(
        "bh", "id_bh", "kind", "raw_type", "regin", "n_vertices")


def zone_bounds(zones: DataFrame, area_label: str = defaults.AREA_LABEL) -> DataFrame:
    """Bounding box of each zone's usable vertices, with its kind."""
    return zone_profile(zones, area_label).select(
        "bh", "kind", "min_lon", "max_lon", "min_lat", "max_lat", "usable_vertices")


def zone_vertices(zones: DataFrame, bh: str) -> DataFrame:
    """The vertex rows of one zone, selected by exact key."""
    return zones.where(F.col("bh") == F.lit(bh)).select(
        "id", "bh", "regin", "pos_lon", "pos_lat", "leixin")


def road_squares(zones: DataFrame, half_width: float = defaults.ROAD_HALF_WIDTH,
                 area_label: str = defaults.AREA_LABEL, profile: DataFrame | None = None) -> DataFrame:
    """The open square around every usable vertex of every road."""
    kinds = (profile if profile is not None else zone_profile(zones, area_label)).select("bh", "kind")
    h = F.lit(float(half_width))
    return (zones.where(_usable())
            .join(kinds.where(F.col("kind") == "road").select("bh"), "bh")
            .select("bh", "id",
                    (F.col("pos_lon") - h).alias("min_lon"), (F.col("pos_lon") + h).alias("max_lon"),
                    (F.col("pos_lat") - h).alias("min_lat"), (F.col("pos_lat") + h).alias("max_lat")))


def zone_boxes(zones: DataFrame, half_width: float = defaults.ROAD_HALF_WIDTH,
               area_label: str = defaults.AREA_LABEL) -> DataFrame:
    """Every rectangle a ping is matched against: one box per area, one square
    per road vertex.  Columns: bh, kind, box_id, min/max lon/lat."""
    prof = zone_profile(zones, area_label)
    areas = prof.where(F.col("kind") == "area").select(
        "bh", "kind", F.col("bh").alias("box_id"), "min_lon", "max_lon", "min_lat", "max_lat")
    squares = road_squares(zones, half_width, area_label, profile=prof).select(
        "bh", F.lit("road").alias("kind"), F.col("id").alias("box_id"),
        "min_lon", "max_lon", "min_lat", "max_lat")
    return areas.unionByName(squares)


def zone_geometry_issues(zones: DataFrame, area_label: str = defaults.AREA_LABEL,
                         road_label: str = defaults.ROAD_LABEL) -> DataFrame:
    """Audit of zones the occupancy rules treat oddly."""
    label_of_row = strip_ctl("leixin")
    labels = zones.groupBy("bh").agg(
        (F.count_distinct(label_of_row) + F.max(F.col("leixin").isNull().cast("int"))).alias("distinct_labels"))
    prof = zone_profile(zones, area_label).join(labels, "bh")
    label = strip_ctl("raw_type")
    return prof.select(
        "bh", "kind",
        (F.col("n_vertices") - F.col("usable_vertices")).alias("unusable_vertices"),
        ((F.col("usable_vertices") == 0) | (F.col("min_lon") == F.col("max_lon"))
         | (F.col("min_lat") == F.col("max_lat"))).alias("degenerate"),
        (label.isNull() | ~label.isin(area_label, road_label)).alias("unknown_type"),
        (F.col("distinct_labels") > 1).alias("mixed_types"),
    )


def zone_key_collisions(zones: DataFrame) -> DataFrame:
    """Distinct keys whose zone number is shared with another distinct key."""
    keys = zones.select("bh").distinct().select("bh", zone_number("bh").alias("id_bh"))
    per_number = keys.groupBy("id_bh").agg(F.count(F.lit(1)).alias("keys"))
    return keys.join(per_number.where(F.col("keys") > 1), "id_bh").select("id_bh", "bh", "keys")
