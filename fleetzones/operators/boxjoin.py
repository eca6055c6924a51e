"""Matching points to rectangles as an equi-join on grid cells.

A bare "point strictly inside rectangle" condition plans as a nested-loop
join costing points x rectangles.  Instead each rectangle is exploded into the
grid cells it touches and each point gets the one cell holding it, so the
match is an equi-join on the cell followed by the exact strict test.  A point
has one cell per grid level, so no duplicates arise.

Rectangles too wide for the base cell get a coarser level (cell size doubled
until the rectangle spans at most ``max_cells`` cells), so a stray huge box
never explodes.  Rectangles come from the zone table, so the cell table is
small; it is broadcast only after its row count is checked.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetzones import defaults
from fleetzones.functions import is_finite
from fleetzones.operators.sizing import BROADCAST_ROW_LIMIT

BOX_COLUMNS = ["min_lon", "max_lon", "min_lat", "max_lat"]


def _valid_boxes(boxes: DataFrame) -> DataFrame:
    """Rectangles that can contain a point: finite bounds, positive width and height."""
    ok = (is_finite("min_lon") & is_finite("max_lon") & is_finite("min_lat") & is_finite("max_lat")
          & (F.col("min_lon") < F.col("max_lon")) & (F.col("min_lat") < F.col("max_lat")))
    return boxes.where(ok)


def box_cells(boxes: DataFrame, cell: float = defaults.GRID_CELL, max_cells: int = 4096,
              all_levels_to: int | None = None) -> DataFrame:
    """Explode rectangles into grid cells ``(_lvl, _cx, _cy)``.

    Each rectangle gets the smallest level whose cells it crosses at most
    ``max_cells`` times.  With ``all_levels_to`` it is also emitted at every
    coarser level up to that one (used to pair rectangles of different levels).
    """
    per_axis = max(int(math.isqrt(max_cells)), 3)
    span = F.greatest(F.col("max_lon") - F.col("min_lon"), F.col("max_lat") - F.col("min_lat"))
    level = F.greatest(F.lit(0), F.ceil(F.log2(span / F.lit(cell * (per_axis - 2))))).cast("int")
    b = _valid_boxes(boxes).withColumn("_lvl0", level)
    if all_levels_to is None:
        b = b.withColumn("_lvl", F.col("_lvl0"))
    else:
        b = b.withColumn("_lvl", F.explode(F.sequence(F.col("_lvl0"),
                                                      F.greatest(F.col("_lvl0"), F.lit(all_levels_to)))))
    side = F.lit(float(cell)) * F.pow(F.lit(2.0), F.col("_lvl"))
    return (b.withColumn("_cx", F.explode(F.sequence(F.floor(F.col("min_lon") / side),
                                                     F.floor(F.col("max_lon") / side))))
             .withColumn("_cy", F.explode(F.sequence(F.floor(F.col("min_lat") / side),
                                                     F.floor(F.col("max_lat") / side)))))


def box_levels(boxes: DataFrame, cell: float = defaults.GRID_CELL, max_cells: int = 4096) -> list[int]:
    """The grid levels in use (a handful of small integers)."""
    cells = box_cells(boxes, cell, max_cells)
    return sorted(r[0] for r in cells.select("_lvl0").distinct().collect())


def join_points_to_boxes(points: DataFrame, boxes: DataFrame, lon: str = "pos_lon",
                         lat: str = "pos_lat", cell: float = defaults.GRID_CELL,
                         max_cells: int = 4096) -> DataFrame:
    """Inner join of points to every rectangle strictly containing them.

    ``boxes`` carries min_lon, max_lon, min_lat, max_lat plus any payload
    columns; the result has the point's columns, the payload columns and no
    bounds.  Points with a null or non-finite coordinate match nothing.
    """
    payload = [c for c in boxes.columns if c not in BOX_COLUMNS]
    cells = box_cells(boxes, cell, max_cells).select("_lvl", "_cx", "_cy", *boxes.columns)
    # one small action over the zone-derived cells: the grid levels in use and
    # the cell count that decides whether the cell table is broadcast
    plan = cells.agg(F.count(F.lit(1)).alias("n"), F.collect_set("_lvl").alias("levels")).first()
    levels = sorted(plan["levels"]) or [0]
    small = plan["n"] <= BROADCAST_ROW_LIMIT
    # Rectangles are finite, so the strict test below drops null, NaN and infinite points.
    # Each condition before the join would work out the coordinates anew, and they may be
    # parsed text; keys and a test that are never null need none.  Only where points are
    # moved for the join, those without a position are dropped first.
    pts = points if small else points.where(F.col(lon).isNotNull() & F.col(lat).isNotNull())

    def along(c, lv):
        return F.coalesce(F.floor(F.col(c) / F.lit(cell * 2.0 ** lv)), F.lit(0))

    keys = [F.struct(F.lit(lv).alias("l"), along(lon, lv).alias("x"), along(lat, lv).alias("y")) for lv in levels]
    if len(keys) == 1:
        pts = pts.withColumn("_k", keys[0])
    else:
        pts = pts.withColumn("_k", F.explode(F.array(*keys)))
    pts = pts.select("*", F.col("_k.l").alias("_lvl"), F.col("_k.x").alias("_cx"),
                     F.col("_k.y").alias("_cy")).drop("_k")
    joined = pts.join(F.broadcast(cells) if small else cells, ["_lvl", "_cx", "_cy"])
    inside = ((F.col(lon) > F.col("min_lon")) & (F.col(lon) < F.col("max_lon"))
              & (F.col(lat) > F.col("min_lat")) & (F.col(lat) < F.col("max_lat")))
    return joined.where(F.coalesce(inside, F.lit(False))).select(*points.columns, *[c for c in payload if c not in points.columns])


def overlapping_box_pairs(boxes: DataFrame, cell: float = defaults.GRID_CELL,
                          max_cells: int = 4096) -> DataFrame:
    """Pairs of rectangles (suffix _a, _b) whose interiors overlap, found through
    shared grid cells rather than comparing every pair."""
    levels = box_levels(boxes, cell, max_cells) or [0]
    top = max(levels)
    cells = box_cells(boxes, cell, max_cells, all_levels_to=top)
    a = cells.select([F.col(c).alias(f"{c}_a") for c in boxes.columns + ["_lvl0"]] + ["_lvl", "_cx", "_cy"])
    b = cells.select([F.col(c).alias(f"{c}_b") for c in boxes.columns + ["_lvl0"]] + ["_lvl", "_cx", "_cy"])
    j = a.join(b, ["_lvl", "_cx", "_cy"]).where(
        F.col("_lvl") == F.greatest(F.col("_lvl0_a"), F.col("_lvl0_b")))
    overlap = ((F.greatest("min_lon_a", "min_lon_b") < F.least("max_lon_a", "max_lon_b"))
               & (F.greatest("min_lat_a", "min_lat_b") < F.least("max_lat_a", "max_lat_b")))
    return j.where(overlap).drop("_lvl", "_cx", "_cy", "_lvl0_a", "_lvl0_b")
