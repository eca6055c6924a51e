"""Where vehicles stand together, whether or not a zone covers the place."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetzones import defaults
from fleetzones.functions import is_finite, window_floor
from fleetzones.operators.boxjoin import join_points_to_boxes
from fleetzones.operators.zones import zone_boxes

PLACE = ["window_start", "cell_x", "cell_y"]


def standing_positions(pings: DataFrame, cell: float = 0.001, threshold: int = defaults.DWELL_THRESHOLD,
                       minutes: int = defaults.WINDOW_MINUTES) -> DataFrame:
    """Positions of every plate in the grid cells where it stands: those that it sent
    more than ``threshold`` pings from in one window."""
    usable = F.col("carno").isNotNull() & F.col("pos_time").isNotNull() & is_finite("pos_lat") & is_finite("pos_lon")
    spots = (pings.where(usable)
             .groupBy(window_floor("pos_time", minutes).alias("window_start"), F.floor(F.col("pos_lon") / cell).alias("cell_x"),
                      F.floor(F.col("pos_lat") / cell).alias("cell_y"), "carno", "pos_lon", "pos_lat")
             .agg(F.count(F.lit(1)).alias("pings")))
    there = F.sum("pings").over(Window.partitionBy(*PLACE, "carno"))
    return spots.withColumn("there", there).where(F.col("there") > threshold).drop("pings", "there")


def _connect(cells: pd.DataFrame) -> pd.DataFrame:
    """Names for each cell of a window the first cell of its group."""
    cells = cells.sort_values(["cell_x", "cell_y"], ignore_index=True)
    at = pd.MultiIndex.from_frame(cells[["cell_x", "cell_y"]])
    x, y = cells["cell_x"].to_numpy(), cells["cell_y"].to_numpy()
    near = [at.get_indexer(pd.MultiIndex.from_arrays([x + dx, y + dy])) for dx, dy in ((0, 1), (1, -1), (1, 0), (1, 1))]
    a, b = np.tile(np.arange(len(cells)), len(near)), np.concatenate(near)
    a, b = a[b >= 0], b[b >= 0]
    first = np.arange(len(cells))
    while (first[a] != first[b]).any():
        low, high = np.minimum(first[a], first[b]), np.maximum(first[a], first[b])
        np.minimum.at(first, high, low)
        while (first != first[first]).any():
            first = first[first]
    return cells.assign(first_x=x[first], first_y=y[first])


def gatherings(standing: DataFrame, zones: DataFrame, least: int = 3) -> DataFrame:
    """Groups of neighbouring cells (by edge or corner) where at least ``least`` plates stand
    in one window, and the areas they reach into.

    Cells are connected window by window.  A window has no more of them than the map, however
    many pings there are."""
    cells = standing.select(*PLACE).distinct()
    groups = cells.groupBy("window_start").applyInPandas(
        _connect, "window_start timestamp, cell_x long, cell_y long, first_x long, first_y long")
    group = ["window_start", "first_x", "first_y"]
    members = standing.join(groups, PLACE)
    boxes = zone_boxes(zones).where("kind = 'area'").select("bh", "min_lon", "max_lon", "min_lat", "max_lat")
    areas = (join_points_to_boxes(members.select(*group, "pos_lon", "pos_lat").distinct(), boxes)
             .groupBy(*group).agg(F.sort_array(F.collect_set("bh")).alias("areas")))
    return (members.groupBy(*group).agg(F.count_distinct("cell_x", "cell_y").alias("cells"), F.count_distinct("carno").alias("vehicles"))
            .where(F.col("vehicles") >= least).join(areas, group, "left")
            .select("window_start", F.col("first_x").alias("cell_x"), F.col("first_y").alias("cell_y"), "cells", "vehicles",
                    F.coalesce("areas", F.array().cast("array<string>")).alias("areas")))
