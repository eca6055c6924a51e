"""The grid join equals the plain strict range join, for any cell size."""

import random

import pytest

from fleetzones.operators.boxjoin import join_points_to_boxes


@pytest.mark.parametrize("cell", [0.001, 0.05, 1.0])
def test_grid_join_equals_range_join(spark, cell):
    rnd = random.Random(3)
    boxes = []
    for i in range(25):
        x, y = rnd.uniform(0, 1), rnd.uniform(0, 1)
        w, h = rnd.choice([0.0, 0.0003, 0.01, 0.3, 5.0]), rnd.choice([0.0003, 0.02, 0.4])
        boxes.append((f"b{i}", x, x + w, y, y + h))
    boxes.append(("nan", float("nan"), 1.0, 0.0, 1.0))
    boxes.append(("null", None, 1.0, 0.0, 1.0))
    pts = [(f"p{i}", rnd.uniform(-0.5, 1.5), rnd.uniform(-0.5, 1.5)) for i in range(600)]
    pts += [("edge", boxes[0][1], boxes[0][3] + 0.0001), ("nullpt", None, 0.5)]
    bdf = spark.createDataFrame(boxes, "box string, min_lon double, max_lon double, min_lat double, max_lat double")
    pdf = spark.createDataFrame(pts, "pid string, pos_lon double, pos_lat double")
    got = sorted((r["pid"], r["box"]) for r in join_points_to_boxes(pdf, bdf, cell=cell, max_cells=64).collect())
    want = sorted((p, b) for p, x, y in pts for b, x0, x1, y0, y1 in boxes
                  if None not in (x, y, x0) and x0 < x < x1 and y0 < y < y1)
    assert got == want
