"""Regression jobs against independent NumPy solutions and hand-made lines."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetzones.operators import regression as rg
from fleetzones.sources.text_lines import parse_libsvm_lines, parse_lr_lines
from fleetzones.plans import model_queries as mq
from tests.conftest import data_root


def _soft(c, k):
    return math.copysign(max(abs(c) - k, 0.0), c)


def enet_minimiser(X, y, lam, alpha, sweeps=20000):
    """Coordinate descent on (1/2n)|y-b-Xw|^2 + lam*alpha*sum(s_j|w_j|)
    + lam(1-alpha)/(2 s_y) sum(s_j^2 w_j^2), intercept unpenalised."""
    n, d = X.shape
    sx, sy = X.std(axis=0), y.std()
    Xc, yc = X - X.mean(axis=0), y - y.mean()
    w = np.zeros(d)
    for _ in range(sweeps):
        old = w.copy()
        for j in range(d):
            if sx[j] == 0:
                w[j] = 0.0
                continue
            r = yc - Xc @ w + Xc[:, j] * w[j]
            c = Xc[:, j] @ r / n
            w[j] = _soft(c, lam * alpha * sx[j]) / (sx[j] ** 2 * (1 + lam * (1 - alpha) / sy))
        if np.max(np.abs(w - old)) < 1e-13:
            break
    return w, y.mean() - X.mean(axis=0) @ w


def test_elastic_net_reaches_minimiser(spark):
    d = os.path.join(data_root(), "sf0.01")
    rows = mq.feature_assembly(spark, d).where(F.col("file") == "train").collect()
    X = np.array([r["features"] for r in rows])
    y = np.array([r["label"] for r in rows])
    w, b = enet_minimiser(X, y, 0.3, 0.8)
    got = {r["position"]: r["value"] for r in mq.elastic_net_coefficients(spark, d).collect()}
    assert math.isclose(got[0], b, rel_tol=1e-3, abs_tol=1e-6)
    for j in range(7):
        if w[j] == 0:
            assert abs(got[j + 1]) < 1e-6
        else:
            assert math.isclose(got[j + 1], w[j], rel_tol=1e-3)


def test_gradient_descent_matches_loop(spark):
    d = os.path.join(data_root(), "sf0.01")
    rows = mq.libsvm_scan(spark, d).collect()
    X = np.array([r["features"] for r in rows])
    y = np.array([r["label"] for r in rows])
    w = np.zeros(X.shape[1])
    steps = 0
    for i in range(1, 101):
        new = w - (X.T @ (X @ w - y)) / len(y) / math.sqrt(i)
        steps = i
        stop = i >= 2 and np.linalg.norm(new - w) < 0.001 * max(np.linalg.norm(new), 1)
        w = new
        if stop:
            break
    got = {r["position"]: r["value"] for r in mq.gradient_descent_fit(spark, d).collect()}
    assert got[0] == steps
    assert np.allclose([got[j + 1] for j in range(len(w))], w, rtol=1e-9, atol=1e-12)


def test_wide_gradient_descent_takes_the_same_steps(spark):
    rng = np.random.default_rng(3)
    x, y = rng.uniform(-0.1, 0.1, (20, 300)), rng.uniform(-1, 1, 20)
    rows = spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y)], "features array<double>, label double")
    w = np.zeros(300)
    for i in range(1, 6):
        w = w - x.T @ (x @ w - y) / len(y) / math.sqrt(i)
    got, steps = rg.gradient_descent(rows, rg.feature_width(rows), iterations=5, tol=0)
    assert steps == 5 and np.allclose(got, w, rtol=1e-9)


def test_libsvm_lines(spark):
    lines = spark.createDataFrame([
        (1, "1.5 1:0.5 3:-1"), (2, "  -2e-1 2:1e1 "), (3, ""), (4, "1 2:1 1:1"), (5, "1 0:1"),
        (6, "1:0.5 2:1"), (7, "3"), (8, "1 2:x"), (9, "1\t2:1"),
    ], "line_id long, line string")
    good, bad = parse_libsvm_lines(lines)
    got = {r["line_id"]: (r["label"], r["features"]) for r in good.collect()}
    assert got == {1: (1.5, [0.5, 0.0, -1.0]), 2: (-0.2, [0.0, 10.0, 0.0]), 7: (3.0, [0.0, 0.0, 0.0])}
    assert sorted(r["line_id"] for r in bad.collect()) == [3, 4, 5, 6, 8, 9]


def test_lr_lines(spark):
    lines = spark.createDataFrame([
        (1, "train", "1395, 5968, 1.4, 68.5, 6.5, 61.3, 135, 568440"),
        (2, "train", " 1,2,3,4,5,6,7,8\r"),
        (3, "train", "1, 2, 3, 4, 5, 6, 7"), (4, "score", "1, 2, 3, 4, 5, 6, 7, 8, 9"),
        (5, "score", "1, NA, 3, 4, 5, 6, 7, 8"), (6, "score", ""), (7, "score", "1, 2,, 4, 5, 6, 7, 8"),
    ], "line_id long, file string, line string")
    good, bad = parse_lr_lines(lines)
    got = {r["line_id"]: r["Murder"] for r in good.collect()}
    assert got == {1: 6.5, 2: 5.0}
    assert sorted(r["line_id"] for r in bad.collect()) == [3, 4, 5, 6, 7]


def test_road_fits_on_edge_cases(spark):
    from tests.builders import zones
    z = zones(spark, [
        ("1", "r1", None, 1.0, 10.0, "路线"), ("2", "r1", None, 3.0, 11.0, "路线"),
        ("3", "r1", None, 5.0, 12.0, "路线"),
        ("4", "flat", None, 1.0, 5.0, "路线"), ("5", "flat", None, 2.0, 5.0, "路线"),
        ("6", "one", None, 1.0, 5.0, "路线"), ("7", "none", None, float("nan"), 5.0, "路线"),
    ])
    ols = {r["bh"]: (r["n"], r["slope"], r["intercept"]) for r in rg.road_fit_ols(z).collect()}
    assert ols["r1"][0] == 3 and math.isclose(ols["r1"][1], 2.0) and math.isclose(ols["r1"][2], -19.0)
    assert ols["flat"][1] is None and ols["one"][1] is None and ols["none"] == (0, None, None)
    reg = {r["bh"]: (r["n"], r["slope"], r["intercept"]) for r in rg.road_fit_regularized(z).collect()}
    assert reg["one"][1] == 0.0 and reg["none"] == (0, None, None)
    x, yv = np.array([10.0, 11.0, 12.0]), np.array([1.0, 3.0, 5.0])
    cov, vx, sy = np.cov(x, yv, bias=True)[0, 1], x.var(), yv.std()
    want = _soft(cov, 0.00003 * 0.0001) / (vx + 0.00003 * (1 - 0.0001) / sy)
    assert math.isclose(reg["r1"][1], want, rel_tol=1e-12)
