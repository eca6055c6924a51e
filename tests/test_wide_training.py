"""Gradient descent on sparse rows: the same weights as from dense ones, at any width."""

import numpy as np
import pytest

from fleetzones.operators import regression as rg
from fleetzones.sources.text_lines import parse_libsvm_lines, sparse_libsvm_lines


def lines(spark, width, n, seed=1):
    rng = np.random.default_rng(seed)
    out = []
    for i in range(n):
        at = np.unique(rng.integers(1, width + 1, 6))
        out.append((i, " ".join([f"{rng.normal():.3f}", *(f"{j}:{v:.3f}" for j, v in zip(at, rng.uniform(-1, 1, len(at))))])))
    return spark.createDataFrame(out + [(n, "1.5"), (n + 1, ""), (n + 2, "1 3:1 2:1"), (n + 3, f"0.5 {width}:1")], "line_id long, line string")


def test_dense_rows_hold_the_sparse_values(spark):
    text = lines(spark, 12, 50)
    sparse = {r.line_id: r for r in sparse_libsvm_lines(text)[0].collect()}
    dense = parse_libsvm_lines(text)[0].collect()
    assert len(dense) == len(sparse) == 52
    for r in dense:
        want = np.zeros(12)
        want[np.array(sparse[r.line_id].indices, int) - 1] = sparse[r.line_id]["values"]
        assert r.features == want.tolist()


def test_sparse_weights_equal_dense_ones(spark):
    text = lines(spark, 12, 300)
    dense, sparse = parse_libsvm_lines(text)[0], sparse_libsvm_lines(text)[0]
    (w, steps), (v, again) = rg.gradient_descent(dense, 12), rg.sparse_gradient_descent(sparse, 12)
    assert steps == again and w == pytest.approx(v, abs=1e-12)
    a = {r.line_id: r.prediction for r in rg.predict_linear(dense, w).collect()}
    b = {r.line_id: r.prediction for r in rg.predict_sparse(sparse, v).collect()}
    assert a == pytest.approx(b)


def test_a_hundred_thousand_features(spark):
    sparse = sparse_libsvm_lines(lines(spark, 100_000, 400))[0].persist()
    w, steps = rg.sparse_gradient_descent(sparse, 100_000, iterations=5)
    rows = sparse.collect()
    expected = np.zeros(100_000)
    for i in range(1, steps + 1):
        g = np.zeros(100_000)
        for r in rows:
            at = np.array(r.indices, int) - 1
            g[at] += np.array(r["values"]) * (expected[at] @ np.array(r["values"]) - r.label)
        expected = expected - g / len(rows) / np.sqrt(i)
    assert w == pytest.approx(expected, abs=1e-12) and np.count_nonzero(w) > 1000


def test_no_rows(spark):
    empty = sparse_libsvm_lines(lines(spark, 3, 1).limit(0))[0]
    assert rg.sparse_gradient_descent(empty, 0)[1] == 0
