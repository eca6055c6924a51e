"""Elastic-net models of few features, fitted from sums that Spark makes in one pass.

The squared error depends on the rows only through the products of their columns.
With those summed for each fold, any number of penalties and folds can be tried
without reading the rows again.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def product_sums(rows: DataFrame, group: Column | None = None) -> dict[int, np.ndarray]:
    """Sums of the products of every two of 1, the ``features`` and the ``label``: one
    matrix for each value of ``group``."""
    z = F.concat(F.array(F.lit(1.0)), F.col("features").cast("array<double>"), F.array(F.col("label").cast("double")))
    products = F.flatten(F.transform(z, lambda a: F.transform(z, lambda b: a * b)))
    rows = rows.select((F.lit(0) if group is None else group).alias("part"), array_to_vector(products).alias("products"))
    sums = {r[0]: r[1].toArray() for r in rows.groupBy("part").agg(Summarizer.sum(F.col("products"))).collect()}
    return {part: s.reshape(int(len(s) ** 0.5), -1) for part, s in sums.items()}


def fit(sums: np.ndarray, reg: float, alpha: float, tol: float = 1e-12, sweeps: int = 100_000) -> np.ndarray:
    """Intercept and weights by coordinate descent.

    The penalty applies to standardised features and a standardised label; the
    intercept is free.  Constant features get no weight, and a constant label is its own
    prediction."""
    mean = sums[0, 1:] / sums[0, 0]
    cov = sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)
    spread = np.sqrt(np.where(np.diag(cov) > 1e-14 * mean ** 2, np.diag(cov), 0.0))
    weights = np.zeros(len(mean) - 1)
    used = np.flatnonzero(spread[:-1])
    if spread[-1] and len(used):
        together = cov[np.ix_(used, used)] / np.outer(spread[used], spread[used])
        with_label = cov[used, -1] / spread[used]
        scaled = np.zeros(len(used))
        for _ in range(sweeps):
            before = scaled.copy()
            for j in range(len(used)):
                rest = with_label[j] - together[j] @ scaled + together[j, j] * scaled[j]
                shrunk = np.sign(rest) * max(abs(rest) - reg * alpha, 0.0)
                scaled[j] = shrunk / (together[j, j] + reg * (1 - alpha) / spread[-1])
            if np.abs(scaled - before).max() <= tol * spread[-1]:
                break
        weights[used] = scaled / spread[used]
    return np.append(mean[-1] - weights @ mean[:-1], weights)


def squared_error(sums: np.ndarray, model: np.ndarray) -> float:
    """Mean squared error of a model over the rows that the sums were made of."""
    v = np.append(-model, 1.0)
    return max(float(v @ sums @ v), 0.0) / float(sums[0, 0])


def cross_validate(rows: DataFrame, fold: Column, regs: tuple[float, ...], alphas: tuple[float, ...]) -> list[tuple]:
    """``(reg, alpha, mean RMSE, best)`` for every pair of penalties.

    Each fold is judged by a model of the others.  The mean is null, and the first
    pair the best, when no fold can be judged."""
    folds = product_sums(rows, fold)
    tried = []
    for reg in regs:
        for alpha in alphas:
            errors = [squared_error(own, fit(sum(s for f, s in folds.items() if f != name), reg, alpha)) ** 0.5
                      for name, own in folds.items() if len(folds) > 1]
            tried.append((reg, alpha, sum(errors) / len(errors) if errors else None))
    best = min(range(len(tried)), key=lambda i: (tried[i][2] or 0.0, i))
    return [(*t, i == best) for i, t in enumerate(tried)]
