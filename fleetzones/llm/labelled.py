"""Bounded samples of labelled documents, for models fitted on the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether a document is kept from fitting: crc32 of its id as text modulo
    ``parts`` is ``part``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part, F.lit(False))


def sample_by_label(labels: DataFrame, most: int) -> tuple[DataFrame, dict[int, int], dict[int, int]]:
    """Up to ``most`` rows ``id``, ``label`` of each label, always the same ones, in no
    relation to their ids' order; how many of each these are; and how many there were.

    However rare a label is, its rows are taken first."""
    there = {r.label: r.n for r in labels.groupBy("label").agg(F.count("*").alias("n")).collect()}
    parts = [labels.where(F.col("label") == x).orderBy(F.xxhash64("id"), "id").limit(most) for x in (0, 1)]
    return parts[0].union(parts[1]), {x: min(n, most) for x, n in there.items()}, there


def prior_shift(taken: dict[int, int], there: dict[int, int]) -> float:
    """What turns log odds learnt from a sample by label into those of all rows."""
    return float(np.log(there[1] / there[0]) - np.log(taken[1] / taken[0]))


def usable_labels(labels: DataFrame, id_col: str, label_col: str, parts: int, part: int) -> DataFrame:
    """``id`` and ``label`` (0 or 1) of the rows that may be learnt from, one
    per id; null and other labels are ignored."""
    return (labels.where(~held_out(id_col, parts, part) & F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
            .groupBy(F.col(id_col).cast("long").alias("id")).agg(F.max(label_col).cast("int").alias("label")))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.01) -> np.ndarray:
    """Weights and intercept of a logistic regression, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    keep = np.diag([penalty * len(x)] * (len(w) - 1) + [1e-6])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + keep, x.T @ (p - y) + keep @ w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w
