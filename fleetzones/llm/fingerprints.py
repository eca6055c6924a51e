"""Document fingerprints: the smallest shingle hashes of a text.

The ``size`` least of a set's hashes are a uniform sample of it.  The sketch of a
union is the least of both sketches together, so sketches of parts merge into
that of the whole, and two sketches estimate how alike their sets are.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetzones.llm.shingles import shingle_set

#: Hashes kept; an estimate's standard error is at most 0.5 / sqrt(SIZE).
SIZE = 128
#: Hashes are cut to this many bytes, which tells a billion shingles apart.
WIDTH = 6
_SPAN = 2.0 ** (8 * WIDTH)


def bottom_k(text: bytes | None, words: int = 5, size: int = SIZE) -> np.ndarray:
    """The ``size`` least hashes of the text's lower-cased word shingles; fewer
    if it has fewer, none for texts without words."""
    return shingle_set(text, words)[:size] >> np.uint64(64 - 8 * WIDTH)


def merge(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The sketch of both shingle sets together."""
    return np.union1d(a, b)[:size]


def distinct(a: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles; exact below ``size``."""
    return float(len(a)) if len(a) < size else (size - 1) / ((float(a[-1]) + 1) / _SPAN)


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated intersection over union of the two sets; 1 if both are empty."""
    both = merge(a, b, size)
    if not len(both):
        return 1.0
    return len(np.intersect1d(both, np.intersect1d(a, b, True), True)) / len(both)


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the first set that the second holds; 1 if it is empty."""
    if not len(a):
        return 1.0
    return min(1.0, resemblance(a, b, size) * distinct(merge(a, b, size), size) / distinct(a, size))


def pack(sketch: np.ndarray) -> str:
    """A sketch as text: base64 of the hashes, each in ``WIDTH`` bytes."""
    return base64.b64encode(sketch.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - WIDTH:].tobytes()).decode()


def unpack(text: str) -> np.ndarray:
    """The sketch that ``pack`` turned into this text."""
    raw = np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, WIDTH)
    wide = np.zeros((len(raw), 8), np.uint8)
    wide[:, 8 - WIDTH:] = raw
    return wide.view(">u8").ravel().astype(np.uint64)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5) -> DataFrame:
    """``id_col``, ``fingerprint`` and ``n_shingles`` (estimated) per row; null
    texts count as empty."""
    def run(batches):
        for batch in batches:
            found = [bottom_k(t.as_py(), words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([pack(s) for s in found], pa.string()),
                                              pa.array([distinct(s) for s in found], pa.float64())],
                                             names=[id_col, "fingerprint", "n_shingles"])
    return (docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary"))
            .mapInArrow(run, f"`{id_col}` long, fingerprint string, n_shingles double"))


def _deal(firsts: list[int]):
    """Number the ranges of ids that begin (from above) at ``firsts``; copy the
    first rows of each range to the end of the one before."""
    edges = np.array(firsts[::-1], np.int64)

    def run(batches):
        for batch in batches:
            ids = batch.column(0).fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
            part = len(edges) - 1 - np.searchsorted(edges, ids)
            part = np.where(batch.column(0).is_null().to_numpy(zero_copy_only=False), len(edges) - 1, part)
            copied = np.flatnonzero(np.isin(ids, edges))
            rows = np.concatenate((np.arange(len(ids)), copied))
            part = np.concatenate((part, (part[copied] - 1) % len(edges)))
            out = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(np.arange(len(rows)) >= len(ids)), *out.columns],
                                             names=["part", "copy", "id", "text"])
    return run


def _compare(words: int):
    def run(batches):
        before = None
        for batch in batches:
            out = []
            for part, copy, row, text in zip(*(c.to_pylist() for c in batch.columns)):
                sketch = bottom_k(text, words)
                text = (text or b"").decode("utf-8", "replace")
                if before:
                    last, own, mine = before
                    half = len(own) // 2
                    edited = (own[:len(own) - half] + text[:half]).encode()
                    changed = bottom_k(edited, words)
                    out.append((last, len(own), hashlib.sha256(edited).hexdigest(), pack(mine), pack(changed),
                                resemblance(mine, changed), resemblance(mine, sketch)))
                before = None if copy else (row, text, sketch)
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 7, types)],
                names=["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
    return run


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                      rows_per_part: int = 2000) -> DataFrame:
    """Fingerprint each text and an edited one whose second half gives way to
    the beginning of the next document's (by descending id; after the last
    comes the first), and estimate how alike they are.

    Returns ``id_col``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.  Null texts
    count as empty, rows without an id come last, and rows that repeat an id
    follow each other by text.  An empty table gives no rows.
    """
    ids = docs.select(F.col(id_col).cast("long").alias("id"))
    rows, top = ids.agg(F.count("*"), F.max("id")).first()
    parts = max(1, min(rows // rows_per_part, 10_000))
    cuts = ids.agg(F.percentile_approx("id", [i / parts for i in range(1, parts)], 20 * parts)).first()[0] if parts > 1 else []
    firsts = sorted({*(cuts or []), np.iinfo(np.int64).min if top is None else top}, reverse=True)
    dealt = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
             .mapInArrow(_deal(firsts), "part long, copy boolean, id long, text binary"))
    return (dealt.repartition("part").sortWithinPartitions("part", "copy", F.desc_nulls_last("id"), "text")
            .mapInArrow(_compare(words), "id long, n_chars long, edited_sha256 string, fingerprint string, "
                                         "edited_fingerprint string, near_edited double, near_next double")
            .withColumnRenamed("id", id_col))
