"""Near-duplicate embeddings by sorted projection passes.

In every pass each vector gets a 64-bit code, the signs of its products with 64
random directions, and the codes are put in order.  Vectors at a small angle
mostly share their first bits and so come close together; they are compared
within windows of that order.  A pair that one pass separates meets in another.

Equal vectors are compared once and carry their number.  Where a dense group shares
more leading bits than chance allows and overflows its window, the windows it fills
are also compared two by two, each pair as a tile of its own, so no group is too
large to be seen whole and no task receives more than two windows at once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetzones.llm.graph import components
from fleetzones.llm.groups import sorted_groups
from fleetzones.llm.store import settled

#: Vectors compared in one window.
WINDOW = 2048


def passes_needed(rows: int, window: int, cosine: float, missed: float, depth: int = 0) -> int:
    """Passes after which at most the share ``missed`` of pairs at ``cosine``
    has never met, where pairs in the densest windows must share ``depth`` bits."""
    if rows <= window:
        return 1
    same_bit = 1 - math.acos(cosine) / math.pi
    meet = 0.9 * same_bit ** max(depth, math.log2(rows / window))
    return max(2, math.ceil(math.log(missed) / math.log(1 - meet)))


def _usable(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Positions and unit vectors of the rows that have a direction."""
    at, rows = [], []
    for i, vector in enumerate(column):
        values = vector.values if vector.is_valid else None
        if values is not None and len(values) and not values.null_count:
            v = values.to_numpy(zero_copy_only=False).astype(np.float64)
            top = np.abs(v).max()
            if np.isfinite(top) and top > 0:
                at.append(i)
                rows.append(v / top)
    unit = [v / np.linalg.norm(v) for v in rows]
    return np.array(at, np.int64), unit


def _codes(unit: list[np.ndarray], passes: int) -> np.ndarray:
    """An int64 code for each vector and pass."""
    out = np.empty((len(unit), passes), np.int64)
    sizes = np.array([len(v) for v in unit])
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        block = np.stack([unit[i] for i in rows])
        for p in range(passes):
            directions = np.random.default_rng([p, int(size)]).standard_normal((size, 64))
            bits = np.packbits(block @ directions > 0, axis=1)
            out[rows, p] = bits.view(">u8").astype(np.uint64).ravel().view(np.int64)
    return out


def _coded(passes: int):
    def run(batches):
        for batch in batches:
            at, unit = _usable(batch.column(1))
            codes = _codes(unit, passes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.tile(np.arange(passes, dtype=np.int32), len(at))), pa.array(codes.ravel())],
                names=["pass", "code"])
    return run


def _depth(cuts: list[np.ndarray], bits: int) -> int:
    """Leading bits that the cuts around a window share at most; from ``bits``
    on, windows are joined to runs."""
    shared = [64 - int((c[1:] ^ c[:-1]).view(np.uint64).min()).bit_length() for c in cuts if len(c) > 1]
    return min(bits, max(shared, default=0))


def _dense_runs(cuts: np.ndarray, bits: int) -> np.ndarray:
    """For each window between ``cuts`` the first one of its run: neighbours
    belong together if the codes around their cut fill a window alone."""
    first = np.arange(len(cuts) + 1)
    lead = cuts.view(np.uint64) >> np.uint64(64 - bits)
    for k in range(len(cuts)):
        if (k and lead[k] == lead[k - 1]) or (k + 1 < len(cuts) and lead[k] == lead[k + 1]):
            first[k + 1] = first[k]
    return first


def _tiles(window: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tiles of vectors in these windows, one for each window of the run:
    the vector's position, and the tile's lower and upper window."""
    start = runs[window]
    copies = np.searchsorted(runs, start, "right") - start
    row = np.repeat(np.arange(len(window)), copies)
    other = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies) + start[row]
    return row, np.minimum(window[row], other), np.maximum(window[row], other)


def _dealt(cuts: list[np.ndarray], runs: list[np.ndarray]):
    """Send each vector to the tiles of its window in every pass; in a tile of
    two windows those of the upper one are guests."""
    passes = len(cuts)

    def run(batches):
        for batch in batches:
            at, unit = _usable(batch.column(1))
            ids, least, weight = (batch.column(c).to_numpy(zero_copy_only=False)[at] for c in (0, 2, 3))
            codes = _codes(unit, passes)
            window = np.stack([np.searchsorted(c, codes[:, p], "right") for p, c in enumerate(cuts)], 1)
            start = np.stack([r[window[:, p]] for p, r in enumerate(runs)], 1)
            met = [s.tobytes() for s in start.astype(np.int32)]
            packed = [v.tobytes() for v in unit]
            for p in range(passes):
                rows, lows, highs = _tiles(window[:, p], runs[p])
                for k in range(0, len(rows), 4096):
                    row, low, high = rows[k:k + 4096], lows[k:k + 4096], highs[k:k + 4096]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array((p << 48) + (low << 24) + high), pa.array(window[row, p] > low), pa.array(ids[row]),
                         pa.array(least[row]), pa.array(weight[row]), pa.array([met[i] for i in row], pa.binary()),
                         pa.array([packed[i] for i in row], pa.binary())],
                        names=["tile", "guest", "id", "least", "weight", "met", "vector"])
    return run


def _links(cosine: float):
    """The links of a tile that no earlier pass has shown: how many each
    vector has, and one vector that it hangs together with."""
    def run(batches):
        for tile in sorted_groups(batches, "tile"):
            key = tile["tile"][0].as_py()
            p, single = key >> 48, (key >> 24) & 0xFFFFFF == key & 0xFFFFFF
            guest, ids, ends, weight = (tile[c].to_numpy() for c in ("guest", "id", "least", "weight"))
            met = np.stack([np.frombuffer(m.as_py(), np.int32) for m in tile["met"]])
            vectors = [np.frombuffer(v.as_py(), np.float64) for v in tile["vector"]]
            sizes = np.array([len(v) for v in vectors])
            count, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
            pairs = [np.empty((2, 0), np.int32)]
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                own, others = rows[~guest[rows]], rows if single else rows[guest[rows]]
                block = np.stack([vectors[i] for i in others]).T if len(others) else np.empty((size, 0))
                for low in range(0, len(own), 256):
                    some = own[low:low + 256]
                    a, b = np.nonzero(np.stack([vectors[i] for i in some]) @ block >= cosine)
                    a, b = some[a], others[b]
                    new = a < b if single else np.ones(len(a), bool)
                    for q in range(p):
                        new &= met[a, q] != met[b, q]
                    a, b = a[new], b[new]
                    count += np.bincount(a, weight[b], len(ids)).astype(np.int64)
                    count += np.bincount(b, weight[a], len(ids)).astype(np.int64)
                    pairs.append(np.stack([a, b]).astype(np.int32))
            a, b = np.concatenate(pairs, axis=1)
            while len(a):
                least = np.minimum(label[a], label[b])
                if (least == label[a]).all() and (least == label[b]).all():
                    break
                np.minimum.at(label, a, least)
                np.minimum.at(label, b, least)
            some = count > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[some]), pa.array(count[some]), pa.array(ends[some]), pa.array(ends[label[some]])],
                names=["id", "links", "least", "with"])
    return run


def _contents(batches):
    """A digest of each vector's direction, null without one."""
    for batch in batches:
        at, unit = _usable(batch.column(1))
        digests = np.full(batch.num_rows, None, object)
        digests[at] = [xxhash.xxh3_128_digest((v + 0.0).tobytes()) for v in unit]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.binary())], names=["id", "vector", "content"])


def _measured_cuts(known: DataFrame, passes: int, parts: int) -> list[np.ndarray]:
    """For each pass the codes that cut its order into ``parts`` even windows."""
    cuts = [np.empty(0, np.int64)] * passes
    shares = [i / parts for i in range(1, parts)]
    for p, found in (known.mapInArrow(_coded(passes), "pass int, code long").groupBy("pass")
                     .agg(F.percentile_approx("code", shares, 10 * parts)).collect()):
        cuts[p] = np.unique(np.array(found, np.int64))
    return cuts


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9,
                 window: int = WINDOW, missed: float = 0.001) -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least ``cosine``.

    Returns per row ``id_col``, ``n_links`` (vectors linked directly),
    ``component_id`` (the least id reachable over links) and ``kept`` (whether
    it is that one).  Of the pairs exactly at ``cosine`` the share ``missed``
    may stay unseen; closer ones are seen more surely.

    Vectors that are null, empty or zero or hold a null or non-finite component
    link with nothing, nor do vectors of different lengths or rows without an
    id.  Rows that repeat an id are compared like others and report the sum of
    their links.
    """
    given = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = settled(given.mapInArrow(_contents, "id long, vector array<double>, content binary"))
    # equal vectors are one class, stood for by its least id
    classes = settled(rows.where("id is not null and content is not null").groupBy("content")
                      .agg(F.min("id").alias("least"), F.first("vector").alias("vector"), F.count("*").alias("weight"))
                      .withColumn("id", F.monotonically_increasing_id()))
    known = classes.select("id", "vector", "least", "weight")
    total = known.count()
    passes = passes_needed(total, window, cosine, missed)
    parts = -(-total // window)
    cuts = [np.empty(0, np.int64)] * passes
    # windows four times as dense as the average form runs, so no pair must share more bits than this to meet
    bits = min(64, math.ceil(math.log2(max(parts, 2))) + 2)
    if parts > 1:
        cuts = _measured_cuts(known, passes, parts)
        needed = passes_needed(total, window, cosine, missed, _depth(cuts, bits))
        if needed > passes:
            cuts = _measured_cuts(known, needed, parts)
    tiles = known.mapInArrow(_dealt(cuts, [_dense_runs(c, bits) for c in cuts]),
                             "tile long, guest boolean, id long, least long, weight long, met binary, vector binary")
    links = settled(tiles.repartition("tile").sortWithinPartitions("tile")
                    .mapInArrow(_links(cosine), "id long, links long, least long, with long"))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    members = (rows.join(classes.where("weight > 1").select("content", "least"), "content")
               .where("id != least").select(F.col("id").alias("a"), F.col("least").alias("b")))
    groups = components(links.select(F.col("least").alias("a"), F.col("with").alias("b")).union(members))
    found = (classes.join(counts, "id", "left")
             .select("content", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links")))
    summed = (rows.where("id is not null").select("id", "content").join(found, "content").groupBy(F.col("id").alias("node"))
              .agg(F.sum("links").alias("n_links")))
    component = F.coalesce("component", "id")
    return (rows.select("id").join(summed.join(groups, "node", "left"), F.col("id") == F.col("node"), "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")))
