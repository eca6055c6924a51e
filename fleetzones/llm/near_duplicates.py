"""Near-duplicate documents by MinHash.

Each text becomes a *fast similarity sketch*: in every round all its shingles
are thrown into random bins with random values, each bin keeping its least
value, and in later rounds into one given bin each, so every bin fills after
about ``t log t`` throws in all and the fraction of equal bins still estimates
resemblance with the usual concentration bounds.  Sketches that agree on a whole band
of bins make a candidate group; within each group the full shingle sets decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetzones.llm.graph import components
from fleetzones.llm.groups import sorted_groups
from fleetzones.llm.remembered import forget
from fleetzones.llm.shingles import mix, shingle_set
from fleetzones.llm.store import settled

_EMPTY = ~np.uint64(0)
#: Members compared in one go; larger groups are compared chunk against chunk.
CHUNK = 128


def sketch(shingles: np.ndarray, bins: int) -> np.ndarray:
    """The fast similarity sketch of a non-empty set of 64-bit hashes."""
    out = np.full(bins, _EMPTY)
    enough, done = int(bins * (np.log(bins) + 2)), 0
    while done < 2 * bins:
        take = min(max(1, -(-enough // len(shingles))), (bins if done < bins else 2 * bins) - done)
        rounds = np.arange(done, done + take, dtype=np.uint64)[:, None]
        thrown = mix(shingles[None, :] ^ mix((rounds + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)))
        # an earlier round always wins, so rounds can be thrown together
        value = (rounds << np.uint64(48)) | (thrown >> np.uint64(16))
        if done < bins:
            place = ((thrown & np.uint64(0xFFFFFFFF)) * np.uint64(bins)) >> np.uint64(32)
        else:
            place = np.broadcast_to(rounds - np.uint64(bins), thrown.shape)
        np.minimum.at(out, place.astype(np.intp).ravel(), value.ravel())
        done += take
        if out.max() != _EMPTY:
            break
    return out


def _sketches(words: int, bands: int, rows: int):
    salt = mix(np.arange(1, bands + 1, dtype=np.uint64))

    def run(batches):
        forget()
        for batch in batches:
            sizes, contents, keys, offsets = [], [], [], [0]
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                contents.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                if len(shingles):
                    bins = sketch(shingles, bands * rows).reshape(bands, rows)
                    key = salt.copy()
                    for i in range(rows):
                        key = mix(key ^ bins[:, i])
                    keys.append(key.view(np.int64))
                offsets.append(offsets[-1] + (bands if len(shingles) else 0))
            flat = np.concatenate(keys) if keys else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))],
                names=["id", "n_shingles", "content", "bands"])
    return run


def _shingle_sets(words: int):
    def run(batches):
        for batch in batches:
            sets = [shingle_set(t.as_py(), words).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sets, pa.binary()), *batch.columns[2:]],
                names=["id", "shingles", *batch.schema.names[2:]])
    return run


def _linked(sets: list[np.ndarray], side: np.ndarray, percent: int) -> np.ndarray:
    """For each set the least index it reaches over links inside the tile."""
    n = len(sets)
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), size)
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[place] > 1
    column = (np.cumsum(count > 1) - 1)[place[shared]]
    owner, order = owner[shared], np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n))
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (low, low + width))
        has = np.zeros((n, width), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        common += has @ has.T
    link = 100 * common >= percent * (size[:, None] + size[None, :] - common)
    if side.min() != side.max():
        link &= side[:, None] != side[None, :]
    np.fill_diagonal(link, True)
    label = np.arange(n)
    while True:
        least = np.where(link, label[None, :], n).min(axis=1)
        if (least == label).all():
            return label
        label = least


def _confirm(percent: int):
    def run(batches):
        for tile in sorted_groups(batches, "tile"):
            ids, sides = tile["id"].to_numpy(), tile["chunk"].to_numpy()
            order = np.argsort(ids, kind="stable")
            ids = ids[order]
            sets = [np.frombuffer(s.as_py(), np.uint64) for s in tile["shingles"]]
            label = _linked([sets[i] for i in order], sides[order], percent)
            tied = label != np.arange(len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(ids[label[tied]])], names=["a", "b"])
    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    percent: int = 80, bands: int = 50, rows: int = 8) -> DataFrame:
    """Group documents whose sets of lower-cased word shingles resemble each
    other by at least ``percent`` (intersection over union, exactly).

    Returns per input row ``id_col``, ``n_shingles``, ``component_id`` (the
    least id reachable over links) and ``kept`` (whether it is that one).

    Texts without words, null texts and rows without an id are linked with
    nothing.  Rows that repeat an id count as one document.  Other columns of
    the input are ignored.

    A linked pair is missed only if no band agrees: with 50 bands of 8 bins
    that is one pair in 10,000 at a resemblance of 0.8, and none in practice
    at 0.85; links through a third document make up for most of those.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    sketches = settled(texts.mapInArrow(_sketches(shingle_words, bands, rows),
                                        "id long, n_shingles long, content binary, bands array<long>"))
    # equal sets are one class, stood for by its least id
    classes = settled(sketches.where("id is not null and content is not null").groupBy("content")
                      .agg(F.min("id").alias("id"), F.first("bands").alias("bands")))
    buckets = classes.select("id", F.explode("bands").alias("band"))
    leaders = (buckets.groupBy("band").agg(F.min("id").alias("leader"), F.max("id").alias("last"))
               .where("leader != last").select("band", "leader"))
    candidates = components(buckets.join(leaders, "band").select(F.col("id").alias("a"), F.col("leader").alias("b")))
    sizes = candidates.groupBy("component").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    members = (candidates.join(sizes, "component")
               .select(F.col("node").alias("id"), "component", "chunks",
                       F.expr("cast(pmod(xxhash64(node), chunks) as int)").alias("chunk")))
    schema = "id long, shingles binary, component long, chunks int, chunk int"
    tiles = (texts.join(members, "id").mapInArrow(_shingle_sets(shingle_words), schema)
             .withColumn("other", F.explode(F.expr("sequence(0, chunks - 1)")))
             .select("id", "shingles", "chunk",
                     F.xxhash64("component", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("tile")))
    links = tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(_confirm(percent), "a long, b long")
    found = components(links)
    classes = (classes.select("content", F.col("id").alias("node")).join(found, "node", "left")
               .select("content", F.coalesce("component", "node").alias("component")))
    component = F.coalesce("component", "id")
    return (sketches.select("id", "n_shingles", "content").join(classes, "content", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.col("id").eqNullSafe(component).alias("kept")))
