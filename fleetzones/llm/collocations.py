"""Words that stand together more often than they stand apart.

Phrases form a weighted de Bruijn graph: its edges are runs of four words, its nodes
the three that neighbouring edges share.  Only edges are counted.  What flows
out of a node, and the pieces that end there, add up to the node's own count, and in
the same way to those of two words and of one.  A node whose flow (nearly) all
runs along one edge lies on an unbranched path and is compacted into that edge.

A phrase can't occur more often than any part of it.  So runs are cut where a part of
them is too rare for a phrase to span it, and few edges are left to count.  A
bitmap of fixed size tells which are frequent; two runs that share a bit only cost a
needless edge, never a count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetzones.llm.batches import bounded
from fleetzones.llm.groups import sorted_groups
from fleetzones.llm.shingles import mix, span_hashes
from fleetzones.llm.store import written
from fleetzones.operators.sizing import maybe_broadcast

#: Words in an edge, the longest phrase.
LONGEST = 4
#: Bits of the bitmap of frequent runs, and how many of them Spark gathers in one value.
BITS, CHUNK = 1 << 27, 1 << 15
#: Further bits of its hash that a run is counted by; runs that share all only look more frequent.
SPARE = 5
#: Runs that a task sorts together before it sends their counts on.
TOGETHER = 1 << 21
#: Bytes of text whose runs are counted together.
BLOCK = 1 << 20
#: Scores are whole numbers of this part.
PARTS = 2_000_000

_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)] = 2


class Words:
    """The words of some texts of one language: their bytes with one space behind
    each, and which are in one piece with the next."""

    def __init__(self, lang: str, texts: list[bytes | None]) -> None:
        data = np.frombuffer((b"\n".join(t or b"" for t in texts) + b"\n").lower(), np.uint8)
        kind = _KIND[data]
        edge = np.flatnonzero(np.diff(np.concatenate(([True], kind > 0))))
        start, end = edge[::2], edge[1::2]
        self.lang = lang
        self.hashes = span_hashes(data, start, end)
        self.at = np.concatenate(([0], np.cumsum(end - start + 1)))
        inside = kind == 0
        inside[end] = True
        self.bytes = np.where(kind, np.uint8(32), data)[inside]
        piece = np.cumsum(kind == 2)[start]
        self.joined = np.append(piece[1:] == piece[:-1], False)[:len(start)]

    def runs(self, frequent: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length up to ``longest``: a hash of the run from each word on, in this
        language, and whether it lies in one piece and has only frequent parts."""
        seed = np.frombuffer(self.lang.encode().ljust(8, b"\0"), np.uint8)
        key = mix(self.hashes + span_hashes(seed, np.array([0]), np.array([len(seed)])))
        may = np.ones(len(key), bool)
        yield key, may
        for i in range(1, longest):
            on = may & _has(frequent, key)
            may = on & np.roll(on, -1) & self.joined
            key = mix(key ^ np.roll(self.hashes, -i))
            yield key, may

    def texts(self, first: np.ndarray, length: np.ndarray) -> pa.Array:
        """The phrases of ``length`` words from each ``first`` word on."""
        begin, end = self.at[first], self.at[first + length] - 1
        offsets = np.concatenate(([0], np.cumsum(end - begin)))
        taken = self.bytes[np.repeat(begin - offsets[:-1], end - begin) + np.arange(offsets[-1])]
        return pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(taken))


def _blocks(batches) -> Iterator[Words]:
    for batch in bounded(batches, "text", BLOCK):
        for lang in batch.column(1).unique().to_pylist():
            words = Words(lang, batch.column(0).filter(pc.equal(batch.column(1), lang)).to_pylist())
            if len(words.hashes):
                yield words


def _has(bitmap: np.ndarray, key: np.ndarray) -> np.ndarray:
    bit = key & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _count_runs(shared, length: int, least: int):
    """How often each run of ``length`` words occurs, packed in a row for each chunk of
    the bitmap: the runs in order, as ``low`` and ``high`` part of their place in the
    chunk, and ``n``, which needs to tell no more than ``least``."""
    def packed(runs):
        runs, n = np.unique(runs, return_counts=True)
        chunk, first = np.unique(runs // (CHUNK << SPARE), return_index=True)
        edges = np.append(first, len(runs))
        columns = [runs.astype(np.uint16), (runs % (CHUNK << SPARE) >> 16).astype(np.uint8),
                   np.minimum(n, least).astype(np.min_scalar_type(least))]
        return pa.RecordBatch.from_arrays(
            [pa.array(chunk.astype(np.int32)), *(pa.Array.from_buffers(pa.binary(), len(chunk), [
                None, pa.py_buffer((edges * c.itemsize).astype(np.int32)), pa.py_buffer(c)]) for c in columns)],
            names=["chunk", "low", "high", "n"])

    def run(batches):
        held, size = [], 0
        for words in _blocks(batches):
            *_, (key, may) = words.runs(shared.value, length)
            bit = key[may] & np.uint64(8 * len(shared.value) - 1)
            held.append((bit << np.uint64(SPARE) | key[may] >> np.uint64(64 - SPARE)).astype(np.uint32))
            size += len(bit)
            if size >= TOGETHER:
                yield packed(np.concatenate(held))
                held, size = [], 0
        if size:
            yield packed(np.concatenate(held))
    return run


def _frequent_bits(least: int):
    """The bits of each chunk whose runs occur at least ``least`` times."""
    def run(batches):
        for table in sorted_groups(batches, "chunk"):
            low, high, n = (np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in (
                ("low", np.uint16), ("high", np.uint8), ("n", np.min_scalar_type(least))))
            runs, place = np.unique(high.astype(np.uint32) << 16 | low, return_inverse=True)
            bits = np.zeros(CHUNK, bool)
            bits[runs[np.bincount(place, n) >= least] >> SPARE] = True
            yield pa.RecordBatch.from_arrays([table["chunk"].combine_chunks()[:1], pa.array([np.packbits(bits, bitorder="little").tobytes()])],
                                             names=["chunk", "bits"])
    return run


def _frequent_runs(texts: DataFrame, least: int) -> np.ndarray:
    """A bitmap with the bit of every run of up to ``LONGEST`` words that occurs at
    least ``least`` times.  Each length counts only runs whose parts are frequent."""
    bitmap = np.zeros((BITS // CHUNK, CHUNK // 8), np.uint8)
    for length in range(1, LONGEST + 1):
        shared = texts.sparkSession.sparkContext.broadcast(bitmap.ravel())
        chunks = (texts.mapInArrow(_count_runs(shared, length, least), "chunk int, low binary, high binary, n binary")
                  .repartition("chunk").sortWithinPartitions("chunk").mapInArrow(_frequent_bits(least), "chunk int, bits binary"))
        for row in chunks.collect():  # at most BITS / CHUNK rows
            bitmap[row.chunk] |= np.frombuffer(row.bits, np.uint8)
    return bitmap.ravel()


def _count_edges(shared):
    """The run of up to ``LONGEST`` words from each word on, cut at the end of its
    piece and where a part is rare.  Rare words are counted together, as no words."""
    def run(batches):
        for words in _blocks(batches):
            length, edge = np.zeros(len(words.hashes), np.int64), np.zeros(len(words.hashes), np.uint64)
            for size, (key, may) in enumerate(words.runs(shared.value, LONGEST), 1):
                on = may & _has(shared.value, key)
                length[on], edge[on] = size, key[on]
            some = np.flatnonzero(length)
            _, first, n = np.unique(edge[some], return_index=True, return_counts=True)
            first = some[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array([words.lang] * (len(first) + 1)),
                 pa.concat_arrays([words.texts(first, length[first]), pa.array([""])]),
                 pa.array(np.append(length[first], 0), pa.int32()), pa.array(np.append(n, len(length) - len(some)))],
                names=["lang", "phrase", "words", "n"])
    return run


def _part(phrase: str, begin: int, words: int) -> Column:
    """``words`` words of a phrase, from the one at ``begin`` on."""
    head = F.substring_index(phrase, " ", begin + words)
    return F.substring_index(head, " ", -words) if begin else head


def phrase_counts(texts: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n`` of every phrase of up to ``LONGEST``
    words that occurs at least ``least`` times.  Rows of fewer than two words, the empty
    phrase for rare ones among them, add up to all words of a language."""
    shared = texts.sparkSession.sparkContext.broadcast(_frequent_runs(texts, least))
    keys = ["lang", "phrase", "words"]
    edges = (texts.mapInArrow(_count_edges(shared), "lang string, phrase string, words int, n long")
             .groupBy(*keys).agg(F.sum("n").alias("n")))
    # a node's count: all edges that leave it and the runs that end in it
    nodes = F.array(F.struct("phrase", "words"), *(
        F.when(F.col("words") > k, F.struct(_part("phrase", 0, k).alias("phrase"), F.lit(k).alias("words"))) for k in range(1, LONGEST)))
    counts = (edges.select("lang", "n", F.explode(F.array_compact(nodes)).alias("node"))
              .select("lang", "node.*", "n").groupBy(*keys).agg(F.sum("n").alias("n")))
    return written(counts.where((F.col("n") >= least) | (F.col("words") < 2)))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30,
                 absorbed: int = 80, top: int | None = 2000) -> DataFrame:
    """The phrases of two to four words that hold together best, by language.

    Texts are lower-cased (A-Z only) and cut into pieces at punctuation and line
    ends; words are what spaces and tabs separate.  A phrase occurs at least
    ``least`` times.  It is left out where a longer one that holds it occurs
    ``absorbed`` % as often or more.  Null texts are empty, a null language is ``und``.

    Returns ``lang``, ``rank`` (from 1, at most ``top``), ``phrase``, ``a`` (how often it
    occurs), ``l`` and ``r`` (the same of its two parts, cut where they hold together
    least), ``n`` (words of the language) and ``score``, ``PARTS`` * a / (l + r).
    """
    texts = docs.select(F.col(text_col).cast("binary").alias("text"),
                        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"))
    counts = phrase_counts(texts, least)
    totals = counts.where("words < 2").groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = counts.where((F.col("n") >= least) & (F.col("words") > 0))
    held = [F.when(F.col("words") == size, F.array(*(_part("phrase", i, n) for n in range(2, size) for i in range(size - n + 1))))
            for size in range(3, LONGEST + 1)]
    longer = (frequent.select("lang", F.explode(F.coalesce(*held)).alias("phrase"), F.col("n").alias("most"))
              .groupBy("lang", "phrase").agg(F.max("most").alias("most")))
    left = (frequent.where("words > 1").join(longer, ["lang", "phrase"], "left")
            .where(F.col("most").isNull() | (100 * F.col("most") < absorbed * F.col("n"))))

    cuts = F.array(*(F.when(F.col("words") > k, F.struct(
        F.lit(k).alias("cut"), _part("phrase", 0, k).alias("first"), F.expr(f"substring_index(phrase, ' ', {k} - words)").alias("rest")))
        for k in range(1, LONGEST)))
    parts = left.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.array_compact(cuts)).alias("c"))
    parts = parts.select("lang", "phrase", "a", "c.*")
    sizes = maybe_broadcast(frequent.select("lang", "phrase", "n"))
    for side, size in (("first", "l"), ("rest", "r")):
        parts = parts.join(sizes.select("lang", F.col("phrase").alias(side), F.col("n").alias(size)), ["lang", side])
    score = F.expr(f"cast({PARTS} as decimal(10,0)) * cast(a as decimal(19,0)) div cast(l + r as decimal(20,0))")
    best = parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("b"))
    ranked = best.select("lang", "phrase", "a", "b.l", "b.r", "b.score").withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
