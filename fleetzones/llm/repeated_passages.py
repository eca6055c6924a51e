"""Removal of word passages that occur more than once in a corpus.

Every window of ``window`` consecutive words has a minimiser, the least hash
among its runs of ``seed`` words.  Neighbouring windows mostly share it, so they
travel together as one string (a super-k-mer) to the bucket of that minimiser,
where sorting the windows of all strings shows exactly which ones repeat.  Equal
windows have equal minimisers, so no repeat is split between buckets.

Two steps keep the shuffle small and even.  Minimisers are counted first, and
only strings whose minimiser occurs again are sent.  Where one occurs very often
(a passage shared by a large part of the corpus), its strings stay where they are.
Each batch of them sends the hashes of its distinct windows, in blocks by hash
range, and learns which of them other batches hold too, so no bucket grows with
the passage.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetzones.llm.groups import sorted_groups
from fleetzones.llm.remembered import forget
from fleetzones.llm.shingles import mix, runs, word_hashes
from fleetzones.llm.store import settled, written

#: Occurrences from which on a minimiser's strings are compared by window hashes.
CROWDED = 400
#: Windows of crowded minimisers whose hashes one task compares.
BLOCK = 1 << 17


def _super_kmers(hashes: np.ndarray, window: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(minimiser, first window, window count) of every run of windows that
    share a minimiser, and the seeds' hashes."""
    seeds = runs(hashes, seed)
    least = sliding_window_view(seeds, window - seed + 1).min(axis=1)
    first = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
    return least[first], first, np.diff(np.append(first, len(least)))


def _minimisers(window: int, seed: int):
    def run(batches):
        forget()
        for batch in batches:
            ids, keys, weights = [], [], []
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                hashes = word_hashes(text.as_py())
                if len(hashes) < window:
                    continue
                found = _super_kmers(hashes, window, seed)[0]
                seeds = np.sort(runs(hashes, seed))
                twice = seeds[1:][seeds[1:] == seeds[:-1]]  # such a string may repeat a window within itself
                ids.append(np.full(len(found), row, np.int64))
                keys.append(found)
                weights.append(1 + np.isin(found, twice).astype(np.int64))
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(ids)), pa.array(np.concatenate(keys).view(np.int64)),
                     pa.array(np.concatenate(weights))], names=["row", "minimiser", "times"])
    return run


_SECOND = np.uint64(0x9E3779B97F4A7C15)


def _wide_runs(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of every run of words, 128 bits together."""
    return runs(hashes, length), runs(mix(hashes ^ _SECOND), length)


def _strings(window: int, seed: int):
    """The super-k-mers of the minimisers listed with each text."""
    def run(batches):
        for batch in batches:
            out: list[tuple] = []
            for row, text, wanted, crowded in zip(*(c.to_pylist() for c in batch.columns)):
                words = text.split()
                keys, first, count = _super_kmers(word_hashes(text), window, seed)
                keys = keys.view(np.int64)
                at = np.flatnonzero(np.isin(keys, np.array(wanted, np.int64)))
                crowd = np.isin(keys[at], np.array(crowded, np.int64))
                for key, begin, n, many in zip(keys[at].tolist(), first[at].tolist(), count[at].tolist(), crowd.tolist()):
                    out.append((row, begin, n, None if many else key, b" ".join(words[begin:begin + n + window - 1])))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, types)],
                                             names=["row", "start", "windows", "minimiser", "string"])
    return run


def _windows(strings: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """The two hashes of every window of every string."""
    hashes = word_hashes(b" ".join(strings))
    words = np.fromiter((s.count(b" ") + 1 for s in strings), np.int64, len(strings))
    count, first = words - window + 1, np.cumsum(words) - words
    at = np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count)
    high, low = _wide_runs(hashes, window)
    return high[at], low[at]


def _sorted_pairs(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts hash pairs, and which of them equal the one before."""
    order = np.lexsort((low, high))
    high, low = high[order], low[order]
    same = np.zeros(len(order), bool)
    same[1:] = (high[1:] == high[:-1]) & (low[1:] == low[:-1])
    return order, same


def _occur_again(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Which hash pairs occur more than once."""
    order, same = _sorted_pairs(high, low)
    again = np.zeros(len(order), bool)
    again[order] = same | np.append(same[1:], False)
    return again


def _spans(again: np.ndarray, row: np.ndarray, start: np.ndarray, count: np.ndarray, window: int) -> pa.RecordBatch:
    """The words covered by each run of marked windows, given the row, first
    window and number of windows of each string."""
    owner = np.repeat(np.arange(len(count)), count)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + start[owner]
    hit = np.flatnonzero(again)
    opens = np.ones(len(hit), bool)
    opens[1:] = (hit[1:] != hit[:-1] + 1) | (owner[hit[1:]] != owner[hit[:-1]])
    begins, ends = hit[opens], hit[np.append(opens[1:], True)] if len(hit) else hit
    return pa.RecordBatch.from_arrays(
        [pa.array(row[owner[begins]]), pa.array(at[begins]), pa.array(at[ends] + window)], names=["row", "begin", "end"])


def _repeats_in_buckets(window: int):
    """Sort the windows of whole buckets; return the runs of those that occur
    more than once, as word spans."""
    def repeats(table: pa.Table) -> pa.RecordBatch:
        again = _occur_again(*_windows(table["string"].to_pylist(), window))
        return _spans(again, *(table[c].to_numpy() for c in ("row", "start", "windows")), window)

    def run(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            keys = table["minimiser"].to_numpy()
            last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if last:  # the last bucket may go on in the next batch
                yield repeats(table.slice(0, last))
            held = table.slice(last)
        if held is not None and held.num_rows:
            yield repeats(held)
    return run


def _hash_blocks(window: int, blocks: int):
    """For each batch of strings, a row that says where its windows lie
    (``block`` null) and one for each block of its distinct windows' hashes."""
    names = ["batch", "block", "high", "low", "row", "start", "windows", "which", "twice"]
    types = [pa.int64(), pa.int32(), *[pa.binary()] * 7]

    def run(batches):
        for number, batch in enumerate(b for b in batches if b.num_rows):
            name = (TaskContext.get().partitionId() << 32) + number
            high, low = _windows(batch.column(3).to_pylist(), window)
            order, same = _sorted_pairs(high, low)
            which = np.empty(len(order), np.int64)
            which[order] = np.cumsum(~same) - 1
            high, low = high[order][~same], low[order][~same]
            twice = np.bincount(which) > 1
            out = [(name, None, None, None, *(c.to_numpy().tobytes() for c in batch.columns[:3]), which.tobytes(), twice.tobytes())]
            block = ((high >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
            cuts = np.searchsorted(block, np.arange(blocks + 1))
            out += [(name, i, high[a:b].tobytes(), low[a:b].tobytes(), *[None] * 5)
                    for i, (a, b) in enumerate(zip(cuts.tolist(), cuts[1:].tolist())) if a < b]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)
    return run


def _found_elsewhere(batches):
    """Which hashes of a block several batches hold, for each of these batches."""
    for table in sorted_groups(batches, "block"):
        parts = [np.frombuffer(part, np.uint64) for part in table["high"].to_pylist()]
        again = _occur_again(np.concatenate(parts), np.frombuffer(b"".join(table["low"].to_pylist()), np.uint64))
        masks = [m.tobytes() for m in np.split(again, np.cumsum([len(p) for p in parts])[:-1])]
        yield pa.RecordBatch.from_arrays([table["batch"].combine_chunks(), table["block"].combine_chunks(), pa.array(masks, pa.binary())],
                                         names=["batch", "block", "again"])


def _repeats_in_batches(window: int):
    """Word spans of the windows that occur again in their own batch or another."""
    def run(batches):
        for batch in batches:
            for *places, which, twice, masks in zip(*(c.to_pylist() for c in batch.columns)):
                again = np.frombuffer(twice, bool) | np.frombuffer(b"".join(m["again"] for m in masks), bool)
                yield _spans(again[np.frombuffer(which, np.int64)], *(np.frombuffer(p, np.int64) for p in places), window)
    return run


def _cut(batches):
    """Drop the words inside the spans given with each text; a text without
    spans stays as it is."""
    for batch in batches:
        total, removed, kept = [], [], []
        for text, begin, end in zip(*(c.to_pylist() for c in batch.columns[1:4])):
            words = (text or b"").split()
            total.append(len(words))
            if not begin:
                removed.append(0)
                kept.append(text)
                continue
            edge = np.zeros(len(words) + 1, np.int64)
            np.add.at(edge, begin, 1)
            np.add.at(edge, end, -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(edge)[:-1] == 0)]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(kept, pa.binary()), *batch.columns[4:]],
            names=["row", "n_words", "n_removed", "kept", *batch.schema.names[4:]])


def repeated_spans(texts: DataFrame, window: int = 35, seed: int = 8, crowded: int = CROWDED) -> DataFrame:
    """``row``, ``begin`` and ``end``: word spans of ``texts``
    (``row`` long, ``text`` binary) covered by windows that also start elsewhere."""
    found = texts.where("row is not null").mapInArrow(_minimisers(window, seed), "row long, minimiser long, times long")
    again = (found.groupBy("minimiser").agg(F.sum("times").alias("times")).where("times > 1")
             .select("minimiser", (F.col("times") > crowded).alias("crowded")))
    wanted = (found.select("row", "minimiser").join(again, "minimiser").groupBy("row")
              .agg(F.collect_set("minimiser").alias("wanted"),
                   F.collect_set(F.when(F.col("crowded"), F.col("minimiser"))).alias("crowded")))
    sent = written(texts.join(wanted, "row").select("row", "text", "wanted", "crowded").mapInArrow(
        _strings(window, seed), "row long, start long, windows long, minimiser long, string binary"))

    span = "row long, begin long, end long"
    calm = sent.where("minimiser is not null").select("row", "start", "windows", "minimiser", "string")
    spans = calm.repartition("minimiser").sortWithinPartitions("minimiser").mapInArrow(_repeats_in_buckets(window), span)

    crowd = sent.where("minimiser is null")
    blocks = 1 + (crowd.agg(F.sum("windows")).first()[0] or 0) // BLOCK
    hashed = written(crowd.select("row", "start", "windows", "string").mapInArrow(
        _hash_blocks(window, blocks), "batch long, block int, high binary, low binary, row binary, start binary, "
                                      "windows binary, which binary, twice binary"))
    masks = (hashed.where("block is not null").select("batch", "block", "high", "low")
             .repartition("block").sortWithinPartitions("block")
             .mapInArrow(_found_elsewhere, "batch long, block int, again binary")
             .groupBy("batch").agg(F.array_sort(F.collect_list(F.struct("block", "again"))).alias("masks")))
    crowded_spans = (hashed.where("block is null").join(masks, "batch")
                     .select("row", "start", "windows", "which", "twice", "masks").mapInArrow(_repeats_in_batches(window), span))
    return spans.union(crowded_spans)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """Remove every word covered by a window of ``window`` words whose exact
    word sequence also starts elsewhere in the corpus, the same text included.

    Returns the input's columns with ``text_col`` replaced by the words kept,
    joined by one space (unchanged where nothing goes), and ``n_words`` and
    ``n_removed``; columns of those names in the input are replaced.

    Null and short texts lose nothing; a null text stays null.  Rows without an
    id are returned as they are and not compared.  Rows that repeat an id must
    hold the same text; each of them is cut alike.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("row"), F.col(text_col).cast("binary").alias("text"))
    single = settled(repeated_spans(texts, window))
    spans = single.groupBy("row").agg(F.collect_list("begin").alias("begin"), F.collect_list("end").alias("end"))
    rest = [c for c in docs.columns if c not in (text_col, "n_words", "n_removed")]
    packed = docs.select(F.col(id_col).cast("long").alias("row"), F.col(text_col).cast("binary").alias("text"),
                         F.struct(*(F.col(c) for c in rest)).alias("rest"))
    joined = packed.join(spans, "row", "left").select("row", "text", "begin", "end", "rest")
    fields = joined.schema["rest"].dataType.simpleString()
    cut = joined.mapInArrow(_cut, f"row long, n_words long, n_removed long, kept binary, rest {fields}")
    out = {c: F.col(f"rest.`{c}`") for c in rest} | {text_col: F.col("kept").cast("string")}
    order = [c for c in docs.columns if c in out]
    return cut.select(*(out[c].alias(c) for c in order), "n_words", "n_removed")


def _digest(text: bytes | None) -> str:
    return hashlib.sha256(b" ".join((text or b"").split())).hexdigest()


def kept_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """What ``remove_repeats`` leaves of each text, as counts and the SHA-256 of
    the kept words joined by one space."""
    left = remove_repeats(docs.select(id_col, text_col), id_col, text_col, window)

    def digest(batches):
        for batch in batches:
            sums = [_digest(t) for t in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums)],
                                             names=[id_col, "n_words", "n_removed", "kept_sha256"])

    return (left.select(F.col(id_col).cast("long"), "n_words", "n_removed", F.col(text_col).cast("binary"))
            .mapInArrow(digest, f"`{id_col}` long, n_words long, n_removed long, kept_sha256 string"))
