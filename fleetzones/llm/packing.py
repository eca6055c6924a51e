"""Packing of tokenised documents into training sequences of a fixed length.

Sum-of-squares packing: a piece goes where the sum, over all residual gaps, of
the squared number of open sequences with that gap becomes smallest.  That keeps
the gaps diverse, so that later pieces find one that fits.  Pieces are placed
from long to short, which leaves the short ones to fill what is left.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetzones.llm.groups import sorted_groups
from fleetzones.llm.store import settled
from fleetzones.llm.tokens import read_definition, word_encoder

#: Pieces packed together in one group.
GROUP = 8192


def sum_of_squares(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The bin and the offset in it for each length, in the order given."""
    gaps = np.zeros(capacity + 1)  # open bins by residual gap
    after = gaps.copy()            # the same, but for full bins, which cost nothing
    after[0] = -0.5
    bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    made, places, offsets = 0, [], []
    for length in lengths:
        change = np.where(gaps[length:] > 0, after[:capacity + 1 - length] - gaps[length:], np.inf)
        best = int(change.argmin())
        if after[capacity - length] < change[best]:
            bin_, gap = made, capacity
            made += 1
        else:
            gap = best + length
            bin_ = bins[gap].pop()
            gaps[gap] -= 1
            after[gap] -= 1
        places.append(bin_)
        offsets.append(capacity - gap)
        if gap > length:
            bins[gap - length].append(bin_)
            gaps[gap - length] += 1
            after[gap - length] += 1
    return places, offsets


def _pieces(definition: str, capacity: int, end_id: int):
    end = end_id.to_bytes(4, "little")

    def run(batches):
        encode = word_encoder(definition)
        for batch in batches:
            rows = []
            for row, ids in zip(batch.column(0).to_pylist(), encode(t.as_py() for t in batch.column(1))):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["id", "piece", "start", "length", "ids_crc32"])
    return run


def _pack(capacity: int):
    def run(batches):
        for group in sorted_groups(batches, "pack"):
            places, offsets = sum_of_squares(group["length"].to_pylist(), capacity)
            first = group["pack"][0].as_py() << 32
            batch = group.combine_chunks().to_batches()[0]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array([first + p for p in places], pa.int64()), pa.array(offsets, pa.int64())],
                names=[*batch.schema.names[1:], "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048,
                   tokenizer_path: str | None = None, end_id: int = 0) -> DataFrame:
    """Pack the token ids of all documents, each closed by ``end_id``, into
    sequences of at most ``capacity`` ids.

    Only longer documents are cut, into full pieces and a rest.  Returns per
    piece ``id_col``, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the
    ids as little-endian 32-bit numbers), ``sequence_id`` and ``offset``.

    Empty and null texts consist of ``end_id`` alone.  Rows without an id or
    repeating one are packed like any other.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    pieces = settled(texts.mapInArrow(_pieces(read_definition(tokenizer_path), capacity, end_id),
                                      "id long, piece int, start long, length long, ids_crc32 long"))
    packs = max(1, round(pieces.count() / GROUP))
    order = ["pack", F.desc("length"), "id", "piece"]
    return (pieces.select(F.pmod(F.xxhash64("id", "piece"), F.lit(packs)).alias("pack"), "*")
            .repartition("pack").sortWithinPartitions(*order)
            .mapInArrow(_pack(capacity), "id long, piece int, start long, length long, ids_crc32 long, "
                                         "sequence_id long, offset long")
            .withColumnRenamed("id", id_col))
