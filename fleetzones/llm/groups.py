"""Groups of rows inside the partitions of a sorted DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc


def sorted_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key in turn, given batches sorted by it; a group may
    span batches, and only one group is held at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key))
        changes = pc.indices_nonzero(pc.not_equal(keys.slice(1), keys.slice(0, len(keys) - 1))).to_pylist()
        starts = [0, *(i + 1 for i in changes), len(keys)]
        for begin, end in zip(starts, starts[1:]):
            part = batch.slice(begin, end - begin)
            if held and held[-1].column(held[-1].schema.get_field_index(key))[-1] != keys[begin]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(part)
    if held:
        yield pa.Table.from_batches(held)
