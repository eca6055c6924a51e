"""Arrow batches cut so that a task's memory does not depend on how long texts are."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on together.
BLOCK = 1 << 24


def bounded(batches: Iterable[pa.RecordBatch], column: str, most: int = BLOCK) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of up to ``most`` bytes in ``column``; a longer
    text makes a slice of its own.  Empty batches are left out."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(column))), 0)
        ends = np.cumsum(size.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, end - start)
            start = end
