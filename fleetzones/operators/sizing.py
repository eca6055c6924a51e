"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a join side may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def maybe_broadcast(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast when the side is proven small by counting it, otherwise
    return it as is, leaving a shuffle join whose hot partitions adaptive
    execution splits."""
    return F.broadcast(small) if small.count() <= limit else small
