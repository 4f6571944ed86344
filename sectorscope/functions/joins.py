"""Join helpers that keep broadcasting behind an explicit size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size of a side that is broadcast to every task.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df``'s optimised plan, in bytes (no job is run).

    Without column statistics the estimate of a filter or aggregate is the size of its
    input, so for the dimensions joined here it is an upper bound.
    """
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its estimated size is at most ``max_bytes``.

    Beyond the bound the plain DataFrame is returned and Spark plans a shuffled join
    (sort-merge), which AQE may still turn into a broadcast once it has measured the
    side at run time.
    """
    if estimated_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df
