"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a lookup side may have to be shipped whole to every task.
BROADCAST_ROW_LIMIT = 100_000


def maybe_broadcast(side: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """`side` marked for broadcast when it has at most `row_limit` rows, else unchanged.

    Counting stops at the limit, so a large side costs one bounded scan; beyond the
    limit the planner chooses a shuffle join.
    """
    n = side.limit(row_limit + 1).count()
    return F.broadcast(side) if n <= row_limit else side
