"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension above this many rows is joined by shuffle instead of broadcast. The
# dimensions checked here are narrow (ids, a series code, a category name), about
# 100 bytes a row, so the bound keeps a broadcast near 50 MB.
DEFAULT_BROADCAST_ROWS = 500_000


def size_checked(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Persist ``dim`` and tell whether it holds at most ``max_rows`` rows.

    Persisting first means the check also materializes the dimension once, and every
    later use reads the cached rows instead of recomputing its plan. The check counts
    at most ``max_rows + 1`` rows.
    """
    dim = dim.persist(StorageLevel.MEMORY_AND_DISK)
    return dim, dim.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when the dimension is proven to hold at most ``max_rows`` rows.

    Beyond the bound the frame is returned unhinted and Spark plans a shuffle join
    (adaptive execution may still turn it into a broadcast from runtime sizes).
    """
    dim, small = size_checked(dim, max_rows)
    return F.broadcast(dim) if small else dim


def literal_broadcast(dim: DataFrame) -> DataFrame:
    """Broadcast for a dimension built from a fixed literal list (its size is the list's)."""
    return F.broadcast(dim)
