"""A filter of bounded size that tells tasks which hashes may be in a table.

The filter has one bit for each of a bounded number of slots, so what is sent to the tasks stays
small. A hash whose bit is not set is surely not in the table. Others may share a
slot with a hash that is, so a filter only spares work and never decides a result.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Number of slots; a filter takes an eighth of it in bytes (4 MB).
SLOTS = 1 << 25
#: The most slots of a filter that is fitted to its table (64 MB).
MOST_SLOTS = 1 << 29


def slots_for(n: int) -> int:
    """Slots for a filter of ``n`` hashes: at least four for each, as long as the bound allows."""
    return min(MOST_SLOTS, max(SLOTS, 1 << (4 * n - 1).bit_length()))


def slot_filter(hashes: DataFrame, column: str, slots: int = SLOTS) -> Broadcast:
    """The filter of the hashes in a long column, for ``may_hold``. At most ``slots`` / 64 rows reach the driver.

    Destroy the filter once the tables made with it are stored.
    """
    slot = F.col(column).bitwiseAND(F.lit(slots - 1))
    words = (hashes.groupBy(F.shiftright(slot, 6).cast("int").alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast({column} & 63 as int))")).alias("bits"))).toArrow()
    bits = np.zeros(slots // 64, np.uint64)
    bits[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return hashes.sparkSession.sparkContext.broadcast(bits)


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes (unsigned 64-bit numbers) may be in the table of the filter."""
    slot = hashes & np.uint64(64 * len(bits) - 1)
    return bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1) == 1
