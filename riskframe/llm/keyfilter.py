"""A set of 64-bit keys as a bitmap of fixed size, small enough to send to every task whatever the corpus.

A key's first bits name its place. The filter never misses a key of the set, but lets others through:
the more, the larger the set. What passes is checked exactly later, so a full filter costs time, not results.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 26


def key_filter(keys: DataFrame, key: str = "key", bits: int = BITS) -> np.ndarray:
    """The bitmap of a column of keys: 2 ** bits bits in 64-bit words, 8 MB by default."""
    slot = F.shiftrightunsigned(key, 64 - bits)
    words = keys.groupBy(F.shiftrightunsigned(slot, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned({key}, {64 - bits}) & 63 as int))")).alias("held")).toArrow()
    table = np.zeros(1 << (bits - 6), np.uint64)
    table[words["word"].to_numpy()] = words["held"].to_numpy().view(np.uint64)
    return table


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys the filter lets through."""
    slot = keys >> np.uint64(64 - 6 - (len(table).bit_length() - 1))
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
