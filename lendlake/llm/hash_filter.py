"""A bit map of fixed size that says which hashes may be in a set.

It keeps rows that can't matter out of a shuffle.  A member is never missed.
The larger the set, the more others pass as well; its size never grows.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 26


def build_filter(keys: DataFrame, key: Column, *, bits: int = FILTER_BITS) -> Broadcast:
    """A broadcast table of 64-bit words for the whole numbers ``key`` of the rows."""
    slot = F.pmod(key.cast("long"), F.lit(1 << bits))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    words = keys.groupBy(F.floor(slot / 64).alias("word")).agg(F.bit_or(bit).alias("bits"))
    found = words.toArrow()
    table = np.zeros(1 << (bits - 6), np.int64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(table)


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the whole numbers ``keys`` may be in the filter's set."""
    slots = keys.astype(np.int64) & (64 * len(table) - 1)
    return (table[slots >> 6] >> (slots & 63) & 1).astype(bool)
