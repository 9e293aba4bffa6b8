"""Filters of a fixed size that tell which hashed names belong to a set, or may do so."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def slots(names: np.ndarray, bits: int) -> np.ndarray:
    """The slot of each 64-bit name: its first bits."""
    return (names >> np.uint64(64 - bits)).astype(np.int64)


def is_set(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (table[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def slot_filter(slots: DataFrame, bits: int) -> np.ndarray:
    """A bit table of the numbers in column `slot`, built in pieces by Spark."""
    pieces = slots.groupBy(F.shiftright("slot", 15).alias("piece")).agg(
        F.bitmap_construct_agg(F.col("slot").bitwiseAND((1 << 15) - 1)).alias("bits")
    )
    table = np.zeros(max((1 << bits) // 8, 4096), np.uint8)
    for row in pieces.toLocalIterator():
        table[row["piece"] * 4096 : (row["piece"] + 1) * 4096] = np.frombuffer(row["bits"], np.uint8)
    return table
