"""A table of fixed size that tells tasks which hash values may be in a set.

Each value sets one bit, at the place that its first bits name.  Tasks use it
to leave out most values that have no match before a join; the join decides on
the others.  Spark builds the table, so the driver receives its bytes and no rows.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TABLE_BITS = 26
#: Bits in one of Spark's bitmaps.
MAP_BITS = 8 * 4096


def bit_table(values: DataFrame, column: str) -> Broadcast:
    """A broadcast table of 8 MB with the bits of the longs in ``column``."""
    # Spark counts bitmaps and places from 1.
    slot = F.shiftrightunsigned(column, 64 - TABLE_BITS) + 1
    maps = values.groupBy(F.bitmap_bucket_number(slot).alias("number")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    table = np.zeros((1 << TABLE_BITS) // 8, np.uint8)
    for row in maps.collect():  # 2048 rows at most
        start = (row["number"] - 1) * MAP_BITS // 8
        table[start : start + MAP_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return values.sparkSession.sparkContext.broadcast(table)


def may_hold(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether the set may have each value; never false for one that it has."""
    slot = (values.view(np.uint64) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    return (table[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
