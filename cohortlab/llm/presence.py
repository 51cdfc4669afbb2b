"""A map of fixed size that tells which codes may be in a table, to leave out rows before they are shuffled."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOT_BITS = 25


def _slots(codes: np.ndarray) -> np.ndarray:
    return (codes ^ codes >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)


def presence(codes: DataFrame) -> Broadcast:
    """The map of the codes in a table's only column (long); 4 MB, whatever the table's size.

    A full map tells nothing, so what it lets through must still be joined.
    """

    @F.arrow_udf("int")
    def slot(column: pa.Array) -> pa.Array:
        return pa.array(_slots(column.to_numpy(zero_copy_only=False).view(np.uint64)).astype(np.int32))

    bits = codes.select(slot(codes.columns[0]).alias("slot")).groupBy(F.expr("slot div 64").alias("place")).agg(
        F.bit_or(F.expr("shiftleft(1L, slot % 64)")).alias("bits")).toArrow()
    taken = np.zeros(1 << SLOT_BITS - 6, np.int64)
    taken[bits["place"].to_numpy()] = bits["bits"].to_numpy()
    return codes.sparkSession.sparkContext.broadcast(taken.view(np.uint64))


def may_hold(taken: Broadcast, codes: np.ndarray) -> np.ndarray:
    """Whether each code (unsigned) may be in the table; false only if it is not."""
    slots = _slots(codes)
    return taken.value[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1) != 0
