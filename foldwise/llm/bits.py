"""A set of 64-bit hashes as a bit array of fixed size, built by Spark and sent to every task.

The array may hold hashes that were never added, never the reverse, so it only ever saves
work: what passes it is joined or compared exactly afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def broadcast_bits(hashes: DataFrame, value: Column, log2_bits: int = 24) -> Broadcast:
    """Set the bit that the low bits of each ``value`` (a long) name; at most ``2**log2_bits / 8`` bytes reach the driver."""
    place = value.bitwiseAND(F.lit((1 << log2_bits) - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    words = (
        hashes.select(F.shiftright(place, 6).alias("word"), bit.alias("bit"))
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    array = np.zeros(1 << (log2_bits - 6), dtype=np.uint64)
    array[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return hashes.sparkSession.sparkContext.broadcast(array)


def has_bit(array: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the uint64 ``hashes`` may have been added."""
    place = hashes & np.uint64(len(array) * 64 - 1)
    return (array[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) != 0
