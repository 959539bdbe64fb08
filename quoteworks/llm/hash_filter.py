"""A filter of fixed size that tells which rows can't match, before they are shuffled."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 25


def hash_filter(df: DataFrame, column: str) -> np.ndarray:
    """A table of bits in which two are set for every 64-bit hash in ``column``; 4 MB for any number."""
    high = F.shiftrightunsigned(column, 64 - FILTER_BITS)
    low = F.col(column).bitwiseAND((1 << FILTER_BITS) - 1)
    bits = df.select(F.explode(F.array(high, low)).alias("bit"))
    cells = bits.groupBy(F.shiftright("bit", 5).alias("cell")).agg(F.bit_or(F.expr("1L << CAST(bit & 31 AS INT)")).alias("bits")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return table


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for hashes that were not among those of the filter; true for all others and a few more."""
    found = np.ones(len(hashes), bool)
    for place in (hashes >> np.uint64(64 - FILTER_BITS), hashes & np.uint64((1 << FILTER_BITS) - 1)):
        found &= (table[(place >> np.uint64(5)).astype(np.int64)] >> (place & np.uint64(31)).astype(np.uint32)) & 1 > 0
    return found
