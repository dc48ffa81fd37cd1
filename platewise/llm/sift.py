"""A bit map of hashes, of fixed size, to pass over what can't match before a join.

What passes may still be a stranger; the join decides.  The map has the same
size whatever it was made from, so it can be sent to every executor.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of the map, as a power of two: 16 MB.
BITS = 27
_ROW_BITS = 15  # of one aggregated row


def make_sift(hashes: DataFrame) -> np.ndarray:
    """The bit map of the 64-bit hashes in the one column of ``hashes``."""
    place = F.shiftrightunsigned(F.col(hashes.columns[0]), 64 - BITS)
    rows = hashes.select(F.shiftright(place, _ROW_BITS).alias("row"), F.pmod(place, F.lit(1 << _ROW_BITS)).alias("bit"))
    bits = np.zeros((1 << (BITS - _ROW_BITS), 1 << (_ROW_BITS - 3)), np.uint8)
    for row in rows.groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits")).toLocalIterator():
        bits[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def passes(sift: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes (unsigned) may be in the map."""
    place = (hashes >> np.uint64(64 - BITS)).astype(np.int64)
    return (sift[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0
