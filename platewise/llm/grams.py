"""Byte n-grams of whole texts as numbers, and folds of documents by id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts are worked through in blocks of this many bytes, so that memory stays
# bounded however long a text is; neighbouring blocks overlap by n - 1 bytes.
BLOCK = 1 << 18
_STEP = np.uint64(0x100000001B3)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def fold(doc_id: Column, folds: int) -> Column:
    """The document's fold, 0 to ``folds`` - 1: CRC-32 of its id as text; null ids count as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def gram_codes(text: bytes, size: int) -> Iterator[np.ndarray]:
    """64-bit codes of all runs of ``size`` bytes in ``text``, A-Z in lower case, in blocks."""
    data = np.frombuffer(text.lower(), np.uint8)
    for start in range(0, max(0, len(data) - size + 1), BLOCK):
        block = data[start:start + BLOCK + size - 1]
        count = len(block) - size + 1
        codes = block[:count].astype(np.uint64)
        for k in range(1, size):
            codes *= _STEP
            codes += block[k:k + count]
        yield codes


def slots(codes: np.ndarray, bits: int) -> np.ndarray:
    """Each code's slot in a table of 2^bits."""
    return ((codes * _MIX) >> np.uint64(64 - bits)).astype(np.int64)
