"""Words of whole texts as 64-bit hashes, computed on whole arrays of bytes."""

from __future__ import annotations

import numpy as np

# Bytes that end a word: space and \t \n \v \f \r.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Texts are worked through in blocks of about this many bytes, cut between words.
BLOCK = 1 << 18
_PLACES = np.random.default_rng(20_240_229).integers(1, 2**63, 4096, np.uint64) | np.uint64(1)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_HALF = np.uint64(32)


def mix(values: np.ndarray) -> np.ndarray:
    """The 64-bit numbers, well scattered."""
    values = (values ^ (values >> _HALF)) * _MIX
    return (values ^ (values >> _HALF)) * _MIX


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each white-space-separated word of ``text``, A-Z in lower case."""
    if len(text) <= BLOCK:
        return _block_hashes(text)
    parts, start = [], 0
    while start < len(text):
        end = min(len(text), start + BLOCK)
        while end < len(text) and not SPACE[text[end]]:
            end += 1
        parts.append(_block_hashes(text[start:end]))
        start = end
    return np.concatenate(parts)


def _block_hashes(text: bytes) -> np.ndarray:
    data = np.frombuffer(text.lower(), np.uint8)
    apart = SPACE[data]
    begins = ~apart
    begins[1:] &= apart[:-1]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(len(data)) - starts[np.maximum(np.cumsum(begins) - 1, 0)]
    # Each byte is weighted by its place in the word; very long words go around, scaled anew.
    parts = (data.astype(np.uint64) + np.uint64(1)) * _PLACES[place & 4095]
    if place.max() > 4095:
        parts *= (place >> 12).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    parts[apart] = 0
    return mix(np.add.reduceat(parts, starts))


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct runs of ``size`` words, sorted; fewer words are one run, none are an empty set."""
    if not len(words):
        return words
    count = max(1, len(words) - size + 1)
    runs = words[:count].copy()
    for k in range(1, min(size, len(words))):
        runs = mix(runs) + words[k:k + count]
    return np.unique(runs)
