"""Byte-pair token ids of whole texts.

The vocabulary comes from a rank file (``byte_bpe_50k.tiktoken``); the ids are
those of the tokenizer file of the same vocabulary.  Texts repeat their words,
so each new word is encoded once per task and then looked up.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np

END_OF_TEXT = "<|endoftext|>"
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
RANK_FILE = "byte_bpe_50k.tiktoken"
# Distinct words kept per task before the table starts anew: about 60 MB.
MAX_WORDS = 300_000

# White space next to a space, or a space at the end: there a space may belong
# to the token before it, so the text can't be cut at its spaces.
_UNEVEN = re.compile(r" \s|\s | \Z")


def tokenizer_folder(folder: str | None = None) -> str:
    """``folder``, or else the one that the environment variable TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]


class Encoder:
    """Encodes texts into little-endian unsigned 32-bit token ids."""

    def __init__(self, folder: str, max_words: int = MAX_WORDS):
        import tiktoken

        with open(os.path.join(folder, RANK_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = {END_OF_TEXT: len(ranks)}
        self._bpe = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._bytes = np.zeros(len(ranks) + 1, np.int64)
        for token, rank in ranks.items():
            self._bytes[rank] = len(token)
        self._words: dict[str, bytes] = {}
        self._max_words = max_words

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        cut = [None if END_OF_TEXT in t or _UNEVEN.search(t) else t.split(" ") for t in texts]
        self._learn(set().union(*(words[1:] for words in cut if words)))
        known = self._words.__getitem__
        return [self._whole(text) if words is None
                else self._whole(words[0]) + b"".join(map(known, words[1:]))
                for text, words in zip(texts, cut)]

    def _whole(self, text: str) -> bytes:
        return np.array(self._bpe.encode(text, allowed_special="all"), "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Encode the words not yet known, each with the space before it, in one call."""
        if len(self._words) > self._max_words:
            self._words = {}
        new = [word for word in words if word not in self._words]
        if not new:
            return
        ids = np.array(self._bpe.encode_ordinary(" " + " ".join(new)), "<u4")
        ends = np.cumsum([len(word.encode()) + 1 for word in new])
        cuts = np.searchsorted(np.cumsum(self._bytes[ids]), ends, "right") * 4
        data, start = ids.tobytes(), 0
        for word, end in zip(new, cuts.tolist()):
            self._words[word] = data[start:end]
            start = end
