"""Byte-pair encoding of whole texts by a rank file, and decoding of the ids.

The ids are those of tiktoken with the same ranks and pattern.  Words that a
task hasn't met yet are merged together.  Those of usual length are rows of a
table, and each step merges one pair in every row.  In longer ones the pairs of
neighbours wait in buckets by rank, and a bit map in two levels finds the lowest
rank that has any: a merge takes as long in a run of a million letters as in one
of a hundred.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Collection, Iterator, Sequence
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from platewise.llm.store import bound_batches
from platewise.llm.tokens import SPLIT, tokenizer_folder

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Texts are worked through in groups and blocks of about this many characters.
BLOCK = 1 << 20
# Characters of words that a task remembers before its table starts anew: about 120 MB.
MAX_KNOWN = 5_000_000
# Bytes of the longest word that is merged as a row: a row takes time by the square of its length.
LONGEST_ROW = 40

# Before a single space between two other characters a text can be cut: no token lies across.
_CUT = regex.compile(r"\S(?= \S)")


class RankQueue:
    """Places in buckets by rank.

    A set bit in ``_full[i]`` stands for a rank with places, and bit i of
    ``_top`` for any such rank among the 256 that ``_full[i]`` covers.
    """

    def __init__(self, ranks: int):
        self._top = 0
        self._full = [0] * ((ranks >> 8) + 1)
        self._places: dict[int, list[int]] = {}
        self._in_order: set[int] = set()

    def add(self, rank: int, place: int) -> None:
        if rank in self._places:
            self._places[rank].append(place)
        else:
            self._open(rank, [place])

    def fill(self, ranks: np.ndarray) -> None:
        """Add every place whose rank isn't negative."""
        places = np.flatnonzero(ranks >= 0)[::-1]
        places = places[np.argsort(ranks[places], kind="stable")]
        found, starts = np.unique(ranks[places], return_index=True)
        for rank, bucket in zip(found.tolist(), np.split(places, starts[1:])):
            self._open(rank, bucket.tolist())

    def lowest(self) -> tuple[int, list[int]]:
        """The lowest rank and its places, the leftmost last; the rank is -1 if all buckets are empty."""
        if not self._top:
            return -1, []
        group = (self._top & -self._top).bit_length() - 1
        full = self._full[group]
        rank = group << 8 | (full & -full).bit_length() - 1
        places = self._places[rank]
        if rank not in self._in_order:
            # A bucket gets no more places until it is empty: all pairs that form
            # meanwhile are longer than this rank's token.
            places.sort(reverse=True)
            self._in_order.add(rank)
        return rank, places

    def close(self, rank: int) -> None:
        """Take the empty bucket of ``rank`` away."""
        del self._places[rank]
        self._in_order.discard(rank)
        group = rank >> 8
        self._full[group] ^= 1 << (rank & 255)
        if not self._full[group]:
            self._top ^= 1 << group

    def _open(self, rank: int, places: list[int]) -> None:
        self._places[rank] = places
        self._full[rank >> 8] |= 1 << (rank & 255)
        self._top |= 1 << (rank >> 8)


class Vocabulary:
    """The tokens of a rank file, and the ids of the words met so far.

    What only encoding needs is made when it is first used: workers that decode do without.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._tokens = {rank: token for token, rank in self.ranks.items()}
        self._end = max(self._tokens) + 1
        self._byte_pairs = np.array([self.ranks.get(bytes([a, b]), -1) for a in range(256) for b in range(256)])
        self._bytes = np.array([self.ranks.get(bytes([a]), -1) for a in range(256)], np.int64)
        self._split = regex.compile(SPLIT).findall
        self._known: dict[str, bytes] = {}
        self._size = 0

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        ids = [b""] * len(texts)
        for group in _groups(texts):
            words = [self._words(block) for _, block in group]
            self._learn(set().union(*words))
            for (place, _), found in zip(group, words):
                ids[place] += b"".join(map(self._known.__getitem__, found))
        return ids

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _words(self, text: str) -> list[str]:
        if text.isascii() or self._newer.isdisjoint(text):
            return self._split(text)
        # Split as if the newer characters were signs: a private character of that kind stands in.
        ends = np.cumsum([len(word) for word in self._split(text.translate(dict.fromkeys(map(ord, self._newer), "\ue000")))])
        return [text[start:end] for start, end in zip([0, *ends.tolist()], ends.tolist())]

    def _learn(self, words: set[str]) -> None:
        if self._size > MAX_KNOWN:
            self._known, self._size = {}, 0
        new = {word: word.encode() for word in words.difference(self._known)}
        self._size += sum(map(len, new))
        whole = {word: self.ranks[data] for word, data in new.items() if data in self.ranks}
        self._known |= {word: rank.to_bytes(4, "little") for word, rank in whole.items()}
        rest = [word for word in new if word not in whole]
        self._known |= zip(rest, self.merged([new[word] for word in rest]))

    def merged(self, words: Sequence[bytes]) -> list[bytes]:
        """The ids of each word: the lowest-ranked pair of neighbours merges first, of equals the leftmost."""
        ids = [b""] * len(words)
        # Rows start from single bytes, which must all be tokens.
        longest = LONGEST_ROW if self._bytes.min() >= 0 else 0
        for merge, long in ((self._merged_rows, False), (self._merged_runs, True)):
            places = [place for place, word in enumerate(words) if (len(word) > longest) == long]
            for place, found in zip(places, merge([words[place] for place in places])):
                ids[place] = found
        return ids

    @cached_property
    def _newer(self) -> frozenset[str]:
        return _newer_characters()

    @cached_property
    def _token_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of tokens that together are a token, as one ascending number, and that token's rank."""
        ranks, count = self.ranks, self._end + 1
        pairs = {ranks[token[:i]] * count + ranks[token[i:]]: rank for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        # The last pair is greater than any that is looked up.
        keys = np.array([*pairs, count * count], np.int64)
        order = np.argsort(keys)
        return keys[order], np.array([*pairs.values(), count], np.int64)[order]

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens, or a number above all others if they don't merge."""
        none = self._end + 1
        known, ranks = self._token_pairs
        pairs = left * none + right
        at = np.searchsorted(known, pairs)
        return np.where(known[at] == pairs, ranks[at], none)

    def _merged_rows(self, words: Sequence[bytes]) -> list[bytes]:
        """``merged`` for short words.

        A row holds a word's tokens and an end that merges with nothing.  Every
        step takes one token from each row, so all rows are equally long; shorter
        words join when the others have come down to their length.
        """
        ids = [b""] * len(words)
        end = self._end
        data = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        longest = int(lengths.max(initial=0))
        places = np.empty(0, np.int64)
        tokens = ranks = np.empty((0, longest + 1), np.int64)
        for length in range(longest, 0, -1):
            joining = np.flatnonzero(lengths == length)
            fresh = np.full((len(joining), length + 1), end)
            fresh[:, :-1] = self._bytes[data[starts[joining, None] + np.arange(length)]]
            places = np.concatenate([places, joining])
            tokens = np.concatenate([tokens, fresh])
            ranks = np.concatenate([ranks, self._ranks_of(fresh, np.roll(fresh, -1, 1))])

            left = ranks.argmin(1)
            lowest = ranks[np.arange(len(left)), left]
            whole = lowest > end
            found = tokens[whole, :-1].astype("<u4").tobytes()
            for i, place in enumerate(places[whole].tolist()):
                ids[place] = found[i * length * 4:(i + 1) * length * 4]

            places, left, lowest = places[~whole], left[~whole], lowest[~whole]
            row, column = np.arange(len(left)), np.arange(length)
            kept = column + (column > left[:, None])
            tokens = np.take_along_axis(tokens[~whole], kept, 1)
            ranks = np.take_along_axis(ranks[~whole], kept, 1)
            tokens[row, left] = lowest
            # Before the first token comes the end.
            ranks[row, left] = self._ranks_of(lowest, tokens[row, left + 1])
            ranks[row, left - 1] = self._ranks_of(tokens[row, left - 1], lowest)
        return ids

    def _merged_runs(self, words: Collection[bytes]) -> Iterator[bytes]:
        """``merged`` for words of any length."""
        if not words:
            return
        ranks, queue = self.ranks, RankQueue(self._end)
        # A gap of one byte before each word and at the end.  Parts are a linked list by their
        # first byte; a gap leads to the first gap, so that a pair with it is no token.
        data = b"\0" + b"\0".join(words) + b"\0"
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        gaps = np.concatenate([[0], np.cumsum(lengths + 1)])
        following = np.arange(1, len(data) + 1)
        following[gaps] = 0
        text = np.frombuffer(data, np.uint8).astype(np.int64)
        first = np.append(self._byte_pairs[text[:-1] << 8 | text[1:]], -1)
        first[gaps] = -1
        first[gaps[1:] - 1] = -1
        queue.fill(first)
        # For each part: where the next begins, where the one before begins, the rank of the pair with the next.
        after, before, pair = (array("q", column.tobytes()) for column in (following, np.arange(-1, len(data) - 1), first))

        while (found := queue.lowest())[0] >= 0:
            rank, places = found
            lower = False
            while places and not lower:
                part = places.pop()
                if pair[part] != rank:  # one of the two has merged with another since
                    continue
                gone = after[part]
                pair[gone] = -1
                after[part] = end = after[gone]
                before[end] = part
                for left in (part, before[part]):
                    pair[left] = new = ranks.get(data[left:after[after[left]]], -1)
                    if new >= 0:
                        queue.add(new, left)
                        lower |= new < rank
            if not places:
                queue.close(rank)
        for part in (gaps[:-1] + 1).tolist():
            ids = []
            while end := after[part]:
                ids.append(ranks[data[part:end]])
                part = end
            yield np.array(ids, "<u4").tobytes()


def _groups(texts: Sequence[str]) -> Iterator[list[tuple[int, str]]]:
    """All texts in groups of about BLOCK characters, each as its place and a block of it."""
    group, size = [], 0
    for place, text in enumerate(texts):
        start = 0
        while start < len(text):
            cut = _CUT.search(text, start + BLOCK) if len(text) - start > BLOCK else None
            end = cut.end() if cut else len(text)
            group.append((place, text[start:end]))
            size += end - start
            start = end
            if size >= BLOCK:
                yield group
                group, size = [], 0
    yield group


def _newer_characters() -> frozenset[str]:
    """Letters and numbers of ``regex`` that the older character tables of tiktoken lack."""
    import tiktoken

    characters = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    single_bytes = {bytes([i]): i for i in range(256)}
    newer = set()
    for kind in (r"\p{L}", r"\p{N}"):
        known = tiktoken.Encoding(kind, pat_str=kind, mergeable_ranks=single_bytes, special_tokens={})
        newer |= set(regex.findall(kind, characters)) - set(bytes(known.encode_ordinary(characters)).decode())
    return frozenset(newer)


@lru_cache(maxsize=1)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a rank file, loaded once per worker."""
    return Vocabulary(path)


def encode(text: Column, ranks: str | None = None) -> Column:
    """The token ids of each text, as one binary of little-endian unsigned 32-bit numbers.

    ``ranks`` is a rank file that every executor can read; without it, the file
    for many languages in the folder TOKENIZER_DIR.  A null or empty text has no
    ids.  Every row is encoded by itself, so repeated rows get equal ids, an
    empty table stays empty, and no other column is touched.
    """
    path = ranks or os.path.join(tokenizer_folder(), RANK_FILE)

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return pd.Series(vocabulary(path).encode(texts.fillna("").tolist()), dtype=object)

    # Spark repeats a bare Python function wherever its column goes into another one, as in ``decode``.
    return F.coalesce(encoded(text), F.lit(b""))


def decode(ids: Column, ranks: str | None = None) -> Column:
    """The bytes that ids from ``encode`` stand for; null ids are none."""
    path = ranks or os.path.join(tokenizer_folder(), RANK_FILE)

    @F.pandas_udf("binary")
    def decoded(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: vocabulary(path).decode(i or b""))

    return decoded(ids)
