"""Packing documents into fixed-length training sequences.

Documents are tokenized and cut where they lie.  Runs of a full window become
sequences of their own; the rest of each document, in pieces of at most
``piece`` tokens, is dealt to windows by multiway differencing
(Karmarkar-Karp): partial partitions are merged with the fullest windows of
one against the emptiest of the other, which leaves all windows nearly equal.
If the fullest exceeds the capacity, the partition is made anew with more
windows.  A task packs some hundred windows at a time, so nothing is shuffled
and memory is bounded at any input size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.store import bound_batches
from platewise.llm.tokens import Encoder, tokenizer_folder

SCHEMA = ("doc_id long, start long, length long, doc_tokens long, "
          "sequence_id long, offset long, token_ids binary")


# Numbers that a differencing may hold, a sum for each piece and window: 32 MB.
MAX_SUMS = 4 << 20


def differencing(sizes: list[int], windows: int) -> np.ndarray:
    """The window (0 to ``windows`` - 1) of each size, by multiway differencing."""
    # Partial partition: (-spread, number, its windows' sums above the least, largest first).
    partitions = []
    for i, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[0] = size
        partitions.append((-size, i, sums))
    heapq.heapify(partitions)
    merges = []
    while len(partitions) > 1:
        (_, a, high), (_, b, low) = heapq.heappop(partitions), heapq.heappop(partitions)
        sums = high + low[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order] - sums[order[-1]]
        heapq.heappush(partitions, (-int(sums[0]), len(sizes) + len(merges), sums))
        merges.append((a, b, order))
    # Undo the merges from the last: where each partition's windows ended up.
    placed = {len(sizes) + len(merges) - 1: np.arange(windows)} if merges else {0: np.arange(windows)}
    for i in range(len(merges) - 1, -1, -1):
        a, b, order = merges[i]
        final = np.empty(windows, np.int64)
        final[order] = placed.pop(len(sizes) + i)
        placed[a], placed[b] = final, final[::-1]
    return np.array([placed[i][0] for i in range(len(sizes))], np.int64)


def pack(sizes: list[int], capacity: int) -> np.ndarray:
    """The window of each size, with as few windows as differencing fits under ``capacity``."""
    windows = -(-sum(sizes) // capacity)
    while True:
        chosen = differencing(sizes, windows)
        if np.bincount(chosen, sizes).max() <= capacity:
            return chosen
        windows += 1 + windows // 200


def pack_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", capacity: int = 2048,
                   piece: int = 512, group: int = 256, end_id: int = 1,
                   tokenizer_dir: str | None = None) -> DataFrame:
    """Every token of ``docs`` in sequences of at most ``capacity`` tokens.

    One row per piece: doc_id, start (the document's tokens before it), length,
    doc_tokens (all of the document's tokens), sequence_id, offset (the piece's
    place in its sequence, gapless from 0) and token_ids (little-endian unsigned
    32-bit integers).  A document's tokens end with ``end_id``; a null or empty
    text is that one token.  ``group`` windows are packed together.  Null and
    repeated ids pass through; an empty table gives no rows.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_folder(tokenizer_dir))
        end = np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        rest, waiting = [], 0

        def deal() -> list[tuple]:
            nonlocal sequence, rest, waiting
            chosen = pack([row[2] for row in rest], capacity)
            rows, place = [], np.zeros(chosen.max() + 1, np.int64)
            for i in np.argsort(chosen, kind="stable").tolist():
                window, row = chosen[i], rest[i]
                rows.append((*row[:4], sequence + int(window), int(place[window]), row[4]))
                place[window] += row[2]
            sequence += len(place)
            rest, waiting = [], 0
            return rows

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, rows = batch.slice(at, 256), []
                texts = [x or "" for x in part.column(1).to_pylist()]
                for key, ids in zip(part.column(0).to_pylist(), encoder.encode(texts)):
                    ids += end
                    total = len(ids) // 4
                    whole = total - total % capacity
                    for start in range(0, whole, capacity):
                        rows.append((key, start, capacity, total, sequence, 0,
                                     ids[4 * start:4 * (start + capacity)]))
                        sequence += 1
                    for start in range(whole, total, piece):
                        length = min(piece, total - start)
                        rest.append((key, start, length, total, ids[4 * start:4 * (start + length)]))
                        waiting += length
                    # Many small pieces are packed before their group is full.
                    if waiting >= group * capacity or len(rest) * (waiting // capacity + 1) >= MAX_SUMS:
                        rows += deal()
                if rows:
                    yield _batch(rows)
        if rest:
            yield _batch(deal())

    bound_batches(docs.sparkSession)
    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string")).mapInArrow(packed, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    kinds = [pa.int64()] * 6 + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)
