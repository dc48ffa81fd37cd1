"""Hard negatives: rows of another label that score almost as high with an anchor as its positives.

All rows are packed into R-trees, each small enough for one task.  Every block of
anchors meets every tree: first to find the positives, then the negatives within
a window of scores below each positive.  A box bounds each coordinate, and so the
inner product of an anchor with all rows inside; boxes are opened in the order of
that bound until no other can hold a better row.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from heapq import heappop, heappush
from math import ceil, inf, isqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.store import bound_batches, store

# Rows in a leaf, and nodes under a node.
LEAF, FAN = 128, 8
# Anchors that meet a tree at a time.
ANCHORS = 256

TREE = "tree int, starts binary, ids binary, labels binary, vectors binary"
FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, found_score long"


def mine_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95) -> DataFrame:
    """For each anchor and positive, the best rows of another label within a window of scores.

    ``vectors`` has ``id`` and ``label`` (integers) and ``vector`` (an array of
    integers whose inner products fit a long); ``anchors`` says which rows are
    anchors.  An anchor's positives are its ``positives`` best other rows of the
    same label; a negative scores from ``least`` to ``most`` percent of the
    positive.  Equal scores are in order of ids.  Result: anchor_id, positive_id,
    rank (from 1), negative_id, positive_score, negative_score.

    Rows without id, label or vector, or with a null component, take no part; of
    rows that share an id one does (the least label, then vector).  A shorter
    vector counts as filled up with zeros.  No rows or no anchors give no result;
    other columns play no part.
    """
    bound_batches(vectors.sparkSession)
    valid = F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", F.isnull)
    rows = (vectors.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"),
                           anchors.alias("is_anchor"))
            .where(valid).groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("id", "row.*"))
    rows = store(rows, "vectors")
    count, length = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(length or 0) - F.size("vector"))))
    trees = _trees(rows, count)

    asked = rows.where("is_anchor").select(F.col("id").alias("anchor_id"), "label", "vector")
    nearest = Window.partitionBy("anchor_id").orderBy(F.desc("found_score"), "found_id")
    best = (_search(asked.withColumn("positives", F.lit(None).cast("array<struct<id: long, score: long>>")), trees, positives, least, most)
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= positives)
            .groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("found_id").alias("id"), F.col("found_score").alias("score"))).alias("positives")))
    # Stored, as the search for negatives would otherwise repeat this one.
    best = store(asked.join(best, "anchor_id"), "positives")
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("found_score"), "found_id")
    return (_search(best, trees, negatives, least, most)
            .withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"),
                    "positive_score", F.col("found_score").alias("negative_score")))


def _trees(rows: DataFrame, count: int) -> DataFrame:
    """All rows, packed into trees; the number of trees and the size of each grow with the root of the row count."""
    parts = rows.select("id", "label", "vector", F.try_element_at("vector", F.lit(1)).alias("first"))
    return store(parts.repartitionByRange(1 + isqrt(count) // 6, "label", "first", "id").mapInArrow(_packed, TREE), "trees")


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if not table or not table.num_rows:
        return
    ids, labels = (table[name].to_numpy() for name in ("id", "label"))
    vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    # Each label has leaves of its own; the coordinates that vary most are cut first.
    spread = np.argsort(-vectors.std(axis=0), kind="stable")
    leaves = [leaf for label in np.unique(labels)
              for leaf in tiles(vectors, np.flatnonzero(labels == label), spread.tolist())]
    order = np.concatenate(leaves)
    starts = np.cumsum([0, *map(len, leaves)])
    columns = [pa.array([column.tobytes()], pa.binary()) for column in (starts, ids[order], labels[order], vectors[order])]
    yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()), *columns],
                                     ["tree", "starts", "ids", "labels", "vectors"])


def tiles(vectors: np.ndarray, rows: np.ndarray, coordinates: list[int]) -> Iterator[np.ndarray]:
    """Rows in leaves: sorted by one coordinate and cut into slabs, each slab then by the next."""
    leaves = ceil(len(rows) / LEAF)
    if leaves <= 1 or not coordinates:
        yield from (rows[i:i + LEAF] for i in range(0, len(rows), LEAF))
        return
    rows = rows[np.argsort(vectors[rows, coordinates[0]], kind="stable")]
    slabs = max(2, ceil(leaves ** (1 / len(coordinates))))
    size = ceil(leaves / slabs) * LEAF
    for start in range(0, len(rows), size):
        yield from tiles(vectors, rows[start:start + size], coordinates[1:])


class Tree:
    """Packed rows under boxes: the leaves' first, then those over up to FAN boxes each, the root last."""

    def __init__(self, starts: bytes, ids: bytes, labels: bytes, vectors: bytes):
        self.ids, self.labels = np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64)
        self.vectors = np.frombuffer(vectors, np.int64).reshape(len(self.ids), -1)
        bounds = np.frombuffer(starts, np.int64)
        self.inside = list(zip(bounds[:-1].tolist(), bounds[1:].tolist()))
        self.leaves = len(self.inside)
        # The label is one more coordinate of the boxes.
        points = np.column_stack([self.vectors, self.labels])
        low, high = np.minimum.reduceat(points, bounds[:-1]), np.maximum.reduceat(points, bounds[:-1])
        lows, highs, first = [low], [high], 0
        while len(low) > 1:
            cuts = np.arange(0, len(low), FAN)
            self.inside += [(first + a, first + min(a + FAN, len(low))) for a in cuts.tolist()]
            first += len(low)
            low, high = np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)
            lows.append(low)
            highs.append(high)
        low, high = np.concatenate(lows), np.concatenate(highs)
        self.low, self.high = low[:, :-1], high[:, :-1]
        self.label_low, self.label_high = low[:, -1], high[:, -1]

    def best(self, vector: np.ndarray, label: int, same: bool, windows: list[tuple[float, float]],
             k: int, but: int | None = None) -> list[list[tuple[int, int]]]:
        """For each window of scores, the ``k`` best rows in it as (score, id), of the same label or of others."""
        up, down = np.maximum(vector, 0), np.minimum(vector, 0)
        highest = (self.high @ up + self.low @ down).tolist()
        lowest = (self.low @ up + self.high @ down).tolist()
        fits = (self.label_low <= label) & (label <= self.label_high)
        if not same:
            fits = ~(fits & (self.label_low == self.label_high))
        fits = fits.tolist()
        found: list[tuple[int, float]] = []  # minus score and id, best first
        # What a row must score to count in each window.
        floors = [low for low, _ in windows]
        least = min(floors)
        root = len(self.inside) - 1
        queue = [(-highest[root], root)] if fits[root] else []
        while queue and -queue[0][0] >= least:
            bound, node = heappop(queue)
            if not any(floor <= -bound and lowest[node] <= high for floor, (_, high) in zip(floors, windows)):
                continue
            start, end = self.inside[node]
            if node >= self.leaves:
                for child in range(start, end):
                    if fits[child] and highest[child] >= least:
                        heappush(queue, (-highest[child], child))
                continue
            scores = self.vectors[start:end] @ vector
            hits = np.flatnonzero(scores >= least)
            if not len(hits):
                continue
            rows = zip((-scores[hits]).tolist(), self.ids[start + hits].tolist())
            found = sorted(found + [row for row in rows if row[1] != but])
            for i, (low, high) in enumerate(windows):
                kth = bisect_left(found, (-high, -inf)) + k - 1
                if kth < len(found):
                    floors[i] = max(low, -found[kth][0])
            least = min(floors)
            del found[bisect_right(found, (-least, inf)):]
        firsts = [bisect_left(found, (-high, -inf)) for _, high in windows]
        return [[(-score, row) for score, row in found[at:at + k] if -score >= low]
                for at, (low, _) in zip(firsts, windows)]


def _search(anchors: DataFrame, trees: DataFrame, k: int, least: int, most: int) -> DataFrame:
    """The ``k`` best rows of each tree for each anchor: of the same label if it has no positives yet, else below each of them."""
    last = trees.agg(F.max("tree")).first()[0]
    blocks = ceil(anchors.count() / ANCHORS)
    asked = (anchors.groupBy(F.pmod(F.xxhash64("anchor_id"), F.lit(max(1, blocks))).alias("block"))
             .agg(F.collect_list(F.struct("anchor_id", "label", "vector", "positives")).alias("anchors"))
             .select(F.explode(F.sequence(F.lit(0), F.lit(last or 0))).alias("tree"), "anchors"))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1).to_pylist()[0]
                tree = Tree(one["starts"], one["ids"], one["labels"], one["vectors"])
                rows = [found for anchor in one["anchors"] for found in _found(tree, anchor, k, least, most)]
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)] if rows else
                                                 [pa.array([], pa.int64())] * 5, names)

    names = [field.split()[0] for field in FOUND.split(", ")]
    parts = (last or 0) + 1
    return (trees.repartition(parts, "tree").join(asked.repartition(parts, "tree"), "tree")
            .mapInArrow(searched, FOUND))


def _found(tree: Tree, anchor: dict, k: int, least: int, most: int) -> Iterator[tuple]:
    vector, label, own = np.array(anchor["vector"], np.int64), anchor["label"], anchor["anchor_id"]
    if anchor["positives"] is None:
        for score, row in tree.best(vector, label, True, [(-inf, inf)], k, but=own)[0]:
            yield own, None, None, row, score
        return
    positives = [(p["id"], p["score"]) for p in anchor["positives"]]
    windows = [(-(-least * score // 100), most * score // 100) for _, score in positives]
    for (positive, reached), rows in zip(positives, tree.best(vector, label, False, windows, k)):
        for score, row in rows:
            yield own, positive, reached, row, score
