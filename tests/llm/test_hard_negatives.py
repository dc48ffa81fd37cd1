"""Hard negatives against a search through all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from platewise.llm import hard_negatives, queries
from platewise.llm.hard_negatives import mine_negatives

SCHEMA = "id long, label long, vector array<long>, rank int"


def expected(rows: list[tuple], step: int, positives: int = 5, negatives: int = 3) -> set[tuple]:
    found = set()
    for anchor, label, vector in rows:
        if anchor % step:
            continue
        scored = sorted((-int(np.dot(vector, other)), row, other_label) for row, other_label, other in rows if row != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            window = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score]
            found |= {(anchor, positive, rank, row, -score, -other)
                      for rank, (other, row, _) in enumerate(window[:negatives], 1)}
    return found


def test_equals_all_pairs(spark):
    """With many equal scores, negative scores, rare labels, and copies of one vector."""
    made = random.Random(2)
    rows = [(i, made.choice([1, 1, 1, 2, 3]), [made.randint(-3, 4) for _ in range(4)]) for i in range(500)]
    rows += [(500 + i, i % 4, [3, 3, 3, 3]) for i in range(60)] + [(700, 9, [1, 2, 3, 4])]
    found = mine_negatives(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA), F.col("id") % 7 == 0)
    assert {tuple(r) for r in found.collect()} == expected(rows, 7)


def test_boxes_of_a_deep_tree(monkeypatch):
    """Searches open only some of the leaves, and still find the best rows of each window."""
    monkeypatch.setattr(hard_negatives, "LEAF", 2)
    monkeypatch.setattr(hard_negatives, "FAN", 3)
    made = np.random.default_rng(1)
    vectors, labels = made.integers(-9, 9, (200, 3)), np.arange(200) // 50
    leaves = [leaf for label in range(4) for leaf in hard_negatives.tiles(vectors, np.flatnonzero(labels == label), [0, 1, 2])]
    order = np.concatenate(leaves)
    assert sorted(order) == list(range(200)) and max(map(len, leaves)) == 2
    tree = hard_negatives.Tree(np.cumsum([0, *map(len, leaves)]).tobytes(), order.tobytes(), labels[order].tobytes(), vectors[order].tobytes())
    for anchor in range(0, 200, 9):
        scores = vectors @ vectors[anchor]
        for same, windows in ((True, [(-1000, 1000)]), (False, [(10, 90), (-20, 40), (300, 400)])):
            rows = [(-int(scores[i]), i) for i in range(200) if (labels[i] == labels[anchor]) == same and i != anchor]
            best = [[(-s, i) for s, i in sorted(rows) if low <= -s <= high][:4] for low, high in windows]
            assert tree.best(vectors[anchor], int(labels[anchor]), same, windows, 4, anchor) == best


def test_odd_rows(spark):
    """Nulls take no part, repeated rows count once, short vectors are filled up, and no anchors give no rows."""
    rows = [(0, 1, [10, 0]), (1, 1, [10, 5]), (2, 2, [6]), (3, 2, [9, 1]), (4, 2, [10, 0])]
    odd = [(0, 1, [10, 0]), (None, 1, [9, 9]), (5, None, [9, 9]), (6, 2, None), (7, 2, [9, None])]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], SCHEMA)
    found = [tuple(r) for r in mine_negatives(table, F.col("id") == 0).orderBy("rank").collect()]
    assert found == [(0, 1, 1, 3, 100, 90), (0, 1, 2, 2, 100, 60)]
    assert mine_negatives(table, F.col("id") == 99).collect() == []
    assert mine_negatives(table.limit(0), F.col("id") == 0).collect() == []


def test_query(spark, tmp_path):
    made = random.Random(3)
    rows = [(i, i % 3, [made.gauss(0.2, 0.2) for _ in range(8)]) for i in range(300)]
    odd = [(300, 1, [float("nan")] * 8), (350, 1, None), (400, None, [0.5] * 8), (450, 2, [float("inf")] * 8)]
    spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = [(i, (label + 1) % 10 if i % 7 == 0 else label, np.floor(256 * np.float32(v).astype(float)).astype(int).tolist())
             for i, label, v in rows]
    assert {tuple(r) for r in queries.hard_negatives(spark, str(tmp_path)).collect()} == expected(whole, 50)
