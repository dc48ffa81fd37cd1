"""Exact deduplication against a plain grouping of small made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from platewise.llm import exact_dedup

LOWER = str.maketrans(exact_dedup.UPPER, exact_dedup.UPPER.lower())
LONG = "One sentence of many words, as made up for this test. " * 2000
TEXTS = [
    (1, "Some text"), (2, "some TEXT"), (3, "some text "), (4, None), (5, ""), (6, "ÄRGER Über"),
    (7, "Ärger über"), (8, "Ärger Über"), (9, LONG), (10, LONG.upper()), (11, LONG + "!"), (12, "!" + LONG),
    (13, "x" * 50_000), (14, "X" * 50_000), (15, "x" * 50_001), (16, "a\nb\r\n"), (None, "alone"), (None, "Some Text"),
    (17, "again"), (17, "again"), (17, "Again"),
]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    found = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        found += [(i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(found, key=repr)


def test_groups_match_plain_grouping(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").repartition(3)
    rows = exact_dedup.exact_groups(docs).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows), key=repr) == expected(TEXTS)
    assert sum(r.kept for r in rows) == len({r.text_sha256 for r in rows})
    assert all(r.doc_id == r.keep_id for r in rows if r.kept)


def test_one_row_of_each_group_stays_with_all_columns(spark):
    docs = spark.createDataFrame([(i, text, "en", i) for i, text in TEXTS],
                                 "doc_id long, text string, kept string, row_id long")
    stay = exact_dedup.drop_copies(docs)
    assert stay.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in stay.collect()) == sorted(
        (i is None, i or 0) for i in {keep for _, keep, _, _ in expected(TEXTS)})


def test_chunks_are_the_text_and_meet_again_after_an_insertion(spark):
    words = random.Random(0).choices("no one ever has been given more than forty plain words for this".split(), k=20_000)
    text = " ".join(words)
    df = spark.createDataFrame([(text,), ("One more. " + text,)], "text string")
    first, second = (row.c for row in df.select(exact_dedup.chunks(df.text).alias("c")).collect())
    assert "".join(first) == text and "".join(second) == "One more. " + text
    assert len(set(first) & set(second)) > 0.5 * len(first)


def test_clashing_identifiers_are_told_apart_by_their_digests(spark, monkeypatch):
    constant = exact_dedup.F.lit(7).cast("long")
    monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda *columns: constant)
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    rows = exact_dedup.exact_groups(docs).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows), key=repr) == expected(TEXTS)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.exact_groups(docs).count() == 0
    assert exact_dedup.drop_copies(docs).count() == 0
