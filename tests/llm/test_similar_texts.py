"""Near copies and benchmark passages against plain comparisons of made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np

from platewise.llm import decontamination, near_dedup
from platewise.llm.words import word_hashes

WORDS = [f"w{i}" for i in range(3000)]


def changed(rng: random.Random, words: list[str], places: int) -> list[str]:
    words = list(words)
    for i in rng.sample(range(len(words)), places):
        words[i] = rng.choice(WORDS)
    return words


def made_up_texts() -> list[tuple]:
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        base = rng.choices(WORDS, k=rng.randint(60, 300))
        texts += [" ".join(changed(rng, base, rng.randint(0, 6))) for _ in range(rng.randint(1, 12))]
    texts += ["", None, " \n", "One two", "one TWO ", "one", texts[0].upper(), texts[0]]
    return [(i + 10, text) for i, text in enumerate(texts)] + [(None, texts[0]), (None, "only without id"), (11, texts[1])]


def shingles(text: str | None, size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))) if words else frozenset()


def groups(docs: list[tuple], size: int) -> list[int | None]:
    sets = [shingles(text, size) for _, text in docs]
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    return [min((d for (d, _), h in zip(docs, group) if h == g and d is not None), default=None) for g in group]


def test_groups_match_comparing_all_pairs(spark):
    docs = made_up_texts()
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    rows = near_dedup.near_groups(frame, shingle=4).collect()
    expected = [(d, len(shingles(t, 4)), g) for (d, t), g in zip(docs, groups(docs, 4))]
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in rows), key=repr) == sorted(expected, key=repr)


def test_similar_texts_meet_where_the_centre_of_their_bucket_resembles_neither(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "band_keys", lambda shingles: np.zeros(1, np.uint64))
    docs = made_up_texts()
    rows = near_dedup.near_groups(spark.createDataFrame(docs, "doc_id long, text string"), shingle=4).collect()
    assert sorted(((r.doc_id, r.component_id) for r in rows), key=repr) == sorted(
        ((d, g) for (d, _), g in zip(docs, groups(docs, 4))), key=repr)


def test_one_row_of_each_group_stays(spark):
    docs = made_up_texts()
    frame = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, root string")
    stay = near_dedup.drop_near_copies(frame)
    found = groups(docs, 5)
    wordless = [d for d, t in docs if not shingles(t, 5)]
    named = {g for (_, t), g in zip(docs, found) if shingles(t, 5)}
    assert stay.columns == frame.columns
    assert sorted(map(repr, (r.doc_id for r in stay.collect()))) == sorted(map(repr, [*wordless, *named]))


def test_words_of_long_texts_do_not_depend_on_blocks(monkeypatch):
    text = ("  some Words\tof\vmany " + "x" * 9000 + " lengths\n").encode() * 5
    whole = word_hashes(text)
    monkeypatch.setattr("platewise.llm.words.BLOCK", 7)
    assert np.array_equal(word_hashes(text), whole) and len(whole) == 30 and len(set(whole.tolist())) == 6


def test_benchmark_items_are_found_with_other_names_and_numbers(spark):
    item = "On a trip Maria buys 12 apples for 3 dollars each and later Maria sells 12 pears to a friend in town."
    docs = [
        (1, f"Before it. {item} After it."), (2, item.replace("Maria", "Tom").replace("12", "45").replace("3 ", "7 ")),
        (3, item.replace("12 pears", "99 pears").replace("later Maria", "later Tom")), (4, item[:40]), (5, None), (6, ""),
        (7, "A text of other words that has nothing in common with any question at all."), (1, f"Before it. {item} After it."),
    ]
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(8, item), (9, "too short"), (10, None)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.find_leaks(frame, items).collect()) == [(1, 8), (2, 8)]
    clean = decontamination.drop_leaks(frame, items)
    assert clean.columns == frame.columns and sorted(r.doc_id for r in clean.collect()) == [3, 4, 5, 6, 7]


def test_repetitive_benchmark_items_are_found(spark):
    pens = "So Anna buys 3 red pens, then Bob buys 5 red pens, then Cara buys 7 red pens, then Dan buys 9 red pens in all."
    numbers = "Which of these numbers is the largest one: 3 8 4 17 5 26 11 9 2?"
    trip = "On a trip Maria buys 12 apples and later Maria sells 12 pears to a friend in town."
    other = trip.replace("Maria", "Tom").replace("12", "45")
    docs = [
        (1, f"Before it. {pens} After it."), (2, f"Before it. {numbers} After it."), (3, f"{trip} {other}"),
        (4, pens.replace("then Cara", "then a little later on Cara")),
        (5, " ".join(str(n) for n in range(100, 160))), (6, trip.replace("later Maria", "later Tom") + " " + other[:30]),
    ]
    items = spark.createDataFrame([(1, pens), (2, numbers), (3, trip), (4, "3 8 4 17 5 26 11 9 2")], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 2), (2, 4), (3, 3), (4, 1)]


def test_short_benchmark_items_are_found_word_for_word(spark):
    docs = [(1, "First: what is 2+2? Nobody knows."), (2, "What is 3+3?"), (3, "Is 2+2? What"), (4, "The answer"), (5, "Paris")]
    items = spark.createDataFrame([(1, "What is 2+2?"), (2, "Paris"), (3, "the answer.")], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (4, 3)]


def test_a_long_list_of_numbers_takes_no_long_time(spark):
    rng = random.Random(8)
    numbers = [str(rng.randint(0, 10**6)) for _ in range(1000)]
    table = [str(rng.randint(0, 10**6)) for _ in range(3000)]
    items = spark.createDataFrame([(1, " ".join(numbers))], "item_id long, text string")
    docs = [(1, " ".join(table)), (2, " ".join(table[:900] + numbers + table[900:]))]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert [r.doc_id for r in found] == [2]


def test_words_with_a_long_list_of_numbers(spark):
    """An item of both is found with other numbers too, and quickly told from long tables with the same heading."""
    rng = random.Random(9)

    def numbers(count):
        return " ".join(str(n) for n in rng.sample(range(10**6), count))
    heading = "Find the sum of all odd numbers in this list and write it down:"
    docs = [(1, f"{heading} {numbers(3000)}"), (2, f"{numbers(900)} {heading} {numbers(1000)} {numbers(900)}"), (3, numbers(3000))]
    items = spark.createDataFrame([(1, f"{heading} {numbers(1000)}")], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert sorted(r.doc_id for r in found) == [1, 2]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_dedup.near_groups(docs).count() == near_dedup.drop_near_copies(docs).count() == 0
    assert decontamination.find_leaks(docs, items).count() == 0
