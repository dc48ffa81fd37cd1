"""Token ids against the tokenizers library; packing as an exact round trip."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from platewise.llm import packing
from platewise.llm.tokens import Encoder

FOLDER = os.environ.get("TOKENIZER_DIR", "")
ENCODER = Encoder(FOLDER, max_words=50)


def reference():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


REFERENCE = reference()
ODD = ["", " ", "  a", "a ", "a  b", "a \n b", "\n", "don't we'll", "x" * 3000, "ß ñ 　 ö ü", "日本 語",
       "end<|endoftext|> of", " <|endoftext|>", "1,000.50 km", "a\tb \tc", "🙂 🙂🙂 é"]


def ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def test_ids_of_odd_texts():
    assert [ids(x) for x in ENCODER.encode(ODD)] == [
        x.ids for x in REFERENCE.encode_batch(ODD, add_special_tokens=False)]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab Z'sé.,\n\t1٣ñ日 "), max_size=30), max_size=4))
def test_ids_of_random_texts(texts):
    assert [ids(x) for x in ENCODER.encode(texts)] == [
        x.ids for x in REFERENCE.encode_batch(texts, add_special_tokens=False)]


def test_differencing_balances_windows():
    sizes = np.random.default_rng(0).integers(1, 512, 3000).tolist()
    chosen = packing.pack(sizes, 2048)
    sums = np.bincount(chosen, sizes)
    assert sums.max() <= 2048 and sum(sizes) / len(sums) > 0.97 * 2048
    assert packing.differencing([8, 7, 6, 5, 4], 2)[[0]].shape == (1,)
    assert sorted(np.bincount(packing.differencing([4, 5, 6, 7, 8], 2), [4, 5, 6, 7, 8])) == [14, 16]
    assert packing.pack([5], 5).tolist() == [0]


def test_packed_pieces_are_the_documents(spark):
    words = "an invented text of plain words for packing tests".split()
    rng = np.random.default_rng(1)
    docs = [(i, " ".join(rng.choice(words, n))) for i, n in enumerate(rng.integers(0, 300, 200))]
    docs += [(1000, None), (1001, "long " * 9000), (None, "no id"), (7, "id again"), (7, "id again")]
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, start int").repartition(3)
    rows = packing.pack_documents(frame, capacity=256, piece=64, group=8, tokenizer_dir=FOLDER).collect()

    whole = defaultdict(list)
    for r in rows:
        assert len(r.token_ids) == 4 * r.length and r.length > 0
        if r.doc_id is not None and r.doc_id != 7:
            whole[r.doc_id].append(r)
    for doc_id, text in docs:
        if doc_id is None or doc_id == 7:
            continue
        parts = sorted(whole[doc_id], key=lambda r: r.start)
        got = [x for r in parts for x in ids(r.token_ids)]
        assert got == REFERENCE.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r.start for r in parts] == np.cumsum([0] + [r.length for r in parts])[:-1].tolist()
        assert {r.doc_tokens for r in parts} == {len(got)}
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append(r)
    for parts in sequences.values():
        parts.sort(key=lambda r: r.offset)
        assert [r.offset for r in parts] == np.cumsum([0] + [r.length for r in parts])[:-1].tolist()
        assert sum(r.length for r in parts) <= 256
    total = sum(r.length for r in rows)
    assert total / (256 * len(sequences)) > 0.9


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, tokenizer_dir=FOLDER).count() == 0


def test_very_many_empty_texts_are_packed_in_bounded_groups(spark):
    from platewise.llm import packing
    docs = spark.range(0, 150_000, 1, 1).selectExpr("id AS doc_id", "'' AS text")
    found = packing.pack_documents(docs).groupBy("sequence_id").count().collect()
    assert sum(r["count"] for r in found) == 150_000 and max(r["count"] for r in found) <= 2048
    assert len(found) <= 1.02 * 150_000 / 2048 + 2
