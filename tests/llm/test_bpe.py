"""Token ids against the tokenizer library, and the round trip back to the text."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from platewise.llm import bpe, queries
from platewise.llm.tokens import SPLIT


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={})


def ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def test_ids_equal_the_library_on_random_texts(vocabulary, library):
    signs = ["ab c", "  \t\n\r 　", "'s't ", "0123٣", "éüß漢字", "\U0001f600!?", "aaaa", "\x1c\x85"]
    made = random.Random(5)
    texts = ["".join(made.choice(made.choice(signs)) for _ in range(made.randint(0, 40))) for _ in range(5000)]
    encoded = vocabulary.encode(texts)
    assert [ids(e) for e in encoded] == library.encode_ordinary_batch(texts)
    assert [vocabulary.decode(e).decode() for e in encoded] == texts


def test_every_character(vocabulary, library):
    """Also those that one of the two character tables doesn't know yet."""
    characters = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x40000))))
    text = "a".join(characters[i:i + 3] for i in range(0, len(characters), 3))
    assert ids(vocabulary.encode([text])[0]) == library.encode_ordinary(text)


@pytest.mark.parametrize("letters", ["ab", "abcdefgh", "the"])
def test_long_run_without_a_space(vocabulary, library, letters):
    made = random.Random(6)
    text = "".join(made.choice(letters) for _ in range(200_000))
    assert ids(vocabulary.encode([text])[0]) == library.encode_ordinary(text)


def test_short_and_long_words_merge_alike(vocabulary, library, monkeypatch):
    made = random.Random(7)
    words = ["".join(made.choices("aeinrst\u00e9\u4e2d", k=made.randint(1, 60))).encode() for _ in range(3000)]
    expected = [library.encode_ordinary(word.decode()) for word in words]
    for longest in (0, bpe.LONGEST_ROW, 200):
        monkeypatch.setattr(bpe, "LONGEST_ROW", longest)
        assert [ids(found) for found in vocabulary.merged(words)] == expected


def test_words_of_usual_length_merge_without_a_queue(vocabulary, library, monkeypatch):
    """A queue takes time for every pair; only long words need one."""
    monkeypatch.setattr(bpe, "RankQueue", None)
    words = ["zxqv", "unbelievablyness", "\u4e2d\u00e9zq"]
    assert [ids(found) for found in vocabulary.merged([w.encode() for w in words])] == library.encode_ordinary_batch(words)


@pytest.mark.parametrize("missing", [b"", b"q"])
def test_rank_file_with_gaps(tmp_path, missing):
    """Ranks may leave numbers out, and a byte that only occurs in pairs needs no token of its own."""
    tokens = [bytes([i]) for i in range(256)] + [b"qu", b"ee", b"quee", b"en", b"queen"]
    ranks = {token: 3 * i for i, token in enumerate(tokens) if token != missing}
    (tmp_path / "ranks").write_bytes(b"".join(b"%s %d\n" % (base64.b64encode(t), r) for t, r in ranks.items()))
    vocabulary = bpe.Vocabulary(str(tmp_path / "ranks"))
    library = tiktoken.Encoding("gaps", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = ["queen", "a queue seen", "queequeen", "een" * 30]
    assert [ids(found) for found in vocabulary.encode(texts)] == library.encode_ordinary_batch(texts)


def test_long_text_is_cut_between_tokens(vocabulary, library, monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK", 50)
    text = "It's  far \n to   the 1234 hills, isn't it?  " * 40
    assert [ids(e) for e in vocabulary.encode([text, "", text])] == [library.encode_ordinary(t) for t in (text, "", text)]


def test_words_are_forgotten_in_time(vocabulary, library, monkeypatch):
    monkeypatch.setattr(bpe, "MAX_KNOWN", 10)
    for text in ("some words here", "other words there", "some words here"):
        assert ids(vocabulary.encode([text])[0]) == library.encode_ordinary(text)


def test_columns(spark):
    """Null and empty texts have no ids; repeated rows and columns of clashing names stay as they are."""
    rows = spark.createDataFrame([(None, 1), ("", 2), ("hello", 3), ("hello", 3)], "text string, ids int")
    found = rows.select("ids", bpe.encode(F.col("text")).alias("found"))
    found = found.select("*", bpe.decode(F.col("found")).alias("back")).orderBy("ids").collect()
    assert [bytes(r.back) for r in found] == [b"", b"", b"hello", b"hello"]
    assert [bytes(r.found) for r in found[:2]] == [b"", b""]
    assert rows.limit(0).select(bpe.encode(F.col("text"))).collect() == []


def test_query(spark, tmp_path, library):
    import hashlib
    texts = [(1, "One\n\ntwo  three"), (2, None), (3, "naïve \U0001f600")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.encoded_texts(spark, str(tmp_path)).collect()}
    for doc, text in texts:
        expected = library.encode_ordinary(text or "")
        assert found[doc].n_tokens == len(expected)
        assert found[doc].ids_sha256 == hashlib.sha256(np.array(expected, "<u4").tobytes()).hexdigest()
        assert found[doc].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_query_encodes_each_text_once(spark, tmp_path, monkeypatch):
    log = tmp_path / "log"

    class Logged:
        def encode(self, texts):
            with open(log, "a") as lines:
                lines.writelines(f"{text}\n" for text in texts)
            return [b"" for _ in texts]

        def decode(self, ids):
            return ids

    monkeypatch.setattr(bpe, "vocabulary", lambda path: Logged())
    spark.createDataFrame([(1, "one"), (2, "two")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert len(queries.encoded_texts(spark, str(tmp_path)).collect()) == 2
    assert sorted(log.read_text().split()) == ["one", "two"]
