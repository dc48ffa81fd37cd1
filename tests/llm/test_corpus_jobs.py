"""The corpus jobs and the pipeline on small tables made up for the test, against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from platewise.llm import queries

WORDS = {"en": "the house and of with water thing under garden", "de": "der und von mit haus wasser ding unter garten"}
ITEM = "Which old bridge crosses the wide river between both small towns of the valley"


def prose(lang: str, seed: int, count: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS[lang].split(), k=count))


def rows() -> list[tuple]:
    """Plain texts and, from id 100, special ones; the credential is made up for the test."""
    found = [(i, prose(lang, i), lang) for i, lang in enumerate(["en", "de"] * 30)]
    special = [prose("en", 2).upper(), prose("en", 4) + " end", prose("en", 900) + f" {ITEM}. " + prose("en", 901), "12 34 !", None, "",
               "password = abcdef0123456789x\nline two", prose("de", 902, 6000)]
    return found + [(100 + i, text, "en") for i, text in enumerate(special)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(*r, None if r[0] % 5 == 0 else f"s{r[0] % 3}", len(r[1] or "")) for r in rows()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, 0, i % 2) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{path}/{name}.parquet").limit(0).write.parquet(f"{path}/empty/{name}.parquet")
    return path


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.mark.parametrize("job, folds, held", [(queries.document_languages, 3, 1),
                                              (queries.document_toxicity, 4, 2)])
def test_models_hold_out_their_fold(spark, folder, job, folds, held):
    found = job(spark, folder).collect()
    assert sorted((r.doc_id, r.held_out) for r in found) == [(i, fold(i, folds) == held) for i, _, _ in rows()]
    if "predicted" in found[0]:
        assert all(r.predicted == (r.score >= 0.3) for r in found)
    if "lang_pred" in found[0]:
        assert all(r.lang_pred == (lang if re.search("[a-z]", text or "", re.I) else "und")
                   for r, (_, text, lang) in zip(sorted(found), rows()) if r.doc_id < 100 or r.doc_id in (103, 104, 105))


def token_ids() -> dict[int, list[int]]:
    reader = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return {i: [*reader.encode(text or "", add_special_tokens=False).ids, 1] for i, text, _ in rows()}


def test_packed_pieces_hold_every_token_once(spark, folder):
    ids, places, sequences = token_ids(), defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, folder).collect():
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part)) and r.doc_tokens == len(ids[r.doc_id])
        places[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces, total in [(places[i], len(ids[i])) for i in ids] + [(s, None) for s in sequences.values()]:
        end = 0
        for start, length in sorted(pieces):
            assert start == end and length > 0
            end += length
        assert end == total if total else end <= 2048


def test_checksums_of_copies_credentials_and_proofs(spark, folder):
    texts = {i: text for i, text, _ in rows()}
    same = {r.doc_id: r for r in queries.exact_copies(spark, folder).collect()}
    assert same.keys() == texts.keys() and (same[2].keep_id, same[2].group_size, same[2].kept) == (100, 2, False)
    assert all(r.text_sha256 == hashlib.sha256((texts[i] or "").lower().encode()).hexdigest() for i, r in same.items())
    secret = {r.doc_id: r for r in queries.credential_spans(spark, folder).collect()}
    assert secret.keys() == texts.keys() and secret[106].base_sha256 == hashlib.sha256(b"assign:0:28,hex:11:27").hexdigest()
    proofs = queries.tampering_proofs(spark, folder).collect()
    assert {r.doc_id: r.verified for r in proofs} == {i: fold(i, 2) != 0 or "\n" not in (t or "") for i, t in texts.items()}


def test_near_copies_and_leaks(spark, folder):
    groups = {r.doc_id: r.component_id for r in queries.near_copies(spark, folder).collect()}
    assert groups == {i: {100: 2, 101: 4}.get(i, i) for i, _, _ in rows()}
    assert [(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, folder).collect()] == [(102, 1)]


def test_the_pipeline_applies_every_stage(spark, folder):
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "language identification", "exact deduplication", "near deduplication", "benchmark decontamination", "packing"]
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    # Gone: a copy in capitals, one of two near copies, a benchmark item, and texts without letters.
    assert len(kept & {4, 101}) == 1
    assert kept - {4, 101} == {i for i, _, _ in rows()} - {2, 4, 101, 102, 103, 104, 105}
