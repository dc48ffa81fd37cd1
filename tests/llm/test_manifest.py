"""Proofs of a manifest against a plain tree over all leaves."""

from __future__ import annotations

import zlib
from collections import defaultdict
from hashlib import sha256

import pytest

from platewise.llm import manifest, queries


def digest(parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top, and for each leaf what stands left and right of its ancestors."""
    paths, below, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for run in runs:
            for k in range(run, min(run + 3, len(nodes))):
                for leaf in below[k]:
                    paths[leaf].append(("".join(nodes[run:k]), "".join(nodes[k + 1:run + 3])))
        below = [sum(below[i:i + 3], []) for i in runs]
        nodes = [digest(nodes[i:i + 3]) for i in runs]
    return nodes[0], paths


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def expected(rows: list[tuple]) -> dict[int, tuple]:
    groups = defaultdict(list)
    for row in sorted(rows):
        groups[row[1]].append(row)
    sources = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([digest(map(field, row)) for row in groups[s]]) for s in sources]
    root, above = plain_tree([top for top, _ in trees])
    found = {}
    for source, (top, paths), over in zip(sources, trees, above):
        for row, path in zip(groups[source], paths):
            text = row[4]
            if text is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            folded = digest(map(field, (*row[:4], text)))
            for left, right in path + over:
                folded = digest([left, folded, right])
            found[row[0]] = (digest(map(field, row)), top, root, digest(a + b for a, b in path + over), folded, folded == root)
    return found


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_query_equals_a_plain_tree(spark, tmp_path, levels):
    """Also with small blocks, so that trees take several rounds, and with a source for each tree size."""
    sources = [None] * 4 + ["hot"] * 100 + ["one"] + ["é"] * 3 + ["z"] * 10 + ["Z"] * 28 + [""] * 2
    rows = [(i * 7 % 1009, source, None if i % 5 == 0 else "en", i, None if i % 11 == 0 else f"line {i}\n" * (i % 4))
            for i, source in enumerate(sources)]
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r[0]: tuple(r[1:]) for r in queries.tampering_proofs(spark, str(tmp_path), levels).collect()}
    assert found == expected(rows)
    assert {row[-1] for row in found.values()} == {True, False}


def test_versions_share_what_did_not_change():
    top = manifest.grow([digest([str(i)]) for i in range(20)], 3)
    version = manifest.changed(top, 4, 3, "new")
    assert version.digest != top.digest
    assert version.children[1] is top.children[1] and version.children[0].children[0] is top.children[0].children[0]
    assert manifest.changed(version, 4, 3, digest(["4"])) == top


def test_repeated_rows_and_an_empty_table(spark):
    rows = spark.createDataFrame([("a", 1, "x", None, 9)] * 3 + [("a", None, "y", "z", 9)],
                                 "tree string, key int, leaf string, found string, root int")
    proofs = manifest.prove(rows).collect()
    assert len(proofs) == 4
    assert [p.folded_root == p.root for p in proofs if p.key] == [True] * 3
    assert [p.folded_root == p.root for p in proofs if not p.key] == [False]
    assert manifest.prove(rows.limit(0)).collect() == []
