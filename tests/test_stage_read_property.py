"""Reading a stage folder numbers lines exactly however the files are split."""

from __future__ import annotations

import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st

from platewise.sources import stage

# File text made up for the test: field characters, commas, quotes, CRs, newlines
# and a two-byte character, so block boundaries fall inside lines and characters.
texts = st.text(alphabet='a1,"\r\né', max_size=300)


def expected_lines(text: str):
    """(line_no, line, is_first) the way a reader of the file sees it: only LF ends a line."""
    if text == "":
        return []
    lines = (text[:-1] if text.endswith("\n") else text).split("\n")
    non_empty = [i for i, line in enumerate(lines) if (line[:-1] if line.endswith("\r") else line) != ""]
    first = non_empty[0] if non_empty else None
    return [(i + 1, line, i == first) for i, line in enumerate(lines)]


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=3), st.integers(min_value=16, max_value=200))
def test_read_stage_matches_python_line_split(spark, files, split_bytes):
    root = tempfile.mkdtemp(prefix="platewise-stage-prop-")
    os.makedirs(os.path.join(root, "landing"))
    for n, text in enumerate(files):
        with open(os.path.join(root, "landing", f"f{n}.csv"), "w", encoding="utf-8", newline="") as handle:
            handle.write(text)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        rows = stage.read_stage(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    got = sorted((r.file_path, r.line_no, r.line, r.is_first) for r in rows)
    want = sorted((f"landing/f{n}.csv", *row) for n, text in enumerate(files) for row in expected_lines(text))
    assert got == want
