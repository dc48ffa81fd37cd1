"""The CSV field splitter agrees with Python's csv module on generated lines."""

from __future__ import annotations

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from platewise.functions import csvtext

# Field text made up for the test: letters, spaces, commas, quotes and the NULL token.
plain = st.text(alphabet="ab 1.-", max_size=6)
quoted = st.text(alphabet='ab ,"1', max_size=6)
field = st.one_of(plain.map(lambda s: ("plain", s)), quoted.map(lambda s: ("quoted", s)),
                  st.just(("plain", "NULL")))
lines = st.lists(field, min_size=1, max_size=7)


def render(fields) -> str:
    out = []
    for kind, text in fields:
        out.append('"' + text.replace('"', '""') + '"' if kind == "quoted" else text)
    return ",".join(out)


def expected(line: str):
    row = next(csv.reader(io.StringIO(line), quotechar='"', doublequote=True, strict=True))
    return [None if v in ("", "NULL") else v for v in row]


@settings(max_examples=60, deadline=None)
@given(st.lists(lines, min_size=1, max_size=40))
def test_split_fields_matches_python_csv(spark, batch):
    rendered = [render(fields) for fields in batch]
    rendered = [r for r in rendered if r != ""]
    if not rendered:
        return
    df = spark.createDataFrame([(i, r + ("\r" if i % 2 else "")) for i, r in enumerate(rendered)],
                               "i int, line string")
    got = {row.i: row.f for row in df.select("i", csvtext.split_fields(F.col("line")).alias("f")).collect()}
    for i, line in enumerate(rendered):
        assert got[i] == expected(line), line
