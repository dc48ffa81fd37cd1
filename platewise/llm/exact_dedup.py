"""Exact deduplication by content-defined chunks.

A text is cut where its content says so: between two words whose letters meet
in a certain way, after a minimum length, or at a maximum length where no such
place comes.  Texts that differ in one place share the chunks beyond it.  Each chunk gets a
64-bit identifier, verified against the chunks' SHA-256 digests over the whole
corpus, and a document becomes its recipe: the ordered list of its chunks'
identifiers.  Documents are equal when their recipes are.  Texts are read once
where they lie; only identifiers and digests travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.store import store, store_rows

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Shortest chunk before a boundary may close it, and the longest chunk.
MIN_CHUNK = 1024
MAX_CHUNK = 16384
# A boundary: white space between such letters, some hundred characters apart
# in most languages, rare enough for shifted texts to meet at the same one.
BOUNDARY = r"[aeiou][nrs]\s(?=[bdfgkmpv])"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other characters as they are."""
    pure_ascii = F.length(text) == F.octet_length(text)
    return F.when(pure_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def chunks(text: Column, min_chars: int = MIN_CHUNK, max_chars: int = MAX_CHUNK) -> Column:
    """The content-defined chunks of ``text``, in order; together they are the text."""
    pattern = rf"(?s).{{{min_chars},{max_chars - 3}}}?{BOUNDARY}|.{{1,{max_chars}}}"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def recipes(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``text_sha256`` and ``recipe``, the verified chunk identifiers.

    The recipe is a struct: ``ids`` lists the chunks' 64-bit identifiers;
    ``digests`` is null unless one of those identifiers stands for two
    different chunks somewhere in the corpus, and then lists the chunks'
    SHA-256 digests, which decide.
    """
    whole = F.col("_text")
    cut = (docs.withColumn("_text", lower_ascii(F.coalesce(F.col(text), F.lit(""))))
           .withColumn("text_sha256", F.sha2(whole.cast("binary"), 256))
           .withColumn("_chunks", F.transform(chunks(whole), lambda c: F.struct(
               F.xxhash64(c).alias("id"), F.unhex(F.sha2(c.cast("binary"), 256)).alias("digest"))))
           .drop("_text", text))
    cut = store(cut, "chunks")
    # One row per identifier after map-side combining, however often a chunk repeats.
    clashes = (cut.select(F.inline("_chunks")).groupBy("id")
               .agg(F.min(F.hex("digest")).alias("low"), F.max(F.hex("digest")).alias("high"))
               .where("low <> high").select("id"))
    # By the birthday bound n^2 / 2^65 identifiers clash: none up to billions of chunks.
    clashing = [row.id for row in clashes.collect()]
    ids = F.col("_chunks.id")
    unsure = (F.arrays_overlap(ids, F.array(*map(F.lit, clashing))) if clashing else F.lit(False))
    return cut.withColumn("recipe", F.struct(
        ids.alias("ids"), F.when(unsure, F.col("_chunks.digest")).alias("digests"))).drop("_chunks")


def exact_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of ``docs``, the group of equal texts it belongs to.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty.  Of each group the row with the largest id stays; a null id loses to
    any other, and of rows that repeat the winning id exactly one stays.

    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    rows = recipes(docs.select(F.monotonically_increasing_id().alias("row_id"),
                               F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    return _groups(rows).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def _groups(rows: DataFrame) -> DataFrame:
    """``rows`` of row_id, doc_id and recipe with their group and whether they stay."""
    # Copies are combined before the shuffle; stored, the groups are joined as
    # a plain table, so that rows of one large group are spread over tasks.
    groups = store(rows.groupBy("recipe").agg(
        F.max(F.struct("doc_id", "row_id")).alias("keep"), F.count(F.lit(1)).alias("group_size")
    ).where("group_size > 1"), "copies")
    return (rows.join(groups, "recipe", "left")
            .withColumn("kept", F.coalesce(F.col("row_id") == F.col("keep.row_id"), F.lit(True)))
            .withColumn("keep_id", F.when(F.col("keep").isNull(), F.col("doc_id"))
                        .otherwise(F.col("keep.doc_id")))
            .withColumn("group_size", F.coalesce("group_size", F.lit(1).cast("long"))))


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without all but one row of each group of equal texts, columns unchanged."""
    stored = store_rows(docs, "documents")
    rows = recipes(stored.select("row_id", F.col("document")[doc_id].alias("doc_id"),
                                 F.col("document")[text].alias("text")))
    dropped = _groups(rows).where(~F.col("kept")).select("row_id")
    return stored.join(dropped, "row_id", "left_anti").select("document.*")
