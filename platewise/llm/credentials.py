"""Secrets in texts, linked from their parts.

Some credentials give themselves away: long assigned values, access ids, long
hexadecimal runs.  Others are weak on their own, such as a short password, a
bare 40-character key or a user name.  Those are reported only where
complementary parts lie close by: the parts of each text are found with their
positions and joined by interval, so that a weak secret needs an identifier or
an endpoint within its scope, and a weak identifier needs a secret.

Each text is read once, in place; only the parts' positions are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.store import store

# Characters between two parts of one credential at most.
SCOPE = 200

ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""
# Kind: pattern, group that holds the value, least characters of the value.
STRONG = {
    "assign": (rf"(?i:password|passwd|secret|token|api_?key){ASSIGNED}([A-Za-z0-9+/_.=-]+)", 1, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
WEAK = {
    "short_secret": (rf"(?i:password|passwd|secret|token|api_?key|pwd|passphrase){ASSIGNED}([^\s\"',;]+)", 1, 6),
    "bare_key": (r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])", 0, 40),
    "user": (rf"(?i:user(?:name)?|login|client_?id|account){ASSIGNED}([^\s\"',;]+)", 1, 3),
}
ENDPOINT = {
    "url": (r"\b(?i:[a-z][a-z0-9+.-]{1,20})://[^\s\"'<>]+", 0, 8),
    "host": (rf"(?i:host(?:name)?|server|endpoint){ASSIGNED}([^\s\"',;]+)", 1, 4),
}
PARTS = STRONG | WEAK | ENDPOINT
ROLES = {"assign": "secret", "hex": "secret", "short_secret": "secret", "bare_key": "secret",
         "access": "identifier", "user": "identifier", "url": "endpoint", "host": "endpoint"}
COMPLEMENTS = {"secret": ("identifier", "endpoint"), "identifier": ("secret",)}


def _steps(text: Column, hits: Column, pattern: str, group: int) -> Column:
    """For each match: characters since the one before, its characters and its value's."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else hits
    return F.when(F.size(hits) > 0, F.transform(
        F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits)).alias("gap"),
                     hits.alias("hit"), values.alias("value")),
        lambda m: F.struct(F.length(m["gap"]).cast("long").alias("gap"), F.length(m["hit"]).cast("long").alias("size"),
                           F.length(m["value"]).alias("value"))))


def find_parts(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` without ``text``, with the matches of each kind as array column ``kind``."""
    whole = F.coalesce(F.col(text), F.lit(""))
    hits = docs.select("*", *(F.regexp_extract_all(whole, F.lit(pattern), F.lit(0)).alias(f"_{kind}")
                              for kind, (pattern, _, _) in PARTS.items()))
    return hits.select(*docs.drop(text).columns, *(
        _steps(whole, F.col(f"_{kind}"), pattern, group).alias(kind)
        for kind, (pattern, group, _) in PARTS.items()))


def placed_parts(found: DataFrame) -> DataFrame:
    """One row per part: row_id, kind, start, end (characters, end exclusive)."""
    each = F.array(*(F.struct(F.lit(kind).alias("kind"), F.lit(least).alias("least"), F.col(kind).alias("matches"))
                     for kind, (_, _, least) in PARTS.items()))
    matches = (found.select("row_id", F.inline(each)).where("matches is not null")
               .select("row_id", "kind", "least", F.posexplode("matches").alias("pos", "match")))
    so_far = Window.partitionBy("row_id", "kind").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    return (matches.withColumn("end", F.sum(F.col("match.gap") + F.col("match.size")).over(so_far))
            .where("match.value >= least")
            .select("row_id", "kind", (F.col("end") - F.col("match.size")).alias("start"), "end"))


def linked(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak parts that have a complementary part within ``scope`` characters."""
    role = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))[F.col("kind")]
    parts = parts.withColumn("role", role)
    strong = F.col("kind").isin(*STRONG)
    # Both ends of each interval fall into cells of scope characters; parts in
    # reach of each other share a cell once one side is entered in its neighbours too.
    weak = (parts.where(F.col("kind").isin(*WEAK))
            .withColumn("cell", F.explode(F.sequence(F.floor(F.col("start") / scope) - 1,
                                                     F.floor(F.col("end") / scope) + 1)))
            .withColumn("needs", F.when(F.col("role") == "secret", F.array(*map(F.lit, COMPLEMENTS["secret"])))
                        .otherwise(F.array(*map(F.lit, COMPLEMENTS["identifier"])))))
    # A weak part found inside a strong one of the same text is that one.
    ends = F.array_distinct(F.array(F.floor(F.col("start") / scope), F.floor(F.col("end") / scope)))
    others = parts.select("row_id", F.explode(ends).alias("cell"), F.col("role").alias("other_role"),
                          F.col("start").alias("other_start"), F.col("end").alias("other_end"),
                          strong.alias("other_strong"))
    apart = (F.col("start") - F.col("other_end") <= scope) & (F.col("other_start") - F.col("end") <= scope)
    overlap = (F.col("start") < F.col("other_end")) & (F.col("other_start") < F.col("end"))
    return (weak.join(others, ["row_id", "cell"])
            .where(apart & (F.array_contains("needs", F.col("other_role")) & ~overlap | F.col("other_strong") & overlap))
            .groupBy("row_id", "kind", "start", "end").agg(F.bool_or(overlap).alias("covered"))
            .where("not covered").select("row_id", "kind", "start", "end"))


def find_credentials(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All credential spans of every row of ``docs``.

    Returns doc_id and spans, an array of (start, rank, kind, end) ordered by
    start and kind: the kinds of ``STRONG`` as they stand, those of ``WEAK``
    only where linked.  Positions count characters, the end is exclusive.  A
    null or empty text has an empty array; null and repeated ids pass through.
    """
    found = store(find_parts(docs.select(F.monotonically_increasing_id().alias("row_id"),
                                         F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text"), "parts")
    parts = store(placed_parts(found), "placed")
    spans = parts.where(F.col("kind").isin(*STRONG)).unionByName(linked(parts))
    rank = F.create_map(*(F.lit(x) for i, kind in enumerate(PARTS) for x in (kind, i)))[F.col("kind")]
    listed = spans.groupBy("row_id").agg(
        F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "kind", "end"))).alias("spans"))
    none = F.array().cast(listed.schema["spans"].dataType)
    return found.select("row_id", "doc_id").join(listed, "row_id", "left").select(
        "doc_id", F.coalesce("spans", none).alias("spans"))
