"""Members who hold several ids, found by names and emails that are nearly the same."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ("first_name", "surname", "email")
# Edits that two members may differ by: in the email, and in all.
EMAIL_EDITS, EDITS = 1, 2
# People who share an email or nearly so are compared directly up to this number;
# beyond it, only those whose names are nearly the same as well.
FEW = 20


def duplicate_members(members: DataFrame) -> DataFrame:
    """Ids that belong to one person: member_id, person_id (the smallest of them) and id_count.

    Two members match if both have an email, and first name, surname and email
    differ by two edits at most, one of them in the email; case and outer white
    space don't count.  Ids that a chain of matches links are one person.

    Texts within one edit of each other become equal when at most one character is
    taken out of each, so members need only be compared if they share such a
    shortened email.  Where many do, they must share shortened names too.
    """
    clean = [F.coalesce(F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", "")), F.lit("")).alias(c) for c in FIELDS]
    known = members.select("member_id", *clean).where(F.col("email") != "")
    # Equal entries are one node; the people in it are linked without comparing them.
    nodes = known.groupBy(*FIELDS).agg(F.min("member_id").alias("node")).checkpoint()
    links = _links(nodes)
    groups = connected(links)
    persons = known.join(nodes, list(FIELDS)).join(groups, "node", "left").select(
        "member_id", F.coalesce("group", "node").alias("person_id"))
    counts = persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("id_count")).where(F.col("id_count") > 1)
    return persons.join(counts, "person_id").select("member_id", "person_id", "id_count")


def _shortened(text: Column) -> Column:
    """The text, and the text without each one of its characters."""
    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    without = F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.array_append(without, text))


def _links(nodes: DataFrame) -> DataFrame:
    """Pairs of nodes that match, each once, the smaller first."""
    keyed = nodes.select("*", F.explode(_shortened(F.col("email"))).alias("short")).withColumn("key", F.xxhash64("short")).drop("short")
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    shared = keyed.join(sizes, "key").checkpoint()
    few = shared.where(F.col("size") <= FEW)
    # Two edits in the names: two characters less, wherever they are.
    names = F.concat_ws("\n", "first_name", "surname")
    shorter = F.array_distinct(F.flatten(F.transform(_shortened(names), _shortened)))
    many = shared.where(F.col("size") > FEW).select("*", F.explode(shorter).alias("names")).withColumn(
        "key", F.xxhash64("key", "names")).drop("names")
    return _matches(few).unionByName(_matches(many)).distinct()


def _matches(keyed: DataFrame) -> DataFrame:
    left, right = keyed.alias("l"), keyed.alias("r")
    edits = {c: F.levenshtein(F.col(f"l.{c}"), F.col(f"r.{c}")) for c in FIELDS}
    pairs = left.join(right, (F.col("l.key") == F.col("r.key")) & (F.col("l.node") < F.col("r.node")))
    return pairs.where((edits["email"] <= EMAIL_EDITS) & (sum(edits.values()) <= EDITS)).select(
        F.col("l.node").alias("a"), F.col("r.node").alias("b"))


def connected(links: DataFrame) -> DataFrame:
    """The smallest node (``group``) that each linked ``node`` reaches.

    In turns, every node's larger neighbours, then its smaller ones, are tied to
    the smallest node it knows, until nothing moves.  The rounds grow with the
    logarithm of a chain's length, and a node with many links is never gathered.
    """
    edges = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where(F.col("high") != F.col("low"))
    edges = edges.distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least")).select("high", F.least("high", "least").alias("least"))
        # Larger neighbours of each node go to the least that it knows.
        edges = both.where(F.col("low") > F.col("high")).join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
        # Then the smaller ones, and the node itself.
        least = edges.groupBy("high").agg(F.min("low").alias("least"))
        known = edges.join(least, "high")
        edges = (known.where(F.col("low") != F.col("least")).select(F.col("low").alias("high"), F.col("least").alias("low"))
                 .unionByName(least.select("high", F.col("least").alias("low"))).distinct().checkpoint())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    groups = edges.select(F.col("high").alias("node"), F.col("low").alias("group"))
    return groups.unionByName(groups.select(F.col("group").alias("node"), "group").distinct())
