"""Near-duplicate documents by fast similarity sketching.

A document is the set of its word shingles.  Its sketch is filled in rounds:
in each round every shingle falls into a hashed bin and the least value of the
round stays, until no bin is empty, so that each coordinate is as good as a
min-hash at a cost near the size of the set.  Bands of coordinates put similar
sets into common buckets.  In each bucket the most central set is linked with
the others, and every link is verified on the full sets; groups of documents
are what verified links connect.

Two similar sets may share buckets only with centres that neither resembles.
Sets that are still apart from others in their buckets are therefore joined once
more, by their rarest shingles: similar sets must have one of these in common.

Equal sets are one node throughout, and a bucket of n sets makes n - 1 links,
so large groups of copies cost no more than their rows.  The second join pairs
sets of different groups only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.sift import make_sift, passes
from platewise.llm.store import bound_batches, store, store_rows
from platewise.llm.words import mix, shingle_set, word_hashes

SHINGLE = 5
PERCENT = 80
# At a similarity of 0.8, (1 - 0.8^5)^40 = 1 pair in 8 million shares no bucket.
BANDS, ROWS = 40, 5
# Shingles are ranked by how often their slot of a table of this size is hit.
RANK_BITS = 20
PACKED = 1 << 14  # slots in one row
# Label of sets that no row with an id has.
NO_ID = 2**63 - 1


def sketch(shingles: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """The set's sketch: one value for each of ``size`` bins, none left empty."""
    values = np.zeros(size, np.uint64)
    empty = np.ones(size, bool)
    for turn in range(2 * size):
        hashed = mix(shingles ^ mix(np.array([turn + 1], np.uint64)))
        if turn < size:
            bins = ((hashed >> np.uint64(40)) % np.uint64(size)).astype(np.int64)
            wanted = empty[bins]
            bins, hashed = bins[wanted], hashed[wanted]
        else:  # each of the last rounds fills one bin for certain
            bins = np.full(len(hashed), turn - size)
            if not empty[turn - size]:
                continue
        order = np.argsort(hashed)[::-1]
        values[bins[order]] = hashed[order]  # the least comes last and stays
        empty[bins] = False
        if not empty.any():
            break
    return values


def band_keys(shingles: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """The set's bucket in each band."""
    grid = sketch(shingles, bands * rows).reshape(bands, rows)
    keys = np.arange(bands, dtype=np.uint64)
    for k in range(rows):
        keys = mix(keys) + grid[:, k]
    return keys


def _sets(docs: DataFrame, size: int, texts: DataFrame | None = None) -> DataFrame:
    """Rows of row_id, doc_id and text with, in place of the text, text_key and set_key, n_shingles and numbers.

    ``numbers`` are the set's buckets; with ``texts``, a column of text keys,
    they are its shingles, and most other texts are passed over.  A text
    without words has an empty set_key.
    """
    bound_batches(docs.sparkSession)
    wanted = None if texts is None else SparkSession.active().sparkContext.broadcast(make_sift(texts))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                if wanted:
                    part = part.filter(pa.array(passes(wanted.value, part.column(2).to_numpy().view(np.uint64))))
                keys, sizes, values = [], [], []
                for text in part.column(3).to_pylist():
                    shingles = shingle_set(word_hashes(text or b""), size)
                    keys.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else b"")
                    sizes.append(len(shingles))
                    values.append((band_keys(shingles) if wanted is None and len(shingles) else shingles).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), part.column(2), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()),
                     pa.array(values, pa.list_(pa.int64()))],
                    ["row_id", "doc_id", "text_key", "set_key", "n_shingles", "numbers"])

    return docs.select("row_id", "doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary")).mapInArrow(
        found, "row_id long, doc_id long, text_key long, set_key binary, n_shingles long, numbers array<long>")


def shared_buckets(sets: DataFrame) -> DataFrame:
    """set_key, n_shingles, bucket and its members, for buckets of more than one set."""
    # Half as long as the keys themselves; two keys of one number would only add members.
    number = F.xxhash64("set_key").alias("number")
    entries = sets.select(number, F.explode("numbers").alias("bucket"))
    full = store(entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "buckets")
    return store(entries.join(full, "bucket").join(sets.select(number, "set_key", "n_shingles"), "number").drop("number"),
                 "shared-buckets")


def candidate_links(shared: DataFrame) -> DataFrame:
    """Links from the most central set of each bucket to its others: a, b."""
    # The set that all others resemble, such as the text that was copied and
    # changed, meets the most others over all its buckets.
    central = shared.groupBy("set_key").agg(F.sum("members").alias("met"))
    ranked = shared.join(central, "set_key")
    hubs = store(ranked.groupBy("bucket").agg(F.max(F.struct("met", "set_key", "n_shingles")).alias("hub")), "hubs")
    near = (F.least("n_shingles", "hub.n_shingles") * 100 >= PERCENT * F.greatest("n_shingles", "hub.n_shingles"))
    return (shared.join(hubs, "bucket").where(near & (F.col("set_key") != F.col("hub.set_key")))
            .select(F.col("hub.set_key").alias("a"), F.col("set_key").alias("b")).distinct())


def _slot_ranks(shingles: DataFrame) -> np.ndarray:
    """For each slot of the ranking table, the magnitude of the number of shingles that fall into it.

    A byte each, packed into few rows on the way to the driver.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << RANK_BITS, np.int64)
        for batch in batches:
            total += np.bincount(_slots(batch.column(0).flatten().to_numpy()), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    def packed(slots: pa.Table) -> pa.Table:
        ranks = np.zeros(PACKED, np.uint8)
        places = slots["slot"].to_numpy()
        ranks[places % PACKED] = slots["rank"].to_numpy()
        return pa.table({"row": pa.array([places[0] // PACKED]), "ranks": pa.array([ranks.tobytes()], pa.binary())})

    counts = shingles.select("numbers").mapInArrow(counted, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    ranks = counts.select("slot", F.ceil(F.log2(F.col("n") + 1)).cast("byte").alias("rank"))
    rows = ranks.groupBy(F.expr(f"slot div {PACKED}")).applyInArrow(packed, "row long, ranks binary")
    found = np.zeros((-(-(1 << RANK_BITS) // PACKED), PACKED), np.uint8)
    for row in rows.toLocalIterator():
        found[row["row"]] = np.frombuffer(row["ranks"], np.uint8)
    return found.ravel()


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (mix(shingles.view(np.uint64)) >> np.uint64(64 - RANK_BITS)).astype(np.int64)


def remaining_links(shared: DataFrame, shingles: DataFrame, roots: DataFrame) -> DataFrame:
    """Links between sets of different groups that may be similar though no centre joined them: a, b.

    Of n shingles, a similar set has at least 80 %, so of the n - 80 % + 1 that
    come first in an order common to all sets it has at least one.  Any order
    will do; with the rarest first, few other sets have one too.  Where the first
    that two sets share comes too late in one of them, what follows can't be enough.
    """
    grouped = shared.select("set_key", "bucket").join(roots.select("set_key", F.col("root.node").alias("group")), "set_key")
    mixed = (grouped.groupBy("bucket").agg(F.min("group").alias("least"), F.max("group").alias("most"))
             .where("least != most").select("bucket"))
    apart = store(grouped.join(mixed, "bucket").select("set_key", "group").distinct(), "sets-apart")
    if apart.isEmpty():
        return apart.select(F.col("set_key").alias("a"), F.col("set_key").alias("b"))
    wanted = store(shingles.join(apart, "set_key"), "shingles-apart")
    ranks = SparkSession.active().sparkContext.broadcast(_slot_ranks(wanted))

    @F.arrow_udf("array<long>")
    def rarest(sets: pa.Array) -> pa.Array:
        firsts = []
        for one in sets:
            values = one.values.to_numpy()
            order = np.lexsort((values, ranks.value[_slots(values)]))
            firsts.append(values[order[:len(values) - -(-PERCENT * len(values) // 100) + 1]])
        return pa.array(firsts, pa.list_(pa.int64()))

    sets, groups = F.xxhash64("set_key").alias("set"), F.xxhash64("group").alias("group")
    entries = store(wanted.select(sets, groups, F.size("numbers").alias("n"), F.posexplode(rarest("numbers")).alias("place", "shingle"))
                    .select("set", "group", "n", (F.col("n") - F.col("place")).alias("left"), "shingle"), "rarest-shingles")

    def side(rows: DataFrame, end: str, *shared: str) -> DataFrame:
        return rows.select(*shared, *[F.col(c).alias(f"{c}_{end}") for c in rows.columns if c not in shared])

    near = F.least("left_a", "left_b") * (100 + PERCENT) >= PERCENT * (F.col("n_a") + F.col("n_b"))
    # Groups meet first, each by the most that any of its sets could have in common with another.
    best = entries.groupBy("shingle", "group").agg(F.min("n").alias("n"), F.max("left").alias("left"))
    pairs = (side(best, "a", "shingle").join(side(best, "b", "shingle"), "shingle")
             .where((F.col("group_a") < F.col("group_b")) & near).select("shingle", "group_a", "group_b"))
    candidates = (pairs.join(side(entries, "a", "shingle"), ["shingle", "group_a"])
                  .join(side(entries, "b", "shingle"), ["shingle", "group_b"]).where(near).select("set_a", "set_b").distinct())
    keys = apart.select(sets, "set_key")
    return (candidates.join(keys.select(F.col("set").alias("set_a"), F.col("set_key").alias("a")), "set_a")
            .join(keys.select(F.col("set").alias("set_b"), F.col("set_key").alias("b")), "set_b").select("a", "b"))


def verified(links: DataFrame, shingles: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The links whose full sets have at least ``percent`` % of their union in common."""
    one = shingles.select(F.col("set_key").alias("a"), F.col("numbers").alias("first"))
    other = shingles.select(F.col("set_key").alias("b"), F.col("numbers").alias("second"))
    common = F.size(F.array_intersect("first", "second"))
    union = F.size("first") + F.size("second") - common
    return links.join(one, "a").join(other, "b").where(100 * common >= percent * union).select("a", "b")


def components(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """The root that each linked node reaches: node, root, a struct of the least label and its node.

    ``nodes`` has node and label.  Every round gives each node the least label
    among its neighbours' and then that of the node which had it first, so the
    rounds grow with the logarithm of the longest chain.
    """
    both = store(links.unionByName(links.select(F.col("a").alias("b"), F.col("b").alias("a"))).distinct(), "links")
    linked = both.select(F.col("a").alias("node")).distinct()
    # Labels need not be unique, so the nodes themselves are ranked by (label, node).
    state = store(nodes.join(linked, "node").select("node", F.struct("label", "node").alias("root")), "roots")
    while True:
        lowest = (both.join(state.select(F.col("node").alias("b"), "root"), "b")
                  .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near")))
        joined = state.join(lowest, "node").select("node", "root", F.least("root", "near").alias("near"))
        ahead = state.select(F.col("node").alias("via"), F.col("root").alias("far"))
        moved = store(joined.join(ahead, F.col("near.node") == F.col("via")).select(
            "node", F.least("near", "far").alias("root"), (F.least("near", "far") != F.col("root")).alias("moved")), "roots")
        state = moved.select("node", "root")
        if moved.where("moved").isEmpty():
            return state


def _roots(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """set_key and root of every set, its own where it has no link."""
    return store(nodes.join(components(links, nodes), "node", "left").select(
        F.col("node").alias("set_key"), F.coalesce("root", F.struct("label", "node")).alias("root")), "groups")


def _joined_roots(links: DataFrame, roots: DataFrame) -> DataFrame:
    """``roots`` after more links, which now tie whole groups together."""
    root_of = lambda name: roots.select(F.col("set_key").alias(name), F.col("root").alias(f"root_{name}"))
    groups = store(links.join(root_of("a"), "a").join(root_of("b"), "b").select("root_a", "root_b"), "links-of-groups")
    nodes = groups.select(F.explode(F.array("root_a", "root_b")).alias("root")).distinct().select("root.node", "root.label")
    joined = components(groups.select(F.col("root_a.node").alias("a"), F.col("root_b.node").alias("b")), nodes)
    moved = joined.select(F.col("node").alias("old"), F.col("root").alias("new"))
    return store(roots.join(moved, F.col("root.node") == F.col("old"), "left").select(
        "set_key", F.coalesce("new", "root").alias("root")), "groups")


def _grouped(rows: DataFrame, size: int) -> DataFrame:
    """Rows of row_id, doc_id and text with n_shingles and root, which tells their group (null: no words)."""
    found = store(_sets(rows, size), "sketches")
    worded = found.where("n_shingles > 0")
    # Equal sets are one node, labelled with their least id; null ids come last.
    sets = store(worded.groupBy("set_key", "n_shingles").agg(
        F.coalesce(F.min("doc_id"), F.lit(NO_ID)).alias("label"),
        F.min(F.struct("text_key", "numbers")).alias("one")).select(
        "set_key", "n_shingles", "label", "one.text_key", "one.numbers"), "distinct-sets")
    shared = shared_buckets(sets)
    # Only texts that share a bucket are turned into sets again; texts themselves aren't moved.
    texts = store(sets.join(shared.select("set_key").distinct(), "set_key").select("text_key"), "candidate-texts")
    shingles = store(_sets(rows, size, texts).join(texts, "text_key", "left_semi").select("set_key", "numbers")
                     .dropDuplicates(["set_key"]), "shingles")
    nodes = sets.select(F.col("set_key").alias("node"), "label")
    links = store(verified(store(candidate_links(shared), "candidates"), shingles), "verified")
    roots = _roots(links, nodes)
    more = store(verified(store(remaining_links(shared, shingles, roots), "remaining"), shingles), "verified")
    if not more.isEmpty():
        roots = _joined_roots(more, roots)
    return found.select("row_id", "doc_id", "set_key", "n_shingles").join(roots, "set_key", "left")


def near_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """For each row of ``docs``, the group of similar texts it belongs to.

    Texts are linked when the sets of their runs of ``shingle`` words (A-Z in
    lower case) have 80 % of their union in common.  Fewer words are one run; a
    text without words, or null, has an empty set and is linked with nothing.

    Returns doc_id, n_shingles, component_id (the least id that links reach,
    its own included) and kept (whether that is its own id).  Rows without an
    id take their group's; where no row of the group has one, it is null and
    kept is true.
    """
    rows = docs.select(F.lit(None).cast("long").alias("row_id"), F.col(doc_id).cast("long").alias("doc_id"),
                       F.col(text).cast("string").alias("text"))
    least = F.col("root.label")
    component = F.when(F.col("root").isNull(), F.col("doc_id")).when(least < NO_ID, least)
    return _grouped(rows, shingle).select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("component_id").isNull() | F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with one row of each group of similar texts, columns unchanged.

    The row with the least id stays; texts without words all stay.
    """
    stored = store_rows(docs, "documents")
    rows = stored.select("row_id", F.col("document")[doc_id].cast("long").alias("doc_id"),
                         F.col("document")[text].cast("string").alias("text"))
    grouped = store(_grouped(rows, shingle).where("root is not null").select("row_id", "doc_id", "root"), "grouped")
    first = F.struct(F.coalesce("doc_id", F.lit(NO_ID)), "row_id")
    stay = grouped.groupBy("root").agg(F.min(first)["row_id"].alias("row_id"))
    dropped = store(grouped.join(stay, "row_id", "left_anti").select("row_id"), "dropped")
    return stored.join(dropped, "row_id", "left_anti").select("document.*")
