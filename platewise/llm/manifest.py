"""A signed-off state of a dataset as a Merkle tree, and proof of what changed since.

Rows are leaves, in order within their group (one tree per group, and one over
the groups).  Trees are built in blocks of aligned leaves, so a task holds one
block, however large a group is, and the blocks' tops are the leaves of the next
round.  A changed row gives a version of its block's tree that shares every node
with the original but the row's ancestors; the round above goes on with its top.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.store import bound_batches, store

# Nodes that have a common parent, and levels of a block: 729 leaves.
RUN, LEVELS = 3, 6

PROOFS = "array<struct<siblings: array<string>, folded_root: string>>"


def row_digest(*fields: Column) -> Column:
    """The digest of a row: each field as its number of bytes, a colon and the value; null is a dash."""
    texts = [field.cast("string") for field in fields]
    framed = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*framed), 256)


class Node(NamedTuple):
    """A node of a tree that never changes; versions share their nodes."""

    digest: str
    children: tuple[Node, ...] = ()


def parent(children: Iterable[Node]) -> Node:
    children = tuple(children)
    return Node(digest(child.digest for child in children), children)


def digest(parts: Iterable[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def height(leaves: int, levels: int) -> int:
    """Levels of a block in a tree with so many leaves: no more than lead to one top, none for a lone leaf."""
    return next((level for level in range(levels) if RUN**level >= leaves), levels)


def grow(digests: Sequence[str], levels: int) -> Node:
    """The top of a new tree, ``levels`` above these leaves."""
    nodes = [Node(d) for d in digests]
    for _ in range(levels):
        nodes = [parent(nodes[i:i + RUN]) for i in range(0, len(nodes), RUN)]
    return nodes[0]


def changed(top: Node, place: int, levels: int, leaf_digest: str) -> Node:
    """The version of a tree with another leaf at ``place``; only its ancestors are new."""
    if not levels:
        return Node(leaf_digest)
    child, place = divmod(place, RUN**(levels - 1))
    return parent((*top.children[:child], changed(top.children[child], place, levels - 1, leaf_digest),
                   *top.children[child + 1:]))


def siblings(top: Node, place: int, levels: int) -> list[str]:
    """Two texts for each level from the leaf at ``place`` upwards: the digests left and right of its ancestor."""
    found = []
    while levels:
        levels -= 1
        child, place = divmod(place, RUN**levels)
        found += ["".join(n.digest for n in top.children[child + 1:]), "".join(n.digest for n in top.children[:child])]
        top = top.children[child]
    return found[::-1]


def prove(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """A proof for every leaf, and the root that it leads to as it is now.

    Columns of ``leaves``: ``tree`` and ``key`` (of any type with an order, null
    first), ``leaf`` (a digest) and ``found`` (the digest of the row as it is now,
    null if it is the same).  Result: ``tree``, ``key``, ``leaf``; ``subroot``, the
    top of its tree; ``root``, the top of the tree over all trees in order;
    ``siblings``, two texts for each level up to the root: the digests left and
    right of its ancestor; ``folded_root``, the root with the digest that was
    found, equal to ``root`` only if the row is unchanged.

    Repeated rows are leaves of their own; leaves with equal keys are in order of
    their digests.  Without leaves the result is empty.  Other columns play no part.
    ``levels`` is the height of a block, which changes no digest.
    """
    bound_batches(leaves.sparkSession)
    rows = store(leaves.select("tree", F.struct("key", "leaf", "found").alias("node")), "leaves")
    trees = _rounds(rows, levels)
    subroots = _tops(trees[-1], levels).select(
        F.lit(0).alias("tree"), F.struct(F.col("tree").alias("key"), "node.leaf", "node.found").alias("node"))
    over = _rounds(subroots, levels)
    root = _tops(over[-1], levels).select("tree", "place", F.lit(None).cast("string").alias("subroot"),
                                  F.col("node.leaf").alias("root"), F.array().cast("array<string>").alias("siblings"))
    above = _proofs(over, root, levels).select(F.col("key").alias("tree"), F.lit(0).cast("long").alias("place"),
                                       F.col("leaf").alias("subroot"), "root", "siblings")
    return _proofs(trees, above, levels)


def _rounds(rows: DataFrame, levels: int) -> list[DataFrame]:
    """The blocks of all trees over ``rows``, from the leaves to the round in which each tree is one block."""
    rounds = [_blocks(_placed(rows), levels)]
    while not rounds[-1].where(F.col("size") > RUN**levels).isEmpty():
        rounds.append(_blocks(_tops(rounds[-1], levels), levels))
    return rounds


def _placed(rows: DataFrame) -> DataFrame:
    """Each node's place in its tree, and the tree's size.

    Rows are sorted in parts, so a large tree isn't one task's; what lies in
    earlier parts of the tree is added to the place within the part.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = store(rows.repartitionByRange(parts, "tree", "node").sortWithinPartitions("tree", "node")
                    .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")),
                    "ordered-leaves")
    tree = Window.partitionBy("tree")
    runs = (ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
            .select(F.col("tree").alias("run_tree"), F.col("part").alias("run_part"), F.sum("rows").over(tree).alias("size"),
                    (F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift")))
    return (ordered.join(runs, F.col("tree").eqNullSafe(F.col("run_tree")) & (F.col("part") == F.col("run_part")))
            .select("tree", (F.col("row") + F.col("shift")).alias("place"), "size", "node"))


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """Nodes in aligned blocks, each with its top."""
    blocks = (nodes.groupBy("tree", F.expr(f"place div {RUN**levels}").alias("block"))
              .agg(F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("place", "node"))).alias("placed"))
              .select("tree", "block", "size", F.col("placed.node").alias("nodes")))
    return store(blocks.withColumn("top", F.pandas_udf(_top, "string")("nodes.leaf", "size", F.lit(levels))), "blocks")


def _tops(blocks: DataFrame, levels: int) -> DataFrame:
    """The tops of the blocks as nodes of the next round."""
    return blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / RUN**levels).alias("size"),
                         F.struct(F.lit(None).cast("string").alias("key"), F.col("top").alias("leaf"),
                                  F.lit(None).cast("string").alias("found")).alias("node"))


def _proofs(rounds: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The proofs of all leaves, from those of the trees' tops (``above``) down through the rounds."""
    for blocks in reversed(rounds):
        above = above.withColumnsRenamed({"tree": "top_tree", "siblings": "above"})
        joined = blocks.join(above, F.col("tree").eqNullSafe(F.col("top_tree")) & (F.col("block") == F.col("place")))
        proofs = F.pandas_udf(_block_proofs, PROOFS)("nodes.leaf", "nodes.found", "size", F.lit(levels), "above")
        above = joined.select(
            "tree", "block", "subroot", "root",
            F.posexplode(F.arrays_zip("nodes", proofs.alias("proofs"))).alias("at", "leaf")
        ).select("tree", (F.col("block") * RUN**levels + F.col("at")).alias("place"), "leaf.nodes.key", "leaf.nodes.leaf",
                 "subroot", "root", "leaf.proofs.siblings", "leaf.proofs.folded_root")
    return above.drop("place")


def _top(leaves: pd.Series, sizes: pd.Series, levels: pd.Series) -> pd.Series:
    return pd.Series([grow(block, height(size, most)).digest for block, size, most in zip(leaves, sizes, levels)], dtype=object)


def _block_proofs(leaves: pd.Series, found: pd.Series, sizes: pd.Series, levels: pd.Series, above: pd.Series) -> pd.Series:
    def proofs(block: Sequence[str], now: Sequence[str | None], levels: int, above: list[str]) -> Iterator[dict]:
        top = grow(block, levels)
        for place, (old, new) in enumerate(zip(block, now)):
            version = changed(top, place, levels, old if new is None else new).digest
            for left, right in zip(above[::2], above[1::2]):
                version = digest((left, version, right))
            yield {"siblings": siblings(top, place, levels) + above, "folded_root": version}

    return pd.Series([list(proofs(block, now, height(size, most), list(over)))
                      for block, now, size, most, over in zip(leaves, found, sizes, levels, above)], dtype=object)
