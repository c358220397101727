"""A manifest of a dataset as Merkle trees, and what a changed row does to it.

Each row is a leaf. The leaves of a tree are in order, and every ``ARITY``
neighbours are hashed into a node of the next level until one node is left.

A tree is built in aligned blocks of ``ARITY ** height`` neighbours, each by
one task, so no task holds more of it however large the tree is; the roots of
the blocks are the leaves of the same problem again. Trees never change: a
changed leaf makes a new version, which copies the leaf's ancestors only and
shares every other node with the old tree. The shared nodes that a version
needs are the siblings on the way to the root, which each leaf carries.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.operators.batches import with_position
from cardlake.session import shared_root

ARITY = 3
HEIGHT = 7  # levels that one task builds: 2187 leaves
STEPS = "array<struct<before:string,after:string>>"


def leaf(*columns: str | Column) -> Column:
    """The digest of a row: of each value's length in bytes, ``:`` and the
    value, or of ``-`` for a null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def levels(digests: list[str], height: int | None) -> list[list[str]]:
    """The nodes over these leaves, level by level; without a height, up to a single node."""
    found = [digests]
    while len(found) <= height if height is not None else len(found[-1]) > 1:
        low = found[-1]
        found.append([hashlib.sha256("".join(low[k:k + ARITY]).encode()).hexdigest() for k in range(0, len(low), ARITY)])
    return found


def siblings(tree: list[list[str]], place: int) -> list[dict]:
    """What stands before and after a leaf's ancestor in its run, on every level below the top."""
    steps = []
    for nodes in tree[:-1]:
        start = place - place % ARITY
        steps.append({"before": "".join(nodes[start:place]), "after": "".join(nodes[place + 1:start + ARITY])})
        place //= ARITY
    return steps


def _tree(block: pa.Table, height: int) -> list[list[str]]:
    """A block's nodes; a block that is the whole tree ends at its root."""
    whole = block["size"][0].as_py() <= ARITY ** height
    return levels(block["digest"].to_pylist(), None if whole else height)


def _top(block: pa.Table, height: int) -> pa.Table:
    """The root of a block, as a leaf of the tree above."""
    block, leaves = block.sort_by("place"), ARITY ** height
    place, size = block["place"][0].as_py() // leaves, -(-block["size"][0].as_py() // leaves)
    return pa.table({"tree": block["tree"][:1], "place": [place], "size": [size], "digest": _tree(block, height)[-1]})


def _continue(block: pa.Table, above: pa.Table, height: int) -> pa.Table:
    """Give each leaf of a block its way to the block's root and on from there."""
    block = block.sort_by("place")
    tree, rest = _tree(block, height), above["way"][0].as_py()
    ways = pa.array([siblings(tree, k) + rest for k in range(len(block))], above["way"].type)
    roots = {c: pa.repeat(above[c][0], len(block)) for c in ("subroot", "root")}
    return block.drop_columns(["size", "digest"]).append_column("subroot", roots["subroot"]).append_column(
        "root", roots["root"]).append_column("way", ways)


def _blocks(nodes: DataFrame, height: int) -> GroupedData:
    return nodes.groupBy("tree", F.floor(F.col("place") / ARITY ** height).alias("block"))


def upwards(leaves: DataFrame, height: int) -> list[DataFrame]:
    """The leaves, the roots of their blocks, the roots of the blocks of
    these, and so on until every tree has one node."""
    found = [leaves]
    while not found[-1].where("size > 1").isEmpty():
        nodes = _blocks(found[-1].select("tree", "place", "size", "digest"), height)
        found.append(nodes.applyInArrow(lambda block: _top(block, height),
                                        "tree long, place long, size long, digest string").checkpoint())
    return found


def downwards(nodes: list[DataFrame], ends: DataFrame, height: int) -> DataFrame:
    """For every leaf the way to the root, one block after the other.

    ``ends`` has a row for each tree: ``tree``, ``place`` (0), ``subroot``,
    ``root`` and the ``way`` from there on."""
    for lower in reversed(nodes[:-1]):
        own = T.StructType([f for f in lower.schema if f.name not in ("size", "digest")])
        known = T.StructType([*own, *[f for f in ends.schema if f.name in ("subroot", "root", "way")]])
        tops = ends.select("tree", "place", "subroot", "root", "way").groupBy("tree", "place")
        ends = _blocks(lower, height).cogroup(tops).applyInArrow(
            lambda block, above: _continue(block, above, height), known)
    return ends


def version(way: Column | str, digest: Column | str) -> Column:
    """What the tree's version with this digest in the leaf's place has of its
    own: the leaf, its ancestors and, last, the root. All other nodes are the
    old tree's."""
    start = F.array(F.col(digest) if isinstance(digest, str) else digest)
    return F.aggregate(way, start, lambda new, s: F.array_append(
        new, F.sha2(F.concat(s["before"], F.element_at(new, -1), s["after"]), 256)))


def manifest(rows: DataFrame, group: str, order: str, digest: str = "leaf", height: int = HEIGHT) -> DataFrame:
    """Build a tree for every group of rows, and one over the groups' roots.

    Leaves are ordered by ``order``, groups by name with the null one first.
    Returns the columns of ``rows`` with ``subroot``, ``root`` and ``way``: from
    the leaf upwards, the siblings before and after each node. Rows alike in
    ``order`` are put in order of their digests. All columns of ``rows`` are
    moved, so select ids and digests only. An empty table gives an empty one.
    """
    shared_root(rows.sparkSession)
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), F.col(group).alias("group"),
                         F.col(order).alias("order"), F.col(digest).alias("digest")).checkpoint()
    placed = with_position(packed, ["group", "order", "digest"], "position")
    groups = with_position(placed.groupBy("group").agg(
        F.min("position").alias("first"), F.count(F.lit(1)).alias("size")), ["group"], "tree").checkpoint()
    leaves = placed.join(groups.withColumnRenamed("group", "name"), F.col("group").eqNullSafe(F.col("name"))).select(
        "tree", (F.col("position") - F.col("first")).alias("place"), "size", "digest", "row").checkpoint()

    nodes = upwards(leaves, height)
    subroots = nodes[-1].select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"),
                                F.lit(groups.count()).cast("long").alias("size"), "digest",
                                F.col("digest").alias("name")).checkpoint()
    above = upwards(subroots, height)
    roots = above[-1].select("tree", "place", F.col("digest").alias("subroot"), F.col("digest").alias("root"),
                             F.array().cast(STEPS).alias("way"), *([F.col("name")] if len(above) == 1 else []))
    ends = downwards(above, roots, height).select(
        (F.col("place") + 1).alias("tree"), F.lit(0).cast("long").alias("place"), F.col("name").alias("subroot"),
        "root", "way").checkpoint()
    if len(nodes) == 1:
        ends = leaves.select("tree", "place", "row").join(ends, ["tree", "place"])
    return downwards(nodes, ends, height).select("row.*", "subroot", "root", "way")
