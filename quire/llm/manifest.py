"""A manifest of a dataset as a tree of hashes, from which every row's membership can be proved.

Rows are hashed and ordered within their group.  Every ``WIDTH`` neighbours become one node until a single one is
left, and the groups' last nodes form a tree of their own.  Builders each take an aligned run of leaves, so their nodes
are nodes of the whole tree, and append them to a log as they are completed.  Where a node stands in such a log
follows from the sizes of the subtrees before it, so a proof is read from the log without a search.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import materialize

WIDTH = 3
_PATH = "array<struct<before:string,after:string>>"


def row_hash(*columns: str | Column) -> Column:
    """SHA-256 of the columns as text, each led by its length in bytes and a colon, or ``-`` where it is null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to; a changed leaf leads elsewhere."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(path: Column) -> Column:
    """All siblings on a path in one text, from the leaf's to the root's children, left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def levels_above(leaves: int) -> int:
    """How many levels a tree needs until one node is left."""
    levels = 0
    while WIDTH**levels < leaves:
        levels += 1
    return levels


def completion_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes of the tree over ``leaves``, each appended when its last child is complete."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels)]

    def complete(node: str, level: int) -> None:
        log.append(node)
        if level < levels:
            waiting[level].append(node)
            if len(waiting[level]) == WIDTH:
                close(level)

    def close(level: int) -> None:
        children = "".join(waiting[level])
        waiting[level].clear()
        complete(sha256(children.encode()).hexdigest(), level + 1)

    for leaf in leaves:
        complete(leaf, 0)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return log


def log_positions(leaves: int, levels: int, level: int) -> np.ndarray:
    """Where the log of a tree holds the nodes of one level, from left to right.

    Before a node's completion come all nodes below it and its left neighbours, and those ancestors of its
    neighbours that are complete.  The last node of a level is followed by its own ancestors alone.
    """
    count = -(-leaves // WIDTH**level)
    node = np.arange(count)
    subtree = (WIDTH ** (level + 1) - 1) // (WIDTH - 1)
    position = (node + 1) * subtree - 1 + sum(node // WIDTH**up for up in range(1, levels + 1))
    below = sum(-(-leaves // WIDTH**each) for each in range(levels + 1))
    position[-1] = below - 1 - (levels - level)
    return position


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place``: how many rows of the same ``tree`` come before each one in ``order``.

    Rows are sorted in ranges.  Only the first tree of a range can have begun in an earlier one, so what is broadcast
    to correct the counts has at most one row per range.
    """
    ranged = materialize(
        rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("range", F.spark_partition_id())
    )
    counts = ranged.groupBy("tree", "range").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    begun = counts.select("tree", "range", F.sum("n").over(earlier).alias("earlier")).where("earlier > 0")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, seen = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            names = batch.column("tree").to_numpy(zero_copy_only=False)
            new = np.flatnonzero(np.concatenate([[names[0] != tree], names[1:] != names[:-1]]))
            place = np.arange(len(names)) + seen
            if len(new):
                sizes = np.diff(np.append(new, len(names)))
                place[new[0] :] = np.arange(new[0], len(names)) - np.repeat(new, sizes)
            tree, seen = names[-1], int(place[-1]) + 1
            yield batch.append_column("place", pa.array(place, pa.int64()))

    schema = ranged.withColumn("place", F.lit(0).cast("long")).schema
    return ranged.mapInArrow(count, schema).join(F.broadcast(begun), ["tree", "range"], "left").withColumn(
        "place", F.col("place") + F.coalesce("earlier", F.lit(0))
    ).drop("range", "earlier")


def _steps(log: np.ndarray, leaves: int, levels: int) -> tuple[list[str], list[str], np.ndarray]:
    """Siblings before and after every node of a log, and which of those entries each leaf's path consists of."""
    before, after, entries = [], [], []
    for level in range(levels):
        nodes = log[log_positions(leaves, levels, level)]
        entries.append(len(before) + np.arange(leaves) // WIDTH**level)
        for first in range(0, len(nodes), WIDTH):
            run = nodes[first : first + WIDTH]
            before += ["".join(run[:i]) for i in range(len(run))]
            after += ["".join(run[i + 1 :]) for i in range(len(run))]
    return before, after, np.array(entries, np.int64).reshape(levels, leaves).T


def _with_paths(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame], levels: int) -> DataFrame:
    """``nodes`` (tree, place, digest and others) with their ``path`` and what ``finish`` adds to each tree's last node.

    ``finish`` gets one row per tree (tree, place, digest) and returns it with ``path``, ``subroot`` and ``root``.
    """

    def build(leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("place")
        tree, block = leaves["tree"][0].as_py(), leaves["block"][0].as_py()
        # Later blocks of a tree end at the same level as its first one, however few leaves they have.
        height = levels if block else levels_above(len(leaves))
        log = completion_log(leaves["digest"].to_pylist(), height)
        return pa.table({"tree": [tree], "block": [block], "levels": [height], "log": [log]})

    placed = nodes.withColumn("block", F.floor(F.col("place") / WIDTH**levels))
    logs = materialize(placed.select("tree", "block", "place", "digest").groupBy("tree", "block").applyInArrow(
        build, "tree string, block long, levels long, log array<string>"
    ))
    tops = logs.select("tree", F.col("block").alias("place"), F.element_at("log", -1).alias("digest"))
    above = finish(tops) if logs.where("block > 0").isEmpty() else _with_paths(tops, finish, levels)
    above = above.select("tree", F.col("place").alias("block"), "path", "subroot", "root")
    schema = placed.withColumns({"path": F.array().cast(_PATH), "subroot": F.lit(""), "root": F.lit("")}).schema

    def extract(leaves: pa.Table, block: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("place")
        log = np.array(block["log"][0].as_py(), object)
        before, after, entries = _steps(log, len(leaves), block["levels"][0].as_py())
        upper = block["path"][0].as_py()
        entries = np.hstack([entries, np.tile(len(before) + np.arange(len(upper)), (len(leaves), 1))])
        take = pa.array(entries.ravel().astype(np.int64))
        steps = pa.StructArray.from_arrays([
            pa.array(before + [step["before"] for step in upper], pa.string()).take(take),
            pa.array(after + [step["after"] for step in upper], pa.string()).take(take),
        ], ["before", "after"])
        ends = pa.array(np.arange(len(leaves) + 1, dtype=np.int32) * entries.shape[1])
        leaves = leaves.append_column("path", pa.ListArray.from_arrays(ends, steps))
        for name in ("subroot", "root"):
            leaves = leaves.append_column(name, pa.array([block[name][0].as_py()] * len(leaves), pa.string()))
        return leaves

    return placed.groupBy("tree", "block").cogroup(logs.join(above, ["tree", "block"]).groupBy("tree", "block")).applyInArrow(
        extract, schema
    ).drop("block")

def with_proofs(
    rows: DataFrame, leaf: str = "leaf", group: str = "source", key: str = "doc_id", levels: int = 7
) -> DataFrame:
    """All rows and columns with ``path``, ``subroot`` and ``root``, which replace any of those names.

    ``leaf`` is each row's hash (see :func:`row_hash`).  Leaves are ordered by ``key`` within their ``group``, and groups by
    their text's bytes; nulls come first in both and form a group.  Rows that share a key are ordered by hash.
    ``path`` lists, from the leaf to the root, the siblings before and after it at each level, and :func:`folded` leads from a
    leaf along it.  ``subroot`` is the group's last node, ``root`` the manifest's.  Only hashes and the other columns given are
    moved, so leave long texts out.  An empty table has no root.  A builder makes ``levels`` levels: with seven it holds 2,187
    leaves and a log of 0.2 MB; the result doesn't depend on it.
    """
    rows = rows.drop("path", "subroot", "root")
    # One byte before every name keeps the order and lets the null group sort first.
    tree = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit(""))
    leaves = materialize(rows.select(
        tree.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("digest"), F.monotonically_increasing_id().alias("copy"),
        F.struct(*rows.columns).alias("row"),
    ))

    def over_groups(tops: DataFrame) -> DataFrame:
        groups = _numbered(tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
        none = F.array().cast(_PATH)
        found = _with_paths(groups, lambda top: top.select("tree", "place", none.alias("path"), F.lit("").alias("subroot"), F.col("digest").alias("root")), levels)
        return found.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("digest").alias("subroot"), "root")

    return _with_paths(_numbered(leaves, ["key", "digest", "copy"]), over_groups, levels).select("row.*", "path", "subroot", "root")
