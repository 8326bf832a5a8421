"""Fixity audit of web archives: hash trees over byte ranges, compared from the root down.

Leaves are the hashes of single WARC records.  The level above joins the records that start in one range of
offsets, and each further level joins sixteen neighbouring ranges.  Two replicas with equal roots are equal;
otherwise only the ranges that differ are followed down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import materialize

_RANGE_BITS = 18
_FANOUT_BITS = 4


def warc_record(name: Column, url: Column, body: Column) -> Column:
    """One WARC resource record as bytes; nulls count as empty."""
    body = F.coalesce(body, F.lit("")).cast("binary")
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(name.cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    return F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))


def record_hashes(records: DataFrame) -> DataFrame:
    """Leaves ``(archive, offset, length, hash)`` of records ``(archive, position, record)``.

    Records follow each other in order of ``position``; only their lengths and hashes are moved.  Null
    records hold no bytes and are left out; records with one position are ordered by their hash.
    """
    hashed = records.where("record is not null").select(
        "archive", "position", F.length("record").cast("long").alias("length"), F.sha2("record", 256).alias("hash")
    )
    ends = F.sum("length").over(Window.partitionBy("archive").orderBy("position", "hash").rowsBetween(Window.unboundedPreceding, 0))
    return hashed.select("archive", (ends - F.col("length")).alias("offset"), "length", "hash")


def _joined(children: DataFrame, node: Column) -> DataFrame:
    """Parents of ordered children: the hash of their hashes, one after the other."""
    ordered = F.sort_array(F.collect_list(F.struct("place", "hash")))
    return children.groupBy("archive", node.alias("node")).agg(
        F.sha2(F.array_join(F.transform(ordered, lambda c: F.concat_ws(":", c["place"].cast("string"), c["hash"])), ","), 256).alias("hash")
    )


def hash_tree(leaves: DataFrame) -> list[DataFrame]:
    """Levels ``(archive, node, hash)`` from byte ranges up to one root per archive."""
    levels = [materialize(_joined(leaves.withColumnRenamed("offset", "place"), F.shiftright("place", _RANGE_BITS)))]
    while levels[-1].where("node > 0").limit(1).count():
        below = levels[-1].withColumnRenamed("node", "place")
        levels.append(materialize(_joined(below, F.shiftright("place", _FANOUT_BITS))))
    return levels


def _differing(original: DataFrame, replica: DataFrame, on: list[str]) -> DataFrame:
    """Places whose hashes are not the same in both, or that only one of them has."""
    both = original.select(*on, F.col("hash").alias("expected"), F.lit(None).cast("string").alias("found")).union(
        replica.select(*on, F.lit(None).cast("string"), "hash")
    )
    return both.groupBy(*on).agg(F.max("expected").alias("expected"), F.max("found").alias("found")).where(
        ~F.col("expected").eqNullSafe(F.col("found"))
    )


def damaged_records(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Where a replica's records differ: archive, offset, ``expected`` and ``found`` hash.

    Takes leaves from :func:`record_hashes`.  ``found`` is null where the replica has no record at the offset,
    ``expected`` where only the replica has one.  Equal replicas give no rows.
    """
    original, replica = materialize(original), materialize(replica)
    left, right = hash_tree(original), hash_tree(replica)
    while len(left) != len(right):  # the shorter tree gets the missing levels above its roots
        short = min(left, right, key=len)
        short.append(materialize(_joined(short[-1].withColumnRenamed("node", "place"), F.shiftright("place", _FANOUT_BITS))))
    branches = None
    for a, b in zip(reversed(left), reversed(right)):
        if branches is not None:
            a, b = (_below(level, branches, F.shiftright("node", _FANOUT_BITS)) for level in (a, b))
        branches = materialize(_differing(a, b, ["archive", "node"]).select("archive", "node"))
    a, b = (_below(leaf, branches, F.shiftright("offset", _RANGE_BITS)) for leaf in (original, replica))
    return _differing(a, b, ["archive", "offset"])


def _below(rows: DataFrame, branches: DataFrame, parent: Column) -> DataFrame:
    """The rows whose parent is one of the mismatching branches."""
    rows = rows.withColumn("parent", parent)
    named = branches.select(F.col("archive").alias("in_archive"), F.col("node").alias("in_node"))
    return rows.join(named, rows.archive.eqNullSafe(named.in_archive) & (rows.parent == named.in_node), "left_semi").drop("parent")
