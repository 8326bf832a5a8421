"""Joins that keep a key with very many rows out of a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, size: str, share: int = 10_000) -> DataFrame:
    """Each of ``rows`` with its key's columns of ``per_key``, which has one row per key and its number of rows in ``size``.

    Keys that hold more than one in ``share`` of all rows are joined by broadcast, so their rows stay where they are; there
    are always fewer than ``share`` of them.  The other keys meet in a shuffled join, where none is large.  Both tables are
    read more than once, so pass written ones.  Rows whose key is null or not in ``per_key`` are left out.
    """
    total = per_key.agg(F.sum(size)).scalar()
    common = F.broadcast(per_key.where(F.col(size) * share > total))
    others = rows.join(common.select(key), key, "left_anti").join(per_key, key)
    return rows.join(common, key).unionByName(others)
