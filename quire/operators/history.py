"""The catalogue's past: for each book, which header fields were valid from when to when.

Deliveries arrive late and out of order, and an interval alone can't tell where a late version splits it.  So the versions
are kept beside the intervals, one narrow row each, and the intervals of the books a batch touches are made anew from them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.catalogue import HEADER_FIELDS, header_columns
from quire.sources.landing import newest_per_key, valid_deliveries

VERSION_COLUMNS = (*HEADER_FIELDS, "received_at", "file_id")
HISTORY_COLUMNS = ("file_name", "valid_from", "valid_to", *HEADER_FIELDS, "versions")


def book_versions(book_files: DataFrame) -> DataFrame:
    """Header fields of every version of every book: one row per file name and modification time.

    Of several deliveries of one version the latest received counts, then the one of largest id.
    """
    fields = [expr.alias(name) for name, expr in header_columns().items()]
    return newest_versions(valid_deliveries(book_files).select("file_name", "modified_at", *fields, "received_at", "file_id"))


def newest_versions(versions: DataFrame) -> DataFrame:
    """One row per file name and modification time, out of batches that may repeat or replace each other's versions."""
    return newest_per_key(versions, ["file_name", "modified_at"], list(VERSION_COLUMNS), ("received_at", "file_id"))


def valid_intervals(versions: DataFrame) -> DataFrame:
    """History of each book: neighbouring versions with equal fields form one row, valid until the next row begins.

    Takes one row per file name and modification time.  ``valid_to`` is null while a state is current.  Only the first
    version of each state is sorted with its successors a second time.
    """
    in_order = Window.partitionBy("file_name").orderBy("modified_at")
    state = F.struct(*HEADER_FIELDS)
    marked = versions.select(
        "file_name", "modified_at", *HEADER_FIELDS, F.row_number().over(in_order).alias("number"),
        F.count(F.lit(1)).over(Window.partitionBy("file_name")).alias("all_versions"),
        (F.lag("file_name").over(in_order).isNull() | ~F.lag(state).over(in_order).eqNullSafe(state)).alias("new"),
    )
    following = F.coalesce(F.lead("number").over(in_order), F.col("all_versions") + 1)
    return marked.where("new").select(
        "file_name", F.col("modified_at").alias("valid_from"), F.lead("modified_at").over(in_order).alias("valid_to"),
        *HEADER_FIELDS, (following - F.col("number")).cast("bigint").alias("versions"),
    )


def catalogue_as_of(history: DataFrame, moment: dt.datetime | str) -> DataFrame:
    """The catalogue as it was at ``moment``: one row per book that had a version by then."""
    at = F.lit(moment).cast("timestamp")
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    return history.where(valid).select("file_name", *HEADER_FIELDS)


CATALOGUE_HISTORY_SQL = r"""
WITH named AS (SELECT *, regexp_extract(path, '([^/\\]*)$', 1) AS file_name FROM book_files),
versions AS (
    SELECT file_name, modified_at, text FROM named
    WHERE ends_with(file_name, '.txt') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.') AND text <> ''
    QUALIFY row_number() OVER (PARTITION BY file_name, modified_at ORDER BY received_at DESC, file_id DESC) = 1
),
found AS (
    SELECT file_name, modified_at, regexp_extract(text, '(?mi)^Title:\s*(.+?)\s*$', 1) AS t,
           regexp_extract(text, '(?mi)^Author:\s*(.+?)\s*$', 1) AS a, regexp_extract(text, '(?mi)^Language:\s*(.+?)\s*$', 1) AS l,
           regexp_extract(text, '(?mi)^Character set encoding:\s*(.+?)\s*$', 1) AS e,
           regexp_extract(text, '(?mi)^Release Date:\s*.*?(\b(18|19|20)\d{2}\b)', 1) AS y
    FROM versions
),
fields AS (
    SELECT file_name, modified_at, {
        'title': CASE WHEN regexp_matches(t, '\S') THEN t END, 'author': CASE WHEN regexp_matches(a, '\S') THEN a END,
        'language': CASE WHEN regexp_matches(l, '\S') THEN l END, 'encoding': CASE WHEN regexp_matches(e, '\S') THEN e END,
        'release_year': CASE WHEN y <> '' THEN CAST(y AS INTEGER) END
    } AS state FROM found
),
marked AS (
    SELECT *, lag(file_name) OVER book IS NULL OR lag(state) OVER book IS DISTINCT FROM state AS new
    FROM fields WINDOW book AS (PARTITION BY file_name ORDER BY modified_at)
),
numbered AS (SELECT *, count_if(new) OVER (PARTITION BY file_name ORDER BY modified_at) AS number FROM marked),
grouped AS (
    SELECT file_name, min(modified_at) AS valid_from, any_value(state) AS state, count(*) AS versions FROM numbered GROUP BY file_name, number
)
SELECT file_name, valid_from, lead(valid_from) OVER (PARTITION BY file_name ORDER BY valid_from) AS valid_to,
       state.title AS title, state.author AS author, state.language AS language, state.encoding AS encoding,
       state.release_year AS release_year, versions
FROM grouped"""
