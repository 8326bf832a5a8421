"""The landing log of book file deliveries, and the corpus it yields.

``book_files`` records every delivery of a file to the landing folder: a path, the whole
text, the file's modification time and the time it arrived.  A book is identified by the
file name (the part of the path after the last separator).  The corpus holds, for each
valid ``.txt`` name, the newest delivery by ``(modified_at, received_at, file_id)``.

Scale notes: the winner of each name is picked with ``max_by`` in a grouped aggregate, so
Spark combines rows map-side before the shuffle and a name delivered millions of times
collapses to one row per task instead of landing whole in one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import base_name, is_book_file_name

# Order of versions of one file name: newest modification, then latest arrival, then id.
VERSION_ORDER = ("modified_at", "received_at", "file_id")

CORPUS_COLUMNS = ("file_name", "text", "file_id", "modified_at")

# Reasons a delivery does not become the current version of its book, in the order checked.
REJECT_REASONS = ("not_txt", "hidden", "unreadable", "empty", "superseded")


def with_file_name(book_files: DataFrame) -> DataFrame:
    return book_files.withColumn("file_name", base_name("path"))


def rejection_reason(file_name: Column, text: Column) -> Column:
    """Why a delivery can never be a corpus book, or null when it is a valid candidate."""
    return (
        F.when(~file_name.endswith(".txt"), F.lit("not_txt"))
        .when(file_name.startswith("_") | file_name.startswith("."), F.lit("hidden"))
        .when(text.isNull(), F.lit("unreadable"))
        .when(text == "", F.lit("empty"))
    )


def valid_deliveries(book_files: DataFrame) -> DataFrame:
    """Deliveries that could become a corpus book: a non-hidden ``.txt`` with readable text."""
    named = with_file_name(book_files)
    return named.where(is_book_file_name(F.col("file_name")) & F.col("text").isNotNull() & (F.col("text") != ""))


def newest_per_key(rows: DataFrame, key: list[str], payload: list[str], order=VERSION_ORDER) -> DataFrame:
    """One row per key: the payload of the row that is greatest in ``order``.

    ``max_by`` is an ordinary aggregate, so partial aggregation shrinks hot keys before
    the exchange; no window sorts a whole key group in one task.
    """
    winner = F.max_by(F.struct(*payload), F.struct(*order)).alias("_w")
    return rows.groupBy(*key).agg(winner).select(*key, *[F.col(f"_w.{c}").alias(c) for c in payload])


def newest_versions(book_files: DataFrame, columns: dict) -> DataFrame:
    """Newest valid delivery per file name, carrying only ``columns`` computed per delivery.

    ``columns`` maps output names to expressions over a delivery's columns.  They are
    evaluated before the shuffle, so when they are narrow (header fields, a text prefix)
    the exchange moves those values instead of whole texts.  The result equals computing
    the same expressions on ``corpus_scan`` rows, because the winner does not depend on them.
    """
    valid = valid_deliveries(book_files)
    narrow = valid.select("file_name", *[expr.alias(name) for name, expr in columns.items()], *VERSION_ORDER)
    return newest_per_key(narrow, ["file_name"], list(columns))


def corpus_scan(book_files: DataFrame) -> DataFrame:
    """The book corpus: the current version of every valid book file, one row per file name.

    Columns: file_name, text (unchanged), file_id and modified_at of the winning delivery.
    """
    valid = valid_deliveries(book_files).select("file_name", "text", *VERSION_ORDER)
    return newest_per_key(valid, ["file_name"], ["text", "file_id", "modified_at"]).select(*CORPUS_COLUMNS)


def landing_quarantine(book_files: DataFrame) -> DataFrame:
    """Every delivery that does not become the current version of its book, with the reason.

    Only narrow columns take part in the shuffle: the text is read to test it for null
    and empty, then dropped before the winners are picked.
    """
    named = with_file_name(book_files).select(
        "file_id", "file_name", "modified_at", "received_at",
        rejection_reason(F.col("file_name"), F.col("text")).alias("reason"),
    )
    invalid = named.where(F.col("reason").isNotNull()).select("file_id", "file_name", "reason")
    valid = named.where(F.col("reason").isNull()).drop("reason")
    winners = newest_per_key(valid, ["file_name"], ["file_id"]).select("file_id")
    # file_id is unique, so this anti-join spreads evenly even when one name is delivered
    # a great many times; a join on file_name would put all of that name's rows in one task.
    superseded = valid.join(winners, "file_id", "left_anti").select(
        "file_id", "file_name", F.lit("superseded").alias("reason")
    )
    return invalid.unionByName(superseded)


def file_versions(book_files: DataFrame) -> DataFrame:
    """Delivery history of each book file name: one row per (file_name, modified_at).

    Text equality inside a version is decided on SHA-256 digests, so the shuffle moves
    32 bytes per delivery instead of the text.  Versions are numbered by a second, small
    aggregation over the distinct modification times of each name.
    """
    named = with_file_name(book_files).where(is_book_file_name(F.col("file_name")))
    digested = named.select(
        "file_name", "modified_at", "received_at",
        F.sha2(F.col("text"), 256).alias("digest"),
    )
    per_version = digested.groupBy("file_name", "modified_at").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count("digest").alias("_with_text"),
        F.min("digest").alias("_lo"),
        F.max("digest").alias("_hi"),
    )
    same_text = (F.col("_with_text") == 0) | (
        (F.col("_with_text") == F.col("deliveries")) & (F.col("_lo") == F.col("_hi"))
    )
    from pyspark.sql import Window

    # Versions of one name are its distinct modification times; a window over them holds
    # one row per version, never one row per delivery.
    by_name = Window.partitionBy("file_name").orderBy("modified_at")
    return per_version.select(
        "file_name", "modified_at",
        F.row_number().over(by_name).cast("int").alias("version"),
        "deliveries", "first_received_at", "last_received_at",
        same_text.alias("same_text"),
    )


def late_arrivals(book_files: DataFrame, threshold_seconds: int = 24 * 3600) -> DataFrame:
    """Deliveries whose arrival came strictly more than ``threshold_seconds`` after modification."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("modified_at")
    return (
        book_files.where(delay_us > F.lit(int(threshold_seconds) * 1_000_000).cast("bigint"))
        .select(
            "file_id", base_name("path").alias("file_name"), "modified_at", "received_at",
            F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
        )
    )


def duplicate_books(corpus: DataFrame) -> DataFrame:
    """Corpus books whose text equals that of another corpus book.

    Books are grouped by the SHA-256 digest of their text; the group's size and smallest
    name are aggregated once per digest (map-side first, so a text copied many times
    never gathers in one task) and joined back to the members.
    """
    digested = corpus.select("file_name", F.sha2("text", 256).alias("digest"))
    groups = (
        digested.groupBy("digest")
        .agg(F.count(F.lit(1)).alias("group_size"), F.min("file_name").alias("group_name"))
        .where(F.col("group_size") >= 2)
    )
    return digested.join(groups, "digest").select("file_name", "group_name", "group_size")


# DuckDB form of the corpus, written independently of the DataFrame code above: the newest
# valid delivery of each file name, picked with a window.
CORPUS_CTE = r"""
named AS (
    SELECT *, regexp_extract(path, '([^/\\]*)$', 1) AS file_name FROM book_files
),
corpus AS (
    SELECT file_name, text, file_id, modified_at FROM (
        SELECT *, row_number() OVER (PARTITION BY file_name
                                     ORDER BY modified_at DESC, received_at DESC, file_id DESC) AS rn
        FROM named
        WHERE ends_with(file_name, '.txt') AND NOT starts_with(file_name, '_')
          AND NOT starts_with(file_name, '.') AND text IS NOT NULL AND text <> ''
    ) WHERE rn = 1
)"""

CORPUS_SQL = f"WITH {CORPUS_CTE} SELECT * FROM corpus"

LANDING_QUARANTINE_SQL = f"""
WITH {CORPUS_CTE},
judged AS (
    SELECT file_id, file_name,
           CASE WHEN NOT ends_with(file_name, '.txt') THEN 'not_txt'
                WHEN starts_with(file_name, '_') OR starts_with(file_name, '.') THEN 'hidden'
                WHEN text IS NULL THEN 'unreadable'
                WHEN text = '' THEN 'empty' END AS reason
    FROM named
)
SELECT j.file_id, j.file_name, coalesce(j.reason, 'superseded') AS reason
FROM judged j LEFT JOIN corpus c ON j.file_id = c.file_id
WHERE c.file_id IS NULL
"""

INVALID_DELIVERIES_SQL = f"SELECT * FROM ({LANDING_QUARANTINE_SQL}) WHERE reason <> 'superseded'"

FILE_VERSIONS_SQL = f"""
WITH {CORPUS_CTE},
books AS (
    SELECT * FROM named
    WHERE ends_with(file_name, '.txt') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
)
SELECT file_name, modified_at,
       CAST(dense_rank() OVER (PARTITION BY file_name ORDER BY modified_at) AS INTEGER) AS version,
       deliveries, first_received_at, last_received_at, same_text
FROM (
    SELECT file_name, modified_at, count(*) AS deliveries,
           min(received_at) AS first_received_at, max(received_at) AS last_received_at,
           (count(DISTINCT coalesce(text, chr(0) || 'null')) = 1) AS same_text
    FROM books GROUP BY file_name, modified_at
)
"""

LATE_ARRIVALS_SQL = r"""
SELECT file_id, regexp_extract(path, '([^/\\]*)$', 1) AS file_name, modified_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(modified_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM book_files
WHERE epoch_us(received_at) - epoch_us(modified_at) > CAST(86400 AS BIGINT) * 1000000
"""

DUPLICATE_BOOKS_SQL = f"""
WITH {CORPUS_CTE}
SELECT file_name, min(file_name) OVER (PARTITION BY text) AS group_name,
       count(*) OVER (PARTITION BY text) AS group_size
FROM corpus
QUALIFY count(*) OVER (PARTITION BY text) >= 2
"""
