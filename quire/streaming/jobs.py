"""Streaming versions of the word count, catalogue, books per year, influence edges and arrivals.

Each job has two parts: ``start_*`` launches a Structured Streaming query over a stream
of rows (landing deliveries or line records) that keeps its progress in a checkpoint
folder, and ``read_*`` turns the query's epoch folders into the current result table.
Stopping a query and starting it again with the same checkpoint and output folders
continues exactly where it stopped.

The functions named after each result (``streaming_word_count``, ``streaming_catalogue``,
``streaming_books_per_year``, ``streaming_influence_edges``, ``arrivals_per_hour``,
``catalogue_quarantine_stream``) run a job to the end over a tables folder, reading the table file as a stream, with fresh
checkpoint and output folders under the session's checkpoint folder.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from quire.functions.text import HEADER_LABELS, base_name, count_words, header_field, release_year, year_in_range
from quire.operators import influence as inf
from quire.operators.catalogue import YEAR_HI, YEAR_LO
from quire.session import scratch_path
from quire.functions.text import is_book_file_name
from quire.sources.landing import VERSION_ORDER, rejection_reason
from quire.sources.tables import BOOK_FILES, TEXT_LINES
from quire.streaming.common import read_latest, read_summed, read_table_stream, run_until_caught_up, start_epochs

CATALOGUE_FIELDS = ("title", "author", "language", "encoding", "release_year")
CATALOGUE_SCHEMA = (
    "file_name string, title string, author string, language string, encoding string, "
    "release_year int, file_id bigint, modified_at timestamp"
)


# ---------------------------------------------------------------- word count

def start_word_count(lines: DataFrame, output_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running word counts (word-count job rules) with Spark's state store holding the totals."""
    counts = lines.select(F.explode(count_words("line")).alias("word")).groupBy("word").count()
    return start_epochs(counts, output_dir, checkpoint, "update", available_now)


def read_word_count(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_latest(spark, output_dir, ["word"], ["word", "count"], "word string, count bigint")


def streaming_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = scratch_path(spark, "stream-word-count"), scratch_path(spark, "stream-word-count-ckpt")
    run_until_caught_up(start_word_count(read_table_stream(spark, tables_dir, TEXT_LINES), out, ckpt))
    return read_word_count(spark, out)


# ---------------------------------------------------------------- catalogue

def _named(deliveries: DataFrame) -> DataFrame:
    return deliveries.withColumn("file_name", base_name("path"))


def start_catalogue(
    deliveries: DataFrame, output_dir: str, checkpoint: str, quarantine_dir: str, available_now: bool = True
) -> tuple[StreamingQuery, StreamingQuery]:
    """Keep the newest version of every book's header fields; invalid rows go to a side output.

    The catalogue is a streaming ``max_by`` per file name over ``(modified_at,
    received_at, file_id)``: a late or repeated delivery never beats a newer version, and
    Spark combines rows map-side before the state update.  The side output appends every
    invalid delivery with its reason through an exactly-once file sink.
    """
    named = _named(deliveries)
    valid = named.where(is_book_file_name(F.col("file_name")) & F.col("text").isNotNull() & (F.col("text") != ""))
    fields = [header_field("text", label).alias(name) for name, label in HEADER_LABELS.items()]
    extracted = valid.select("file_name", *fields, release_year("text").alias("release_year"), *VERSION_ORDER)
    payload = [*CATALOGUE_FIELDS, "file_id", "modified_at"]
    newest = extracted.groupBy("file_name").agg(
        F.max_by(F.struct(*payload), F.struct(*VERSION_ORDER)).alias("_w")
    ).select("file_name", *[F.col(f"_w.{c}").alias(c) for c in payload])
    catalogue_query = start_epochs(newest, output_dir, checkpoint.rstrip("/") + "/catalogue", "update", available_now)
    return catalogue_query, start_quarantine(deliveries, quarantine_dir, checkpoint.rstrip("/") + "/quarantine", available_now)


def start_quarantine(deliveries: DataFrame, output_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every delivery that can never be a book version, with the reason, through an exactly-once file sink."""
    invalid = _named(deliveries).select(
        "file_id", "file_name", rejection_reason(F.col("file_name"), F.col("text")).alias("reason")
    ).where(F.col("reason").isNotNull())
    side = invalid.writeStream.option("path", output_dir).option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        side = side.trigger(availableNow=True)
    return side.start(format="parquet")


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema("file_id bigint, file_name string, reason string").parquet(output_dir)


def catalogue_quarantine_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid deliveries of the landing log, read as a stream to its end."""
    out = scratch_path(spark, "stream-quarantine")
    run_until_caught_up(start_quarantine(read_table_stream(spark, tables_dir, BOOK_FILES), out, scratch_path(spark, "stream-quarantine-ckpt")))
    return read_quarantine(spark, out)


def read_catalogue(spark: SparkSession, output_dir: str) -> DataFrame:
    columns = ["file_name", *CATALOGUE_FIELDS, "file_id", "modified_at"]
    return read_latest(spark, output_dir, ["file_name"], columns, CATALOGUE_SCHEMA)


def streaming_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream-catalogue")
    queries = start_catalogue(
        read_table_stream(spark, tables_dir, BOOK_FILES), out,
        scratch_path(spark, "stream-catalogue-ckpt"), scratch_path(spark, "stream-quarantine"),
    )
    for q in queries:
        run_until_caught_up(q)
    return read_catalogue(spark, out)


# ------------------------------------------------- current-version retractions

def _version_delta_fn(fields: list[str]):
    """State machine per file name: remember the current version, emit -1/+1 when it changes.

    Everything the function needs is defined inside it, so Python workers can run it
    without importing this package.
    """
    order = ["mod_us", "recv_us", "file_id"]

    def _plain(value):
        if value is None or (not isinstance(value, str) and pd.isna(value)):
            return None
        return value.item() if hasattr(value, "item") else value

    def step(key, batches, state: GroupState):
        current = state.get if state.exists else None
        best = current
        for pdf in batches:
            if pdf.empty:
                continue
            top = pdf.sort_values(order, kind="mergesort").iloc[-1]
            cand = tuple(_plain(top[c]) for c in order + fields)
            if best is None or tuple(cand[:3]) > tuple(best[:3]):
                best = cand
        if best is None or best is current:
            return
        rows = []
        if current is not None and tuple(current[3:]) != tuple(best[3:]):
            rows.append((*current[3:], -1))
        if current is None or tuple(current[3:]) != tuple(best[3:]):
            rows.append((*best[3:], 1))
        state.update(tuple(best))
        if rows:
            yield pd.DataFrame(rows, columns=[*fields, "delta"])

    return step


def current_version_deltas(deliveries: DataFrame, fields: dict[str, object]) -> DataFrame:
    """Signed changes of ``fields`` as each book's current version is replaced.

    ``fields`` maps output names to column expressions computed from a delivery.  Only
    valid deliveries compete; the newest by ``(modified_at, received_at, file_id)`` is the
    current version.  Rows arrive at the state function in Arrow chunks and only the best
    row of each chunk is kept, so memory per group stays constant however often a name
    is delivered.
    """
    named = _named(deliveries)
    valid = named.where(is_book_file_name(F.col("file_name")) & F.col("text").isNotNull() & (F.col("text") != ""))
    keyed = valid.select(
        "file_name",
        F.unix_micros("modified_at").alias("mod_us"), F.unix_micros("received_at").alias("recv_us"), "file_id",
        *[expr.alias(name) for name, expr in fields.items()],
    )
    field_types = {f.name: f.dataType for f in keyed.schema.fields}
    out_schema = StructType(
        [StructField(n, field_types[n], True) for n in fields] + [StructField("delta", IntegerType(), False)]
    )
    state_schema = StructType(
        [StructField("mod_us", LongType(), True), StructField("recv_us", LongType(), True),
         StructField("file_id", LongType(), True)]
        + [StructField(n, field_types[n], True) for n in fields]
    )
    return keyed.groupBy("file_name").applyInPandasWithState(
        _version_delta_fn(list(fields)), out_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


def start_books_per_year(deliveries: DataFrame, output_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Year deltas of current versions: a correction moves its book from one year to another."""
    deltas = current_version_deltas(deliveries, {"release_year": release_year("text")})
    return start_epochs(deltas, output_dir, checkpoint, "append", available_now)


def read_books_per_year(spark: SparkSession, output_dir: str, lo: int = YEAR_LO, hi: int = YEAR_HI) -> DataFrame:
    summed = read_summed(spark, output_dir, ["release_year"], "delta", "release_year int, delta bigint")
    return (
        summed.where(year_in_range("release_year", lo, hi) & (F.col("delta") > 0))
        .select("release_year", F.col("delta").alias("count"))
        .orderBy("release_year")
    )


def streaming_books_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream-books-per-year")
    q = start_books_per_year(read_table_stream(spark, tables_dir, BOOK_FILES), out, scratch_path(spark, "stream-bpy-ckpt"))
    run_until_caught_up(q)
    return read_books_per_year(spark, out)


def start_author_years(deliveries: DataFrame, output_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """(author, year) deltas of current versions, the input of the influence edges."""
    fields = {"author": header_field("text", HEADER_LABELS["author"]), "release_year": release_year("text")}
    return start_epochs(current_version_deltas(deliveries, fields), output_dir, checkpoint, "append", available_now)


def read_influence_edges(
    spark: SparkSession, output_dir: str, years: int = inf.DEFAULT_WINDOW, lo: int = YEAR_LO, hi: int = YEAR_HI
) -> DataFrame:
    """Edges over the current (author, year) multiset: the batch band join on a small table."""
    summed = read_summed(spark, output_dir, ["author", "release_year"], "delta", "author string, release_year int, delta bigint")
    books = summed.where(
        F.col("author").isNotNull() & year_in_range("release_year", lo, hi) & (F.col("delta") > 0)
    ).select("author", "release_year")
    return inf.influence_edges(books, years)


def streaming_influence_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream-author-years")
    q = start_author_years(read_table_stream(spark, tables_dir, BOOK_FILES), out, scratch_path(spark, "stream-ay-ckpt"))
    run_until_caught_up(q)
    return read_influence_edges(spark, out)


# ---------------------------------------------------------------- arrivals

def start_arrivals_per_hour(
    deliveries: DataFrame, output_dir: str, checkpoint: str, late_seconds: int = 24 * 3600, available_now: bool = True
) -> StreamingQuery:
    """Deliveries, bytes and late deliveries per arrival hour.

    No watermark: a row arriving for an old hour still updates it.  Hours are few (about
    9,000 a year), so the state stays small while nothing late is ever dropped.
    """
    late = (F.unix_micros("received_at") - F.unix_micros("modified_at")) > F.lit(int(late_seconds) * 1_000_000)
    per_hour = deliveries.groupBy(F.window("received_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("size_bytes").cast("bigint").alias("bytes"),
        F.count_if(late).cast("bigint").alias("late_deliveries"),
    ).select(F.col("w.start").alias("window_start"), "deliveries", "bytes", "late_deliveries")
    return start_epochs(per_hour, output_dir, checkpoint, "update", available_now)


def read_arrivals_per_hour(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_latest(
        spark, output_dir, ["window_start"], ["window_start", "deliveries", "bytes", "late_deliveries"],
        "window_start timestamp, deliveries bigint, bytes bigint, late_deliveries bigint",
    )


def arrivals_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream-arrivals")
    q = start_arrivals_per_hour(read_table_stream(spark, tables_dir, BOOK_FILES), out, scratch_path(spark, "stream-arrivals-ckpt"))
    run_until_caught_up(q)
    return read_arrivals_per_hour(spark, out)



ARRIVALS_PER_HOUR_SQL = """
SELECT date_trunc('hour', received_at) AS window_start, count(*) AS deliveries,
       CAST(sum(size_bytes) AS BIGINT) AS bytes,
       CAST(count_if(epoch_us(received_at) - epoch_us(modified_at) > CAST(86400 AS BIGINT) * 1000000) AS BIGINT)
           AS late_deliveries
FROM book_files GROUP BY 1"""
