"""Streaming jobs: start, stop, add files, restart, and end equal to the batch result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from oracle import rows_of
from quire.operators import catalogue as oc
from quire.operators import influence as oi
from quire.operators import wordcount as ow
from quire.sources import landing as sl
from quire.streaming import jobs as sj
from quire.streaming.common import read_folder_stream, run_until_caught_up


def same(a, b):
    assert sorted(map(repr, rows_of(a))) == sorted(map(repr, rows_of(b)))


def split_into_files(df, folder, parts, key):
    """Write ``df`` as ``parts`` Parquet files, one per bucket of ``key``, each written separately."""
    bucketed = df.withColumn("_b", F.pmod(F.xxhash64(key), F.lit(parts)))
    for b in range(parts):
        bucketed.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{folder}/part{b}")
    return [f"{folder}/part{b}" for b in range(parts)]


def test_word_count_survives_restart(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    staged = split_into_files(lines, str(tmp_path / "staged"), 4, "byte_offset")
    source, out, ckpt = tmp_path / "source", str(tmp_path / "out"), str(tmp_path / "ckpt")
    source.mkdir()
    for batch in (staged[:2], staged[2:]):
        for part in batch:
            for f in (p for p in __import__("os").listdir(part) if p.endswith(".parquet")):
                (source / f"{part[-5:]}-{f}").write_bytes(open(f"{part}/{f}", "rb").read())
        stream = read_folder_stream(spark, str(source), lines.schema, max_files_per_trigger=1)
        run_until_caught_up(sj.start_word_count(stream, out, ckpt))
    same(sj.read_word_count(spark, out), ow.word_count(lines))


SCHEMA = "file_id bigint, path string, text string, size_bytes bigint, modified_at timestamp, received_at timestamp"


def deliveries(spark):
    # Made-up landing rows: a correction that changes author and year, a late stale copy,
    # a redelivery, and invalid names.
    t = dt.datetime(2024, 3, 1)
    day = dt.timedelta(days=1)

    def book(title, author, year):
        return f"Title: {title}\nAuthor: {author}\nRelease Date: May 1, {year}\n"

    rows = [
        (1, "in/1.txt", book("One", "Ann", 1990), 10, t, t),
        (2, "in/2.txt", book("Two", "Bob", 1992), 10, t, t + day),
        (3, "in/3.txt", book("Three", "Cy", 1993), 10, t, t + day),
        (4, "in/1.txt", book("One", "Ann", 1990), 10, t, t + 2 * day),
        (5, "in/2.txt", book("Two", "Dee", 2001), 10, t + 3 * day, t + 4 * day),
        (6, "in/2.txt", book("Two", "Old", 1960), 10, t + day, t + 30 * day),
        (7, "in/_4.txt", book("Hidden", "Eve", 1991), 10, t, t),
        (8, "in/5.TXT", book("Upper", "Fay", 1991), 10, t, t),
        (9, "in/6.txt", None, 10, t, t),
        (10, "in/7.txt", book("Seven", "Gus", 2003), 10, t, t + 5 * day),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def stage_in_arrival_order(df, folder):
    ordered = [r["file_id"] for r in df.orderBy("received_at").select("file_id").collect()]
    paths = []
    for i, fid in enumerate(ordered):
        path = f"{folder}/{i:03d}"
        df.where(F.col("file_id") == fid).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def feed(spark, tmp_path, start, read, halves=(5, 10)):
    df = deliveries(spark)
    staged = stage_in_arrival_order(df, str(tmp_path / "staged"))
    source = tmp_path / "source"
    source.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    done = 0
    for upto in halves:
        for path in staged[done:upto]:
            import os

            for f in (p for p in os.listdir(path) if p.endswith(".parquet")):
                (source / f"{path[-3:]}-{f}").write_bytes(open(f"{path}/{f}", "rb").read())
        done = upto
        stream = read_folder_stream(spark, str(source), df.schema, max_files_per_trigger=2)
        queries = start(stream, out, ckpt)
        for q in queries if isinstance(queries, tuple) else (queries,):
            run_until_caught_up(q)
    return df, read(out)


def test_catalogue_stream_keeps_newest_version(spark, tmp_path):
    quarantine = str(tmp_path / "quarantine")
    df, got = feed(spark, tmp_path, lambda s, o, c: sj.start_catalogue(s, o, c, quarantine), lambda o: sj.read_catalogue(spark, o))
    corpus = sl.corpus_scan(df)
    expected = oc.book_metadata(corpus).join(corpus.select("file_name", "file_id", "modified_at"), "file_name")
    same(got, expected)
    reasons = sorted(rows_of(spark.read.parquet(quarantine).select("file_id", "reason")))
    assert reasons == [(7, "hidden"), (8, "not_txt"), (9, "unreadable")]


def test_books_per_year_stream_moves_corrected_books(spark, tmp_path):
    df, got = feed(spark, tmp_path, sj.start_books_per_year, lambda o: sj.read_books_per_year(spark, o))
    same(got, oc.books_per_year(oc.book_metadata(sl.corpus_scan(df))))
    assert dict(rows_of(got)) == {1990: 1, 1993: 1, 2001: 1, 2003: 1}


def test_influence_edges_stream_retracts_replaced_versions(spark, tmp_path):
    df, got = feed(spark, tmp_path, sj.start_author_years, lambda o: sj.read_influence_edges(spark, o))
    same(got, oi.influence_edges(oi.author_books(oc.book_metadata(sl.corpus_scan(df)))))


def test_arrivals_per_hour_counts_late_rows(spark, tmp_path):
    df, got = feed(spark, tmp_path, sj.start_arrivals_per_hour, lambda o: sj.read_arrivals_per_hour(spark, o))
    assert got.agg(F.sum("deliveries")).first()[0] == df.count()
    # Rows 4, 6 and 10 arrive more than a day after modification; rows 2, 3 and 5 exactly a day.
    assert got.agg(F.sum("late_deliveries")).first()[0] == 3


def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path):
    table = spark.read.parquet(f"{sf0001}/text_lines.parquet")
    table.repartition(3).write.parquet(str(tmp_path / "text_lines.parquet"))
    from quire.plans.wordcount import word_count
    from quire.streaming.jobs import streaming_word_count

    expected = sorted(map(tuple, word_count(spark, sf0001).collect()))
    assert expected and sorted(map(tuple, streaming_word_count(spark, str(tmp_path)).collect())) == expected


def test_tables_stored_as_a_file_or_a_folder_stream_alike(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/text_lines.parquet")
    lines.repartition(3).write.parquet(str(tmp_path / "text_lines.parquet"))
    for tables in (sf0001, str(tmp_path)):
        same(sj.streaming_word_count(spark, tables), ow.word_count(lines))


def test_invalid_deliveries_are_set_aside_once(spark, tmp_path):
    rows = deliveries(spark)
    source, out, ckpt = str(tmp_path / "source"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for half in (0, 1):  # stopped and started again between two files
        rows.where(F.col("file_id") % 2 == half).coalesce(1).write.mode("append").parquet(source)
        run_until_caught_up(sj.start_quarantine(read_folder_stream(spark, source, rows.schema), out, ckpt))
    same(sj.read_quarantine(spark, out), sl.landing_quarantine(rows).where("reason != 'superseded'"))
