"""Word counts: SQL comparisons, hand examples, properties, the job's files, and sketches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, rows_of
from quire.operators import wordcount as ow
from quire.plans import wordcount as pw
from quire.sources import files

CASES = [
    (pw.word_count, ow.WORD_COUNT_SQL),
    (pw.word_count_raw, ow.WORD_COUNT_RAW_SQL),
    (pw.word_count_by_file, ow.WORD_COUNT_BY_FILE_SQL),
    (pw.word_count_deduplicated, ow.WORD_COUNT_DEDUPLICATED_SQL),
    (pw.top_words, ow.TOP_WORDS_SQL),
    (pw.line_stats_by_file, ow.LINE_STATS_BY_FILE_SQL),
    (pw.book_word_count, ow.BOOK_WORD_COUNT_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, query, sql, tables):
    d = str(data_root / tables)
    assert_same_rows(query(spark, d), sql, d)


def lines_df(spark, lines):
    return spark.createDataFrame([("f.txt", i, line) for i, line in enumerate(lines)], "source_path string, byte_offset bigint, line string")


def test_stock_example(spark):
    counts = dict(rows_of(ow.word_count(lines_df(spark, ["Hello World Hello Hadoop World"]))))
    assert counts == {"Hadoop": 1, "Hello": 2, "World": 2}


def test_repeated_lines_walkthrough(spark):
    # Made-up lines for the test: four lines, repeated words, mixed case and punctuation.
    lines = ["Boats go up the river", "boats go up, the river!", "Up we go", "Boats up UP up"]
    counts = dict(rows_of(ow.word_count(lines_df(spark, lines))))
    assert counts == {"Boats": 2, "boats": 1, "go": 3, "up": 4, "Up": 1, "UP": 1, "the": 2, "river": 2, "we": 1}


def test_counts_sum_to_words_and_ignore_partitioning(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    total = lines.select(F.sum(F.size(ow.count_words("line")))).first()[0]
    assert ow.word_count(lines).agg(F.sum("count")).first()[0] == total
    a = sorted(rows_of(ow.word_count(lines.repartition(1))))
    b = sorted(rows_of(ow.word_count(lines.repartition(13, "byte_offset"))))
    assert a == b


def test_job_output_round_trip_and_existing_folder(spark, sf001, tmp_path):
    out = str(tmp_path / "counts")
    got = pw.wordcount_job(spark, sf001, out, split_mb=1)
    assert_same_rows(got, ow.WORD_COUNT_SQL, sf001)
    with pytest.raises(Exception):
        pw.wordcount_job(spark, sf001, out)
    assert_same_rows(files.read_word_counts(spark, out), ow.WORD_COUNT_SQL, sf001)


def test_single_file_export_is_sorted(spark, sf001, tmp_path):
    out = str(tmp_path / "merged")
    got = pw.word_count_export(spark, sf001, out, single_file=True)
    assert_same_rows(got, ow.WORD_COUNT_SQL, sf001)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), "rb") as handle:
        words = [line.split(b"\t")[0] for line in handle.read().split(b"\n") if line]
    assert words == sorted(words)


def test_folder_job_matches_deduplicated_counts(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet").dropDuplicates(["source_path", "byte_offset"])
    src = tmp_path / "input"
    src.mkdir()
    for i, (path, group) in enumerate(lines.orderBy("source_path", "byte_offset").toPandas().groupby("source_path")):
        (src / f"{i}.txt").write_bytes(("\n".join(group["line"]) + "\n").encode("utf-8"))
    got = pw.wordcount_folder_job(spark, str(src), str(tmp_path / "out"))
    assert_same_rows(got, ow.WORD_COUNT_DEDUPLICATED_SQL, sf001)


def test_approx_distinct_within_three_percent(spark, data_root):
    for tables in ("sf0.01", "sf0.1"):
        lines = spark.read.parquet(f"{data_root / tables}/text_lines.parquet")
        est = ow.approx_distinct_words(lines).first()
        exact = ow.word_count(lines)
        assert est["total_words"] == exact.agg(F.sum("count")).first()[0]
        assert abs(est["distinct_words_estimate"] - exact.count()) <= 0.03 * exact.count()


def test_heavy_hitters_against_exact_counts(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    exact = dict(rows_of(ow.word_count(lines)))
    total = sum(exact.values())
    got = {r["word"]: r["count_estimate"] for r in ow.heavy_hitter_words(lines).collect()}
    assert {w for w, c in exact.items() if c >= 0.001 * total} <= set(got)
    assert all(exact[w] >= 0.0009 * total and abs(c - exact[w]) <= 0.01 * exact[w] for w, c in got.items())
