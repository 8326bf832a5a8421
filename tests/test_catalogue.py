"""Corpus, landing-log and catalogue queries: SQL comparisons, ordering and small examples."""

from __future__ import annotations

import datetime as dt

import pytest

from oracle import assert_same_rows, rows_of
from quire.operators import catalogue as oc
from quire.plans import catalogue as pc
from quire.plans import jobs
from quire.sources import landing as sl

CASES = [
    (pc.corpus_scan, sl.CORPUS_SQL),
    (pc.book_metadata, oc.BOOK_METADATA_SQL),
    (pc.books_per_year, oc.BOOKS_PER_YEAR_SQL),
    (pc.language_counts, oc.LANGUAGE_COUNTS_SQL),
    (pc.avg_title_length, oc.AVG_TITLE_LENGTH_SQL),
    (pc.metadata_audit, oc.METADATA_AUDIT_SQL),
    (pc.missing_year_sample, oc.MISSING_YEAR_SAMPLE_SQL),
    (pc.encoding_counts, oc.ENCODING_COUNTS_SQL),
    (pc.author_book_counts, oc.AUTHOR_BOOK_COUNTS_SQL),
    (pc.header_completeness, oc.HEADER_COMPLETENESS_SQL),
    (pc.landing_quarantine, sl.LANDING_QUARANTINE_SQL),
    (pc.file_versions, sl.FILE_VERSIONS_SQL),
    (pc.late_arrivals, sl.LATE_ARRIVALS_SQL),
    (pc.duplicate_books, sl.DUPLICATE_BOOKS_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, query, sql, tables):
    d = str(data_root / tables)
    assert_same_rows(query(spark, d), sql, d)


def test_ordered_reports(spark, sf001):
    assert_same_rows(pc.books_per_year(spark, sf001), oc.BOOKS_PER_YEAR_SQL, sf001, ordered=True)
    assert_same_rows(pc.language_counts(spark, sf001), oc.LANGUAGE_COUNTS_SQL, sf001, ordered=True)


def test_quarantine_and_corpus_partition_the_log(spark, sf001):
    files = spark.read.parquet(f"{sf001}/book_files.parquet")
    corpus = pc.corpus_scan(spark, sf001)
    quarantine = pc.landing_quarantine(spark, sf001)
    assert corpus.count() + quarantine.count() == files.count()
    assert corpus.select("file_id").intersect(quarantine.select("file_id")).count() == 0


def _delivery(i, path, text, modified_day, received_day):
    base = dt.datetime(2024, 1, 1)
    return (i, path, text, len(text.encode()) if text is not None else 7,
            base + dt.timedelta(days=modified_day), base + dt.timedelta(days=received_day))


SCHEMA = "file_id bigint, path string, text string, size_bytes bigint, modified_at timestamp, received_at timestamp"


def test_corpus_picks_newest_valid_version(spark):
    # Made-up deliveries: a correction, a late stale copy, a redelivery and invalid names.
    rows = [
        _delivery(1, "landing/a/1.txt", "Title: Old\n", 1, 1),
        _delivery(2, "landing/b/1.txt", "Title: New\n", 5, 6),
        _delivery(3, "landing/c/1.txt", "Title: Stale late\n", 2, 40),
        _delivery(4, "landing/d/1.txt", "Title: New\n", 5, 7),
        _delivery(5, "x\\_2.txt", "Title: Hidden\n", 1, 1),
        _delivery(6, "x/3.TXT", "Title: Upper\n", 1, 1),
        _delivery(7, "x/4.txt", "", 1, 1),
        _delivery(8, "x/5.txt", None, 1, 1),
        _delivery(9, "x/6 (1).txt", "Title: Copy\n", 1, 1),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    corpus = {r["file_name"]: r["file_id"] for r in sl.corpus_scan(df).collect()}
    assert corpus == {"1.txt": 4, "6 (1).txt": 9}
    reasons = {r["file_id"]: r["reason"] for r in sl.landing_quarantine(df).collect()}
    assert reasons == {1: "superseded", 2: "superseded", 3: "superseded", 5: "hidden", 6: "not_txt",
                       7: "empty", 8: "unreadable"}


def test_catalogue_upsert_is_order_independent(spark, sf001, tmp_path):
    forward = jobs.catalogue_upsert(spark, sf001, str(tmp_path / "forward"), batch_months=4)
    assert_same_rows(forward, oc.CATALOGUE_WITH_VERSION_SQL, sf001)
    # Applying the same log again, in one batch, leaves the table unchanged.
    files = spark.read.parquet(f"{sf001}/book_files.parquet")
    jobs.catalogue_upsert_batch(spark, str(tmp_path / "forward"), files)
    again = jobs.current_catalogue(spark, str(tmp_path / "forward"))
    assert sorted(map(repr, rows_of(again))) == sorted(map(repr, rows_of(forward)))


def test_catalogue_report_job_writes_every_report(spark, sf001, tmp_path):
    out = str(tmp_path / "report")
    catalogue = jobs.catalogue_report_job(spark, sf001, out)
    assert_same_rows(catalogue, oc.BOOK_METADATA_SQL, sf001)
    assert_same_rows(spark.read.parquet(f"{out}/books_per_year"), oc.BOOKS_PER_YEAR_SQL, sf001)
    assert_same_rows(spark.read.parquet(f"{out}/metadata_audit"), oc.METADATA_AUDIT_SQL, sf001)
    assert_same_rows(spark.read.parquet(f"{out}/missing_year_sample"), oc.MISSING_YEAR_SAMPLE_SQL, sf001)


def test_landing_ingest_job_is_rerunnable(spark, sf001, tmp_path):
    out = str(tmp_path / "ingest")
    first = rows_of(jobs.landing_ingest_job(spark, sf001, out))
    second = rows_of(jobs.landing_ingest_job(spark, sf001, out))
    assert sorted(map(repr, first)) == sorted(map(repr, second))
    assert_same_rows(jobs.newest_table(spark, f"{out}/published"), sl.CORPUS_SQL, sf001)
    assert_same_rows(jobs.newest_table(spark, f"{out}/quarantine"), sl.LANDING_QUARANTINE_SQL, sf001)


def test_upsert_passes_over_stopped_writes_and_empty_batches(spark, sf0001, tmp_path):
    from quire.plans import jobs

    files = spark.read.parquet(f"{sf0001}/book_files.parquet")
    table = str(tmp_path / "catalogue")
    jobs.catalogue_upsert_batch(spark, table, files.where("text is null"))
    (tmp_path / "catalogue" / "version=2").mkdir()  # as a stopped write leaves it
    jobs.catalogue_upsert_batch(spark, table, files.where("file_id % 2 = 0"))
    jobs.catalogue_upsert_batch(spark, table, files)
    kept = {row.file_name for row in jobs.current_catalogue(spark, table).collect()}
    assert kept == {row.file_name for row in jobs.catalogue_upsert(spark, sf0001).collect()}


def test_distinct_word_estimate_ignores_row_order(spark):
    from pyspark.sql import functions as F

    from quire.operators.wordcount import approx_distinct_words

    words = spark.range(60_000).selectExpr("translate(cast(id as string), '0123456789', 'abcdefghij') as line")
    estimates = {
        approx_distinct_words(words.orderBy(F.expr(order))).first().distinct_words_estimate for order in ("line", "hash(line)")
    }
    assert len(estimates) == 1
    assert abs(estimates.pop() - 60_000) < 600
