"""Signed books: textual influence against SQL, held-out authors and years.  Small books are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from quire.operators import signed
from quire.plans import signed as jobs

SCHEMA = "book_id long, file_name string, author string, release_year int, text string"


def test_textual_influence_matches_sql(spark, sf001):
    assert_same_rows(jobs.textual_influence_job(spark, sf001), signed.TEXTUAL_INFLUENCE_SQL, sf001)


def test_influence_needs_likeness_and_the_window(spark):
    rows = [
        (1, "1", "Ann", 1900, "moon river stone"), (2, "2", "Bob", 1903, "moon river light"), (3, "3", "Cy", 1910, "moon river stone"),
        (4, "4", "Ann", 1903, "moon river light"), (5, "5", "Di", 1903, "glass"), (6, "6", None, 1903, "moon river"), (7, "7", "Eve", None, "moon"), (8, "8", "Flo", 1903, None),
    ]
    books = spark.createDataFrame(rows, SCHEMA)
    found = [(r.author, r.influenced_by, r.source_book_id, r.book_id) for r in signed.textual_influence(books, 5, cell_books=1).collect()]
    assert sorted(found) == [("Ann", "Bob", 2, 4), ("Bob", "Ann", 4, 2)]
    assert signed.textual_influence(books.limit(0)).count() == 0
    with pytest.raises(ValueError):
        signed.textual_influence(books, -1)


def test_only_the_best_influences_leave_a_cell(spark, sf001):
    plan = jobs.textual_influence_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapGroupsInArrow" in plan and "Join" not in plan


def test_held_out_authors_are_recognised(spark, data_root):
    books = spark.read.parquet(str(data_root / "sf0.1" / "signed_books.parquet")).where("author is not null and length(text) > 500")
    hidden = books.withColumn("author", F.when(F.col("book_id") % 5 != 0, F.col("author")))
    found = signed.author_attribution(hidden).join(books, "book_id")
    right = found.agg(F.avg((F.col("predicted_author") == F.col("author")).cast("double"))).first()[0]
    assert found.count() == books.where("book_id % 5 = 0").count() and right >= 0.8


def test_years_are_estimated_for_every_book(spark, data_root):
    for tables in ("sf0.01", "sf0.1", "odd"):
        books = spark.read.parquet(str(data_root / tables / "signed_books.parquet"))
        found = jobs.release_year_estimates(spark, str(data_root / tables)).join(books, "book_id")
        years = books.where("book_id % 5 != 0").agg(F.min("release_year"), F.max("release_year")).first()
        assert found.count() == books.where("release_year is null or book_id % 5 = 0").count()
        assert found.where(F.col("estimated_year").between(*years)).count() == found.count()
        near = found.where("release_year is not null").agg(F.avg((F.abs(F.col("estimated_year") - F.col("release_year")) <= 10).cast("double")))
        assert near.first()[0] >= 0.7


def test_books_without_author_or_text_get_the_middle_year(spark):
    rows = [(1, "1", "Ann", 1900, "moon"), (2, "2", "Ann", 1910, "moon"), (3, "3", "Bob", 1700, "sun"), (4, "4", "Bob", None, None), (5, "5", None, None, None), (6, "6", None, None, "moon moon")]
    found = {r.book_id: r.estimated_year for r in signed.release_year_estimates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {4: 1700, 5: 1900, 6: 1905}
