"""Catalogue queries over the landing log in a tables folder: one function per report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import release_year
from quire.operators import catalogue as cat
from quire.sources import landing
from quire.sources.tables import BOOK_FILES, read_table


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of every valid book file in the landing log."""
    return landing.corpus_scan(read_table(spark, tables_dir, BOOK_FILES))


def book_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue fields of every corpus book; only the fields, not the texts, are shuffled."""
    return cat.book_metadata_of_deliveries(read_table(spark, tables_dir, BOOK_FILES))


def books_per_year(spark: SparkSession, tables_dir: str, lo: int = cat.YEAR_LO, hi: int = cat.YEAR_HI) -> DataFrame:
    return cat.books_per_year(book_metadata(spark, tables_dir), lo, hi)


def language_counts(spark: SparkSession, tables_dir: str, lo: int = cat.YEAR_LO, hi: int = cat.YEAR_HI) -> DataFrame:
    return cat.language_counts(book_metadata(spark, tables_dir), lo, hi)


def avg_title_length(spark: SparkSession, tables_dir: str, lo: int = cat.YEAR_LO, hi: int = cat.YEAR_HI) -> DataFrame:
    return cat.avg_title_length(book_metadata(spark, tables_dir), lo, hi)


def metadata_audit(spark: SparkSession, tables_dir: str, lo: int = cat.YEAR_LO, hi: int = cat.YEAR_HI) -> DataFrame:
    return cat.metadata_audit(book_metadata(spark, tables_dir), lo, hi)


def missing_year_sample(spark: SparkSession, tables_dir: str, n: int = 5, chars: int = 300) -> DataFrame:
    books = landing.newest_versions(
        read_table(spark, tables_dir, BOOK_FILES),
        {"text": F.substring("text", 1, chars), "release_year": release_year("text")},
    )
    return cat.missing_year_sample(books, n, chars)


def encoding_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.encoding_counts(book_metadata(spark, tables_dir))


def author_book_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.author_book_counts(book_metadata(spark, tables_dir))


def header_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.header_completeness(book_metadata(spark, tables_dir))


def corpus_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus(spark, tables_dir)


def landing_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.landing_quarantine(read_table(spark, tables_dir, BOOK_FILES))


def file_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.file_versions(read_table(spark, tables_dir, BOOK_FILES))


def late_arrivals(spark: SparkSession, tables_dir: str, threshold_seconds: int = 24 * 3600) -> DataFrame:
    return landing.late_arrivals(read_table(spark, tables_dir, BOOK_FILES), threshold_seconds)


def duplicate_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.duplicate_books(corpus(spark, tables_dir))

