"""Reading the archive's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BOOK_FILES = "book_files"
TEXT_LINES = "text_lines"
SIMILAR_REQUESTS = "similar_requests"
SIGNED_BOOKS = "signed_books"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the archive, ``<tables_dir>/<name>.parquet``: a file or a folder of files."""
    return spark.read.parquet(table_path(tables_dir, name))
