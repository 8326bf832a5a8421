"""Queries on the signed books of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import signed
from quire.sources.tables import SIGNED_BOOKS, read_table


def textual_influence_job(spark: SparkSession, tables_dir: str, years: int = 5, k: int = 5) -> DataFrame:
    return signed.textual_influence(read_table(spark, tables_dir, SIGNED_BOOKS), years, k)


def author_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signed.author_attribution(read_table(spark, tables_dir, SIGNED_BOOKS))


def release_year_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimates for the books without a year, and for the fifth whose id divides by five, to compare with their years."""
    return signed.release_year_estimates(read_table(spark, tables_dir, SIGNED_BOOKS), F.col("book_id") % 5 == 0)
