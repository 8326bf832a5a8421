"""The search job and the queries on words in their places, over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import search
from quire.plans.catalogue import corpus
from quire.plans.similarity import clean_tokens
from quire.session import scratch_path


def search_index_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, phrase: str = "the old house") -> DataFrame:
    """Write the index of all word positions, look ``phrase`` up in it, write the finds, and return the index.

    The index goes to ``<output_dir>/index`` and the finds to ``<output_dir>/finds``; without a folder, to a new one in
    the checkpoint folder.
    """
    root = (output_dir or scratch_path(spark, "search-index")).rstrip("/")
    search.write_index(search.position_index(clean_tokens(spark, tables_dir)), f"{root}/index")
    index = spark.read.parquet(f"{root}/index")
    search.find_phrase(index, phrase).write.mode("errorifexists").parquet(f"{root}/finds")
    return index.select(*search.INDEX_COLUMNS)


def keyword_in_context(spark: SparkSession, tables_dir: str, keyword: str = "said", n: int = 5) -> DataFrame:
    return search.keyword_in_context(corpus(spark, tables_dir), keyword, n)


def word_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.word_collocations(clean_tokens(spark, tables_dir))
