"""Cleaned words, TF-IDF weights and similarity queries over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import catalogue as cat
from quire.operators import similarity as sim
from quire.operators import weights as wt
from quire.plans.catalogue import corpus
from quire.session import scratch_path, stored
from quire.sources.tables import SIMILAR_REQUESTS, read_table


def clean_tokens(spark: SparkSession, tables_dir: str, mode: str = "documented") -> DataFrame:
    return wt.clean_tokens(corpus(spark, tables_dir), mode)


def clean_tokens_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_tokens(spark, tables_dir, "literal")


def term_frequency(spark: SparkSession, tables_dir: str, mode: str = "documented") -> DataFrame:
    return wt.term_frequency(clean_tokens(spark, tables_dir, mode))


def inverse_document_frequency(spark: SparkSession, tables_dir: str, mode: str = "documented") -> DataFrame:
    return wt.weights_of(corpus(spark, tables_dir), mode)[1]


def tfidf(spark: SparkSession, tables_dir: str, mode: str = "documented") -> DataFrame:
    return wt.weights_of(corpus(spark, tables_dir), mode)[2].drop("doc_freq")


def document_norms(spark: SparkSession, tables_dir: str, mode: str = "documented") -> DataFrame:
    return wt.weights_of(corpus(spark, tables_dir), mode)[3]


def top_terms_per_book(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return wt.top_terms_per_book(tfidf(spark, tables_dir), k)


def top_words_per_language(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    books = corpus(spark, tables_dir)
    return wt.top_words_per_language(cat.book_metadata(books), wt.term_frequency(wt.clean_tokens(books)), k)


def vocabulary_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    books = corpus(spark, tables_dir)
    return wt.vocabulary_by_year(cat.book_metadata(books), wt.clean_tokens(books))


def word_year_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    books = corpus(spark, tables_dir)
    return wt.word_year_frequency(cat.book_metadata(books), wt.term_frequency(wt.clean_tokens(books)))


def approx_book_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wt.approx_book_length_quantiles(clean_tokens(spark, tables_dir))


def pairwise_cosine(spark: SparkSession, tables_dir: str, mode: str = "documented", cell_books: int = sim.CELL_BOOKS) -> DataFrame:
    _, _, weights, norms = wt.weights_of(corpus(spark, tables_dir), mode)
    return sim.pairwise_cosine(weights, norms, cell_books)


def similar_books(
    spark: SparkSession, tables_dir: str, target: str = "10.txt", k: int = sim.DEFAULT_K, mode: str = "documented"
) -> DataFrame:
    _, _, weights, norms = wt.weights_of(corpus(spark, tables_dir), mode)
    return sim.similar_books(weights, norms, target, k)


def similar_books_literal(spark: SparkSession, tables_dir: str, target: str = "10.txt", k: int = sim.DEFAULT_K) -> DataFrame:
    return similar_books(spark, tables_dir, target, k, "literal")


def similar_books_job(
    spark: SparkSession, tables_dir: str, target: str = "10.txt", k: int = sim.DEFAULT_K, mode: str = "documented"
) -> DataFrame:
    """Whole similarity job: corpus, cleaning in ``mode``, weights, norms and the target's top k."""
    return similar_books(spark, tables_dir, target, k, mode)


def nearest_neighbours_all(spark: SparkSession, tables_dir: str, k: int = sim.DEFAULT_K) -> DataFrame:
    _, _, weights, norms = wt.weights_of(corpus(spark, tables_dir))
    return sim.nearest_neighbours_all(weights, norms, k)


def near_duplicate_books(spark: SparkSession, tables_dir: str, threshold: float = 0.95) -> DataFrame:
    _, _, weights, norms = wt.weights_of(corpus(spark, tables_dir))
    return sim.near_duplicate_books(weights, norms, threshold)


def request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = read_table(spark, tables_dir, SIMILAR_REQUESTS)
    return sim.request_validation(requests, corpus(spark, tables_dir).select("file_name"))


def similar_books_for_requests(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Answer every valid request, and write the others with their reason to ``rejected`` in ``output_dir``.

    Without a folder they go to a new one under the checkpoint folder.
    """
    root = (output_dir or scratch_path(spark, "requests")).rstrip("/")
    books = corpus(spark, tables_dir)
    validated = stored(sim.request_validation(read_table(spark, tables_dir, SIMILAR_REQUESTS), books.select("file_name")))
    validated.where("status != 'ok'").write.mode("errorifexists").parquet(f"{root}/rejected")
    _, _, weights, norms = wt.weights_of(books)
    return sim.similar_books_for_requests(validated, weights, norms)
