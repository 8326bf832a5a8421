"""Influence-graph queries over the landing log in a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import graph
from quire.operators import influence as inf
from quire.operators.catalogue import YEAR_HI, YEAR_LO
from quire.plans.catalogue import book_metadata
from quire.session import stored


def author_books(spark: SparkSession, tables_dir: str, lo: int = YEAR_LO, hi: int = YEAR_HI) -> DataFrame:
    return inf.author_books(book_metadata(spark, tables_dir), lo, hi)


def influence_book_pairs(spark: SparkSession, tables_dir: str, years: int = inf.DEFAULT_WINDOW) -> DataFrame:
    return inf.influence_book_pairs(author_books(spark, tables_dir), years)


def influence_edges(spark: SparkSession, tables_dir: str, years: int = inf.DEFAULT_WINDOW) -> DataFrame:
    return inf.influence_edges(author_books(spark, tables_dir), years)


def author_degrees(spark: SparkSession, tables_dir: str, years: int = inf.DEFAULT_WINDOW) -> DataFrame:
    return inf.degrees_of_books(author_books(spark, tables_dir), years)


def most_influenced_authors(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return inf.most_influenced_authors(author_degrees(spark, tables_dir), k)


def most_influential_authors(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return inf.most_influential_authors(author_degrees(spark, tables_dir), k)


def influence_summary(spark: SparkSession, tables_dir: str, years: int = inf.DEFAULT_WINDOW) -> DataFrame:
    books = author_books(spark, tables_dir)
    return inf.influence_summary(books, inf.degrees_of_books(books, years))


def reciprocal_influence_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inf.reciprocal_pairs_of_books(author_books(spark, tables_dir))


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inf.degree_distribution(author_degrees(spark, tables_dir))


def influence_window_sweep(spark: SparkSession, tables_dir: str, max_years: int = 10) -> DataFrame:
    return inf.influence_window_sweep(author_books(spark, tables_dir), max_years)


def author_pagerank(spark: SparkSession, tables_dir: str, damping: float = 0.85) -> DataFrame:
    return inf.pagerank_of_books(author_books(spark, tables_dir), damping=damping)


def influence_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.influence_components(inf.connecting_edges(author_books(spark, tables_dir)))


def influence_hops(spark: SparkSession, tables_dir: str, source: str = "Anonymous") -> DataFrame:
    books = stored(author_books(spark, tables_dir))
    steps = graph.influence_hops(inf.steps_by_year(books), f"a{source}").where("author LIKE 'a%'")
    hops = steps.select(F.substring("author", 2, 2**31 - 1).alias("author"), (F.col("hops") / 2).cast("int").alias("hops"))
    linked = inf.connecting_edges(books).select(F.explode(F.array("author1", "author2")).alias("author"))
    return hops.join(linked, "author", "left_semi")


def two_hop_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inf.two_hop_reach(author_books(spark, tables_dir))


def author_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inf.communities_of_books(author_books(spark, tables_dir))
