"""Physical plans: no query plans a nested loop or a cartesian product."""

from __future__ import annotations

import pytest

from quire.plans import catalogue, influence, similarity, wordcount

QUERIES = [
    catalogue.corpus_scan, catalogue.book_metadata, catalogue.books_per_year, catalogue.metadata_audit,
    catalogue.header_completeness, catalogue.landing_quarantine, catalogue.duplicate_books,
    wordcount.word_count, wordcount.heavy_hitter_words, wordcount.approx_distinct_words, wordcount.line_stats_by_file,
    similarity.inverse_document_frequency, similarity.tfidf, similarity.similar_books, similarity.pairwise_cosine,
    similarity.similar_books_for_requests, similarity.nearest_neighbours_all,
    influence.influence_book_pairs, influence.influence_edges, influence.author_degrees, influence.influence_summary,
    influence.influence_window_sweep, influence.reciprocal_influence_pairs,
]


@pytest.mark.parametrize("query", QUERIES, ids=[f"{q.__module__.rsplit('.', 1)[-1]}.{q.__name__}" for q in QUERIES])
def test_no_nested_loop_or_cartesian_product(spark, sf0001, query):
    plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
