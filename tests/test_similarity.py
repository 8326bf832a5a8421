"""Weights and similarity: SQL comparisons, the hand-computed example and path agreement."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from oracle import rows_of
from quire.operators import weights as ow
from quire.plans import similarity as ps


def small_corpus(spark):
    rows = [("10.txt", "apple apple pear common"), ("2.txt", "apple plum common"),
            ("3.txt", "kiwi common"), ("4.txt", "the common")]
    return spark.createDataFrame(rows, "file_name string, text string")


def test_books_are_read_once(spark, sf001):
    plan = ps.similar_books(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "book_files" not in plan


def test_target_path_has_no_quadratic_join(spark, sf001):
    df = ps.similar_books(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_literal_mode_has_the_same_shape(spark, sf001):
    df = ps.similar_books_literal(spark, sf001)
    assert df.columns == ["book1", "book2", "cosine_similarity"] and df.count() <= 5


def test_quantiles_within_rank_tolerance(spark, sf001):
    lengths = sorted(r[0] for r in ps.clean_tokens(spark, sf001).select(F.size("words")).collect())
    n = len(lengths)
    for row in ps.approx_book_length_quantiles(spark, sf001).collect():
        target = math.ceil(row["quantile"] * n)
        ranks = [i + 1 for i, v in enumerate(lengths) if v == row["tokens"]]
        assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("query", [ps.nearest_neighbours_all, ps.top_terms_per_book, ps.top_words_per_language])
def test_top_k_is_limited_before_the_shuffle(spark, sf001, query):
    plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # Spark either limits each task's rows per group before the exchange (partial and
    # final limits) or, when rows already sit partitioned by the group, limits in place.
    assert "WindowGroupLimit" in plan
    assert plan.count("WindowGroupLimit") >= 2 or "Partial" not in plan.split("WindowGroupLimit")[1].split("\n")[0]


def test_rejected_requests_are_set_aside_with_their_reason(spark, sf001, tmp_path):
    ps.similar_books_for_requests(spark, sf001, str(tmp_path))
    rejected = spark.read.parquet(str(tmp_path / "rejected"))
    assert rows_of(rejected.orderBy("request_id")) == rows_of(ps.request_validation(spark, sf001).where("status != 'ok'").orderBy("request_id"))


@pytest.mark.parametrize("query", [ps.pairwise_cosine, ps.nearest_neighbours_all, ps.similar_books_for_requests])
def test_no_row_is_shuffled_for_a_word_of_two_books(spark, sf001, query):
    assert "word#" not in query(spark, sf001)._jdf.queryExecution().executedPlan().toString()


def test_words_are_counted_within_each_book(spark):
    tokens = spark.createDataFrame([("a", ["sea", "se", "sea", "s", "sea"]), ("b", ["sea"]), ("c", [])], "file_name string, words array<string>")
    counts = ow.term_frequency(tokens)
    assert {tuple(row) for row in counts.collect()} == {("a", "sea", 3), ("a", "se", 1), ("a", "s", 1), ("b", "sea", 1)}
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Exchange" not in plan
