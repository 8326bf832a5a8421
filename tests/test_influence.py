"""Influence graph: the hand example, the inequality join, SQL comparisons and graph algorithms."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, rows_of
from quire.operators import influence as oi
from quire.operators.author_links import AuthorLinks
from quire.plans import influence as pi
from quire.plans import jobs

CASES = [
    (pi.author_books, oi.AUTHOR_BOOKS_SQL),
    (pi.influence_book_pairs, oi.INFLUENCE_BOOK_PAIRS_SQL),
    (pi.influence_edges, oi.INFLUENCE_EDGES_SQL),
    (pi.author_degrees, oi.AUTHOR_DEGREES_SQL),
    (pi.most_influenced_authors, oi.MOST_INFLUENCED_AUTHORS_SQL),
    (pi.most_influential_authors, oi.MOST_INFLUENTIAL_AUTHORS_SQL),
    (pi.influence_summary, oi.INFLUENCE_SUMMARY_SQL),
    (pi.reciprocal_influence_pairs, oi.RECIPROCAL_INFLUENCE_PAIRS_SQL),
    (pi.degree_distribution, oi.DEGREE_DISTRIBUTION_SQL),
    (pi.influence_window_sweep, oi.INFLUENCE_WINDOW_SWEEP_SQL),
    (pi.influence_components, oi.INFLUENCE_COMPONENTS_SQL),
    (pi.influence_hops, oi.INFLUENCE_HOPS_SQL),
    (pi.two_hop_reach, oi.TWO_HOP_REACH_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query, sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_matches_sql_on_odd_rows(spark, data_root, query, sql):
    d = str(data_root / "odd")
    assert_same_rows(query(spark, d), sql, d)


def example_books(spark):
    rows = [("a1", "A", 2000), ("a2", "A", 2001), ("b", "B", 2000), ("c", "C", 2005), ("d", "D", 2006), ("e", "E", 2020)]
    return spark.createDataFrame(rows, "file_name string, author string, release_year int")


def test_hand_example(spark):
    books = example_books(spark)
    assert oi.influence_book_pairs(books).count() == 8
    edges = sorted(rows_of(oi.influence_edges(books)))
    assert edges == [("A", "B"), ("A", "C"), ("A", "D"), ("B", "A"), ("B", "C"), ("C", "D")]
    degrees = {r[0]: (r[1], r[2]) for r in rows_of(oi.author_degrees(oi.influence_edges(books)))}
    assert degrees == {"A": (3, 1), "B": (2, 1), "C": (1, 2), "D": (0, 2)}
    deg = oi.author_degrees(oi.influence_edges(books))
    assert [r[0] for r in rows_of(oi.most_influenced_authors(deg))] == ["C", "D", "A", "B"]
    assert [r[0] for r in rows_of(oi.most_influential_authors(deg))] == ["A", "B", "C", "D"]


@pytest.mark.parametrize("years", [0, 1, 5, 12])
@pytest.mark.parametrize("salts", [1, 5])
def test_band_join_equals_inequality_join(spark, sf001, years, salts):
    books = pi.author_books(spark, sf001)
    a, b = books.alias("a"), books.alias("b")
    plain = a.join(
        b,
        (F.col("b.release_year") >= F.col("a.release_year"))
        & (F.col("b.release_year") <= F.col("a.release_year") + years)
        & (F.col("a.author") != F.col("b.author")),
    ).select(F.col("a.author"), F.col("b.author"), F.col("a.release_year"), F.col("b.release_year"),
             F.col("a.file_name"), F.col("b.file_name"))
    assert sorted(rows_of(oi.influence_book_pairs(books, years, salts))) == sorted(rows_of(plain))


def test_band_join_has_no_nested_loop(spark, sf001):
    plan = pi.influence_book_pairs(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_negative_window_is_rejected(spark, sf001):
    with pytest.raises(ValueError):
        pi.influence_edges(spark, sf001, years=-1)
    with pytest.raises(ValueError):
        jobs.influence_graph_job(spark, sf001, years=-2)


def test_degrees_sum_to_edges_and_sweep_is_monotone(spark, sf001):
    edges = pi.influence_edges(spark, sf001)
    n = edges.count()
    sums = pi.author_degrees(spark, sf001).agg(F.sum("out_degree"), F.sum("in_degree")).first()
    assert tuple(sums) == (n, n)
    sweep = rows_of(pi.influence_window_sweep(spark, sf001).orderBy("window_years"))
    assert [r[0] for r in sweep] == list(range(11))
    assert all(x[1] <= y[1] and x[2] <= y[2] for x, y in zip(sweep, sweep[1:]))
    assert sweep[5][2] == n


def test_graph_job_outputs(spark, sf001, tmp_path):
    out = str(tmp_path / "graph")
    degrees = jobs.influence_graph_job(spark, sf001, out)
    assert_same_rows(degrees, oi.AUTHOR_DEGREES_SQL, sf001)
    assert_same_rows(spark.read.parquet(f"{out}/influence_summary"), oi.INFLUENCE_SUMMARY_SQL, sf001)


def dense_pagerank(names, edges, d=0.85):
    ix = {a: i for i, a in enumerate(names)}
    n = len(names)
    out = np.zeros(n)
    for a, _ in edges:
        out[ix[a]] += 1
    m = np.zeros((n, n))
    for a, b in edges:
        m[ix[b], ix[a]] += 1 / out[ix[a]]
    g = d * m + d * np.outer(np.ones(n), (out == 0).astype(float)) / n + (1 - d) / n
    w, v = np.linalg.eig(g)
    x = np.real(v[:, np.argmax(np.real(w))])
    return dict(zip(names, x / x.sum()))


@pytest.mark.parametrize("years", [0, 3])
def test_degrees_without_edges_equal_those_of_the_edges(spark, years):
    draw = random.Random(years)
    rows = [(f"{i}.txt", f"writer {draw.randrange(80)}", 1500 + draw.choice([draw.randrange(60), 7])) for i in range(150)]
    rows.append(("alone.txt", "alone", 1900))
    books = spark.createDataFrame(rows, "file_name string, author string, release_year int")
    found = oi.degrees_of_books(books, years)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, oi.author_degrees(oi.influence_edges(books, years)).collect()))
    assert oi.degrees_of_books(books.limit(0), years).count() == 0


def many_authors(spark, seed, starts, authors=60):
    draw = random.Random(seed)
    rows = [(f"{i}.txt", f"writer {draw.randrange(authors)}", draw.choice(starts) + draw.randrange(12)) for i in range(110)]
    rows.append(("alone.txt", "alone", 1600))
    return spark.createDataFrame(rows, "file_name string, author string, release_year int")


@pytest.mark.parametrize("years", [0, 5])
def test_blocks_of_authors_give_every_edge_once(spark, years):
    books = many_authors(spark, years, [1700, 1850, 1990])
    links = AuthorLinks(books, {"out": (0, years)}, block_authors=7)
    found = rows_of(links.pairs(["out"]).where(links.linked("out")).select("author1", "author2"))
    expected = set(rows_of(oi.influence_book_pairs(books, years).select("author1", "author2")))
    assert len(found) == len(set(found)) and set(found) == expected
    assert sorted(rows_of(oi.influence_edges(books, years))) == sorted(expected)


def test_sums_over_linked_authors_with_small_blocks(spark):
    years = {f"author {i}": {1800 + i * 7 % 90, 1803 + i * i % 95} for i in range(11)}
    books = spark.createDataFrame([(a, y) for a, held in years.items() for y in held], "author string, release_year int")
    shares = {a: float(i + 1) for i, a in enumerate(years) if i != 4}
    got = AuthorLinks(books, {"out": (0, 5)}, block_authors=3).sums("out")(spark.createDataFrame([*shares.items()], "author string, share double"))
    due = {
        b: sum(share for a, share in shares.items() if a != b and any(0 <= y2 - y1 <= 5 for y1 in years[a] for y2 in years[b]))
        for b in years
    }
    assert {r.author: r.inc for r in got.collect()} == due and sum(due.values()) > 0
