"""Hot keys: one file name delivered many times and one prolific author stay correct and combine map-side."""

from __future__ import annotations

import datetime as dt
import random

from oracle import rows_of
from quire.operators import catalogue as oc
from quire.operators import influence as oi
from quire.sources import landing as sl

SCHEMA = "file_id bigint, path string, text string, size_bytes bigint, modified_at timestamp, received_at timestamp"


def test_hot_file_name_picks_the_newest_version(spark):
    # Made-up deliveries: 20,000 versions of one name in random order, plus a few other books.
    rng = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(20000):
        m = base + dt.timedelta(minutes=rng.randrange(100000))
        rows.append((i, f"batch {i % 7}/hot.txt", f"Title: V{i}\nRelease Date: May 1, {1900 + i % 100}\n", 10, m,
                     m + dt.timedelta(minutes=rng.randrange(50))))
    rows += [(100000 + j, f"x/{j}.txt", f"Title: B{j}\n", 10, base, base) for j in range(5)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(16)
    expected = max((r for r in rows if r[1].endswith("hot.txt")), key=lambda r: (r[4], r[5], r[0]))
    corpus = {r["file_name"]: r["file_id"] for r in sl.corpus_scan(df).collect()}
    assert corpus["hot.txt"] == expected[0] and len(corpus) == 6
    catalogue = {r["file_name"]: r["title"] for r in oc.book_metadata_of_deliveries(df).collect()}
    assert catalogue["hot.txt"] == f"V{expected[0]}"
    assert sl.landing_quarantine(df).count() == 19999
    plan = sl.corpus_scan(df)._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan


def test_prolific_author_collapses_before_the_band_join(spark):
    rows = [(f"a{i}.txt", "Anonymous", 1900 + i % 30) for i in range(3000)]
    rows += [(f"b{i}.txt", f"Writer {i}", 1900 + (i * 7) % 30) for i in range(40)]
    books = spark.createDataFrame(rows, "file_name string, author string, release_year int").repartition(8)
    edges = oi.influence_edges(books, 5)
    pairs = {(a, b) for a, b in rows_of(edges)}
    years = {}
    for _, author, year in rows:
        years.setdefault(author, set()).add(year)
    brute = {(a, b) for a in years for b in years if a != b
             and any(y1 <= y2 <= y1 + 5 for y1 in years[a] for y2 in years[b])}
    assert pairs == brute
    degrees = {r[0]: (r[1], r[2]) for r in rows_of(oi.author_degrees(edges))}
    assert degrees["Anonymous"][0] == 40 and degrees["Anonymous"][1] == 40
    plan = edges._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan
