"""Phrase lookup, keywords in context, word pairs and related words.  All books are made up."""

from __future__ import annotations

import random

import pytest

from quire.operators import search
from quire.operators.skew import join_per_key
from quire.operators.weights import clean_tokens
from quire.plans import search as jobs

BOOKS = {
    "1.txt": "Ding ding ding! The old house, the OLD house-old house.",
    "2.txt": "*** START OF THE ARCHIVE EBOOK X ***\nA house; old and old House\n*** END OF THE ARCHIVE EBOOK X *** old house",
    "3.txt": "the of and",
    "4.txt": "old",
    "5.txt": "said he, Said she. unsaid",
}


@pytest.fixture
def corpus(spark):
    return spark.createDataFrame(list(BOOKS.items()), "file_name string, text string")


@pytest.mark.parametrize("phrase", ["old house", "The Old HOUSE!", "ding ding", "house old house", "old", "the of", "", "missing house", "old house old house old house"])
def test_phrases_are_found_where_a_scan_finds_them(spark, corpus, tmp_path, phrase):
    tokens = clean_tokens(corpus)
    search.write_index(search.position_index(tokens), str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    wanted = search.phrase_words(index, phrase)
    expected = [
        (name, start) for name, words in map(tuple, tokens.collect()) for start in range(len(words))
        if wanted and words[start : start + len(wanted)] == wanted
    ]
    assert sorted(map(tuple, search.find_phrase(index, phrase).collect())) == sorted(expected)


def test_places_are_gathered_within_each_books_row(spark):
    books = [("a", ["sea", "old", "sea", None, "sea", None]), ("b", []), ("c", None), (None, ["old"]), ("d", ["x"])]
    tokens = spark.createDataFrame(books, "file_name string, words array<string>")
    index = search.position_index(tokens)
    expected = {("sea", "a"): [0, 2, 4], ("old", "a"): [1], (None, "a"): [3, 5], ("old", None): [0], ("x", "d"): [0]}
    rows = index.collect()
    assert len(rows) == len(expected) and {(r.word, r.file_name): r.positions for r in rows} == expected
    plan = index._jdf.queryExecution().executedPlan().toString()
    assert not [step for step in ("Aggregate", "Exchange", "Sort ") if step in plan]


def test_job_writes_the_index_and_the_finds(spark, sf0001, tmp_path):
    word = clean_tokens(spark.createDataFrame([("a", "x")], "file_name string, text string"))
    assert word.count() == 1
    index = jobs.search_index_job(spark, sf0001, str(tmp_path), phrase="said")
    finds = spark.read.parquet(str(tmp_path / "finds"))
    expected = [(r.file_name, p) for r in index.where("word = 'said'").collect() for p in r.positions]
    assert expected and sorted(map(tuple, finds.collect())) == sorted(expected)


def test_context_reaches_both_ends_of_a_book(corpus):
    def found(keyword, n):
        return sorted(map(tuple, search.keyword_in_context(corpus, keyword, n).collect()))

    assert found("SAID", 2) == [("5.txt", 0, "", "he said"), ("5.txt", 2, "said he", "she unsaid")]
    assert found("and", 1) == [("2.txt", 3, "old", "old"), ("3.txt", 2, "of", "")]
    assert found("old", 0)[0] == ("1.txt", 4, "", "")
    assert found("old house", 2) == found("é", 2) == found("", 2) == []
    with pytest.raises(ValueError):
        search.keyword_in_context(corpus, "a", -1)


def test_pairs_sum_to_their_number_and_stay_within_books(corpus):
    rows = {(r.first_word, r.second_word): r for r in search.word_collocations(clean_tokens(corpus)).collect()}
    # ding ding ding old house old house old house | house old old house | said said unsaid
    assert sum(r.pair_count for r in rows.values()) == 8 + 3 + 2
    pair = rows["old", "house"]
    assert (pair.pair_count, pair.first_count, pair.second_count, pair.lift) == (4, 5, 4, 4 * 13 / 20)
    assert rows["ding", "ding"].pair_count == 2 and ("house", "said") not in rows


def test_rows_of_a_very_common_key_stay_in_their_tasks(spark):
    draw = random.Random(4)
    keys = ["hot"] * 900 + [f"k{draw.randrange(300)}" for _ in range(600)]
    rows = spark.createDataFrame([(key, i) for i, key in enumerate([*keys, None, "unknown"])], "key string, i long").repartition(6)
    sizes = {key: keys.count(key) for key in set(keys)}
    per_key = spark.createDataFrame(list(sizes.items()), "key string, n long")
    joined = join_per_key(rows, per_key, "key", "n", share=10)
    assert sorted(map(tuple, joined.collect())) == sorted((key, i, sizes[key]) for i, key in enumerate(keys))
    tasks = joined.where("key = 'hot'").selectExpr("spark_partition_id() as task").distinct().count()
    assert tasks == 6
