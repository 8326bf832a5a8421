"""Column expressions on small hand-made rows, with the values derived by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quire.functions import text as T
from quire.functions.text import ENGLISH_STOP_WORDS


def one(spark, value, expr):
    return spark.createDataFrame([(value,)], "v string").select(expr("v").alias("r")).first()["r"]


@pytest.mark.parametrize(
    "line, words",
    [
        ("Well-known café, 42 The the", ["Wellknown", "caf", "The", "the"]),
        ("a\x0bb c", ["a\x0bb", "c"]),
        ("123 !!!", []),
        ("   ", []),
        ("\x0b", []),
        ("", []),
        ("x\ty\fz\rw", ["x", "y", "z", "w"]),
    ],
)
def test_word_count_tokens(spark, line, words):
    assert one(spark, line, T.count_words) == words


def test_raw_tokens_keep_punctuation(spark):
    assert one(spark, "Hello, World!\tHello\x0bthere", T.raw_tokens) == ["Hello,", "World!", "Hello\x0bthere"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Title:  Alpha \r\n", "Alpha"),
        ("TITLE: One\nTitle: Two", "One"),
        ("Title:\n\nAuthor: Bo", "Author: Bo"),
        ("Title: Long\n   second line", "Long"),
        (" Title: X", None),
        ("\ufeffTitle: X", None),
        ("Title:  ", None),
        ("no header at all", None),
    ],
)
def test_title_field(spark, text, expected):
    assert one(spark, text, lambda c: T.header_field(c, "Title")) == expected


@pytest.mark.parametrize(
    "text, year",
    [
        ("Release Date: May, 1994 [EBook #2001]", 1994),
        ("Release Date: unknown [EBook #1984]", 1984),
        ("Release Date:\n\nJune 1999", 1999),
        ("Release Date: June\n1999", None),
        ("Release Date: 1750", None),
        ("Release Date: 19945", None),
        ("Release Date: 2050", 2050),
        ("release date: March 3, 1971", 1971),
    ],
)
def test_release_year(spark, text, year):
    assert one(spark, text, T.release_year) == year


def test_cleaning_modes(spark):
    text = "Title: Sea\n*** START OF IT ***\nThe Whale can't swim\n*** END OF IT ***\nFree copy"
    assert one(spark, text, lambda c: T.clean_words(c, "documented")) == ["whale", "swim"]
    assert one(spark, text, lambda c: T.clean_words(c, "literal")) == ["itle", "ea", "ree", "copy"]


def test_unmarked_text_is_whole_body(spark):
    assert one(spark, "***START OF X *** Zebra", lambda c: T.clean_words(c, "documented")) == ["start", "x", "zebra"]
    assert one(spark, "Zebra crossing", lambda c: T.clean_words(c, "literal")) == ["ebra", "crossing"]


def test_unknown_cleaning_mode_is_rejected(spark):
    with pytest.raises(ValueError):
        T.clean_words("text", "shouty")


@pytest.mark.parametrize(
    "path, name",
    [("landing/2024-01-07/10.txt", "10.txt"), ("C:\\books\\batch 3\\7 (1).txt", "7 (1).txt"),
     ("hdfs:///x/batch 2/_9.txt", "_9.txt"), ("plain.txt", "plain.txt"), ("dir/", "")],
)
def test_base_name(spark, path, name):
    assert one(spark, path, T.base_name) == name


def test_stop_words_match_spark(spark):
    from pyspark.ml.feature import StopWordsRemover

    assert tuple(StopWordsRemover.loadDefaultStopWords("english")) == ENGLISH_STOP_WORDS


def test_text_lines_split_on_every_line_end(spark):
    assert one(spark, "a\r\nb\rc\nd", T.text_lines) == ["a", "b", "c", "d"]


def test_expressions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("Title: A\n*** START OF X ***\nbody\n*** END OF X ***",)], "text string")
    plan = df.select(T.clean_words("text"), T.header_field("text", "Title"), T.release_year("text"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None
