"""Catalogue history: any order and batching of deliveries gives one result.  All deliveries are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from quire.operators import history
from quire.plans import history as jobs

SCHEMA = "file_id bigint, path string, text string, size_bytes bigint, modified_at timestamp, received_at timestamp"
START = dt.datetime(2024, 1, 1)


def day(number):
    return START + dt.timedelta(days=number)


def book(title):
    return f"Title: {title}\nAuthor: Ann\n" if title else "no header"


# (name, modified, received, title): a return to earlier fields, a repeat, a corrected delivery of one version, a late one.
LOG = [
    ("1.txt", 0, 0, "A"), ("1.txt", 2, 2, "A"), ("1.txt", 4, 4, "B"), ("1.txt", 6, 6, "A"), ("1.txt", 1, 30, "C"), ("1.txt", 6, 7, "A"),
    ("2.txt", 3, 3, None), ("2.txt", 5, 5, None), ("2.txt", 3, 9, "late"), ("3.zip", 1, 1, "no book"), ("4.txt", 8, 8, "D"),
]
EXPECTED = [
    ("1.txt", day(0), day(1), "A", 1), ("1.txt", day(1), day(2), "C", 1), ("1.txt", day(2), day(4), "A", 1), ("1.txt", day(4), day(6), "B", 1),
    ("1.txt", day(6), None, "A", 1), ("2.txt", day(3), day(5), "late", 1), ("2.txt", day(5), None, None, 1), ("4.txt", day(8), None, "D", 1),
]


def deliveries(spark, rows):
    return spark.createDataFrame([(i, f"in/{name}", book(title), 1, day(m), day(r)) for i, (name, m, r, title) in rows], SCHEMA)


def states(frame):
    return sorted(((r.file_name, r.valid_from, r.valid_to, r.title, r.versions) for r in frame.collect()), key=str)


@pytest.mark.parametrize("seed", [0, 1])
def test_batches_in_any_order_give_one_history(spark, tmp_path, seed):
    rows = list(enumerate(LOG))
    random.Random(seed).shuffle(rows)
    for batch in (rows[:4], rows[4:5], [], rows[5:], rows[2:6]):  # the last one repeats deliveries
        jobs.merge_deliveries(spark, str(tmp_path), deliveries(spark, batch))
    assert states(jobs.read_history(spark, str(tmp_path))) == sorted(EXPECTED, key=str)


def test_a_stopped_merge_is_made_up_for(spark, tmp_path):
    rows = list(enumerate(LOG))
    jobs.merge_deliveries(spark, str(tmp_path), deliveries(spark, rows[:5]))
    # As if the next merge had been stopped between writing its versions and its history.
    history.book_versions(deliveries(spark, rows[5:10])).write.parquet(str(tmp_path / "versions/version=2"))
    (tmp_path / "history/version=2").mkdir()
    jobs.merge_deliveries(spark, str(tmp_path), deliveries(spark, rows[10:]))
    assert states(jobs.read_history(spark, str(tmp_path))) == sorted(EXPECTED, key=str)


def test_neighbouring_versions_with_equal_fields_are_one_state(spark):
    rows = [("1.txt", 0, 0, "A"), ("1.txt", 1, 1, "A"), ("1.txt", 3, 3, "B"), ("1.txt", 5, 5, None), ("1.txt", 7, 7, None)]
    found = history.valid_intervals(history.book_versions(deliveries(spark, list(enumerate(rows)))))
    assert states(found) == [("1.txt", day(0), day(3), "A", 2), ("1.txt", day(3), day(5), "B", 1), ("1.txt", day(5), None, None, 2)]

    def titles(moment):
        return [r.title for r in history.catalogue_as_of(found, moment).collect()]

    assert titles(day(-1)) == [] and titles(day(2)) == ["A"] and titles(day(3)) == ["B"] and titles("2025-01-01") == [None]


def test_job_writes_a_past_catalogue(spark, sf0001, tmp_path):
    found = jobs.catalogue_history_job(spark, sf0001, str(tmp_path), moment="2024-09-01")
    past = spark.read.parquet(str(tmp_path / "as_of"))
    assert 0 < past.count() < found.select("file_name").distinct().count()
