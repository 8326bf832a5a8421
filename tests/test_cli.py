"""The command line runs each whole job and writes its outputs."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows
from quire.__main__ import parse, run
from quire.operators import catalogue as oc
from quire.operators import influence as oi
from quire.operators import wordcount as ow
from quire.sources import files
from quire.sources import landing as sl


def test_wordcount_job_from_the_command_line(spark, sf001, tmp_path):
    out = str(tmp_path / "counts")
    run(parse(["wordcount", sf001, out, "--single-file", "--split-mb", "1"]), spark)
    assert_same_rows(files.read_word_counts(spark, out), ow.WORD_COUNT_SQL, sf001)
    with pytest.raises(Exception):
        run(parse(["wordcount", sf001, out]), spark)


@pytest.mark.parametrize(
    "job, table, sql",
    [
        ("catalogue", "books_per_year", oc.BOOKS_PER_YEAR_SQL),
        ("influence", "author_degrees", oi.AUTHOR_DEGREES_SQL),
        ("ingest", "published/version=1", sl.CORPUS_SQL),
    ],
)
def test_report_jobs_from_the_command_line(spark, sf001, tmp_path, job, table, sql):
    out = str(tmp_path / job)
    run(parse([job, sf001, out]), spark)
    assert_same_rows(spark.read.parquet(f"{out}/{table}"), sql, sf001)
