"""Word-count queries and the word-count job over the line records in a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import wordcount as wc
from quire.plans.catalogue import corpus
from quire.session import scratch_path
from quire.sources import files
from quire.sources.tables import TEXT_LINES, read_table


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TEXT_LINES)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wc.word_count(lines(spark, tables_dir))


def word_count_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wc.word_count_raw(lines(spark, tables_dir))


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wc.word_count_by_file(lines(spark, tables_dir))


def word_count_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wc.word_count_deduplicated(lines(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    return wc.top_words(word_count(spark, tables_dir), k)


def line_stats_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wc.line_stats_by_file(lines(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wc.approx_distinct_words(lines(spark, tables_dir))


def heavy_hitter_words(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    return wc.heavy_hitter_words(lines(spark, tables_dir), share)


def book_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wc.book_word_count(corpus(spark, tables_dir))


def run_wordcount_job(
    spark: SparkSession,
    line_records: DataFrame,
    output_path: str,
    split_mb: int | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Count the job's words of ``line_records``, write them as text, and read them back.

    The split cap, when given, applies while the input is planned and read; it changes
    the number of tasks, never the counts.
    """
    with files.max_split_bytes(spark, split_mb):
        files.write_word_counts(wc.word_count(line_records), output_path, single_file)
    return files.read_word_counts(spark, output_path)


def wordcount_folder_job(
    spark: SparkSession,
    input_folder: str,
    output_path: str,
    split_mb: int | None = None,
    single_file: bool = False,
) -> DataFrame:
    """The word-count job over a folder of text files: read lines, count, write, read back."""
    with files.max_split_bytes(spark, split_mb):
        records = files.read_lines(spark, input_folder, line_sep="\n")
        files.write_word_counts(wc.word_count(records), output_path, single_file)
    return files.read_word_counts(spark, output_path)


def wordcount_job(
    spark: SparkSession,
    tables_dir: str,
    output_path: str | None = None,
    split_mb: int | None = None,
    single_file: bool = False,
) -> DataFrame:
    """The word-count job over the line-record table, writing under the checkpoint folder by default."""
    out = output_path or scratch_path(spark, "wordcount")
    return run_wordcount_job(spark, lines(spark, tables_dir), out, split_mb, single_file)


def word_count_export(
    spark: SparkSession, tables_dir: str, output_path: str | None = None, single_file: bool = False
) -> DataFrame:
    """Write the word counts as tab-separated text (many files, or one sorted file) and read them back."""
    out = output_path or scratch_path(spark, "word-count-export")
    files.write_word_counts(word_count(spark, tables_dir), out, single_file)
    return files.read_word_counts(spark, out)
