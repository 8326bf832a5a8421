"""Plain-text files in folders: whole-file and line scans, and word-count text output.

* ``read_whole_files`` gives one row per ``*.txt`` file with its decoded text.  Hidden
  files (``_`` or ``.`` first) are skipped by Spark's file listing, and the glob keeps
  names ending in ``.txt`` only.
* ``read_lines`` gives one row per line of every file in a folder.
* ``write_word_counts`` writes ``word<TAB>count`` lines with no header and refuses an
  existing output folder; ``single_file`` merges the output into one file in word order.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_whole_files(spark: SparkSession, folder: str, glob: str = "*.txt") -> DataFrame:
    """One row per text file: ``file_name`` (base name, not percent-encoded) and ``text``.

    Invalid UTF-8 is replaced by U+FFFD; the byte-order mark and every line end are kept.
    Zero-byte files give no row (Spark's text reader skips them), which matches the corpus
    rule that empty texts are not books.  Each file is one task, so a folder of many books
    reads in parallel.
    """
    raw = spark.read.text(folder, wholetext=True, pathGlobFilter=glob)
    # Spark reports file names percent-encoded; '+' is literal in a path, so protect it.
    encoded = F.col("_metadata.file_name")
    name = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return raw.select(name.alias("file_name"), F.make_valid_utf8("value").alias("text"))


def read_lines(spark: SparkSession, folder: str, line_sep: str | None = None) -> DataFrame:
    """One row per line of every file under ``folder`` (LF, CRLF and CR end lines by default)."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(folder).withColumnRenamed("value", "line")


@contextmanager
def max_split_bytes(spark: SparkSession, split_mb: int | None):
    """Cap input splits at ``split_mb`` MiB while the body runs, then restore the setting."""
    if not split_mb:
        yield
        return
    key = "spark.sql.files.maxPartitionBytes"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(int(split_mb) * 1024 * 1024))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def format_word_counts(counts: DataFrame) -> DataFrame:
    return counts.select(F.concat_ws("\t", "word", F.col("count").cast("string")).alias("value"))


def write_word_counts(counts: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``word<TAB>count`` lines; fails, writing nothing, if ``path`` already exists.

    With ``single_file`` all counts go to one task, which sorts them by word as it writes.
    """
    lines = counts.repartition(1).sortWithinPartitions("word") if single_file else counts
    format_word_counts(lines).write.mode("errorifexists").text(path)


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word<TAB>count`` text output back as ``word string, count bigint``."""
    lines = spark.read.option("lineSep", "\n").text(path)
    parts = F.split("value", "\t", 2)
    return lines.select(parts[0].alias("word"), parts[1].cast("bigint").alias("count"))
