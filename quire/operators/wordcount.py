"""Word counts over line records, in the word-count job's rules and in the stock tokeniser's.

Job words keep case, lose every non-letter except whitespace, and split on space, tab, LF,
CR and FF (a vertical tab stays inside a word).  Blank lines give nothing.  Counting is a
plain ``groupBy(...).count()``: Spark sums map-side before the exchange, so the hottest
word costs one row per task in the shuffle, never one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import count_words, is_nonblank_line, raw_tokens, text_lines
from quire.sources.landing import CORPUS_CTE


def job_words(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word-count job word of each line, with the ``keep`` columns beside it."""
    return lines.select(*keep, F.explode(count_words(line_col)).alias("word"))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of every letter-only, case-sensitive word over all line records."""
    return job_words(lines, line_col).groupBy("word").count()


def word_count_raw(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of every whitespace-separated token, punctuation and case kept."""
    return lines.select(F.explode(raw_tokens(line_col)).alias("word")).groupBy("word").count()


def word_count_by_file(lines: DataFrame) -> DataFrame:
    """Word counts per ``source_path``; summed over files they give ``word_count``."""
    return job_words(lines, keep=("source_path",)).groupBy("source_path", "word").count()


def distinct_line_records(lines: DataFrame) -> DataFrame:
    """One row per ``(source_path, byte_offset)``; rows sharing both are copies of each other."""
    return lines.dropDuplicates(["source_path", "byte_offset"])


def word_count_deduplicated(lines: DataFrame) -> DataFrame:
    """Word counts after dropping line records read twice."""
    return word_count(distinct_line_records(lines))


def top_words(counts: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent words, ranked by count then word.

    The limit is a top-k that Spark computes per partition before one merge of at most
    ``k`` rows per task; ranks are numbered over those ``k`` rows only.
    """
    top = counts.orderBy(F.desc("count"), "word").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), "word")).cast("int")
    return top.select(rank.alias("rank"), "word", "count")


def line_stats_by_file(lines: DataFrame) -> DataFrame:
    """Per input file: records, blank lines, words, distinct words, longest line, repeated records."""
    per_row = lines.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("line_records"),
        F.count_if(~is_nonblank_line("line")).cast("bigint").alias("blank_lines"),
        F.sum(F.size(count_words("line"))).cast("bigint").alias("words"),
        F.max(F.length("line")).cast("int").alias("max_line_chars"),
    )
    distinct_words = (
        job_words(lines, keep=("source_path",)).distinct().groupBy("source_path")
        .agg(F.count(F.lit(1)).alias("distinct_words"))
    )
    distinct_records = (
        lines.select("source_path", "byte_offset").distinct().groupBy("source_path")
        .agg(F.count(F.lit(1)).alias("_distinct_records"))
    )
    return (
        per_row.join(distinct_words, "source_path", "left")
        .join(distinct_records, "source_path")
        .select(
            "source_path", "line_records", "blank_lines", "words",
            F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words"),
            "max_line_chars",
            (F.col("line_records") - F.col("_distinct_records")).alias("repeated_records"),
        )
    )


# LogLog-Beta's correction for 2^14 buckets: factors of the number of empty buckets, then of the powers
# 1 to 7 of the logarithm of that number plus one.
BETA_EMPTY = -0.370393911
BETA_POWERS = (0.070471823, 0.17393686, 0.16339839, -0.09237745, 0.03738027, -0.005384159, 0.00042419)
BUCKET_BITS, PART_BITS = 14, 4


def approx_distinct_words(lines: DataFrame) -> DataFrame:
    """Exact word total and an estimate of the distinct words, in one pass.

    Words are dealt to sixteen parts of 2^14 buckets by some bits of their hash, and each bucket keeps the longest run
    of zeros seen in the other bits, plus one.  Those maxima depend on the set of words alone, not on row order or
    partitioning.  Each part's words are estimated from its buckets; the sum's relative standard error is about 0.2%.
    """
    buckets, used = 1 << BUCKET_BITS, BUCKET_BITS + PART_BITS
    name = F.xxhash64("word")
    rest = F.shiftrightunsigned(name, used).bitwiseOR(F.lit(1 << (63 - used)))
    part = F.shiftrightunsigned(name, BUCKET_BITS).bitwiseAND(F.lit((1 << PART_BITS) - 1)).alias("part")
    kept = job_words(lines).groupBy(part, name.bitwiseAND(F.lit(buckets - 1)).alias("bucket")).agg(
        F.count(F.lit(1)).alias("words"), F.max(F.bit_count(rest.bitwiseXOR(rest - 1))).alias("run")
    )
    total = kept.groupBy("part").agg(
        F.sum("words").alias("words"), (F.lit(buckets) - F.count(F.lit(1))).alias("empty"),
        F.sum(F.pow(F.lit(2.0), -F.col("run"))).alias("filled"),
    )
    log = F.ln(F.col("empty") + 1)
    beta = sum((F.lit(factor) * F.pow(log, F.lit(power)) for power, factor in enumerate(BETA_POWERS, 1)), F.lit(BETA_EMPTY) * F.col("empty"))
    scale = 0.7213 / (1 + 1.079 / buckets) * buckets
    estimate = F.lit(scale) * (F.lit(buckets) - F.col("empty")) / (beta + F.col("empty") + F.col("filled"))
    return total.agg(
        F.coalesce(F.sum("words"), F.lit(0)).alias("total_words"), F.coalesce(F.sum(estimate), F.lit(0.0)).alias("distinct_words_estimate")
    )


def heavy_hitter_words(lines: DataFrame, share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all words, with their counts and shares.

    Counts come from the map-side-combined word count, so estimates are exact; the total
    is a scalar subquery, computed once and read as a value (no join).
    """
    counts = word_count(lines)
    total = counts.agg(F.sum("count")).scalar()
    return counts.where(F.col("count") >= total * F.lit(share)).select(
        "word",
        F.col("count").cast("double").alias("count_estimate"),
        (F.col("count") / total).alias("share_estimate"),
    )


def corpus_lines(corpus: DataFrame) -> DataFrame:
    """Lines of every corpus book (split at LF, CR and CRLF), one row each."""
    return corpus.select("file_name", F.explode(text_lines("text")).alias("line"))


def book_word_count(corpus: DataFrame) -> DataFrame:
    """The word-count job's counts over the lines of the corpus books themselves."""
    return word_count(corpus_lines(corpus))


_JOB_WORDS_CTE = r"""
job_words AS (
    SELECT unnest(regexp_split_to_array(
               regexp_replace(line, '[^A-Za-z \t\n\x0B\f\r]', '', 'g'), '[ \t\n\r\f]+')) AS word
    FROM text_lines WHERE regexp_matches(line, '[^\x00-\x20]')
),
word_count AS (SELECT word, count(*) AS count FROM job_words WHERE word <> '' GROUP BY word)"""

WORD_COUNT_SQL = f"WITH {_JOB_WORDS_CTE} SELECT word, count FROM word_count"

WORD_COUNT_RAW_SQL = r"""
WITH t AS (SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM text_lines)
SELECT word, count(*) AS count FROM t WHERE word <> '' GROUP BY word"""

WORD_COUNT_BY_FILE_SQL = r"""
WITH w AS (
    SELECT source_path, unnest(regexp_split_to_array(
               regexp_replace(line, '[^A-Za-z \t\n\x0B\f\r]', '', 'g'), '[ \t\n\r\f]+')) AS word
    FROM text_lines WHERE regexp_matches(line, '[^\x00-\x20]')
)
SELECT source_path, word, count(*) AS count FROM w WHERE word <> '' GROUP BY ALL"""

WORD_COUNT_DEDUPLICATED_SQL = r"""
WITH lines AS (SELECT DISTINCT source_path, byte_offset, line FROM text_lines),
w AS (
    SELECT unnest(regexp_split_to_array(
               regexp_replace(line, '[^A-Za-z \t\n\x0B\f\r]', '', 'g'), '[ \t\n\r\f]+')) AS word
    FROM lines WHERE regexp_matches(line, '[^\x00-\x20]')
)
SELECT word, count(*) AS count FROM w WHERE word <> '' GROUP BY word"""

TOP_WORDS_SQL = f"""WITH {_JOB_WORDS_CTE}
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM word_count ORDER BY count DESC, word LIMIT 50"""

LINE_STATS_BY_FILE_SQL = r"""
WITH rows AS (
    SELECT source_path, byte_offset, line,
           regexp_matches(line, '[^\x00-\x20]') AS nonblank,
           CASE WHEN regexp_matches(line, '[^\x00-\x20]') THEN
               list_filter(regexp_split_to_array(regexp_replace(line, '[^A-Za-z \t\n\x0B\f\r]', '', 'g'),
                                                 '[ \t\n\r\f]+'), lambda x: x <> '')
           ELSE [] END AS words
    FROM text_lines
),
per_file AS (
    SELECT source_path, count(*) AS line_records, CAST(count_if(NOT nonblank) AS BIGINT) AS blank_lines,
           CAST(sum(len(words)) AS BIGINT) AS words, CAST(max(length(line)) AS INTEGER) AS max_line_chars,
           count(*) - count(DISTINCT (byte_offset, line)) AS repeated_records
    FROM rows GROUP BY source_path
),
distinct_words AS (
    SELECT source_path, count(DISTINCT w) AS distinct_words
    FROM (SELECT source_path, unnest(words) AS w FROM rows) GROUP BY source_path
)
SELECT p.source_path, line_records, blank_lines, words, coalesce(distinct_words, 0) AS distinct_words,
       max_line_chars, repeated_records
FROM per_file p LEFT JOIN distinct_words d USING (source_path)"""

BOOK_WORD_COUNT_SQL = "WITH " + CORPUS_CTE + r""",
lines AS (SELECT unnest(regexp_split_to_array(text, '\r\n|\r|\n')) AS line FROM corpus),
w AS (
    SELECT unnest(regexp_split_to_array(
               regexp_replace(line, '[^A-Za-z \t\n\x0B\f\r]', '', 'g'), '[ \t\n\r\f]+')) AS word
    FROM lines WHERE regexp_matches(line, '[^\x00-\x20]')
)
SELECT word, count(*) AS count FROM w WHERE word <> '' GROUP BY word"""
