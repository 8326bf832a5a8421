"""Cleaned words, term frequencies and TF-IDF weights of the corpus books.

All weights live in long form, one row per (book, word): there is no vector type, so
every step is a grouped aggregate or an equi-join that Spark partitions by its key.
IDF is unsmoothed, ``ln(N / doc_freq)``, with ``N`` counting every corpus book, even
one whose word list is empty; a word found in every book weighs 0 and is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import clean_words, year_in_range
from quire.operators.catalogue import YEAR_HI, YEAR_LO
from quire.operators.skew import join_per_key
from quire.session import stored


def clean_tokens(corpus: DataFrame, mode: str = "documented") -> DataFrame:
    """One row per corpus book with its cleaned word list (``documented`` or ``literal`` mode)."""
    return corpus.select("file_name", clean_words("text", mode).alias("words"))


def _word_runs(words: str) -> Column:
    """Each word of a cleaned list once, repeated as often as it occurs and with a space after each: ``"sea sea "``.

    A book's words are counted within its own row, so no task keeps a table of all words of its books.
    """
    return F.regexp_extract_all(F.concat(F.array_join(F.array_sort(words), " "), F.lit(" ")), F.lit(r"([a-z]+ )\1*"), F.lit(0))


def _counted_runs(runs: DataFrame) -> DataFrame:
    """``runs`` with ``word`` and ``term_freq`` in place of ``run``."""
    word = F.substring_index("run", " ", 1)
    count = (F.length("run") / (F.length(word) + 1)).cast("bigint")
    return runs.select(*(c for c in runs.columns if c != "run"), word.alias("word"), count.alias("term_freq"))


def term_frequency(tokens: DataFrame) -> DataFrame:
    """Raw count of each word in each book, of which ``tokens`` has one row; books with an empty list give no rows."""
    return _counted_runs(tokens.select("file_name", F.explode(_word_runs("words")).alias("run"))).select("file_name", "word", "term_freq")


def corpus_size(tokens: DataFrame) -> DataFrame:
    """One row, ``n_books``: the number of corpus books, empty word lists included."""
    return tokens.agg(F.count(F.lit(1)).alias("n_books"))


def inverse_document_frequency(tf: DataFrame, n_books: DataFrame) -> DataFrame:
    """Document frequency and ``ln(N / doc_freq)`` of every word.

    Postings are already one row per (book, word), so the document frequency is a plain
    count that Spark pre-aggregates map-side; ``N`` is a scalar subquery over the one-row
    relation, evaluated once and read as a value (no join).
    """
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("doc_freq"))
    n = n_books.select("n_books").scalar()
    return df.select("word", "doc_freq", F.ln(n / F.col("doc_freq")).alias("idf"))


def tfidf(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """TF-IDF weight of each word in each book, zero weights kept, beside the word's document frequency.

    The rows of very common words stay in their tasks (see :func:`join_per_key`); both tables are read more than once.
    """
    weight = F.col("term_freq") * F.col("idf")
    return join_per_key(tf, idf, "word", "doc_freq").select("file_name", "word", weight.alias("tfidf"), "doc_freq")


def document_norms(weights: DataFrame) -> DataFrame:
    """Euclidean length of each book's TF-IDF vector."""
    return weights.groupBy("file_name").agg(F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("norm"))


def weights_of(corpus: DataFrame, mode: str = "documented") -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Term frequencies, IDF, TF-IDF weights and norms of a corpus.

    ``corpus`` has one row per book.  The books are read and cleaned once: their word counts, the IDF and the weights are written
    to the checkpoint folder, and whatever follows reads those narrow tables.
    """
    return weights_of_words(clean_tokens(corpus, mode))


def weights_of_words(tokens: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """What :func:`weights_of` returns, for cleaned word lists."""
    # A book without words keeps one row without a word, so the books can be counted by their first places.
    places = tokens.select("file_name", F.posexplode_outer(_word_runs("words")).alias("place", "run"))
    counted = stored(_counted_runs(places.withColumn("place", F.coalesce("place", F.lit(0)))))
    tf = counted.where("word is not null").select("file_name", "word", "term_freq")
    idf = stored(inverse_document_frequency(tf, counted.agg(F.count_if(F.col("place") == 0).alias("n_books"))))
    weights = stored(tfidf(tf, idf))
    return tf, idf, weights, document_norms(weights)


def top_per_group(rows: DataFrame, group: list[str], order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    Spark plans ``row_number() <= k`` with a partial window group limit before the
    exchange, so each task ships at most ``k`` rows per group and a hot group never
    reaches the final sort whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return rows.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def top_terms_per_book(weights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-weighted words of each book (ties by word)."""
    ranked = top_per_group(weights, ["file_name"], [F.desc(F.round("tfidf", 6)), "word"], k)
    return ranked.select("file_name", "rank", "word", "tfidf")


def top_words_per_language(catalogue: DataFrame, tf: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent cleaned words among the books of each exact header language."""
    books = catalogue.where(F.col("language").isNotNull()).select("file_name", "language")
    totals = tf.join(books, "file_name").groupBy("language", "word").agg(F.sum("term_freq").alias("total"))
    ranked = top_per_group(totals, ["language"], [F.desc("total"), "word"], k)
    return ranked.select("language", "rank", "word", F.col("total").cast("bigint").alias("total"))


def vocabulary_by_year(catalogue: DataFrame, tokens: DataFrame, lo: int = YEAR_LO, hi: int = YEAR_HI) -> DataFrame:
    """Books, cleaned words and distinct words per valid release year."""
    dated = catalogue.where(year_in_range("release_year", lo, hi)).select("file_name", "release_year")
    books = dated.join(tokens, "file_name")
    per_year = books.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("books"), F.sum(F.size("words")).cast("bigint").alias("tokens")
    )
    distinct = (
        books.select("release_year", F.explode("words").alias("word")).distinct()
        .groupBy("release_year").agg(F.count(F.lit(1)).alias("distinct_words"))
    )
    return per_year.join(distinct, "release_year", "left").select(
        "release_year", "books", "tokens",
        F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words"),
    )


def word_year_frequency(catalogue: DataFrame, tf: DataFrame, lo: int = YEAR_LO, hi: int = YEAR_HI) -> DataFrame:
    """Occurrences of each cleaned word per valid release year, and how many books hold it."""
    dated = catalogue.where(year_in_range("release_year", lo, hi)).select("file_name", "release_year")
    return (
        tf.join(dated, "file_name")
        .groupBy("release_year", "word")
        .agg(F.sum("term_freq").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("books"))
    )


def approx_book_length_quantiles(
    tokens: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of word-list length, one row per quantile.

    ``percentile_approx`` keeps a mergeable sketch per task; with the default accuracy the
    rank error is at most N / 10000.
    """
    lengths = tokens.select(F.size("words").cast("bigint").alias("n"))
    qs = list(quantiles)
    agg = lengths.agg(F.percentile_approx("n", qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("quantile"), F.col("v").alias("tokens"))
    return agg.select(F.explode(pairs).alias("p")).select(
        F.col("p.quantile").alias("quantile"), F.col("p.tokens").cast("bigint").alias("tokens")
    )


def _sql_list(values) -> str:
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"


def clean_tokens_cte(mode: str = "documented") -> str:
    """DuckDB CTEs ``tokens`` and ``tf`` over the corpus, for either cleaning mode."""
    from quire.functions.text import ENGLISH_STOP_WORDS
    from quire.sources.landing import CORPUS_CTE

    stop = _sql_list(ENGLISH_STOP_WORDS)
    if mode == "documented":
        spaced = (
            r"lower(regexp_replace(CASE WHEN regexp_matches(text, '(?s)\*{3} START OF.*?\*{3}(.*?)\*{3} END OF') "
            r"THEN regexp_extract(text, '(?s)\*{3} START OF.*?\*{3}(.*?)\*{3} END OF', 1) ELSE text END, "
            r"'[^A-Za-z]+', ' ', 'g'))"
        )
    else:
        spaced = r"regexp_replace(text, '(?s)\*{3} START OF.*?\*{3} END OF.*?\*{3}', '', 'g')"
    return f"""{CORPUS_CTE},
tokens AS (
    SELECT file_name, list_filter(regexp_extract_all({spaced}, '[a-z]+'),
                                  lambda w: NOT list_contains({stop}, w)) AS words
    FROM corpus
),
tf AS (
    SELECT file_name, word, count(*) AS term_freq
    FROM (SELECT file_name, unnest(words) AS word FROM tokens) GROUP BY file_name, word
),
idf AS (
    SELECT word, count(*) AS doc_freq, ln((SELECT count(*) FROM tokens) / count(*)) AS idf
    FROM tf GROUP BY word
),
weights AS (SELECT file_name, word, term_freq * idf AS tfidf FROM tf JOIN idf USING (word)),
norms AS (SELECT file_name, sqrt(sum(tfidf * tfidf)) AS norm FROM weights GROUP BY file_name)"""


CLEAN_TOKENS_SQL = f"WITH {clean_tokens_cte('documented')} SELECT file_name, words FROM tokens"
CLEAN_TOKENS_LITERAL_SQL = f"WITH {clean_tokens_cte('literal')} SELECT file_name, words FROM tokens"
TERM_FREQUENCY_SQL = f"WITH {clean_tokens_cte()} SELECT file_name, word, term_freq FROM tf"
INVERSE_DOCUMENT_FREQUENCY_SQL = f"WITH {clean_tokens_cte()} SELECT word, doc_freq, idf FROM idf"
TFIDF_SQL = f"WITH {clean_tokens_cte()} SELECT file_name, word, tfidf FROM weights"
DOCUMENT_NORMS_SQL = f"WITH {clean_tokens_cte()} SELECT file_name, norm FROM norms"

TOP_TERMS_PER_BOOK_SQL = f"""WITH {clean_tokens_cte()}
SELECT file_name, rank, word, tfidf FROM (
    SELECT file_name, word, tfidf,
           CAST(row_number() OVER (PARTITION BY file_name ORDER BY round(tfidf, 6) DESC, word) AS INTEGER) AS rank
    FROM weights) WHERE rank <= 10"""

_CATALOGUE_FIELDS_SQL = r"""
catalogue AS (
    SELECT file_name,
           nullif(regexp_extract(text, '(?mi)^Language:\s*(.+?)\s*$', 1), '') AS language,
           CAST(nullif(regexp_extract(text, '(?mi)^Release Date:\s*.*?(\b(18|19|20)\d{2}\b)', 1), '') AS INTEGER)
               AS release_year
    FROM corpus
)"""

TOP_WORDS_PER_LANGUAGE_SQL = f"""WITH {clean_tokens_cte()}, {_CATALOGUE_FIELDS_SQL}
SELECT language, rank, word, total FROM (
    SELECT language, word, CAST(sum(term_freq) AS BIGINT) AS total,
           CAST(row_number() OVER (PARTITION BY language ORDER BY sum(term_freq) DESC, word) AS INTEGER) AS rank
    FROM tf JOIN catalogue USING (file_name) WHERE language IS NOT NULL AND trim(language) <> ''
    GROUP BY language, word) WHERE rank <= 20"""

VOCABULARY_BY_YEAR_SQL = f"""WITH {clean_tokens_cte()}, {_CATALOGUE_FIELDS_SQL},
dated AS (SELECT file_name, release_year, words FROM catalogue JOIN tokens USING (file_name)
          WHERE release_year BETWEEN 1500 AND 2026)
SELECT release_year, count(*) AS books, CAST(sum(len(words)) AS BIGINT) AS tokens,
       (SELECT count(DISTINCT w) FROM (SELECT unnest(d2.words) AS w FROM dated d2
                                        WHERE d2.release_year = d.release_year)) AS distinct_words
FROM dated d GROUP BY release_year"""

WORD_YEAR_FREQUENCY_SQL = f"""WITH {clean_tokens_cte()}, {_CATALOGUE_FIELDS_SQL}
SELECT release_year, word, CAST(sum(term_freq) AS BIGINT) AS occurrences, count(*) AS books
FROM tf JOIN catalogue USING (file_name) WHERE release_year BETWEEN 1500 AND 2026
GROUP BY release_year, word"""
