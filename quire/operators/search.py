"""Where words stand in the books: a position index with phrase lookup, keywords in context, and word pairs.

The index has one row per word and book with all places of the word in the book's list.  A phrase is found by moving
each of its words' places back by the word's distance from the phrase's start: where all of them meet, a find begins.
Only the rows of the phrase's words are read, since the written index is sorted by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import clean_words, letter_words, marked_body
from quire.operators.skew import join_per_key
from quire.operators.weights import clean_tokens_cte
from quire.session import stored
from quire.sources.landing import CORPUS_CTE

INDEX_COLUMNS = ("word", "file_name", "positions")


def position_index(tokens: DataFrame) -> DataFrame:
    """Each word's places in each book's list, counted from 0: ``word, file_name, positions``.

    ``tokens`` has one row per book.  A book's places are sorted and gathered within its own row, so a task never holds
    those of more than one book.
    """
    places = F.transform("words", lambda word, i: F.struct(word.alias("word"), i.alias("position")))
    books = tokens.select("file_name", F.sort_array(places).alias("places"))

    def begin(place: Column, i: Column) -> Column:
        same = place["word"].eqNullSafe(F.get("places", i - 1)["word"])
        return F.when((i == 0) | ~same, i)

    def entry(start: Column, i: Column) -> Column:
        end = F.coalesce(F.get("starts", i + 1), F.size("places"))
        return F.struct(F.get("places", start)["word"].alias("word"), F.slice("places", start + 1, end - start)["position"].alias("positions"))

    starts = F.filter(F.transform("places", begin), lambda i: i.isNotNull())
    entries = books.withColumn("starts", starts).select("file_name", F.explode(F.transform("starts", entry)).alias("entry"))
    return entries.select("entry.word", "file_name", "entry.positions")


def write_index(index: DataFrame, path: str) -> None:
    """Write the index in ranges of words; a word found in very many books takes several files."""
    ranges = index.repartitionByRange("word", "file_name").sortWithinPartitions("word", "file_name")
    ranges.write.mode("errorifexists").parquet(path)


def phrase_words(index: DataFrame, phrase: str) -> list[str]:
    """The words that a phrase is looked up by: cleaned like a book's body, so stop words are left out."""
    return index.sparkSession.range(1).select(clean_words(F.lit(phrase))).first()[0]


def find_phrase(index: DataFrame, phrase: str) -> DataFrame:
    """Every place where a phrase stands: ``file_name`` and ``start``, the place of its first word in the book's list.

    Finds may overlap.  A phrase without words stands nowhere.
    """
    words = phrase_words(index, phrase)
    if not words:
        return index.select("file_name", F.lit(0).alias("start")).limit(0)
    distinct = sorted(set(words))
    places = [F.max(F.when(F.col("word") == word, F.col("positions"))).alias(f"p{i}") for i, word in enumerate(distinct)]
    books = index.where(F.col("word").isin(distinct)).groupBy("file_name").agg(*places)

    def starts(offset: int, word: str) -> Column:
        return F.transform(f"p{distinct.index(word)}", lambda place: place - offset)

    # A word that a book lacks has null places, and the intersection with null is null.
    common = reduce(F.array_intersect, [starts(offset, word) for offset, word in enumerate(words)])
    return books.select("file_name", F.explode(common).alias("start"))


def keyword_in_context(corpus: DataFrame, keyword: str = "said", n: int = 5) -> DataFrame:
    """Every place of ``keyword`` in the books' bodies, with up to ``n`` words before and after it.

    Stop words count as words here.  ``n`` is 0 or more.  The books that lack the keyword drop out before their words are
    listed, and of the others only the words around each place are copied.
    """
    if n < 0:
        raise ValueError(f"the context must have 0 or more words, got {n}")
    wanted = keyword.lower() if keyword.isascii() else keyword
    body = marked_body("text")
    books = corpus.where(F.lower(F.col("text")).contains(wanted)).select("file_name", letter_words(body).alias("words"))
    hits = F.filter(F.transform("words", lambda word, i: F.when(word == wanted, i)), lambda i: i.isNotNull())

    def joined(start: Column, size: Column) -> Column:
        return F.array_join(F.slice("words", start, size), " ")

    def context(i: Column) -> Column:
        begin = F.greatest(i - n, F.lit(0))
        return F.struct(i.alias("position"), joined(begin + 1, i - begin).alias("before"), joined(i + 2, F.lit(n)).alias("after"))

    return books.select("file_name", F.explode(F.transform(hits, context)).alias("hit")).select("file_name", "hit.*")


def word_collocations(tokens: DataFrame) -> DataFrame:
    """How often each two words stand next to each other, against what chance would give.

    ``lift`` is ``pair_count`` times the number of all pairs, over the product of how often the two words come first and
    second in a pair.  Pairs are counted before the shuffle and written once; each word's totals come from those counts.
    """
    words = F.col("words")
    count = F.greatest(F.size(words) - 1, F.lit(0))
    pairs = F.arrays_zip(F.slice(words, 1, count).alias("first_word"), F.slice(words, 2, count).alias("second_word"))
    counted = stored(tokens.select(F.explode(pairs).alias("pair")).groupBy("pair.first_word", "pair.second_word").agg(
        F.count(F.lit(1)).alias("pair_count")
    ))
    both = counted
    for place in ("first", "second"):
        totals = stored(counted.groupBy(f"{place}_word").agg(F.sum("pair_count").alias(f"{place}_count"), F.count(F.lit(1)).alias("pairs")))
        both = join_per_key(both, totals, f"{place}_word", "pairs").drop("pairs")
    total = counted.agg(F.sum("pair_count")).scalar()
    lift = F.col("pair_count").cast("double") * total / (F.col("first_count").cast("double") * F.col("second_count"))
    return both.select("first_word", "second_word", "pair_count", "first_count", "second_count", lift.alias("lift"))


SEARCH_INDEX_SQL = f"""WITH {clean_tokens_cte()}
SELECT word, file_name, list(position ORDER BY position) AS positions FROM (
    SELECT file_name, unnest(words) AS word, CAST(unnest(range(len(words))) AS INTEGER) AS position FROM tokens
) GROUP BY word, file_name"""

WORD_COLLOCATIONS_SQL = f"""WITH {clean_tokens_cte()},
pairs AS (
    SELECT unnest(words[1:-2]) AS first_word, unnest(words[2:]) AS second_word FROM tokens WHERE len(words) > 1
),
counted AS (SELECT first_word, second_word, count(*) AS pair_count FROM pairs GROUP BY ALL)
SELECT first_word, second_word, pair_count, first_count, second_count,
       pair_count::DOUBLE * (SELECT count(*) FROM pairs) / (first_count::DOUBLE * second_count) AS lift
FROM counted JOIN (SELECT first_word, count(*) AS first_count FROM pairs GROUP BY 1) USING (first_word)
JOIN (SELECT second_word, count(*) AS second_count FROM pairs GROUP BY 1) USING (second_word)"""

KEYWORD_IN_CONTEXT_SQL = r"""WITH """ + CORPUS_CTE + r""",
listed AS (
    SELECT file_name, regexp_extract_all(lower(regexp_replace(
        CASE WHEN regexp_matches(text, '(?s)\*{3} START OF.*?\*{3}(.*?)\*{3} END OF')
             THEN regexp_extract(text, '(?s)\*{3} START OF.*?\*{3}(.*?)\*{3} END OF', 1) ELSE text END,
        '[^A-Za-z]+', ' ', 'g')), '[a-z]+') AS words FROM corpus
),
placed AS (SELECT file_name, words, unnest(words) AS word, CAST(unnest(range(len(words))) AS INTEGER) AS position FROM listed)
SELECT file_name, position, array_to_string(words[greatest(position - 4, 1):position], ' ') AS before,
       array_to_string(words[position + 2:position + 6], ' ') AS after
FROM placed WHERE word = 'said'"""
