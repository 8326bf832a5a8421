"""What the authors of signed books have in common: whose earlier books they resemble, who wrote an unsigned book, and when.

``signed_books`` has ``book_id``, ``file_name``, ``author``, ``release_year`` and ``text``, the book's body.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import year_in_range
from quire.operators.catalogue import YEAR_HI, YEAR_LO
from quire.operators.influence import check_window
from quire.operators.similarity import CELL_BOOKS, blocks_of, cells, compared, packed, sides, unpacked, vectors
from quire.operators.weights import clean_tokens, clean_tokens_cte, clean_words, top_per_group, weights_of_words
from quire.session import stored
from quire.sources.landing import CORPUS_CTE


INFLUENCES = "author string, influenced_by string, source_book_id long, book_id long, similarity double"


def _first_of(groups: list[np.ndarray], order: list[np.ndarray], k: int) -> np.ndarray:
    """The places of the first ``k`` rows by ``order`` in each group."""
    keys = groups + order
    place = np.lexsort(keys[::-1])
    new = np.ones(len(place), bool)
    new[1:] = np.any([np.diff(group[place]) != 0 for group in groups], axis=0)
    start = np.flatnonzero(new)
    return place[np.arange(len(place)) - np.repeat(start, np.diff(np.append(start, len(place)))) < k]


def _influences(years: int, k: int):
    def influences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each author of a cell the first ``k`` authors by their best pair of books there.

        An author among the first ``k`` of all is so in the cell of that pair, too.
        """
        books = unpacked(batches)
        book, year = books["file_name"].cast(pa.int64()).to_numpy(), books["release_year"].to_numpy()
        author = books["author"].combine_chunks()
        code = pc.rank(author, sort_keys="ascending", tiebreaker="dense").to_numpy().astype(np.int64)
        left, right = sides(books)
        for later, sources in [(left, right), (right, left)] if books["low"][0] != books["high"][0] else [(left, right)]:
            best = np.empty((0, 3))  # later book, source and cosine
            for some, cosines, _ in compared(books, later, sources) if len(later) and len(sources) else []:
                gap = year[some][:, None] - year[sources]
                i, j = np.nonzero((gap >= 0) & (gap <= years) & (code[some][:, None] != code[sources]) & (np.nan_to_num(cosines) >= 5e-7))
                best = np.concatenate([best, np.column_stack([some[i], sources[j], cosines[i, j]])])
                i, j = best[:, 0].astype(int), best[:, 1].astype(int)
                best = best[_first_of([code[i], code[j]], [-np.floor(best[:, 2] * 1e6 + 0.5), book[j], book[i]], 1)]
            i, j = best[:, 0].astype(int), best[:, 1].astype(int)
            best = best[_first_of([code[i]], [-np.floor(best[:, 2] * 1e6 + 0.5), code[j]], k)]
            i, j = best[:, 0].astype(int), best[:, 1].astype(int)
            columns = [author.take(pa.array(i)), author.take(pa.array(j)), pa.array(book[j]), pa.array(book[i]), pa.array(best[:, 2])]
            yield pa.RecordBatch.from_arrays(columns, ["author", "influenced_by", "source_book_id", "book_id", "similarity"])

    return influences


def textual_influence(signed_books: DataFrame, years: int = 5, k: int = 5, cell_books: int = CELL_BOOKS) -> DataFrame:
    """For each author the ``k`` authors whose books of the last ``years`` years the author's own resemble most.

    The best pair of books speaks for two authors: highest TF-IDF cosine to six places, then smallest ids.  Returns ``author,
    rank, influenced_by, similarity, source_book_id, book_id``.  Books without author, year or text take no part.

    Books are dealt to blocks, and each two blocks are compared in a task of their own, which passes on the best few only.
    """
    years = check_window(years)
    usable = F.col("author").isNotNull() & year_in_range("release_year", YEAR_LO, YEAR_HI) & (F.col("text") != "")
    books = stored(signed_books.where(usable).select(F.col("book_id").cast("string").alias("file_name"), "author", "release_year", "text"))
    # Rows of one id count as one book.
    tokens = clean_tokens(books).groupBy("file_name").agg(F.flatten(F.collect_list("words")).alias("words"))
    _, _, weights, norms = weights_of_words(tokens)
    # Words found in every book weigh nothing and can't make a pair count.
    held = stored(vectors(weights.where("tfidf > 0"), norms).join(books.drop("text"), "file_name"))
    blocks = blocks_of(held, cell_books)
    pairs = (
        cells(packed(held, blocks), blocks).applyInArrow(_influences(years, k), INFLUENCES)
        .withColumn("rounded", F.round("similarity", 6)).where("rounded > 0")
    )
    first = F.min_by(F.struct("rounded", "similarity", "source_book_id", "book_id"), F.struct(-F.col("rounded"), "source_book_id", "book_id"))
    best = pairs.groupBy("author", "influenced_by").agg(first.alias("best")).select("author", "influenced_by", "best.*")
    return top_per_group(best, ["author"], [F.desc("rounded"), "influenced_by"], k).select(
        "author", "rank", "influenced_by", "similarity", "source_book_id", "book_id"
    )


def _word_shares(rows: DataFrame, key: str) -> DataFrame:
    """How often each word occurs per ``key``, on a scale on which repeats count ever less: ``key, word, times``."""
    words = rows.select(key, F.explode(clean_words("text")).alias("word"))
    return words.groupBy(key, "word").agg((1 + F.ln(F.count(F.lit(1)))).alias("times"))


def likely_authors(known: DataFrame, asked: DataFrame) -> DataFrame:
    """The author of ``known(author, text)`` whose words are most like each text of ``asked(digest, text)``: ``digest, author, similarity``.

    All books of an author make up one profile.  Words are weighted by how few authors use them, so words that everyone uses
    bring no texts together.  Ties go to the first author by name; texts without a telling word have no row.
    """
    profiles = stored(_word_shares(known, "author"))
    count = profiles.agg(F.count_distinct("author")).scalar()
    rarity = stored(profiles.groupBy("word").agg(F.count(F.lit(1)).alias("authors")).select("word", F.ln(count / F.col("authors")).alias("rarity")).where("rarity > 0"))

    def unit(rows: DataFrame, key: str) -> DataFrame:
        weighted = stored(rows.join(rarity, "word").select(key, "word", (F.col("times") * F.col("rarity")).alias("w")))
        length = weighted.groupBy(key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
        return weighted.join(length, key).select(key, "word", (F.col("w") / F.col("length")).alias("w"))

    scores = (
        unit(profiles, "author").withColumnRenamed("w", "w1").join(unit(_word_shares(asked, "digest"), "digest"), "word")
        .groupBy("digest", "author").agg(F.sum(F.col("w1") * F.col("w")).alias("similarity"))
    )
    order = F.struct(-F.round("similarity", 9), "author")
    return scores.groupBy("digest").agg(F.min_by(F.struct("author", "similarity"), order).alias("best")).select("digest", "best.*")


def _digest() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256)


def author_attribution(signed_books: DataFrame) -> DataFrame:
    """The likely author of every unsigned book: ``book_id, file_name, predicted_author, similarity``.

    Both are null for a book whose words say nothing.
    """
    unsigned = signed_books.where("author is null").select("book_id", "file_name", "text", _digest().alias("digest"))
    asked = unsigned.select("digest", "text").dropDuplicates(["digest"])
    found = likely_authors(signed_books.where("author is not null").select("author", "text"), asked)
    return unsigned.join(found, "digest", "left").select("book_id", "file_name", F.col("author").alias("predicted_author"), "similarity")


def release_year_estimates(signed_books: DataFrame, held_out: Column | None = None) -> DataFrame:
    """When books without a release year came out: ``book_id, file_name, estimated_year``.

    An author's books lie within a few decades, so the median year of the author's other books is the estimate.  An unsigned
    book, or one by an author of no known year, takes the likeliest author's by its words, and a book without telling words
    the median of all.  Years are learned from rows that have one, other than those that ``held_out`` selects; the
    latter are estimated too.
    """
    hidden = F.col("release_year").isNull() | (F.lit(False) if held_out is None else held_out)
    learned = signed_books.where(~hidden)
    years = stored(learned.where("author is not null").groupBy("author").agg(F.median("release_year").cast("int").alias("year")))
    asked = signed_books.where(hidden).select("book_id", "file_name", "author", "text", _digest().alias("digest"))
    own = stored(asked.join(years, "author", "left"))
    unknown = own.where("year is null").select("digest", "text").dropDuplicates(["digest"])
    guessed = likely_authors(learned.where("author is not null").select("author", "text"), unknown).join(years, "author").select(
        "digest", F.col("year").alias("guess")
    )
    middle = learned.agg(F.median("release_year").cast("int")).scalar()
    return own.join(guessed, "digest", "left").select("book_id", "file_name", F.coalesce("year", "guess", middle).alias("estimated_year"))


_SIGNED_CTE = """
signed AS (
    SELECT * FROM signed_books WHERE author IS NOT NULL AND release_year BETWEEN 1500 AND 2026 AND text <> ''
),
corpus AS (SELECT CAST(book_id AS VARCHAR) AS file_name, text FROM signed)"""

TEXTUAL_INFLUENCE_SQL = f"""WITH {clean_tokens_cte().replace(CORPUS_CTE, _SIGNED_CTE)},
pairs AS (
    SELECT a.book_id AS source_book_id, a.author AS influenced_by, b.book_id, b.author
    FROM signed a JOIN signed b ON a.author <> b.author AND b.release_year BETWEEN a.release_year AND a.release_year + 5
),
scored AS (
    SELECT p.author, p.influenced_by, p.source_book_id, p.book_id, sum(x.tfidf * y.tfidf) / any_value(nullif(n.norm * m.norm, 0)) AS similarity
    FROM pairs p JOIN weights x ON x.file_name = CAST(p.source_book_id AS VARCHAR)
    JOIN weights y ON y.file_name = CAST(p.book_id AS VARCHAR) AND x.word = y.word
    JOIN norms n ON n.file_name = x.file_name JOIN norms m ON m.file_name = y.file_name
    GROUP BY ALL
),
best AS (
    SELECT * FROM scored WHERE round(similarity, 6) > 0
    QUALIFY row_number() OVER (PARTITION BY author, influenced_by ORDER BY round(similarity, 6) DESC, source_book_id, book_id) = 1
)
SELECT author, CAST(row_number() OVER by_likeness AS INTEGER) AS rank, influenced_by, similarity, source_book_id, book_id
FROM best WINDOW by_likeness AS (PARTITION BY author ORDER BY round(similarity, 6) DESC, influenced_by)
QUALIFY row_number() OVER by_likeness <= 5"""
