"""Catalogue metadata: header fields of each book and the reports built on them.

The catalogue is one narrow row per corpus book.  Fields are pulled from the text with
Java regular expressions in a single projection, and the text is dropped right after, so
every report downstream shuffles only short strings and integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import HEADER_LABELS, header_field, release_year, year_in_range
from quire.sources.landing import CORPUS_CTE

YEAR_LO = 1500
YEAR_HI = 2026

CATALOGUE_COLUMNS = ("file_name", "title", "author", "language", "encoding", "release_year")
HEADER_FIELDS = ("title", "author", "language", "encoding", "release_year")


def book_metadata(corpus: DataFrame) -> DataFrame:
    """Header fields of every corpus book: title, author, language, encoding, release year."""
    fields = [header_field("text", label).alias(name) for name, label in HEADER_LABELS.items()]
    return corpus.select("file_name", *fields, release_year("text").alias("release_year")).select(
        *CATALOGUE_COLUMNS
    )


def header_columns() -> dict:
    """Catalogue field expressions over a ``text`` column, by output name."""
    fields = {name: header_field("text", label) for name, label in HEADER_LABELS.items()}
    fields["release_year"] = release_year("text")
    return fields


def book_metadata_of_deliveries(book_files: DataFrame, extra: dict | None = None) -> DataFrame:
    """Catalogue of the landing log with fields extracted per delivery before the winner is picked.

    Equal to ``book_metadata(corpus_scan(book_files))``; ``extra`` adds more per-delivery
    columns (such as a text prefix or the version keys) beside the catalogue fields.
    """
    from quire.sources.landing import newest_versions

    columns = {**header_columns(), **(extra or {})}
    return newest_versions(book_files, columns).select(*CATALOGUE_COLUMNS, *(extra or {}))


def valid_year(catalogue: DataFrame, lo: int = YEAR_LO, hi: int = YEAR_HI) -> DataFrame:
    """Books whose release year is known and lies in ``lo..hi`` inclusive."""
    return catalogue.where(year_in_range("release_year", lo, hi))


def books_per_year(catalogue: DataFrame, lo: int = YEAR_LO, hi: int = YEAR_HI) -> DataFrame:
    """Number of books released in each year with a valid year, ascending by year."""
    return valid_year(catalogue, lo, hi).groupBy("release_year").count().orderBy("release_year")


def language_counts(catalogue: DataFrame, lo: int = YEAR_LO, hi: int = YEAR_HI) -> DataFrame:
    """Books per exact header language among books with a valid year, most common first."""
    return (
        valid_year(catalogue, lo, hi)
        .where(F.col("language").isNotNull())
        .groupBy("language")
        .count()
        .orderBy(F.desc("count"), "language")
    )


def avg_title_length(catalogue: DataFrame, lo: int = YEAR_LO, hi: int = YEAR_HI) -> DataFrame:
    """Mean title length in characters over books with a valid year and a title (one row)."""
    titled = valid_year(catalogue, lo, hi).where(F.col("title").isNotNull())
    return titled.agg(F.avg(F.length("title")).cast("double").alias("avg_title_length"))


def metadata_audit(catalogue: DataFrame, lo: int = YEAR_LO, hi: int = YEAR_HI) -> DataFrame:
    """Counts around the release-year filter, computed in one aggregate pass."""
    return catalogue.agg(
        F.count(F.lit(1)).alias("total_files"),
        F.count(F.lit(1)).alias("metadata_rows"),
        F.count_if(year_in_range("release_year", lo, hi)).cast("bigint").alias("valid_year_rows"),
        F.count_if(F.col("release_year").isNull()).cast("bigint").alias("missing_year_rows"),
    )


def missing_year_sample(corpus_with_year: DataFrame, n: int = 5, chars: int = 300) -> DataFrame:
    """The first ``n`` books by name whose header gives no year, with their text's first characters.

    ``corpus_with_year`` holds ``file_name``, ``text`` and ``release_year``.  The limit is
    the point of the report; Spark runs it as a per-partition top-n before one small merge.
    """
    return (
        corpus_with_year.where(F.col("release_year").isNull())
        .orderBy("file_name")
        .limit(n)
        .select("file_name", F.substring("text", 1, chars).alias("text_head"))
    )


def encoding_counts(catalogue: DataFrame) -> DataFrame:
    """Books per exact declared encoding, with one null row for books that declare none."""
    return catalogue.groupBy("encoding").count()


def author_book_counts(catalogue: DataFrame, lo: int = YEAR_LO, hi: int = YEAR_HI) -> DataFrame:
    """Books per exact author string, with the range of their valid release years."""
    valid = year_in_range("release_year", lo, hi)
    year_if_valid = F.when(valid, F.col("release_year"))
    return (
        catalogue.where(F.col("author").isNotNull())
        .groupBy("author")
        .agg(
            F.count(F.lit(1)).alias("books"),
            F.count_if(valid).cast("bigint").alias("valid_year_books"),
            F.min(year_if_valid).alias("first_year"),
            F.max(year_if_valid).alias("last_year"),
        )
    )


def header_completeness(catalogue: DataFrame) -> DataFrame:
    """For each header field, how many books have it and how many lack it (one pass, five rows)."""
    counts = catalogue.agg(
        F.count(F.lit(1)).alias("_n"), *[F.count(c).alias(c) for c in HEADER_FIELDS]
    )
    stacked = ", ".join(f"'{c}', `{c}`" for c in HEADER_FIELDS)
    return counts.selectExpr(f"stack({len(HEADER_FIELDS)}, {stacked}) AS (field, present)", "_n").select(
        "field", F.col("present").cast("bigint").alias("present"),
        (F.col("_n") - F.col("present")).cast("bigint").alias("missing"),
    )


# DuckDB form of the catalogue: the same Java-dialect patterns evaluated by RE2.
CATALOGUE_CTE = (
    CORPUS_CTE
    + r""",
fields AS (
    SELECT file_name, text,
           regexp_extract(text, '(?mi)^Title:\s*(.+?)\s*$', 1) AS t,
           regexp_extract(text, '(?mi)^Author:\s*(.+?)\s*$', 1) AS a,
           regexp_extract(text, '(?mi)^Language:\s*(.+?)\s*$', 1) AS l,
           regexp_extract(text, '(?mi)^Character set encoding:\s*(.+?)\s*$', 1) AS e,
           regexp_extract(text, '(?mi)^Release Date:\s*.*?(\b(18|19|20)\d{2}\b)', 1) AS y
    FROM corpus
),
catalogue AS (
    SELECT file_name,
           CASE WHEN regexp_matches(t, '\S') THEN t END AS title,
           CASE WHEN regexp_matches(a, '\S') THEN a END AS author,
           CASE WHEN regexp_matches(l, '\S') THEN l END AS language,
           CASE WHEN regexp_matches(e, '\S') THEN e END AS encoding,
           CASE WHEN y <> '' THEN CAST(y AS INTEGER) END AS release_year,
           text
    FROM fields
),
valid AS (SELECT * FROM catalogue WHERE release_year BETWEEN 1500 AND 2026)"""
)

BOOK_METADATA_SQL = f"WITH {CATALOGUE_CTE} SELECT file_name, title, author, language, encoding, release_year FROM catalogue"

BOOKS_PER_YEAR_SQL = f"WITH {CATALOGUE_CTE} SELECT release_year, count(*) AS count FROM valid GROUP BY 1 ORDER BY 1"

LANGUAGE_COUNTS_SQL = f"""WITH {CATALOGUE_CTE}
SELECT language, count(*) AS count FROM valid WHERE language IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1"""

AVG_TITLE_LENGTH_SQL = f"""WITH {CATALOGUE_CTE}
SELECT avg(length(title))::DOUBLE AS avg_title_length FROM valid WHERE title IS NOT NULL"""

METADATA_AUDIT_SQL = f"""WITH {CATALOGUE_CTE}
SELECT count(*) AS total_files, count(*) AS metadata_rows,
       CAST(count_if(coalesce(release_year BETWEEN 1500 AND 2026, false)) AS BIGINT) AS valid_year_rows,
       CAST(count_if(release_year IS NULL) AS BIGINT) AS missing_year_rows
FROM catalogue"""

MISSING_YEAR_SAMPLE_SQL = f"""WITH {CATALOGUE_CTE}
SELECT file_name, substring(text, 1, 300) AS text_head FROM catalogue
WHERE release_year IS NULL ORDER BY file_name LIMIT 5"""

ENCODING_COUNTS_SQL = f"WITH {CATALOGUE_CTE} SELECT encoding, count(*) AS count FROM catalogue GROUP BY 1"

AUTHOR_BOOK_COUNTS_SQL = f"""WITH {CATALOGUE_CTE}
SELECT author, count(*) AS books,
       CAST(count_if(coalesce(release_year BETWEEN 1500 AND 2026, false)) AS BIGINT) AS valid_year_books,
       min(CASE WHEN release_year BETWEEN 1500 AND 2026 THEN release_year END) AS first_year,
       max(CASE WHEN release_year BETWEEN 1500 AND 2026 THEN release_year END) AS last_year
FROM catalogue WHERE author IS NOT NULL GROUP BY author"""

HEADER_COMPLETENESS_SQL = f"""WITH {CATALOGUE_CTE}
SELECT 'title' AS field, count(title) AS present, count(*) - count(title) AS missing FROM catalogue
UNION ALL SELECT 'author', count(author), count(*) - count(author) FROM catalogue
UNION ALL SELECT 'language', count(language), count(*) - count(language) FROM catalogue
UNION ALL SELECT 'encoding', count(encoding), count(*) - count(encoding) FROM catalogue
UNION ALL SELECT 'release_year', count(release_year), count(*) - count(release_year) FROM catalogue"""

CATALOGUE_WITH_VERSION_SQL = f"""WITH {CATALOGUE_CTE}
SELECT c.file_name, title, author, language, encoding, release_year, k.file_id, k.modified_at
FROM catalogue c JOIN corpus k USING (file_name)"""
