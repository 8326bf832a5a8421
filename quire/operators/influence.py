"""The author influence graph: authors linked when one's book followed another's within X years.

Plans:

* The band condition ``year1 <= year2 <= year1 + X`` has no equality key, which Spark
  would run as a nested loop.  Each left row is expanded to the ``X + 1`` years it
  reaches and joined on year, so the join is a hash/sort-merge equi-join.
* A year holds many books, so the year key alone would give few, fat tasks.  Right rows
  are spread over ``salts`` buckets by a hash of the book and left rows are copied to
  every bucket; each (year, bucket) cell is a task of its own.
* Edges only need distinct (author, year) rows, kept as bits of years (see :mod:`quire.operators.author_links`), so each
  edge is found once, and degrees and totals are counted without a list of edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import year_in_range
from quire.operators import graph
from quire.operators.author_links import AuthorLinks, author_years
from quire.operators.catalogue import YEAR_HI, YEAR_LO
from quire.session import stored

DEFAULT_WINDOW = 5
DEFAULT_SALTS = 8


def check_window(years: int) -> int:
    if years is None or int(years) < 0:
        raise ValueError(f"the influence window must be a non-negative number of years, got {years!r}")
    return int(years)


def author_books(catalogue: DataFrame, lo: int = YEAR_LO, hi: int = YEAR_HI) -> DataFrame:
    """Books with an author and a release year in ``lo..hi``: ``file_name, author, release_year``."""
    return catalogue.where(F.col("author").isNotNull() & year_in_range("release_year", lo, hi)).select(
        "file_name", "author", "release_year"
    )


def _band_join(left: DataFrame, right: DataFrame, years: int, salts: int, salt_of: str) -> DataFrame:
    """Rows of ``left`` (with ``year1``) and ``right`` (with ``year2``) where year2 - year1 is in 0..years."""
    s = max(1, int(salts))
    reach = left.select("*", F.explode(F.sequence(F.col("year1"), F.col("year1") + F.lit(years))).alias("_year"))
    spread = reach.select("*", F.explode(F.sequence(F.lit(0), F.lit(s - 1))).alias("_salt"))
    salted = right.select(
        "*", F.col("year2").alias("_year"), F.pmod(F.xxhash64(salt_of), F.lit(s)).cast("int").alias("_salt")
    )
    return spread.join(salted, ["_year", "_salt"]).drop("_year", "_salt")


def influence_book_pairs(
    books: DataFrame, years: int = DEFAULT_WINDOW, salts: int = DEFAULT_SALTS
) -> DataFrame:
    """Every ordered pair of books by different authors, the second released 0..X years after the first."""
    x = check_window(years)
    left = books.select(F.col("author").alias("author1"), F.col("release_year").alias("year1"), F.col("file_name").alias("book1"))
    right = books.select(F.col("author").alias("author2"), F.col("release_year").alias("year2"), F.col("file_name").alias("book2"))
    return (
        _band_join(left, right, x, salts, "book2")
        .where(F.col("author1") != F.col("author2"))
        .select("author1", "author2", "year1", "year2", "book1", "book2")
    )


def influence_edges(books: DataFrame, years: int = DEFAULT_WINDOW) -> DataFrame:
    """Distinct directed author pairs of the book pairs (no self-loops)."""
    links = AuthorLinks(books, {"out": (0, check_window(years))})
    return links.pairs(["out"]).where(links.linked("out")).select("author1", "author2")


def author_degrees(edges: DataFrame) -> DataFrame:
    """Out- and in-degree of every author on an edge, from one aggregate over both edge ends."""
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("author1").alias("author"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("author2").alias("author"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("e")
    )
    return ends.groupBy(F.col("e.author").alias("author")).agg(
        F.sum("e.o").cast("bigint").alias("out_degree"), F.sum("e.i").cast("bigint").alias("in_degree")
    )


def degrees_of_books(books: DataFrame, years: int = DEFAULT_WINDOW) -> DataFrame:
    """The degrees of :func:`author_degrees`, counted without listing a single edge."""
    x = check_window(years)
    return _degrees(AuthorLinks(books, {"out": (0, x), "in": (-x, 0)}))


def _degrees(links: AuthorLinks) -> DataFrame:
    return (
        links.pairs(["out", "in"]).groupBy(F.col("author1").alias("author"))
        .agg(F.count_if(links.linked("out")).alias("out_degree"), F.count_if(links.linked("in")).alias("in_degree"))
        .where("out_degree + in_degree > 0")
    )


def most_influenced_authors(degrees: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` authors with the highest in-degree (then out-degree, then name)."""
    return degrees.orderBy(F.desc("in_degree"), F.desc("out_degree"), "author").limit(k)


def most_influential_authors(degrees: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` authors with the highest out-degree (then in-degree, then name)."""
    return degrees.orderBy(F.desc("out_degree"), F.desc("in_degree"), "author").limit(k)


def influence_summary(books: DataFrame, degrees: DataFrame) -> DataFrame:
    """One row: author-book rows and distinct edges, which is what the out-degrees sum to."""
    edge_count = degrees.agg(F.coalesce(F.sum("out_degree"), F.lit(0))).scalar()
    return books.agg(F.count(F.lit(1)).alias("author_book_rows")).select(
        "author_book_rows", edge_count.alias("edge_count")
    )


def reciprocal_influence_pairs(edges: DataFrame) -> DataFrame:
    """Unordered author pairs linked both ways, reported with ``author1 < author2``."""
    fwd = edges.where(F.col("author1") < F.col("author2"))
    back = edges.where(F.col("author1") > F.col("author2")).select(
        F.col("author2").alias("author1"), F.col("author1").alias("author2")
    )
    return fwd.join(back, ["author1", "author2"]).select("author1", "author2")


def reciprocal_pairs_of_books(books: DataFrame, years: int = DEFAULT_WINDOW) -> DataFrame:
    """The pairs of :func:`reciprocal_influence_pairs`, found without joining the edges to themselves."""
    x = check_window(years)
    links = AuthorLinks(books, {"out": (0, x), "in": (-x, 0)})
    both = (F.col("author1") < F.col("author2")) & links.linked("out") & links.linked("in")
    return links.pairs(["out", "in"]).where(both).select("author1", "author2")


def two_hop_reach(books: DataFrame, years: int = DEFAULT_WINDOW) -> DataFrame:
    """Each author's distinct successors, and the distinct other authors within two steps.

    What can be reached in two steps depends on years alone: those reached from any year of a successor.  An author that counts as its
    own successor adds only what one step reaches.
    """
    x = check_window(years)
    links = AuthorLinks(books, {"out": (0, x), "in": (-x, 0)})
    reached = links.bits("out")
    onward = links.years.join(links.authors, "author").groupBy("release_year").agg(*(F.bit_or(bit).alias(bit) for bit in reached))
    second = (
        links.years.select("author", F.explode(F.sequence("release_year", F.col("release_year") + x)).alias("release_year"))
        .join(onward, "release_year").groupBy("author").agg(*(F.bit_or(bit).alias(bit.replace("out", "second")) for bit in reached))
    )
    counted = (
        links.pairs(["out", "in", "second"], links.authors.join(second, "author")).groupBy(F.col("author1").alias("author"))
        .agg(
            F.count_if(links.linked("out")).alias("one_hop"), F.count_if(links.linked("second")).alias("two_hop"),
            F.count_if(links.linked("in")).alias("before"),
        )
    )
    return counted.where("one_hop + before > 0").select("author", "one_hop", "two_hop")


def pagerank_of_books(books: DataFrame, years: int = DEFAULT_WINDOW, damping: float = 0.85) -> DataFrame:
    """PageRank over the influence edges, which are kept as bits instead of rows."""
    x = check_window(years)
    links = AuthorLinks(books, {"out": (0, x), "in": (-x, 0)})
    return graph.pagerank(_degrees(links).select("author", F.col("out_degree").alias("out")), links.sums("out"), damping)


def communities_of_books(books: DataFrame, years: int = DEFAULT_WINDOW) -> DataFrame:
    """Communities over the influence edges, which are found anew in each step instead of being stored."""
    x = check_window(years)
    links = AuthorLinks(books, {"near": (-x, x)})

    def votes(labels: DataFrame) -> DataFrame:
        pairs = links.pairs(["near"], links.authors.join(labels, "author")).where(links.linked("near"))
        return pairs.groupBy(F.col("author2").alias("author"), "label").agg(F.count(F.lit(1)).alias("votes"))

    neighbours = links.pairs(["near"]).where(links.linked("near")).groupBy(F.col("author1").alias("author"))
    return graph.communities(neighbours.agg(F.min("author2").alias("first")), votes)


def connecting_edges(books: DataFrame, years: int = DEFAULT_WINDOW) -> DataFrame:
    """A few of the influence edges that connect the same authors as all of them do.

    They lead from each author to the first author, by name, of every year within the window.
    """
    written = stored(author_years(books))
    first = written.groupBy("release_year").agg(F.min("author").alias("author2"))
    near = F.explode(F.sequence("release_year", F.col("release_year") + check_window(years)))
    reached = written.select(F.col("author").alias("author1"), near.alias("release_year"))
    return reached.join(first, "release_year").where("author1 != author2").select("author1", "author2").distinct()


def steps_by_year(books: DataFrame, years: int = DEFAULT_WINDOW) -> DataFrame:
    """The influence graph with years between the authors, which takes a few rows per author: ``author1, author2``.

    Authors lead to the years within the window, and years to their authors, so each influence step takes two.  Authors are
    written with an ``a`` in front, and years with a ``y``.
    """
    written = stored(author_years(books))
    author = F.concat(F.lit("a"), "author")
    near = F.explode(F.sequence("release_year", F.col("release_year") + check_window(years)))
    to_years = written.select(author.alias("author1"), near.alias("year")).select("author1", F.concat(F.lit("y"), "year").alias("author2"))
    return to_years.unionByName(written.select(F.concat(F.lit("y"), "release_year").alias("author1"), author.alias("author2")))


def degree_distribution(degrees: DataFrame) -> DataFrame:
    """How many authors have each in-degree and each out-degree."""
    kinds = degrees.select(
        F.explode(
            F.array(
                F.struct(F.lit("in").alias("kind"), F.col("in_degree").alias("degree")),
                F.struct(F.lit("out").alias("kind"), F.col("out_degree").alias("degree")),
            )
        ).alias("d")
    )
    return kinds.groupBy(F.col("d.kind").alias("kind"), F.col("d.degree").alias("degree")).agg(
        F.count(F.lit(1)).alias("authors")
    )


def influence_window_sweep(
    books: DataFrame, max_years: int = 10, min_years: int = 0
) -> DataFrame:
    """Book pairs and edges for every window from ``min_years`` to ``max_years``.

    Book pairs are counted without forming them: pairs between years y and y+d number
    ``n(y) * n(y+d) - sum over authors of n(a, y) * n(a, y+d)``.  Edges are
    counted for all windows while each two authors meet once.
    """
    hi = check_window(max_years)
    lo = check_window(min_years)
    gaps = F.sequence(F.lit(0), F.lit(hi))
    per_year = books.groupBy("release_year").agg(F.count(F.lit(1)).alias("n"))
    per_author_year = books.groupBy("author", "release_year").agg(F.count(F.lit(1)).alias("n"))

    def same_author_products(counts: DataFrame) -> DataFrame:
        left = counts.select(
            "author", F.col("n").alias("n1"), F.explode(gaps).alias("gap"), F.col("release_year").alias("y1")
        ).withColumn("_y", F.col("y1") + F.col("gap"))
        right = counts.select("author", F.col("release_year").alias("_y"), F.col("n").alias("n2"))
        return left.join(right, ["author", "_y"]).groupBy("gap").agg(F.sum(F.col("n1") * F.col("n2")).alias("same"))

    all_pairs = _year_gap_products(per_year, gaps)
    same_author = same_author_products(per_author_year)
    pairs_by_gap = all_pairs.join(same_author, "gap", "left").select(
        "gap", (F.col("p") - F.coalesce("same", F.lit(0))).alias("pairs")
    )

    links = AuthorLinks(books, {f"within_{gap}_": (0, gap) for gap in range(hi + 1)})
    reached = links.pairs([f"within_{gap}_" for gap in range(hi + 1)]).agg(
        F.array(*(F.count_if(links.linked(f"within_{gap}_")) for gap in range(hi + 1))).alias("edges")
    )
    edges = reached.select(F.posexplode("edges").alias("window_years", "edge_count"))
    windows = books.sparkSession.range(lo, hi + 1).select(F.col("id").cast("int").alias("window_years"))
    # A gap counts toward every window at least as wide: spread each gap over those windows.
    cumulative = pairs_by_gap.select(
        F.explode(F.sequence(F.greatest(F.col("gap"), F.lit(lo)), F.lit(hi)).cast("array<int>")).alias("window_years"), "pairs"
    )
    totals = cumulative.groupBy("window_years").agg(F.sum("pairs").cast("bigint").alias("book_pairs"))
    return windows.join(totals, "window_years", "left").join(edges, "window_years", "left").select(
        "window_years",
        F.coalesce("book_pairs", F.lit(0)).cast("bigint").alias("book_pairs"),
        F.coalesce("edge_count", F.lit(0)).cast("bigint").alias("edge_count"),
    )


def _year_gap_products(per_year: DataFrame, gaps) -> DataFrame:
    """Sum of n(y) * n(y + gap) for each gap: one row per year on each side, joined on year."""
    left = per_year.select(F.col("release_year").alias("y1"), F.col("n").alias("n1"), F.explode(gaps).alias("gap"))
    right = per_year.select(F.col("release_year").alias("_y"), F.col("n").alias("n2"))
    joined = left.withColumn("_y", F.col("y1") + F.col("gap")).join(right, "_y")
    return joined.groupBy("gap").agg(F.sum(F.col("n1") * F.col("n2")).alias("p"))


def _influence_cte() -> str:
    from quire.operators.catalogue import CATALOGUE_CTE

    return f"""{CATALOGUE_CTE},
author_books AS (
    SELECT file_name, author, release_year FROM catalogue
    WHERE author IS NOT NULL AND release_year BETWEEN 1500 AND 2026
),
book_pairs AS (
    SELECT a.author AS author1, b.author AS author2, a.release_year AS year1, b.release_year AS year2,
           a.file_name AS book1, b.file_name AS book2
    FROM author_books a JOIN author_books b
      ON b.release_year BETWEEN a.release_year AND a.release_year + 5 AND a.author <> b.author
),
edges AS (SELECT DISTINCT author1, author2 FROM book_pairs),
degrees AS (
    SELECT author, CAST(count_if(k = 'out') AS BIGINT) AS out_degree, CAST(count_if(k = 'in') AS BIGINT) AS in_degree
    FROM (SELECT author1 AS author, 'out' AS k FROM edges UNION ALL SELECT author2, 'in' FROM edges)
    GROUP BY author
)"""


AUTHOR_BOOKS_SQL = f"WITH {_influence_cte()} SELECT * FROM author_books"
INFLUENCE_BOOK_PAIRS_SQL = f"WITH {_influence_cte()} SELECT * FROM book_pairs"
INFLUENCE_EDGES_SQL = f"WITH {_influence_cte()} SELECT * FROM edges"
AUTHOR_DEGREES_SQL = f"WITH {_influence_cte()} SELECT * FROM degrees"
MOST_INFLUENCED_AUTHORS_SQL = f"""WITH {_influence_cte()}
SELECT * FROM degrees ORDER BY in_degree DESC, out_degree DESC, author LIMIT 5"""
MOST_INFLUENTIAL_AUTHORS_SQL = f"""WITH {_influence_cte()}
SELECT * FROM degrees ORDER BY out_degree DESC, in_degree DESC, author LIMIT 5"""
INFLUENCE_SUMMARY_SQL = f"""WITH {_influence_cte()}
SELECT (SELECT count(*) FROM author_books) AS author_book_rows, (SELECT count(*) FROM edges) AS edge_count"""
RECIPROCAL_INFLUENCE_PAIRS_SQL = f"""WITH {_influence_cte()}
SELECT e.author1, e.author2 FROM edges e JOIN edges r ON e.author1 = r.author2 AND e.author2 = r.author1
WHERE e.author1 < e.author2"""
DEGREE_DISTRIBUTION_SQL = f"""WITH {_influence_cte()}
SELECT 'in' AS kind, in_degree AS degree, count(*) AS authors FROM degrees GROUP BY in_degree
UNION ALL SELECT 'out', out_degree, count(*) FROM degrees GROUP BY out_degree"""
INFLUENCE_WINDOW_SWEEP_SQL = f"""WITH {_influence_cte()},
wide AS (
    SELECT a.author AS author1, b.author AS author2, b.release_year - a.release_year AS gap
    FROM author_books a JOIN author_books b
      ON b.release_year BETWEEN a.release_year AND a.release_year + 10 AND a.author <> b.author
),
windows AS (SELECT CAST(x AS INTEGER) AS window_years FROM range(0, 11) t(x))
SELECT window_years,
       (SELECT count(*) FROM wide WHERE gap <= window_years) AS book_pairs,
       (SELECT count(*) FROM (SELECT DISTINCT author1, author2 FROM wide WHERE gap <= window_years)) AS edge_count
FROM windows"""
INFLUENCE_COMPONENTS_SQL = f"""WITH RECURSIVE {_influence_cte()},
und AS (SELECT author1 AS a, author2 AS b FROM edges UNION SELECT author2, author1 FROM edges),
reach(author, label) AS (
    SELECT a, a FROM und
    UNION
    SELECT u.b, r.label FROM reach r JOIN und u ON u.a = r.author
),
comp AS (SELECT author, min(label) AS component FROM reach GROUP BY author)
SELECT author, component, count(*) OVER (PARTITION BY component) AS size FROM comp"""
INFLUENCE_HOPS_SQL = f"""WITH RECURSIVE {_influence_cte()},
bfs(author, hops) AS (
    SELECT DISTINCT author1, 0 FROM edges WHERE author1 = 'Anonymous'
    UNION SELECT DISTINCT author2, 0 FROM edges WHERE author2 = 'Anonymous'
    UNION
    SELECT e.author2, b.hops + 1 FROM bfs b JOIN edges e ON e.author1 = b.author WHERE b.hops < 50
)
SELECT author, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY author"""
TWO_HOP_REACH_SQL = f"""WITH {_influence_cte()},
reach AS (
    SELECT author1 AS author, author2 AS other FROM edges
    UNION SELECT e1.author1, e2.author2 FROM edges e1 JOIN edges e2 ON e1.author2 = e2.author1
)
SELECT d.author, d.out_degree AS one_hop,
       (SELECT count(*) FROM reach r WHERE r.author = d.author AND r.other <> d.author) AS two_hop
FROM degrees d"""
