"""Who is linked to whom in the influence graph, worked out from the authors' years whenever it is asked.

The graph has nearly as many edges as there are pairs of authors, so storing and shuffling them costs far more than finding
them again.  Every author has a bit for each year with a book, and a second set of bits for the years that a window reaches from
there: two authors are linked when the two have a bit in common.  Authors are dealt to blocks, and each two blocks meet in
a cell of their own, so the work spreads over the cluster and no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import ceil
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import stored

BLOCK_AUTHORS = 1_000
_WORD = 64  # years to a bigint


def author_years(books: DataFrame) -> DataFrame:
    return books.select("author", "release_year").where("author IS NOT NULL AND release_year IS NOT NULL").distinct()


class AuthorLinks:
    """The authors of ``books`` and, for each name in ``reach``, the years that it reaches from an author's own years.

    ``reach`` maps names to the first and last distance in years, such as ``{"out": (0, 5), "in": (-5, 0)}``.
    """

    def __init__(self, books: DataFrame, reach: dict[str, tuple[int, int]], block_authors: int = BLOCK_AUTHORS):
        self.years = stored(author_years(books))
        first, last, authors = self.years.agg(F.min("release_year"), F.max("release_year"), F.count_distinct("author")).first()
        self._first, self._words = first or 0, ((last - first) // _WORD + 1 if authors else 1)
        self._blocks = max(1, ceil(authors / block_authors))
        near = F.sequence(F.lit(min(0, *(lo for lo, _ in reach.values()))), F.lit(max(0, *(hi for _, hi in reach.values()))))
        spread = self.years.select("author", "release_year", F.explode(near).alias("away"))
        within = {"own": (0, 0), **reach}
        self.authors = stored(spread.groupBy("author").agg(*(
            F.bit_or(F.when(F.col("away").between(lo, hi), self._bit(F.col("release_year") + F.col("away"), word)).otherwise(F.lit(0).cast("bigint"))).alias(f"{name}{word}")
            for name, (lo, hi) in within.items() for word in range(self._words)
        )))

    def _bit(self, year: Column, word: int) -> Column:
        place = year - F.lit(self._first + word * _WORD)
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(place, F.lit(_WORD)).cast("int"))
        return F.when(place.between(0, _WORD - 1), bit).otherwise(F.lit(0).cast("bigint"))

    def bits(self, name: str) -> list[str]:
        return [f"{name}{word}" for word in range(self._words)]

    def linked(self, name: str) -> Column:
        """Whether ``author2`` has a book in a year that ``name`` reaches from ``author1``, in the rows of :meth:`pairs`."""
        return reduce(or_, (F.col(reached).bitwiseAND(F.col(f"other_{own}")) != 0 for reached, own in zip(self.bits(name), self.bits("own"))))

    def pairs(self, names: list[str], authors: DataFrame | None = None) -> DataFrame:
        """Every ordered pair of different authors, linked or not: ``author1, author2`` and the bits that ``linked`` reads.

        ``authors`` may replace the table of authors on the first side; its further columns are kept.
        """
        firsts = self.authors if authors is None else authors
        bits = [bit for name in names for bit in self.bits(name)]
        extra = [column for column in firsts.columns if column != "author" and column not in self.authors.columns]
        block = F.pmod(F.xxhash64("author"), F.lit(self._blocks)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(self._blocks - 1)))
        left = firsts.select(F.col("author").alias("author1"), *dict.fromkeys(bits + extra), block.alias("b1"), every.alias("b2"))
        right = self.authors.select(
            F.col("author").alias("author2"), *(F.col(bit).alias(f"other_{bit}") for bit in self.bits("own")), every.alias("b1"), block.alias("b2")
        )
        # A cell is small to ship and large to work through, so the number of tasks follows the cells, not the bytes.
        tasks = min(self._blocks**2, 2_000)
        left, right = left.repartition(tasks, "b1", "b2"), right.repartition(tasks, "b1", "b2")
        return left.hint("merge").join(right, ["b1", "b2"]).where("author1 != author2").drop("b1", "b2")

    def sums(self, name: str) -> Callable[[DataFrame], DataFrame]:
        """A function that adds up for every author what the authors pass on whom ``name`` links to them.

        It gets ``author, share`` and returns ``author, inc``.  Who is linked is worked out once, and kept as a bit for each two
        authors, one row per cell.
        """
        words = self._words

        @F.pandas_udf("binary")
        def link_bits(reach: pd.Series, own: pd.Series, same: pd.Series) -> pd.Series:
            cells = []
            for r, o, diagonal in zip(reach, own, same):
                linked = ((r.reshape(-1, 1, words) & o.reshape(1, -1, words)) != 0).any(axis=2)
                if diagonal:
                    np.fill_diagonal(linked, False)
                cells.append(np.packbits(linked, axis=1).tobytes())
            return pd.Series(cells)

        @F.pandas_udf("array<double>")
        def received(bits: pd.Series, authors: pd.Series, shares: pd.Series) -> pd.Series:
            cells = []
            for cell, count, given in zip(bits, authors, shares):
                rows = np.frombuffer(cell, np.uint8).reshape(len(given), -1)
                cells.append(given @ np.unpackbits(rows, axis=1, count=count))
            return pd.Series(cells)

        def by_block(rows: DataFrame, **columns: Column) -> DataFrame:
            held = rows.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", *(c.alias(k) for k, c in columns.items())))).alias("held"))
            return held.select("block", *(F.col(f"held.{k}").alias(k) for k in columns))

        block = F.pmod(F.xxhash64("author"), F.lit(self._blocks)).cast("int")
        place = F.row_number().over(Window.partitionBy("block").orderBy("author")) - 1
        placed = stored(self.authors.withColumn("block", block).withColumn("place", place))
        blocks = stored(by_block(placed, reach=F.array(*self.bits(name)), own=F.array(*self.bits("own"))))
        left = blocks.select(F.col("block").alias("b1"), F.flatten("reach").alias("reach"), F.explode(F.sequence(F.lit(0), F.lit(self._blocks - 1))).alias("b2"))
        right = blocks.select(F.col("block").alias("b2"), F.flatten("own").alias("own"), F.size("own").alias("authors"))
        met = left.join(right, "b2").repartition(min(self._blocks**2, 2_000), "b1", "b2")
        cells = stored(met.select("b1", "b2", "authors", link_bits("reach", "own", F.col("b1") == F.col("b2")).alias("bits")))

        def incoming(shares: DataFrame) -> DataFrame:
            given = by_block(placed.select("author", "block", "place").join(shares, "author", "left"), share=F.coalesce("share", F.lit(0.0)))
            got = cells.join(given.withColumnRenamed("block", "b1"), "b1").select(
                F.col("b2").alias("block"), F.posexplode(received("bits", "authors", "share")).alias("place", "inc")
            )
            summed = got.groupBy("block", "place").agg(F.sum("inc").alias("inc"))
            return placed.select("author", "block", "place").join(summed, ["block", "place"]).select("author", "inc")

        return incoming
