"""Hard negatives: rows of another label whose score lies in a window below a positive's.

Vectors lie in a multiway hyperplane tree.  Each node has split points, every vector belongs to the nearest one, and the
node keeps how near and how far each subtree's vectors are from every split point.  A window of scores is a
ring around the query; a subtree is left out where some split point shows that none of its vectors is in the ring.
The top node's subtrees are spread over the cluster, the nodes below are built where their vectors are, and the
leaves that remain are scored exactly.

Inner products become distances by one more component that gives all stored vectors the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import materialize

_BLOCK = 16_384
_QUERIES = 65_536
_LEAF = 1_024
_CELLS = 1_000_000
_ROUNDING = 1e-6


def _stacked(vectors: pd.Series, width: int, fill: float = 0) -> np.ndarray:
    """The vectors as rows of doubles, short ones filled up."""
    out = np.full((len(vectors), width), fill, float)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _lifted(points: np.ndarray, reach: float) -> np.ndarray:
    """Stored vectors with the component that brings each to the squared length ``reach``."""
    return np.column_stack([points, np.sqrt(np.maximum(reach - (points**2).sum(axis=1), 0))])


def _distances(points: np.ndarray, splits: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(axis=1)[:, None] + (splits**2).sum(axis=1) - 2 * points @ splits.T
    return np.sqrt(np.maximum(squares, 0))


def _rings(queries: np.ndarray, low: np.ndarray, high: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Inner and outer radius, around each query, of the vectors that score from ``low`` to ``high``."""
    squares = (queries**2).sum(axis=1) + reach
    return np.sqrt(np.maximum(squares - 2 * high, 0)), np.sqrt(np.maximum(squares - 2 * low, 0))


@dataclass
class Node:
    """Split points and, for each pair of them, the nearest and farthest distance of the second's vectors from the first."""

    splits: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    def possible(self, queries: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
        """Which subtrees (columns) may hold a vector in each query's ring."""
        distance = _distances(queries, self.splits)
        slack = _ROUNDING * (1 + distance.max(initial=0))
        left = np.ones(distance.shape, bool)
        for i in range(len(self.splits)):
            away = distance[:, i, None]
            left &= np.maximum(self.nearest[i] - away, away - self.farthest[i]) <= outer[:, None] + slack
            left &= away + self.farthest[i] >= inner[:, None] - slack
        return left


def local_leaves(
    points: np.ndarray, queries: np.ndarray, inner: np.ndarray, outer: np.ndarray, leaf: int = _LEAF, splits: int = 16
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Leaves of a tree over ``points``, each with the queries whose ring may reach it; both as row numbers."""
    waiting = [(np.arange(len(points)), np.arange(len(queries)))]
    while waiting:
        rows, asked = waiting.pop()
        if not len(rows) or not len(asked):
            continue
        chosen = np.unique(points[rows[:: max(1, len(rows) // splits)]], axis=0)
        if len(rows) <= leaf or len(chosen) == 1:
            yield rows, asked
            continue
        distance = _distances(points[rows], chosen)
        owner = distance.argmin(axis=1)
        children = [rows[owner == j] for j in range(len(chosen))]
        if max(map(len, children)) == len(rows):
            yield rows, asked
            continue
        used = [j for j, child in enumerate(children) if len(child)]
        node = Node(
            chosen, np.array([distance[owner == j].min(axis=0) for j in used]).T, np.array([distance[owner == j].max(axis=0) for j in used]).T
        )
        possible = node.possible(queries[asked], inner[asked], outer[asked])
        waiting += [(children[j], asked[possible[:, at]]) for at, j in enumerate(used)]


def _places(groups: np.ndarray) -> np.ndarray:
    """Each row's place within its group, from 0; ``groups`` ascend."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def best_in_windows(
    ids: np.ndarray, labels: np.ndarray, points: np.ndarray, query_ids: np.ndarray, query_labels: np.ndarray,
    queries: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool, k: int, reach: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Query rows, windows, ids and scores of the ``k`` best points of the right label for each query and window of scores.

    ``low`` and ``high`` have a column per window; ``points`` ascend by id.  A query is scored once for all its windows.
    After a leaf with ``k`` finds a window begins at the last one's score, so later leaves add little.
    """
    low, highest = low.copy(), high.max(axis=1)
    inner, outer = _rings(queries, low.min(axis=1), highest, reach)
    lifted, flat = _lifted(points, reach), np.column_stack([queries, np.zeros(len(queries))])
    finds = [(np.zeros(0, np.int64),) * 4]
    for rows, asked in local_leaves(lifted, flat, inner, outer):
        rows = np.sort(rows)
        step = max(1, _CELLS // len(rows))
        for part in (asked[i : i + step] for i in range(0, len(asked), step)):
            scores = np.rint(queries[part] @ points[rows].T)
            fits = (labels[rows] == query_labels[part, None]) == same_label
            fits &= (ids[rows] != query_ids[part, None]) & (scores >= low[part].min(axis=1)[:, None]) & (scores <= highest[part, None])
            query, at = np.nonzero(fits)
            score = scores[query, at]
            # Equal scores stay in the order of their ids.
            order = np.lexsort((-score, query))
            query, at, score = query[order], at[order], score[order]
            for window in range(low.shape[1]):
                inside = np.flatnonzero((score >= low[part, window][query]) & (score <= high[part, window][query]))
                place = _places(query[inside])
                last = inside[place == k - 1]
                low[part[query[last]], window] = score[last]
                inside = inside[place < k]
                finds.append((part[query[inside]], np.full(len(inside), window), ids[rows[at[inside]]], score[inside]))
    query, window, found, score = map(np.concatenate, zip(*finds))
    group = query * low.shape[1] + window
    order = np.lexsort((found, -score, group))
    order = order[_places(group[order]) < k]
    return query[order], window[order], found[order], score[order]


class VectorTree:
    """The top node over all rows, and the rows by subtree; large subtrees are dealt to several blocks."""

    def __init__(self, rows: DataFrame, splits: int = 64):
        """``rows`` has ``id``, ``label`` and ``vector`` (whole numbers), none null; ``splits`` of them are collected.

        They are read more than once, so pass written ones.
        """
        square = F.aggregate("vector", F.lit(0).cast("double"), lambda total, x: total + x * x)
        top = rows.agg(F.max(square).alias("reach"), F.max(F.size("vector")).alias("width")).first()
        self.reach, self.width = float(top["reach"] or 0), int(top["width"] or 0)
        reach, width = self.reach, self.width
        sample = rows.orderBy(F.xxhash64("id"), "id").limit(splits).toPandas()
        points = np.unique(_lifted(_stacked(sample.vector, width), reach), axis=0)

        def own(vectors: pd.Series) -> pd.Series:
            return pd.Series(_distances(_lifted(_stacked(vectors, width), reach), points).argmin(axis=1).astype(np.int32))

        def ranges(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                distance = pd.DataFrame(_distances(_lifted(_stacked(frame.vector, width), reach), points)).groupby(frame.tree.to_numpy())
                low, high = distance.min(), distance.max()
                trees = np.repeat(low.index.to_numpy(), len(points))
                yield pd.DataFrame({
                    "tree": trees, "split": np.tile(np.arange(len(points)), len(low)),
                    "low": low.to_numpy().ravel(), "high": high.to_numpy().ravel(), "n": np.repeat(distance.size().to_numpy(), len(points)),
                })

        rows = materialize(rows.withColumn("tree", F.pandas_udf(own, "int")("vector")))
        found = rows.select("tree", "vector").mapInPandas(ranges, "tree int, split int, low double, high double, n long").groupBy("tree", "split").agg(
            F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n")
        ).toPandas()
        # A split point whose own vectors all went elsewhere keeps an empty range, which nothing reaches.
        nearest, farthest = np.full((len(points),) * 2, np.inf), np.full((len(points),) * 2, -np.inf)
        nearest[found.split, found.tree], farthest[found.split, found.tree] = found.low, found.high
        self.node = Node(points, nearest, farthest)
        blocks = np.ones(max(1, len(points)), int)
        blocks[found.tree] = -(-found.n // _BLOCK)
        self._blocks = F.array(*[F.lit(int(n)) for n in blocks])
        self.rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.get(self._blocks, "tree")).cast("int"))

    def search(self, queries: DataFrame, k: int, same_label: bool, nearest_only: bool = False) -> DataFrame:
        """The ``k`` best rows for each query and window: ``id``, ``window``, ``found``, ``score`` and ``rank``.

        ``queries`` has ``id`` (each once), ``label``, ``vector``, and the arrays ``low`` and ``high`` with an entry per window,
        counted from 0.  It is read more than once, so pass a written one.
        What is found scores from the window's ``low`` to its ``high``, is another row, and has the query's label or,
        without ``same_label``, a different one.  Ties go to the smaller id.
        ``nearest_only`` looks in one subtree alone, for a first bound.
        """
        node, reach, width = self.node, self.reach, self.width

        def routes(vectors: pd.Series, low: pd.Series, high: pd.Series) -> pd.Series:
            points = _stacked(vectors, width)
            flat = np.column_stack([points, np.zeros(len(points))])
            if nearest_only:
                return pd.Series(_distances(flat, node.splits).argmin(axis=1)[:, None].astype(np.int32).tolist())
            possible = node.possible(flat, *_rings(points, low.to_numpy(), high.to_numpy(), reach))
            return pd.Series([np.flatnonzero(row).astype(np.int32).tolist() for row in possible])

        def compare(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
            if not len(stored) or not len(asked):
                return pd.DataFrame({"id": [], "window": [], "found": [], "score": []}, dtype=np.int64)
            stored = stored.sort_values("id")
            windows = int(asked.low.map(len).max())
            low, high = _stacked(asked.low, windows, np.inf), _stacked(asked.high, windows, -np.inf)
            query, window, ids, scores = best_in_windows(
                stored.id.to_numpy(), stored.label.to_numpy(), _stacked(stored.vector, width), asked.id.to_numpy(),
                asked.label.to_numpy(), _stacked(asked.vector, width), low, high, same_label, k, reach,
            )
            return pd.DataFrame({"id": asked.id.to_numpy()[query], "window": window, "found": ids, "score": scores.astype(np.int64)})

        lines = max(1, -(-(queries.agg(F.sum(F.size("low"))).first()[0] or 0) // _QUERIES))
        tree = F.explode(F.pandas_udf(routes, "array<int>")("vector", F.array_min("low"), F.array_max("high")))
        last = F.get(self._blocks, "tree") - 1
        asked = (
            queries.withColumn("tree", tree).withColumn("block", F.explode(F.sequence(F.lit(0), last)))
            .withColumn("line", F.pmod(F.xxhash64("id"), F.lit(lines)).cast("int"))
        )
        stored = self.rows.withColumn("line", F.explode(F.sequence(F.lit(0), F.lit(lines - 1))))
        keys = ["tree", "block", "line"]
        near = stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(compare, "id long, window int, found long, score long")
        rank = F.row_number().over(Window.partitionBy("id", "window").orderBy(F.desc("score"), "found"))
        return near.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95,
    key: str = "vec_id", label: str = "label", vector: str = "vector",
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels in a window below the positive's score.

    ``vector`` holds whole numbers; a row's score is its inner product with the anchor, higher first, ties to the smaller
    key.  ``anchors`` is a condition that picks the anchors among all rows.  An anchor's positives are its ``positives`` best
    other rows of the same label.  A negative scores ``low_percent`` to ``high_percent`` of its positive.  Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``; fewer rows where fewer exist.

    Rows with a null key, label or vector take no part.  Short vectors count as filled up with zeros.  Rows that repeat a
    key are the same row to an anchor of that key, and count one by one to others.
    """
    usable = F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()
    rows = materialize(vectors.where(usable).select(
        F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"), anchors.alias("anchor")
    ))
    tree = VectorTree(rows.drop("anchor"))
    no_low, no_high = F.array(F.lit(float("-inf"))), F.array(F.lit(float("inf")))
    asked = materialize(rows.where("anchor").drop("anchor").dropDuplicates(["id"]))
    # What the anchor's own subtree holds shows how far the other subtrees have to be searched.
    first = tree.search(asked.withColumns({"low": no_low, "high": no_high}), positives, same_label=True, nearest_only=True)
    bounds = first.where(F.col("rank") == positives).select("id", F.array(F.col("score").cast("double")).alias("low"))
    bounded = materialize(asked.join(bounds, "id", "left").withColumns({"low": F.coalesce("low", no_low), "high": no_high}))
    score = F.col("positive_score")
    liked = tree.search(bounded, positives, same_label=True).select(
        "id", F.col("found").alias("positive_id"), F.col("score").alias("positive_score")
    ).withColumns({
        "low": F.ceil(score * low_percent / 100).cast("double"), "high": F.floor(score * high_percent / 100).cast("double"),
    }).where("low <= high")
    # An anchor is compared once for all its positives.
    windows = liked.groupBy("id").agg(F.collect_list(F.struct("positive_id", "positive_score", "low", "high")).alias("windows"))
    searched = materialize(asked.join(windows, "id").withColumns({"low": F.col("windows.low"), "high": F.col("windows.high")}))
    positive = F.get("windows", "window")
    return tree.search(searched.drop("windows"), negatives, same_label=False).join(searched.select("id", "windows"), "id").select(
        F.col("id").alias("anchor_id"), positive["positive_id"].alias("positive_id"), "rank", F.col("found").alias("negative_id"),
        positive["positive_score"].alias("positive_score"), F.col("score").alias("negative_score"),
    )
