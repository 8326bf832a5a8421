"""Document quality learned from preference pairs (a Bradley-Terry ranking).

A document's strength is a weighted sum of surface features of its whole text.  The weights
come from pairs of labelled documents, one preferred over the other: the logistic loss of
the difference of their features.  The strength at the quantile that the rejected share of
the labels marks becomes the threshold.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.batches import bound_batches

THRESHOLD_SCORE = 0.3
_MARKS = b".,!?;:'\"-|*#%&$@/\\<>=_+~^()[]{}"
_REPEATED_MARK = re.compile(r"([^\w\s])\1")


def text_features(text: str | None) -> np.ndarray:
    """Surface features of one whole text; a null or empty text has a vector of zeros."""
    raw = (text or "").encode("utf-8", "replace")
    out = np.zeros(len(_MARKS) + 14)
    words = (text or "").split()
    if not words:
        return out
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    share = counts / len(raw)
    distinct = len(set(words))
    out[:14] = (
        share[97:123].sum(), share[65:91].sum(), share[48:58].sum(), share[32], share[10],
        share[128:].sum(), share[:32].sum() - share[10],
        distinct / len(words),
        np.log(distinct) / np.log(len(words) + 1),
        sum(a == b for a, b in zip(words, words[1:])) / len(words),
        sum(map(str.isupper, words)) / len(words),
        len(_REPEATED_MARK.findall(text)) / len(words),
        min(len(raw) / len(words), 50) / 50,
        np.log1p(len(words)) / 10,
    )
    # Square roots keep a rare but telling mark visible beside the letters.
    out[14:] = np.sqrt(share[list(_MARKS)])
    return out


@dataclass(frozen=True)
class QualityRanker:
    """Weights over standardised text features, and the strength that separates the classes."""

    weights: tuple[float, ...]
    threshold: float

    def score_column(self, text: Column) -> Column:
        """Score from 0 to 1 of each text; 0.3 or more means it is accepted."""
        weights = np.array(self.weights)
        offset = np.log(THRESHOLD_SCORE / (1 - THRESHOLD_SCORE)) + 1e-9 - self.threshold

        def score(texts: pd.Series) -> pd.Series:
            strength = np.array([text_features(t) @ weights for t in texts], dtype=float)
            return pd.Series(1 / (1 + np.exp(-np.clip(strength + offset, -500, 500))))

        return F.pandas_udf(score, "double")(text)


def fit_ranker(
    labelled: DataFrame, text: str = "text", preferred: str = "quality",
    pairs: int = 200_000, l2: float = 1e-3, steps: int = 30, seed: int = 7,
) -> QualityRanker:
    """Learn from labelled texts, where ``preferred`` is 1 for the better class and 0 for the other.

    ``labelled`` reaches Spark's driver as one short feature vector a row, so bound it first (see
    :func:`labelled_sample`).  Rows whose label is null are ignored.  When a class is missing
    there is nothing to compare, and the ranker accepts every text.
    """
    bound_batches(labelled.sparkSession)
    features = F.pandas_udf(lambda ts: pd.Series([text_features(t).tolist() for t in ts]), "array<double>")
    rows = (
        labelled.where(F.col(preferred).isin(0, 1))
        .select(features(text).alias("x"), F.col(preferred).cast("int").alias("y")).toPandas()
    )
    width = len(text_features(None))
    better, worse = (np.array(rows.x[rows.y == y].tolist()).reshape(-1, width) for y in (1, 0))
    if not len(better) or not len(worse):
        return QualityRanker((0.0,) * width, 0.0)
    spread = np.vstack([better, worse]).std(axis=0)
    scale = np.where(spread > 1e-9, 1 / np.maximum(spread, 1e-9), 0)
    draw = np.random.default_rng(seed)
    difference = (better[draw.integers(len(better), size=pairs)] - worse[draw.integers(len(worse), size=pairs)]) * scale
    weights = np.zeros(width)
    for _ in range(steps):  # Newton's method on the logistic loss of "better beats worse"
        lost = 1 / (1 + np.exp(np.clip(difference @ weights, -500, 500)))
        gradient = -(difference * lost[:, None]).mean(axis=0) + l2 * weights
        curvature = (difference * (lost * (1 - lost))[:, None]).T @ difference / pairs + l2 * np.eye(width)
        step = np.linalg.solve(curvature, gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    weights *= scale
    strengths = np.sort(np.concatenate([better @ weights, worse @ weights]))
    return QualityRanker(tuple(weights), float(strengths[len(worse) - 1 : len(worse) + 1].mean()))


def labelled_sample(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
    preferred: str = "quality", most: int = 20_000,
) -> DataFrame:
    """At most ``most`` labelled texts outside the held-out fifth, chosen by a hash of their key.

    Only this sample is bounded, which also makes it safe to broadcast; scoring covers every row.
    """
    chosen = (
        labels.where(~held_out(F.col(key)) & F.col(preferred).isNotNull())
        .select(key, preferred).orderBy(F.xxhash64(key), key).limit(most)
    )
    return documents.select(key, text).join(F.broadcast(chosen), key).select(text, preferred)


def held_out(key: Column) -> Column:
    """The fifth of the documents that is never learned from: CRC-32 of the key's text, modulo 5."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_documents(documents: DataFrame, ranker: QualityRanker, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key, whether it was held out, its score, and 1 where the score accepts it.

    One row out for each row in, repeated rows and null keys included; a null text counts as empty.
    """
    bound_batches(documents.sparkSession)
    return documents.select(
        F.col(key), held_out(F.col(key)).alias("held_out"), ranker.score_column(F.col(text)).alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD_SCORE).cast("int"))
