"""Removal of lines that repeat an earlier line, exactly or within a few edits.

A line that needs at most ``edits`` edits to become another shares one of that line's ``edits + 1``
segments with it, at a place that their lengths narrow down.  Lines meet by those segments.  Parity bitmaps
of character trigrams rule out most pairs, and banded bit-parallel edit distance decides the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.tiles import in_tiles, whole_tiles
from quire.session import materialize

_BITS = 512
_CELLS = 2_000_000


def segment_keys(line: Column, edits: int) -> Column:
    """Hashes of the substrings by which a line finds lines of its own length or up to ``edits`` shorter."""
    parts = edits + 1
    keys = []
    for shorter in range(parts):
        size = F.length(line) - shorter
        base, longer = F.floor(size / parts), size % parts  # the last segments take the remainder
        for i in range(parts):
            width = base + F.when(longer >= parts - i, 1).otherwise(0)
            start = base * i + F.greatest(longer - (parts - i), F.lit(0))
            # Edits before and after the segment bound how far it can have moved.
            low, high = max(-i, shorter - (edits - i)), min(i, shorter + (edits - i))
            keys += [
                F.xxhash64(F.lit(i), size, F.substring(line, (start + shift + 1).cast("int"), width.cast("int")))
                for shift in range(low, high + 1)
            ]
    return F.array(*keys)


def within_edits(longer: list[np.ndarray], shorter: list[np.ndarray], edits: int) -> np.ndarray:
    """For each pair of code point arrays: is their edit distance at most ``edits`` (31 or less)?

    Only the diagonals within ``edits`` of the main one are kept, as bits of one machine word per pair; all
    pairs advance together, one character of the shorter text at a time.
    """
    count = len(longer)
    sizes, ends = np.array([len(x) for x in longer]), np.array([len(x) for x in shorter])
    rows = np.full((count, sizes.max(initial=0) + 2 * edits + 1), -1, np.int64)
    columns = np.full((count, ends.max(initial=0)), -2, np.int64)
    for i in range(count):
        rows[i, edits : edits + sizes[i]] = longer[i]
        columns[i, : ends[i]] = shorter[i]
    one, width = np.uint64(1), 2 * edits + 1
    band = np.uint64((1 << width) - 1)
    places = one << np.arange(width, dtype=np.uint64)
    goal = (edits + sizes - ends).astype(np.uint64)  # the diagonal that ends in the last cell
    distance = sizes - ends
    # Bit b of column j is row j - edits + b; rows above the first have no difference to their upper neighbour.
    up = np.full(count, band & ~np.uint64((1 << edits) - 1), np.uint64)
    down = np.zeros(count, np.uint64)
    for j in range(columns.shape[1]):
        equal = ((rows[:, j : j + width] == columns[:, j, None]) * places).sum(axis=1, dtype=np.uint64)
        level = ((((equal & up) + up) ^ up) | equal | down) & band
        right, left = down | (~(level | up) & band), level & up
        distance += (j < ends) & ((level >> goal) & one == 0)
        below = level >> one
        up, down = (left | ~(below | right)) & band, below & right
    return distance <= edits


def _trigram_bitmap(points: np.ndarray) -> np.ndarray:
    codes = (points[2:] * 31 + points[1:-1]) * 37 + points[:-2]
    return np.packbits((np.bincount(codes % 509, minlength=_BITS) & 1).astype(np.uint8)).view(np.uint64)


def _nearly_repeated(lines: list[str], begins: np.ndarray, edits: int) -> np.ndarray:
    """For each line the first earlier one within ``edits`` in its tile, or -1; tiles hold lines in document order."""
    points = [np.frombuffer(line.encode("utf-32-le", "replace"), np.uint32).astype(np.int64) for line in lines]
    sizes = np.array([len(p) for p in points])
    bitmaps = np.stack([_trigram_bitmap(p) for p in points])
    found = np.full(len(lines), -1)

    def partners(i: int, begin: int) -> Iterator[int]:
        """Earlier lines of the tile that sizes and bitmaps leave possible: an edit changes six trigrams at most."""
        different = np.bitwise_count(bitmaps[begin:i] ^ bitmaps[i]).sum(axis=1, dtype=np.int64)
        yield from (begin + np.flatnonzero((different <= 6 * edits) & (abs(sizes[begin:i] - sizes[i]) <= edits))).tolist()

    waiting = [(i, partners(i, begin)) for begin, end in zip(begins, [*begins[1:], len(lines)]) for i in range(begin + 1, end)]
    while waiting:  # most lines are settled by their first partner
        pairs = [(i, j, more) for i, more in waiting if (j := next(more, None)) is not None]
        pairs.sort(key=lambda pair: sizes[pair[0]])
        waiting, begin = [], 0
        while begin < len(pairs):
            end = begin + 1
            while end < len(pairs) and (end + 1 - begin) * sizes[pairs[end][0]] < _CELLS:
                end += 1
            both = [sorted((points[i], points[j]), key=len) for i, j, _ in pairs[begin:end]]
            near = within_edits([b for _, b in both], [a for a, _ in both], edits)
            for (i, j, more), hit in zip(pairs[begin:end], near):
                if hit:
                    found[i] = j
                else:
                    waiting.append((i, more))
            begin = end
    return found


def remove_repeated_lines(
    documents: DataFrame, key: str = "doc_id", text: str = "text", edits: int = 2, min_chars: int = 20,
    largest_share: float = 1.0,
) -> DataFrame:
    """All rows and columns of ``documents``, whatever their names, with repeated lines taken out of ``text``.

    A line goes when an earlier line (by key, then place) equals it, or comes within ``edits`` edits and
    both have ``min_chars`` characters or more.  Added columns ``n_lines`` and ``n_removed`` replace any of those names.

    A document is left whole if lines first seen in one and the same earlier document make up more than
    ``largest_share`` of both texts: it is a copy, for document-level deduplication to judge.

    Blank lines stay and match nothing.  Null texts stay null, with no lines; a text that loses all lines becomes
    empty.  Rows with a null key are left as they are.  Rows that repeat a key count as copies of one
    document: they lose the same lines.
    """
    rows = documents.drop("n_lines", "n_removed").repartition(key)
    split = F.split(F.col(text), "\n")
    lines = documents.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.length(text).alias("total"), F.posexplode(split).alias("place", "line"))
    lines = lines.where(F.trim("line") != "")
    sizes = ["size", "total"] if largest_share < 1 else []
    places = materialize(lines.withColumn("size", F.length("line")).select(
        "doc", "place", F.xxhash64("line").alias("name"), F.crc32("line").alias("check"), *sizes
    ))
    firsts = places.groupBy("name", "check").agg(F.min(F.struct("doc", "place", *sizes[1:])).alias("first"))

    # Partitioned once: counting the lines of a segment and filtering by the counts read the same exchange.
    keyed = (
        lines.where(F.length("line") >= min_chars)
        .select(F.xxhash64("line").alias("name"), F.explode(F.array_distinct(segment_keys(F.col("line"), edits))).alias("segment"))
        .repartition("segment")
    )
    shared = keyed.groupBy("segment").agg(F.min("name").alias("a"), F.max("name").alias("b")).where("a < b").select("segment")
    meeting = materialize(keyed.join(shared, "segment").distinct())
    # Segments that bring the same lines together are needed once.
    crowds = meeting.groupBy("segment").agg(F.bit_xor(F.xxhash64("name")).alias("crowd"), F.count("*").alias("n"))
    meeting = meeting.join(crowds.groupBy("crowd", "n").agg(F.min("segment").alias("segment")).select("segment"), "segment")
    placed = materialize(
        in_tiles(meeting, "segment", "name").select("name", "tile").distinct().join(firsts, "name")
        .groupBy("first", "name").agg(F.collect_list("tile").alias("tiles"))
        .groupBy(F.col("first.doc").alias("doc")).agg(F.collect_list(F.struct("first.place", "name", "tiles")).alias("wanted"))
    )

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tile, begins in whole_tiles(frames):
            partner = _nearly_repeated(tile.line.tolist(), begins, edits)
            hit = partner >= 0
            yield pd.DataFrame({"name": tile.name_.to_numpy()[hit], "source": tile.doc.to_numpy()[partner[hit]]})

    near = (
        rows.select(F.col(key).alias("doc"), split.alias("lines")).join(placed, "doc")
        .select("doc", "lines", F.explode("wanted").alias("w"))
        .select("doc", F.col("w.place").alias("place"), F.col("w.name").alias("name_"), F.get("lines", "w.place").alias("line"), F.explode("w.tiles").alias("tile"))
        .repartition("tile").sortWithinPartitions("tile", "doc", "place").select("tile", "name_", "line", "doc")
        .mapInPandas(compare, f"name long, source {documents.schema[key].dataType.simpleString()}")
        .groupBy("name").agg(F.min("source").alias("source")).withColumn("near", F.lit(True))
    )
    repeated = (
        places.join(firsts, ["name", "check"]).join(near, "name", "left")
        .where(F.col("near") | (F.struct("doc", "place") != F.struct("first.doc", "first.place")))
    )
    if largest_share < 1:
        source = F.when(F.col("first.doc") != F.col("doc"), F.col("first.doc")).otherwise(F.col("source"))
        copied = F.aggregate("lines", F.lit(0), lambda total, line: total + line["size"] + 1)
        removed = (
            repeated.groupBy("doc", source.alias("source")).agg(
                F.collect_set(F.struct("place", "size")).alias("lines"),
                F.max(F.when(F.col("first.doc") != F.col("doc"), F.col("first.total"))).alias("total"),
            )
            .groupBy("doc").agg(
                F.flatten(F.collect_list("lines.place")).alias("gone"),
                F.max(F.when(
                    (F.col("source") != F.col("doc")) & (copied > (F.coalesce("total", F.lit(0)) + 1) * largest_share), copied
                )).alias("copied"),
            )
            .withColumn("copied", F.coalesce("copied", F.lit(0)))
        )
    else:
        removed = repeated.groupBy("doc").agg(F.collect_set("place").alias("gone"), F.lit(0).alias("copied"))
    own = F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row")
    joined = rows.select(F.col(f"`{key}`").alias("own"), F.col(f"`{text}`").alias("body"), own).join(removed, F.col("own") == F.col("doc"), "left")
    gone = F.when(F.col("copied") <= (F.length("body") + 1) * largest_share, F.col("gone"))
    split = F.split("body", "\n")
    kept = F.array_join(F.filter(split, lambda _, i: ~F.array_contains("gone", i)), "\n")
    return joined.withColumn("gone", gone).select(
        *(F.when(F.col("gone").isNull(), F.col("body")).otherwise(kept).alias(c) if c == text else F.col(f"row.`{c}`") for c in rows.columns),
        F.greatest(F.size(split), F.lit(0)).alias("n_lines"), F.greatest(F.size("gone"), F.lit(0)).alias("n_removed"),
    )
