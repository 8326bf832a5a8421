"""Removal of long passages that repeat across or within documents, found in suffix order.

Only passages that share a rare landmark can be equal: every ``min_bytes`` window is filed
under the smallest hash of its shorter byte grams.  Neighbouring windows with one landmark form a
run, and runs whose landmark occurs once drop out before any text moves.  The remaining runs meet by
landmark.  There, suffixes are put in order by prefix doubling up to ``min_bytes``; the previous and
next smaller text positions within an equal prefix say whether a passage occurs earlier or later.
Landmarks with too much text for one task are split further, by a hash of every window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.batches import bound_batches, release_memory, releasing
from quire.session import materialize

MIN_BYTES = 400
_CHUNK = 1 << 19
_POSITION = np.uint64((1 << 20) - 1)
_BASE = 0x9E3779B97F4A7C15
_SORTED_BYTES = 2_000_000  # sorting takes some 50 times this memory
_LANDMARK_BYTES = 4_000_000  # a landmark with more text is not sorted in one task


@lru_cache(maxsize=1)
def _hash_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte value, and the powers of the hash base and of its inverse."""
    values = np.random.default_rng(5).integers(0, 2**64, 256, np.uint64)
    powers = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(_CHUNK + (1 << 16), base, np.uint64)
        steps[0] = 1
        powers.append(np.cumprod(steps, dtype=np.uint64))
    return values, *powers


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours: running minima of blocks from both ends."""
    blocks = np.full(-(-len(values) // width) * width, ~np.uint64(0), np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


def landmark_runs(raw: bytes, min_bytes: int = MIN_BYTES) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of window starts that share a landmark: landmark, first start, number of starts, and
    whether the landmark occurs more than once inside the run, as in periodic text."""
    gram = max(min_bytes // 4, 1)
    values, powers, inverse = _hash_tables()
    for begin in range(0, len(raw) - min_bytes + 1, _CHUNK):
        part = np.frombuffer(raw, np.uint8)[begin : begin + _CHUNK + min_bytes - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * powers[: len(part)], out=sums[1:])
        grams = (sums[gram:] - sums[:-gram]) * inverse[: len(part) - gram + 1]
        grams ^= grams >> np.uint64(31)
        grams *= np.uint64(0xBF58476D1CE4E5B9)
        placed = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
        smallest = _sliding_minimum(placed, min_bytes - gram + 1)
        moved = np.concatenate([[0], np.flatnonzero(smallest[1:] != smallest[:-1]) + 1])
        landmark = grams[smallest[moved] & _POSITION]
        new = np.flatnonzero(np.concatenate([[True], landmark[1:] != landmark[:-1]]))
        starts = moved[new]
        counts = np.diff(np.append(starts, len(smallest)))
        yield landmark[new].view(np.int64), starts + begin, counts, np.diff(np.append(new, len(moved))) > 1


def matches(segments: list[bytes], min_bytes: int = MIN_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """For each byte position of the joined segments: does the ``min_bytes`` string there also start
    at a smaller position, and at a larger one?  Strings that run over a segment's end are left out."""
    data = np.frombuffer(b"".join(segments), np.uint8)
    sizes = np.array([len(s) for s in segments])
    starts = np.concatenate([np.arange(a, a + n - min_bytes + 1) for a, n in zip(np.cumsum(sizes) - sizes, sizes)])
    # Ranks of all suffixes by their first 1, 2, 4, ... bytes; the last step overlaps to end at min_bytes.
    rank, reach = data.astype(np.uint64), 1
    while reach < 8 and 2 * reach <= min_bytes:  # up to eight bytes are their own rank
        rank = np.append((rank[:-reach] << np.uint64(8 * reach)) | rank[reach:], np.zeros(reach, np.uint64))
        reach *= 2
    if reach < min_bytes:
        rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
    while reach < min_bytes:
        step = min(reach, min_bytes - reach)
        at = np.arange(len(data) - step) if reach + step < min_bytes else starts
        pair = (rank[at] << np.uint64(32)) | rank[at + step]
        reach += step
        rank = np.unique(pair, return_inverse=True)[1].astype(np.uint64)
        if reach < min_bytes:
            rank = np.append(rank, np.zeros(step, np.uint64))
    if len(rank) == len(data):
        rank = rank[starts]
    order = np.argsort(rank, kind="stable")  # suffix order; equal prefixes stay in text order
    same = rank[order][1:] == rank[order][:-1]
    earlier, later = np.zeros(len(data), bool), np.zeros(len(data), bool)
    earlier[starts[order[1:][same]]] = True
    later[starts[order[:-1][same]]] = True
    return earlier, later


def _spans(starts: np.ndarray, min_bytes: int) -> Iterator[tuple[int, int]]:
    """Byte spans covered by windows at these sorted starts."""
    if len(starts):
        cuts = np.flatnonzero(np.diff(starts) > min_bytes) + 1
        for group in np.split(starts, cuts):
            yield int(group[0]), int(group[-1]) + min_bytes


def _compare(rows: pd.DataFrame, keep_first: bool, min_bytes: int) -> pd.DataFrame:
    """Spans to remove from segments that may share passages, given in document order."""
    out = []
    whole = rows.duplicated(["landmark", "segment"], keep="first" if keep_first else False)
    for row in rows[whole].itertuples():
        out.append((row.doc, row.start, row.start + len(row.segment)))
    rest = rows[~rows.duplicated(["landmark", "segment"])]
    earlier, later = matches(rest.segment.tolist(), min_bytes)
    hit = earlier if keep_first else earlier | later
    place = 0
    for row in rest.itertuples():
        for a, b in _spans(np.flatnonzero(hit[place : place + len(row.segment)]), min_bytes):
            out.append((row.doc, row.start + a, row.start + b))
        place += len(row.segment)
    return pd.DataFrame(out, columns=["doc", "begin", "end"])


def _repeated_windows(segments: DataFrame, min_bytes: int, keep_first: bool) -> DataFrame:
    """Spans to remove from segments of any number, found by counting the hashes of their windows.

    Of equal segments only the first is split into windows.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, start, segment in zip(*(batch.column(i).to_pylist() for i in range(3))):
                count = len(segment) - min_bytes + 1
                names = b"".join(blake2b(segment[i : i + min_bytes], digest_size=16).digest() for i in range(count))
                high, low = np.frombuffer(names, np.int64).reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (high.copy(), low.copy(), np.full(count, doc), np.arange(start, start + count))],
                    ["high", "low", "doc", "begin"],
                )

    segments = materialize(segments)
    distinct = materialize(segments.groupBy("segment").agg(F.count("*").alias("n"), F.min(F.struct("doc", "start")).alias("first")))
    whole = (
        segments.join(distinct.where("n > 1"), "segment")
        .where(F.lit(not keep_first) | (F.struct("doc", "start") != F.col("first")))
        .select("doc", F.col("start").alias("begin"), (F.col("start") + F.length("segment")).alias("end"))
    )
    found = materialize(distinct.select("first.doc", "first.start", "segment").mapInArrow(
        windows, "high long, low long, doc long, begin long"
    ))
    firsts = found.groupBy("high", "low").agg(F.count("*").alias("n"), F.min(F.struct("doc", "begin")).alias("first")).where("n > 1")
    repeated = found.join(firsts, ["high", "low"]).where(F.lit(not keep_first) | (F.struct("doc", "begin") != F.col("first")))
    return whole.union(repeated.select("doc", "begin", (F.col("begin") + min_bytes).alias("end")))


def repeated_spans(texts: DataFrame, min_bytes: int, keep_first: bool) -> DataFrame:
    """Disjoint byte spans ``(doc, begin, end)`` to remove from distinct texts ``(doc, raw)``.

    ``doc`` orders the texts.  Texts that equal each other must have been reduced to one.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (np.full(len(run[0]), doc), *run)
                for doc, raw in zip(batch.column(0).to_numpy(), batch.column(1))
                for run in landmark_runs(raw.as_py(), min_bytes)
            ]
            if found:
                doc, landmark, start, count, again = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (doc, landmark, start, count.astype(np.int32), again)],
                    ["doc", "landmark", "start", "count", "again"],
                )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [
                (run["landmark"], doc, run["start"], raw[run["start"] : run["start"] + run["count"] + min_bytes - 1])
                for doc, raw, found in zip(*(batch.column(i).to_pylist() for i in range(3)))
                for run in found
            ]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("landmark", "doc", "start", "segment"), row)) for row in out],
                pa.schema([("landmark", pa.int64()), ("doc", pa.int64()), ("start", pa.int64()), ("segment", pa.binary())]),
            )

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by landmark; work starts at the next landmark once enough have gathered."""
        held: list[pd.DataFrame] = []
        size = 0
        for frame in frames:
            new = frame.landmark.ne(frame.landmark.shift()).to_numpy(copy=True)
            new[0] = bool(held) and held[-1].landmark.iloc[-1] != frame.landmark.iloc[0]
            begin = 0
            ends = size + frame.segment.str.len().cumsum().to_numpy()
            for i in np.flatnonzero(new):
                if i and ends[i - 1] >= _SORTED_BYTES or not i and size >= _SORTED_BYTES:
                    yield _compare(pd.concat([*held, frame[begin:i]], ignore_index=True), keep_first, min_bytes)
                    ends -= ends[i - 1] if i else size
                    held, begin = [], i
            held.append(frame[begin:])
            size = ends[-1]
        if held:
            yield _compare(pd.concat(held, ignore_index=True), keep_first, min_bytes)

    found = materialize(texts.where(F.length("raw") >= min_bytes).mapInArrow(
        lambda batches: releasing(runs(batches)), "doc long, landmark long, start long, count int, again boolean"
    ))
    shared = found.groupBy("landmark").agg(
        F.count("*").alias("n"), F.max("again").alias("again"), F.sum(F.col("count") + (min_bytes - 1)).alias("size")
    ).where("n > 1 or again")

    def segments(landmarks: DataFrame) -> DataFrame:
        candidates = (
            found.drop("again").join(landmarks.select("landmark"), "landmark")
            .groupBy("doc").agg(F.collect_list(F.struct("landmark", "start", "count")).alias("runs"))
        )
        return texts.join(candidates, "doc").select("doc", "raw", "runs").mapInArrow(
            cut, "landmark long, doc long, start long, segment binary"
        )

    spans = (
        segments(shared.where(F.col("size") <= _LANDMARK_BYTES)).repartition("landmark")
        .sortWithinPartitions("landmark", "doc", "start").mapInPandas(
            lambda frames: releasing(compare(frames)), "doc long, begin long, end long"
        )
    )
    large = materialize(shared.where(F.col("size") > _LANDMARK_BYTES))
    if not large.isEmpty():
        spans = spans.union(_repeated_windows(segments(F.broadcast(large)), min_bytes, keep_first))
    ordered = Window.partitionBy("doc").orderBy("begin", "end")
    before = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("fresh", F.coalesce(F.col("begin") > before, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("fresh").over(ordered))
        .groupBy("doc", "span").agg(F.min("begin").alias("begin"), F.max("end").alias("end")).drop("span")
    )


def _without(raw: pd.Series, spans: pd.Series, whole_characters: bool) -> pd.Series:
    def kept(data, removed):
        if data is None:
            return None
        place, out = 0, []
        for span in removed:
            out.append(data[place : span["begin"]])
            place = span["end"]
        out.append(data[place:])
        if whole_characters:
            out = [part.decode("utf-8", "ignore").encode() for part in out]
        return b"".join(out)

    cut = pd.Series([kept(*pair) for pair in zip(raw, spans)], dtype=object)
    release_memory()
    return cut


def remove_repeats(
    documents: DataFrame, key: str = "doc_id", text: str = "text", min_bytes: int = MIN_BYTES, keep: str = "first",
    whole_characters: bool = False,
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` string that occurs elsewhere in the input.

    With ``keep="first"`` the earliest occurrence (by key, then position) stays; with ``keep="none"``
    all occurrences go.  Texts are compared as UTF-8 bytes and matches never cross documents.  All rows
    and columns come back, with ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans`` added or replaced.
    With ``whole_characters`` the rest of a character that a cut went through goes too, so ``kept`` is text again;
    the counts leave those bytes out.

    ``key`` is an integer that numbers the rows; of rows with one key and one text the first stands for
    all.  A null text counts as empty.  Rows with a null key keep their text.
    """
    if keep not in ("first", "none"):
        raise ValueError("keep must be 'first' or 'none'")
    bound_batches(documents.sparkSession)
    added = ("kept", "n_bytes", "n_removed", "n_spans")
    own = F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row")
    rows = documents.select(own, F.col(key).alias("doc"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("raw"))
    narrow = rows.where(F.col("doc").isNotNull() & (F.length("raw") >= min_bytes)).select("doc", F.sha2("raw", 256).alias("digest"))
    first = narrow.groupBy("digest").agg(F.min("doc").alias("first"), F.count("*").alias("copies"))
    copied = materialize(first.where("copies > 1"))
    copies = narrow.join(copied, "digest").where(F.lit(keep == "none") | (F.col("doc") != F.col("first"))).select("doc").distinct()
    extra = narrow.join(copied, "digest").where("doc != first").select("doc").distinct()
    spans = repeated_spans(rows.select("doc", "raw").where("doc is not null").join(extra, "doc", "left_anti"), min_bytes, keep == "first")
    removed = (
        spans.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans"))
        .join(copies.withColumn("copy", F.lit(True)), "doc", "full")
    )
    joined = rows.join(removed, "doc", "left")

    def without(raw: pd.Series, spans: pd.Series) -> pd.Series:
        return _without(raw, spans, whole_characters)

    cut = F.coalesce(F.pandas_udf(without, "binary")(F.when(F.col("spans").isNotNull() & F.col("copy").isNull(), F.col("raw")), "spans"), "raw")
    size = F.length("raw").cast("long")
    taken = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["begin"])
    return joined.select(
        *(F.col(f"row.`{c}`") for c in documents.columns if c not in added),
        F.when(F.col("copy"), F.lit("").cast("binary")).otherwise(cut).alias("kept"),
        size.alias("n_bytes"),
        F.when(F.col("copy"), size).otherwise(F.coalesce(taken, F.lit(0))).alias("n_removed"),
        F.when(F.col("copy"), 1).otherwise(F.greatest(F.size("spans"), F.lit(0))).cast("long").alias("n_spans"),
    )
