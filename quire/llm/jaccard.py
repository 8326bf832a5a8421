"""Documents whose word n-gram sets nearly agree, grouped exactly without comparing all pairs.

Two sets that reach the wanted Jaccard similarity share one of their rarest members and are of similar
size, so documents meet in tiles, one per such member and band of sizes.  Within a tile hashed parity
bitmaps are compared first: their differing bits bound the overlap from above.  What passes is
checked by intersecting the sorted sets.  Tiles return links to one member each, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.batches import bound_batches, releasing
from quire.llm.components import smallest_reachable
from quire.llm.tiles import in_tiles, whole_tiles
from quire.session import materialize

_BITS = 512, 65_536  # shortest and longest bitmap
_random = np.random.default_rng(11)
_VALUES = _random.integers(1, 2**64, 256, np.uint64) | np.uint64(1)
_VALUES[65:91] = _VALUES[97:123]  # A-Z count as a-z
_VALUES[[9, 10, 11, 12, 13, 32]] = 0
_PLACES = _random.integers(1, 2**64, 1 << 16, np.uint64) | np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The distinct word n-grams of a text as sorted 64-bit codes, those with most letters first.

    Words are runs of anything but ASCII white space.  A text with fewer words than ``words`` has its
    whole sequence as one member; without words the set is empty.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    inside = np.concatenate([[False], _VALUES[data] != 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    data = data[starts[0] :]
    spans = np.diff(np.append(starts, starts[0] + len(data)))
    place = np.arange(len(data)) - np.repeat(starts - starts[0], spans)
    hashes = _mix(np.add.reduceat(_VALUES[data] * _PLACES[place & 0xFFFF], starts - starts[0]))
    width = min(words, len(starts))
    count = len(starts) - width + 1
    code = np.full(count, width, np.uint64)
    for i in range(width):
        code = _mix(code * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + count])
    letters = np.minimum(ends[width - 1 :] - starts[:count], 255).astype(np.uint64)
    # Long n-grams are rare: ordering by length keeps common ones out of the tiles.
    codes = np.sort(((np.uint64(255) - letters) << np.uint64(56)) | (code >> np.uint64(8)))
    return codes[np.concatenate([[True], codes[1:] != codes[:-1]])]


def parity_bitmap(codes: np.ndarray) -> bytes:
    """One bit per hash slot, set when an odd number of members fall into it; about one slot per member."""
    slots = min(max(1 << len(codes).bit_length(), _BITS[0]), _BITS[1])
    return np.packbits((np.bincount((codes & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1).astype(np.uint8)).tobytes()


def link_similar(
    sizes: np.ndarray, bitmaps: np.ndarray, percent: int,
    overlap: Callable[[int, np.ndarray], np.ndarray] | None = None,
) -> np.ndarray:
    """Label each document of a tile with the first one it is connected to by similar pairs.

    Without ``overlap`` a pair counts as similar when the bitmaps allow it; ``overlap(i, others)``
    gives the true intersection sizes.  A document already connected is not compared again.
    """
    order = np.argsort(sizes, kind="stable")
    sizes, bitmaps = sizes[order].astype(np.int64), bitmaps[order]
    labels = np.full(len(sizes), -1)
    open_ = np.arange(len(sizes))
    while len(open_):
        root, open_ = open_[0], open_[1:]
        labels[root] = root
        reached = [root]
        while reached and len(open_):
            i = reached.pop()
            low, high = np.searchsorted(sizes[open_], [-(-sizes[i] * percent // 100), sizes[i] * 100 // percent + 1])
            band = open_[low:high]
            if not len(band):
                continue
            different = np.bitwise_count(bitmaps[band] ^ bitmaps[i]).sum(axis=1, dtype=np.int64)
            common = (sizes[band] + sizes[i] - different) // 2
            near = common * (100 + percent) >= percent * (sizes[band] + sizes[i])
            if overlap and near.any():
                at = np.flatnonzero(near)
                common = overlap(order[i], order[band[at]])
                near[at] = common * (100 + percent) >= percent * (sizes[band[at]] + sizes[i])
            found = band[near]
            if len(found):
                labels[found] = root
                reached.extend(found)
                open_ = np.concatenate([open_[:low], band[~near], open_[high:]])
    out = np.empty(len(sizes), np.int64)
    out[order] = order[labels]
    return out


def _overlaps(sets: list[np.ndarray]) -> Callable[[int, np.ndarray], np.ndarray]:
    """A function of one set and others that returns their exact intersection sizes.

    Sorting all members once numbers them; a set is then intersected by looking its marks up.
    """
    sizes = np.array([len(codes) for codes in sets])
    ends = np.cumsum(sizes)
    begins = ends - sizes
    members, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(members), bool)

    def overlap(i: int, others: np.ndarray) -> np.ndarray:
        own = numbers[begins[i] : ends[i]]
        marked[own] = True
        if 2 * len(others) > len(sets):
            common = np.add.reduceat(marked[numbers], begins, dtype=np.int64)[others]
        else:
            hits = marked[np.concatenate([numbers[begins[j] : ends[j]] for j in others])]
            common = np.add.reduceat(hits, np.append(0, np.cumsum(sizes[others])[:-1]), dtype=np.int64)
        marked[own] = False
        return common

    return overlap


def _bitmaps(column: pd.Series) -> np.ndarray:
    """Bitmaps as rows of one width: longer ones are folded to the shortest, which keeps their parities."""
    width = min(map(len, column)) // 8
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(bits, np.uint64).reshape(-1, width)) for bits in column])


def _tile_links(frames: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """Links ``(a, b)`` within tiles: exact where the rows have ``codes``, otherwise all that bitmaps allow."""
    for rows, begins in whole_tiles(frames):
        docs, sizes = rows.doc.to_numpy(), rows.n.to_numpy()
        linked = np.arange(len(rows))
        for begin, end in zip(begins, [*begins[1:], len(rows)]):
            overlap = _overlaps([np.frombuffer(c, np.uint64) for c in rows.codes[begin:end]]) if "codes" in rows else None
            linked[begin:end] = begin + link_similar(sizes[begin:end], _bitmaps(rows.bits[begin:end]), percent, overlap)
        moved = linked != np.arange(len(rows))
        yield pd.DataFrame({"a": docs[moved], "b": docs[linked[moved]]}).drop_duplicates()


def similar_documents(
    documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80,
) -> DataFrame:
    """Each document's number of distinct word n-grams and its group of near duplicates.

    Two documents link when their Jaccard similarity is ``percent`` / 100 or more; ``component_id`` is
    the smallest key reachable over links, the document's own included.  One row out per row in: null and
    empty texts link with nothing, equal texts share a component, and a null key has a null component.
    Texts that share a key count as linked.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                codes = shingle_set(body.as_py(), words)
                rare = codes[: len(codes) - -(-len(codes) * percent // 100) + 1].view(np.int64)
                same = hashlib.blake2b(codes.tobytes(), digest_size=16).digest()
                out.append((doc, len(codes), same, rare, parity_bitmap(codes)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), described.types)], described.names
            ) if out else pa.RecordBatch.from_pylist([], described)

    described = pa.schema([
        ("doc", pa.int64()), ("n", pa.int64()), ("same", pa.binary()), ("rare", pa.list_(pa.int64())), ("bits", pa.binary()),
    ])
    bound_batches(documents.sparkSession)
    texts = documents.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("body"))
    sets = materialize(texts.mapInArrow(lambda batches: releasing(describe(batches)), "doc long, n long, same binary, rare array<long>, bits binary"))
    # Equal sets are one document from here on.
    groups = sets.where("n > 0 and doc is not null").groupBy("same").agg(F.min("doc").alias("first"))
    unique = sets.join(groups, (sets.same == groups.same) & (sets.doc == groups["first"]), "left_semi").dropDuplicates(["same"])

    # Similar sets lie in the same band of sizes or in neighbouring ones; the bands are a little wider than needed.
    band = F.floor(F.log("n") / -log(percent / 100 * 0.999))
    # Partitioned once: counting the members and filtering by the counts read the same exchange.
    meeting = (
        unique.select("doc", F.explode("rare").alias("member"), F.array(band, band + 1).alias("bands"))
        .select("doc", "member", F.explode("bands").alias("band"))
        .select("doc", F.xxhash64("member", "band").alias("member")).repartition("member")
    )
    shared = meeting.groupBy("member").agg(F.count("*").alias("n")).where("n > 1").select("member")
    meeting = materialize(meeting.join(shared, "member"))
    # Members that bring the same documents together are needed once.
    companies = meeting.groupBy("member").agg(F.bit_xor(F.xxhash64("doc")).alias("company"), F.count("*").alias("n"))
    meeting = meeting.join(companies.groupBy("company", "n").agg(F.min("member").alias("member")).select("member"), "member")
    tiles = in_tiles(meeting, "member").join(unique.select("doc", "n", "bits"), "doc")

    # Each document lands in one crowd of possible duplicates, so its set travels once.
    crowds = smallest_reachable(
        tiles.select("tile", "doc", "n", "bits").repartition("tile").sortWithinPartitions("tile")
        .mapInPandas(lambda frames: releasing(_tile_links(frames, percent)), "a long, b long")
    )
    placed = in_tiles(crowds, "component", "node").groupBy(F.col("node").alias("doc")).agg(F.collect_list("tile").alias("tiles"))

    def members(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            codes = [shingle_set(body, words) for body in frame.body]
            yield pd.DataFrame({
                "doc": frame.doc, "tile": frame.tiles, "n": [len(c) for c in codes],
                "bits": [parity_bitmap(c) for c in codes], "codes": [c.tobytes() for c in codes],
            })

    links = (
        texts.join(placed, "doc").select("doc", "body", "tiles")
        .mapInPandas(members, "doc long, tile array<long>, n long, bits binary, codes binary")
        .withColumn("tile", F.explode("tile")).repartition("tile").sortWithinPartitions("tile")
        .mapInPandas(lambda frames: releasing(_tile_links(frames, percent)), "a long, b long")
    )
    reached = smallest_reachable(links)
    component = groups.join(reached, groups["first"] == reached.node, "left").select(
        "same", F.coalesce("component", "first").alias("component_id")
    )
    return sets.join(component, "same", "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("doc").isNotNull(), F.coalesce("component_id", "doc")).alias("component_id"),
    )
