"""Packing token sequences by reciprocal-capacity classes (harmonic packing).

A piece of length ``l`` belongs to the class of lengths that fit a sequence of capacity ``C``
exactly ``k`` times, with ``k`` a power of two.  Every class fills its own sequences with
``k`` pieces each, so tasks pack independently, in one pass, with a bounded buffer.  Documents
are cut so that all pieces but a short last one are exactly ``C / k`` long and waste nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.batches import bound_batches, releasing
from quire.llm.tokens import default_vocabulary, encoder

END_OF_DOCUMENT = 1
_SHORTEST_CUT = 16
_OUTPUT = (
    "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, sequence_length long"
)


def cut(tokens: int, capacity: int) -> Iterator[int]:
    """Piece lengths of a document: whole sequences, then halves, quarters and so on, then the rest."""
    size = capacity
    while tokens:
        while size > tokens and size > _SHORTEST_CUT:
            size //= 2
        piece = min(size, tokens)
        yield piece
        tokens -= piece


def fill(pieces: Iterable[tuple], capacity: int) -> Iterator[list[tuple]]:
    """Group pieces ``(length, ...)`` into sequences of at most ``capacity`` tokens.

    Full groups leave at once.  What the classes hold at the end, less than one sequence each,
    is laid together from long to short, so only the last sequence is partly empty.
    """
    waiting: dict[int, list[tuple]] = defaultdict(list)
    for piece in pieces:
        slot = capacity
        while slot // 2 >= max(piece[0], _SHORTEST_CUT):
            slot //= 2
        waiting[slot].append(piece)
        if len(waiting[slot]) == capacity // slot:
            yield waiting.pop(slot)
    rest: list[tuple] = []
    room = capacity
    for piece in sorted((p for group in waiting.values() for p in group), key=lambda p: -p[0]):
        if piece[0] > room:
            yield rest
            rest, room = [], capacity
        rest.append(piece)
        room -= piece[0]
    if rest:
        yield rest


def pack_documents(
    documents: DataFrame, key: str = "doc_id", text: str = "text",
    capacity: int = 2048, vocabulary: str | None = None,
) -> DataFrame:
    """Tokenise every whole text and place its pieces in sequences of at most ``capacity`` tokens.

    ``capacity`` is a power of two, 16 or more.  One row per piece: the key, ``start`` (tokens of
    its document before it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``
    with the end-of-document id, ``sequence_id``, ``offset`` within the sequence, and
    ``sequence_length``: ``capacity`` after padding, or the tokens held where they are a power of two.

    A null or empty text is its end-of-document id alone.  Repeated rows and null keys are packed
    like any others; other columns are ignored.
    """
    if capacity < _SHORTEST_CUT or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two, 16 or more")
    bound_batches(documents.sparkSession)
    source = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = f"key {source.schema['key'].dataType.simpleString()}, {_OUTPUT}"
    names = ["key", *(part.split()[0] for part in _OUTPUT.split(", "))]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary or default_vocabulary())
        end = END_OF_DOCUMENT.to_bytes(4, "little")
        key_type = None

        def pieces() -> Iterator[tuple]:
            nonlocal key_type
            for batch in batches:
                key_type = batch.schema.field(0).type
                for name, ids in zip(batch.column(0).to_pylist(), words.encode(batch.column(1))):
                    ids = ids.tobytes() + end
                    total, start = len(ids) // 4, 0
                    for length in cut(total, capacity):
                        yield length, name, start, ids[4 * start : 4 * (start + length)], total
                        start += length

        # Task numbers keep sequence ids apart without any exchange between tasks.
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        held = 0
        for group in fill(pieces(), capacity):
            tokens, offset = sum(piece[0] for piece in group), 0
            padded = tokens if tokens & (tokens - 1) == 0 else capacity
            for length, name, start, ids, total in group:
                rows.append((name, start, length, ids, total, sequence, offset, padded))
                offset += length
            sequence += 1
            held += tokens
            if held >= 1_000_000:
                yield _batch(rows, names, key_type)
                rows, held = [], 0
        if rows:
            yield _batch(rows, names, key_type)

    return source.mapInArrow(lambda batches: releasing(pack(batches)), schema).withColumnRenamed("key", key)


def _batch(rows: list[tuple], names: list[str], key_type: pa.DataType) -> pa.RecordBatch:
    types = [key_type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
