"""Distinct sampled segmentations of a text, drawn without replacement from its piece lattice.

Perturbing every segmentation's log-probability with Gumbel noise and taking the k largest draws k of them
without replacement.  The perturbed values need no list of segmentations: in order, they fall like the arrival times of one
process, whose rate is the probability still left, and each arrival is a draw from what is left.  All texts of a batch are
walked together, one piece of every word at a time.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count
from math import inf, log

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.batches import bound_batches, releasing

_SPACE = "▁"  # how the vocabulary writes the space before a word
_WORDS = re.compile(r" [^ \n]*|\n|[^ \n]+")  # no piece holds a line break, so lines are cut apart too
_BATCH_CHARS = 1 << 18


def default_model() -> str:
    """The 32,000-piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceLattice:
    """Segmentation lattices of words over a vocabulary with byte fallback.

    The vocabulary ranks its pieces; a piece's probability falls with its rank (Zipf's law).  ``smoothing``
    scales log-probabilities: 1 samples almost only the likeliest path, 0 all paths alike.
    """

    def __init__(self, model: str, smoothing: float = 0.3):
        vocabulary = sentencepiece.SentencePieceProcessor(model_file=model)
        size = vocabulary.get_piece_size()
        spelled, fallback, pieces = [b""] * size, [0] * 256, {}
        for i in range(size):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                fallback[int(piece[3:5], 16)] = i
                spelled[i] = bytes([int(piece[3:5], 16)])
            elif not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or _SPACE in piece[1:] or "\n" in piece):
                pieces[piece.replace(_SPACE, " ")] = i
                spelled[i] = piece.replace(_SPACE, " ").encode()
        self._size, self._fallback = size, np.array(fallback)
        self._weights = -smoothing * np.log(np.arange(1, size + 1))
        self._byte_weight = -smoothing * log(size)
        self._lengths = np.array([len(s) for s in spelled])
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._letters = np.frombuffer(b"".join(spelled), np.uint8)
        # A tree of the pieces' letters: where each letter leads from each node, or 0.
        self._longest = max(map(len, pieces))
        letters = sorted(set("".join(pieces)))
        self._letter = np.zeros(0x110000, np.int32)
        self._letter[[ord(letter) for letter in letters]] = np.arange(1, len(letters) + 1)
        self._span = len(letters) + 1
        nodes = {"": 0}
        for length in range(1, self._longest + 1):
            for start in sorted({piece[:length] for piece in pieces if len(piece) >= length}):
                nodes[start] = len(nodes)
        self._tree = np.zeros(len(nodes) * self._span, np.int32)
        for start, node in nodes.items():
            if start:
                self._tree[nodes[start[:-1]] * self._span + self._letter[ord(start[-1])]] = node
        self._piece = np.array([pieces.get(start, -1) for start in nodes])

    def _found(self, codes: np.ndarray, ends: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Every piece in the words, by length: its place, id and weight.  A letter without a piece has an id above all pieces'."""
        letters = self._letter[codes]
        place, node = np.arange(len(codes)), np.zeros(len(codes), np.int64)
        found = []
        for length in range(1, self._longest + 1):
            node = self._tree[node * self._span + letters[place + length - 1]].astype(np.int64)
            piece = self._piece[node]
            whole = np.flatnonzero(piece >= 0)
            found.append((place[whole], piece[whole], self._weights[piece[whole]]))
            if length == 1:
                other = np.flatnonzero(piece < 0)
                code = codes[other].astype(np.int64)
                lone = other, self._size + code, self._byte_weight * _n_bytes(code)
                found[0] = tuple(np.concatenate(columns) for columns in zip(found[0], lone))
            on = np.flatnonzero((node > 0) & (place + length < ends[place]))
            place, node = place[on], node[on]
        return found

    def steps(self, words: list[str]) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """The first node of every word, and the lattices.

        A node is a place in a word, and its steps lie side by side.  By node there are the first step and the number of paths to the
        word's end; by step the piece, the next node (-1: the end), the probability, and the sum of the node's probabilities so far.
        """
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        sizes = np.array([len(word) for word in words])
        ends = np.repeat(np.cumsum(sizes), sizes)
        found = self._found(codes, ends)
        # Nodes are numbered by their distance from the word's end, so that each distance is worked out at once, from the last.
        distance = ends - np.arange(len(codes))
        node = np.empty(len(codes) + 1, np.int64)
        node[np.argsort(distance.astype(np.uint16) if sizes.max() < 1 << 16 else distance, kind="stable")] = np.arange(len(codes))
        counts = np.zeros(len(codes), np.int64)
        for place, _, _ in found:
            counts[node[place]] += 1
        first = np.cumsum(counts) - counts
        free = first.copy()
        piece, after, weight = np.empty(counts.sum(), np.int64), np.empty(counts.sum(), np.int64), np.empty(counts.sum())
        for length in range(self._longest, 0, -1):
            place, pieces, weights = found[length - 1]
            step = free[node[place]]
            free[node[place]] += 1
            piece[step], weight[step] = pieces, weights
            after[step] = np.where(place + length == ends[place], -1, node[place + length])
        total, ways = np.zeros(len(codes) + 1), np.ones(len(codes) + 1)  # the last one stands for the end
        share = np.empty(len(weight))
        bounds = np.append(0, np.cumsum(np.bincount(distance)[1:]))
        with np.errstate(over="ignore"):
            for low, high in zip(bounds[:-1], bounds[1:]):
                begin, end = first[low], first[high] if high < len(first) else len(after)
                groups, ahead = first[low:high] - begin, after[begin:end]
                here = weight[begin:end]
                here += total[ahead]
                # A node's steps differ by a few pieces' weights at most, so any of them keeps the sum in range.
                here -= np.repeat(some := here[groups], counts[low:high])
                np.exp(here, out=share[begin:end])
                sums = np.add.reduceat(share[begin:end], groups)
                share[begin:end] /= np.repeat(sums, counts[low:high])
                total[low:high] = some + np.log(sums)
                ways[low:high] = np.add.reduceat(ways[ahead], groups)
        upto = np.cumsum(share)
        upto -= np.repeat(np.append(0.0, upto[first[1:] - 1]), counts)
        upto[first + counts - 1] = 2.0  # whatever rounding leaves belongs to the last step
        return node[np.cumsum(sizes) - sizes], (first, ways[:-1], piece, after, share, upto)

    def ids(self, pieces: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces, with letters that have none written as bytes, and where the texts that begin at ``starts`` begin then."""
        other = pieces >= self._size
        if not other.any():
            return pieces.astype(np.int32), starts
        lengths = np.ones(len(pieces), np.int64)
        lengths[other] = _n_bytes(pieces[other] - self._size)
        moved = np.cumsum(lengths) - lengths
        ids = np.repeat(pieces, lengths)
        spread = np.flatnonzero(np.repeat(other, lengths))
        code, size = ids[spread] - self._size, np.repeat(lengths, lengths)[spread]
        number = spread - np.repeat(moved, lengths)[spread]
        letter = code >> 6 * (size - 1 - number)
        lead = np.where(size == 1, 0, 0xF00 >> size & 0xFF)
        ids[spread] = self._fallback[np.where(number == 0, lead | letter, 0x80 | letter & 0x3F)]
        return ids.astype(np.int32), moved[starts]

    def spell(self, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of texts whose ids begin at ``starts``, without the space before each, and where each text begins and ends."""
        first, lengths = self._starts[ids], self._lengths[ids]
        first[starts] += 1
        lengths[starts] -= 1
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1]) + np.repeat(first - ends + lengths, lengths)
        return self._letters[places], np.append((ends - lengths)[starts], ends[-1])

    def decode(self, ids: list[int]) -> str:
        return self.spell(np.array(ids), np.array([0]))[0].tobytes().decode()


def _n_bytes(codes: np.ndarray) -> np.ndarray:
    """How many bytes UTF-8 takes for each code point."""
    return 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)


@lru_cache(maxsize=1)
def lattice(model: str) -> PieceLattice:
    return PieceLattice(model)


_STRIDE = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """SplitMix64: random bits that depend on ``x`` alone, so a text's draws don't depend on its batch."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(x: np.ndarray) -> np.ndarray:
    return (_mixed(x) >> np.uint64(11)) * 2.0**-53


def _walk(words: np.ndarray, keys: np.ndarray, tables: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """A random path through every word: the steps, word after word, and how many each word has."""
    first, _, _, after, _, upto = tables
    going, node, key = np.arange(len(words)), words, keys
    taken, counts = [], np.zeros(len(words), np.int64)
    while len(going):
        key = key + _STRIDE
        at = _uniform(key)
        step = first[node]
        late = np.flatnonzero(at >= upto[step])
        while len(late):
            step[late] += 1
            late = late[at[late] >= upto[step[late]]]
        taken.append((going, step))
        counts[going] += 1
        node = after[step]
        on = np.flatnonzero(node >= 0)
        going, node, key = going[on], node[on], key[on]
    place = np.cumsum(counts) - counts
    steps = np.empty(counts.sum(), np.int64)
    for i, (going, step) in enumerate(taken):
        steps[place[going] + i] = step
    return steps, counts


def _another(words: np.ndarray, found: list[np.ndarray], key: np.ndarray, tables: tuple[np.ndarray, ...]) -> np.ndarray:
    """A random path through all words that is none of ``found``, of which there must be one."""
    first, ways, _, after, chance, _ = tables
    # The chance of what follows each step of a found path, that step included.
    seen = [(path, np.cumprod(chance[path][::-1])[::-1]) for path in found]
    later = np.append(np.cumprod(ways[words][::-1])[::-1][1:], 1.0)
    steps: list[int] = []
    for word, others in zip(words, later):
        node = word
        while node >= 0:
            i = len(steps)
            options = range(first[node], first[node + 1] if node + 1 < len(first) else len(after))
            left = []
            for step in options:
                known = [rest[i] for path, rest in seen if path[i] == step]
                paths = others * (ways[after[step]] if after[step] >= 0 else 1.0)
                left.append(max(chance[step] - sum(known), 1e-300) if paths > len(known) else 0.0)
            key = key + _STRIDE
            bounds = np.cumsum(left)
            step = options[int(np.searchsorted(bounds, _uniform(key)[0] * bounds[-1], "right"))]
            seen = [(path, rest) for path, rest in seen if path[i] == step]
            steps.append(step)
            node = after[step]
    return np.array(steps)


def sample_batch(texts: list[str], k: int, seeds: np.ndarray, pieces: PieceLattice) -> Iterator[tuple[np.ndarray, ...]]:
    """Up to ``k`` distinct segmentations of each text, the first ones of all texts first.

    Each item has the places of the texts that have so many, the ids of their pieces, where each text's ids begin, the
    log-probabilities, and the chances of being among the ``k`` drawn.
    """
    split = [_WORDS.findall(" " + text) for text in texts]
    sizes = np.array([len(words) for words in split])
    known: defaultdict[str, int] = defaultdict(count().__next__)  # numbers the words as they come
    places = np.fromiter(map(known.__getitem__, chain.from_iterable(split)), np.int64, sizes.sum())
    first_nodes, tables = pieces.steps(list(known))
    words = first_nodes[places]
    del split, known, places
    starts = np.cumsum(sizes) - sizes
    with np.errstate(over="ignore"):
        ways = np.multiply.reduceat(tables[1][words], starts)
    number = np.arange(len(words)) - np.repeat(starts, sizes)
    drawn: list[tuple[np.ndarray, ...]] = []
    left, time = np.ones(len(texts)), np.zeros(len(texts))
    for sample in range(k + 1):
        keys = _mixed(seeds + np.array([sample + 1], np.uint64) * _STRIDE)
        time = np.where(ways > sample, time - np.log1p(-_uniform(keys)) / np.maximum(left, 1e-15), inf)
        among = np.flatnonzero(ways > sample)
        if sample == k or not len(among):
            break
        chosen = np.repeat(ways > sample, sizes)
        word_keys = _mixed(np.repeat(keys, sizes)[chosen] + number[chosen].astype(np.uint64) * _STRIDE)
        steps, counts = _walk(words[chosen], word_keys, tables)
        lengths = np.add.reduceat(counts, np.cumsum(sizes[among]) - sizes[among])
        begin = np.cumsum(lengths) - lengths
        # Few texts but short ones draw a path twice; they draw again from the other paths.
        again = {}
        for old_among, old_steps, old_begin, old_lengths, _ in drawn:
            old = np.searchsorted(old_among, among)
            for t in np.flatnonzero(old_lengths[old] == lengths):
                o = old[t]
                if steps[begin[t]] == old_steps[old_begin[o]] and np.array_equal(
                    steps[begin[t] : begin[t] + lengths[t]], old_steps[old_begin[o] : old_begin[o] + lengths[t]]
                ):
                    again[t] = None
        if again:
            paths = np.split(steps, begin[1:])
            for t in again:
                text = among[t]
                found = [s[b[i] : b[i] + n[i]] for a, s, b, n, _ in drawn for i in [np.searchsorted(a, text)]]
                paths[t] = _another(words[starts[text] : starts[text] + sizes[text]], found, ~keys[text : text + 1], tables)
            steps, lengths = np.concatenate(paths), np.array([len(path) for path in paths])
            begin = np.cumsum(lengths) - lengths
        chance = np.add.reduceat(np.log(tables[4][steps]), begin)
        left[among] -= np.exp(chance)
        drawn.append((among, steps, begin, lengths, chance))
    for among, steps, begin, _, chance in drawn:
        with np.errstate(invalid="ignore"):
            inclusion = np.where(np.isinf(time[among]), 1.0, -np.expm1(-np.exp(chance) * time[among]))
        yield among, *pieces.ids(tables[2][steps], begin), chance, inclusion


def sample_segmentations(text: str, k: int, seed: int, pieces: PieceLattice) -> Iterator[tuple[list[int], float, float]]:
    """Up to ``k`` distinct segmentations: ids, log-probability, and the chance of being among the k drawn."""
    for _, ids, _, chance, inclusion in sample_batch([text], k, np.array([seed], np.uint64), pieces):
        yield ids.tolist(), float(chance[0]), float(inclusion[0])


def sampled_segmentations(
    texts: DataFrame, key: str, text: str = "text", k: int = 4, seed: int = 0, model: str | None = None,
) -> DataFrame:
    """Up to ``k`` segmentations per row: key, ``sample`` (from 0), ``ids``, ``log_prob``, ``inclusion`` and ``decoded``.

    ``decoded`` is the text read back from the ids.  A row's samples depend on its key and ``seed`` only, so
    repeated rows give repeated samples.  Null and empty texts are one space, with as many segmentations as it has.
    """

    def start(name: str | None) -> int:
        return int.from_bytes(hashlib.blake2b(f"{seed}:{name}".encode(), digest_size=8).digest(), "little")

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = lattice(model or default_model())
        for batch in batches:
            names, bodies = batch.column(0), batch.column(1).to_pylist()
            ends = np.cumsum([len(body) for body in bodies])
            cuts = np.flatnonzero(np.diff(ends // _BATCH_CHARS)) + 1
            for low, high in zip([0, *cuts], [*cuts, len(bodies)]):
                if low == high:
                    continue
                keys = names.slice(low, high - low)
                seeds = np.array([start(name) for name in keys.to_pylist()], np.uint64)
                for i, (among, ids, begin, chance, inclusion) in enumerate(sample_batch(bodies[low:high], k, seeds, pieces)):
                    letters, bounds = pieces.spell(ids, begin)
                    yield pa.RecordBatch.from_arrays([
                        keys.take(pa.array(among)), pa.array(np.full(len(among), i, np.int32)),
                        pa.ListArray.from_arrays(pa.array(np.append(begin, len(ids)).astype(np.int32)), pa.array(ids)),
                        pa.array(chance), pa.array(inclusion),
                        pa.StringArray.from_buffers(len(among), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(letters)),
                    ], ["key", "sample", "ids", "log_prob", "inclusion", "decoded"])

    bound_batches(texts.sparkSession)
    return texts.select(F.col(key).cast("string").alias("key"), F.coalesce(text, F.lit("")).alias("text")).mapInArrow(
        lambda batches: releasing(sample(batches)),
        "key string, sample int, ids array<int>, log_prob double, inclusion double, decoded string",
    ).withColumnRenamed("key", key)
