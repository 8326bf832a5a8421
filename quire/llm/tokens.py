"""Byte-level BPE token ids of whole texts, each distinct word of a batch encoded once."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

# How the vocabulary's authors split text into words before merging bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The one string that the vocabulary gives an id of its own, wherever it stands in a text.
CONTROL_TEXT, CONTROL_ID = "<|endoftext|>", 50256


def default_vocabulary() -> str:
    """The 50,257-entry vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class WordEncoder:
    """Encodes texts to unsigned 32-bit ids.

    A word always starts at a single space between non-space characters, so the ids of a text are
    those of its space-separated parts.  Texts with longer runs of white space around a space are
    encoded whole, and so are those that hold the control string.
    """

    def __init__(self, vocabulary: str):
        with open(vocabulary, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._bpe = tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._starts_word = np.zeros(len(ranks), bool)
        self._starts_word[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True

    def whole(self, text: str) -> np.ndarray:
        first, *others = (self._bpe.encode_ordinary(part) for part in text.split(CONTROL_TEXT))
        return np.array(first + [token for part in others for token in (CONTROL_ID, *part)], "<u4")

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text of an Arrow string array without nulls."""
        if not len(texts):
            return []
        parts = pc.split_pattern(texts, " ")
        ends = np.cumsum(parts.value_lengths().to_numpy(zero_copy_only=False))
        firsts = np.concatenate([[0], ends[:-1]])
        coded = parts.flatten().dictionary_encode()
        codes, words = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        odd = np.array([not word or word[0].isspace() for word in words])
        plain = np.flatnonzero(~odd)

        # One call for all words; a token that starts with a space starts the next word.
        ids = np.array(self._bpe.encode_ordinary("".join(" " + words[i] for i in plain)), "<u4")
        begins, sizes = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        begins[plain] = np.flatnonzero(self._starts_word[ids])
        sizes[plain] = np.diff(np.append(begins[plain], len(ids)))

        lengths = sizes[codes]
        lengths[firsts] = 0  # the first word has no space before it and is encoded below
        stops = np.cumsum(lengths)
        tokens = ids[np.repeat(begins[codes] - (stops - lengths), lengths) + np.arange(stops[-1])]
        strange = odd[codes]
        strange[firsts] = False
        whole = np.add.reduceat(strange, firsts, dtype=np.int64) > 0
        whole |= pc.match_substring(texts, CONTROL_TEXT).to_numpy(zero_copy_only=False)
        return [
            self.whole(texts[i].as_py()) if whole[i]
            else np.concatenate([self.whole(words[codes[first]]), tokens[stops[first] : stops[end - 1]]])
            for i, (first, end) in enumerate(zip(firsts, ends))
        ]


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> WordEncoder:
    """One encoder per Python process, kept between tasks."""
    return WordEncoder(vocabulary)
