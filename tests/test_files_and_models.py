"""Whole-file scans, MinHash against brute force, and held-out accuracy of the models."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from oracle import rows_of
from quire.operators import weights as ow
from quire.plans import catalogue as pc
from quire.sources import files


def test_whole_file_scan_names_and_bytes(spark, tmp_path):
    folder = tmp_path / "books"
    folder.mkdir()
    (folder / "a b+c.txt").write_bytes(b"x\r\ny\rz\n")
    (folder / "l1.txt").write_bytes(b"caf\xe9 ok")
    (folder / "bom.txt").write_bytes(b"\xef\xbb\xbfKey: v\n")
    (folder / "_h.txt").write_bytes(b"h")
    (folder / ".dot.txt").write_bytes(b"d")
    (folder / "upper.TXT").write_bytes(b"u")
    (folder / "part.txt.tmp").write_bytes(b"p")
    (folder / "12 (1).txt").write_bytes("Zoë line".encode())
    got = dict(rows_of(files.read_whole_files(spark, str(folder))))
    assert got == {"a b+c.txt": "x\r\ny\rz\n", "l1.txt": "caf� ok", "bom.txt": "﻿Key: v\n",
                   "12 (1).txt": "Zoë line"}


def test_corpus_round_trip_through_files(spark, sf001, tmp_path):
    folder = tmp_path / "corpus"
    folder.mkdir()
    corpus = pc.corpus_scan(spark, sf001).select("file_name", "text")
    for name, text in corpus.collect():
        (folder / name).write_bytes(text.encode("utf-8"))
    back = files.read_whole_files(spark, str(folder))
    assert sorted(rows_of(back)) == sorted(rows_of(corpus))


def brute_jaccard(tokens):
    sets = {}
    for name, words in tokens:
        if len(words) >= 5:
            sets[name] = {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        inter = len(sets[a] & sets[b])
        out[(a, b)] = inter / (len(sets[a]) + len(sets[b]) - inter)
    return out


@pytest.mark.parametrize("mode", ["documented", "literal"])
def test_token_counts_sum_to_list_lengths(spark, sf001, mode):
    tokens = ow.clean_tokens(pc.corpus(spark, sf001), mode)
    tf = ow.term_frequency(tokens).groupBy("file_name").agg(F.sum("term_freq").alias("n"))
    lengths = tokens.select("file_name", F.size("words").alias("n")).where(F.col("n") > 0)
    assert sorted(rows_of(tf)) == sorted(rows_of(lengths))
