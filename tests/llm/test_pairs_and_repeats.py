"""Near duplicates, repeated lines and repeated passages against brute force.  All texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

import corpus_pipeline
from quire.llm import jaccard, lines, repeats
from quire.llm.components import smallest_reachable

SCHEMA = "doc_id long, text string"


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def mutated(draw: random.Random, text: str, edits: int) -> str:
    chars = list(text)
    for _ in range(edits):
        at = draw.randint(0, len(chars))
        chars[at : at + draw.randint(0, 1)] = draw.choice(["", "b", "é"])
    return "".join(chars)


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 50), (7, 7), (None, 3)]
    found = dict(map(tuple, smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 1 for i in range(1, 41)}, 50: 50, 60: 50}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (2, 50)])
def test_similar_documents_match_all_pairs(spark, words, percent):
    draw = random.Random(2)
    base = [[draw.choice(["Ab", "é", "zed", "long-word", f"w{draw.randint(0, 40)}"]) for _ in range(draw.randint(1, 60))] for _ in range(25)]
    rows = []
    for i in range(200):
        text = list(draw.choice(base))
        for _ in range(draw.choice([0, 1, 2])):
            text[draw.randrange(len(text))] = f"n{draw.randint(0, 9)}"
        rows.append((i * 3, draw.choice([" ", "\n", "\t"]).join(text)))
    rows += [(5000, None), (5001, ""), (5002, " \n"), (5003, "a"), (5004, "A"), (5004, "A")]

    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(found[i : i + words]) for i in range(max(len(found) - words + 1, 1))} if found else set()

    sets = {doc: shingles(text) for doc, text in rows}
    group = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {doc: low if g == high else g for doc, g in group.items()}
    found = jaccard.similar_documents(spark.createDataFrame(rows, SCHEMA), words=words, percent=percent).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {d: (len(sets[d]), group[d]) for d in sets}


def test_edit_distance_bound():
    draw = random.Random(4)
    pairs = []
    for _ in range(1500):
        a = "".join(draw.choice("abc") for _ in range(draw.randint(0, 25)))
        pairs.append(sorted((a, mutated(draw, a, draw.randint(0, 6))), key=len))
    points = [[np.array([ord(c) for c in text], np.int64) for text in pair] for pair in pairs]
    for edits in (1, 2, 4):
        at = [i for i, (a, b) in enumerate(pairs) if len(b) - len(a) <= edits]
        near = lines.within_edits([points[i][1] for i in at], [points[i][0] for i in at], edits)
        assert near.tolist() == [distance(*pairs[i]) <= edits for i in at]


def test_repeated_lines_match_brute_force(spark):
    draw = random.Random(5)
    base = ["".join(draw.choice("abcdefgh é") for _ in range(draw.randint(5, 40))) for _ in range(30)]
    rows = [(i, "\n".join(mutated(draw, draw.choice(base), draw.choice([0, 0, 1, 2, 4])) for _ in range(draw.randint(0, 5)))) for i in range(90)]
    rows += [(900, None), (901, ""), (902, " \n\n ")]
    seen, expected = [], {}
    for doc, text in rows:
        kept = []
        for line in (text or "").split("\n"):
            near = any(
                line == other or min(len(line), len(other)) >= 20 and abs(len(line) - len(other)) <= 2 and distance(line, other) <= 2
                for other in seen
            )
            if not line.strip(" ") or not near:
                kept.append(line)
            if line.strip(" "):
                seen.append(line)
        expected[doc] = None if text is None else "\n".join(kept)
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 as n_lines", "2 as tile", "3 as gone", "4 as copied", "5 as doc", "6 as own"
    )).collect()
    assert {r.doc_id: r.text for r in found} == expected
    assert {(r.tile, r.gone, r.copied, r.doc, r.own) for r in found} == {(2, 3, 4, 5, 6)}


def test_only_copies_of_one_document_keep_their_repeated_lines(spark):
    story = [f"{word} of the first story stands here" for word in ("beginning", "middle", "turning point", "end")]
    texts = [
        ["Shared header of the site", *story],
        ["A text of its own that is long enough to stand", "Shared footer of the site, with an address"],
        ["Shared header of the site", "short", "Shared footer of the site, with an address"],
        ["Shared header of the site", *story[:3], "another close"],
        ["said three times", "said three times", "said three times"],
    ]
    rows = [(i, "\n".join(text)) for i, text in enumerate(texts)]
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, SCHEMA), largest_share=0.5).collect()
    expected = {**dict(rows), 2: "short", 4: "said three times"}
    assert {r.doc_id: r.text for r in found} == expected


@pytest.mark.parametrize("most", [4_000_000, 300, 0])
@pytest.mark.parametrize("keep", ["first", "none"])
def test_repeated_passages_match_brute_force(spark, monkeypatch, keep, most):
    monkeypatch.setattr(repeats, "_LANDMARK_BYTES", most)
    draw = random.Random(3)
    parts = ["".join(draw.choice("abé ") for _ in range(draw.randint(20, 90))) for _ in range(10)]
    rows = [(i, "".join(draw.choice(parts) if draw.random() < 0.7 else draw.choice("xyz") * 9 for _ in range(draw.randint(1, 7)))) for i in range(60)]
    rows += [(500, "q" + "ab" * 90), (501, "zz"), (502, None), (503, ""), (504, rows[3][1]), (505, rows[3][1])]
    places: dict[bytes, list] = {}
    for doc, text in rows:
        raw = (text or "").encode()
        for i in range(len(raw) - 29):
            places.setdefault(raw[i : i + 30], []).append((doc, i))
    expected = {}
    for doc, text in rows:
        raw = np.frombuffer((text or "").encode(), np.uint8)
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - 29):
            where = places[raw[i : i + 30].tobytes()]
            if len(where) > 1 and (keep == "none" or where[0] != (doc, i)):
                gone[i : i + 30] = True
        expected[doc] = (raw[~gone].tobytes(), int(gone.sum()))
    found = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA), min_bytes=30, keep=keep).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed) for r in found} == expected


def test_pipeline_removes_repeated_passages_of_51_words(spark):
    draw = random.Random(8)
    passage = " ".join("".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(51))
    rows = [(1, f"One start, {passage} one end", "en", "web", 0), (2, f"Another opening. {passage}! And a close", "en", "web", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()}
    assert found == {1: rows[0][1], 2: "Another opening.! And a close"}


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert jaccard.similar_documents(empty).count() == 0
    assert lines.remove_repeated_lines(empty).count() == 0
    assert repeats.remove_repeats(empty).count() == 0
