"""URL rules, manifest proofs and hard negatives against brute force.  All rows are made up."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.llm import hard_negatives, manifest, urls

RULES = "host string, path string, verdict string"


@pytest.mark.parametrize("rules_per_trie", [100_000, 40])
def test_urls_follow_the_most_specific_rule(spark, rules_per_trie):
    draw = random.Random(3)
    hosts = ["org", "b.org", "a.b.org", "com", "xb.org", ""]
    paths = ["", "/", "/a", "/a/", "/a/b", "/a/bc", "/a//", "/" + "d/" * 2000]
    rules = [(draw.choice(hosts), draw.choice(paths), draw.choice(["allow", "block"])) for _ in range(30)]
    rules += [("b.ORG", None, "block"), (None, "/a/b", "allow"), ("org", "/", "maybe"), ("com", "/a", "allow"), ("com", "/a", "block")]
    found = [
        (i, f"{draw.choice(['http', ''])}://{draw.choice(hosts)}{draw.choice(['', ':80', '.'])}{draw.choice(paths)}{draw.choice(['', '?u=/x', '#/a'])}")
        for i in range(300)
    ]
    found += [(900, None), (901, ""), (902, "org/a"), (903, "x://É.ORG/A?"), (904, "a\n://org/a\nb"), (904, "a\n://org/a\nb")]
    pages = spark.createDataFrame([(i, url, "kept", 7) for i, url in found], "id long, url string, labels string, rule int")
    judged = urls.judge_urls(pages, spark.createDataFrame(rules, RULES), rules_per_trie=rules_per_trie)

    def brute(url):
        host = path = ""
        if url and "://" in url:
            rest = url.split("://", 1)[1].replace("?", "#").split("#")[0]
            host, slash, path = rest.partition("/")
            host = "".join(c.lower() if c.isascii() else c for c in host)
            path = slash + path
        fitting = [
            (len(h.split(".")) if h else 0, len(p), verdict, h + p)
            for h, p, verdict in ((((h or "").lower()), p or "", verdict) for h, p, verdict in rules)
            if verdict != "maybe" and (not h or host == h or host.endswith("." + h)) and path.startswith(p)
        ]
        return host, path, *(max(fitting)[:1:-1] if fitting else (None, "allow"))

    got = sorted(map(tuple, judged.select("id", "labels", "host", "path", "rule", "verdict").collect()), key=str)
    assert got == sorted(((i, "kept", *brute(url)) for i, url in found), key=str)


def test_urls_without_rules_or_rows(spark):
    none = spark.createDataFrame([], RULES)
    pages = spark.createDataFrame([("http://a.org/",)], "url string")
    assert urls.judge_urls(pages, none, otherwise="block").first()["verdict"] == "block"
    assert urls.judge_urls(pages.limit(0), none).count() == 0


def joined(nodes):
    return sha256("".join(nodes).encode()).hexdigest()


def paths_by_level(leaves):
    """Root and, for each leaf, its siblings level by level."""
    nodes, found = [(leaf, [i]) for i, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for run in (nodes[i : i + 3] for i in range(0, len(nodes), 3)):
            for at, (_, members) in enumerate(run):
                for member in members:
                    found[member].append(("".join(n for n, _ in run[:at]), "".join(n for n, _ in run[at + 1 :])))
            above.append((joined(n for n, _ in run), [m for _, members in run for m in members]))
        nodes = above
    return nodes[0][0], found


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 9, 10, 26, 28, 100])
def test_log_positions_hold_the_nodes_of_each_level(leaves):
    nodes = [f"{i}" for i in range(leaves)]
    levels = manifest.levels_above(leaves) + 1  # one more than needed, as in a tree's last block
    log = manifest.completion_log(nodes, levels)
    for level in range(levels + 1):
        assert [log[i] for i in manifest.log_positions(leaves, levels, level)] == nodes
        nodes = [joined(nodes[i : i + 3]) for i in range(0, len(nodes), 3)]


@pytest.mark.parametrize("levels", [1, 7])
def test_proofs_match_a_tree_built_level_by_level(spark, levels):
    draw = random.Random(5)
    rows = [(draw.choice([None, i]), draw.choice([None, "", "é", "b", "hot", "hot", "hot"]), draw.choice([None, "", "a\nb", "é" * 5000])) for i in range(150)]
    rows += [(7, "hot", "same")] * 30 + [(1, "alone", "x")]
    table = spark.createDataFrame([(*row, "mine", 1) for row in rows], "doc_id long, source string, text string, root string, block int")
    hashed = table.withColumn("leaf", manifest.row_hash("doc_id", "source", "text"))
    got = manifest.with_proofs(hashed, levels=levels).withColumn("folded", manifest.folded(F.col("leaf"), F.col("path"))).collect()

    def leaf(row):
        return joined("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row)))
    names = sorted(groups, key=lambda name: (name is not None, name or ""))
    trees = {name: paths_by_level([h for *_, h in sorted(groups[name])]) for name in names}
    root, tops = paths_by_level([trees[name][0] for name in names])
    expected = sorted(
        (h, trees[name][0], path + top)
        for name, top in zip(names, tops) for (*_, h), path in zip(sorted(groups[name]), trees[name][1])
    )
    assert sorted((r.leaf, r.subroot, [tuple(step) for step in r.path]) for r in got) == expected
    assert {r.root for r in got} == {r.folded for r in got} == {root}
    assert {r.block for r in got} == {1}


def test_changed_rows_lead_to_another_root(spark):
    rows = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), manifest.row_hash("id").alias("leaf"))
    changed = F.when(F.col("doc_id") % 4 == 0, manifest.row_hash(F.lit("other"))).otherwise(F.col("leaf"))
    proved = manifest.with_proofs(rows).select("doc_id", manifest.folded(changed, F.col("path")).alias("to"), "root").where("to != root")
    assert sorted(r.doc_id for r in proved.collect()) == list(range(0, 40, 4))
    assert manifest.with_proofs(rows.limit(0)).count() == 0


def brute_negatives(rows, anchors):
    rows = [row for row in rows if None not in row]
    out = []
    for anchor, label, vector in {row[0]: row for row in rows if row[0] in anchors}.values():
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, kind) for i, kind, other in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:3]
            out += [(anchor, positive, rank, s[1], -score, -s[0]) for rank, s in enumerate(fitting, 1)]
    return sorted(out)


def test_hard_negatives_match_all_scores(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "_BLOCK", 200)
    draw = np.random.default_rng(1)
    centres = draw.normal(0, 90, (6, 8))
    rows = [(i, int(draw.integers(3)), (centres[i % 6] + draw.normal(0, 30, 8)).astype(int).tolist()) for i in range(900)]
    rows += [(i, i % 3, rows[5][2]) for i in range(1000, 1500)]  # copies of one vector tie
    rows += [(2000, 1, None), (2001, None, [1] * 8), (None, 1, [1] * 8), (2002, 1, [0] * 8), (2003, 1, [500, 3])]
    table = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, label int, vector array<long>, tree int")
    anchors = {*range(0, 900, 60), 1100, 2000, 2002, 2003}
    got = hard_negatives.hard_negatives(table, F.col("vec_id").isin(anchors))
    assert sorted(map(tuple, got.collect())) == brute_negatives(rows, anchors)


def test_repeated_rows_count_one_by_one(spark):
    draw = np.random.default_rng(3)
    rows = [(i, int(draw.integers(2)), draw.integers(-20, 60, 4).tolist()) for i in range(120)]
    rows += rows[20:60]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>")
    got = hard_negatives.hard_negatives(table, F.col("vec_id") < 15)
    assert sorted(map(tuple, got.collect())) == brute_negatives(rows, set(range(15)))


def test_vectors_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            read.add(len(frame))
            yield frame

    table = spark.range(60).select(F.col("id").alias("vec_id"), (F.col("id") % 2).alias("label"), F.array("id", F.lit(5)).alias("vector"))
    source = table.mapInPandas(counted, table.schema)
    assert hard_negatives.hard_negatives(source, F.col("vec_id") < 5).count() > 0
    assert read.value == 60


@pytest.mark.parametrize("same_label", [True, False])
def test_each_window_of_a_query_gets_only_its_best(same_label):
    draw = np.random.default_rng(4)
    points, labels = draw.integers(-30, 30, (5000, 3)).astype(float), draw.integers(0, 3, 5000)
    asked = np.arange(0, 5000, 250)
    # The last window is empty, and the one before it holds every score.
    low = np.column_stack([draw.integers(-500, 500, (20, 3)), np.full(20, -np.inf), np.full(20, 5)])
    high = np.column_stack([low[:, :3] + 400, np.full(20, np.inf), np.full(20, 4)])
    ids, reach = np.arange(5000), (points**2).sum(axis=1).max()
    got = hard_negatives.best_in_windows(ids, labels, points, asked, labels[asked], points[asked], low, high, same_label, 3, reach)
    expected = []
    for query, row in enumerate(asked):
        scores = points @ points[row]
        for window in range(5):
            fits = ((labels == labels[row]) == same_label) & (ids != row) & (scores >= low[query, window]) & (scores <= high[query, window])
            expected += [(query, window, i, scores[i]) for i in sorted(ids[fits], key=lambda i: (-scores[i], i))[:3]]
    assert list(zip(*got)) == expected


def test_leaves_outside_the_ring_are_not_visited():
    draw = np.random.default_rng(2)
    points = np.vstack([draw.normal(centre, 1, (500, 4)) for centre in range(0, 400, 20)])
    query = points[:1] + 0.1
    visited = sum(len(rows) for rows, _ in hard_negatives.local_leaves(points, query, np.zeros(1), np.full(1, 5.0), leaf=100))
    near = (np.linalg.norm(points - query, axis=1) <= 5).sum()
    assert near <= visited < len(points) / 4


def test_hard_negatives_of_few_rows(spark):
    schema = "vec_id long, label int, vector array<long>"
    one = spark.createDataFrame([(0, 1, [3, 4])], schema)
    assert hard_negatives.hard_negatives(one, F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(one.limit(0), F.lit(True)).count() == 0
