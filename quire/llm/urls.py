"""Allow and block rules for URLs, matched in a trie of reversed host labels and path segments.

``example.org/es/`` lies in the trie under ``org``, ``example``, then the path's segments.  A URL walks down by its
own labels and segments, and the deepest rule on its way decides.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.session import materialize

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_MATCH = "labels int, chars int, verdict string, rule string"


def host_of(url: Column) -> Column:
    """Host after the first ``://`` with A-Z in lower case; empty for null and for URLs without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _CAPITALS, _SMALL)


def path_of(url: Column) -> Column:
    """Path between the host and the query or fragment; empty for null and for URLs without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


@dataclass
class UrlTrie:
    """Rules by node.  Nodes are numbers and edges one flat table, so deep paths need no deep nesting."""

    edges: dict[tuple[int, str], int] = field(default_factory=dict)
    # What is left of a rule's path after its last slash, at the node of its last whole segment.
    ends: dict[tuple[int, str], tuple[int, int, str, str]] = field(default_factory=dict)
    longest_end: dict[int, int] = field(default_factory=dict)

    def add(self, host: str, path: str, verdict: str) -> None:
        """Add a rule for a host, its subdomains and all paths that start with ``path``; block beats an equal allow."""
        labels = host.split(".")[::-1] if host else []
        *segments, end = path.split("/")
        node = 0
        # A path hangs below its host behind "/", which no host label can be.
        for name in (*labels, "/", *segments):
            node = self.edges.setdefault((node, name), len(self.edges) + 1)
        found = (len(labels), len(path), verdict, host + path)
        self.ends[node, end] = max(found, self.ends.get((node, end), found))
        self.longest_end[node] = max(len(end), self.longest_end.get(node, 0))

    def match(self, host: str, path: str) -> tuple[int, int, str, str] | None:
        """The rule with the most host labels that fits, and among those the one with the longest path."""
        hosts = [0]
        for label in reversed(host.split(".")):
            node = self.edges.get((hosts[-1], label))
            if node is None:
                break
            hosts.append(node)
        segments = path.split("/")
        for node in reversed(hosts):
            node, best = self.edges.get((node, "/")), None
            for segment in segments:
                if node is None:
                    break
                for size in range(min(len(segment), self.longest_end.get(node, -1)), -1, -1):
                    if (node, segment[:size]) in self.ends:
                        best = self.ends[node, segment[:size]]
                        break
                node = self.edges.get((node, segment))
            if best:
                return best
        return None


def build_trie(rules: Iterable[tuple[str | None, str | None, str | None]]) -> UrlTrie:
    trie = UrlTrie()
    for host, path, verdict in rules:
        trie.add(host or "", path or "", verdict)
    return trie


def _matching(trie: Broadcast[UrlTrie]) -> Column:
    """The rule of one trie that fits the columns ``host`` and ``path``; its fields are null where none does."""

    def match(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [trie.value.match(*parts) or (None,) * 4 for parts in zip(hosts, paths)]
        return pd.DataFrame(found, columns=["labels", "chars", "verdict", "rule"]).astype({"labels": "Int32", "chars": "Int32"})

    return F.pandas_udf(match, _MATCH)("host", "path")


def judge_urls(
    pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow", rules_per_trie: int = 100_000
) -> DataFrame:
    """All rows and columns of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict``, which replace any of those names.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``; others are ignored).  A rule fits its host and
    all subdomains where the URL's path starts with the rule's; an empty host or path fits all.  The rule with
    the longest host wins, then the one with the longest path, then ``block``.  Without a fitting rule, which a null,
    empty or malformed URL never has unless a rule fits everything, ``rule`` is null and the verdict ``otherwise``.
    Ports belong to the host, and letters beyond A-Z keep their case.

    A trie is sent to all tasks, so it holds at most about ``rules_per_trie`` rules.  More rules than that are dealt to
    several tries, each applied in a pass of its own over the rows.
    """
    rules = rules.where(F.col("verdict").isin("allow", "block")).select(
        F.translate(F.coalesce("host", F.lit("")), _CAPITALS, _SMALL).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict"
    )
    passes = max(1, -(-rules.count() // rules_per_trie))
    judged = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    best = F.lit(None).cast(f"struct<{_MATCH}>")
    for number in range(passes):
        dealt = rules.where(F.pmod(F.xxhash64("host", "path"), F.lit(passes)) == number)
        found = _matching(pages.sparkSession.sparkContext.broadcast(build_trie(map(tuple, dealt.toLocalIterator()))))
        judged = judged.withColumn("verdict", F.greatest(best, F.when(found["rule"].isNotNull(), found)))
        best = F.col("verdict")
        if number + 1 < passes:
            judged = materialize(judged)
    return judged.withColumns({"rule": best["rule"], "verdict": F.coalesce(best["verdict"], F.lit(otherwise))})
