"""I-Match fingerprints: hashes of a text's medium-rare terms, over several randomised lexicon subsets.

Very common terms say little and very rare ones change with every edit, so only terms within a band of inverse
document frequency count.  Each subset keeps a random part of them; an edit leaves the subsets without a
changed term intact.  Subsets are sized to hold one or two of the text's terms, whatever its length.
"""

from __future__ import annotations

from collections.abc import Callable
from math import exp

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.session import materialize

SUBSETS = 24
_SLOTS = 1 << 17  # a few terms of the lexicon each


def term_hashes(text: Column) -> Column:
    """Hashes of the distinct lower-cased terms between white space and punctuation."""
    terms = F.array_distinct(F.split(F.lower(text), r"[\s\p{Punct}]+"))
    return F.transform(F.filter(terms, lambda t: t != ""), lambda t: F.xxhash64(t))


def _copy_group(text: Column) -> Column:
    """A hash that most near copies of a text share: the smallest over its sentences, or the whole text's."""
    sentences = F.filter(F.split(F.lower(text), r"[.!?\n]+"), lambda s: F.length(s) >= 20)
    return F.coalesce(F.array_min(F.transform(sentences, lambda s: F.xxhash64(s))), F.xxhash64(F.lower(text)))


def lexicon(documents: DataFrame, text: str = "text", min_idf: float = 1.5, max_idf: float = 7.0) -> DataFrame:
    """Terms whose inverse document frequency ``ln(N / df)`` lies in the band.

    Copies and most near copies of a text count as one document together, so that a text copied very often
    keeps its terms.

    At most ``exp(max_idf)`` times as many terms as a document has on average, however many documents
    there are: small enough to send to every task.
    """
    group = _copy_group(F.coalesce(F.col(text), F.lit(""))).alias("group")
    groups = materialize(documents.select(group).groupBy("group").agg(F.count("*").alias("copies")))
    total = groups.count()
    copied = groups.where("copies > 1").select("group", (1 / F.col("copies")).alias("part"))
    # Broadcast, as a shuffle would move all texts.  The outer form spares a filter for empty arrays, which
    # would split every text twice.
    terms = documents.select(group, text).join(F.broadcast(copied), "group", "left").select(
        F.coalesce("part", F.lit(1.0)).alias("part"), F.explode_outer(term_hashes(F.col(text))).alias("term")
    ).where("term is not null")
    return terms.groupBy("term").agg(F.sum("part").alias("df")).where(
        (F.col("df") >= total * exp(-max_idf)) & (F.col("df") <= total * exp(-min_idf))
    ).select("term")


def _subset_hashes(subsets: Column) -> Column:
    """One hash for each subset's terms; empty subsets give ``-``."""
    digest = lambda kept: F.hex(F.xxhash64(kept).bitwiseAND(0xFFFFFFFF))
    return F.transform(subsets, lambda kept: F.when(F.size(kept) > 0, digest(kept)).otherwise("-"))


def _lookup_table(terms: DataFrame) -> DataFrame:
    """One row: the lexicon's terms as an array of short arrays, placed by the last bits of their hash."""
    slot = F.col("term").bitwiseAND(_SLOTS - 1)
    empty = terms.sparkSession.range(_SLOTS).select(F.col("id").alias("slot"), F.lit(None).cast("long").alias("term"))
    slots = terms.select(slot.alias("slot"), "term").union(empty).groupBy("slot").agg(F.collect_list("term").alias("terms"))
    return slots.agg(F.sort_array(F.collect_list(F.struct("slot", "terms"))).alias("slots")).select("slots.terms")


def fingerprint_texts(rows: DataFrame, texts: list[str], terms: DataFrame) -> DataFrame:
    """Replace each column named in ``texts`` by its fingerprint, a string; all rows and other columns stay.

    Equal texts have equal fingerprints.  A text without a term of the lexicon is judged by all its terms.  Null
    texts count as empty.  Terms are looked up in place, so no row moves.
    """
    others = [F.col(f"`{c}`") for c in rows.columns if c not in texts]
    columns = {c: f"`{c}`" for c in texts}
    table = _lookup_table(terms).scalar()

    def known(of: str) -> Column:
        marked = F.transform(term_hashes(F.col(f"{of}.text")), lambda t: F.struct(t.alias("term"), F.array_contains(
            F.get(F.col(f"{of}.lexicon"), t.bitwiseAND(_SLOTS - 1).cast("int")), t
        ).alias("known")))
        return F.struct(marked.alias("marked"), F.col(f"{of}.whole").alias("whole"))

    def held(of: str) -> Column:
        return F.struct(
            F.filter(f"{of}.marked", lambda t: t["known"])["term"].alias("known"), F.col(f"{of}.marked.term").alias("all"), f"{of}.whole",
        )

    def judged(of: str) -> Column:
        terms = F.when(F.size(f"{of}.known") > 0, F.col(f"{of}.known")).otherwise(F.col(f"{of}.all"))
        return F.struct(F.sort_array(terms).alias("terms"), f"{of}.whole")

    # A subset is a part of the lexicon: the terms whose hash ends in its number, over ``level`` bits.
    def chosen(of: str) -> Column:
        level = F.greatest(F.floor(F.log2(F.size(f"{of}.terms"))), F.lit(SUBSETS.bit_length())).cast("int")
        parts = F.call_function("shiftleft", F.lit(1).cast("long"), level)
        return F.struct(
            F.filter(f"{of}.terms", lambda t: t.bitwiseAND(parts - 1) < SUBSETS).alias("few"),
            level.alias("level"), parts.alias("parts"),
            F.when(F.size(f"{of}.terms") > 0, F.xxhash64(f"{of}.terms")).otherwise(F.col(f"{of}.whole")).alias("whole"),
        )

    def subsets(of: str) -> Column:
        last = F.col(f"{of}.parts") - 1
        numbers = F.array(*(F.lit(i).cast("long") for i in range(SUBSETS)))
        return F.struct(
            F.transform(numbers, lambda i: F.filter(f"{of}.few", lambda t: t.bitwiseAND(last) == i)).alias("subsets"),
            *(f"{of}.{name}" for name in ("few", "level", "parts", "whole")),
        )

    def fingerprint(of: str) -> Column:
        half = F.transform(f"{of}.subsets", lambda kept: F.filter(kept, lambda t: t.bitwiseAND(F.col(f"{of}.parts")) == 0))
        return F.when(F.size(f"{of}.few") == 0, F.concat(F.lit("text "), F.hex(f"{of}.whole"))).otherwise(
            F.concat_ws(" ", f"{of}.level", _subset_hashes(F.col(f"{of}.subsets")), _subset_hashes(half))
        )

    def step(frame: DataFrame, change: Callable[[str], Column]) -> DataFrame:
        return frame.select(*others, *(change(of).alias(name) for name, of in columns.items()))

    # The lexicon is read once per column right after it is added, so Spark looks it up in place and no row carries it.
    hashed = step(rows, lambda of: F.struct(F.coalesce(of, F.lit("")).alias("text"), F.xxhash64(F.coalesce(of, F.lit(""))).alias("whole")))
    beside = step(hashed, lambda of: F.struct(F.col(f"{of}.text"), F.col(f"{of}.whole"), table.alias("lexicon")))
    for change in (known, held, judged, chosen, subsets, fingerprint):
        beside = step(beside, change)
    return beside


def likeness(one: Column, other: Column) -> Column:
    """Share of lexicon subsets, from 0 to 1, in which two fingerprints agree.

    Subsets empty on both sides do not count.  Texts whose numbers of terms differ widely have no subsets of one size: 0.
    """
    a, b = F.split(one, " "), F.split(other, " ")
    shift = F.get(b, F.lit(0)).try_cast("int") - F.get(a, F.lit(0)).try_cast("int")
    left = F.slice(a, F.when(shift == 1, SUBSETS + 2).otherwise(2), F.when(shift == 0, 2 * SUBSETS).otherwise(SUBSETS))
    right = F.slice(b, F.when(shift == -1, SUBSETS + 2).otherwise(2), F.when(shift == 0, 2 * SUBSETS).otherwise(SUBSETS))
    pairs = F.filter(F.arrays_zip(left.alias("l"), right.alias("r")), lambda p: (p["l"] != "-") | (p["r"] != "-"))
    same = F.size(F.filter(pairs, lambda p: p["l"] == p["r"]))
    return F.when(one == other, 1.0).when(F.abs(shift) <= 1, F.coalesce(F.try_divide(same, F.size(pairs)), F.lit(0.0))).otherwise(0.0)
