"""Queries of ``(spark, tables_dir)`` that apply the training-data operators to whole tables.

Each returns a digest small enough to compare: keys, counts and hashes instead of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import jaccard, lines, packing, quality, repeats, segmentations, topk
from quire.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fifth."""
    documents = _table(spark, tables_dir, "documents")
    ranker = quality.fit_ranker(quality.labelled_sample(documents, _table(spark, tables_dir, "labels")))
    return quality.score_documents(documents, ranker)


def unrepeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat, or nearly repeat, an earlier line of any document."""
    kept = lines.remove_repeated_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_removed", F.length("text").alias("n_chars"), F.sha2("text", 256).alias("text_sha256"))


def shingle_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingle sets have a Jaccard similarity of 0.9 or more."""
    return jaccard.similar_documents(_table(spark, tables_dir, "documents"), words=3, percent=90)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every tokenised document lies in sequences of 2,048 tokens."""
    packed = packing.pack_documents(_table(spark, tables_dir, "documents"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "sequence_length",
    )


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once."""
    kept = repeats.remove_repeats(_table(spark, tables_dir, "documents"), keep="none")
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best other vectors of every fiftieth one, by integer inner product, over all rows."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", topk.quantised(F.col("embedding")).alias("vector"))
    return topk.exact_top_k(vectors, vectors.where("vec_id % 50 = 0"))


def sampled_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four distinct sampled segmentations of every document and conversation turn, for training that varies its tokens.

    ``text_id`` is a document's id, or a turn's conversation and number with a colon between.
    """
    turns = _table(spark, tables_dir, "conversations").select(F.concat_ws(":", "conv_id", "turn").alias("text_id"), "text")
    documents = _table(spark, tables_dir, "documents").select(F.col("doc_id").cast("string").alias("text_id"), "text")
    samples = segmentations.sampled_segmentations(documents.union(turns), "text_id")
    return samples.select(
        "text_id", "sample", F.size("ids").alias("n_pieces"), F.xxhash64("ids").alias("ids_hash"), "log_prob",
        "inclusion", F.sha2("decoded", 256).alias("decoded_sha256"),
    )
