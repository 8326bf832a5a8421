"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, tables_dir)`` and works on all that the one before it kept.  The
first four return the columns of the documents table; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import jaccard, lines, packing, quality, repeats
from quire.session import scratch_path
from quire.sources.tables import table_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
PASSAGE_BYTES = 200  # 51 words of prose take more, in 99% of all places


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality ranking, learned from the labels table, scores below its threshold."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    ranker = quality.fit_ranker(quality.labelled_sample(docs, labels))
    return docs.where(ranker.score_column(F.col("text")) >= quality.THRESHOLD_SCORE).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier line of any document.

    Documents that share most of their text with one earlier document are copies; they stay whole for the next stage.
    """
    kept = lines.remove_repeated_lines(docs, largest_share=0.5)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of smallest id from each group that agrees in 80% of its five-word n-grams."""
    others = jaccard.similar_documents(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out passages of more than 50 words that occur earlier, and keep their first occurrence."""
    kept = repeats.remove_repeats(docs, min_bytes=PASSAGE_BYTES, whole_characters=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    return kept.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2,048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written to the shared folder before the next reads it."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
