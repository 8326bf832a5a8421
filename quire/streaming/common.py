"""Shared pieces of the streaming jobs: sources, idempotent epoch sinks and result readers.

Every streaming job writes each micro-batch to ``<output>/epoch=<id>`` with overwrite.
Spark replays an unfinished micro-batch under the same id after a restart, so a replay
rewrites the same folder and the result neither loses nor double-counts a batch.

* Aggregates in ``update`` mode emit the new value of every key they touched; the
  current table is the row of the newest epoch for each key (``read_latest``).
* Retraction streams emit signed deltas; the current table is their sum per key
  (``read_summed``).
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quire.sources.tables import table_path


def read_table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The table ``<tables_dir>/<name>.parquet``, a file or a folder of files, read as a stream of new files.

    Streams follow folders, so a table that is one file is read as the only file of that name in its folder.
    """
    path = table_path(tables_dir, name)
    table = spark.read.parquet(path)
    if any(unquote(file).endswith(f"/{name}.parquet") for file in table.inputFiles()):
        return read_folder_stream(spark, tables_dir, table.schema, max_files_per_trigger, f"{name}.parquet")
    return read_folder_stream(spark, path, table.schema, max_files_per_trigger)


def read_folder_stream(
    spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None, names: str = "*"
) -> DataFrame:
    """Every Parquet file landing in ``folder`` whose name matches the pattern ``names``, read as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", names)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def epoch_writer(output_dir: str):
    """A ``foreachBatch`` function writing each micro-batch to its own epoch folder."""
    root = output_dir.rstrip("/")

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/epoch={epoch_id}")

    return write


def start_epochs(
    stream: DataFrame, output_dir: str, checkpoint: str, output_mode: str = "update", available_now: bool = True
) -> StreamingQuery:
    """Start a streaming query writing epoch folders, with progress kept in ``checkpoint``."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(epoch_writer(output_dir))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query has processed everything present at its start."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def _epochs(spark: SparkSession, output_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(output_dir)
    except AnalysisException:
        return None


def read_latest(spark: SparkSession, output_dir: str, key: list[str], columns: list[str], schema: str) -> DataFrame:
    """The newest emitted row of every key over all epoch folders."""
    epochs = _epochs(spark, output_dir)
    if epochs is None:
        return spark.createDataFrame([], schema)
    newest = F.max_by(F.struct(*[c for c in columns if c not in key]), F.col("epoch")).alias("_v")
    latest = epochs.groupBy(*key).agg(newest)
    return latest.select(*key, "_v.*").select(*columns)


def read_summed(spark: SparkSession, output_dir: str, key: list[str], delta: str, schema: str) -> DataFrame:
    """Sum of signed deltas per key over all epoch folders; keys summing to zero are dropped."""
    epochs = _epochs(spark, output_dir)
    if epochs is None:
        return spark.createDataFrame([], schema)
    return epochs.groupBy(*key).agg(F.sum(delta).cast("bigint").alias(delta)).where(F.col(delta) != 0)
