"""The history job: a folder that keeps every past state of the catalogue and takes further deliveries at any time.

The folder holds ``versions`` (one narrow row per version of a book, a new subfolder for each batch) and ``history`` (the
intervals, a new subfolder for each merge).  A merge that was stopped leaves its history unfinished; the next one picks up all
versions written since the last finished history, so nothing is lost or counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import history as hist
from quire.plans.jobs import folder_versions
from quire.session import scratch_path, stored
from quire.sources.tables import BOOK_FILES, read_table


def _finished(spark: SparkSession, folder: str) -> list[int]:
    return sorted(number for number, complete in folder_versions(spark, folder).items() if complete)


def _read(spark: SparkSession, folder: str, numbers: list[int]) -> DataFrame:
    return spark.read.parquet(*(f"{folder}/version={number}" for number in numbers))


def read_history(spark: SparkSession, store: str) -> DataFrame:
    """The history as of the last finished merge."""
    folder = f"{store.rstrip('/')}/history"
    return _read(spark, folder, _finished(spark, folder)[-1:]).select(*hist.HISTORY_COLUMNS)


def merge_deliveries(spark: SparkSession, store: str, deliveries: DataFrame) -> None:
    """Merge landed deliveries, late and repeated ones included, into the history in folder ``store``.

    Any order and batching of the same deliveries gives the same history.  Only the books that the batch touches are
    worked out anew; the others' rows are copied.
    """
    versions, history = (f"{store.rstrip('/')}/{name}" for name in ("versions", "history"))
    batch = max(folder_versions(spark, versions), default=0) + 1
    hist.book_versions(deliveries).write.parquet(f"{versions}/version={batch}")
    batches, merged = _finished(spark, versions), _finished(spark, history)
    # A history's number is that of the last batch in it.
    covered = merged[-1] if merged else 0
    touched = stored(_read(spark, versions, [b for b in batches if b > covered]).select("file_name").distinct())
    known = _read(spark, versions, batches).join(touched, "file_name", "left_semi")
    rows = hist.valid_intervals(hist.newest_versions(known)).select(*hist.HISTORY_COLUMNS)
    if merged:
        rows = rows.unionByName(read_history(spark, store).join(touched, "file_name", "left_anti"))
    rows.write.parquet(f"{history}/version={batch}")


def catalogue_history_job(
    spark: SparkSession, tables_dir: str, store: str | None = None, batch_months: int = 6, moment: dt.datetime | str | None = None
) -> DataFrame:
    """Merge the landing log into a history, in batches of arrival months, and return the history.

    The catalogue as of ``moment`` (the middle of the log's modification times, if not given) is written beside it, to
    ``<store>/as_of``.
    """
    store = (store or scratch_path(spark, "catalogue-history")).rstrip("/")
    files = read_table(spark, tables_dir, BOOK_FILES)
    period = F.floor((F.year("received_at") * 12 + F.month("received_at") - 1) / F.lit(max(1, batch_months)))
    middle = F.timestamp_micros(((F.min(F.unix_micros("modified_at")) + F.max(F.unix_micros("modified_at"))) / 2).cast("long"))
    log = files.agg(F.min(period).alias("first"), F.max(period).alias("last"), middle.cast("string").alias("middle")).first()
    for number in range(log["first"], log["last"] + 1) if log["first"] is not None else [0]:
        merge_deliveries(spark, store, files.where(period == number))
    history = read_history(spark, store)
    hist.catalogue_as_of(history, moment or log["middle"]).write.mode("errorifexists").parquet(f"{store}/as_of")
    return history
