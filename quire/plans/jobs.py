"""Whole jobs: read the landing log, compute a family of results, write them.

Each job returns its main result as a DataFrame.  It writes that result first, reads it back
and derives every side output from that written table, so the side outputs share one computation and a
restarted job reuses nothing stale.  Writes go to ``output_dir``, or to a new folder under the checkpoint folder, and fail
rather than overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import release_year
from quire.operators import catalogue as cat
from quire.operators import influence as inf
from quire.session import scratch_path
from quire.sources import landing
from quire.sources.tables import BOOK_FILES, read_table


def _write_all(spark: SparkSession, results: dict[str, DataFrame], output_dir: str) -> None:
    for name, df in results.items():
        df.write.mode("errorifexists").parquet(f"{output_dir.rstrip('/')}/{name}")


def catalogue_report(
    spark: SparkSession, tables_dir: str, lo: int = cat.YEAR_LO, hi: int = cat.YEAR_HI, base: DataFrame | None = None
) -> dict[str, DataFrame]:
    """The catalogue and every report derived from it, as lazily built DataFrames."""
    files = read_table(spark, tables_dir, BOOK_FILES)
    catalogue = base if base is not None else cat.book_metadata_of_deliveries(files)
    heads = landing.newest_versions(files, {"text": F.substring("text", 1, 300), "release_year": release_year("text")})
    return {
        "catalogue": catalogue,
        "books_per_year": cat.books_per_year(catalogue, lo, hi),
        "language_counts": cat.language_counts(catalogue, lo, hi),
        "avg_title_length": cat.avg_title_length(catalogue, lo, hi),
        "metadata_audit": cat.metadata_audit(catalogue, lo, hi),
        "missing_year_sample": cat.missing_year_sample(heads, 5, 300),
    }


def catalogue_report_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, lo: int = cat.YEAR_LO, hi: int = cat.YEAR_HI
) -> DataFrame:
    """Catalogue job: write the catalogue and every report derived from it, and return the catalogue."""
    output_dir = output_dir or scratch_path(spark, "catalogue-report")
    first = catalogue_report(spark, tables_dir, lo, hi)
    path = f"{output_dir.rstrip('/')}/catalogue"
    first["catalogue"].write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    reports = catalogue_report(spark, tables_dir, lo, hi, base=written)
    reports.pop("catalogue")
    _write_all(spark, reports, output_dir)
    return written


def influence_graph_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, years: int = inf.DEFAULT_WINDOW, k: int = 5
) -> DataFrame:
    """Influence job: write author books, edges, degrees, rankings and totals, and return the degrees.

    Degrees are counted from the written author books, and rankings and totals from the degrees.
    """
    inf.check_window(years)
    root = (output_dir or scratch_path(spark, "influence")).rstrip("/")
    catalogue = cat.book_metadata_of_deliveries(read_table(spark, tables_dir, BOOK_FILES))
    inf.author_books(catalogue).write.mode("errorifexists").parquet(f"{root}/author_books")
    books = spark.read.parquet(f"{root}/author_books")
    inf.influence_edges(books, years).write.mode("errorifexists").parquet(f"{root}/influence_edges")
    degrees = inf.degrees_of_books(books, years)
    degrees.write.mode("errorifexists").parquet(f"{root}/author_degrees")
    degrees = spark.read.parquet(f"{root}/author_degrees")
    _write_all(
        spark,
        {
            "most_influenced_authors": inf.most_influenced_authors(degrees, k),
            "most_influential_authors": inf.most_influential_authors(degrees, k),
            "influence_summary": inf.influence_summary(books, degrees),
        },
        root,
    )
    return degrees


def landing_ingest_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate every delivery, set the others aside with a reason, publish the corpus, and return it.

    The published table and the quarantine are pure functions of all landed rows, so a re-run over the same or a
    grown log, or a restart after a stop, yields the table one run over all rows gives.  Each run writes new
    ``version=<n>`` folders under ``quarantine`` and ``published``, so readers keep a whole table meanwhile.
    """
    root = (output_dir or scratch_path(spark, "ingest")).rstrip("/")
    files = read_table(spark, tables_dir, BOOK_FILES)
    version = max([0, *folder_versions(spark, f"{root}/quarantine"), *folder_versions(spark, f"{root}/published")]) + 1
    landing.landing_quarantine(files).write.parquet(f"{root}/quarantine/version={version}")
    landing.corpus_scan(files).write.parquet(f"{root}/published/version={version}")
    return newest_table(spark, f"{root}/published")


UPSERT_COLUMNS = ("title", "author", "language", "encoding", "release_year", "file_id", "modified_at", "received_at")


def delivery_metadata(deliveries: DataFrame) -> DataFrame:
    """Header fields of every valid delivery, with the version keys needed to merge them."""
    valid = landing.valid_deliveries(deliveries)
    fields = [expr.alias(name) for name, expr in cat.header_columns().items()]
    return valid.select("file_name", "file_id", "modified_at", "received_at", *fields).select(
        "file_name", *UPSERT_COLUMNS
    )


def folder_versions(spark: SparkSession, table_path: str) -> dict[int, bool]:
    """The ``version=<n>`` folders of a table, and whether each was written to its end."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    root = hadoop.Path(table_path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    folders = [status.getPath() for status in files.listStatus(root)] if files.exists(root) else []
    return {
        int(folder.getName().removeprefix("version=")): files.exists(hadoop.Path(folder, "_SUCCESS"))
        for folder in folders if folder.getName().startswith("version=")
    }


def _latest_version(spark: SparkSession, table_path: str) -> int:
    return max((version for version, complete in folder_versions(spark, table_path).items() if complete), default=0)


def newest_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest finished version of a table kept as ``version=<n>`` folders."""
    return spark.read.parquet(f"{table_path.rstrip('/')}/version={_latest_version(spark, table_path)}")


def stored_catalogue(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The newest version of a catalogue table kept as ``version=<n>`` folders, or None."""
    latest = _latest_version(spark, table_path)
    if latest == 0:
        return None
    return spark.read.parquet(f"{table_path.rstrip('/')}/version={latest}")


def current_catalogue(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The catalogue as readers see it: one row per book, without the merge-only arrival time."""
    stored = stored_catalogue(spark, table_path)
    return None if stored is None else stored.drop("received_at")


def catalogue_upsert_batch(spark: SparkSession, table_path: str, deliveries: DataFrame) -> int:
    """Merge a batch of landed deliveries into the catalogue table by file name.

    A valid delivery inserts its name or replaces the stored row only when it is newer
    by ``(modified_at, received_at, file_id)``; an older or equal one changes nothing, so
    applying a batch twice is harmless.  The merged table is written as the next
    ``version=<n>`` folder; earlier versions stay readable until it commits.  Returns the
    new version number.
    """
    batch = delivery_metadata(deliveries)
    # A write that was stopped leaves a folder behind; its number is passed over.
    version = max(folder_versions(spark, table_path), default=0)
    stored = stored_catalogue(spark, table_path)
    rows = batch if stored is None else batch.unionByName(stored)
    merged = landing.newest_per_key(rows, ["file_name"], list(UPSERT_COLUMNS))
    merged.write.mode("errorifexists").parquet(f"{table_path.rstrip('/')}/version={version + 1}")
    return version + 1


def catalogue_upsert(
    spark: SparkSession, tables_dir: str, table_path: str | None = None, batch_months: int = 3
) -> DataFrame:
    """Apply the landing log to a catalogue table in batches of arrival months, then read it.

    Batches follow ``received_at`` in steps of ``batch_months``; the final table equals the
    catalogue of the whole log whatever the batching.
    """
    path = table_path or scratch_path(spark, "catalogue-upsert")
    files = read_table(spark, tables_dir, BOOK_FILES)
    period = F.floor((F.year("received_at") * 12 + F.month("received_at") - 1) / F.lit(max(1, batch_months)))
    bounds = files.agg(F.min(period).alias("lo"), F.max(period).alias("hi")).first()
    if bounds["lo"] is not None:
        for p in range(int(bounds["lo"]), int(bounds["hi"]) + 1):
            catalogue_upsert_batch(spark, path, files.where(period == p))
    current = current_catalogue(spark, path)
    if current is None:
        return cat.book_metadata(landing.corpus_scan(files)).select(
            *cat.CATALOGUE_COLUMNS, F.lit(None).cast("bigint").alias("file_id"),
            F.lit(None).cast("timestamp").alias("modified_at")).limit(0)
    return current.select(*cat.CATALOGUE_COLUMNS, "file_id", "modified_at")
