"""Command line for the whole jobs: ``python -m quire <job> <tables_dir> <output> [options]``.

Jobs:

* ``wordcount``: count the line records' words and write ``word<TAB>count`` text to
  ``output`` (fails if it exists); ``--split-mb`` caps input splits, ``--single-file``
  merges the output into one file in word order.
* ``wordcount-folder``: the same over a folder of text files given as ``tables_dir``.
* ``catalogue``: write the catalogue and its reports under ``output``.
* ``influence``: write author books, edges, degrees, rankings and totals under ``output``.
* ``similar``: write the ``--k`` books most similar to ``--target`` to ``output``.
* ``ingest``: write the published corpus and the quarantine under ``output``.

With ``spark-submit`` the cluster's settings apply; ``--master`` is for local runs.
"""

from __future__ import annotations

import argparse

from quire.session import build_session


def parse(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="quire", description="Spark jobs for an archive of plain-text books.")
    p.add_argument("job", choices=["wordcount", "wordcount-folder", "catalogue", "influence", "similar", "ingest"])
    p.add_argument("tables_dir", help="folder of Parquet tables (or of text files for wordcount-folder)")
    p.add_argument("output", help="output folder")
    p.add_argument("--master", default=None)
    p.add_argument("--split-mb", type=int, default=None)
    p.add_argument("--single-file", action="store_true")
    p.add_argument("--years", type=int, default=5)
    p.add_argument("--target", default="10.txt")
    p.add_argument("--k", type=int, default=5)
    p.add_argument("--mode", choices=["documented", "literal"], default="documented")
    return p.parse_args(argv)


def run(args: argparse.Namespace, spark=None) -> None:
    from quire.plans import jobs, similarity, wordcount

    spark = spark or build_session("quire-" + args.job, master=args.master)
    if args.job == "wordcount":
        wordcount.wordcount_job(spark, args.tables_dir, args.output, args.split_mb, args.single_file)
    elif args.job == "wordcount-folder":
        wordcount.wordcount_folder_job(spark, args.tables_dir, args.output, args.split_mb, args.single_file)
    elif args.job == "catalogue":
        jobs.catalogue_report_job(spark, args.tables_dir, args.output)
    elif args.job == "influence":
        jobs.influence_graph_job(spark, args.tables_dir, args.output, args.years, args.k)
    elif args.job == "similar":
        result = similarity.similar_books_job(spark, args.tables_dir, args.target, args.k, args.mode)
        result.write.mode("errorifexists").parquet(args.output)
    elif args.job == "ingest":
        jobs.landing_ingest_job(spark, args.tables_dir, args.output)


def main(argv: list[str] | None = None) -> None:
    run(parse(argv))


if __name__ == "__main__":
    main()
