"""Command line: run one job over a folder of Parquet tables and show or save its result.

    python -m tallyrank most_important_node_report /data/tables
    python -m tallyrank integer_file_report /data/tables --output /data/out/report
    spark-submit --py-files tallyrank.zip tallyrank/__main__.py matvec_dense /data/tables

Jobs are the public functions ``(spark, data_dir)`` of ``tallyrank.plans``;
``python -m tallyrank --list`` prints them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tallyrank.plans import integer_files, integer_stream, link_graph, ranking, vectors

_MODULES = (integer_files, integer_stream, link_graph, ranking, vectors)
_HELPERS = {"integer_lines", "integer_values", "link_lines", "parsed_lines", "adjacency", "entries", "cells", "merged",
            "with_titles", "load_job", "running_stats_job", "dedup_stats_job", "minute_window_job",
            "text_stream_stats_job", "text_quantiles", "start_ingest", "land_records", "landed_records", "ranking_convergence", "source_stats_job"}


def jobs() -> dict:
    """Public job functions by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in _HELPERS:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyrank", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder of <table>.parquet files")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name in sorted(table):
            print(name)
        return 0
    if args.job not in table or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder")
    spark = SparkSession.builder.appName(f"tallyrank-{args.job}").getOrCreate()
    result = table[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
