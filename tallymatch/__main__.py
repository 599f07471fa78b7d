"""Command line: run one reconciliation described by a rule file.

    spark-submit --py-files tallymatch.zip tallymatch/__main__.py \
    --rules rules.yml --inbox s3://bucket/inbox/ --out s3://bucket/recon/run-1
    python -m tallymatch --rules rules.yml --left book.csv --right bank.csv --out /data/recon/run-1

Sides come either from an inbox folder (files picked by the rule set's
``fileFormat`` name prefixes, CSV and ``.xlsx``) or from two paths (CSV
files or folders with a header row, or Parquet).  The three result folders
are written under ``--out`` and a summary per side and outcome is printed.
``--legacy-sql`` evaluates the rule SQL with ANSI mode off, for rule files
written for that dialect; the session itself is not changed.
``--incremental`` runs the inbox as a stream: files not seen before (the
progress lives under ``--progress``) are folded into running state and the
outputs are replaced; ``--watch`` keeps running and picks up new files.
``--each-folder`` reconciles every folder below the inbox on its own and lists
those that lack a file, a sheet or a column.  ``--single-file`` writes each
result as one CSV file.
"""

from __future__ import annotations

import argparse
import sys

import yaml


def _read(spark, path: str, fmt: str | None):
    from tallymatch.sources.csv_files import parse_csv_files, read_csv_folder_files, stacked_columns
    from tallymatch.sources.landing import glob_escape, read_listing
    from tallymatch.sources.workbook import read_workbook_sheet, workbook_headers

    if path.endswith(".xlsx"):
        folder, _, name = path.rpartition("/")
        book = read_listing(spark, folder or ".", glob=glob_escape(name))
        return read_workbook_sheet(book, None, stacked_columns(workbook_headers(book, None))).drop("path", "row_number")
    kind = fmt or ("parquet" if path.rstrip("/").endswith(".parquet") else "csv")
    if kind == "parquet":
        return spark.read.parquet(path)
    return read_csv_folder_files(spark, path) if kind == "plain-csv" else parse_csv_files(read_listing(spark, path), with_path=False)


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the reconciliation, write its folders and print a summary."""
    parser = argparse.ArgumentParser(prog="tallymatch", description="Reconcile two tables under a rule file.")
    parser.add_argument("--rules", required=True, help="YAML rule file")
    parser.add_argument("--inbox", help="folder of incoming files; sides picked by file-name prefix")
    parser.add_argument("--left", help="side-1 input path (CSV, Parquet or .xlsx)")
    parser.add_argument("--right", help="side-2 input path (CSV, Parquet or .xlsx)")
    parser.add_argument("--format", choices=["csv", "plain-csv", "parquet"], help="format of --left/--right; plain-csv splits large files, whose values then hold no line breaks")
    parser.add_argument("--out", required=True, help="folder for matchedDF, unmatchedDF_1, unmatchedDF_2")
    parser.add_argument("--single-file", action="store_true", help="write one CSV file per result")
    parser.add_argument("--each-folder", action="store_true", help="reconcile every folder of the inbox on its own")
    parser.add_argument("--money-type", default=None, help="type SUM merges read amounts as")
    parser.add_argument("--legacy-sql", action="store_true", help="evaluate rule SQL with ANSI mode off")
    parser.add_argument("--incremental", action="store_true", help="process only new inbox files, keeping state")
    parser.add_argument("--progress", help="folder for the stream's progress and state (with --incremental)")
    parser.add_argument("--watch", action="store_true", help="keep running and pick up new files (with --incremental)")
    args = parser.parse_args(argv)
    if not args.inbox and not (args.left and args.right):
        parser.error("give --inbox, or both --left and --right")
    if args.each_folder and not args.inbox:
        parser.error("--each-folder needs --inbox")
    if args.incremental and not (args.inbox and args.progress):
        parser.error("--incremental needs --inbox and --progress")

    from pyspark.sql import SparkSession

    from tallymatch.functions.money import MONEY_TYPE
    from tallymatch.plans.landing import reconcile_inbox
    from tallymatch.plans.engine import reconcile, rule_sections
    from tallymatch.result import side_amounts
    from tallymatch.sinks.csv_sink import sink_summarized
    from tallymatch.sources.landing import read_listing
    from tallymatch.workdir import discard_staged

    with open(args.rules, encoding="utf-8") as fh:
        rules = rule_sections(yaml.safe_load(fh))
    spark = SparkSession.builder.appName("tallymatch").getOrCreate()
    if args.legacy_sql:
        spark = spark.newSession()
        spark.conf.set("spark.sql.ansi.enabled", "false")
    money = args.money_type or MONEY_TYPE
    if args.incremental:
        from tallymatch.streaming import run_incremental

        query = run_incremental(
            spark, args.inbox, rules, args.out, args.progress, available_now=not args.watch, money_type=money
        )
        query.awaitTermination()
        return 0
    if args.each_folder:
        from tallymatch.plans.folders import reconcile_folders, write_folders

        checks, results = reconcile_folders(read_listing(spark, args.inbox), {"recon": rules})
        write_folders(checks, results, args.out)
        checks.orderBy("folder").show(1000, truncate=False)
        discard_staged(spark)
        return 0
    if args.inbox:
        result = reconcile_inbox(read_listing(spark, args.inbox), rules, money_type=money)
    else:
        left, right = _read(spark, args.left, args.format), _read(spark, args.right, args.format)
        result = reconcile(left, right, rules, money_type=money)
    rows = sink_summarized(result, args.out, side_amounts(result), args.single_file)
    summary = spark.createDataFrame(rows, "side int, outcome string, row_count long, amount_total decimal(38,6)")
    summary.orderBy("side", "outcome").show(truncate=False)
    discard_staged(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
