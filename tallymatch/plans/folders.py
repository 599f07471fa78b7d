"""Reconcile every folder of files on its own, in one plan.

A company files each day's exports in a folder and reconciles them day by
day.  Here one run takes all folders: each row keeps the folder it came from,
and rows of different folders are neither summed, compared nor matched.  A
folder that lacks a file, sheet or column is reported and left out; it doesn't
stop the others.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymatch.operators.prepare import quote
from tallymatch.plans.engine import reconcile, rule_sections, side_rule
from tallymatch.plans.landing import spread_listing
from tallymatch.plans.rules import load_rules
from tallymatch.result import Result
from tallymatch.sinks.csv_sink import WRITE_OPTIONS, sink_csv
from tallymatch.sources.catalogue import catalogue
from tallymatch.sources.inbox import load_side
from tallymatch.sources.landing import file_name, folder_name, name_filter, side_prefixes, side_suffixes
from tallymatch.workdir import materialize, new_run_dir

LISTING = "daily_files"
NO_FILE, NO_SHEET, NO_COLUMN = "File not found", "Sheet not found", "Column not found"
FOLDER = "__folder"


def _sides(jobs: Mapping[str, Mapping]) -> list[dict]:
    """What each side of each job needs."""
    out = []
    for job, rules in jobs.items():
        sections = rule_sections(rules)
        for i, ((prefix, sheet), suffixes) in enumerate(zip(side_prefixes(sections), side_suffixes(sections), strict=True)):
            required = (side_rule(sections, "validationRules", i) or {}).get("checkColumns") or []
            out.append({"job": job, "prefix": prefix, "sheet": sheet, "suffixes": suffixes, "required": required})
    return out


def _either(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def check_folders(listing: DataFrame, jobs: Mapping[str, Mapping]) -> DataFrame:
    """Which jobs would fail in which folders, and what they lack.

    ``jobs`` maps names to rule sets.  One row per folder and job: ``problem``
    is the first that applies of a side without file, a workbook without the
    sheet asked for, and a file without a required column; ``missing`` lists
    the name prefixes, sheets or columns.  Without problem it is empty.
    """
    sides = _sides(jobs)
    wanted = F.explode(F.array(*(
        F.struct(
            F.lit(s["job"]).alias("job"), F.lit(s["prefix"]).alias("prefix"), F.lit(s["sheet"]).cast("string").alias("sheet"),
            F.array(*map(F.lit, s["suffixes"])).cast("array<string>").alias("suffixes"),
            F.array(*map(F.lit, s["required"])).cast("array<string>").alias("required"),
        )
        for s in sides
    ))).alias("side")
    expected = listing.select(folder_name().alias("folder")).distinct().select("folder", wanted).select("folder", "side.*")

    files = catalogue(listing.where(_either([name_filter(s["prefix"], s["suffixes"]) for s in sides])))
    ends = F.exists("suffixes", lambda s: file_name().endswith(s))
    found = files.select("path", "sheets", wanted).select("path", "sheets", "side.*").where(file_name().startswith(F.col("prefix")) & ends)
    named = F.col("sheet").isNotNull() & F.col("path").endswith(".xlsx")
    sheet = F.get(F.when(named, F.filter("sheets", lambda s: s["name"] == F.col("sheet"))).otherwise(F.col("sheets")), F.lit(0))
    found = found.withColumn("header", sheet["header"]).groupBy(folder_name().alias("folder"), "job", "prefix").agg(
        F.bool_or(named & F.col("header").isNull()).alias("no_sheet"),
        F.flatten(F.collect_set(F.array_except("required", F.coalesce("header", F.array().cast("array<string>"))))).alias("columns"),
    )
    runs = expected.join(found, ["folder", "job", "prefix"], "left").groupBy("folder", "job").agg(
        F.collect_set(F.when(F.col("no_sheet").isNull(), F.col("prefix"))).alias("files"),
        F.collect_set(F.when(F.col("no_sheet"), F.col("sheet"))).alias("sheets"),
        F.array_distinct(F.flatten(F.collect_list("columns"))).alias("columns"),
    )
    problems = ((NO_FILE, "files"), (NO_SHEET, "sheets"), (NO_COLUMN, "columns"))
    return runs.select(
        "folder",
        "job",
        F.coalesce(*(F.when(F.size(c) > 0, F.lit(p)) for p, c in problems)).alias("problem"),
        F.sort_array(F.coalesce(*(F.when(F.size(c) > 0, F.col(c)) for _, c in problems), F.col("columns"))).alias("missing"),
    )


def reconcile_folders(listing: DataFrame, jobs: Mapping[str, Mapping]) -> tuple[DataFrame, dict[str, Result]]:
    """Run each job over each folder of a listing.

    Returns the table of :func:`check_folders` and a result for every job that
    can run in a folder at all; its tables begin with a column ``folder``.
    Results are written once to the shared checkpoint folder.
    """
    checks = materialize(check_folders(listing, jobs), "folder-checks")
    results = {}
    for job, rules in jobs.items():
        sound = checks.where((F.col("job") == job) & F.col("problem").isNull()).select("folder")
        if not sound.limit(1).count():
            continue
        files = listing.withColumn("folder", folder_name()).join(sound, "folder", "left_semi").drop("folder")
        sides = [
            load_side(files, s["prefix"], s["sheet"], s["required"], s["suffixes"], with_path=True)
            .withColumn(FOLDER, folder_name()).drop("path")
            for s in _sides({job: rules})
        ]
        result = reconcile(*sides, rules, within=[FOLDER])
        results[job] = Result(*(materialize(t.withColumnRenamed(FOLDER, "folder"), f"{job}-{name}") for name, t in result.tables().items()))
    return checks, results


def _csv_line(columns: list[str]) -> Column:
    options = {k: v for k, v in WRITE_OPTIONS.items() if k != "header"}
    return F.to_csv(F.struct(*(F.col(quote(c)) for c in columns)), options)


def write_folders(checks: DataFrame, results: Mapping[str, Result], out_dir: str) -> None:
    """Write the results of :func:`reconcile_folders` and the runs that failed.

    Each run's three results are one CSV file each, with a header even when
    empty, under ``<out_dir>/runs/job=.../folder=.../result=...``.  All files
    are written by one Spark job.  Runs with a problem are listed in
    ``<out_dir>/failed``.
    """
    lines = []
    for job, result in results.items():
        sound = checks.where((F.col("job") == job) & F.col("problem").isNull())
        for name, table in result.tables().items():
            columns = [c for c in table.columns if c != "folder"]
            titles = table.sparkSession.range(1).select(*(F.lit(c).alias(c) for c in columns)).select(_csv_line(columns)).first()[0]
            place = [F.lit(job).alias("job"), "folder", F.lit(name).alias("result")]
            lines += [sound.select(*place, F.lit(0).alias("part"), F.lit(titles).alias("value")), table.select(*place, F.lit(1).alias("part"), _csv_line(columns).alias("value"))]
    keys = ["job", "folder", "result"]
    if lines:
        rows = reduce(DataFrame.union, lines).repartition(*keys).sortWithinPartitions(*keys, "part").drop("part")
        rows.write.mode("overwrite").partitionBy(*keys).text(f"{out_dir.rstrip('/')}/runs")
    failed = checks.where("problem is not null").withColumn("missing", F.array_join("missing", ", "))
    sink_csv(failed, f"{out_dir.rstrip('/')}/failed", single_file=True)


def daily_jobs() -> dict[str, dict]:
    """The reconciliations of a daily folder, whose sides come as CSV files or workbooks."""
    jobs = {name: rule_sections(load_rules(name)) for name in ("book_vs_bank", "loans")}
    for rules in jobs.values():
        for side in rules["fileFormat"].values():
            side.pop("fileTypes", None)
    return jobs


def check_daily_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which daily folders would fail, and what they lack."""
    return check_folders(spread_listing(spark, tables_dir, LISTING), daily_jobs())


def recon_daily_folders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every day's folder reconciled on its own: book against bank, and loans against the portfolio."""
    checks, results = reconcile_folders(spread_listing(spark, tables_dir, LISTING), daily_jobs())
    write_folders(checks, results, out_dir or new_run_dir(spark, "recon_daily_folders"))
    names = ["folder", "match_key", "AMOUNT"]
    rows = [r.stacked(names).select("folder", F.lit(job).alias("job"), "side", "match_key", "AMOUNT", "reason") for job, r in results.items()]
    empty = spark.createDataFrame([], "folder string, job string, side int, match_key string, AMOUNT decimal(28,6), reason string")
    return reduce(DataFrame.unionByName, rows, empty)
