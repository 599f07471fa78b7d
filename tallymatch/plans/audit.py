"""Cross-job checks and reports: input validation, run summary, generic rule runs, CSV round trip."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from tallymatch.errors import MissingColumnsError
from tallymatch.functions.money import MONEY_TYPE, parse_plain_amount
from tallymatch.plans import book_bank, loans, payouts
from tallymatch.plans.engine import reconcile, rule_sections
from tallymatch.plans.rules import load_rules
from tallymatch.result import REASON, side_amounts
from tallymatch.sinks.csv_sink import read_csv_folder, sink_csv, sink_summarized
from tallymatch.sources.tables import read_table
from tallymatch.workdir import new_run_dir

# Each bundled job: rule set name and the tables its two sides read.
JOB_TABLES = {
    "book_vs_bank": ("book_receipts", "bank_statement"),
    "payouts": ("bank_payouts", "loan_payables"),
    "loans": ("loan_payables", "portfolio_report"),
}


# Rule sets the generic engine runs over the shared tables: the jobs above
# plus payouts matched per beneficiary account.
GENERIC_JOB_TABLES = {**JOB_TABLES, "payouts_by_account": ("bank_payouts", "loan_payables")}


def required_columns() -> dict[str, list[str]]:
    """Columns each input table must carry for the bundled jobs, from their validation rules."""
    out: dict[str, list[str]] = {}
    for job, tables in JOB_TABLES.items():
        checks = list(load_rules(job)["validationRules"].values())
        for table, check in zip(tables, checks):
            cols = out.setdefault(table, [])
            cols += [c for c in (check or {}).get("checkColumns", []) if c not in cols]
    return out


def validate_required_columns(spark: SparkSession, tables_dir: str, fail: bool = True) -> DataFrame:
    """One row per table and required column with ``present``; by default raises naming every missing one.

    Only table schemas are read (file footers), never data.
    """
    rows, missing = [], []
    for table, cols in required_columns().items():
        have = set(read_table(spark, tables_dir, table).columns)
        for c in cols:
            rows.append((table, c, c in have))
            if c not in have:
                missing.append(f"{table}.{c}")
    if fail and missing:
        raise MissingColumnsError(missing)
    schema = StructType([
        StructField("table_name", StringType(), False),
        StructField("column_name", StringType(), False),
        StructField("present", BooleanType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def recon_run_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows and amount totals per job, side and outcome (``matched`` or the reason) of the three jobs.

    The jobs write their result folders, and the figures are taken in passing.
    """
    out_dir = out_dir or new_run_dir(spark, "recon_run_summary")
    rows = []
    for job, names in JOB_TABLES.items():
        result = reconcile(*(read_table(spark, tables_dir, t) for t in names), load_rules(job))
        rows += [(job, *figures) for figures in sink_summarized(result, f"{out_dir}/{job}", side_amounts(result))]
    return spark.createDataFrame(rows, "job string, side int, outcome string, row_count long, amount_total decimal(38,6)")


def run_rules(left: DataFrame, right: DataFrame, rules: Mapping, job: str = "recon") -> DataFrame:
    """Any rule set over two frames, as ``job, side, KEY, keys, AMOUNT, reason``.

    The last consolidated column of a side is its amount, and the others are
    its ``keys``, the first of which is also ``KEY``; a text amount is read as
    a plain number.
    """
    result = reconcile(left, right, rules)

    def proj(frame):
        cols = [c for c in frame.columns if c != REASON]
        key = F.col(f"`{cols[0]}`").cast("string")
        amount_col = F.col(f"`{cols[-1]}`")
        dtype = dict(frame.dtypes)[cols[-1]]
        amount = parse_plain_amount(amount_col) if dtype == "string" else amount_col.try_cast(MONEY_TYPE)
        keys = F.array(*(F.col(f"`{c}`").cast("string") for c in cols[:-1]))
        return [key.alias("KEY"), keys.alias("keys"), amount.alias("AMOUNT")]

    stacked = result.stacked(left=proj(result.matched), right=proj(result.unmatched_right))
    return stacked.select(F.lit(job).alias("job"), "side", "KEY", "keys", "AMOUNT", REASON)


def recon_rules_generic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bundled rule set run through the generic engine over its tables, stacked by job."""
    frames = []
    for job, (left, right) in GENERIC_JOB_TABLES.items():
        rules = rule_sections(load_rules(job))
        first = payouts.successful_payouts(spark, tables_dir) if job == "payouts_by_account" else read_table(spark, tables_dir, left)
        frames.append(
            run_rules(first, read_table(spark, tables_dir, right), rules, job)
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def csv_roundtrip_book(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the receipt book as a CSV folder with a header row and read it back, every column text."""
    book = read_table(spark, tables_dir, book_bank.BOOK)
    path = out_dir or new_run_dir(spark, "csv_roundtrip_book")
    sink_csv(book, path)
    text = StructType([StructField(f.name, StringType(), True) for f in book.schema.fields])
    return read_csv_folder(spark, path, text)
