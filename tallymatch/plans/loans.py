"""The lender's loan file against the partner's portfolio report.

Both sides parse the amount text into an exact decimal and keep one row per
(id, amount); an id carrying two different amounts on a side is quarantined
and reported whatever the policy.  A lender row is matched when the partner
reports the identical id with an equal amount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymatch.operators.consolidate import (
    check_unique,
    distinct_per_uid,
    flag_valid,
    quarantine_conflicts,
)
from tallymatch.operators.match import tag_reason
from tallymatch.operators.reasons import CONFLICT
from tallymatch.plans.engine import consolidate_side, prepare_side, reconcile
from tallymatch.plans.rules import load_rules
from tallymatch.result import Result
from tallymatch.sinks.csv_sink import publish
from tallymatch.sinks.fixed_width import fixed_width_lines, sink_fixed_width
from tallymatch.sources.tables import read_table
from tallymatch.workdir import new_run_dir

LOANS = "loan_payables"
PORTFOLIO = "portfolio_report"
LOAN_SIDE, PORTFOLIO_SIDE = 0, 1
LOAN_ID, LOAN_AMOUNT = "LENDER_LOAN_ID", "LOAN_AMOUNT"
REF, REF_AMOUNT = "Loan_Reference", "Loan_Amount"
OUTPUT_NAMES = ["LOAN_ID", "AMOUNT"]
# Column widths of the fixed-width loans report: id, amount, reason.
REPORT_WIDTHS = (20, 24, 40)


def rules() -> dict:
    """A fresh copy of the bundled loans rule set."""
    return load_rules("loans")


def parse_loan_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan ids with the amount text replaced, in place, by its exact value."""
    return prepare_side(read_table(spark, tables_dir, LOANS), rules(), LOAN_SIDE, LOANS)


def portfolio_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portfolio references with their amount parsed the same way."""
    return prepare_side(read_table(spark, tables_dir, PORTFOLIO), rules(), PORTFOLIO_SIDE, PORTFOLIO)


def check_unique_loan_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each lender loan id determines a single amount."""
    return check_unique(parse_loan_amounts(spark, tables_dir), LOAN_ID, LOAN_AMOUNT)


def check_unique_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each portfolio reference determines a single amount."""
    return check_unique(portfolio_amounts(spark, tables_dir), REF, REF_AMOUNT)


def distinct_per_uid_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loan row with the number of distinct amounts its id carries."""
    return distinct_per_uid(parse_loan_amounts(spark, tables_dir), LOAN_ID, LOAN_AMOUNT)


def distinct_per_uid_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same count from a HyperLogLog++ sketch per id, for very large inputs."""
    return distinct_per_uid(parse_loan_amounts(spark, tables_dir), LOAN_ID, LOAN_AMOUNT, approx=True)


def flag_valid_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loan row flagged valid unless its id carries two distinct amounts."""
    return flag_valid(parse_loan_amounts(spark, tables_dir), LOAN_ID, LOAN_AMOUNT)


def merge_unique_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (id, amount) of ids whose amounts do not conflict."""
    return consolidate_side(parse_loan_amounts(spark, tables_dir), rules(), LOAN_SIDE).merged


def merge_unique_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (reference, amount) of references whose amounts do not conflict."""
    return consolidate_side(portfolio_amounts(spark, tables_dir), rules(), PORTFOLIO_SIDE).merged


def quarantine_portfolio_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every portfolio row of a reference reported with two or more distinct amounts."""
    return tag_reason(quarantine_conflicts(portfolio_amounts(spark, tables_dir), REF, REF_AMOUNT), CONFLICT)


def reconcile_loans(loans: DataFrame, portfolio: DataFrame, rule_set: dict | None = None) -> Result:
    """The loans reconciliation of two frames."""
    return reconcile(loans, portfolio, rule_set or rules())


def _run(spark: SparkSession, tables_dir: str, rule_set: dict, job: str, out_dir: str | None) -> DataFrame:
    result = reconcile_loans(read_table(spark, tables_dir, LOANS), read_table(spark, tables_dir, PORTFOLIO), rule_set)
    return publish(result, job, out_dir).stacked(OUTPUT_NAMES)


def recon_loans(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loans against the portfolio: ``side, LOAN_ID, AMOUNT, reason``; partner-only loans not reported.

    Writes the three result folders (the partner side's holds only
    quarantined rows) and returns the rows read back from them.
    """
    return _run(spark, tables_dir, rules(), "recon_loans", out_dir)


def recon_loans_both_sides_all(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The loans job with partner loans the lender's file does not support also reported."""
    r = rules()
    r["matchingRules"]["fileMatchType"]["portfolio"] = "ALL"
    return _run(spark, tables_dir, r, "recon_loans_both_sides_all", out_dir)


def export_fixed_width(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The loans result as a fixed-width report, one row per text line.

    The report is also written as text part files, each led by the header
    and dashed rule (to ``out_dir``, or a fresh folder under the shared
    checkpoint folder).
    """
    result = reconcile_loans(read_table(spark, tables_dir, LOANS), read_table(spark, tables_dir, PORTFOLIO))
    rows = result.stacked(OUTPUT_NAMES).select("LOAN_ID", F.col("AMOUNT").cast("string").alias("AMOUNT"), "reason")
    sink_fixed_width(rows, out_dir or new_run_dir(spark, "export_fixed_width"), REPORT_WIDTHS)
    return fixed_width_lines(rows, REPORT_WIDTHS)
