"""The reconciliation jobs run the way an operations team runs them: from an inbox of files.

The inbox is a file listing (``path``, ``modificationTime``, ``length``,
``content``).  Each job picks its two sides' files by the name prefixes of
its rule set, parses them on the executors, reconciles, writes the three
result folders and returns the written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymatch.plans import book_bank, loans, payouts
from tallymatch.plans.engine import reconcile
from tallymatch.result import Result
from tallymatch.sinks.csv_sink import write_and_reload
from tallymatch.sources.csv_files import parse_csv_files
from tallymatch.sources.inbox import load_side
from tallymatch.sources.landing import scan_by_prefix, side_files, side_prefixes, side_suffixes
from tallymatch.sources.tables import read_table
from tallymatch.sources.workbook import read_workbook_cells, read_workbook_sheet
from tallymatch.workdir import new_run_dir

LISTING = "landing_files"
STATEMENT_PREFIX = "Bank-Data-SBI"
PORTFOLIO_PREFIX = "Portfolio Report"
PORTFOLIO_SHEET = "Portfolio"
# Header of the partner's portfolio sheet.
PORTFOLIO_SHEET_COLUMNS = [
    "Loan_Reference", "Borrower_Name", "Loan_Amount", "Disbursal_Date",
    "Outstanding_Principal", "Branch", "Status",
]


def listing(spark: SparkSession, tables_dir: str, table: str = LISTING) -> DataFrame:
    """A file listing table (path, modificationTime, length, content); the inbox by default."""
    return read_table(spark, tables_dir, table)


def spread_listing(spark: SparkSession, tables_dir: str, table: str = LISTING) -> DataFrame:
    """The listing dealt out by path, so that files are parsed by many tasks however the table is stored."""
    return listing(spark, tables_dir, table).repartition(spark.sparkContext.defaultParallelism, "path")


def scan_landing_by_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbox files of the book-against-bank job with their side; fails when a side has none."""
    prefixes = [p for p, _ in side_prefixes(book_bank.rules())]
    return scan_by_prefix(listing(spark, tables_dir), prefixes)


def parse_landing_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bank-statement CSV file of the inbox as rows of text columns, with its path."""
    files = side_files(spread_listing(spark, tables_dir), STATEMENT_PREFIX, [".csv"])
    return parse_csv_files(files)


def parse_landing_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first sheet of every workbook in the inbox as (path, sheet, row, column, value) cells."""
    lst = spread_listing(spark, tables_dir)
    return read_workbook_cells(lst.where(lst["path"].endswith(".xlsx")))


def parse_workbook_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheet ``Portfolio`` of every portfolio workbook as a table; a workbook without it fails the job."""
    files = side_files(spread_listing(spark, tables_dir), PORTFOLIO_PREFIX, [".xlsx"])
    return read_workbook_sheet(files, PORTFOLIO_SHEET, PORTFOLIO_SHEET_COLUMNS)


def reconcile_inbox(inbox: DataFrame, rules: dict, **options) -> Result:
    """Read both sides of ``rules`` from an inbox listing and reconcile them.

    Only files of the types that the rules name count; others are ignored.

    ``options`` go to :func:`~tallymatch.plans.engine.reconcile`.
    """
    sides = []
    for i, ((prefix, sheet), suffixes) in enumerate(zip(side_prefixes(rules), side_suffixes(rules), strict=True)):
        checks = list((rules.get("validationRules") or {}).values())
        required = (checks[i] or {}).get("checkColumns") if i < len(checks) and checks[i] else None
        sides.append(load_side(inbox, prefix, sheet, required, suffixes))
    return reconcile(sides[0], sides[1], rules, **options)


def _run(spark: SparkSession, tables_dir: str, rules: dict, job: str, out_dir: str | None) -> Result:
    result = reconcile_inbox(spread_listing(spark, tables_dir), rules)
    return write_and_reload(result, out_dir or new_run_dir(spark, job))


def recon_book_vs_bank_from_landing(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Book against bank from the inbox's CSV files; writes the result folders and returns their rows."""
    result = _run(spark, tables_dir, book_bank.rules(), "recon_book_vs_bank_from_landing", out_dir)
    return result.stacked(book_bank.OUTPUT_NAMES)


def recon_payouts_from_landing(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bank payout files against the lender's recon files, from the inbox."""
    result = _run(spark, tables_dir, payouts.rules(), "recon_payouts_from_landing", out_dir)
    return payouts.stack_payouts(result)


def recon_loans_from_workbooks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lender recon CSV files against the partner's portfolio workbooks (sheet ``Portfolio``)."""
    result = _run(spark, tables_dir, loans.rules(), "recon_loans_from_workbooks", out_dir)
    return result.stacked(loans.OUTPUT_NAMES)
