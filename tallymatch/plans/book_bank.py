"""Receipt book against bank statement.

Side 1 is the lender's receipt book, side 2 the collection account's
statement.  Each side derives a payment reference and an exact amount, sums
amounts per reference, and a book total is confirmed when the statement has
a total with the same reference and amount.  The bank side is ``SOME``: bank
totals the book does not know are not exceptions of this job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymatch.functions.text import blank_na
from tallymatch.operators.match import match_semi, match_within, tag_reason, unmatched_left, unmatched_right
from tallymatch.operators.prepare import derive_columns, keep_columns
from tallymatch.operators.reasons import UNMATCHED
from tallymatch.plans.engine import consolidate_side, prepare_side, reconcile
from tallymatch.plans.rules import load_rules
from tallymatch.result import Result
from tallymatch.sinks.csv_sink import publish, read_results, sink_results
from tallymatch.sources.tables import read_table
from tallymatch.workdir import new_run_dir

BOOK = "book_receipts"
BANK = "bank_statement"
BOOK_SIDE, BANK_SIDE = 0, 1
OUTPUT_NAMES = ["TRANSACTION_REF", "AMOUNT"]

# Book totals the statement reports within one paisa also count as confirmed.
TOLERANCE_CONDITION = (
    "df1.TRANSACTION_REF = df2.TRANSACTION_REF AND abs(df1.AMOUNT - df2.AMOUNT) <= 0.01"
)
# A statement line is backed by a receipt valued at most this many days away.
DATE_WINDOW_DAYS = 3


def rules() -> dict:
    """A fresh copy of the bundled book-against-bank rule set."""
    return load_rules("book_vs_bank")


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, BOOK), read_table(spark, tables_dir, BANK)


def keep_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The book's four required columns, in the file's column order."""
    checks = rules()["validationRules"]["book"]["checkColumns"]
    return keep_columns(read_table(spark, tables_dir, BOOK), checks, table=BOOK)


def blank_na_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The book's required columns with every cell exactly ``NA`` turned into ``''``."""
    df = keep_required_columns(spark, tables_dir)
    return df.select([blank_na(c).alias(c) for c in df.columns])


def derive_book_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book rows with ``TRANSACTION_REF`` and exact ``AMOUNT`` added."""
    return prepare_side(read_table(spark, tables_dir, BOOK), rules(), BOOK_SIDE, BOOK)


def derive_bank_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement lines with the payment reference and exact debit they name."""
    return prepare_side(read_table(spark, tables_dir, BANK), rules(), BANK_SIDE, BANK)


def merge_sum_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book amounts summed per reference (split payments become one total)."""
    return consolidate_side(derive_book_keys(spark, tables_dir), rules(), BOOK_SIDE).merged


def merge_sum_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement debits summed per reference (split and repeated lines joined)."""
    return consolidate_side(derive_bank_keys(spark, tables_dir), rules(), BANK_SIDE).merged


def _condition() -> str:
    return rules()["matchingRules"]["matchCondition"]


def match_book_to_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book totals the statement confirms with the same reference and amount."""
    return match_semi(merge_sum_book(spark, tables_dir), merge_sum_bank(spark, tables_dir), _condition())


def match_book_to_bank_tolerance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book totals the statement confirms within one paisa."""
    return match_semi(
        merge_sum_book(spark, tables_dir), merge_sum_bank(spark, tables_dir), TOLERANCE_CONDITION
    )


def match_receipts_within_rupee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single receipts with a statement line of the same reference at most one rupee away, nothing summed."""
    receipts = prepare_side(read_table(spark, tables_dir, BOOK), rules(), BOOK_SIDE, BOOK, ["receiptid"]).select("receiptid", *OUTPUT_NAMES)
    return match_within(receipts, derive_bank_keys(spark, tables_dir).select(*OUTPUT_NAMES), ["TRANSACTION_REF"], "AMOUNT", 1)


def unmatched_bank_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement totals no book total accounts for (the side-2 exceptions under ALL)."""
    out = unmatched_right(merge_sum_book(spark, tables_dir), merge_sum_bank(spark, tables_dir), _condition())
    return tag_reason(out, UNMATCHED)


def unmatched_book_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book totals the statement does not confirm, each once."""
    out = unmatched_left(
        merge_sum_book(spark, tables_dir), merge_sum_bank(spark, tables_dir), _condition(), distinct=False
    )
    return tag_reason(out, UNMATCHED)


def bank_unkeyed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement lines with no usable reference (NULL or ``''``), which a SUM merge lumps together."""
    lines = derive_bank_keys(spark, tables_dir)
    ref = F.col("TRANSACTION_REF")
    return lines.where(ref.isNull() | (ref == "")).select("Description", "Debit", "TRANSACTION_REF", "AMOUNT")


def dedup_book_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct whole row of the receipt book (NULL equals NULL)."""
    return read_table(spark, tables_dir, BOOK).dropDuplicates()


def _side_with(df: DataFrame, side: str, extra: list[str]) -> DataFrame:
    """A side's derived rows carrying ``extra`` raw columns along, untouched."""
    r = rules()
    checks = r["validationRules"][side]["checkColumns"]
    kept = keep_columns(df, extra + checks)
    blanked = kept.select([blank_na(c).alias(c) if c in checks else F.col(c) for c in kept.columns])
    return derive_columns(blanked, r["transformationRules"][side]["createColumns"])


def match_bank_lines_by_date_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement lines backed by a receipt of the same reference valued within three days.

    A range condition on dates would make the join compare every receipt with
    every line of a reference, and one pooled reference holds a large share
    of the book.  Instead each distinct (reference, value date) of the book is
    expanded to the seven dates it covers, and lines are semi-joined on exact
    (reference, date) equality.  The expanded side is bounded by the number
    of distinct reference-days, not by the number of receipts.
    """
    book, bank = _tables(spark, tables_dir)
    lines = _side_with(bank, "bank", ["Txn_Date"]).withColumn(
        "__day", F.try_to_date(F.col("Txn_Date"), "dd MMM yyyy")
    )
    receipts = _side_with(book, "book", ["valuedate"])
    day = F.try_to_date(F.col("valuedate"), "dd-MM-yyyy")
    covered = (
        receipts.select(F.col("TRANSACTION_REF").alias("__ref"), day.alias("__value_day"))
        .where(F.col("__ref").isNotNull() & F.col("__value_day").isNotNull())
        .distinct()
        .select(
            "__ref",
            F.explode(
                F.sequence(
                    F.date_sub("__value_day", DATE_WINDOW_DAYS), F.date_add("__value_day", DATE_WINDOW_DAYS)
                )
            ).alias("__covered_day"),
        )
        .distinct()
    )
    backed = lines.join(
        covered,
        (F.col("TRANSACTION_REF") == F.col("__ref")) & (F.col("__day") == F.col("__covered_day")),
        "left_semi",
    )
    return backed.select("Txn_Date", "Description", "Debit", "TRANSACTION_REF")


def reconcile_book_bank(book: DataFrame, bank: DataFrame, rule_set: dict | None = None, **kw) -> Result:
    """The book-against-bank reconciliation of two frames under ``rule_set`` (bundled rules by default)."""
    return reconcile(book, bank, rule_set or rules(), **kw)


def _run(spark: SparkSession, tables_dir: str, rule_set: dict, job: str, out_dir: str | None, **kw) -> DataFrame:
    book, bank = _tables(spark, tables_dir)
    result = reconcile_book_bank(book, bank, rule_set, **kw)
    return publish(result, job, out_dir).stacked(OUTPUT_NAMES)


def recon_book_vs_bank(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Book totals the statement confirms (reason NULL) and those it does not.

    Columns ``side, TRANSACTION_REF, AMOUNT, reason``.  Like every
    reconciliation job here it writes its three result folders as CSV (to
    ``out_dir``, or a fresh folder under the shared checkpoint folder) and
    returns the rows read back from them.
    """
    return _run(spark, tables_dir, rules(), "recon_book_vs_bank", out_dir)


def recon_book_vs_bank_double(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The same job with floating-point money, as rule files written for doubles compute it.

    Amounts are read, summed and compared as ``double``; sums that differ in
    the last bits then fail to match, which the exact default avoids.
    """
    r = rules()
    for side in ("book", "bank"):
        create = r["transformationRules"][side]["createColumns"]
        create["AMOUNT"] = create["AMOUNT"].replace("DECIMAL(28,6)", "DOUBLE")
    return _run(spark, tables_dir, r, "recon_book_vs_bank_double", out_dir, money_type="double")


def recon_book_vs_bank_tolerance(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The job with a one-paisa amount tolerance in the match condition."""
    r = rules()
    r["matchingRules"]["matchCondition"] = TOLERANCE_CONDITION
    return _run(spark, tables_dir, r, "recon_book_vs_bank_tolerance", out_dir)


def recon_book_vs_bank_strict_keys(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The job where an empty derived reference is no reference (NULL), so lumped totals never match."""
    r = rules()
    for side in ("book", "bank"):
        r["transformationRules"][side]["createColumns"]["TRANSACTION_REF"] = (
            "nullif(" + r["transformationRules"][side]["createColumns"]["TRANSACTION_REF"] + ", '')"
        )
    return _run(spark, tables_dir, r, "recon_book_vs_bank_strict_keys", out_dir)


def recon_book_vs_bank_unmerged(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Receipts against individual statement lines, no merging, exceptions on both sides (ALL / ALL)."""
    book = derive_book_keys(spark, tables_dir).select(*OUTPUT_NAMES)
    bank = derive_bank_keys(spark, tables_dir).select(*OUTPUT_NAMES)
    r = {"matchingRules": {"matchCondition": _condition(), "fileMatchType": {"book": "ALL", "bank": "ALL"}}}
    result = reconcile(book, bank, r)
    return publish(result, "recon_book_vs_bank_unmerged", out_dir).stacked(OUTPUT_NAMES)


def write_recon_outputs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the job, write its three CSV folders, and return every written row tagged with its folder.

    Without ``out_dir`` a fresh folder under the session's shared checkpoint
    folder is used.
    """
    out_dir = out_dir or new_run_dir(spark, "write_recon_outputs")
    book, bank = _tables(spark, tables_dir)
    result = reconcile_book_bank(book, bank)
    schemas = {name: frame.schema for name, frame in result.tables().items()}
    paths = sink_results(result, out_dir)
    rows = read_results(spark, paths, schemas)
    return rows.select("folder", *OUTPUT_NAMES, "reason")
