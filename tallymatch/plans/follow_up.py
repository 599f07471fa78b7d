"""What users ask after a reconciliation: which rows lie behind its results?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymatch.functions.money import MONEY_TYPE
from tallymatch.operators.attach import attach
from tallymatch.operators.match import unmatched_left
from tallymatch.operators.reasons import CONFLICT, UNMATCHED
from tallymatch.plans import book_bank, loans, payouts
from tallymatch.plans.engine import consolidate_side, prepare_side
from tallymatch.result import REASON
from tallymatch.sources.tables import read_table
from tallymatch.workdir import has_checkpoint_root

MATCHED = "matched"


def trace_exceptions(book: DataFrame, bank: DataFrame, rules: dict | None = None) -> DataFrame:
    """The receipts behind every book total that the bank doesn't confirm.

    One row per receipt, with its reference and amount, the total it is part
    of, and what the bank reports for the same reference: ``in_bank`` is
    whether any statement line names it, ``bank_total`` the sum of its
    readable debits, ``difference`` what the book has more.  Receipts without
    reference are listed under their common total; the bank never has it.
    """
    rules = rules or book_bank.rules()
    stage = has_checkpoint_root(book.sparkSession)
    receipts = prepare_side(book, rules, book_bank.BOOK_SIDE, book_bank.BOOK, ["receiptid"])
    lines = prepare_side(bank, rules, book_bank.BANK_SIDE, book_bank.BANK)
    in_book = consolidate_side(receipts, rules, book_bank.BOOK_SIDE, materialize=stage).merged
    in_bank = consolidate_side(lines, rules, book_bank.BANK_SIDE, materialize=stage).merged

    broken = unmatched_left(in_book, in_bank, rules["matchingRules"]["matchCondition"], distinct=False)
    reported = in_bank.where("TRANSACTION_REF is not null").select("TRANSACTION_REF", F.col("AMOUNT").alias("bank_total"), F.lit(True).alias("in_bank"))
    facts = broken.withColumnRenamed("AMOUNT", "book_total").join(reported, "TRANSACTION_REF", "left")
    return attach(receipts.select("receiptid", "TRANSACTION_REF", "AMOUNT"), facts, ["TRANSACTION_REF"]).select(
        "receiptid",
        "TRANSACTION_REF",
        "AMOUNT",
        "book_total",
        F.coalesce("in_bank", F.lit(False)).alias("in_bank"),
        "bank_total",
        (F.col("book_total") - F.col("bank_total")).try_cast(MONEY_TYPE).alias("difference"),
    )


def follow_loans(loan_rows: DataFrame, portfolio: DataFrame, paid: DataFrame) -> DataFrame:
    """Every loan with the outcome of both reconciliations it takes part in.

    ``portfolio_outcome`` is whether the partner reports the loan with the
    same amount, ``payout_outcome`` whether the bank paid its beneficiary the
    total due: ``matched`` or the reason why not.  All loans of a beneficiary
    share the latter.  One row per row of ``loan_rows``, repeats included.
    """
    by_loan, by_name = loans.rules(), payouts.rules()
    payable_columns = by_name["validationRules"]["payables"]["checkColumns"]
    keys = [loans.LOAN_ID, loans.LOAN_AMOUNT]
    rows = prepare_side(loan_rows, by_loan, loans.LOAN_SIDE, loans.LOANS, payable_columns)
    rows = prepare_side(rows, by_name, payouts.PAYABLE_SIDE, payouts.PAYABLES, keys).select(*keys, payouts.NAME)

    confirmed = loans.reconcile_loans(loan_rows, portfolio)
    outcome = F.coalesce(F.col(REASON), F.lit(MATCHED))
    of_loan = confirmed.matched.withColumn(REASON, F.lit(None).cast("string")).unionByName(confirmed.unmatched_left)
    of_loan = of_loan.select(*keys, outcome.alias("portfolio_outcome")).distinct()

    settled = payouts.reconcile_payouts(paid, loan_rows)
    of_name = settled.matched.select(payouts.NAME, F.lit(MATCHED).alias("payout_outcome")).unionByName(
        settled.unmatched_left.where(F.col(REASON) == CONFLICT).select(payouts.NAME, F.col(REASON).alias("payout_outcome"))
    ).distinct()
    known = attach(attach(rows, of_loan, keys), of_name, [payouts.NAME], "left")
    return known.select(
        F.col(loans.LOAN_ID).alias("LOAN_ID"),
        F.col(loans.LOAN_AMOUNT).alias("LOAN_AMOUNT"),
        payouts.NAME,
        "portfolio_outcome",
        F.coalesce("payout_outcome", F.lit(UNMATCHED)).alias("payout_outcome"),
    )


def age_open(book: DataFrame, bank: DataFrame, rules: dict | None = None) -> DataFrame:
    """Each unbroken period in which book and bank totals of a reference differed.

    ``opened_on`` is its first day, ``settled_on`` the first later day that
    ends with equal totals (NULL: still open), ``balance`` the last difference,
    negative if the bank is ahead.  Receipts count from their value date,
    lines from their transaction date; rows without reference, amount or
    readable date take no part, nor do references that only the bank has.

    Rows are summed for each reference and day first, so the windows see at
    most one row for each day, however many receipts share a reference.
    """
    rules = rules or book_bank.rules()
    receipts = prepare_side(book, rules, book_bank.BOOK_SIDE, book_bank.BOOK, ["valuedate"])
    lines = prepare_side(bank, rules, book_bank.BANK_SIDE, book_bank.BANK, ["Txn_Date"])
    moves = receipts.select("TRANSACTION_REF", value_day().alias("day"), "AMOUNT", F.lit(True).alias("in_book")).unionByName(
        lines.select("TRANSACTION_REF", line_day().alias("day"), (-F.col("AMOUNT")).alias("AMOUNT"), F.lit(False).alias("in_book"))
    )
    days = moves.where("TRANSACTION_REF <> '' and day is not null and AMOUNT is not null").groupBy("TRANSACTION_REF", "day")
    days = days.agg(F.sum("AMOUNT").alias("change"), F.max("in_book").alias("in_book"))

    whole = Window.partitionBy("TRANSACTION_REF")
    so_far = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    differs = F.col("balance") != 0
    opens = differs & (F.col("balance") == F.col("change"))
    daily = days.select("TRANSACTION_REF", "day", "change", F.max("in_book").over(whole).alias("in_book"), F.sum("change").over(so_far).alias("balance"))
    periods = daily.where("in_book").withColumn("period", F.count(F.when(opens, 1)).over(so_far)).where("period > 0")
    return periods.groupBy("TRANSACTION_REF", "period").agg(
        F.min("day").alias("opened_on"),
        F.min(F.when(~differs, F.col("day"))).alias("settled_on"),
        F.max_by("balance", F.when(differs, F.col("day"))).try_cast(MONEY_TYPE).alias("balance"),
    ).drop("period")


def value_day() -> Column:
    """The day from which a receipt counts."""
    return F.try_to_date("valuedate", "dd-MM-yyyy")


def line_day() -> Column:
    """The day of a statement line."""
    return F.try_to_date("Txn_Date", "dd MMM yyyy")


def match_by_amount(receipts: DataFrame, lines: DataFrame, days: int = book_bank.DATE_WINDOW_DAYS) -> DataFrame:
    """Each receipt with every statement line of the same amount at most ``days`` days away.

    ``receipts`` has the columns ``receiptid, AMOUNT, day``, ``lines`` has
    ``AMOUNT, day, Txn_Date, Description``.  ``certain`` marks a pair whose
    receipt and line have no other candidate.  A receipt without candidates
    gives one row without line.

    Whether a pair is certain follows from the number of receipts and lines
    for each amount and day, so candidates are never counted pair by pair.
    """
    spot = ["AMOUNT", "day"]
    of_day = receipts.dropna(subset=spot).groupBy(*spot).agg(F.count("*").alias("n_receipts"))
    reach = F.explode(F.sequence(F.date_sub("day", days), F.date_add("day", days)))
    near = of_day.select("AMOUNT", F.col("day").alias("valued"), "n_receipts", reach.alias("day"))
    met = near.join(lines.groupBy(*spot).agg(F.count("*").alias("n_lines")), spot)
    met = met.withColumn("rivals", F.sum("n_receipts").over(Window.partitionBy(*spot)))
    found = met.groupBy("AMOUNT", F.col("valued").alias("day")).agg(
        ((F.sum("n_lines") == 1) & (F.max("rivals") == 1)).alias("certain"), F.collect_list("day").alias("line_days")
    )
    placed = receipts.join(found, spot, "left").select(
        "receiptid", "AMOUNT", F.coalesce("certain", F.lit(False)).alias("certain"), F.explode_outer("line_days").alias("day")
    )
    return placed.join(lines, spot, "left").select("receiptid", "AMOUNT", "Txn_Date", "Description", "certain")


def age_open_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For how long the book and bank totals of each payment reference differed."""
    return age_open(*(read_table(spark, tables_dir, t) for t in (book_bank.BOOK, book_bank.BANK)))


def match_unkeyed_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement lines that may belong to the receipts without usable reference, such as cash and cheques."""
    book, bank = (read_table(spark, tables_dir, t) for t in (book_bank.BOOK, book_bank.BANK))
    unkeyed = "coalesce(TRANSACTION_REF, '') = ''"
    receipts = prepare_side(book, book_bank.rules(), book_bank.BOOK_SIDE, book_bank.BOOK, ["receiptid", "valuedate"]).where(unkeyed)
    lines = prepare_side(bank, book_bank.rules(), book_bank.BANK_SIDE, book_bank.BANK, ["Txn_Date", "Description"]).where(unkeyed)
    return match_by_amount(
        receipts.select("receiptid", "AMOUNT", value_day().alias("day")).dropDuplicates(["receiptid"]),
        lines.select("AMOUNT", line_day().alias("day"), "Txn_Date", "Description"),
    )


def trace_book_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The receipts behind every book total the bank statement doesn't confirm."""
    return trace_exceptions(*(read_table(spark, tables_dir, t) for t in (book_bank.BOOK, book_bank.BANK)))


def loan_recon_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every disbursed loan with what the portfolio and the payouts say of it."""
    return follow_loans(*(read_table(spark, tables_dir, t) for t in (loans.LOANS, loans.PORTFOLIO, payouts.PAYOUTS)))
