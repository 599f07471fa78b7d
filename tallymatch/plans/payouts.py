"""Bank payouts against disbursal payables, per beneficiary.

Side 1 is the bank's payout file, taken as it is: the payout amount stays
text and a beneficiary paid two different amount texts is quarantined.
Side 2 is the lender's payables file: the payable is the merchant plus the
customer part, the beneficiary whichever name is filled in, summed per name.
Both sides are ``ALL``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymatch.functions.money import parse_plain_amount
from tallymatch.operators.consolidate import (
    check_unique,
    keep_consistent,
    merge_rows,
    merge_sum,
    quarantine_conflicts,
)
from tallymatch.operators.match import tag_reason
from tallymatch.operators.reasons import CONFLICT
from tallymatch.plans.engine import prepare_side, reconcile
from tallymatch.plans.rules import load_rules
from tallymatch.result import REASON, Result
from tallymatch.sinks.csv_sink import publish
from tallymatch.sources.tables import read_table

PAYOUTS = "bank_payouts"
PAYABLES = "loan_payables"
PAYOUT_SIDE, PAYABLE_SIDE = 0, 1
NAME, AMOUNT = "BENEFICIARY_NAME", "AMOUNT"


def rules() -> dict:
    """A fresh copy of the bundled payouts rule set."""
    return load_rules("payouts")


def payout_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side 1 after validation: beneficiary name and amount text, untouched."""
    return prepare_side(read_table(spark, tables_dir, PAYOUTS), rules(), PAYOUT_SIDE, PAYOUTS)


def derive_payables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payables with ``AMOUNT`` (merchant plus customer payable) and ``BENEFICIARY_NAME`` derived."""
    return prepare_side(read_table(spark, tables_dir, PAYABLES), rules(), PAYABLE_SIDE, PAYABLES)


def merge_sum_payables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payables summed per beneficiary name: what the bank should have paid each."""
    return merge_sum(derive_payables(spark, tables_dir), [NAME], [AMOUNT])


def check_unique_payouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each beneficiary name determines a single payout amount text."""
    return check_unique(payout_rows(spark, tables_dir), NAME, AMOUNT)


def quarantine_payout_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payout of a beneficiary paid two or more distinct amount texts, with the reason."""
    return tag_reason(quarantine_conflicts(payout_rows(spark, tables_dir), NAME, AMOUNT), CONFLICT)


def keep_consistent_payouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payouts of beneficiaries with one amount text, one row per (name, amount)."""
    return keep_consistent(payout_rows(spark, tables_dir), NAME, AMOUNT)


def merge_rows_payables_multi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payables under two rules at once: one account per beneficiary (UNIQUE) and summed amounts (SUM).

    Beneficiaries paid into two or more accounts are quarantined row by row;
    the rest are summed per (name, account).
    """
    derived = prepare_side(
        read_table(spark, tables_dir, PAYABLES), _with_account(rules()), PAYABLE_SIDE, PAYABLES
    )
    merged, quarantined = merge_rows(
        derived.select(NAME, "BENE_ACCOUNT_NO", AMOUNT),
        NAME,
        [NAME, "BENE_ACCOUNT_NO", AMOUNT],
        {"BENE_ACCOUNT_NO": "UNIQUE", AMOUNT: "SUM"},
    )
    return merged.withColumn(REASON, F.lit(None).cast("string")).unionByName(tag_reason(quarantined, CONFLICT))


def _with_account(r: dict) -> dict:
    checks = r["validationRules"]["payables"]["checkColumns"]
    r["validationRules"]["payables"]["checkColumns"] = checks + ["BENE_ACCOUNT_NO"]
    return r


def reconcile_payouts(payouts: DataFrame, payables: DataFrame, rule_set: dict | None = None) -> Result:
    """The payouts reconciliation of two frames."""
    return reconcile(payouts, payables, rule_set or rules())


def stack_payouts(result: Result) -> DataFrame:
    """``side, BENEFICIARY_NAME, AMOUNT_TEXT, AMOUNT, reason``: side 1 keeps the text it paid."""
    left = [F.col(NAME), F.col(AMOUNT).alias("AMOUNT_TEXT"), parse_plain_amount(AMOUNT).alias(AMOUNT)]
    right = [F.col(NAME), F.lit(None).cast("string").alias("AMOUNT_TEXT"), F.col(AMOUNT)]
    return result.stacked(left=left, right=right)


def recon_payouts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Payouts reconciled against summed payables, exceptions of both sides included.

    Writes the three result folders and returns the rows read back from them.
    """
    result = reconcile_payouts(read_table(spark, tables_dir, PAYOUTS), read_table(spark, tables_dir, PAYABLES))
    return stack_payouts(publish(result, "recon_payouts", out_dir))


def union_exceptions_payouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side-1 exception report: quarantined payouts and payouts without a matching payable."""
    result = reconcile_payouts(read_table(spark, tables_dir, PAYOUTS), read_table(spark, tables_dir, PAYABLES))
    return result.unmatched_left.select(NAME, AMOUNT, REASON)


def successful_payouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bank payouts that arrived; others count for nothing, not even as exceptions."""
    return read_table(spark, tables_dir, PAYOUTS).where("STATUS = 'SUCCESS'")


def recon_payouts_by_account(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Successful payouts against payables per beneficiary and account.

    Columns ``side, BENEFICIARY_NAME, ACCOUNT, AMOUNT, reason``.  Side 1 sums
    the beneficiary's successful payouts per account; side 2 sums payables
    per beneficiary, quarantining a beneficiary whose payables name two
    accounts.  Writes the three result folders and returns what it wrote.
    """
    result = reconcile(
        successful_payouts(spark, tables_dir), read_table(spark, tables_dir, PAYABLES), load_rules("payouts_by_account")
    )
    return publish(result, "recon_payouts_by_account", out_dir).stacked([NAME, "ACCOUNT", AMOUNT])
