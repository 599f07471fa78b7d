"""Order ledgers: line amounts against a bank feed of order totals, and return-flag consistency.

The ledger has one row per order line (``txn``, ``cents``) and is summed per
order.  The bank feed has one row per reported order total; an order it
reports with two different totals is quarantined.  Amounts are integer
cents, so sums and comparisons are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymatch.operators.consolidate import check_unique, merge_rows
from tallymatch.operators.match import tag_reason
from tallymatch.operators.reasons import CONFLICT
from tallymatch.plans.engine import reconcile
from tallymatch.result import REASON, Result
from tallymatch.sources.tables import read_table

TXN, CENTS = "txn", "cents"
EXACT_CONDITION = "df1.txn = df2.txn AND df1.cents = df2.cents"


def tolerance_condition(cents: int) -> str:
    """Equal order and totals at most ``cents`` apart."""
    return f"df1.txn = df2.txn AND abs(df1.cents - df2.cents) <= {int(cents)}"


def ledger_rules(tolerance_cents: int = 0, bank_merge: bool = True, bank_policy: str = "ALL") -> dict:
    """Rule set: ledger SUM per order (ALL); bank UNIQUE per order (or as is)."""
    merge = {"ledger": {"requiredColumns": [TXN, CENTS], "uniqueColumn_UID": TXN, "columnMergeType": {CENTS: "SUM"}}}
    merge["bank"] = (
        {"requiredColumns": [TXN, CENTS], "uniqueColumn_UID": TXN, "columnMergeType": {CENTS: "UNIQUE"}}
        if bank_merge
        else None
    )
    return {
        "mergeRows": merge,
        "matchingRules": {
            "matchCondition": tolerance_condition(tolerance_cents) if tolerance_cents else EXACT_CONDITION,
            "fileMatchType": {"ledger": "ALL", "bank": bank_policy},
        },
    }


def reconcile_ledger(ledger: DataFrame, bank: DataFrame, tolerance_cents: int = 0) -> Result:
    """Ledger totals per order against the bank feed, both sides reported (ALL / ALL)."""
    return reconcile(ledger.select(TXN, CENTS), bank.select(TXN, CENTS), ledger_rules(tolerance_cents))


def recon_ledger_vs_bank(ledger: DataFrame, bank: DataFrame, tolerance_cents: int = 0) -> DataFrame:
    """``side, txn, cents, reason`` for every matched, unmatched and quarantined row."""
    return reconcile_ledger(ledger, bank, tolerance_cents).stacked([TXN, CENTS])


def confirm_ledger_totals(ledger: DataFrame, bank: DataFrame) -> DataFrame:
    """Which ledger totals the bank feed confirms, the feed taken as it is (no consolidation)."""
    r = ledger_rules(bank_merge=False, bank_policy="SOME")
    return reconcile(ledger.select(TXN, CENTS), bank.select(TXN, CENTS), r).stacked([TXN, CENTS])


def _flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lineitem").select("l_orderkey", "l_returnflag")


def returnflag_unique_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each order's lines agree on one return flag."""
    return check_unique(_flags(spark, tables_dir), "l_orderkey", "l_returnflag")


def returnflag_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with one return flag, consolidated; orders with conflicting flags set aside with a reason."""
    merged, quarantined = merge_rows(
        _flags(spark, tables_dir), "l_orderkey", ["l_orderkey", "l_returnflag"], {"l_returnflag": "UNIQUE"}
    )
    return merged.withColumn(REASON, F.lit(None).cast("string")).unionByName(tag_reason(quarantined, CONFLICT))
