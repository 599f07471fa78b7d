"""Which payout paid for which loan.

The payouts reconciliation compares totals per beneficiary.  Where they
differ, users ask which loans are unpaid.  Here each payout pays its
beneficiary's loans in turn, oldest first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymatch.functions.money import MONEY_TYPE, parse_amount
from tallymatch.operators.prepare import require_columns
from tallymatch.operators.running import running
from tallymatch.plans import payouts
from tallymatch.plans.engine import prepare_side
from tallymatch.sources.tables import read_table

LOAN_ID, PAYOUT_ID = "LENDER_LOAN_ID", "PAYOUT_ID"
DISBURSED, PAID_ON = "DISBURSAL_DATE", "TXN_DATE"


def settle(owed: DataFrame, paid: DataFrame) -> DataFrame:
    """What each payout paid of each loan: ``BENEFICIARY_NAME, LENDER_LOAN_ID, PAYOUT_ID, AMOUNT``.

    ``owed`` and ``paid`` have the columns ``name, id, day, amount``, amounts
    above 0.  A name's loans and payouts are taken by day (none: last), id and
    amount.  What stays unpaid of a loan has no payout, what is left of a
    payout no loan.  Repeated rows count.

    Laid end to end, the loans of a name cover stretches of one line of money,
    and so do its payouts; a payout pays for a loan where the two overlap.
    Going back from the far end, each stretch meets the one that was last
    seen of the other kind, so loans and payouts are never compared pairwise.
    """
    columns = ["name", "id", "day", "amount"]
    both = owed.select(F.lit(True).alias("is_loan"), *columns).unionByName(paid.select(F.lit(False).alias("is_loan"), *columns))
    both = both.withColumns({"undated": F.col("day").isNull(), "end": F.col("amount")})
    laid = running(both, ["name", "is_loan"], ["undated", "day", "id", "amount"], totals=["end"])
    laid = laid.select("name", "is_loan", "id", (F.col("end") - F.col("amount")).alias("start"), "end")

    def total(of_loans: bool):
        return F.coalesce(F.sum(F.when(F.col("is_loan") == of_loans, F.col("amount"))), F.lit(0))

    # Beyond its last loan and its last payout, each name has an open stretch without id.
    sums = both.groupBy("name").agg(total(True).alias("owed"), total(False).alias("paid"))
    rest = [F.struct(F.lit(kind == "owed").alias("is_loan"), F.col(kind).alias("start")) for kind in ("owed", "paid")]
    rest = sums.select("name", F.inline(F.array(*rest))).withColumns(
        {"id": F.lit(None).cast("string"), "end": F.lit(None).cast(laid.schema["end"].dataType)}
    )

    stretch = F.struct("id", "start", "end")
    line = laid.unionByName(rest).select(
        "name",
        F.when(F.col("is_loan"), stretch).alias("loan"),
        F.when(~F.col("is_loan"), stretch).alias("payout"),
        (-F.col("end")).alias("back"),
    )
    met = running(line, ["name"], ["back"], latest=["loan", "payout"])
    overlap = F.least("loan.end", "payout.end") - F.greatest("loan.start", "payout.start")
    return met.where("loan is not null and payout is not null").where(overlap > 0).select(
        F.col("name").alias(payouts.NAME),
        F.col("loan.id").alias(LOAN_ID),
        F.col("payout.id").alias(PAYOUT_ID),
        overlap.try_cast(MONEY_TYPE).alias(payouts.AMOUNT),
    )


def settle_loans_from_payouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans paid by the successful payouts to their beneficiaries, unpaid rests and overpayments.

    Loans and payouts without a readable amount above 0 take no part.
    """
    loans = prepare_side(
        read_table(spark, tables_dir, payouts.PAYABLES), payouts.rules(), payouts.PAYABLE_SIDE, payouts.PAYABLES, [LOAN_ID, DISBURSED]
    )
    due = (parse_amount("MERCHANT_PAYABLE") + parse_amount("CUSTOMER_PAYABLE")).try_cast(MONEY_TYPE)
    owed = loans.select(
        F.col(payouts.NAME).alias("name"), F.col(LOAN_ID).alias("id"), F.try_to_date(DISBURSED, "yyyy-MM-dd").alias("day"), due.alias("amount")
    )
    sent = require_columns(payouts.successful_payouts(spark, tables_dir), [payouts.NAME, PAYOUT_ID, PAID_ON, payouts.AMOUNT], payouts.PAYOUTS)
    paid = sent.select(
        F.col(payouts.NAME).alias("name"),
        F.col(PAYOUT_ID).alias("id"),
        F.try_to_date(PAID_ON, "dd-MM-yyyy").alias("day"),
        parse_amount(payouts.AMOUNT).alias("amount"),
    )
    return settle(owed.where("amount > 0"), paid.where("amount > 0"))
