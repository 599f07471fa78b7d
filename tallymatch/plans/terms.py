"""Loans on whose terms the lender and the partner disagree.

The loans reconciliation compares amounts only.  This report compares every
term that both files carry, and tells what each of them says.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymatch.functions.money import parse_amount
from tallymatch.functions.text import NA_TEXT
from tallymatch.operators.prepare import quote, require_columns
from tallymatch.plans import loans
from tallymatch.sources.tables import read_table


def compare_terms(left: DataFrame, right: DataFrame, ids: tuple[str, str], terms: Mapping[str, tuple[Column, Column]]) -> DataFrame:
    """``LOAN_ID, term, values_1, values_2`` for each term whose values differ between the sides.

    ``ids`` names each side's id column, ``terms`` gives each term's value on
    either side, NULL where there is none.  A side's values are the distinct
    ones over all its rows of an id, sorted as text, so repeated rows change
    nothing.  An id that one side lacks gives the single term ``id``.  Rows
    without id take no part.
    """

    def stated(df: DataFrame, side: int) -> DataFrame:
        key = F.col(quote(ids[side]))
        values = [F.array_sort(F.collect_set(of_sides[side].cast("string"))).alias(f"t{i}") for i, of_sides in enumerate(terms.values())]
        return df.where(key.isNotNull()).groupBy(key.alias("id")).agg(*values)

    both = stated(left, 0).alias("a").join(stated(right, 1).alias("b"), F.col("a.id") == F.col("b.id"), "full")
    compared = F.array(
        *(F.struct(F.lit(t).alias("term"), F.col(f"a.t{i}").alias("values_1"), F.col(f"b.t{i}").alias("values_2")) for i, t in enumerate(terms))
    )
    present = [F.array_compact(F.array(f"{side}.id")).alias(f"values_{n}") for n, side in enumerate("ab", 1)]
    missing = reduce(lambda x, y: x | y, (F.col(f"{side}.id").isNull() for side in "ab"))
    differing = F.when(missing, F.array(F.struct(F.lit("id").alias("term"), *present))).otherwise(
        F.filter(compared, lambda t: t["values_1"] != t["values_2"])
    )
    return both.select(F.coalesce("a.id", "b.id").alias("LOAN_ID"), F.inline(differing))


def filled(c: str) -> Column:
    """The text of column ``c``; NULL where it is empty or the placeholder for no value."""
    return F.when(~F.col(quote(c)).isin("", NA_TEXT), F.col(quote(c)))


def compare_loan_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount, borrower, disbursal date and tenure of each loan in the lender's file and the partner's report."""
    ours = require_columns(
        read_table(spark, tables_dir, loans.LOANS), [loans.LOAN_ID, loans.LOAN_AMOUNT, "CUSTOMER_NAME", "DISBURSAL_DATE", "TENURE"], loans.LOANS
    )
    theirs = require_columns(
        read_table(spark, tables_dir, loans.PORTFOLIO),
        [loans.REF, loans.REF_AMOUNT, "Borrower_Name", "Disbursal_Date", "Tenure_Months"],
        loans.PORTFOLIO,
    )
    terms = {
        "amount": (parse_amount(loans.LOAN_AMOUNT), parse_amount(loans.REF_AMOUNT)),
        "borrower": (filled("CUSTOMER_NAME"), filled("Borrower_Name")),
        "disbursal_date": (F.try_to_date("DISBURSAL_DATE", "yyyy-MM-dd"), F.try_to_date("Disbursal_Date", "dd/MM/yyyy")),
        "tenure": (filled("TENURE"), filled("Tenure_Months")),
    }
    return compare_terms(ours, theirs, (loans.LOAN_ID, loans.REF), terms)
