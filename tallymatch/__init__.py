"""tallymatch: rule-driven reconciliation of two tables on Spark.

A reconciliation reads two sides (a ledger and a bank statement, a payables
file and bank payouts, a loan file and a partner's portfolio report), checks
the columns the rules require, derives keys and amounts with Spark SQL,
consolidates repeated rows (SUM or UNIQUE), sets aside keys whose values
conflict, and matches the two sides on any SQL condition.  The result is the
matched side-1 rows and each side's exceptions with a reason.

Every operator is a plain ``DataFrame -> DataFrame`` function; the caller owns
the ``SparkSession`` and nothing here changes its settings.
"""

from tallymatch.errors import MissingColumnsError, RuleError
from tallymatch.functions.money import MONEY_TYPE, parse_amount, parse_plain_amount
from tallymatch.plans.engine import reconcile
from tallymatch.plans.rules import load_rules
from tallymatch.result import Result, summarize

__all__ = [
    "MONEY_TYPE",
    "MissingColumnsError",
    "Result",
    "RuleError",
    "load_rules",
    "parse_amount",
    "parse_plain_amount",
    "reconcile",
    "summarize",
]
