"""Money parsing.

Exports carry amounts as text (``1,234.50``, `` 1,234.50 ``, ``NA``, ``Rs.1,234.00``,
empty).  Amounts are read into an exact decimal so that sums and equality
tests do not invent mismatches the way binary floating point does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact type used for money unless a caller asks for another one.
MONEY_TYPE = "decimal(28,6)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(c, money_type: str = MONEY_TYPE) -> Column:
    """Amount text with every comma removed and outer spaces ignored; NULL unless a number."""
    return F.trim(F.regexp_replace(_col(c), ",", "")).try_cast(money_type)


def parse_plain_amount(c, money_type: str = MONEY_TYPE) -> Column:
    """Amount text read as a plain number (no comma removal); NULL unless a number."""
    return F.trim(_col(c)).try_cast(money_type)


def add_plain_amounts(a, b, money_type: str = MONEY_TYPE) -> Column:
    """Sum of two plain-number texts; NULL when either one is not a number."""
    return (parse_plain_amount(a, money_type) + parse_plain_amount(b, money_type)).try_cast(money_type)


def amounts_equal(text, number, money_type: str = MONEY_TYPE) -> Column:
    """Amount text equal to a number, compared as numbers (``100`` equals ``100.0``; junk equals nothing)."""
    other = F.col(number) if isinstance(number, str) else number
    return parse_plain_amount(text, money_type) == other
