"""Reconciliation keys derived from free text.

The same logic is available as SQL text in the bundled rule sets
(``tallymatch/plans/rules``); these Column builders are for callers composing
their own DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A payment reference (UTR) of the collecting bank: 'SBIN' at a word start,
# then one or more ASCII word characters, longest run.
BANK_UTR_PATTERN = r"(?<![A-Za-z0-9_])SBIN[A-Za-z0-9_]+"
# Statement lines for transfers name the account right after this marker.
TRANSFER_MARKER = "TRANSFER TO"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def book_reference(payment_type, account, reference) -> Column:
    """Account number for ``IFT`` receipts, transaction reference for ``NEFT``, else NULL."""
    pt = _col(payment_type)
    return F.when(pt == "IFT", _col(account)).when(pt == "NEFT", _col(reference))


def contains_marker(text, marker: str) -> Column:
    """Whether ``text`` contains ``marker`` (case-sensitive)."""
    return F.instr(_col(text), marker) > 0


def extract_reference(text, pattern: str = BANK_UTR_PATTERN) -> Column:
    """First match of ``pattern`` in ``text``; ``''`` when there is none."""
    return F.regexp_extract(_col(text), pattern, 0)


def token_after(text, marker: str = TRANSFER_MARKER) -> Column:
    """The word after the first ``marker`` (up to any later one); NULL when absent."""
    after_marker = F.get(F.split(_col(text), marker), 1)
    return F.get(F.split(after_marker, r"\s+"), 1)


def bank_reference(description) -> Column:
    """Payment reference named by a statement line.

    Lines mentioning ``NEFT`` carry a bank UTR (``''`` if none is found);
    other lines take the word after ``TRANSFER TO`` (NULL when absent).
    """
    d = _col(description)
    return F.when(contains_marker(d, "NEFT"), extract_reference(d)).otherwise(token_after(d))


def concat_names(*cols) -> Column:
    """Names joined with no separator, NULL parts skipped (``''`` when all are NULL)."""
    return F.concat_ws("", *[_col(c) for c in cols])
