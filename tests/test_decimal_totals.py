"""Totals of decimal columns beyond the range of a single value."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tallymatch.operators.consolidate import merge_rows, merge_sum

BIG = Decimal("99999999.99")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_totals_are_wider_than_their_values(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    rows = session.createDataFrame([("k", "a", BIG), ("k", "a", BIG)], "id string, account string, amount decimal(10,2)")
    assert merge_sum(rows, ["id"], "amount").first()["amount"] == 2 * BIG
    merged, quarantined = merge_rows(rows, "id", ["id", "account", "amount"], {"account": "UNIQUE", "amount": "SUM"})
    assert merged.first()["amount"] == 2 * BIG
    assert quarantined.count() == 0
