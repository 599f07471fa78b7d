"""Running totals over many blocks, and the reports on hand-worked rows."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tallymatch.operators.running import running
from tallymatch.plans import follow_up, profile
from tallymatch.plans.settlement import settle
from tallymatch.plans.terms import compare_terms, filled

from .helpers import D, rows_of, text_frame

ENTRY = "name string, id string, day date, amount decimal(28,6)"


@pytest.fixture(scope="module")
def many_blocks(spark):
    """A child session that keeps small shuffle partitions apart, so that groups span several blocks."""
    child = spark.newSession()
    child.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    child.conf.set("spark.sql.shuffle.partitions", "7")
    return child


def test_running_values_equal_a_plain_loop(many_blocks):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "a", "a", "a", "b", None]), i, rng.choice([None, i]), rng.choice([None, rng.randrange(9)])) for i in range(400)]
    frame = many_blocks.createDataFrame(rng.sample(rows, len(rows)), "k string, at int, seen int, n int")
    expected, total, last = [], {}, {}
    for k, at, seen, n in rows:
        if n is not None:
            total[k] = total.get(k, 0) + n
        if seen is not None:
            last[k] = seen
        expected.append((k, at, last.get(k), total.get(k)))
    got = running(frame, ["k"], ["at"], totals=["n"], latest=["seen"])
    assert got.columns == frame.columns
    assert Counter(map(tuple, got.collect())) == Counter(expected)


def test_running_total_splits_equal_rows_and_takes_empty_input(many_blocks):
    frame = many_blocks.createDataFrame([("a", 1, 1)] * 300, "k string, at int, n int")
    assert sorted(r.n for r in running(frame, ["k"], ["at"], totals=["n"]).collect()) == list(range(1, 301))
    assert running(frame.limit(0), ["k"], ["at"], totals=["n"]).collect() == []


def test_payouts_pay_the_oldest_loans_first(many_blocks):
    def entries(*rows):
        return many_blocks.createDataFrame([(n, i, d, Decimal(a)) for n, i, d, a in rows], ENTRY)

    owed = entries(
        ("Asha", "L2", date(2026, 10, 2), 50), ("Asha", "L1", date(2026, 10, 1), 100), ("Asha", "L3", None, 70), ("Ravi", "L4", None, 10)
    )
    paid = entries(("Asha", "P1", date(2026, 10, 5), 100), ("Asha", "P2", date(2026, 10, 6), 80), ("Mina", "P3", None, 5))
    assert rows_of(settle(owed, paid)) == Counter([
        ("Asha", "L1", "P1", D(100)),
        ("Asha", "L2", "P2", D(50)),
        ("Asha", "L3", "P2", D(30)),
        ("Asha", "L3", None, D(40)),
        ("Ravi", "L4", None, D(10)),
        ("Mina", None, "P3", D(5)),
    ])


def test_payouts_and_loans_add_up_in_a_large_group(many_blocks):
    rng = random.Random(6)

    def entries(letter, n):
        rows = [("hot", f"{letter}{i:03}", date(2026, 10, 1 + i % 28), Decimal(rng.randint(1, 40))) for i in range(n)]
        return many_blocks.createDataFrame(rows, ENTRY), {r[1]: D(r[3]) for r in rows}

    (owed, dues), (paid, sent) = entries("L", 300), entries("P", 250)
    of_loan, of_payout = Counter(), Counter()
    rows = settle(owed, paid).collect()
    for r in rows:
        of_loan[r.LENDER_LOAN_ID] += r.AMOUNT
        of_payout[r.PAYOUT_ID] += r.AMOUNT
    assert {k: v for k, v in of_loan.items() if k} == dues
    assert {k: v for k, v in of_payout.items() if k} == sent
    assert len(rows) <= len(dues) + len(sent)


def test_reference_settles_and_opens_again(spark):
    book = text_frame(spark, ["paymenttype", "transactionref", "Account_No", "receiptamount", "valuedate"], [
        ("NEFT", "SBIN1", None, "100", "01-10-2026"),
        ("NEFT", "SBIN1", None, "20", "09-10-2026"),
        ("NEFT", "", None, "7", "01-10-2026"),
        ("NEFT", "SBIN1", None, "7", "someday"),
    ])
    bank = text_frame(spark, ["Description", "Debit", "Txn_Date"], [
        ("TO NEFT UTR SBIN1 A", "60", "02 Oct 2026"),
        ("TO NEFT UTR SBIN1 A", "40", "04 Oct 2026"),
        ("TO NEFT UTR SBIN2 B", "40", "04 Oct 2026"),
    ])
    assert rows_of(follow_up.age_open(book, bank)) == Counter([
        ("SBIN1", date(2026, 10, 1), date(2026, 10, 4), D(40)),
        ("SBIN1", date(2026, 10, 9), None, D(20)),
    ])


def test_only_lone_candidates_are_certain(spark):
    money = "AMOUNT decimal(28,6), day date"
    day = date(2026, 10, 10)
    receipts = spark.createDataFrame(
        [("r1", Decimal(5), day), ("r2", Decimal(6), day), ("r3", Decimal(6), date(2026, 10, 16)), ("r4", None, day), ("r5", Decimal(5), None)],
        f"receiptid string, {money}",
    )
    lines = spark.createDataFrame(
        [(Decimal(5), date(2026, 10, 7), "a", "x"), (Decimal(5), date(2026, 10, 14), "b", "x"), (Decimal(6), date(2026, 10, 13), "c", "x")],
        f"{money}, Txn_Date string, Description string",
    )
    assert rows_of(follow_up.match_by_amount(receipts, lines)) == Counter([
        ("r1", D(5), "a", "x", True),
        ("r2", D(6), "c", "x", False),
        ("r3", D(6), "c", "x", False),
        ("r4", None, None, None, False),
        ("r5", D(5), None, None, False),
    ])


def test_terms_compare_as_sets(spark):
    ours = text_frame(spark, ["id", "who"], [("1", "Asha"), ("1", "Asha"), ("2", "Ravi"), ("3", "NA"), ("4", "Mina"), (None, "x")])
    theirs = text_frame(spark, ["ref", "name"], [("1", "Asha"), ("2", "Ravi"), ("2", "RAVI"), ("3", None), ("5", "Mina")])
    got = compare_terms(ours, theirs, ("id", "ref"), {"borrower": (filled("who"), filled("name"))})
    assert sorted(map(tuple, got.collect())) == [
        ("2", "borrower", ["Ravi"], ["RAVI", "Ravi"]),
        ("4", "id", ["4"], []),
        ("5", "id", [], ["5"]),
    ]


def test_shared_values_count_rows_on_both_sides(spark):
    left = text_frame(spark, ["a.b", "c"], [("x", "NA"), ("x", "y"), ("", None)])
    right = text_frame(spark, ["d"], [("x",), ("y",), ("y",), ("NA",), ("",)])
    assert rows_of(profile.shared_values(left, right)) == Counter([("a.b", "d", 1, 2, 1), ("c", "d", 1, 1, 2)])
    assert rows_of(profile.shared_values(left.limit(0), right)) == Counter([("a.b", "d", 0, 0, 0), ("c", "d", 0, 0, 0)])
