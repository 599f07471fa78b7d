"""Suggested payables equal a search through all names."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter
from decimal import Decimal

import pytest

from tallymatch.plans import partners, payouts

from .conftest import data_dirs
from .helpers import D


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def closest(asked, known):
    """``(name, amount, suggestion, edits)`` for each asked ``(name, amount)``, by trying every known name."""
    def folded(name):
        return unicodedata.normalize("NFC", name).lower().strip(" ")

    out = Counter()
    for name, amount in asked:
        tried = [(edits(folded(name), folded(k)), k) for k, a in known if a is not None and a == amount] if name is not None else []
        for n, k in tried:
            if n == min(tried)[0]:
                out[name, amount, k, n] += 1
        if not tried:
            out[name, amount, None, None] += 1
    return out


def test_most_similar_names_over_several_blocks(spark):
    rng = random.Random(3)
    known = {("".join(rng.choice("abé") for _ in range(rng.randint(0, 6))), Decimal(rng.choice([1, 1, 1, 2]))) for _ in range(150)}
    asked = {(("".join(rng.choice("ABé ") for _ in range(rng.randint(0, 7)))), Decimal(rng.choice([1, 2, 3]))) for _ in range(60)}
    asked |= {(None, Decimal(1)), ("ab", None)}
    schema = "name string, amount decimal(28,6)"
    got = partners.most_similar(spark.createDataFrame(sorted(asked, key=str), schema), spark.createDataFrame(sorted(known), schema), block_names=10)
    rows = Counter((r.name, r.amount, r.suggested_name, r.edits) for r in got.collect())
    assert rows == closest(asked, known)


@pytest.mark.parametrize("tables_dir", data_dirs(), ids=lambda d: d.rstrip("/").split("/")[-1])
def test_suggestions_for_unmatched_payouts(spark, tables_dir, scratch):
    rows = payouts.recon_payouts(spark, tables_dir, out_dir=f"{scratch}/p").where("reason = 'Match not Found'").collect()

    def amount(text):
        try:
            return D(text.replace(",", "").strip(" "))
        except (ArithmeticError, AttributeError):
            return None

    asked = {(r.BENEFICIARY_NAME, r.AMOUNT_TEXT): amount(r.AMOUNT_TEXT) for r in rows if r.side == 1}
    known = [(r.BENEFICIARY_NAME, r.AMOUNT) for r in rows if r.side == 2]
    expected = Counter()
    for (name, text), value in asked.items():
        expected.update((n, text, k, e) for n, _, k, e in closest([(name, value)], known))
    got = partners.suggest_payout_partners(spark, tables_dir)
    assert got.columns == ["BENEFICIARY_NAME", "AMOUNT_TEXT", "suggested_name", "edits"]
    assert Counter(map(tuple, got.collect())) == expected
