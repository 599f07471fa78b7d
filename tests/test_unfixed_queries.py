"""Queries without reference SQL, checked against brute force, accuracy bounds or sibling jobs."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallymatch.plans import audit, book_bank, landing, loans, payouts

from .conftest import data_dirs

DIRS = pytest.mark.parametrize("tables_dir", data_dirs(), ids=lambda d: d.rstrip("/").split("/")[-1])


@DIRS
def test_approximate_distinct_counts_stay_within_bounds(spark, tables_dir):
    exact = loans.distinct_per_uid_exact(spark, tables_dir)
    approx = loans.distinct_per_uid_approx(spark, tables_dir)
    assert exact.count() == approx.count()
    per_id_exact = {r.LENDER_LOAN_ID: r.distinct_count for r in exact.select("LENDER_LOAN_ID", "distinct_count").distinct().collect()}
    rows = approx.collect()
    off_15 = 0
    for r in rows:
        e = per_id_exact[r.LENDER_LOAN_ID]
        if e == 0:
            assert r.distinct_count == 0
            continue
        assert r.distinct_count >= 1
        assert abs(r.distinct_count - e) <= 0.5 * e
        off_15 += abs(r.distinct_count - e) > 0.15 * e
    assert off_15 <= 0.01 * len(rows)


@DIRS
def test_prefix_scan_equals_brute_force(spark, tables_dir):
    paths = pq.read_table(f"{tables_dir}/landing_files.parquet", columns=["path"]).column("path").to_pylist()
    expected = set()
    for p in paths:
        name = p.rsplit("/", 1)[-1]
        if name.startswith("Book-Data-SBI"):
            expected.add((p, 1))
        elif name.startswith("Bank-Data-SBI"):
            expected.add((p, 2))
    got = {(r.path, r.side) for r in landing.scan_landing_by_prefix(spark, tables_dir).collect()}
    assert got == expected


@DIRS
def test_generic_engine_agrees_with_the_dedicated_jobs(spark, tables_dir, scratch):
    generic = audit.recon_rules_generic(spark, tables_dir)

    def bag(df, job):
        return Counter(
            (r.side, r.KEY, None if r.AMOUNT is None else Decimal(r.AMOUNT).quantize(Decimal("0.000001")), r.reason)
            for r in df.where(f"job = '{job}'").collect()
        )

    def dedicated(df, key, amount):
        return Counter(
            (r.side, r[key], None if r[amount] is None else Decimal(r[amount]).quantize(Decimal("0.000001")), r.reason)
            for r in df.collect()
        )

    assert bag(generic, "book_vs_bank") == dedicated(
        book_bank.recon_book_vs_bank(spark, tables_dir, out_dir=f"{scratch}/bb"), "TRANSACTION_REF", "AMOUNT")
    assert bag(generic, "loans") == dedicated(loans.recon_loans(spark, tables_dir, out_dir=f"{scratch}/l"), "LOAN_ID", "AMOUNT")
    assert bag(generic, "payouts") == dedicated(
        payouts.recon_payouts(spark, tables_dir, out_dir=f"{scratch}/p"), "BENEFICIARY_NAME", "AMOUNT")
    assert bag(generic, "payouts_by_account") == dedicated(
        payouts.recon_payouts_by_account(spark, tables_dir, out_dir=f"{scratch}/pa"), "BENEFICIARY_NAME", "AMOUNT")


@DIRS
def test_floating_point_variant_keeps_the_keys_and_close_amounts(spark, tables_dir, scratch):
    exact = {(r.side, r.TRANSACTION_REF): r.AMOUNT
             for r in book_bank.recon_book_vs_bank(spark, tables_dir, out_dir=f"{scratch}/e").collect()}
    floating = {(r.side, r.TRANSACTION_REF): r.AMOUNT
                for r in book_bank.recon_book_vs_bank_double(spark, tables_dir, out_dir=f"{scratch}/d").collect()}
    assert exact.keys() == floating.keys()
    for k, v in exact.items():
        if v is None:
            assert floating[k] is None
        else:
            assert abs(float(v) - floating[k]) <= 1e-6 * max(1.0, abs(float(v)))
