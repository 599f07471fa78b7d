"""Every query with a fixed answer equals its reference SQL, on sf0.001 and on the odd-rows tables."""

from __future__ import annotations

import pytest

from tallymatch.plans import (
    audit, audit_sql, book_bank, follow_up, follow_up_sql, ledger, ledger_sql, loans, loans_sql, payouts, payouts_sql,
    profile, profile_sql, settlement, settlement_sql, terms, terms_sql,
)
from tallymatch.plans import book_bank_sql as bsql

from .conftest import assert_same_rows, data_dirs

CASES = {
    "keep_required_columns": (book_bank.keep_required_columns, bsql.KEEP_REQUIRED_COLUMNS_SQL),
    "blank_na_book": (book_bank.blank_na_book, bsql.BLANK_NA_BOOK_SQL),
    "derive_book_keys": (book_bank.derive_book_keys, bsql.DERIVE_BOOK_KEYS_SQL),
    "derive_bank_keys": (book_bank.derive_bank_keys, bsql.DERIVE_BANK_KEYS_SQL),
    "bank_unkeyed_lines": (book_bank.bank_unkeyed_lines, bsql.BANK_UNKEYED_LINES_SQL),
    "dedup_book_rows": (book_bank.dedup_book_rows, bsql.DEDUP_BOOK_ROWS_SQL),
    "merge_sum_book": (book_bank.merge_sum_book, bsql.MERGE_SUM_BOOK_SQL),
    "merge_sum_bank": (book_bank.merge_sum_bank, bsql.MERGE_SUM_BANK_SQL),
    "match_book_to_bank": (book_bank.match_book_to_bank, bsql.MATCH_BOOK_TO_BANK_SQL),
    "match_book_to_bank_tolerance": (book_bank.match_book_to_bank_tolerance, bsql.MATCH_BOOK_TO_BANK_TOLERANCE_SQL),
    "unmatched_bank_totals": (book_bank.unmatched_bank_totals, bsql.UNMATCHED_BANK_TOTALS_SQL),
    "unmatched_book_totals": (book_bank.unmatched_book_totals, bsql.UNMATCHED_BOOK_TOTALS_SQL),
    "match_bank_lines_by_date_window": (
        book_bank.match_bank_lines_by_date_window, bsql.MATCH_BANK_LINES_BY_DATE_WINDOW_SQL),
    "recon_book_vs_bank": (book_bank.recon_book_vs_bank, bsql.RECON_BOOK_VS_BANK_SQL),
    "recon_book_vs_bank_tolerance": (book_bank.recon_book_vs_bank_tolerance, bsql.RECON_BOOK_VS_BANK_TOLERANCE_SQL),
    "recon_book_vs_bank_strict_keys": (
        book_bank.recon_book_vs_bank_strict_keys, bsql.RECON_BOOK_VS_BANK_STRICT_KEYS_SQL),
    "recon_book_vs_bank_unmerged": (book_bank.recon_book_vs_bank_unmerged, bsql.RECON_BOOK_VS_BANK_UNMERGED_SQL),
    "write_recon_outputs": (book_bank.write_recon_outputs, bsql.WRITE_RECON_OUTPUTS_SQL),
    "derive_payables": (payouts.derive_payables, payouts_sql.DERIVE_PAYABLES_SQL),
    "merge_sum_payables": (payouts.merge_sum_payables, payouts_sql.MERGE_SUM_PAYABLES_SQL),
    "check_unique_payouts": (payouts.check_unique_payouts, payouts_sql.CHECK_UNIQUE_PAYOUTS_SQL),
    "quarantine_payout_conflicts": (payouts.quarantine_payout_conflicts, payouts_sql.QUARANTINE_PAYOUT_CONFLICTS_SQL),
    "keep_consistent_payouts": (payouts.keep_consistent_payouts, payouts_sql.KEEP_CONSISTENT_PAYOUTS_SQL),
    "merge_rows_payables_multi": (payouts.merge_rows_payables_multi, payouts_sql.MERGE_ROWS_PAYABLES_MULTI_SQL),
    "recon_payouts": (payouts.recon_payouts, payouts_sql.RECON_PAYOUTS_SQL),
    "union_exceptions_payouts": (payouts.union_exceptions_payouts, payouts_sql.UNION_EXCEPTIONS_PAYOUTS_SQL),
    "recon_payouts_by_account": (payouts.recon_payouts_by_account, payouts_sql.RECON_PAYOUTS_BY_ACCOUNT_SQL),
    "parse_loan_amounts": (loans.parse_loan_amounts, loans_sql.PARSE_LOAN_AMOUNTS_SQL),
    "check_unique_loan_file": (loans.check_unique_loan_file, loans_sql.CHECK_UNIQUE_LOAN_FILE_SQL),
    "check_unique_portfolio": (loans.check_unique_portfolio, loans_sql.CHECK_UNIQUE_PORTFOLIO_SQL),
    "distinct_per_uid_exact": (loans.distinct_per_uid_exact, loans_sql.DISTINCT_PER_UID_EXACT_SQL),
    "flag_valid_loans": (loans.flag_valid_loans, loans_sql.FLAG_VALID_LOANS_SQL),
    "merge_unique_loans": (loans.merge_unique_loans, loans_sql.MERGE_UNIQUE_LOANS_SQL),
    "merge_unique_portfolio": (loans.merge_unique_portfolio, loans_sql.MERGE_UNIQUE_PORTFOLIO_SQL),
    "quarantine_portfolio_conflicts": (
        loans.quarantine_portfolio_conflicts, loans_sql.QUARANTINE_PORTFOLIO_CONFLICTS_SQL),
    "recon_loans": (loans.recon_loans, loans_sql.RECON_LOANS_SQL),
    "recon_loans_both_sides_all": (loans.recon_loans_both_sides_all, loans_sql.RECON_LOANS_BOTH_SIDES_ALL_SQL),
    "export_fixed_width": (loans.export_fixed_width, loans_sql.EXPORT_FIXED_WIDTH_SQL),
    "returnflag_unique_check": (ledger.returnflag_unique_check, ledger_sql.RETURNFLAG_UNIQUE_CHECK_SQL),
    "returnflag_quarantine": (ledger.returnflag_quarantine, ledger_sql.RETURNFLAG_QUARANTINE_SQL),
    "validate_required_columns": (audit.validate_required_columns, audit_sql.VALIDATE_REQUIRED_COLUMNS_SQL),
    "trace_book_exceptions": (follow_up.trace_book_exceptions, follow_up_sql.TRACE_BOOK_EXCEPTIONS_SQL),
    "loan_recon_status": (follow_up.loan_recon_status, follow_up_sql.LOAN_RECON_STATUS_SQL),
    "match_receipts_within_rupee": (book_bank.match_receipts_within_rupee, bsql.MATCH_RECEIPTS_WITHIN_RUPEE_SQL),
    "age_open_references": (follow_up.age_open_references, follow_up_sql.AGE_OPEN_REFERENCES_SQL),
    "match_unkeyed_receipts": (follow_up.match_unkeyed_receipts, follow_up_sql.MATCH_UNKEYED_RECEIPTS_SQL),
    "settle_loans_from_payouts": (settlement.settle_loans_from_payouts, settlement_sql.SETTLE_LOANS_FROM_PAYOUTS_SQL),
    "compare_loan_terms": (terms.compare_loan_terms, terms_sql.COMPARE_LOAN_TERMS_SQL),
    "profile_match_columns": (profile.profile_match_columns, profile_sql.PROFILE_MATCH_COLUMNS_SQL),
    "recon_run_summary": (audit.recon_run_summary, audit_sql.RECON_RUN_SUMMARY_SQL),
}


@pytest.mark.parametrize("tables_dir", data_dirs(), ids=lambda d: d.rstrip("/").split("/")[-1])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_reference_sql(spark, name, tables_dir):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, tables_dir), sql, tables_dir)


def test_csv_roundtrip_keeps_every_value(spark, sf_small, scratch):
    book = spark.read.parquet(f"{sf_small}/book_receipts.parquet")
    back = audit.csv_roundtrip_book(spark, sf_small, out_dir=f"{scratch}/book")
    assert back.columns == book.columns
    assert back.exceptAll(book).count() == 0
    assert book.exceptAll(back).count() == 0


LEGACY_CHECKED = [
    "derive_book_keys", "derive_bank_keys", "derive_payables", "parse_loan_amounts",
    "recon_book_vs_bank", "recon_payouts", "recon_loans", "match_bank_lines_by_date_window",
]


@pytest.fixture(scope="module")
def legacy(spark):
    """A child session with ANSI mode off; the shared session keeps its settings."""
    child = spark.newSession()
    child.conf.set("spark.sql.ansi.enabled", "false")
    return child


@pytest.mark.parametrize("tables_dir", data_dirs(), ids=lambda d: d.rstrip("/").split("/")[-1])
@pytest.mark.parametrize("name", LEGACY_CHECKED)
def test_same_rows_with_ansi_mode_off(legacy, name, tables_dir):
    fn, sql = CASES[name]
    assert_same_rows(fn(legacy, tables_dir), sql, tables_dir)
