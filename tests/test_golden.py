"""Hand-worked reconciliations of tiny made-up inputs, and the edge semantics of the engine."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallymatch import MissingColumnsError, RuleError, reconcile
from tallymatch.operators.reasons import CONFLICT, UNMATCHED
from tallymatch.plans import book_bank, loans, payouts

from .helpers import D, rows_of, text_frame

# Made-up receipt book and statement lines covering every key and amount rule.
BOOK = [
    ("NEFT", "1,000.50", "SBIN001", "NA"),
    ("NEFT", "499.50", "SBIN001", "NA"),
    ("IFT", "2,000.00", "NA", "30001"),
    ("NEFT", "75.00", "SBIN002", "NA"),
    ("NEFT", "NA", "SBIN003", "NA"),
    ("CASH", "10.00", "NA", "NA"),
    ("NEFT", "5.00", "NA", "NA"),
]
BANK = [
    ("TO NEFT UTR SBIN001 ACME", "1,500.00"),
    ("TRANSFER TO 30001 BETA", "2,000.00"),
    ("TO NEFT UTR SBIN002 GAMMA", "80.00"),
    ("ATM FEE", "10.00"),
    ("NEFT CHARGES", "5.00"),
]
BOOK_COLS = ["paymenttype", "receiptamount", "transactionref", "Account_No"]
BANK_COLS = ["Description", "Debit"]


@pytest.fixture(params=["ansi", "legacy"])
def session(request, spark):
    """The shared session, and a child session with ANSI mode off (the parent is not changed)."""
    if request.param == "ansi":
        return spark
    legacy = spark.newSession()
    legacy.conf.set("spark.sql.ansi.enabled", "false")
    return legacy


def book_bank_result(spark, **kw):
    return reconcile(
        text_frame(spark, BOOK_COLS, BOOK), text_frame(spark, BANK_COLS, BANK), book_bank.rules(), **kw
    )


def test_book_against_bank(session):
    result = book_bank_result(session)
    assert rows_of(result.matched) == {("SBIN001", D("1500")): 1, ("30001", D("2000")): 1, ("", D("5")): 1}
    assert rows_of(result.unmatched_left) == {
        ("SBIN002", D("75"), UNMATCHED): 1,
        ("SBIN003", None, UNMATCHED): 1,
        (None, D("10"), UNMATCHED): 1,
    }
    assert result.unmatched_right.count() == 0


def test_session_settings_are_left_alone(spark, session):
    book_bank_result(session)
    assert spark.conf.get("spark.sql.ansi.enabled") != "false"


# Made-up bank payouts and payables.
PAYOUTS = [("Acme", "300"), ("Acme", "300"), ("Beta", "50"), ("Beta", "60"), ("Gamma", "70"), ("Delta", "40"), ("Echo", None)]
PAYABLES = [
    ("Acme", "NA", "100", "0"),
    ("Acme", "NA", "200", "0"),
    ("NA", "Beta", "0", "50"),
    ("NA", "Gamma", "0", "70"),
    ("Delta", "NA", "40", "NA"),
]


def test_payouts(session):
    result = reconcile(
        text_frame(session, ["BENEFICIARY_NAME", "AMOUNT"], PAYOUTS),
        text_frame(session, ["MERCHANT_BENE", "CUSTOMER_BENE", "MERCHANT_PAYABLE", "CUSTOMER_PAYABLE"], PAYABLES),
        payouts.rules(),
    )
    assert rows_of(result.matched) == {("Acme", "300"): 1, ("Gamma", "70"): 1}
    assert rows_of(result.unmatched_left) == {
        ("Beta", "50", CONFLICT): 1,
        ("Beta", "60", CONFLICT): 1,
        ("Delta", "40", UNMATCHED): 1,
        ("Echo", None, UNMATCHED): 1,
    }
    assert rows_of(result.unmatched_right) == {("Beta", D("50"), UNMATCHED): 1, ("Delta", None, UNMATCHED): 1}
    stacked = payouts.stack_payouts(result)
    assert stacked.columns == ["side", "BENEFICIARY_NAME", "AMOUNT_TEXT", "AMOUNT", "reason"]
    assert stacked.count() == 8


# Made-up loan file and portfolio report.
LOANS = [("L1", "10,000"), ("L1", "10000.00"), ("L2", "5,000"), ("L3", "700"), ("L3", "NA"), ("L4", "900")]
PORTFOLIO = [("L1", "10,000.00"), ("L2", "5000"), ("L2", "5500"), ("L3", "700"), ("L9", "1")]


def loans_result(spark, **kw):
    return reconcile(
        text_frame(spark, ["LENDER_LOAN_ID", "LOAN_AMOUNT"], LOANS),
        text_frame(spark, ["Loan_Reference", "Loan_Amount"], PORTFOLIO),
        loans.rules(),
        **kw,
    )


def test_loans(session):
    result = loans_result(session)
    assert rows_of(result.matched) == {("L1", D("10000")): 1, ("L3", D("700")): 1}
    assert rows_of(result.unmatched_left) == {
        ("L2", D("5000"), UNMATCHED): 1,
        ("L3", None, UNMATCHED): 1,
        ("L4", D("900"), UNMATCHED): 1,
    }
    assert rows_of(result.unmatched_right) == {("L2", D("5000"), CONFLICT): 1, ("L2", D("5500"), CONFLICT): 1}


def test_lazy_and_materialized_plans_agree(spark):
    a = loans_result(spark, materialize=False).stacked(["LOAN_ID", "AMOUNT"])
    b = loans_result(spark, materialize=True).stacked(["LOAN_ID", "AMOUNT"])
    assert rows_of(a) == rows_of(b)


def _simple_rules(cond="df1.K = df2.K AND df1.A = df2.A", merge=None, policies=("ALL", "ALL"), create=None):
    rules = {"matchingRules": {"matchCondition": cond, "fileMatchType": {"a": policies[0], "b": policies[1]}}}
    if merge:
        rules["mergeRows"] = merge
    if create:
        rules["transformationRules"] = create
    return rules


def test_exact_money_matches_where_doubles_do_not(spark):
    left = text_frame(spark, ["K", "A"], [("k", "0.1"), ("k", "0.2")])
    right = text_frame(spark, ["K", "A"], [("k", "0.3")])
    merge = {side: {"requiredColumns": ["K", "A"], "uniqueColumn_UID": "K", "columnMergeType": {"A": "SUM"}}
             for side in ("a", "b")}
    exact = reconcile(left, right, _simple_rules(merge=merge))
    assert exact.matched.count() == 1
    doubles = reconcile(left, right, _simple_rules(merge=merge), money_type="double")
    assert doubles.matched.count() == 0


def test_every_two_valued_key_is_quarantined(spark):
    n = 20_000
    base = spark.range(n).select(F.col("id").cast("string").alias("K"))
    left = base.select("K", F.lit("1").alias("A")).unionByName(base.select("K", F.lit("2").alias("A")))
    merge = {"a": {"requiredColumns": ["K", "A"], "uniqueColumn_UID": "K", "columnMergeType": {"A": "UNIQUE"}}}
    result = reconcile(left, text_frame(spark, ["K", "A"], []), _simple_rules(merge=merge))
    assert result.unmatched_left.where(F.col("reason") == CONFLICT).count() == 2 * n
    assert result.matched.count() == 0


@pytest.mark.parametrize("order", [("UNIQUE", "SUM"), ("SUM", "UNIQUE")])
def test_rule_order_does_not_matter(spark, order):
    left = text_frame(spark, ["N", "ACC", "A"], [("x", "1", "50"), ("x", "1", "50")])
    types = dict(zip(["ACC", "A"], order)) if order[0] == "UNIQUE" else {"A": "SUM", "ACC": "UNIQUE"}
    merge = {"a": {"requiredColumns": ["N", "ACC", "A"], "uniqueColumn_UID": "N", "columnMergeType": types}}
    result = reconcile(left, text_frame(spark, ["N", "ACC", "A"], []), _simple_rules("df1.N = df2.N", merge=merge))
    assert rows_of(result.unmatched_left, "N", "ACC", "A") == {("x", "1", D("100")): 1}


def test_unmerged_sides_report_side_one_once_and_side_two_repeats(spark):
    left = text_frame(spark, ["K", "A"], [("u", "1"), ("u", "1")])
    right = text_frame(spark, ["K", "A"], [("v", "2"), ("v", "2")])
    result = reconcile(left, right, _simple_rules())
    assert result.unmatched_left.count() == 1
    assert result.unmatched_right.count() == 2


def test_dotted_names_and_percent_signs(spark):
    left = text_frame(spark, ["a.b", "A"], [("xyz", "1"), ("abc", "2")])
    rules = _simple_rules(cond="df1.K = df2.K")
    rules["transformationRules"] = {"a": {"createColumns": {"K": "CASE WHEN `a.b` LIKE '%y%' THEN 'hit' END"}},
                                    "b": None}
    right = text_frame(spark, ["K"], [("hit",)])
    result = reconcile(left, right, rules)
    assert rows_of(result.matched, "a.b") == {("xyz",): 1}


def test_tolerance_condition_matches_a_cent_off(spark):
    left = text_frame(spark, ["K", "A"], [("k", "10.00"), ("j", "5.00")])
    right = text_frame(spark, ["K", "A"], [("k", "10.01"), ("j", "5.02")])
    create = {s: {"createColumns": {"A": "try_cast(A AS DECIMAL(28,6))"}} for s in ("a", "b")}
    rules = _simple_rules(cond="df1.K = df2.K AND abs(df1.A - df2.A) <= 0.01")
    rules["transformationRules"] = create
    result = reconcile(left, right, rules)
    assert rows_of(result.matched, "K") == {("k",): 1}
    assert "NestedLoop" not in result.matched._jdf.queryExecution().executedPlan().toString()


def test_missing_column_is_named(spark):
    df = text_frame(spark, ["paymenttype", "receiptamount"], [])
    with pytest.raises(MissingColumnsError, match="transactionref"):
        reconcile(df, text_frame(spark, BANK_COLS, []), book_bank.rules())


def test_unknown_merge_type_and_policy_are_rejected(spark):
    df = text_frame(spark, ["K", "A"], [("k", "1")])
    bad_merge = {"a": {"requiredColumns": ["K", "A"], "uniqueColumn_UID": "K", "columnMergeType": {"A": "AVG"}}}
    with pytest.raises(RuleError, match="AVG"):
        reconcile(df, df, _simple_rules(merge=bad_merge))
    with pytest.raises(RuleError, match="MOST"):
        reconcile(df, df, _simple_rules(policies=("ALL", "MOST")))


def test_uid_outside_required_columns_is_rejected(spark):
    df = text_frame(spark, ["K", "A", "B"], [("k", "1", "2")])
    merge = {"a": {"requiredColumns": ["A", "B"], "uniqueColumn_UID": "K", "columnMergeType": {"A": "UNIQUE"}}}
    with pytest.raises(RuleError, match="uniqueColumn_UID"):
        reconcile(df, df, _simple_rules(merge=merge))


def test_a_reason_column_in_the_input_is_rejected(spark):
    df = text_frame(spark, ["K", "A", "reason"], [("k", "1", "x")])
    with pytest.raises(RuleError, match="reason"):
        reconcile(df, df, _simple_rules())


def test_building_a_lazy_plan_runs_no_job(spark):
    sc = spark.sparkContext
    left = text_frame(spark, BOOK_COLS, BOOK)
    right = text_frame(spark, BANK_COLS, BANK)
    sc.setJobGroup("lazy-plan-check", "plan building only")
    result = reconcile(left, right, book_bank.rules(), materialize=False)
    result.stacked(["TRANSACTION_REF", "AMOUNT"])
    assert list(sc.statusTracker().getJobIdsForGroup("lazy-plan-check")) == []
    sc.setJobGroup("other", "")


# Rules written for sessions without ANSI mode: a bad cast gives NULL, so does an
# array index out of range, and text is added like a number.  Till and card data are made up.
LENIENT_RULES = {
    "rules": {
        "transformationRules": {
            "till": {"createColumns": {"slip": "split(`Till Slip`, '-')[2]", "paid": "`Goods Value` + Tip"}},
            "cards": {"createColumns": {"settled": "CAST(substring(Settled, 5) AS DOUBLE)"}},
        },
        "mergeRows": {
            "till": {"requiredColumns": ["slip", "paid"], "uniqueColumn_UID": "slip", "columnMergeType": {"paid": "SUM"}},
        },
        "matchingRules": {"matchCondition": "df2.Slip = df1.slip AND df2.settled = df1.paid", "fileMatchType": {"till": "ALL", "cards": "ALL"}},
    }
}


def test_rules_for_sessions_without_ansi_mode_run_unchanged(spark):
    lenient = spark.newSession()
    lenient.conf.set("spark.sql.ansi.enabled", "false")
    till = text_frame(lenient, ["Till Slip", "Goods Value", "Tip"], [("A-1-77", "10.5", "1"), ("B-1-77", "4", "0"), ("A-2-78", "free", "2"), ("void", "3", "0")])
    cards = text_frame(lenient, ["Slip", "Settled"], [("77", "EUR 15.5"), ("78", "EUR ?")])
    result = reconcile(till, cards, LENIENT_RULES, money_type="double")
    assert rows_of(result.matched) == {("77", 15.5): 1}
    assert rows_of(result.unmatched_left, "slip", "paid") == {("78", None): 1, (None, 3.0): 1}
    assert rows_of(result.unmatched_right, "Slip", "settled") == {("78", None): 1}


def test_loans_job_writes_its_folders_and_returns_what_it_wrote(spark, sf_small, scratch):
    import glob

    rows = loans.recon_loans(spark, sf_small, out_dir=f"{scratch}/loans")
    assert sorted(p.rsplit("/", 1)[-1] for p in glob.glob(f"{scratch}/loans/*")) == [
        "matchedDF", "unmatchedDF_1", "unmatchedDF_2"]
    side2 = {r.reason for r in rows.where("side = 2").collect()}
    assert side2 <= {CONFLICT}
    written = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{scratch}/loans/unmatchedDF_2/part-*"))
    assert written.splitlines()[0] == "Loan_Reference,Loan_Amount,reason"
    assert all(line.endswith(CONFLICT) for line in written.splitlines()[1:] if not line.startswith("Loan_Reference"))


def test_column_names_with_spaces_dots_and_brackets_survive_materialization(spark):
    left = text_frame(spark, ["Loan Reference", "Loan Amount"], [("L1", "10,000"), ("L2", "5")])
    right = text_frame(spark, ["Loan Ref.", "Amt (INR)"], [("L1", "10000"), ("L2", "6"), ("L2", "7")])
    rules = {
        "transformationRules": {
            "a": {"createColumns": {"Loan Amount": "try_cast(regexp_replace(`Loan Amount`, ',', '') AS DECIMAL(28,6))"}},
            "b": {"createColumns": {"Amt (INR)": "try_cast(`Amt (INR)` AS DECIMAL(28,6))"}},
        },
        "mergeRows": {
            "a": {"requiredColumns": ["Loan Reference", "Loan Amount"], "uniqueColumn_UID": "Loan Reference",
                  "columnMergeType": {"Loan Amount": "UNIQUE"}},
            "b": {"requiredColumns": ["Loan Ref.", "Amt (INR)"], "uniqueColumn_UID": "Loan Ref.",
                  "columnMergeType": {"Amt (INR)": "UNIQUE"}},
        },
        "matchingRules": {
            "matchCondition": "df1.`Loan Reference` = df2.`Loan Ref.` AND df1.`Loan Amount` = df2.`Amt (INR)`",
            "fileMatchType": {"a": "ALL", "b": "ALL"},
        },
    }
    stacked = reconcile(left, right, rules, materialize=True).stacked(["ID", "AMT"])
    assert rows_of(stacked) == {
        (1, "L1", D("10000"), None): 1,
        (1, "L2", D("5"), UNMATCHED): 1,
        (2, "L2", D("6"), CONFLICT): 1,
        (2, "L2", D("7"), CONFLICT): 1,
    }


def test_staged_folders_are_discarded_only_when_asked(spark):
    import os

    from tallymatch.workdir import _STAGED, discard_staged

    before = list(_STAGED)
    result = loans_result(spark, materialize=True)
    rows = rows_of(result.stacked(["LOAN_ID", "AMOUNT"]))
    staged = [p for p in _STAGED if p not in before]
    assert staged and all(os.path.isdir(p.removeprefix("file:")) for p in staged)
    assert discard_staged(spark) >= len(staged)
    assert not any(os.path.exists(p.removeprefix("file:")) for p in staged)
    assert rows
