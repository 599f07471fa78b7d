"""How matching is carried out: few scans and joins, and no pairs within a large key."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tallymatch.operators.attach import attach
from tallymatch.operators.match import match_policy, match_within
from tallymatch.plans import book_bank, loans
from tallymatch.plans.engine import reconcile

from .helpers import rows_of


@pytest.mark.parametrize("tolerance", [0, 1, 2.5])
def test_near_values_match_as_in_a_full_comparison(spark, tolerance):
    """One key holds most rows of both sides; the rows are made up."""
    rng = random.Random(4)

    def side(n):
        return [(rng.choice(["hot", "hot", "hot", "a", "b", None]), rng.choice([None, round(rng.uniform(-20, 500), 1)])) for _ in range(n)]

    left, right = side(400), side(60)
    frames = [spark.createDataFrame(x, "k string, v double").withColumn("v", F.col("v").cast("decimal(28,6)")) for x in (left, right)]
    got = match_within(*frames, ["k"], "v", tolerance)
    near = [r for r in left if None not in r and any(None not in o and r[0] == o[0] and abs(round(10 * r[1]) - round(10 * o[1])) <= 10 * tolerance for o in right)]
    assert rows_of(got) == rows_of(spark.createDataFrame(near, "k string, v double").withColumn("v", F.col("v").cast("decimal(28,6)")))


def test_near_dates_match(spark):
    days = spark.createDataFrame([("a", "2026-01-01"), ("a", "2026-01-09"), ("b", "2026-01-05")], "k string, d string").withColumn("d", F.to_date("d"))
    other = spark.createDataFrame([("a", "2026-01-04")], "k string, d string").withColumn("d", F.to_date("d"))
    assert [str(r.d) for r in match_within(days, other, ["k"], "d", 3).collect()] == ["2026-01-01"]


def test_facts_reach_rows_without_key(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 > 0, F.lit(None)).otherwise(F.when(F.col("id") % 2 == 0, "").otherwise("x")).alias("k"), "id").repartition(7)
    facts = spark.createDataFrame([(None, 1), ("", 2), ("y", 3)], "k string, fact int")
    assert {(r.k, r.fact): r["count"] for r in attach(rows, facts, ["k"]).groupBy("k", "fact").count().collect()} == {(None, 1): 2000, ("", 2): 500}
    assert attach(rows, facts, ["k"], "left").where("fact is null").count() == 500


def test_inputs_are_read_once(spark, sf_small, monkeypatch):
    """Every job of a reconciliation, while it is planned and written, together reads each table once."""
    import tallymatch.operators.consolidate as consolidate
    import tallymatch.operators.match as match
    import tallymatch.plans.engine as engine
    from tallymatch.workdir import materialize

    reads = []

    def watched(df, label):
        reads.extend({m[1] for f in df.inputFiles() if (m := re.search(rf"{sf_small}/(\w+)\.parquet", f))})
        return materialize(df, label)

    for module in (consolidate, match, engine):
        monkeypatch.setattr(module, "stage", watched)
    tables = [spark.read.parquet(f"{sf_small}/{t}.parquet") for t in (loans.LOANS, loans.PORTFOLIO)]
    result = reconcile(*tables, loans.rules())
    assert sorted(reads) == sorted([loans.LOANS, loans.PORTFOLIO])
    book, bank = book_bank.derive_book_keys(spark, sf_small), book_bank.derive_bank_keys(spark, sf_small)
    reads.clear()
    unmerged = reconcile(book, bank, {"matchingRules": {"matchCondition": book_bank._condition(), "fileMatchType": {"a": "ALL", "b": "ALL"}}})
    assert sorted(reads) == sorted([book_bank.BOOK, book_bank.BANK])
    for table in (*result.tables().values(), *unmerged.tables().values()):
        assert not re.search(r"(loan_payables|portfolio_report|book_receipts|bank_statement)\.parquet", " ".join(table.inputFiles()))


def test_one_join_serves_both_outputs_of_a_side(spark):
    left = spark.createDataFrame([("{a}", 1), ("{a}", 1), ("b", 2), (None, 3)], "k string, v int")
    right = spark.createDataFrame([("{a}", 1), ("{a}", 5)], "k string, w int")
    cond = "df1.k = df2.k AND df1.k RLIKE '^[{]a}$'"
    plain, flagged = (match_policy(left, right, cond, materialize=m) for m in (False, True))
    for a, b in zip(plain.tables().values(), flagged.tables().values(), strict=True):
        assert rows_of(a) == rows_of(b)
    joins = [sum("Join" in t._jdf.queryExecution().optimizedPlan().toString() for t in (r.matched, r.unmatched_left)) for r in (plain, flagged)]
    assert joins == [2, 0]  # the one join ran when side 1 was written
