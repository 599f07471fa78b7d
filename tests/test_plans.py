"""Physical-plan checks and properties of the operators."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymatch.operators.consolidate import (
    keep_consistent,
    merge_rows,
    merge_sum,
    quarantine_conflicts,
    repeat_rows,
)
from tallymatch.plans import book_bank

from .helpers import text_frame


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_equality_rules_plan_no_nested_loop_and_no_python(spark, sf_small):
    plan = _plan(book_bank.recon_book_vs_bank(spark, sf_small))
    assert "NestedLoop" not in plan
    for node in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas"):
        assert node not in plan


def test_scans_read_only_the_columns_they_need(spark, sf_small):
    plan = _plan(book_bank.merge_sum_book(spark, sf_small))
    assert "ReadSchema: struct<paymenttype:string,receiptamount:string,transactionref:string,Account_No:string>" in plan


def test_repeat_rows_expands_large_counts_in_chunks(spark):
    counted = spark.createDataFrame([("a", 200_000), ("b", 1)], "k string, __tallymatch_n long")
    out = repeat_rows(counted, ["k"])
    assert Counter(r.k for r in out.collect()) == {"a": 200_000, "b": 1}


KEY = st.sampled_from(["a", "b", "c", "", None])
AMOUNT = st.sampled_from(["1", "2", "2.50", "-3", "x", None])
ROWS = st.lists(st.tuples(KEY, AMOUNT), max_size=12)
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SLOW
@given(rows=ROWS)
def test_quarantine_and_consistent_partition_the_keys(spark, rows):
    df = text_frame(spark, ["K", "A"], rows)
    q = quarantine_conflicts(df, "K", "A")
    c = keep_consistent(df, "K", "A")
    assert q.count() == sum(1 for k, _ in rows if k in {r.K for r in q.collect()})
    qk = {r.K for r in q.collect()}
    ck = {r.K for r in c.collect()}
    assert qk.isdisjoint(ck)
    assert qk | ck == {k for k, _ in rows}


@SLOW
@given(rows=ROWS)
def test_sum_preserves_the_total(spark, rows):
    df = text_frame(spark, ["K", "A"], rows)
    total = sum((Decimal(a) for _, a in rows if a not in (None, "x")), Decimal(0))
    merged = merge_sum(df, ["K"], ["A"])
    got = merged.agg(F.sum("A")).first()[0] or Decimal(0)
    assert got == total
    assert merged.count() == len({k for k, _ in rows})


@SLOW
@given(rows=ROWS, parts=st.integers(min_value=1, max_value=4))
def test_partitioning_and_row_order_change_nothing(spark, rows, parts):
    df = text_frame(spark, ["K", "A"], rows)
    shuffled = text_frame(spark, ["K", "A"], list(reversed(rows))).repartition(parts)
    spec = ("K", ["K", "A"], {"A": "UNIQUE"})
    a_m, a_q = merge_rows(df, *spec)
    b_m, b_q = merge_rows(shuffled, *spec)
    assert Counter(map(tuple, a_m.collect())) == Counter(map(tuple, b_m.collect()))
    assert Counter(map(tuple, a_q.collect())) == Counter(map(tuple, b_q.collect()))


@SLOW
@given(left=ROWS, right=ROWS, unique=st.booleans())
def test_every_consolidated_row_is_matched_or_reported_never_both(spark, left, right, unique):
    from tallymatch.plans.engine import reconcile

    kind = "UNIQUE" if unique else "SUM"
    merge = {s: {"requiredColumns": ["K", "A"], "uniqueColumn_UID": "K", "columnMergeType": {"A": kind}}
             for s in ("l", "r")}
    create = {s: {"createColumns": {"A": "try_cast(A AS DECIMAL(28,6))"}} for s in ("l", "r")}
    rules = {"transformationRules": create, "mergeRows": merge,
             "matchingRules": {"matchCondition": "df1.K = df2.K AND df1.A = df2.A",
                               "fileMatchType": {"l": "ALL", "r": "ALL"}}}
    result = reconcile(text_frame(spark, ["K", "A"], left), text_frame(spark, ["K", "A"], right), rules,
                       materialize=False)
    matched = Counter(map(tuple, result.matched.collect()))
    unmatched = Counter(tuple(r)[:2] for r in result.unmatched_left.where("reason = 'Match not Found'").collect())
    quarantined = Counter(tuple(r)[:2] for r in result.unmatched_left.where("reason <> 'Match not Found'").collect())
    assert not (set(matched) & set(unmatched))
    assert not (set(matched) & set(quarantined))
    assert sum(quarantined.values()) == sum(1 for k, _ in left if k in {q[0] for q in quarantined})


CELL = st.one_of(
    st.none(),
    st.sampled_from(["", "NA", " NA "]),
    st.text(alphabet=st.sampled_from(list('ab ,"\n\r\tÅé€नि')), max_size=8),
)


@SLOW
@given(rows=st.lists(st.tuples(CELL, CELL), max_size=10))
def test_csv_sink_round_trip_is_exact(spark, rows):
    import tempfile

    from tallymatch.sinks.csv_sink import read_csv_folder, sink_csv

    df = text_frame(spark, ["a", "b"], rows)
    path = tempfile.mkdtemp(prefix="tallymatch-prop-", dir="/tmp") + "/out"
    sink_csv(df, path)
    back = read_csv_folder(spark, path, df.schema)
    assert Counter(map(tuple, back.collect())) == Counter(rows)


def test_a_hot_key_with_a_third_of_the_rows_is_quarantined_exactly(spark):
    from pyspark.sql import functions as F

    from tallymatch.operators.consolidate import REPEAT_CHUNK

    hot = REPEAT_CHUNK + 4_465  # one (key, amount) pair repeated past one expansion chunk
    cold = 2 * hot
    rows = (
        spark.range(hot).select(F.lit("HOT").alias("K"), F.lit("1").alias("A"))
        .unionByName(spark.createDataFrame([("HOT", "2")], "K string, A string"))
        .unionByName(spark.range(cold).select(F.concat(F.lit("k"), (F.col("id") % 5000).cast("string")).alias("K"),
                                              F.lit("7").alias("A")))
    )
    for materialize in (False, True):
        merged, quarantined = merge_rows(rows, "K", ["K", "A"], {"A": "UNIQUE"}, materialize=materialize)
        q = {r.K: r.n for r in quarantined.groupBy("K").agg(F.count(F.lit(1)).alias("n")).collect()}
        assert q == {"HOT": hot + 1}
        assert merged.count() == 5000
        assert merged.where("K = 'HOT'").count() == 0


def test_repeat_rows_ignores_non_positive_counts(spark):
    counted = spark.createDataFrame([("a", 0), ("b", 2), ("c", -3)], "k string, __tallymatch_n long")
    assert Counter(r.k for r in repeat_rows(counted, ["k"]).collect()) == {"b": 2}
