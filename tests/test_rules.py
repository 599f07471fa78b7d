"""Rule-set shapes, bundled rule files, and the input validation report."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallymatch import MissingColumnsError, RuleError
from tallymatch.plans.audit import required_columns, validate_required_columns
from tallymatch.plans.engine import match_settings, rule_sections, side_labels
from tallymatch.plans.rules import NAMES, load_rules

SECTIONS = {"matchingRules": {"matchCondition": "df1.k = df2.k", "fileMatchType": {"a": "ALL", "b": "SOME"}}}


@pytest.mark.parametrize("shape", [SECTIONS, {"rules": SECTIONS}, {"job": {"rules": SECTIONS}}])
def test_rule_sets_unwrap_to_their_sections(shape):
    assert rule_sections(shape) == SECTIONS
    assert match_settings(rule_sections(shape)) == ("df1.k = df2.k", ["ALL", "SOME"])
    assert side_labels(rule_sections(shape)) == ["a", "b"]


def test_malformed_rule_sets_are_rejected():
    with pytest.raises(RuleError):
        rule_sections(["not", "a", "mapping"])
    with pytest.raises(RuleError, match="matchCondition"):
        match_settings({"matchingRules": {}})


def test_bundled_rule_files_load_and_are_copies():
    for name in NAMES:
        rules = load_rules(name)
        assert "matchingRules" in rules and "validationRules" in rules
        rules["matchingRules"]["matchCondition"] = "changed"
        assert load_rules(name)["matchingRules"]["matchCondition"] != "changed"


def _write_tables(folder: str, drop: tuple[str, str] | None) -> None:
    for table, cols in required_columns().items():
        names = [c for c in cols if (table, c) != drop] + ["other"]
        pq.write_table(pa.table({c: pa.array(["x"], pa.string()) for c in names}), os.path.join(folder, f"{table}.parquet"))


def test_validation_report_names_every_missing_column(spark, scratch):
    _write_tables(scratch, ("bank_statement", "Debit"))
    with pytest.raises(MissingColumnsError, match="bank_statement.Debit"):
        validate_required_columns(spark, scratch)
    report = {(r.table_name, r.column_name): r.present for r in validate_required_columns(spark, scratch, fail=False).collect()}
    assert report[("bank_statement", "Debit")] is False
    assert sum(1 for v in report.values() if not v) == 1


def test_merge_rules_must_name_their_columns(spark):
    from tallymatch.operators.consolidate import merge_rows

    from .helpers import text_frame

    df = text_frame(spark, ["K", "A", "B"], [("k", "1", "2")])
    with pytest.raises(RuleError, match="requiredColumns"):
        merge_rows(df, "K", ["K", "A"], {"B": "SUM"})
    with pytest.raises(RuleError, match="requiredColumns"):
        merge_rows(df, "K", [], {"A": "SUM"})
    merged, quarantined = merge_rows(df, "K", ["K", "A"], {})
    assert merged is df and quarantined is None
