"""Rule-driven reconciliation: validate, derive, merge, quarantine, match.

A rule set is the plain ``dict`` that ``yaml.safe_load`` returns for a rule
file (see ``tallymatch/plans/rules/*.yml``).  Sections sit under a ``rules``
key, optionally wrapped in one named top-level key:

``fileFormat.<side>``
    ``nameFormat``, how the names of the side's files begin; ``fileTypes``,
    the endings that count (by default ``[csv, xlsx]``); ``sheetName``, the
    sheet to read from workbooks (by default the first)
``validationRules.<side>.checkColumns``
    required columns; the others are dropped (file order kept)
``transformationRules.<side>.createColumns``
    ordered map of new column name to Spark SQL; when present, cells exactly
    ``NA`` are blanked first
``mergeRows.<side>``
    ``requiredColumns``, ``uniqueColumn_UID`` and ``columnMergeType``
    (column to ``SUM`` / ``UNIQUE``)
``matchingRules``
    ``matchCondition`` (SQL over ``df1`` / ``df2``) and
    ``fileMatchType.<side>`` (``ALL`` / ``SOME``); the only mandatory section

Side labels are only names: every section binds its entries to the two sides
by position.  Building the plan runs no Spark job; it is all lazy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallymatch.errors import RuleError
from tallymatch.functions.money import MONEY_TYPE
from tallymatch.operators.consolidate import merge_rows
from tallymatch.operators.match import match_policy
from tallymatch.operators.prepare import blank_na_columns, derive_columns, keep_columns, quote
from tallymatch.result import Result
from tallymatch.workdir import has_checkpoint_root
from tallymatch.workdir import materialize as stage

SECTIONS = ("fileFormat", "validationRules", "transformationRules", "mergeRows", "matchingRules")


def rule_sections(rules: Mapping) -> dict:
    """The section map of a rule set, unwrapping ``{name: {rules: ...}}`` and ``{rules: ...}``."""
    if not isinstance(rules, Mapping):
        raise RuleError(f"a rule set must be a mapping, got {type(rules).__name__}")
    if "rules" in rules:
        return dict(rules["rules"] or {})
    if any(k in rules for k in SECTIONS):
        return dict(rules)
    if len(rules) >= 1:
        first = next(iter(rules.values()))
        if isinstance(first, Mapping):
            return rule_sections(first)
    raise RuleError("rule set has no 'rules' section")


def side_rule(sections: Mapping, section: str, side: int):
    """The ``side``-th (0-based) entry of ``section``, or None when absent."""
    entries = sections.get(section)
    if not entries:
        return None
    if not isinstance(entries, Mapping):
        raise RuleError(f"section {section!r} must map side names to rules")
    values = list(entries.values())
    return values[side] if side < len(values) else None


def side_labels(sections: Mapping) -> list[str]:
    """Names of the two sides, taken from the first section that names both."""
    for section in SECTIONS:
        entries = sections.get(section)
        if isinstance(entries, Mapping) and section != "matchingRules" and len(entries) >= 2:
            return [str(k) for k in list(entries)[:2]]
    fm = (sections.get("matchingRules") or {}).get("fileMatchType") or {}
    if len(fm) >= 2:
        return [str(k) for k in list(fm)[:2]]
    return ["side 1", "side 2"]


def prepare_side(
    df: DataFrame, sections: Mapping, side: int, label: str | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Validation and transformation of one side: required columns, NA blanking, derived columns.

    The columns ``within`` are carried along unchanged.
    """
    check = side_rule(sections, "validationRules", side)
    if check:
        unknown = [k for k in check if k != "checkColumns"]
        if unknown:
            raise RuleError(f"unknown validation rule(s) {unknown} for {label}")
        df = keep_columns(df, [*within, *(check.get("checkColumns") or [])], table=label)
    trans = side_rule(sections, "transformationRules", side)
    if trans:
        unknown = [k for k in trans if k != "createColumns"]
        if unknown:
            raise RuleError(f"unknown transformation rule(s) {unknown} for {label}")
        create = trans.get("createColumns")
        if create is not None:
            df = derive_columns(blank_na_columns(df, [c for c in df.columns if c not in within]), create)
    return df


@dataclass(frozen=True)
class PreparedSide:
    """A side after consolidation, with its quarantined rows (None when there are none)."""

    merged: DataFrame
    quarantined: DataFrame | None
    distinct: bool


def consolidate_side(
    df: DataFrame,
    sections: Mapping,
    side: int,
    money_type: str = MONEY_TYPE,
    materialize: bool = False,
    within: Sequence[str] = (),
) -> PreparedSide:
    """Merge stage of one side: SUM / UNIQUE merges and conflict quarantine, apart for each value of ``within``."""
    rule = side_rule(sections, "mergeRows", side)
    if not rule or not rule.get("columnMergeType"):
        return PreparedSide(stage(df, "rows") if materialize else df, None, False)
    unknown = [k for k in rule if k not in ("requiredColumns", "uniqueColumn_UID", "columnMergeType")]
    if unknown:
        raise RuleError(f"unknown merge rule key(s) {unknown}")
    uid = rule.get("uniqueColumn_UID")
    merged, quarantined = merge_rows(
        df,
        [*within, uid] if within and uid is not None else uid,
        [*within, *(rule.get("requiredColumns") or [])],
        rule.get("columnMergeType"),
        money_type,
        materialize,
    )
    return PreparedSide(merged, quarantined, True)


def match_settings(sections: Mapping) -> tuple[str, list[str]]:
    """The match condition and the two sides' policies (``ALL`` / ``SOME``; defaults ALL, SOME)."""
    matching = sections.get("matchingRules")
    if not matching or not matching.get("matchCondition"):
        raise RuleError("matchingRules.matchCondition is required")
    fm = matching.get("fileMatchType") or {}
    values = list(fm.values()) if isinstance(fm, Mapping) else list(fm)
    policies = (values + ["ALL", "ALL"])[:2] if values else ["ALL", "SOME"]
    return matching["matchCondition"], policies


def reconcile(
    left: DataFrame,
    right: DataFrame,
    rules: Mapping,
    money_type: str = MONEY_TYPE,
    materialize: bool | None = None,
    within: Sequence[str] = (),
) -> Result:
    """Run a rule set over two sides; see the module docstring for the rule keys.

    ``money_type`` is the type SUM merges read text and floating measures as
    (exact ``decimal(28,6)`` by default; ``"double"`` reproduces
    floating-point sums).

    Each consolidated side feeds several joins (matched rows, both sides'
    exceptions).  With ``materialize`` it is written once to the session's
    shared checkpoint folder (``spark.checkpoint.dir``), which runs a few jobs
    while building the plan and reads every input once; ``materialize=False`` keeps
    everything lazy at the price of re-reading the inputs for every output.
    By default sides are materialized when that folder is configured.

    ``within`` names columns that both sides have, such as the folder a file
    came from.  Each of their values is a reconciliation of its own: rows of
    different ones are neither summed, compared nor matched, yet one plan
    does them all.  The results start with these columns.
    """
    sections = rule_sections(rules)
    labels = side_labels(sections)
    cond, policies = match_settings(sections)
    if materialize is None:
        materialize = has_checkpoint_root(left.sparkSession)
    sides = []
    for i, df in enumerate((left, right)):
        prepared = prepare_side(df, sections, i, labels[i], within)
        sides.append(consolidate_side(prepared, sections, i, money_type, materialize, within))
    if within:
        cond = " AND ".join([f"({cond})", *(f"df1.{quote(c)} <=> df2.{quote(c)}" for c in within)])
    return match_policy(
        sides[0].merged,
        sides[1].merged,
        cond,
        policies,
        (sides[0].quarantined, sides[1].quarantined),
        left_distinct=sides[0].distinct,
        materialize=materialize,
    )
