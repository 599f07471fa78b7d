"""Matching of two consolidated sides.

Matching is an existence test: a side-1 row is matched when at least one
side-2 row satisfies the condition.  Rows are never paired off, so one row
may confirm any number of rows on the other side.  This makes every
operator here a left semi or left anti join, which never multiplies rows,
whatever the key skew.  Equality conjuncts of the condition become join keys
(broadcast or sort-merge, Catalyst's choice); a condition with no equality
conjunct is a nested-loop join and quadratic.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, TimestampType

from tallymatch.errors import RuleError
from tallymatch.operators.consolidate import empty_like
from tallymatch.operators.prepare import quote
from tallymatch.operators.reasons import CONFLICT, UNMATCHED
from tallymatch.result import REASON, Result
from tallymatch.workdir import materialize as stage

POLICIES = ("ALL", "SOME")
LEFT, RIGHT = "df1", "df2"
PARTNER = "__tallymatch_partner"
_BIN = "__bin"


def _condition(cond) -> Column:
    return F.expr(cond) if isinstance(cond, str) else cond


def tag_reason(df: DataFrame, reason: str) -> DataFrame:
    """Append a string column ``reason`` holding ``reason``."""
    if REASON in df.columns:
        raise RuleError(f"input already has a {REASON!r} column; rename it before reconciling")
    return df.withColumn(REASON, F.lit(reason))


def match_semi(left: DataFrame, right: DataFrame, cond) -> DataFrame:
    """Side-1 rows with at least one side-2 row satisfying ``cond`` (over ``df1`` / ``df2``)."""
    return left.alias(LEFT).join(right.alias(RIGHT), _condition(cond), "left_semi")


def match_theta(left: DataFrame, right: DataFrame, cond) -> DataFrame:
    """:func:`match_semi` for conditions beyond equality: an amount tolerance, a date range.

    Keep at least one equality conjunct (the key) in ``cond``: Spark then
    hash-partitions both sides on it and evaluates the rest per key.  A
    condition without one, or an ``OR`` at the top, plans a nested-loop
    join whose cost is the product of the two sides.
    """
    return match_semi(left, right, cond)


def match_within(left: DataFrame, right: DataFrame, keys: Sequence[str], column: str, tolerance) -> DataFrame:
    """Side-1 rows with a side-2 row of equal ``keys`` whose ``column`` is at most ``tolerance`` away.

    Both sides name the columns alike; ``column`` is a number, or a date with
    ``tolerance`` in days.  NULL matches nothing.

    The same as :func:`match_theta` with a difference in its condition, but
    rows of one key are never compared pair by pair.  Values fall into bins
    as wide as the tolerance: any two in one bin are near, and of the bins
    beside it only the closest value counts.  So each bin keeps its least and
    greatest value, and a side-1 row meets one row at most.
    """
    names = [F.col(quote(k)) for k in keys]
    value = F.col(quote(column))
    if isinstance(left.schema[column].dataType, (DateType, TimestampType)):
        value = F.unix_date(value.cast("date"))
    if not tolerance:
        return match_semi(left, right, " AND ".join(f"{LEFT}.{quote(c)} = {RIGHT}.{quote(c)}" for c in [*keys, column]))
    width = F.lit(tolerance)
    place = F.floor(value / width).cast("decimal(38,0)")
    private = [f"__key{i}" for i in range(len(keys))]
    bins = right.where(value.isNotNull()).groupBy(*(n.alias(p) for n, p in zip(names, private)), place.alias(_BIN)).agg(F.min(value).alias("least"), F.max(value).alias("most"))
    none = F.lit(None).cast(bins.schema["least"].dataType)
    beside = F.explode(F.array(
        F.struct(F.col(_BIN).alias("bin"), F.lit(True).alias("same"), none.alias("below"), none.alias("above")),
        F.struct((F.col(_BIN) + 1).cast("decimal(38,0)").alias("bin"), F.lit(False).alias("same"), F.col("most").alias("below"), none.alias("above")),
        F.struct((F.col(_BIN) - 1).cast("decimal(38,0)").alias("bin"), F.lit(False).alias("same"), none.alias("below"), F.col("least").alias("above")),
    )).alias("x")
    near = bins.select(*private, beside).groupBy(*private, F.col("x.bin").alias(_BIN)).agg(
        F.bool_or("x.same").alias("__same"), F.max("x.below").alias("__below"), F.min("x.above").alias("__above")
    )
    equal = [n == F.col(p) for n, p in zip(names, private)]
    close = F.col("__same") | (value - F.col("__below") <= width) | (F.col("__above") - value <= width)
    return left.join(near, reduce(lambda a, b: a & b, equal, (place == F.col(_BIN)) & close), "left_semi")


def flag_partners(left: DataFrame, right: DataFrame, cond: str) -> DataFrame:
    """Side-1 rows with a boolean that tells whether any side-2 row satisfies ``cond``.

    One existence join gives both the matched rows and the others.
    """
    safe = cond.replace("{", "{{").replace("}", "}}")
    query = f"SELECT {LEFT}.*, EXISTS (SELECT 1 FROM {{second}} AS {RIGHT} WHERE {safe}) AS {PARTNER} FROM {{first}} AS {LEFT}"
    return left.sparkSession.sql(query, first=left, second=right)


def unmatched_left(left: DataFrame, right: DataFrame, cond, distinct: bool = True) -> DataFrame:
    """Side-1 rows with no partner, each distinct row once.

    ``distinct=False`` skips the deduplication for a side already known to be
    distinct (every consolidated side is), saving a shuffle.
    """
    out = left.alias(LEFT).join(right.alias(RIGHT), _condition(cond), "left_anti")
    return out.distinct() if distinct else out


def unmatched_right(left: DataFrame, right: DataFrame, cond) -> DataFrame:
    """Side-2 rows with no side-1 partner, repeats kept."""
    return right.alias(RIGHT).join(left.alias(LEFT), _condition(cond), "left_anti")


def union_exceptions(quarantined: DataFrame | None, unmatched: DataFrame | None) -> DataFrame:
    """UNION ALL of a side's quarantined and unpartnered rows (both carry ``reason``)."""
    frames = [f for f in (quarantined, unmatched) if f is not None]
    if not frames:
        raise ValueError("nothing to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def normalise_policy(policy) -> str:
    """``ALL`` or ``SOME`` (case-insensitive; missing means ``ALL``); anything else is an error."""
    p = "ALL" if policy is None else str(policy).strip().upper()
    if p not in POLICIES:
        raise RuleError(f"unknown match policy {policy!r}; use ALL or SOME")
    return p


def match_policy(
    left: DataFrame,
    right: DataFrame,
    cond,
    policies: Sequence[str] = ("ALL", "SOME"),
    quarantined: Sequence[DataFrame | None] = (None, None),
    left_distinct: bool = False,
    materialize: bool = False,
) -> Result:
    """Match two sides and assemble the exception tables.

    Per side, ``ALL`` reports rows without a partner and ``SOME`` omits them;
    quarantined rows are reported under either policy.  Side-1 exceptions are
    deduplicated (unless ``left_distinct`` says the side already is), side-2
    exceptions keep repeats.

    ``materialize=True`` writes side 1 once to the shared checkpoint folder
    with a flag for partners, so one join serves both of its outputs.
    """
    p1, p2 = (normalise_policy(p) for p in policies)
    for name, df in (("side 1", left), ("side 2", right)):
        if REASON in df.columns:
            raise RuleError(f"{name} has a {REASON!r} column; rename it before reconciling")
    if materialize and p1 == "ALL" and isinstance(cond, str):
        flagged = stage(flag_partners(left, right, cond), "flagged")
        matched, alone = flagged.where(PARTNER).drop(PARTNER), flagged.where(f"NOT {PARTNER}").drop(PARTNER)
        alone = alone if left_distinct else alone.distinct()
    else:
        matched, alone = match_semi(left, right, cond), None

    def exceptions(side_df, policy, unpartnered, q):
        parts = []
        if q is not None:
            parts.append(tag_reason(q, CONFLICT))
        if policy == "ALL":
            parts.append(tag_reason(unpartnered(), UNMATCHED))
        if not parts:
            return empty_like(side_df, [StructField(REASON, StringType(), True)])
        return union_exceptions(*parts) if len(parts) == 2 else parts[0]

    ex1 = exceptions(left, p1, lambda: unmatched_left(left, right, cond, not left_distinct) if alone is None else alone, quarantined[0])
    ex2 = exceptions(right, p2, lambda: unmatched_right(left, right, cond), quarantined[1])
    return Result(matched, ex1, ex2)
