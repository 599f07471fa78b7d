"""Give source rows what a reconciliation found out about their key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallymatch.operators.prepare import quote

PARTS = 32
_PART = "__tallymatch_part"


def attach(rows: DataFrame, facts: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """``rows`` with the other columns of ``facts``, which holds each key at most once.

    Keys are compared null-safe, so rows without key get the facts of the NULL
    key, and no row is multiplied.  ``how`` is ``inner`` or ``left``.

    Rows whose key is NULL or empty are often a large share of an export and
    would all meet in one task.  They are dealt out by the input partition
    they came from, and the one fact about them goes to each of the parts.
    Other large keys are left to adaptive execution, which splits them.
    """
    empty = [F.col(quote(k)).isNull() | ((F.col(quote(k)) == "") if isinstance(rows.schema[k].dataType, StringType) else F.lit(False)) for k in keys[:1]][0]
    spread = rows.withColumn(_PART, F.when(empty, F.spark_partition_id() % PARTS).otherwise(0))
    private = [f"__tallymatch_key{i}" for i in range(len(keys))]
    every = F.when(empty, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    others = [F.col(quote(c)) for c in facts.columns if c not in keys]
    known = facts.select(*(F.col(quote(k)).alias(p) for k, p in zip(keys, private)), *others, F.explode(every).alias(f"{_PART}s"))
    same = [F.col(quote(k)).eqNullSafe(F.col(p)) for k, p in zip(keys, private)]
    met = reduce(lambda a, b: a & b, same, F.col(_PART) == F.col(f"{_PART}s"))
    return spread.join(known, met, how).drop(_PART, f"{_PART}s", *private)
