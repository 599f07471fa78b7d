"""Consolidation of one side: SUM and UNIQUE merges, conflict quarantine.

Design for skewed keys: one business key (a pooled bulk-collection reference,
a very popular merchant, the NULL or empty key) may hold a large share of all
rows.  Nothing here gathers the rows of one key into one task:

* per-key facts (distinct counts for the conflict test, sums) are computed
  with ``groupBy`` aggregates, which combine map-side before the shuffle, so
  a hot key costs one partial row per input partition;
* a UNIQUE side is first collapsed to distinct rows with their multiplicity
  (a partial aggregate, so repeats of a hot key combine map-side), and the
  conflict test, the clean rows and the quarantined rows all derive from
  that aggregate.  With ``materialize`` it is written once with a conflict
  flag and the input is read once; lazily, Catalyst may push the key joins
  below the aggregate and read the input again per output;
* quarantined rows are regenerated from the multiplicities in bounded
  chunks that are hash-spread over tasks, so a row repeated a billion times
  neither builds a huge array nor lands in a single task;
* rows are related back to per-key facts with semi, anti or equi joins on
  the key.  Spark broadcasts the small fact side when its runtime size is
  under the broadcast threshold, and otherwise sort-merge joins, where
  adaptive execution splits an oversized key partition of the row side.

Window functions partitioned by the key are deliberately avoided: they would
sort every row of a hot key inside a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
)

from tallymatch.errors import RuleError
from tallymatch.functions.money import MONEY_TYPE
from tallymatch.operators.prepare import quote, require_columns
from tallymatch.workdir import materialize as stage

MERGE_TYPES = ("SUM", "UNIQUE")

# Private helper column names; chosen so they cannot collide with input columns.
_UID = "__tallymatch_uid"
_VALID = "__tallymatch_valid"
_N = "__tallymatch_n"
# Name of the multiplicity column of a counted table (see count_rows).
MULTIPLICITY = _N
_CHUNK = "__tallymatch_chunk"
_I = "__tallymatch_i"
_CONFLICT = "__tallymatch_conflict"

# Largest number of copies one row of a repeat-expansion generates at once.
REPEAT_CHUNK = 1 << 16


def _c(name: str) -> Column:
    return F.col(quote(name))


def _names(uid: str | Sequence[str]) -> list[str]:
    """The columns of a key, which may be one name or several."""
    return [uid] if isinstance(uid, str) else list(uid)


def _key(i: int) -> str:
    return f"{_UID}{i or ''}"


def _keys(uid: str | Sequence[str]) -> list[str]:
    """Private names of a key's columns on the fact side."""
    return [_key(i) for i in range(len(_names(uid)))]


def _uid_match(uid: str | Sequence[str]) -> Column:
    """Null-safe key equality between a row side and a per-key fact side."""
    return reduce(lambda a, b: a & b, [_c(name).eqNullSafe(F.col(_key(i))) for i, name in enumerate(_names(uid))])


def _per_uid(df: DataFrame, uid: str | Sequence[str], *aggs: Column) -> DataFrame:
    return df.groupBy([_c(name).alias(_key(i)) for i, name in enumerate(_names(uid))]).agg(*aggs)


def _sum_column(df: DataFrame, name: str, money_type: str) -> Column:
    """SUM of one measure: text and floating values are summed as ``money_type``."""
    dt = df.schema[name].dataType
    value = _c(name)
    if isinstance(dt, (StringType, FloatType, DoubleType)):
        value = value.try_cast(money_type)
        return F.sum(value).cast(money_type).alias(name)
    if isinstance(dt, DecimalType):
        return F.sum(value).cast(_total_type(dt, money_type)).alias(name)
    return F.sum(value).alias(name)


def _total_type(dt: DecimalType, money_type: str) -> DecimalType:
    """Type of a decimal total: wide enough for many rows, but amounts of ``money_type`` keep it."""
    return dt if dt.simpleString() == money_type.replace(" ", "").lower() else DecimalType(min(38, dt.precision + 10), dt.scale)


def count_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct ``columns`` tuples with their multiplicity (NULLs group together)."""
    return df.groupBy([_c(c) for c in columns]).agg(F.count(F.lit(1)).alias(_N))


def repeat_rows(counted: DataFrame, columns: Sequence[str], count_col: str = _N) -> DataFrame:
    """Each row of ``counted`` repeated ``count_col`` times, projected to ``columns``.

    Copies are generated in chunks of at most :data:`REPEAT_CHUNK`, and the
    chunks are hash-partitioned before expansion, so one very frequent row
    is expanded by many tasks in parallel.
    """
    n = F.col(count_col).cast("long")
    last_chunk = F.floor((n - 1) / F.lit(REPEAT_CHUNK)).cast("long")
    chunks = counted.where(n > 0).select(
        *[_c(c) for c in columns], n.alias(_N), F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)).alias(_CHUNK)
    )
    spread = chunks.repartition(*[_c(c) for c in columns], F.col(_CHUNK))
    size = F.least(F.lit(REPEAT_CHUNK).cast("long"), F.col(_N) - F.col(_CHUNK) * F.lit(REPEAT_CHUNK))
    expanded = spread.select("*", F.explode(F.sequence(F.lit(1).cast("long"), size)).alias(_I))
    return expanded.select([_c(c) for c in columns])


def merge_sum(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] | str,
    money_type: str = MONEY_TYPE,
) -> DataFrame:
    """Sum ``measures`` grouped by ``keys`` (NULL keys form one group).

    An all-NULL group sums to NULL.  Columns outside ``keys`` and ``measures``
    are dropped; output is keys then measures.  Aggregation is partial
    (map-side) first, so a hot key does not overload one task.
    """
    measures = [measures] if isinstance(measures, str) else list(measures)
    require_columns(df, list(keys) + measures)
    aggs = [_sum_column(df, m, money_type) for m in measures]
    if not keys:
        return df.agg(*aggs)
    return df.groupBy([_c(k) for k in keys]).agg(*aggs)


def _distinct_counts(columns: Sequence[str]) -> list[Column]:
    return [F.count_distinct(_c(c)).alias(f"__n{i}") for i, c in enumerate(columns)]


def conflicting_uids(df: DataFrame, uid: str | Sequence[str], columns: Sequence[str] | str) -> DataFrame:
    """Keys whose rows hold two or more distinct non-NULL values in any of ``columns``.

    Returns private key columns, one for each column of ``uid``, used by the joins below.  The
    test is an exact distinct count per key, which Spark plans as hash
    aggregates keyed first by (key, value): no sort, and the values of a hot
    key spread over tasks.
    """
    columns = [columns] if isinstance(columns, str) else list(columns)
    require_columns(df, _names(uid) + columns)
    stats = _per_uid(df, uid, *_distinct_counts(columns))
    conflict = reduce(lambda a, b: a | b, [F.col(f"__n{i}") > 1 for i in range(len(columns))])
    return stats.where(conflict).select(*_keys(uid))


def _split_conflicts(
    counted: DataFrame, uid: str | Sequence[str], columns: Sequence[str], materialize: bool = False
) -> tuple[DataFrame, DataFrame]:
    """(conflicting, clean) rows of a counted table (distinct rows with their multiplicity).

    With ``materialize`` the counted rows are written first, so that finding
    the conflicts doesn't read the input again, and then with a conflict
    flag, of which both results are filtered reads.
    """
    if materialize:
        counted = stage(counted, "counted")
    conflicts = conflicting_uids(counted, uid, columns)
    if not materialize:
        return (
            counted.join(conflicts, _uid_match(uid), "left_semi"),
            counted.join(conflicts, _uid_match(uid), "left_anti"),
        )
    flagged = counted.join(conflicts.withColumn(_CONFLICT, F.lit(True)), _uid_match(uid), "left").select(
        *[_c(c) for c in counted.columns], F.coalesce(F.col(_CONFLICT), F.lit(False)).alias(_CONFLICT)
    )
    tagged = stage(flagged, "tagged")
    return (
        tagged.where(F.col(_CONFLICT)).drop(_CONFLICT),
        tagged.where(~F.col(_CONFLICT)).drop(_CONFLICT),
    )


def quarantine_conflicts(df: DataFrame, uid: str, columns: Sequence[str] | str) -> DataFrame:
    """Every row, repeats included, of a key with conflicting values in ``columns``."""
    columns = [columns] if isinstance(columns, str) else list(columns)
    conflicting, _ = _split_conflicts(count_rows(df, df.columns), uid, columns)
    return repeat_rows(conflicting, df.columns)


def keep_consistent(df: DataFrame, uid: str, columns: Sequence[str] | str) -> DataFrame:
    """Rows of keys without conflict, whole-row deduplicated.

    Together with :func:`quarantine_conflicts` it covers every key exactly once.
    """
    columns = [columns] if isinstance(columns, str) else list(columns)
    _, clean = _split_conflicts(count_rows(df, df.columns), uid, columns)
    return clean.select([_c(c) for c in df.columns])


def dedup_rows(df: DataFrame) -> DataFrame:
    """One row per distinct whole row (NULL equals NULL); partial aggregation combines copies map-side."""
    return df.dropDuplicates()


def merge_unique(df: DataFrame, uid: str, required: Sequence[str], column: str) -> DataFrame:
    """One row per distinct ``required`` tuple of keys whose ``column`` does not conflict."""
    merged, _ = merge_rows(df, uid, required, {column: "UNIQUE"})
    return merged


def check_unique(df: DataFrame, uid: str, column: str) -> DataFrame:
    """One row: distinct keys, distinct (key, value) pairs (NULL counts as a value), and whether equal."""
    require_columns(df, [uid, column])
    per_uid = df.select(_c(uid).alias(_UID), _c(column).alias("__v")).distinct().groupBy(_UID).count()
    return per_uid.agg(
        F.count(F.lit(1)).cast("bigint").alias("uid_count"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("pair_count"),
    ).withColumn("is_unique", F.col("uid_count") == F.col("pair_count"))


def distinct_per_uid(
    df: DataFrame, uid: str, column: str, approx: bool = False, rsd: float = 0.05
) -> DataFrame:
    """Add ``distinct_count``: distinct non-NULL ``column`` values among the rows of the row's key.

    ``approx=True`` uses a HyperLogLog++ sketch (relative standard deviation
    ``rsd``) instead of an exact distinct count; both are mergeable partial
    aggregates.
    """
    require_columns(df, [uid, column])
    counter = F.approx_count_distinct(_c(column), rsd) if approx else F.count_distinct(_c(column))
    counts = _per_uid(df, uid, counter.cast("bigint").alias("distinct_count"))
    return df.join(counts, _uid_match(uid), "inner").drop(_UID)


def flag_valid(df: DataFrame, uid: str, columns: Sequence[str] | str, name: str = "valid") -> DataFrame:
    """Add boolean ``name``: false when the row's key holds conflicting values in any of ``columns``."""
    columns = [columns] if isinstance(columns, str) else list(columns)
    require_columns(df, [uid] + columns)
    ok = reduce(lambda a, b: a & b, [F.col(f"__n{i}") <= 1 for i in range(len(columns))])
    stats = _per_uid(df, uid, *_distinct_counts(columns)).select(_UID, ok.alias(_VALID))
    return df.join(stats, _uid_match(uid), "inner").drop(_UID).withColumnRenamed(_VALID, name)


def normalise_merge_types(merge_types: Mapping[str, str] | None) -> dict[str, str]:
    """Upper-cased merge types, rejecting anything but SUM and UNIQUE."""
    out = {}
    for col, kind in (merge_types or {}).items():
        k = str(kind).strip().upper()
        if k not in MERGE_TYPES:
            raise RuleError(f"unknown merge type {kind!r} for column {col!r}; use SUM or UNIQUE")
        out[col] = k
    return out


def _plan_merge(
    uid: str | Sequence[str] | None, required: Iterable[str], merge_types: Mapping[str, str] | None
) -> tuple[dict[str, str], list[str], list[str], list[str], list[str], list[str]]:
    """Checked merge rules: (types, required, keys, unique, sums, measures)."""
    types = normalise_merge_types(merge_types)
    required = list(required)
    if types and not required:
        raise RuleError("a merge rule needs requiredColumns")
    stray = [c for c in types if c not in required]
    if stray:
        raise RuleError(f"merged column(s) {stray} must be listed in requiredColumns {required}")
    unique = [c for c in required if types.get(c) == "UNIQUE"]
    sums = [c for c in required if types.get(c) == "SUM"]
    keys = [c for c in required if c not in types]
    measures = [c for c in required if c in types]
    if unique:
        if uid is None or any(name not in required for name in _names(uid)):
            raise RuleError(f"uniqueColumn_UID {uid!r} must be one of requiredColumns {required}")
        if any(name in types for name in _names(uid)):
            raise RuleError(f"uniqueColumn_UID {uid!r} cannot itself be merged")
    return types, required, keys, unique, sums, measures


def merge_rows(
    df: DataFrame,
    uid: str | Sequence[str] | None,
    required: Iterable[str],
    merge_types: Mapping[str, str] | None,
    money_type: str = MONEY_TYPE,
    materialize: bool = False,
) -> tuple[DataFrame, DataFrame | None]:
    """Apply a side's SUM / UNIQUE rules; return ``(merged, quarantined)``.

    The order of the rules does not matter.  Keys holding conflicting values
    in any UNIQUE column are quarantined (every row, repeats included); the
    other rows are summed over all SUM columns at once, grouped by the other
    required columns, or, with no SUM column, deduplicated.  Output columns
    are the required ones, keys first and measures last.  An empty rule map
    leaves ``df`` untouched and quarantines nothing (``None``).

    ``materialize=True`` writes the one aggregate every output derives from
    (the SUM result, or the distinct rows with multiplicities under UNIQUE)
    to the shared checkpoint folder, so that the input is read once however
    many joins consume the outputs.
    """
    types, required, keys, unique, sums, measures = _plan_merge(uid, required, merge_types)
    if not types:
        return df, None
    require_columns(df, required)
    projected = df.select([_c(c) for c in required])
    if not unique:
        merged = merge_sum(projected, keys, sums, money_type).select([_c(c) for c in keys + measures])
        return (stage(merged, "merged") if materialize else merged), None
    return merge_counted(count_rows(projected, required), uid, required, merge_types, money_type, materialize)


def merge_counted(
    counted: DataFrame,
    uid: str | Sequence[str],
    required: Iterable[str],
    merge_types: Mapping[str, str],
    money_type: str = MONEY_TYPE,
    materialize: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """UNIQUE (and SUM) rules applied to distinct rows carrying their multiplicity.

    ``counted`` is what :func:`count_rows` returns for the required columns;
    the result equals :func:`merge_rows` on the rows it stands for.  Running
    totals of an incremental job are kept in this form.
    """
    _, required, keys, unique, sums, measures = _plan_merge(uid, required, merge_types)
    conflicting, clean = _split_conflicts(counted, uid, unique, materialize)
    quarantined = repeat_rows(conflicting, keys + measures)
    if sums:
        merged = clean.groupBy([_c(c) for c in keys + unique]).agg(
            *[_weighted_sum(clean, m, money_type) for m in sums]
        )
    else:
        merged = clean
    return merged.select([_c(c) for c in keys + measures]), quarantined


def _weighted_sum(counted: DataFrame, name: str, money_type: str) -> Column:
    """SUM of a measure over distinct rows carrying their multiplicity."""
    dt = counted.schema[name].dataType
    value = _c(name)
    if isinstance(dt, (StringType, FloatType, DoubleType)):
        value = value.try_cast(money_type)
        out_type = money_type
    elif isinstance(dt, DecimalType):
        out_type = _total_type(dt, money_type)
    else:
        out_type = None
    total = F.sum(value * F.col(_N))
    return (total.cast(out_type) if out_type is not None else total).alias(name)


def empty_like(df: DataFrame, extra: Sequence[StructField] = ()) -> DataFrame:
    """An empty frame with ``df``'s schema plus ``extra`` fields."""
    schema = StructType(list(df.schema.fields) + list(extra))
    return df.sparkSession.createDataFrame([], schema)
