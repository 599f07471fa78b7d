"""Preparation of one side: required columns, NA blanking, SQL-derived columns.

All four operators only add projections to the plan; Catalyst collapses them
into a single ``Project`` and prunes the scan to the columns that survive.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallymatch.errors import MissingColumnsError, RuleError
from tallymatch.functions.text import blank_na


def quote(name: str) -> str:
    """Backtick-quote a column name so dots, spaces and slashes are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def missing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Required names absent from ``df``, compared exactly (case, spaces and dots matter)."""
    present = set(df.columns)
    return [n for n in names if n not in present]


def require_columns(df: DataFrame, names: Iterable[str], table: str | None = None) -> DataFrame:
    """Fail, naming every missing column, unless ``df`` has each of ``names``; return ``df``."""
    names = list(names)
    missing = missing_columns(df, names)
    if missing:
        raise MissingColumnsError(missing, df.columns, table)
    return df


def keep_columns(df: DataFrame, names: Iterable[str], table: str | None = None) -> DataFrame:
    """Keep only ``names`` (checked first), in the input's column order, not the rule's."""
    names = list(names)
    require_columns(df, names, table)
    wanted = set(names)
    return df.select([F.col(quote(c)) for c in df.columns if c in wanted])


def blank_na_columns(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace values exactly equal to ``NA`` by ``''`` in the string columns (all by default)."""
    targets = set(df.columns if columns is None else columns)
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.select(
        [
            blank_na(F.col(quote(c))).alias(c) if c in targets and c in string_cols else F.col(quote(c))
            for c in df.columns
        ]
    )


def derive_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions, in order.

    Later expressions see earlier results; an existing name is replaced in
    place.  SQL text is passed to Spark verbatim.
    """
    for name, sql in expressions.items():
        if not isinstance(sql, str) or not sql.strip():
            raise RuleError(f"derived column {name!r} needs a SQL expression, got {sql!r}")
        df = df.withColumns({name: F.expr(sql)})
    return df
