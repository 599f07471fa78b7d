"""Fixed-width text reports: header, dashed rule, one padded line per row.

Each value is left-justified and padded to its column's width but never cut,
so a long value pushes later columns right.  NULL prints as blanks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

LINE = "line"


def _check(df: DataFrame, widths: Sequence[int]) -> list[int]:
    widths = [int(w) for w in widths]
    if len(widths) != len(df.columns):
        raise ValueError(f"{len(df.columns)} columns but {len(widths)} widths")
    if any(w < 1 for w in widths):
        raise ValueError("widths must be positive")
    return widths


def header_lines(columns: Sequence[str], widths: Sequence[int]) -> list[str]:
    """The padded header line and the dashed rule as wide as all columns together."""
    header = "".join(name.ljust(w) for name, w in zip(columns, widths))
    return [header, "-" * sum(widths)]


def row_lines(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """One ``line`` per row of ``df`` (no header), built with JVM-side string functions."""
    widths = _check(df, widths)
    cells = [
        F.format_string(f"%-{w}s", F.coalesce(F.col("`" + c.replace("`", "``") + "`").cast("string"), F.lit("")))
        for c, w in zip(df.columns, widths)
    ]
    return df.select(F.concat(*cells).alias(LINE))


def fixed_width_lines(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """The report as rows: the header line, the dashed rule, then one line per row."""
    widths = _check(df, widths)
    schema = StructType([StructField(LINE, StringType(), False)])
    head = df.sparkSession.createDataFrame([(x,) for x in header_lines(df.columns, widths)], schema)
    return head.unionByName(row_lines(df, widths))


def sink_fixed_width(df: DataFrame, path: str, widths: Sequence[int]) -> None:
    """Replace folder ``path`` with text part files, each led by the header and dashed rule.

    Every partition writes its own file in parallel; no global sort or
    single-task funnel is needed because each file carries its own header.
    """
    import pyarrow as pa

    widths = _check(df, widths)
    lines = row_lines(df, widths)
    head = header_lines(df.columns, widths)
    schema = StructType([StructField(LINE, StringType(), True)])

    arrow_schema = pa.schema([(LINE, pa.string())])

    def with_header(batches):
        yield pa.RecordBatch.from_pydict({LINE: head}, schema=arrow_schema)
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0)], schema=arrow_schema)

    lines.mapInArrow(with_header, schema).write.mode("overwrite").text(path)


from tallymatch.shipping import ship_with_tasks

ship_with_tasks(__name__)
