"""Small helpers to build frames and compare results in tests."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

from pyspark.sql.types import StringType, StructField, StructType


def text_frame(spark, columns, rows):
    """A frame of nullable string columns (every input column of an export is text)."""
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    return spark.createDataFrame([tuple(r) for r in rows], schema)


def D(x):
    return None if x is None else Decimal(x).quantize(Decimal("0.000001"))


def rows_of(df, *cols):
    cols = cols or tuple(df.columns)
    out = []
    for r in df.select(*[f"`{c}`" for c in cols]).collect():
        out.append(tuple(D(v) if isinstance(v, Decimal) else v for v in r))
    return Counter(out)
