"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder an export writes for "no value"; it is blanked before derivation.
NA_TEXT = "NA"


def blank_na(c) -> Column:
    """``''`` where the value is exactly ``NA``; anything else, NULL included, unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col == F.lit(NA_TEXT), F.lit("")).otherwise(col)
