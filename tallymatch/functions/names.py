"""Names as people would compare them."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymatch.shipping import ship_with_tasks


def _composed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def fold_name(c: str) -> Column:
    """The name in composed Unicode form, lower-cased and freed of outer spaces; Spark itself can't compose text."""
    return F.trim(F.lower(F.pandas_udf(_composed, "string")(F.col(c))))


ship_with_tasks(__name__)
