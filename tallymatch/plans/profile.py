"""Which columns of two files hold the same values?

Whoever writes the rule set for a new pair of files first needs to know which
columns could be matched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymatch.functions.text import NA_TEXT
from tallymatch.operators.prepare import quote
from tallymatch.plans import book_bank, loans, payouts
from tallymatch.sources.tables import read_table

JOBS = {
    "book_vs_bank": (book_bank.BOOK, book_bank.BANK),
    "payouts": (payouts.PAYOUTS, payouts.PAYABLES),
    "loans": (loans.LOANS, loans.PORTFOLIO),
}


def value_counts(df: DataFrame) -> DataFrame:
    """``column, value, n_rows``: how often each value, as text, stands in each column; empty cells and ``NA`` aside."""
    texts = df.select(*(F.col(quote(c)).cast("string").alias(c) for c in df.columns))
    cells = texts.unpivot([], [F.col(quote(c)) for c in df.columns], "column", "value")
    return cells.where(~F.col("value").isin("", NA_TEXT)).groupBy("column", "value").agg(F.count("*").alias("n_rows"))


def shared_values(left: DataFrame, right: DataFrame) -> DataFrame:
    """For each pair of columns, how many distinct values they share and how many rows of each side hold one.

    Values are counted for each column before they meet, so a value that fills
    a large share of the rows is one row for each column by then.
    """
    one = value_counts(left).select("value", F.col("column").alias("column_1"), F.col("n_rows").alias("rows_1"))
    two = value_counts(right).select("value", F.col("column").alias("column_2"), F.col("n_rows").alias("rows_2"))
    pair = ["column_1", "column_2"]
    met = one.join(two, "value").groupBy(*pair).agg(
        F.count("*").alias("shared_values"), F.sum("rows_1").alias("rows_1"), F.sum("rows_2").alias("rows_2")
    )
    names = [F.array(*map(F.lit, df.columns)) for df in (left, right)]
    every = left.sparkSession.range(1).select(F.explode(names[0]).alias(pair[0])).select(pair[0], F.explode(names[1]).alias(pair[1]))
    return every.join(met, pair, "left").fillna(0, ["shared_values", "rows_1", "rows_2"])


def profile_match_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of columns of the three reconciliations' files with the values they share."""
    profiles = [
        shared_values(*(read_table(spark, tables_dir, t) for t in sides)).select(F.lit(job).alias("job"), "*") for job, sides in JOBS.items()
    ]
    return reduce(DataFrame.unionByName, profiles)
