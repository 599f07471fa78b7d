"""Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    Parquet scans prune columns and push filters down, so reading the whole
    table here costs only the columns a query finally uses.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
