"""Readers: Parquet tables, inbox file listings, CSV files and xlsx workbooks."""

from tallymatch.sources.tables import read_table

__all__ = ["read_table"]
