"""Readers and writers: Parquet tables, CSV, JSON Lines, JDBC and document stores."""

from tickledger.sources.tables import read_table

__all__ = ["read_table"]
