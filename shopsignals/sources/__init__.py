"""Readers and writers: Parquet tables, raw CSV export lines and saved models."""

from shopsignals.sources.tables import read_table, write_table, EVENT_COLUMNS

__all__ = ["read_table", "write_table", "EVENT_COLUMNS"]
