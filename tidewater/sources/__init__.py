"""Readers that turn landed data into typed DataFrames."""

from tidewater.sources.tables import read_table

__all__ = ["read_table"]
