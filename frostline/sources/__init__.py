"""Readers and writers for the feed's tables and file exports."""

from frostline.sources.tables import read_table

__all__ = ["read_table"]
