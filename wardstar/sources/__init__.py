"""Readers and writers: typed source tables, CSV ingest and warehouse publishing."""

from wardstar.sources.tables import read_sources, read_table

__all__ = ["read_sources", "read_table"]
