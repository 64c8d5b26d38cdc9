"""Typed readers for the snapshot, payload and control tables."""

from reachlens.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
