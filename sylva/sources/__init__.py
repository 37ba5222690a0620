"""Readers for the raw exports, registries and logs, each with its declared schema."""

from sylva.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
