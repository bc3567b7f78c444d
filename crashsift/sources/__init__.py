"""Readers and writers: release tables, format catalogues and CSV export."""

from crashsift.sources.tables import (
    RAW_SCHEMAS,
    RELEASE_TABLES,
    Release,
    read_table,
    typed_table,
)

__all__ = ["RAW_SCHEMAS", "RELEASE_TABLES", "Release", "read_table", "typed_table"]
