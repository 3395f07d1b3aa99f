"""Readers and writers for the deed export and the result tables."""
from estatelens.sources.tables import (
    AMENDMENT_SCHEMA,
    DEED_SCHEMA,
    PROJECT_SCHEMA,
    read_amendments,
    read_deeds,
    read_projects,
    read_table,
    require_columns,
    write_partitions,
    write_table,
    write_tables,
)

__all__ = [
    "AMENDMENT_SCHEMA", "DEED_SCHEMA", "PROJECT_SCHEMA", "read_amendments",
    "read_deeds", "read_projects", "read_table",
    "require_columns", "write_partitions", "write_table", "write_tables",
]
