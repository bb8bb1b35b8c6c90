"""Table sources and sinks."""
from tabstat.sources.tables import (
    column_profile,
    list_tables,
    query,
    read_table,
    register_tables,
    table_path,
    table_row_counts,
    with_file_position,
)

__all__ = [
    "column_profile",
    "list_tables",
    "query",
    "read_table",
    "register_tables",
    "table_path",
    "table_row_counts",
    "with_file_position",
]
