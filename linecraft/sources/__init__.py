"""Readers and writers: explicit schemas, batch and stream scans, text sinks."""

from linecraft.sources.schemas import (
    ACCESS_LOG_SCHEMA,
    BOOK_LINES_SCHEMA,
    WEEKLY_LINES_SCHEMA,
    WORD_PAIRS_SCHEMA,
    TABLE_SCHEMAS,
)
from linecraft.sources.tables import (
    read_table,
    read_if_exists,
    read_table_stream,
    require_absent,
    read_lines,
    from_values,
    write_lines,
    table_path,
)

__all__ = [
    "ACCESS_LOG_SCHEMA",
    "BOOK_LINES_SCHEMA",
    "WEEKLY_LINES_SCHEMA",
    "WORD_PAIRS_SCHEMA",
    "TABLE_SCHEMAS",
    "read_table",
    "read_if_exists",
    "read_table_stream",
    "require_absent",
    "read_lines",
    "from_values",
    "write_lines",
    "table_path",
]
