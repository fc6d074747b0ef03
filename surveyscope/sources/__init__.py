"""Sources: survey tables, schema conformance and workbook ingest."""

from surveyscope.sources.tables import (
    RESPONSE_COLUMNS,
    RESPONSE_SCHEMA,
    MissingColumnError,
    absent_columns,
    conform_schema,
    is_absent,
    read_responses,
    read_table,
)

__all__ = [
    "RESPONSE_COLUMNS", "RESPONSE_SCHEMA", "MissingColumnError", "absent_columns",
    "conform_schema", "is_absent", "read_responses", "read_table",
]
