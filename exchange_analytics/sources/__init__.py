"""Sources: typed table readers, the lake reader and the ZIP archive scan."""

from exchange_analytics.sources.lake import LAKE_FORMATS, check_format, read_lake
from exchange_analytics.sources.tables import (
    TIMESTAMP_TEXT,
    SchemaMismatch,
    conform,
    read_csv_table,
    read_json_records,
    read_landed_responses,
    read_staged_json,
    read_table,
    table_path,
)

__all__ = [
    "LAKE_FORMATS",
    "TIMESTAMP_TEXT",
    "SchemaMismatch",
    "check_format",
    "conform",
    "read_csv_table",
    "read_json_records",
    "read_lake",
    "read_landed_responses",
    "read_staged_json",
    "read_table",
    "table_path",
]
