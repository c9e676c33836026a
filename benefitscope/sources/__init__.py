"""Sources and sinks: landed Parquet tables, CSV extracts and the typed warehouse."""

from benefitscope.sources.tables import (
    EXTRACT_COLUMNS,
    EXTRACT_SCHEMA,
    TABLES,
    read_budgets,
    read_districts,
    read_extract,
    read_installments,
    read_table,
    table_path,
)

__all__ = [
    "EXTRACT_COLUMNS", "EXTRACT_SCHEMA", "TABLES", "read_budgets", "read_districts", "read_extract",
    "read_installments", "read_table", "table_path",
]
