"""Table sources and sinks: Parquet tables, CSV exports and vendor fan-out."""

from panelcast.sources.tables import read_raw, read_table, table_path, write_table

__all__ = ["read_raw", "read_table", "table_path", "write_table"]
