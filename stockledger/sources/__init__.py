"""Table specifications and typed readers for the raw record tables."""

from stockledger.sources.tables import SPECS, TableSpec, read_raw, read_tables

__all__ = ["SPECS", "TableSpec", "read_raw", "read_tables"]
