"""Readers and writers: Parquet tables, CSV files, JDBC views, saved tables."""

from rentlens.sources.tables import load_tables, scan_table
from rentlens.sources.files import read_csv, write_csv, write_table

__all__ = ["load_tables", "scan_table", "read_csv", "write_csv", "write_table"]
