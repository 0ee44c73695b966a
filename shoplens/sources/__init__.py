"""Readers and writers: raw exports, CSV result files, stored tables, SQL."""

from shoplens.sources.csv_files import read_raw_csv, read_result_csv, write_csv
from shoplens.sources.raw import RawTables, read_raw_table, read_raw_tables
from shoplens.sources.sql import run_query
from shoplens.sources.tables import read_table, write_table

__all__ = [
    "RawTables",
    "read_raw_csv",
    "read_raw_table",
    "read_raw_tables",
    "read_result_csv",
    "read_table",
    "run_query",
    "write_csv",
    "write_table",
]
