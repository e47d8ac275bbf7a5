"""Readers and writers: delimited exports, Parquet tables, JSON reports and JDBC."""

from shelfmart.sources.feed import conform_records, read_table, read_tsv
from shelfmart.sources.sinks import read_back, write_json_report, write_table

__all__ = [
    "conform_records",
    "read_back",
    "read_table",
    "read_tsv",
    "write_json_report",
    "write_table",
]
