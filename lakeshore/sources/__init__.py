"""Readers: files in their landing formats, Parquet folders, catalog tables, JDBC."""

from lakeshore.sources.files import read_csv, read_json, read_parquet, read_table, read_table_file

__all__ = ["read_csv", "read_json", "read_parquet", "read_table", "read_table_file"
           ]
