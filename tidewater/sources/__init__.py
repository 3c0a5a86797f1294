"""Readers and writers: landed Parquet tables, delimited text, workbooks."""
