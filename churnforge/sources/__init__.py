"""Readers and writers for Parquet tables, uploaded workbooks and CSV files, exports and published runs."""
