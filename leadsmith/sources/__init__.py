"""Readers and writers for tables, landed CSV files, warehouse pages and published outputs."""
