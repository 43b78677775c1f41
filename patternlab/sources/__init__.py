"""Readers and parsers: typed tables from Parquet, CSV and raw text feeds."""
