"""Readers for input tables, the landing folder and folders of Parquet files."""
