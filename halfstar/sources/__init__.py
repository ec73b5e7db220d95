"""Readers for Parquet tables, delimited text and zip files, and output directories for published results."""
