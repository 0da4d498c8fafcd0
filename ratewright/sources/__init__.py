"""Readers and writers for Parquet inputs, delimited text and published tables."""
