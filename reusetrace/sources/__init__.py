"""Readers and writers for line-delimited text files and Parquet tables."""
