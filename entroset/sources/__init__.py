"""Readers and writers: parquet tables, line-oriented text files and XML dumps."""
