"""Readers for state text files and for Parquet tables."""
