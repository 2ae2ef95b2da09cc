"""Readers and writers for the inbox, raw folders, lookup files and Parquet tables."""
