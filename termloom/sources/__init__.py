"""Readers and writers for Parquet tables, text directories, sorted and sharded text output, and incremental tables."""
