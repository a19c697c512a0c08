"""Readers and writers: Parquet tables, the JSON-lines order feed, landing exports and files."""
