"""Readers and writers: Parquet tables, delimited files, the text feed and stored results."""
