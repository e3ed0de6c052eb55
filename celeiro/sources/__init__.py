"""Readers for landing zone feeds: Parquet tables, delimited text and JSON, always with an explicit schema."""
