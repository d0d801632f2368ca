"""Schemas, readers for the raw sources, and the Parquet tables that jobs write."""
