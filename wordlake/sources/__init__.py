"""Readers: Parquet tables (batch and stream), stored objects, and text files."""
