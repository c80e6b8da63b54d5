"""Readers for the input data: JSON files, raw JSON text and Parquet tables."""
