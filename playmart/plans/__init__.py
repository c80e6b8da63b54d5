"""Batch jobs that write tables: full rebuilds, incremental loads and maintenance."""
