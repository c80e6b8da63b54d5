"""Operators that turn a raw text corpus into training data for language models.

Each operator reads only its documented input columns and ignores the rest. Output columns
overwrite existing columns of the same name.
"""
