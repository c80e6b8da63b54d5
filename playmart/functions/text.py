"""Expressions for string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    trim,
    when,
)


def is_blank(col_name: str) -> Column:
    """True for empty or whitespace-only strings. A cheap comparison usually skips the regex."""
    return (col(col_name) < "!") & ~col(col_name).rlike(r"\S")


def normalize_text(col_name: str) -> Column:
    """Lowercase the column, trim it and collapse repeated spaces."""
    text = trim(lower(col_name))
    return when(
        col(col_name).contains("  "), regexp_replace(text, " +", " ")
    ).otherwise(text)


def client_name(user_agent: str) -> Column:
    """Extract the part before the slash from a ``Client/major.minor (details)`` user agent."""
    return substring_index(user_agent, "/", 1)


def client_major_version(user_agent: str) -> Column:
    """Extract the digits directly after the first slash of a user agent, or null if absent."""
    return nullif(regexp_extract(user_agent, "^[^/]*/([0-9]+)", 1), lit(""))
