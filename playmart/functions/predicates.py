"""Shared predicates that define plays, listeners and valid values."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

# The page value that clients log when a song starts.
PLAY_PAGE = "NextSong"
# Account subscription levels.
FREE_LEVEL = "free"
PAID_LEVEL = "paid"


def is_play() -> Column:
    """True for song plays; null where the page is null."""
    return col("page") == PLAY_PAGE


def has_level(level: str) -> Column:
    return col("level") == level


def is_non_empty(col_name: str) -> Column:
    """True if the string column is neither null nor empty."""
    return col(col_name).isNotNull() & (col(col_name) != "")


def is_listener() -> Column:
    """True if the event belongs to a known account. Logged-out events have an empty user ID."""
    return is_non_empty("user_id")


def listener_id() -> Column:
    """Return the user ID, or null for anonymous events so that distinct counts exclude them."""
    return when(is_listener(), col("user_id"))


def all_not_null(*col_names: str) -> Column:
    return reduce(Column.__and__, (col(name).isNotNull() for name in col_names))


def is_finite(col_name: str) -> Column:
    """False for positive or negative infinity and for NaN, which Spark orders above infinity."""
    return F.abs(col_name) < float("inf")


def positive_finite_or_null(col_name: str) -> Column:
    """Return the value if it is a valid duration (positive and finite), otherwise null."""
    return when((col(col_name) > 0) & is_finite(col_name), col(col_name))
