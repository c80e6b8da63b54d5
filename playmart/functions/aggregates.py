"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct, lit, when

from playmart.functions.predicates import listener_id


def total(col: Column | str) -> Column:
    """Sum ``col``, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(col), lit(0))


def sum_where(col_name: str, condition: Column) -> Column:
    """Sum ``col_name`` over the rows matching ``condition``, defaulting to 0."""
    return total(when(condition, F.col(col_name)))


def fact_count(alias: str = "plays") -> Column:
    """Count the facts represented by weighted rows by summing their ``facts`` column."""
    return total("facts").alias(alias)


def listener_count() -> Column:
    """Return the exact distinct count of known accounts, aliased as ``listeners``."""
    return count_distinct(listener_id()).alias("listeners")
