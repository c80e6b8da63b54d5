"""Generate temporary column names that do not collide with the caller's columns."""

from pyspark.sql import DataFrame


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Prefix ``candidate`` with underscores until it matches no column in ``dfs``, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate.lower() in existing_names:
        candidate = f"_{candidate}"
    return candidate
