"""Sort keys for selecting one row per group with ``min`` or ``max`` over a struct.

These aggregates support partial aggregation before the shuffle, so unlike a ranking window they
stay cheap on skewed groups.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull


def nulls_last_sort_keys(*col_names: str) -> list[Column]:
    """Return struct fields that sort by the given columns in ascending order, nulls last."""
    pairs = ((isnull(name).alias(f"no_{name}"), col(name)) for name in col_names)
    return [field for pair in pairs for field in pair]


def unpack_struct(struct_col: str, *field_names: str) -> list[Column]:
    """Return the given fields of a struct column as top-level columns."""
    return [col(struct_col)[name].alias(name) for name in field_names]
