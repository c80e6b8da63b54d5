"""Count the rows each filter in a chain removes, for every filter order, in a single pass.

Only the set of filters that a row fails matters, so rows are aggregated by that bitmask. Each
order is represented by its inverse permutation, which gives the position of each filter. A mask
is removed at the smallest position of any filter it fails. For all masks and orders at once, this
is the min-plus product of the two matrices. The counts per mask are then scatter-added by step.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    create_map,
    lit,
    raise_error,
    row_number,
    when,
)

from playmart.functions.names import unique_column_name
from playmart.llm.batches import ColumnBatch, map_groups
from playmart.operators.joins import salted_join

# The audit has one row per order and step, which is 35,280 rows per group at this limit.
MAX_FILTERS = 7


def flag_duplicates(df: DataFrame, key_col: str, output_col: str) -> DataFrame:
    """Add ``output_col``, true where a row with a smaller ``doc_id`` has the same ``key_col``.

    Rows with a null id or key never match another row, and rows that share an id are not
    duplicates of each other. ``df`` is scanned several times, so it should be materialized and
    have few columns.
    """
    first_id_col = unique_column_name("_first", df)
    originals_df = (
        df.groupBy(key_col)
        .agg(
            when(F.min("doc_id") < F.max("doc_id"), F.min("doc_id")).alias(first_id_col)
        )
        .dropna()
    )
    is_duplicate = coalesce(col("doc_id") > col(first_id_col), lit(False))
    return (
        salted_join(df, originals_df, [key_col], "left")
        .withColumn(output_col, is_duplicate)
        .drop(first_id_col)
    )


def compute_removal_steps(failures: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the 0-based removal step per mask and order, or the filter count if never removed.

    ``failures`` has one row per mask and ``positions`` one per order, with one column per filter.
    """
    num_filters = failures.shape[1]
    offsets = np.where(failures, 0, num_filters)
    return (offsets[:, None, :] + positions[None, :, :]).min(axis=2)


def _sum_weights_by_step(
    steps: np.ndarray, weights: np.ndarray, filters: int
) -> np.ndarray:
    """Sum the ``weights`` of the masks removed at each step of each order."""
    totals = np.zeros((steps.shape[1], filters + 1), np.int64)
    np.add.at(totals, (np.arange(steps.shape[1]), steps), weights[:, None])
    return totals[:, :filters]


def _audit_group(
    filters: Sequence[str], losses: Sequence[str], masks: pa.Table
) -> ColumnBatch:
    num_filters = len(filters)
    orders = np.array(list(permutations(range(num_filters))))
    positions = orders.argsort(axis=1)
    failures = masks["mask"].to_numpy()[:, None] >> np.arange(num_filters) & 1
    row_counts = masks["rows"].to_numpy()
    steps = compute_removal_steps(failures, positions)

    removed = _sum_weights_by_step(steps, row_counts, num_filters)
    already_removed = steps[:, :, None] < np.arange(num_filters)
    counts = [
        row_counts.sum() - removed.cumsum(axis=1),
        removed,
        np.tensordot(row_counts, failures[:, orders] & already_removed, axes=1),
        ((row_counts * (failures.sum(axis=1) == 1)) @ failures)[orders],
        *(
            _sum_weights_by_step(steps, masks[name].to_numpy(), num_filters)
            for name in losses
        ),
        np.take_along_axis(removed, positions, axis=1).sum(axis=0)[orders],
    ]
    ordered_names = np.array(filters)[orders]
    separator = "" if all(len(name) == 1 for name in filters) else ","
    return [
        pa.repeat(masks["part"][0], orders.size),
        np.repeat([separator.join(order) for order in ordered_names], num_filters),
        np.tile(np.arange(1, num_filters + 1), len(orders)),
        *(count.ravel() for count in counts),
        ordered_names.ravel(),
    ]


def audit_filters(
    df: DataFrame,
    filters: Sequence[str],
    losses: Sequence[str] = (),
    group_col: str = "part",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, even if all counts are 0.

    ``filters`` names the boolean columns that are true where a row fails. Rows are grouped by
    ``group_col``, which is returned as ``part``, and counted within each group:

    - ``kept``: rows remaining after the step;
    - ``removed``: rows removed by the step;
    - ``redundant``: rows that fail the step's ``filter`` but were removed earlier;
    - ``unique_fails``: rows that fail only that filter;
    - ``<name>_lost`` for each name in ``losses``: rows removed by the step with that column true;
    - ``shapley``: the filter's ``removed`` summed over all orders, which equals its Shapley value
      times the number of orders.

    ``filter_order`` joins the filter names with commas, or with no separator if all are single
    letters. Null is treated as false in filter and loss columns, and a null group key forms its
    own group. Duplicate rows are each counted, and empty input gives empty output. A task receives
    at most one row per mask for each group, regardless of the group's size.
    """
    if not 0 < len(set(filters)) == len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"an audit takes 1 to {MAX_FILTERS} different filters, not {filters}"
        )
    mask = sum(
        when(col(name), 1 << bit).otherwise(0) for bit, name in enumerate(filters)
    )
    lost_cols = [f"{name}_lost" for name in losses]
    mask_counts_df = df.groupBy(
        col(group_col).cast("string").alias("part"), mask.alias("mask")
    ).agg(
        F.count("*").alias("rows"),
        *(count_if(name).alias(lost_col) for name, lost_col in zip(losses, lost_cols)),
    )
    count_cols = ["kept", "removed", "redundant", "unique_fails", *lost_cols, "shapley"]
    count_fields = ", ".join(f"{name} long" for name in count_cols)
    schema = (
        f"part string, filter_order string, step int, {count_fields}, filter string"
    )
    return map_groups(
        mask_counts_df,
        ["part"],
        partial(_audit_group, list(filters), lost_cols),
        schema,
    )


def rank_filter_orders(audit_df: DataFrame, costs: Mapping[str, float]) -> DataFrame:
    """Return the total ``cost`` and rank (``position``) of each ``filter_order`` within a ``part``.

    All orders keep the same rows, but each filter incurs its entry in ``costs`` for every row it
    evaluates. Position 1 is the cheapest, with ties broken by ``filter_order``. Filters need not be
    independent, since the audit counts the rows that reach each step. A filter missing from
    ``costs`` raises an error.
    """
    cost_map = create_map(
        *(lit(x) for name in costs for x in (name, float(costs[name])))
    )
    missing_cost_error = raise_error(
        concat(lit("no cost is given for filter "), "filter")
    )
    step_cost = (col("kept") + col("removed")) * coalesce(
        cost_map[col("filter")], missing_cost_error
    )
    position = row_number().over(
        Window.partitionBy("part").orderBy("cost", "filter_order")
    )
    order_costs_df = audit_df.groupBy("part", "filter_order").agg(
        F.sum(step_cost).alias("cost")
    )
    return order_costs_df.withColumn("position", position)
