"""Ordered operations that never process a whole group, or the whole table, in a single task.

A plain window partitioned by user would send all rows of a hot user to one task. These operators
split the ordered rows into buckets, either by range partitioning or by a ``bucket`` expression
that is non-decreasing in the sort order, such as the hour of ``ts``. They compute results within
each bucket, and then combine them across the group using one or two rows per bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    spark_partition_id,
    struct,
    when,
)

from playmart.operators.joins import lookup_join
from playmart.session import materialize

SortOrder = Sequence[Column | str]

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def global_sort(
    df: DataFrame, order_by: SortOrder, num_partitions: int | None = None
) -> DataFrame:
    """Sort globally, spreading rows with the same sort key across partitions to avoid skew."""
    salted_df = df.withColumn("_origin", spark_partition_id())
    keys = [*order_by, "_origin"]
    partitioned_df = (
        salted_df.repartitionByRange(num_partitions, *keys)
        if num_partitions
        else salted_df.repartitionByRange(*keys)
    )
    return partitioned_df.drop("_origin").sortWithinPartitions(*order_by)


def _bucket_offsets(df: DataFrame, amount: Column) -> DataFrame:
    """Return the sum of ``amount`` over all preceding buckets as ``_offset``, per ``_bucket``."""
    totals_df = df.groupBy("_bucket").agg(F.sum(amount).alias("_total"))
    # This window is unpartitioned, but it only processes one row per bucket.
    running_total = F.sum("_total").over(Window.orderBy("_bucket"))
    return totals_df.select("_bucket", (running_total - col("_total")).alias("_offset"))


def with_row_index(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Add a consecutive, zero-based row index in ``order_by`` order."""
    partition_id = spark_partition_id().cast("long")
    position = monotonically_increasing_id() - shiftleft(partition_id, 33)
    sorted_df = global_sort(df, order_by).withColumns(
        {"_bucket": partition_id, "_position": position}
    )
    # Range boundaries are sampled, so materialize once before counting and reading the rows.
    materialized_df = materialize(sorted_df)
    # There is one offset per sort partition, which bounds the broadcast size.
    offsets_df = broadcast(_bucket_offsets(materialized_df, lit(1)))
    index = col("_offset") + col("_position")
    return materialized_df.join(offsets_df, "_bucket").select(
        index.alias(output_col), *df.columns
    )


def with_rank_in_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add each row's zero-based ``rank`` within its group, and the group's ``size``."""
    indexed_df = with_row_index(df, [*group_cols, *order_by], "_index")
    group_stats_df = indexed_df.groupBy(*group_cols).agg(
        F.min("_index").alias("_first"), count("*").alias("size")
    )
    rank = col("_index") - col("_first")
    return lookup_join(indexed_df, group_stats_df, group_cols).select(
        *df.columns, rank.alias("rank"), "size"
    )


def with_running_total(
    df: DataFrame, order_by: SortOrder, bucket: Column, amount_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``amount_col``, including the current row."""
    bucket_window = (
        Window.partitionBy("_bucket").orderBy(*order_by).rowsBetween(*_CUMULATIVE_FRAME)
    )
    bucketed_df = df.withColumn("_bucket", bucket).withColumn(
        "_local", F.sum(amount_col).over(bucket_window)
    )
    running_total = col("_offset") + col("_local")
    offsets_df = _bucket_offsets(bucketed_df, col(amount_col))
    return bucketed_df.join(offsets_df, "_bucket").select(
        *df.columns, running_total.alias(output_col)
    )


def with_lead(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    bucket: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``next``, a struct of ``columns`` from the group's next row, or null for its last row."""
    next_row = lead(struct(*columns))
    bucket_window = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_by)
    group_window = Window.partitionBy(*group_cols).orderBy(*order_by)
    bucketed_df = df.withColumn("_bucket", bucket).withColumns(
        {
            "next": next_row.over(bucket_window),
            "_opens_bucket": row_number().over(bucket_window) == 1,
        }
    )
    is_last_in_bucket = isnull("next")
    boundary_df = (
        bucketed_df.filter(col("_opens_bucket") | is_last_in_bucket)
        .withColumn("_beyond", next_row.over(group_window))
        .filter(is_last_in_bucket)
        .select(*df.columns, col("_beyond").alias("next"))
    )
    return (
        bucketed_df.filter(~is_last_in_bucket)
        .select(*df.columns, "next")
        .unionByName(boundary_df)
    )


def with_forward_fill(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    bucket: Column,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the last non-null ``value`` in the group up to and including each row."""
    bucket_window = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_by)
    bucketed_df = df.withColumn("_bucket", bucket).withColumns(
        {
            output_col: last(value, ignorenulls=True).over(
                bucket_window.rowsBetween(*_CUMULATIVE_FRAME)
            ),
            "_closes_bucket": lead(lit(True)).over(bucket_window).isNull(),
        }
    )
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_bucket")
        .rowsBetween(_CUMULATIVE_FRAME[0], -1)
    )
    carryover_df = bucketed_df.filter("_closes_bucket").select(
        *group_cols,
        "_bucket",
        last(output_col, ignorenulls=True).over(preceding_window).alias("_carried")
    )
    filled_value = coalesce(output_col, "_carried").alias(output_col)
    return bucketed_df.join(carryover_df, [*group_cols, "_bucket"]).select(
        *df.columns, filled_value
    )


def with_run_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    bucket: Column,
    value_col: str,
) -> DataFrame:
    """Add ``run``, which starts at 1 in each group and increments whenever ``value_col`` changes.

    ``value_col`` must not contain nulls.
    """
    bucket_window = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_by)
    has_changed = ~col(value_col).eqNullSafe(lag(value_col).over(bucket_window))
    bucketed_df = (
        df.withColumn("_bucket", bucket)
        .withColumn("_change", has_changed.cast("long"))
        .withColumn(
            "_run", F.sum("_change").over(bucket_window.rowsBetween(*_CUMULATIVE_FRAME))
        )
    )

    # A bucket's first run is not a new run if its value equals the previous bucket's last value.
    group_window = Window.partitionBy(*group_cols).orderBy("_bucket")
    continues_run = (
        col("_first").eqNullSafe(lag("_last").over(group_window)).cast("long")
    )
    offset = F.sum("_new_runs").over(group_window) - col("_runs")
    offsets_df = (
        bucketed_df.groupBy(*group_cols, "_bucket")
        .agg(
            min_by(value_col, "_run").alias("_first"),
            max_by(value_col, "_run").alias("_last"),
            F.max("_run").alias("_runs"),
        )
        .withColumn("_new_runs", col("_runs") - continues_run)
        .select(*group_cols, "_bucket", offset.alias("_offset"))
    )
    run_number = col("_offset") + col("_run")
    return bucketed_df.join(offsets_df, [*group_cols, "_bucket"]).select(
        *df.columns, run_number.alias("run")
    )


def build_validity_periods(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    value_col: str,
) -> DataFrame:
    """Return one row per run of ``value_col``, with a ``version`` number and the summed ``count``.

    ``valid_from`` is the first ``order_by`` column at the start of the run, which must not be
    null, and ``valid_to`` is the next run's ``valid_from``.
    """
    # Emit each row for its own run and for the previous run, where the earliest sets valid_to.
    is_for_previous_run = col("_beyond")
    time_col = col(order_by[0])
    version = (col("run") - is_for_previous_run.cast("int")).cast("int")
    return (
        with_run_number(df, group_cols, order_by, bucket, value_col)
        .withColumn("_beyond", explode(lit([False, True])))
        .groupBy(*group_cols, version.alias("version"))
        .agg(
            F.min(when(~is_for_previous_run, col(value_col))).alias(value_col),
            F.min(when(~is_for_previous_run, time_col)).alias("valid_from"),
            F.min(when(is_for_previous_run, time_col)).alias("valid_to"),
            F.sum(when(~is_for_previous_run, col("count"))).alias("count"),
        )
        .filter(col("version") > 0)
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a one-based ``position``.

    Spark also applies rank limits of up to 1,000 before the shuffle, so each task emits at
    most ``n`` rows of a hot group.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def top_n_rows(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the first ``n`` rows of the table, with a one-based ``position``."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn("position", position)
