"""Detect account sharing from concurrent plays in different locations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from playmart.functions.aggregates import sum_where
from playmart.functions.predicates import is_non_empty
from playmart.functions.timeparts import (
    DAY_MS,
    HOUR_MS,
    SECOND_MS,
    epoch_ms_to_timestamp,
)
from playmart.operators.facts import filter_valid_plays
from playmart.session import estimate_partitions


def _get_hourly_play_deltas(plays: DataFrame) -> DataFrame:
    """Split plays by hour and emit a ``change`` of +1 at each segment's start and -1 at its end."""
    start = col("ts")
    end = col("ts") + floor("length") * SECOND_MS
    hour = col("hour")
    hours = sequence(start - pmod(start, lit(HOUR_MS)), end - 1, lit(HOUR_MS))

    def make_delta(ts: Column, change: int) -> Column:
        return struct(ts.alias("ts"), lit(change).alias("change"))

    deltas = array(
        make_delta(greatest(start, hour), 1), make_delta(least(end, hour + HOUR_MS), -1)
    )
    hourly_plays = plays.withColumn("hour", explode(hours))
    return hourly_plays.select("user_id", "hour", "location", inline(deltas))


def _compute_running_concurrency(
    deltas: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the net ``change`` per group and timestamp, and its running total as ``level``."""
    net_deltas = deltas.groupBy(*group_cols, "ts").agg(F.sum("change").alias("change"))
    return net_deltas.withColumn(
        "level", F.sum("change").over(Window.partitionBy(*group_cols).orderBy("ts"))
    )


def shared_accounts(plays: DataFrame) -> DataFrame:
    """Return accounts that were ever active in two or more locations at the same time.

    ``active_ms`` is the total active time and ``shared_ms`` the time active in multiple locations.
    ``first_shared`` is the start of the first overlap, and ``peak_locations`` is the maximum number
    of concurrent locations. Play lengths are truncated to whole seconds. Only plays with a location
    and a length between one second and one day are included.

    Plays are split at hour boundaries so that a sweep line can process each account-hour
    independently. This avoids a self-join and spreads heavily skewed accounts across tasks. The
    start and end events are counted first to bound the number of rows per task.
    """
    is_eligible = is_non_empty("location") & col("length").between(
        1, DAY_MS // SECOND_MS
    )
    partition_cols = ["user_id", "hour"]
    concurrency = col("level")
    deltas = _get_hourly_play_deltas(filter_valid_plays(plays).filter(is_eligible))
    # AQE sizes partitions by compressed bytes, which greatly underestimates the sweep's memory use.
    deltas = deltas.repartition(
        estimate_partitions(plays.sparkSession, deltas.count()), *partition_cols
    )
    active_change = (concurrency > 0).cast("int") - (concurrency > col("change")).cast(
        "int"
    )
    location_deltas = _compute_running_concurrency(
        deltas, [*partition_cols, "location"]
    ).withColumn("change", active_change)
    duration_ms = lead("ts").over(
        Window.partitionBy(*partition_cols).orderBy("ts")
    ) - col("ts")
    return (
        _compute_running_concurrency(
            location_deltas.filter(col("change") != 0), partition_cols
        )
        .withColumn("lasts", duration_ms)
        .groupBy("user_id")
        .agg(
            sum_where("lasts", concurrency > 0).alias("active_ms"),
            sum_where("lasts", concurrency > 1).alias("shared_ms"),
            epoch_ms_to_timestamp(F.min(when(concurrency > 1, col("ts")))).alias(
                "first_shared"
            ),
            F.max(concurrency).alias("peak_locations"),
        )
        .filter(col("peak_locations") > 1)
    )
