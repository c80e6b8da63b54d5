"""Approximate aggregates based on mergeable sketches, for when exact counts are too expensive.

Distinct counts use theta sketches. They are exact at low cardinality and depend only on the set
of values, not on duplicates, row order or partitioning.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    from_json,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_json,
    trunc,
    when,
    xxhash64,
)

from playmart.functions.aggregates import fact_count
from playmart.functions.predicates import all_not_null, positive_finite_or_null
from playmart.functions.timeparts import (
    is_valid_epoch_ms,
    week_start_date,
    utc_date,
    utc_year_month,
)
from playmart.operators.facts import (
    SONG_JOIN_KEY,
    filter_valid_plays,
    build_weighted_facts,
)
from playmart.schemas import EVENT_SCHEMA, select_fields

# A sketch retains at most 2 ** 14 hashes (128 KB), giving a standard error of 0.8%.
SKETCH_BITS = 14
# The rank error of a percentile is at most 1 / PERCENTILE_ACCURACY of the group's row count.
PERCENTILE_ACCURACY = 10_000
# Number of tasks used to merge the frequent-items sketches.
NUM_MERGE_TASKS = 256


def artist_audience(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return exact fact counts and estimated distinct listeners per artist and month.

    Only plays by known listeners are counted.
    """
    approx_listeners = theta_sketch_estimate(theta_sketch_agg("user_id", SKETCH_BITS))
    return (
        build_weighted_facts(
            filter_valid_plays(plays),
            catalog.filter(all_not_null("artist_id")),
            "artist_id",
        )
        .groupBy("artist_id", *utc_year_month("ts"))
        .agg(fact_count(), approx_listeners.alias("listeners"))
    )


def build_daily_reach_sketches(plays: DataFrame) -> DataFrame:
    """Aggregate valid plays by ``day`` into a play count and listener and song sketches.

    The rows are mergeable, so late-arriving data can be appended as extra rows for the same day.
    """
    song_hash = when(all_not_null(*SONG_JOIN_KEY), xxhash64(*SONG_JOIN_KEY))
    return (
        filter_valid_plays(plays)
        .groupBy(utc_date("ts").alias("day"))
        .agg(
            count("*").alias("plays"),
            theta_sketch_agg("user_id", SKETCH_BITS).alias("listeners"),
            theta_sketch_agg(song_hash, SKETCH_BITS).alias("songs"),
        )
    )


def reach_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Return plays and estimated listeners and songs per day, week, month and overall.

    Reads only the output of ``build_daily_reach_sketches``.
    """
    period_starts = {
        "day": col("day"),
        "week": week_start_date("day"),
        "month": trunc("day", "month"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]

    def estimate_distinct(name: str) -> Column:
        return theta_sketch_estimate(theta_union_agg(name, SKETCH_BITS)).alias(name)

    return (
        daily_sketches.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("plays").alias("plays"),
            estimate_distinct("listeners"),
            estimate_distinct("songs"),
        )
    )


def estimate_length_percentiles(
    plays: DataFrame, percentiles: tuple[int, ...] = (10, 50, 90, 99)
) -> DataFrame:
    """Return approximate percentiles of played song length per month and level."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        plays.filter(
            is_valid_epoch_ms("ts") & positive_finite_or_null("length").isNotNull()
        )
        .groupBy(*utc_year_month("ts"), "level")
        .agg(
            count("*").alias("plays"),
            percentile_approx("length", quantiles, PERCENTILE_ACCURACY).alias(
                "lengths"
            ),
        )
        .select("*", posexplode("lengths").alias("index", "length"))
        .withColumn("percentile", get(lit(list(percentiles)), col("index")))
        .select("year", "month", "level", "percentile", "plays", "length")
    )


def heavy_songs(plays: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find songs with at least ``min_share`` of all plays, in one pass with bounded memory.

    The frequent-items sketch never undercounts, and at this size it overcounts by at most half of
    ``min_share``. There are no false negatives, and no song below half of ``min_share`` is reported.
    """
    max_items_tracked = lit(math.ceil(10 / min_share))
    top_k = lit(math.ceil(2 / min_share))
    song_key = to_json(struct(*SONG_JOIN_KEY))
    sketch = col("sketch")
    merged_df = (
        plays.filter(all_not_null(*SONG_JOIN_KEY))
        .withColumn("merger", spark_partition_id() % NUM_MERGE_TASKS)
        .groupBy("merger")
        .agg(
            call_function("approx_top_k_accumulate", song_key, max_items_tracked).alias(
                "sketch"
            ),
            count("*").alias("plays"),
        )
        # Group by a constant so that empty input yields no rows rather than an empty sketch.
        .groupBy(lit("all"))
        .agg(
            call_function("approx_top_k_combine", sketch, max_items_tracked).alias(
                "sketch"
            ),
            F.sum("plays").alias("total_plays"),
        )
    )
    most_frequent = call_function("approx_top_k_estimate", sketch, top_k)
    return (
        merged_df.select("total_plays", inline(most_frequent))
        .filter(col("count") >= min_share * col("total_plays"))
        .withColumn(
            "item", from_json("item", select_fields(EVENT_SCHEMA, *SONG_JOIN_KEY))
        )
        .select("item.*", col("count").alias("estimated_plays"), "total_plays")
    )
