"""Listener activity, retention and per-listener history.

Per-listener windows and arrays hold one entry per hour, day or week rather than one per play, so
a shared account with a large fraction of all plays does not skew them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from playmart.functions.aggregates import sum_where
from playmart.functions.predicates import (
    FREE_LEVEL,
    PAID_LEVEL,
    has_level,
    all_not_null,
)
from playmart.functions.timeparts import (
    DAY_MS,
    HOUR_MS,
    epoch_ms_to_timestamp,
    week_start_date,
    period_index,
    utc_date,
)
from playmart.operators.dimensions import PLAY_ORDER
from playmart.operators.facts import filter_valid_plays, build_weighted_facts
from playmart.operators.joins import explode_range, salted_join
from playmart.operators.sequences import build_validity_periods


def count_active_listeners(
    plays: DataFrame, window_days: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Count new listeners and rolling ``window_days`` active listeners for each day with plays.

    Each active day covers a listener only until their next active day. No listener is counted
    twice, so the results are exact without a distinct count per window.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_to_next = datediff(lead("day").over(user_window), "day")
    daily_activity = (
        filter_valid_plays(plays)
        .select("user_id", utc_date("ts").alias("day"))
        .distinct()
        .withColumn("speaks_for", least(days_to_next, lit(max(window_days))))
        .withColumn("is_first", isnull(lag("day").over(user_window)))
        .groupBy("day", "speaks_for", "is_first")
        .count()
    )
    days_since_active = col("age")
    return (
        daily_activity.withColumn("age", explode_range(col("speaks_for")))
        .groupBy(date_add("day", days_since_active).alias("day"))
        .agg(
            *[
                sum_where("count", days_since_active < days).alias(f"listeners_{days}d")
                for days in window_days
            ],
            sum_where("count", (days_since_active == 0) & col("is_first")).alias(
                "new_listeners"
            ),
            bool_or(days_since_active == 0).alias("has_plays"),
        )
        .filter("has_plays")
        .drop("has_plays")
    )


def cohort_retention(plays: DataFrame) -> DataFrame:
    """Compute weekly retention for listener cohorts defined by the week of their first play."""
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    # Every member is active in the cohort's first week, so the maximum count is the cohort size.
    cohort_size = F.max("listeners").over(Window.partitionBy("cohort_week"))
    return (
        filter_valid_plays(plays)
        .select("user_id", week_start_date(utc_date("ts")).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("listeners"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("listeners") / col("cohort_size"))
    )


def _longest_streak(days: Column) -> Column:
    """Return the length of the longest consecutive run in an array of distinct day numbers."""

    def make_state(last_day: Column, streak: Column, longest: Column) -> Column:
        return struct(
            last_day.alias("last"), streak.alias("streak"), longest.alias("longest")
        )

    def update_state(acc: Column, day: Column) -> Column:
        streak = when(day == acc["last"] + 1, acc["streak"] + 1).otherwise(1)
        return make_state(day, streak, greatest(acc["longest"], streak))

    initial_state = make_state(lit(None).cast("long"), lit(0), lit(0))
    return aggregate(sort_array(days), initial_state, update_state)["longest"]


def build_listener_profiles(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Summarize each listener's facts: play, song and artist counts, top artist and day streak."""
    grouping_cols = ["song_id", "artist_id", "day"]
    # Grouping sets produce each listener's per-song, per-artist and per-day rows in a single pass.
    subtotals = (
        build_weighted_facts(filter_valid_plays(plays), catalog, "song_id", "artist_id")
        .withColumn("day", period_index("ts", DAY_MS))
        .groupingSets(
            [["user_id", name] for name in grouping_cols], "user_id", *grouping_cols
        )
        .agg(
            F.sum("facts").alias("facts"),
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
        )
    )
    artist_sort_key = when(
        all_not_null("artist_id"), struct(-col("facts"), "artist_id")
    )
    return subtotals.groupBy("user_id").agg(
        sum_where("facts", all_not_null("day")).alias("plays"),
        count("song_id").alias("songs"),
        count("artist_id").alias("artists"),
        F.min(artist_sort_key)["artist_id"].alias("top_artist_id"),
        count("day").cast("int").alias("active_days"),
        _longest_streak(collect_list("day")).alias("longest_streak"),
        epoch_ms_to_timestamp(F.min("first")).alias("first_play"),
        epoch_ms_to_timestamp(F.max("last")).alias("last_play"),
    )


def build_level_history(plays: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of listener levels. The current row has a null ``valid_to``."""
    order_by = [*PLAY_ORDER, "level"]
    level_events = (
        filter_valid_plays(plays)
        .filter(all_not_null("level"))
        .groupBy("user_id", *order_by)
        .count()
    )
    return build_validity_periods(
        level_events, ["user_id"], order_by, period_index("ts", HOUR_MS), "level"
    ).select(
        "user_id",
        "version",
        "level",
        epoch_ms_to_timestamp("valid_from").alias("valid_from"),
        epoch_ms_to_timestamp("valid_to").alias("valid_to"),
        col("count").alias("plays"),
    )


def upgrade_conversion(plays: DataFrame) -> DataFrame:
    """For each listener with a free-tier play, find their first subsequent paid play, if any."""
    free_plays, paid_plays = (
        filter_valid_plays(plays).filter(has_level(level)).select("user_id", "ts")
        for level in (FREE_LEVEL, PAID_LEVEL)
    )
    ts = col("ts")
    first_free = col("first_free")
    first_paid = col("first_paid")
    first_free_plays = free_plays.groupBy("user_id").agg(F.min(ts).alias("first_free"))
    upgrades = (
        salted_join(paid_plays, first_free_plays, ["user_id"])
        .filter(ts > first_free)
        .groupBy("user_id")
        .agg(F.min(ts).alias("first_paid"))
    )
    return (
        salted_join(free_plays, upgrades, ["user_id"], "left")
        .groupBy("user_id", "first_paid")
        .agg(
            F.min(ts).alias("first_free"),
            count_if(first_paid.isNull() | (ts < first_paid)).alias(
                "free_plays_before"
            ),
            count_if(ts > first_paid).alias("free_plays_after"),
        )
        .select(
            "user_id",
            epoch_ms_to_timestamp(first_free).alias("first_free"),
            epoch_ms_to_timestamp(first_paid).alias("first_paid"),
            "free_plays_before",
            ((first_paid - first_free) / DAY_MS).alias("days_to_upgrade"),
            (col("free_plays_after") > 0).alias("reverted"),
        )
    )
