"""Usage metrics by hour, calendar period and client, plus peak concurrency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    dayofweek,
    floor,
    grouping,
    inline,
    least,
    lit,
    month,
    struct,
    when,
    year,
)

from playmart.functions.aggregates import fact_count, listener_count, total, sum_where
from playmart.functions.predicates import (
    PAID_LEVEL,
    has_level,
    is_finite,
    listener_id,
    all_not_null,
    positive_finite_or_null,
)
from playmart.functions.text import client_major_version, client_name
from playmart.functions.timeparts import (
    HOUR_MS,
    SECOND_MS,
    epoch_ms_to_timestamp,
    is_valid_epoch_ms,
    period_index,
    utc_date,
    utc_hour,
)
from playmart.operators.facts import (
    SONG_JOIN_KEY,
    build_aggregated_facts,
    with_song_join_key,
    build_weighted_facts,
)
from playmart.operators.joins import salted_join, union_all
from playmart.operators.sequences import with_running_total
from playmart.session import single_row_df

# A play this long ends after every valid timestamp, so longer durations can safely be capped.
_MAX_DURATION_SECONDS = 1e14


def compute_usage_by_hour(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count facts, listeners and songs per weekday (1 is Sunday), UTC hour and level."""
    group_cols = ["weekday", "hour", "level"]
    valid_plays = plays.filter(is_valid_epoch_ms("ts")).withColumns(
        {"weekday": dayofweek(utc_date("ts")), "hour": utc_hour("ts")}
    )
    # To limit fan-out, join song IDs only to pre-aggregated counts, and listeners to distinct keys.
    grouped_facts = build_aggregated_facts(
        valid_plays, catalog, group_cols, "song_id"
    ).groupBy(*group_cols)
    grouped_plays = salted_join(
        valid_plays, with_song_join_key(catalog).distinct(), SONG_JOIN_KEY
    ).groupBy(*group_cols)
    metric_dfs = [
        grouped_facts.agg(fact_count(), count_distinct("song_id").alias("songs")),
        grouped_plays.agg(listener_count()),
    ]
    agg_exprs = [F.max(name).alias(name) for name in ("plays", "listeners", "songs")]
    return union_all(metric_dfs).groupBy(*group_cols).agg(*agg_exprs)


def _aggregate_daily_listeners_and_artists(
    plays: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return sums per ``date`` and ``listener``, plus a row with null sums per date and artist."""
    seconds = positive_finite_or_null("duration").alias("seconds")
    measures = {
        "facts": F.sum("facts"),
        "paid_facts": sum_where("facts", has_level(PAID_LEVEL)),
        "seconds": F.sum(col("seconds") * col("facts")),
    }
    is_listener_row = grouping("listener") == 0
    grouping_sets = [["date", "listener"], ["date", "artist_id"]]
    return (
        build_weighted_facts(
            plays.filter(is_valid_epoch_ms("ts")), catalog, "artist_id", seconds
        )
        .withColumns({"date": utc_date("ts"), "listener": listener_id()})
        .groupingSets(grouping_sets, "date", "listener", "artist_id")
        .agg(
            *[
                when(is_listener_row, measure).alias(name)
                for name, measure in measures.items()
            ]
        )
    )


def rollup(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Roll up facts, audience and listening hours by ``grain``: day, month, year and all time.

    Facts are pre-aggregated by day, so only the daily rows are expanded for the four grains.
    """
    # Add an all-null row so that the grand total is present even when there are no facts.
    daily_df = union_all(
        [
            _aggregate_daily_listeners_and_artists(plays, catalog),
            single_row_df(plays.sparkSession),
        ]
    )
    date_parts = {
        "year": year("date"),
        "month": month("date"),
        "day": dayofmonth("date"),
    }
    grain = (
        when(grouping("day") == 0, "day")
        .when(grouping("month") == 0, "month")
        .when(grouping("year") == 0, "year")
        .otherwise("all")
    )
    return (
        daily_df.withColumns(date_parts)
        .rollup(*date_parts)
        .agg(
            grain.alias("grain"),
            fact_count(),
            total("paid_facts").alias("paid_plays"),
            count_distinct("listener").alias("listeners"),
            count_distinct("artist_id").alias("artists"),
            (total("seconds") / 3600).alias("hours"),
        )
        .filter(all_not_null("year") | (col("grain") == "all"))
        .select(
            "grain", *date_parts, "plays", "paid_plays", "listeners", "artists", "hours"
        )
    )


def compute_usage_by_client(plays: DataFrame) -> DataFrame:
    """Count plays and listeners per client and major version."""
    # User agents repeat across plays, so pre-aggregate to parse each one once per listener.
    return (
        plays.groupBy("user_agent", "user_id")
        .agg(
            count("*").alias("plays"),
            count_if(has_level(PAID_LEVEL)).alias("paid_plays"),
        )
        .groupBy(
            client_name("user_agent").alias("client"),
            client_major_version("user_agent").alias("major_version"),
        )
        .agg(
            F.sum("plays").alias("plays"),
            F.sum("paid_plays").alias("paid_plays"),
            listener_count(),
        )
    )


def compute_peak_concurrency(plays: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent plays and when it was first reached.

    Uses a sweep line: each play adds 1 at its start and subtracts 1 at its end, with the length
    rounded down to whole seconds.
    """

    def make_delta(ts: Column, delta: int) -> Column:
        return struct(ts.alias("ts"), lit(delta).alias("change"))

    end_ts = col("ts") + floor(least("length", lit(_MAX_DURATION_SECONDS))) * SECOND_MS
    deltas_df = (
        plays.filter(
            is_valid_epoch_ms("ts") & is_finite("length") & (col("length") >= 1)
        )
        .select(inline(array(make_delta(col("ts"), 1), make_delta(end_ts, -1))))
        .groupBy("ts")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("starts")
        )
    )
    peak = F.max(struct("playing", (-col("ts")).alias("earliness")))
    return (
        with_running_total(
            deltas_df, ["ts"], period_index("ts", HOUR_MS), "change", "playing"
        )
        .filter(col("starts") > 0)
        .groupBy(utc_date("ts").alias("day"))
        .agg(
            F.sum("starts").alias("plays"),
            peak["playing"].alias("peak"),
            epoch_ms_to_timestamp(-peak["earliness"]).alias("peak_at"),
        )
    )
