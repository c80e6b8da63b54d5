"""Song and artist rankings. Ties are broken by ascending id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_sub,
    desc,
    lag,
    row_number,
    struct,
    when,
)

from playmart.functions.aggregates import fact_count, listener_count
from playmart.functions.ordering import unpack_struct
from playmart.functions.predicates import is_non_empty, all_not_null
from playmart.functions.timeparts import (
    is_valid_epoch_ms,
    week_start_date,
    utc_date,
    utc_year_month,
)
from playmart.operators.facts import (
    SONG_JOIN_KEY,
    build_aggregated_facts,
    with_song_join_key,
    build_weighted_facts,
)
from playmart.operators.joins import salted_join
from playmart.operators.sequences import top_n_per_group, top_n_rows
from playmart.session import materialize


def rank_songs_by_plays(
    play_counts: DataFrame, group_cols: list[str], top_n: int
) -> DataFrame:
    """Return the ``top_n`` songs per group from a DataFrame with ``song_id`` and ``plays``."""
    return top_n_per_group(play_counts, group_cols, [desc("plays"), "song_id"], top_n)


def top_songs(plays: DataFrame, catalog: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the most played songs with their listener counts.

    Songs are ranked by play count first, and listeners are counted only for the top songs. This
    avoids shuffling every (song, listener) pair.
    """
    valid_catalog = catalog.filter(all_not_null("song_id"))
    label = struct(col("song").alias("title"), col("artist").alias("artist_name"))
    play_counts = (
        build_aggregated_facts(plays, valid_catalog, [], "song_id")
        .groupBy("song_id")
        .agg(fact_count(), F.min(label).alias("label"))
    )
    top_songs = broadcast(top_n_rows(play_counts, [desc("plays"), "song_id"], top_n))
    top_song_keys = materialize(
        with_song_join_key(valid_catalog, "song_id")
        .join(top_songs, "song_id")
        .distinct()
    )
    return (
        salted_join(plays, top_song_keys, SONG_JOIN_KEY)
        .groupBy(
            "position",
            "song_id",
            *unpack_struct("label", "title", "artist_name"),
            "plays"
        )
        .agg(listener_count())
    )


def top_artists_by_month(
    plays: DataFrame, catalog: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's top artists by listener count, with their share of its fact rows."""
    month_keys = ["year", "month"]
    valid_catalog = catalog.filter(all_not_null("artist_id"))
    artist_stats = materialize(
        build_weighted_facts(
            plays.filter(is_valid_epoch_ms("ts")), valid_catalog, "artist_id"
        )
        .groupBy(*utc_year_month("ts"), "artist_id")
        .agg(listener_count(), fact_count())
    )
    monthly_totals = artist_stats.groupBy(*month_keys).agg(
        F.sum("plays").alias("month_plays")
    )
    return (
        top_n_per_group(
            artist_stats,
            month_keys,
            [desc("listeners"), desc("plays"), "artist_id"],
            top_n,
        )
        .join(monthly_totals, month_keys)
        .withColumn("play_share", col("plays") / col("month_plays"))
        .select(
            *month_keys, "position", "artist_id", "listeners", "plays", "play_share"
        )
    )


def build_weekly_chart(
    plays: DataFrame, catalog: DataFrame, top_n: int = 40
) -> DataFrame:
    """Return each week's top songs with their previous week's position and weeks on the chart."""
    week_start = week_start_date(utc_date("ts")).alias("week_start")
    valid_catalog = catalog.filter(all_not_null("song_id"))
    play_counts = (
        build_aggregated_facts(
            plays.filter(is_valid_epoch_ms("ts")),
            valid_catalog,
            [week_start],
            "song_id",
        )
        .groupBy("week_start", "song_id")
        .agg(fact_count())
    )
    song_window = Window.partitionBy("song_id").orderBy("week_start")
    charted_last_week = lag("week_start").over(song_window) == date_sub("week_start", 7)
    return rank_songs_by_plays(play_counts, ["week_start"], top_n).select(
        "week_start",
        "position",
        "song_id",
        "plays",
        when(charted_last_week, lag("position").over(song_window)).alias(
            "previous_position"
        ),
        row_number().over(song_window).alias("weeks_on_chart"),
    )


def top_songs_by_location(
    plays: DataFrame, catalog: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the most played songs per listener location, with the location's total fact count."""
    valid_catalog = catalog.filter(all_not_null("song_id"))
    facts = build_aggregated_facts(
        plays.filter(is_non_empty("location")), valid_catalog, ["location"], "song_id"
    )
    play_counts = facts.groupBy("location", "song_id").agg(fact_count())
    location_totals = facts.groupBy("location").agg(fact_count("location_plays"))
    return (
        rank_songs_by_plays(play_counts, ["location"], top_n)
        .join(location_totals, "location")
        .select("location", "position", "song_id", "plays", "location_plays")
    )
