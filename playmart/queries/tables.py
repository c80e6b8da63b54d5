"""Queries for the star schema tables and the intermediate steps that build them."""

from pyspark.sql import DataFrame, SparkSession

from playmart.operators import dimensions, facts
from playmart.operators.joins import salted_join
from playmart.operators.sequences import global_sort
from playmart.schemas import ARTISTS, SONGPLAYS, SONGS, TIME, USERS, TableLayout
from playmart.sources.tables import (
    load_catalog,
    load_catalog_updates,
    load_log,
    load_plays,
)


def filter_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the log to song play events, keeping all columns."""
    return facts.plays(load_log(spark, data_dir))


def plays_with_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play with its timestamp, formatted timestamp and date parts, all in UTC."""
    return facts.with_time_columns(load_plays(spark, data_dir).select(*facts.PLAY_KEY))


def join_plays_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join plays to the catalog on artist and title, adding the ids of every matching record."""
    plays = load_plays(spark, data_dir).select(*facts.PLAY_KEY, *facts.SONG_JOIN_KEY)
    return facts.match(plays, load_catalog(spark, data_dir))


def songplays_prefiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the facts for a very large catalog: a Bloom filter on its keys, then a shuffle join."""
    catalog = load_catalog(spark, data_dir)
    candidate_plays = facts.prefilter_plays(load_plays(spark, data_dir), catalog)
    keyed_catalog = facts.with_song_join_key(catalog, "song_id", "artist_id")
    matched_plays = salted_join(
        candidate_plays, keyed_catalog.hint("merge"), facts.SONG_JOIN_KEY
    )
    return facts.select_fact_columns(matched_plays).select(*facts.FACT_COLUMNS)


def songs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the songs dimension, with one row per catalog record."""
    return dimensions.songs(load_catalog(spark, data_dir))


def artists_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artists dimension, with one row per catalog record."""
    return dimensions.artists(load_catalog(spark, data_dir))


def time_table_local_zone(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Build the time dimension in the given time zone, accounting for daylight saving time."""
    return dimensions.time(load_plays(spark, data_dir), zone)


def users_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate users, keeping the name and level from each user's latest play."""
    return dimensions.dedupe_users(load_plays(spark, data_dir))


def artists_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate artists, keeping each artist's most complete catalog record."""
    return dimensions.dedupe_artists(load_catalog(spark, data_dir))


def songs_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate songs by song id."""
    return dimensions.dedupe_songs(load_catalog(spark, data_dir))


def song_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each song across deliveries, with validity intervals (SCD Type 2)."""
    return dimensions.song_history(
        load_catalog(spark, data_dir), load_catalog_updates(spark, data_dir)
    )


def _load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.songplays(load_plays(spark, data_dir), load_catalog(spark, data_dir))


def songplay_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts with unique, non-consecutive ids assigned without a shuffle."""
    return facts.with_songplay_id(
        _load_facts(spark, data_dir).select(*facts.FACT_COLUMNS)
    )


def songplay_id_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts with deterministic ids assigned in time order, starting from 0."""
    return facts.build_ordered_songplays(
        load_plays(spark, data_dir), load_catalog(spark, data_dir)
    )


def _sort_by_layout(rows: DataFrame, table: TableLayout) -> DataFrame:
    return global_sort(rows, table.sort_key())


def sort_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the songs dimension by song id."""
    return _sort_by_layout(songs_table(spark, data_dir), SONGS)


def sort_artists_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the artists dimension by descending artist id."""
    return _sort_by_layout(artists_table(spark, data_dir), ARTISTS)


def sort_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the users dimension by last name."""
    return _sort_by_layout(dimensions.users(load_plays(spark, data_dir)), USERS)


def sort_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the time dimension by ascending start time."""
    return _sort_by_layout(dimensions.time(load_plays(spark, data_dir)), TIME)


def sort_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the facts by user id (lexicographically), then by session id."""
    return _sort_by_layout(
        _load_facts(spark, data_dir).select(*facts.FACT_COLUMNS), SONGPLAYS
    )
