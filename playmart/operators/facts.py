"""Build songplay facts from log events.

The log identifies a song only by artist and title. Facts come from an exact join of plays to the
catalog on that key, so a play produces no fact if its song is missing from the catalog, and
several if the key matches multiple records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, monotonically_increasing_id

from playmart.functions.predicates import is_listener, is_play
from playmart.functions.timeparts import (
    calendar_parts,
    format_local_timestamp,
    epoch_ms_to_timestamp,
    is_valid_epoch_ms,
    utc_year_month,
    to_local_timestamp,
)
from playmart.operators.bloom import apply_bloom_filter
from playmart.operators.joins import fits_broadcast, lookup_join, salted_join
from playmart.operators.sequences import with_row_index

SONG_JOIN_KEY = ("artist", "song")
PLAY_KEY = ("user_id", "session_id", "item_in_session", "ts")
# Play columns required to build the facts, and to build the dimensions as well.
PLAY_COLUMNS = (
    *SONG_JOIN_KEY,
    "ts",
    "user_id",
    "level",
    "session_id",
    "location",
    "user_agent",
)
STAR_PLAY_COLUMNS = (*PLAY_COLUMNS, "first_name", "last_name", "gender")
FACT_COLUMNS = (
    "start_time",
    "user_id",
    "level",
    "song_id",
    "artist_id",
    "session_id",
    "location",
    "user_agent",
)
_ID_ORDER = (
    "ts",
    "user_id",
    "session_id",
    "item_in_session",
    "song_id",
    "artist_id",
    "level",
    "location",
    "user_agent",
)


def plays(events: DataFrame) -> DataFrame:
    """Filter events to song plays."""
    return events.filter(is_play())


def filter_valid_plays(plays: DataFrame) -> DataFrame:
    """Keep the plays that have a valid timestamp and belong to a known account."""
    return plays.filter(is_listener() & is_valid_epoch_ms("ts"))


def with_time_columns(plays: DataFrame) -> DataFrame:
    """Add ``start_time``, its UTC string form ``start_time_text``, and its calendar parts."""
    return plays.withColumn("_clock", to_local_timestamp("ts")).select(
        *plays.columns,
        epoch_ms_to_timestamp("ts").alias("start_time"),
        format_local_timestamp("_clock").alias("start_time_text"),
        *calendar_parts("_clock"),
    )


def with_song_join_key(catalog: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the catalog's join key, aliased to ``artist`` and ``song``, plus ``columns``."""
    join_key = [col("artist_name").alias("artist"), col("title").alias("song")]
    return catalog.select(*join_key, *columns)


def prefilter_plays(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Bloom-filter plays at scan time, keeping all catalog matches and a few false positives."""
    return apply_bloom_filter(plays, with_song_join_key(catalog), SONG_JOIN_KEY)


def _join_catalog(plays: DataFrame, catalog: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join plays to a catalog-derived ``lookup``, prefiltering them if a shuffle is needed."""
    if fits_broadcast(lookup):
        return lookup_join(plays, lookup, SONG_JOIN_KEY)
    return salted_join(
        prefilter_plays(plays, catalog), lookup, SONG_JOIN_KEY, source=plays
    )


def match(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``song_id`` and ``artist_id`` to plays, with one row per matching catalog record."""
    return _join_catalog(
        plays, catalog, with_song_join_key(catalog, "song_id", "artist_id")
    )


def find_unmatched_plays(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the plays that match no catalog record."""
    return salted_join(
        plays, with_song_join_key(catalog).distinct(), SONG_JOIN_KEY, "left_anti"
    )


def select_fact_columns(matched_plays: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the fact columns, the play's UTC ``year`` and ``month``, and ``extra_columns``."""
    with_start_time = matched_plays.withColumn(
        "start_time", epoch_ms_to_timestamp("ts")
    )
    return with_start_time.select(*FACT_COLUMNS, *utc_year_month("ts"), *extra_columns)


def songplays(plays: DataFrame, catalog: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the songplay facts. ``songplay_id`` is assigned later, at write time."""
    return select_fact_columns(match(plays, catalog), *extra_columns)


def with_songplay_id(facts: DataFrame) -> DataFrame:
    """Prepend a unique ``songplay_id``. The ids are not consecutive and may change on a rerun."""
    return facts.select(monotonically_increasing_id().alias("songplay_id"), "*")


def build_ordered_songplays(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build facts with ids from 0 in time order, regardless of input order or partitioning."""
    indexed = with_row_index(
        match(plays, catalog).select(*_ID_ORDER), _ID_ORDER, "songplay_id"
    )
    return indexed.withColumn("start_time", epoch_ms_to_timestamp("ts")).select(
        "songplay_id", *FACT_COLUMNS
    )


def count_catalog_records(catalog: DataFrame, *columns: Column | str) -> DataFrame:
    """Count records by join key and ``columns``, giving the number of ``facts`` per play."""
    keyed_catalog = with_song_join_key(catalog, *columns)
    return keyed_catalog.groupBy(*keyed_catalog.columns).agg(count("*").alias("facts"))


def build_weighted_facts(
    plays: DataFrame, catalog: DataFrame, *catalog_columns: Column | str
) -> DataFrame:
    """Join plays to ``catalog_columns``, weighting each row by the ``facts`` it represents.

    The catalog is aggregated by those columns before the join, so duplicate records cannot cause
    row fan-out in a report.
    """
    return _join_catalog(
        plays, catalog, count_catalog_records(catalog, *catalog_columns)
    )


def build_aggregated_facts(
    plays: DataFrame,
    catalog: DataFrame,
    group_by: Sequence[Column | str],
    *catalog_columns: Column | str
) -> DataFrame:
    """Like ``build_weighted_facts``, but pre-aggregate the plays by song and ``group_by``."""
    play_counts = plays.groupBy(*SONG_JOIN_KEY, *group_by).agg(
        count("*").alias("_plays")
    )
    return (
        lookup_join(
            play_counts, count_catalog_records(catalog, *catalog_columns), SONG_JOIN_KEY
        )
        .withColumn("facts", col("facts") * col("_plays"))
        .drop("_plays")
    )
