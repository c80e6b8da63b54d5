"""Build the four dimensions of the star schema, both as delivered and deduplicated by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    nullif,
    struct,
    timestamp_micros,
    unix_micros,
)

from playmart.functions.ordering import unpack_struct, nulls_last_sort_keys
from playmart.functions.predicates import is_non_empty, all_not_null
from playmart.functions.timeparts import (
    HOUR_MS,
    SECOND_MS,
    calendar_parts,
    format_local_timestamp,
    epoch_ms_to_timestamp,
    period_start,
    to_local_timestamp,
)
from playmart.operators.sequences import build_validity_periods
from playmart.schemas import SONGS, USERS

SONG_ATTRIBUTES = ("title", "artist_id", "year", "duration")
ARTIST_ATTRIBUTES = ("name", "location", "latitude", "longitude")
USER_ATTRIBUTES = ("first_name", "last_name", "gender", "level")
PLAY_ORDER = ("ts", "session_id", "item_in_session")


def songs(catalog: DataFrame) -> DataFrame:
    """Build the songs dimension, with one row per catalog record."""
    return catalog.select(*SONGS.schema.names)


def artists(catalog: DataFrame) -> DataFrame:
    """Build the artists dimension, with one row per catalog record (artists repeat per song)."""
    attributes = [col(f"artist_{name}").alias(name) for name in ARTIST_ATTRIBUTES]
    return catalog.select("artist_id", *attributes)


def users(plays: DataFrame) -> DataFrame:
    """Build the users dimension, with one row per distinct combination of user attributes."""
    return plays.select(*USERS.schema.names).distinct()


def distinct_start_seconds(plays: DataFrame) -> DataFrame:
    """Return the distinct ``ts`` values truncated to the second, including null if present."""
    return plays.select(period_start("ts", SECOND_MS).alias("ts")).distinct()


def time(plays: DataFrame, zone: str = "UTC") -> DataFrame:
    """Build the time dimension: each distinct start second in ``zone``, with its calendar parts.

    Plays without a timestamp produce a single all-null row.
    """
    local_times = distinct_start_seconds(plays).select(
        to_local_timestamp("ts", zone).alias("clock")
    )
    if zone != "UTC":
        # When daylight saving time ends, two instants map to the same local time.
        local_times = local_times.distinct()
    return local_times.select(
        format_local_timestamp("clock").alias("start_time"), *calendar_parts("clock")
    )


def latest_play() -> Column:
    """Aggregate to the latest play's sort key and user attributes. The attributes break ties."""
    return F.max(struct(*PLAY_ORDER, *USER_ATTRIBUTES))


def dedupe_users(plays: DataFrame) -> DataFrame:
    """Return one row per user, with the attributes and timestamp of their latest play."""
    return (
        plays.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(latest_play().alias("play"))
        .select(
            "user_id",
            *unpack_struct("play", *USER_ATTRIBUTES),
            epoch_ms_to_timestamp("play.ts").alias("last_play"),
        )
    )


def _preferred_song() -> Column:
    return F.min(struct(*nulls_last_sort_keys(*SONG_ATTRIBUTES)))


def dedupe_songs(catalog: DataFrame) -> DataFrame:
    """Keep the whole record that sorts first for each song id, with a count of its ``records``."""
    return (
        catalog.filter(all_not_null("song_id"))
        .groupBy("song_id")
        .agg(_preferred_song().alias("song"), count("*").alias("records"))
        .select("song_id", *unpack_struct("song", *SONG_ATTRIBUTES), "records")
    )


def dedupe_artists(catalog: DataFrame) -> DataFrame:
    """Keep one of each artist id's ``records``, preferring coordinates, then a location."""
    sort_key = struct(
        (~all_not_null("latitude", "longitude")).alias("lacks_coordinates"),
        (~is_non_empty("location")).alias("lacks_location"),
        *nulls_last_sort_keys(*ARTIST_ATTRIBUTES),
    )
    return (
        artists(catalog)
        .filter(all_not_null("artist_id"))
        .groupBy("artist_id")
        .agg(F.min(sort_key).alias("artist"), count("*").alias("records"))
        .select("artist_id", *unpack_struct("artist", *ARTIST_ATTRIBUTES), "records")
    )


def song_history(catalog: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each song, for point-in-time joins with facts.

    The initial catalog version has a null ``valid_from`` and the current version a null
    ``valid_to``. Redelivering an unchanged record does not create a new ``version``.
    """
    initial_load_micros = lit(-(2**63))
    delivered_micros = coalesce(unix_micros("delivered_at"), initial_load_micros)
    snapshots = (
        catalog.unionByName(deliveries, allowMissingColumns=True)
        .filter(all_not_null("song_id"))
        .groupBy("song_id", delivered_micros.alias("delivered"))
        .agg(_preferred_song().alias("song"), count("*").alias("count"))
    )
    hour_bucket = floor(col("delivered") / (1000 * HOUR_MS))
    return build_validity_periods(
        snapshots, ["song_id"], ["delivered"], hour_bucket, "song"
    ).select(
        "song_id",
        "version",
        *unpack_struct("song", *SONG_ATTRIBUTES),
        timestamp_micros(nullif("valid_from", initial_load_micros)).alias("valid_from"),
        timestamp_micros("valid_to").alias("valid_to"),
    )
