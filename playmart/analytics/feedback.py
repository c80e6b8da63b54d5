"""Song feedback metrics, attributed from reaction events that do not identify a song."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, greatest, struct, when

from playmart.functions.predicates import is_listener, is_play, all_not_null
from playmart.functions.timeparts import HOUR_MS
from playmart.operators.facts import PLAY_KEY, SONG_JOIN_KEY
from playmart.operators.sequences import with_forward_fill

# Maps each reaction page to its output count column.
REACTION_COLUMNS = {"Thumbs Up": "thumbs_up", "Add to Playlist": "playlist_adds"}

_SESSION_KEYS = ("user_id", "session_id")


def song_feedback(events: DataFrame) -> DataFrame:
    """Return play and reaction counts per song, and the fraction of plays with a reaction.

    Each reaction is attributed to the most recent play in the listener's session, with no time
    limit. Events delivered more than once are deduplicated.
    """
    is_play_or_reaction = is_play() | col("page").isin(*REACTION_COLUMNS)
    deduped_events = (
        events.filter(
            is_play_or_reaction & is_listener() & all_not_null("session_id", "ts")
        )
        .select(*PLAY_KEY, "page", *SONG_JOIN_KEY)
        .distinct()
    )
    order_by = ["ts", "item_in_session", ~is_play(), *SONG_JOIN_KEY]
    play = when(is_play(), struct("ts", "item_in_session", *SONG_JOIN_KEY))
    hour_bucket = floor(col("ts") / HOUR_MS)
    reactions_per_play = (
        with_forward_fill(
            deduped_events, _SESSION_KEYS, order_by, hour_bucket, play, "play"
        )
        .filter(all_not_null("play.artist", "play.song"))
        .groupBy(*_SESSION_KEYS, "play")
        .agg(
            *[
                count_if(col("page") == page).alias(name)
                for page, name in REACTION_COLUMNS.items()
            ]
        )
    )
    is_liked = greatest(*REACTION_COLUMNS.values()) > 0
    return (
        reactions_per_play.groupBy(
            *[col("play")[name].alias(name) for name in SONG_JOIN_KEY]
        )
        .agg(
            count("*").alias("plays"),
            *[F.sum(name).alias(name) for name in REACTION_COLUMNS.values()],
            count_if(is_liked).alias("liked_plays"),
        )
        .withColumn("like_rate", col("liked_plays") / col("plays"))
    )
