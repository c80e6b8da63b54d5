"""Session-level analytics: summaries, song transitions, skip rates and artist PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    nullif,
    struct,
    when,
)

from playmart.functions.aggregates import total
from playmart.functions.predicates import (
    is_listener,
    is_play,
    all_not_null,
    positive_finite_or_null,
)
from playmart.functions.timeparts import (
    HOUR_MS,
    SECOND_MS,
    epoch_ms_to_timestamp,
    is_valid_epoch_ms,
    period_index,
)
from playmart.operators.facts import SONG_JOIN_KEY
from playmart.operators.graphs import page_rank
from playmart.operators.sequences import top_n_per_group, with_lead
from playmart.session import materialize

# Session ids are sometimes reused, so the session key also includes the user id.
SESSION_KEYS = ("user_id", "session_id")


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return one row per listener session with its time range, play totals and exit page."""
    song_key = when(is_play() & all_not_null(*SONG_JOIN_KEY), struct(*SONG_JOIN_KEY))
    return (
        events.filter(
            is_listener() & is_valid_epoch_ms("ts") & all_not_null("session_id")
        )
        .groupBy(*SESSION_KEYS)
        .agg(
            epoch_ms_to_timestamp(F.min("ts")).alias("started_at"),
            epoch_ms_to_timestamp(F.max("ts")).alias("ended_at"),
            count("*").alias("events"),
            count_if(is_play()).alias("plays"),
            count_distinct(song_key).alias("songs"),
            total(when(is_play(), positive_finite_or_null("length"))).alias(
                "music_seconds"
            ),
            F.max(struct("ts", "item_in_session", "page"))["page"].alias("last_page"),
        )
    )


def _with_next_play(plays: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate plays, null out invalid ``length``, and add ``columns`` of the ``next`` play."""
    order_by = ["ts", "item_in_session", *SONG_JOIN_KEY]
    deduped_plays = (
        plays.filter(
            is_listener()
            & is_valid_epoch_ms("ts")
            & all_not_null("session_id", *SONG_JOIN_KEY)
        )
        .groupBy(*SESSION_KEYS, *order_by)
        .agg(F.max(positive_finite_or_null("length")).alias("length"))
    )
    return with_lead(
        deduped_plays, SESSION_KEYS, order_by, period_index("ts", HOUR_MS), columns
    )


def compute_song_transitions(plays: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the most frequent next songs for each song, with their transition probabilities."""
    next_song_cols = {f"next_{name}": col("next")[name] for name in SONG_JOIN_KEY}
    transition_counts = materialize(
        _with_next_play(plays, *SONG_JOIN_KEY)
        .filter(all_not_null("next"))
        .withColumns(next_song_cols)
        .groupBy(*SONG_JOIN_KEY, *next_song_cols)
        .agg(count("*").alias("transitions"))
    )
    song_totals = transition_counts.groupBy(*SONG_JOIN_KEY).agg(
        F.sum("transitions").alias("total")
    )
    return (
        top_n_per_group(
            transition_counts,
            SONG_JOIN_KEY,
            [desc("transitions"), *next_song_cols],
            top_n,
        )
        .join(song_totals, list(SONG_JOIN_KEY))
        .withColumn("probability", col("transitions") / col("total"))
        .select(
            *SONG_JOIN_KEY, "position", *next_song_cols, "transitions", "probability"
        )
    )


def compute_skip_rates(plays: DataFrame) -> DataFrame:
    """Compute each song's skip rate: how often the next play starts before its halfway point."""
    is_skipped = col("next.ts") - col("ts") < col("length") * (SECOND_MS / 2)
    return (
        _with_next_play(plays, "ts")
        .filter(all_not_null("next", "length"))
        .groupBy(*SONG_JOIN_KEY)
        .agg(count("*").alias("measured"), count_if(is_skipped).alias("skipped"))
        .withColumn("skip_rate", col("skipped") / col("measured"))
    )


def compute_artist_pagerank(
    plays: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute artist PageRank, using in-session transitions between different artists as edges."""
    target_artist = nullif(col("next.artist"), col("artist"))
    edges = (
        _with_next_play(plays, "artist")
        .groupBy(col("artist").alias("node"), target_artist.alias("other"))
        .agg(count("*").alias("weight"))
    )
    return page_rank(edges, iterations, damping).withColumnRenamed("node", "artist")
