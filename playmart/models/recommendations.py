"""Song recommendations based on popularity within each listener's community.

To avoid a cross join of listeners and songs, candidates come from one ranked list per community
plus a global list. For a listener who has played N songs, the top K unplayed songs of a list are
within its first K + N entries, so only those are read. Cost thus scales with listening history.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    isnull,
    lit,
    struct,
    when,
)

from playmart.functions.predicates import all_not_null
from playmart.functions.timeparts import DAY_MS
from playmart.models.communities import find_communities
from playmart.models.holdout import get_holdout_start_day
from playmart.operators.facts import filter_valid_plays, build_weighted_facts
from playmart.operators.joins import explode_range, lookup_join, salted_join
from playmart.operators.sequences import top_n_per_group, with_rank_in_group
from playmart.session import materialize

logger = logging.getLogger(__name__)

# Pseudo-count of listeners used to smooth community popularity towards global popularity.
PRIOR_LISTENERS = 5
# Ranked song lists are joined to listeners in pages of this size.
SONGS_PER_PAGE = 32

_USER_SONG_KEY = ["user_id", "song_id"]


@dataclass(frozen=True)
class Suggestions:
    """Personalised and popularity-only rankings: ``user_id, position, song_id, score``."""

    personal: DataFrame
    popular: DataFrame


@dataclass(frozen=True)
class Recommendations:
    """Recommended songs, with holdout hit counts for the model and the popularity baseline."""

    songs: DataFrame
    hits: int
    popularity_hits: int


def _list_key(community: Column) -> Column:
    """Build a list's join key, as a struct so that the global list's null community matches."""
    return struct(community.cast("string").alias("community"))


def _build_ranked_lists(history: DataFrame, members: DataFrame) -> DataFrame:
    """Rank songs by ``votes`` within each community's ``list`` and the global one."""
    prior_votes = PRIOR_LISTENERS * count("*") / members.count()
    priors = history.groupBy("song_id").agg(prior_votes.alias("prior"))
    listener_counts = (
        lookup_join(history, members.filter(all_not_null("community")), ["user_id"])
        .groupBy("community", "song_id")
        .count()
    )
    community_lists = lookup_join(listener_counts, priors, ["song_id"]).select(
        _list_key(col("community")).alias("list"),
        "song_id",
        (col("count") + col("prior")).alias("votes"),
    )
    global_list = priors.select(
        _list_key(lit(None)).alias("list"), "song_id", col("prior").alias("votes")
    )
    return with_rank_in_group(
        community_lists.unionByName(global_list), ["list"], [desc("votes"), "song_id"]
    )


def _generate_candidates(members: DataFrame, ranked_lists: DataFrame) -> DataFrame:
    """Return each member's top ``depth`` songs from their community's list and the global list."""
    community_sizes = members.groupBy("community").agg(count("*").alias("members"))
    list_keys = array_distinct(array(_list_key(col("community")), _list_key(lit(None))))
    member_pages = (
        lookup_join(members, community_sizes, ["community"], "left")
        .fillna(0, ["members"])
        .withColumn("list", explode(list_keys))
        .withColumn("page", explode_range(ceil(col("depth") / SONGS_PER_PAGE)))
    )
    song_pages = ranked_lists.withColumn("page", floor(col("rank") / SONGS_PER_PAGE))
    # Salt the join: every listener matches the global list's first page, so it is always a hot key.
    return salted_join(member_pages, song_pages, ["list", "page"]).filter(
        col("rank") < col("depth")
    )


def suggest_songs(user_songs: DataFrame, top_k: int = 10) -> Suggestions:
    """Return each listener's ``top_k`` unplayed songs, ranked by popularity in their community.

    ``user_songs`` has ``user_id``, ``song_id`` and ``artist_id``. ``score`` estimates the fraction
    of the community that plays the song.
    """
    communities = find_communities(user_songs).listeners.select("user_id", "community")
    history = user_songs.select(*_USER_SONG_KEY).distinct()
    depths = history.groupBy("user_id").agg((count("*") + top_k).alias("depth"))
    members = materialize(depths.join(communities, "user_id", "left"))

    personal_score = col("votes") / (col("members") + PRIOR_LISTENERS)
    popularity_score = when(isnull("list.community"), col("votes") / PRIOR_LISTENERS)
    scored = materialize(
        _generate_candidates(members, _build_ranked_lists(history, members))
        .join(history, _USER_SONG_KEY, "left_anti")
        .groupBy(*_USER_SONG_KEY)
        .agg(
            F.max(personal_score).alias("personal"),
            F.max(popularity_score).alias("popular"),
        )
    )

    def select_top_songs(score_col: str) -> DataFrame:
        candidates = scored.withColumn("score", col(score_col)).filter(
            all_not_null("score")
        )
        top_songs = top_n_per_group(
            candidates, ["user_id"], [desc("score"), "song_id"], top_k
        )
        return top_songs.select("user_id", "position", "song_id", "score")

    return Suggestions(select_top_songs("personal"), select_top_songs("popular"))


def recommend(
    plays: DataFrame, catalog: DataFrame, top_k: int = 10, holdout_days: int = 14
) -> Recommendations:
    """Recommend songs from plays before the last ``holdout_days`` and evaluate on those days."""
    valid_catalog = catalog.filter(all_not_null("song_id"))
    user_songs = materialize(
        build_weighted_facts(
            filter_valid_plays(plays), valid_catalog, "song_id", "artist_id"
        )
        .groupBy(*_USER_SONG_KEY, "artist_id")
        .agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    )
    cutoff = get_holdout_start_day(user_songs, "last", holdout_days) * DAY_MS
    suggestions = suggest_songs(user_songs.filter(col("first") < cutoff), top_k)
    holdout = user_songs.filter(col("last") >= cutoff)
    hits, popularity_hits = (
        songs.join(holdout, _USER_SONG_KEY, "left_semi").count()
        for songs in (suggestions.personal, suggestions.popular)
    )
    logger.info(
        "recommendations: %d held-out hits, %d by popularity", hits, popularity_hits
    )
    return Recommendations(suggestions.personal, hits, popularity_hits)
