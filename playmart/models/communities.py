"""Community detection on the listener-artist graph.

The catalog has no genres, so listeners and artists are clustered by maximising bipartite
modularity (Barber, 2007): the listening within communities beyond what popularity alone would
explain. Label propagation alternates between the two sides, assigning each node to the community
with the highest modularity gain.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct

from playmart.functions.aggregates import total
from playmart.functions.predicates import is_listener, all_not_null
from playmart.operators.facts import build_weighted_facts
from playmart.operators.joins import lookup_join
from playmart.operators.sequences import with_row_index
from playmart.session import Scratch

logger = logging.getLogger(__name__)

_OPPOSITE_SIDE = {"user_id": "artist_id", "artist_id": "user_id"}


@dataclass(frozen=True)
class Communities:
    """``community``, ``weight`` and ``loyalty`` per ``user_id`` and per ``artist_id``.

    A community is labelled with the id of its seed artist. ``weight`` is the node's number of
    listener-song pairs, and ``loyalty`` is the fraction of those within its own community.
    """

    listeners: DataFrame
    artists: DataFrame
    modularity: float


def _build_edges(user_songs: DataFrame) -> DataFrame:
    """Build listener-artist edges with a ``songs`` count and the weighted degree of both nodes."""
    pairs = (
        user_songs.filter(all_not_null("artist_id"))
        .groupBy("user_id", "artist_id")
        .agg(count("*").alias("songs"))
    )
    edges = pairs
    for side in _OPPOSITE_SIDE:
        weights = pairs.groupBy(side).agg(F.sum("songs").alias(f"{side}_weight"))
        edges = lookup_join(edges, weights, [side])
    return edges


def _propagate_labels(
    edges: DataFrame, side: str, neighbours: DataFrame, total_weight: int
) -> DataFrame:
    """Assign each node on ``side`` to the community with the highest modularity gain."""
    other_side = _OPPOSITE_SIDE[side]
    weight = col(f"{side}_weight")
    shares = neighbours.groupBy("community").agg(
        (F.sum("weight") / total_weight).alias("share")
    )
    neighbour_labels = lookup_join(
        neighbours.select(other_side, "community"), shares, ["community"]
    )
    negative_gain = weight * col("share") - col("songs")
    return (
        lookup_join(edges, neighbour_labels, [other_side])
        .groupBy(side, weight, "community", "share")
        .agg(F.sum("songs").alias("songs"))
        .groupBy(side, weight)
        .agg(
            F.min(struct(negative_gain.alias("shortfall"), "community", "songs")).alias(
                "best"
            )
        )
        .select(
            side,
            "best.community",
            weight.alias("weight"),
            (col("best.songs") / weight).alias("loyalty"),
            (-col("best.shortfall") / total_weight).alias("modularity"),
        )
    )


def find_communities(user_songs: DataFrame, min_gain: float = 0.01) -> Communities:
    """Cluster ``user_id`` and ``artist_id`` values, given one row per listener and song.

    Each artist starts in a singleton community, so the data determines the number of communities.
    Iteration stops once modularity improves by at most ``min_gain``. Modularity never decreases
    and stays below 1, so the loop converges.
    """
    with Scratch(user_songs.sparkSession) as scratch:
        edges = scratch.store(_build_edges(user_songs))
        total_weight = edges.agg(F.sum("songs")).first()[0] or 1
        seed_cols = col("artist_id").alias("community"), col("artist_id_weight").alias(
            "weight"
        )
        artists = scratch.store(edges.select("artist_id", *seed_cols).distinct())
        modularity = 0.0
        while True:
            listeners = scratch.store(
                _propagate_labels(edges, "user_id", artists, total_weight)
            )
            scratch.drop(artists)
            artists = scratch.store(
                _propagate_labels(edges, "artist_id", listeners, total_weight)
            )
            prev_modularity, modularity = (
                modularity,
                artists.agg(total("modularity")).first()[0],
            )
            if modularity - prev_modularity <= min_gain:
                break
            scratch.drop(listeners)
        listeners, artists = scratch.keep(listeners), scratch.keep(artists)
    logger.info("taste communities: modularity %.3f", modularity)
    return Communities(
        listeners.drop("modularity"), artists.drop("modularity"), modularity
    )


def artist_communities(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the ``community`` of each artist with a listener; community 1 is the most popular.

    ``leading_artist_id`` is the community's most popular artist. A low ``loyalty`` indicates an
    artist who is played across communities.
    """
    facts = build_weighted_facts(
        plays.filter(is_listener()), catalog, "artist_id", "song_id"
    )
    artists = find_communities(
        facts.select("user_id", "artist_id", "song_id").distinct()
    ).artists
    community_stats = artists.groupBy("community").agg(
        F.sum("weight").alias("listening"),
        count("*").alias("community_size"),
        F.min(struct(-col("weight"), "artist_id"))["artist_id"].alias(
            "leading_artist_id"
        ),
    )
    ranked = with_row_index(
        community_stats, [desc("listening"), "leading_artist_id"], "index"
    )
    return lookup_join(artists, ranked, ["community"]).select(
        "artist_id",
        (col("index") + 1).alias("community"),
        "community_size",
        "leading_artist_id",
        "loyalty",
    )
