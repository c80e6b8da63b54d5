"""Reports on the artists in the catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    floor,
    lit,
    lower,
    pmod,
    trim,
    when,
)

from playmart.functions.aggregates import fact_count, listener_count
from playmart.functions.predicates import is_non_empty, all_not_null
from playmart.functions.timeparts import epoch_ms_to_timestamp
from playmart.operators.facts import build_weighted_facts
from playmart.operators.graphs import connected_components
from playmart.operators.joins import lookup_join


def compute_catalog_reach(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return song, play and listener counts per artist, including artists with no plays."""
    valid_catalog = catalog.filter(all_not_null("artist_id"))
    play_stats = (
        build_weighted_facts(plays, valid_catalog, "artist_id", "song_id")
        .groupBy("artist_id")
        .agg(
            count_distinct("song_id").alias("played_songs"),
            fact_count(),
            listener_count(),
            epoch_ms_to_timestamp(F.min("ts")).alias("first_play"),
            epoch_ms_to_timestamp(F.max("ts")).alias("last_play"),
        )
    )
    return (
        valid_catalog.groupBy("artist_id")
        .agg(count_distinct("song_id").alias("songs"))
        .join(play_stats, "artist_id", "left")
        .fillna(0)
        .select(
            "artist_id",
            "songs",
            "played_songs",
            (col("songs") - col("played_songs")).alias("unplayed_songs"),
            "plays",
            "listeners",
            "first_play",
            "last_play",
        )
    )


def count_plays_by_artist_origin(
    plays: DataFrame, catalog: DataFrame, cell_degrees: int = 5
) -> DataFrame:
    """Count fact rows per artist location grid cell. Missing or invalid coordinates map to null."""
    has_valid_coords = (F.abs("artist_latitude") <= 90) & (
        F.abs("artist_longitude") <= 180
    )

    def snap_to_grid(axis: str) -> Column:
        floored = floor(f"artist_{axis}")
        lower_bound = floored - pmod(floored, lit(cell_degrees))
        return when(has_valid_coords, lower_bound).cast("int").alias(f"cell_{axis}")

    return (
        build_weighted_facts(
            plays,
            catalog,
            snap_to_grid("latitude"),
            snap_to_grid("longitude"),
            "artist_id",
        )
        .groupBy("cell_latitude", "cell_longitude")
        .agg(
            fact_count(), count_distinct("artist_id").alias("artists"), listener_count()
        )
    )


def group_artist_ids_by_name(catalog: DataFrame) -> DataFrame:
    """Group artist ids that share a case-insensitive name, either directly or transitively.

    Each id is linked only to the smallest id with the same name, which avoids all-pairs edges.
    """
    artist_names = catalog.filter(all_not_null("artist_id")).select(
        col("artist_id").alias("node"), trim(lower("artist_name")).alias("name")
    )
    distinct_names = artist_names.filter(is_non_empty("name")).distinct()
    min_ids = distinct_names.groupBy("name").agg(F.min("node").alias("other"))
    roots = connected_components(lookup_join(distinct_names, min_ids, ["name"]))

    members = (
        artist_names.select("node")
        .distinct()
        .join(roots, "node", "left")
        .select(
            col("node").alias("artist_id"), coalesce("root", "node").alias("group_id")
        )
    )
    non_root_counts = roots.groupBy(col("root").alias("group_id")).count()
    group_size = coalesce("count", lit(0)) + 1
    return lookup_join(members, non_root_counts, ["group_id"], "left").select(
        "artist_id", "group_id", group_size.alias("group_size")
    )
