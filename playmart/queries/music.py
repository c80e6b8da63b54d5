"""Music queries: charts, artist metrics, song transitions and co-occurrence."""

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import (
    artists,
    charts,
    feedback,
    royalties,
    sessions,
    similarity,
)
from playmart.sources.tables import load_catalog, load_log, load_plays


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most played songs, with their audiences."""
    return charts.top_songs(load_plays(spark, data_dir), load_catalog(spark, data_dir))


def top_artists_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten artists by listener count, with their share of its plays."""
    return charts.top_artists_by_month(
        load_plays(spark, data_dir), load_catalog(spark, data_dir)
    )


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weekly top 40 with each song's previous-week position and weeks on the chart."""
    return charts.build_weekly_chart(
        load_plays(spark, data_dir), load_catalog(spark, data_dir)
    )


def top_songs_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played songs for each listener location."""
    return charts.top_songs_by_location(
        load_plays(spark, data_dir), load_catalog(spark, data_dir)
    )


def artist_catalog_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each artist's catalog has been played at least once."""
    return artists.compute_catalog_reach(
        load_plays(spark, data_dir), load_catalog(spark, data_dir)
    )


def plays_by_artist_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays by artist location on a five-degree latitude/longitude grid."""
    return artists.count_plays_by_artist_origin(
        load_plays(spark, data_dir), load_catalog(spark, data_dir)
    )


def artist_royalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate a monthly royalty pool of one million to artists pro rata by plays, to the cent."""
    return royalties.statement(
        load_plays(spark, data_dir), load_catalog(spark, data_dir)
    )


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist ids linked by shared names, as candidates for merging."""
    return artists.group_artist_ids_by_name(load_catalog(spark, data_dir))


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank artists by PageRank over artist-to-artist transitions within sessions."""
    return sessions.compute_artist_pagerank(load_plays(spark, data_dir))


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three songs that most often follow each song."""
    return sessions.compute_song_transitions(load_plays(spark, data_dir))


def song_skip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each song is skipped before its midpoint."""
    return sessions.compute_skip_rates(load_plays(spark, data_dir))


def song_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each song's plays lead to a thumbs-up or a playlist add."""
    return feedback.song_feedback(load_log(spark, data_dir))


def songs_played_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return song pairs that co-occur in at least five sessions, with their lift."""
    return similarity.songs_played_together(
        load_plays(spark, data_dir), load_catalog(spark, data_dir)
    )
