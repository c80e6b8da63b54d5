"""Approximate queries based on sketches and models."""

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import sketches
from playmart.models import communities, forecast, propensity, recommendations, segments
from playmart.session import materialize
from playmart.sources.tables import load_catalog, load_log, load_plays


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's monthly distinct listeners using a sketch."""
    return sketches.artist_audience(
        load_plays(spark, data_dir), load_catalog(spark, data_dir)
    )


def approx_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate listeners and songs by day, week, month and overall from stored daily sketches."""
    return sketches.reach_by_period(
        materialize(sketches.build_daily_reach_sketches(load_plays(spark, data_dir)))
    )


def approx_play_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate length percentiles of played songs by month and level."""
    return sketches.estimate_length_percentiles(load_plays(spark, data_dir))


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs with at least 0.1% of all plays, which are the hot keys of the catalog join."""
    return sketches.heavy_songs(load_plays(spark, data_dir))


def artist_taste_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect genre-like artist communities based on shared listeners."""
    return communities.artist_communities(
        load_plays(spark, data_dir), load_catalog(spark, data_dir)
    )


def song_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unplayed songs per listener, training on all but the last two weeks."""
    plays = load_plays(spark, data_dir)
    catalog = load_catalog(spark, data_dir)
    return recommendations.recommend(plays, catalog).songs


def listener_churn_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's churn probability and actual outcome for the last four weeks."""
    return propensity.predict_churn(load_plays(spark, data_dir)).scores


def upgrade_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each free listener's upgrade probability and outcome for the last four weeks."""
    return propensity.predict_upgrade(load_log(spark, data_dir)).scores


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into four segments by their hourly listening patterns."""
    return segments.segment_listeners(load_plays(spark, data_dir))


def hourly_plays_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last week's hourly plays from earlier weeks, alongside the actual counts."""
    return forecast.forecast_hourly_plays(load_plays(spark, data_dir))
