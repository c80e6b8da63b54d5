"""Audience queries: usage patterns, listener activity, retention and conversion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import accounts, funnels, listeners, sessions, similarity, usage
from playmart.sources.tables import load_catalog, load_log, load_plays


def listening_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners by weekday, hour and level."""
    return usage.compute_usage_by_hour(
        load_plays(spark, data_dir), load_catalog(spark, data_dir)
    )


def listening_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up plays, listeners and listening hours by day, month and year, with a grand total."""
    return usage.rollup(load_plays(spark, data_dir), load_catalog(spark, data_dir))


def plays_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners by client app and major version."""
    return usage.compute_usage_by_client(load_plays(spark, data_dir))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent plays per day, for capacity planning."""
    return usage.compute_peak_concurrency(load_plays(spark, data_dir))


def active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's new listeners and its rolling 1-, 7- and 28-day active listeners."""
    return listeners.count_active_listeners(load_plays(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-by-week retention for each weekly cohort of new listeners."""
    return listeners.cohort_retention(load_plays(spark, data_dir))


def listener_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's play volume, variety, favourite artist and longest daily streak."""
    return listeners.build_listener_profiles(
        load_plays(spark, data_dir), load_catalog(spark, data_dir)
    )


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's free and paid periods with their validity intervals (SCD Type 2)."""
    return listeners.build_level_history(load_plays(spark, data_dir))


def upgrade_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each free listener converted, and the time until their first paid play."""
    return listeners.upgrade_conversion(load_plays(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session: its time range, its play volume and how it ended."""
    return sessions.summarize_sessions(load_log(spark, data_dir))


def similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listener pairs with artist Jaccard similarity >= 0.5; may miss 1 pair in 1,000."""
    return similarity.similar_listeners(
        load_plays(spark, data_dir), miss_probability=1e-3
    )


def page_funnel(
    spark: SparkSession,
    data_dir: str,
    pages: Sequence[str] = ("Advert", "Upgrade", "Submit Upgrade"),
    limit_days: float = 28,
) -> DataFrame:
    """Count each week's listeners at each funnel step; by default, advert to submitted upgrade."""
    return funnels.page_funnel(load_log(spark, data_dir), pages, limit_days)


def shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with concurrent plays from multiple locations, and the overlap duration."""
    return accounts.shared_accounts(load_plays(spark, data_dir))
