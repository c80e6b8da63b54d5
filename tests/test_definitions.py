"""Compare each exact query with its reference SQL on sample, edge-case and empty datasets."""

from collections.abc import Callable
from functools import partial

import pytest
from pyspark.sql import SparkSession

from playmart.queries import audience, music, quality, reports, storage, tables, updates
from playmart.queries.definitions import load_sql_definition
from playmart.session import run_concurrently
from tests.support import assert_tables_equal, assert_unique_ids, run_sql

QUERY_DEFINITIONS = {
    tables.filter_plays: "plays",
    tables.plays_with_time: "plays_with_time",
    tables.join_plays_catalog: "matched_plays",
    tables.songplays_prefiltered: "facts",
    tables.songs_table: "songs",
    tables.artists_table: "artists",
    tables.time_table_local_zone: "time_in_new_york",
    tables.users_latest: "users_latest",
    tables.artists_unique: "artists_unique",
    tables.songs_unique: "songs_unique",
    tables.song_history: "song_history",
    tables.songplay_id_ordered: "facts_in_order",
    tables.sort_songs: "songs",
    tables.sort_artists_desc: "artists",
    tables.sort_users: "users",
    tables.sort_time: "time",
    tables.sort_songplays: "facts",
    reports.heaviest_join_keys: "heaviest_join_keys",
    reports.run_summary: "run_summary",
    reports.table_counts: "table_counts",
    reports.count_table: "fact_count",
    reports.sql_over_star: "decades_by_level",
    reports.top_k_earliest: "earliest_facts",
    reports.join_fact_users: "facts_with_users",
    reports.join_fact_songs: "facts_with_songs",
    reports.join_fact_artists: "facts_with_artists",
    reports.join_fact_time: "facts_with_time",
    storage.sink_songs: "stored_songs",
    storage.sink_artists: "artists",
    storage.users_table: "users",
    storage.time_table: "time",
    storage.compact_songs_table: "stored_songs",
    storage.versioned_runs: "versioned_runs",
    storage.run_diff: "run_diff",
    updates.users_incremental_load: "users",
    updates.time_incremental_load: "time",
    updates.songplays_partition_refresh: "refreshed_months",
    updates.users_upsert: "users_upsert",
    updates.catalog_upsert: "catalog_upsert",
    updates.users_after_erasure: "users_after_erasure",
    updates.user_changes: "user_changes",
    updates.song_changes: "song_changes",
    quality.quarantine_bad_records: "rejected_records",
    quality.load_reconciliation: "load_reconciliation",
    quality.dedupe_log_events: "distinct_events",
    quality.log_field_profile: "log_field_profile",
    quality.late_arrival_report: "late_arrival_report",
    quality.daily_volume_check: "daily_volume_check",
    quality.lost_events: "lost_events",
    quality.feed_file_audit: "daily_file_audit",
    quality.feed_missing_ranges: "missing_event_ranges",
    quality.schema_drift: "schema_drift",
    quality.star_integrity_audit: "star_integrity_audit",
    quality.unmatched_plays: "unmatched_plays",
    quality.ambiguous_catalog_keys: "ambiguous_catalog_keys",
    quality.songplays_resolved: "songplays_resolved",
    music.top_songs: "top_songs",
    music.top_artists_by_month: "top_artists_by_month",
    music.weekly_song_chart: "weekly_song_chart",
    music.top_songs_by_location: "top_songs_by_location",
    music.artist_catalog_reach: "artist_catalog_reach",
    music.plays_by_artist_origin: "plays_by_artist_origin",
    music.artist_identity_groups: "artist_identity_groups",
    music.song_transitions: "song_transitions",
    music.song_skip_rate: "song_skip_rate",
    music.song_feedback: "song_feedback",
    music.artist_royalties: "artist_royalties",
    music.songs_played_together: "songs_played_together",
    audience.listening_by_hour: "listening_by_hour",
    audience.listening_rollup: "listening_rollup",
    audience.plays_by_client: "plays_by_client",
    audience.peak_concurrent_plays: "peak_concurrent_plays",
    audience.active_listeners: "active_listeners",
    audience.cohort_retention: "cohort_retention",
    audience.listener_profile: "listener_profile",
    audience.user_level_history: "user_level_history",
    audience.upgrade_conversion: "upgrade_conversion",
    audience.session_summary: "session_summary",
    audience.similar_listeners: "similar_listeners",
    audience.page_funnel: "page_funnel",
    audience.shared_accounts: "shared_accounts",
}

UNIQUE_ID_QUERIES = {
    tables.songplay_id: "facts",
    reports.songplays_report_corrected: "songplays_report_corrected",
    storage.songplays_table: "stored_facts",
    storage.read_stored_month: "facts_of_one_month",
    updates.songplays_incremental_load: "facts_with_file_date",
    updates.songplays_merged_loads: "facts_with_file_date",
    updates.songplays_after_erasure: "facts_after_erasure",
    updates.songplays_backfill: "recovered_facts",
}

NON_UNIQUE_ID_QUERIES = {
    reports.songplays_report: "songplays_report",
    reports.star_join: "star_join",
}


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@pytest.fixture
def on_all_tables(spark, sample_dir, odd_dir, empty_dir):
    """Run a check on all three datasets concurrently, in separate sessions to isolate temp views."""

    def run(check: Callable[[SparkSession, str], None]) -> None:
        data_dirs = (sample_dir, odd_dir, empty_dir)
        run_concurrently(
            spark,
            [partial(check, spark.newSession(), data_dir) for data_dir in data_dirs],
        )

    return run


@parametrize_queries(NON_UNIQUE_ID_QUERIES)
def test_join_matches_reference_sql_and_each_id_maps_to_one_fact(on_all_tables, query):
    def check(spark, data_dir):
        result_df = query(spark, data_dir)
        expected = run_sql(data_dir, load_sql_definition(NON_UNIQUE_ID_QUERIES[query]))
        assert_tables_equal(result_df.drop("songplay_id"), expected)
        assert_unique_ids(
            result_df.select(
                "songplay_id", "user_id", "song_id", "start_time"
            ).distinct()
        )

    on_all_tables(check)


@pytest.mark.parametrize(
    "query, key, descending",
    [
        (tables.sort_songs, ["song_id"], False),
        (tables.sort_artists_desc, ["artist_id"], True),
        (tables.sort_users, ["last_name"], False),
        (tables.sort_time, ["start_time"], False),
        (tables.sort_songplays, ["user_id", "session_id"], False),
    ],
    ids=["songs", "artists", "users", "time", "songplays"],
)
def test_sort_orders_rows_with_nulls_as_smallest(
    spark, odd_dir, query, key, descending
):
    rows = query(spark, odd_dir).collect()
    sort_keys = [
        [(row[column] is not None, row[column]) for column in key] for row in rows
    ]
    assert sort_keys == sorted(sort_keys, reverse=descending)
    assert min(sort_keys)[0] == (False, None) and len({row[key[0]] for row in rows}) > 2
