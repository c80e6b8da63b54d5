"""Tests that task and shuffle sizes stay small as the log grows. All plays are synthetic."""

import pytest
from pyspark.sql.functions import col, lit

from playmart import session
from playmart.analytics import similarity
from playmart.analytics.accounts import shared_accounts
from playmart.operators.star_checks import audit_star
from tests.support import (
    assert_tables_equal,
    make_catalog_df,
    make_plays_df,
    collect_sorted_rows,
)
from tests.test_small_files import stage_sizes

NUM_PLAYS = 4000


def many_plays(spark):
    row_id = col("id")
    return spark.range(NUM_PLAYS, numPartitions=2).select(
        (row_id % 50).cast("string").alias("user_id"),
        (row_id * 1500).alias("ts"),
        (row_id % 3).cast("string").alias("location"),
        lit(200.0).alias("length"),
        (row_id % 10).cast("string").alias("artist"),
        *map(lit("x").alias, ("song", "first_name", "last_name", "gender", "level")),
    )


def test_shared_accounts_task_count_scales_with_input_size(spark, monkeypatch):
    expected = shared_accounts(many_plays(spark)).toArrow()
    monkeypatch.setattr(session, "TASK_ROWS", 200)
    with stage_sizes(spark) as task_counts:
        assert_tables_equal(shared_accounts(many_plays(spark)), expected)
    assert len(expected) == 50 and max(task_counts) >= 2 * NUM_PLAYS / 200


def test_audit_task_count_scales_with_input_size(spark, monkeypatch):
    base_record = {"artist_name": "0", "title": "x", "artist_id": "A"}
    catalog_df = make_catalog_df(
        spark, [base_record | {"song_id": "S1"}, base_record | {"song_id": "S2"}]
    )
    # Give every other matched play a timestamp with fractional seconds.
    plays_df = many_plays(spark).withColumn(
        "ts", col("ts") + col("user_id").cast("int") % 4
    )
    plays_df = plays_df.filter(col("user_id") != "40")
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    original_conf = spark.conf.getAll
    with stage_sizes(spark) as task_counts:
        assert collect_sorted_rows(audit_star(plays_df, catalog_df)) == [
            ("artists", 2, 0, 1, 0, 640),
            ("songs", 2, 0, 0, 0, 0),
            ("time", 3920, 0, 0, 320, 0),
            ("users", 49, 0, 0, 0, 0),
        ]
    assert max(task_counts) >= 40 and spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "list_length", [4096, 12], ids=["small sets", "some huge sets"]
)
def test_listeners_without_candidate_pairs_are_not_materialized_per_band(
    spark, monkeypatch, list_length
):
    artists_by_user = {
        f"u{n}": range(20 * n, 20 * n + 10 + n % 5) for n in range(300)
    } | {"near": range(14)}
    plays = [
        {"user_id": user_id, "artist": str(artist)}
        for user_id in artists_by_user
        for artist in artists_by_user[user_id]
    ]
    materialized_row_counts = []

    def materialize_spy(df):
        materialized_df = session.materialize(df)
        materialized_row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(similarity, "materialize", materialize_spy)
    monkeypatch.setattr(similarity, "LIST_LENGTH", list_length)
    similar_pairs_df = similarity.similar_listeners(
        make_plays_df(spark, plays), miss_probability=1e-3
    )
    assert collect_sorted_rows(similar_pairs_df) == [("near", "u0", 10, 10 / 14)]
    assert max(materialized_row_counts) <= len(plays)
