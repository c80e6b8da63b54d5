"""Tests for the query plan properties that determine whether a job scales on a cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    md5,
    raise_error,
    spark_partition_id,
    when,
)

from playmart import session
from playmart.analytics import usage
from playmart.cli import get_named_queries
from playmart.folders import Folder
from playmart.operators import facts, sequences, star
from playmart.operators.bloom import apply_bloom_filter
from playmart.operators.joins import lookup_join, salted_join
from playmart.operators.matching import unmatched_with_reason
from playmart.queries import audience, music, quality, tables
from playmart.schemas import SONGPLAYS
from playmart.session import settings
from playmart.sources import json_files
from playmart.store.parquet import write_table
from tests.support import (
    assert_tables_equal,
    get_data_file_mtimes,
    get_executed_plan,
    write_files,
)

# Lower the adaptive query execution (AQE) thresholds so a few thousand rows behave like terabytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}
NUM_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one hot key."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(NUM_ROWS, numPartitions=16).select(
        "id",
        key.cast("string").alias("key"),
        md5(col("id").cast("string")).alias("text"),
    )


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_join_splits_hot_key_with_aggregated_lookup(spark, skewed, how):
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"], how)
        assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("hot_key", ["0", "unknown", None])
def test_salting_distributes_duplicate_rows_without_aqe(spark, skewed, how, hot_key):
    df = skewed.select(
        when(col("key") != "0", col("key")).otherwise(hot_key).alias("key")
    )
    lookup_df = skewed.where("id < 7 OR id % 3 = 1").select("key", "id")
    with settings(spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(df, lookup_df, ["key"], how)
        assert_tables_equal(joined_df, df.join(lookup_df, "key", how))
        assert get_max_partition_rows(joined_df) < joined_df.count() / 3


def test_small_lookup_is_broadcast_without_scanning_left_side(spark, skewed):
    unreadable_df = skewed.withColumn(
        "key", raise_error("read too early").cast("string")
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        salted_join(unreadable_df, spark.range(5).toDF("key"), ["key"], "left")
    )


def test_global_sort_distributes_duplicates_across_partitions(spark, skewed):
    # Duplicates compress so well that AQE would coalesce their partitions, up to its target size.
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            get_max_partition_rows(sequences.global_sort(skewed.select("key"), ["key"]))
            < NUM_ROWS / 5
        )
        assert (
            get_max_partition_rows(skewed.select("key").repartitionByRange("key"))
            >= NUM_ROWS / 3
        )


def test_single_month_partition_is_written_by_multiple_tasks(spark, skewed, tmp_path):
    play_columns = [
        col("id").alias("ts"),
        col("key").alias("user_id"),
        col("id").alias("session_id"),
    ]
    string_columns = [
        col("text").alias(name)
        for name in ("level", "song_id", "artist_id", "location", "user_agent")
    ]
    with settings(spark, LARGE_SCALE_CONF):
        write_table(
            facts.select_fact_columns(skewed.select(*play_columns, *string_columns)),
            SONGPLAYS,
            f"{tmp_path}/t",
        )
    assert len(get_data_file_mtimes(tmp_path / "t" / "year=1970" / "month=1")) > 4


def test_rank_limits_apply_before_the_shuffle(skewed):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(sequences.top_n_per_group(skewed, ["key"], ["id"], 3)),
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(audience.cohort_retention(spark, sample_dir))
    assert "EqualTo(page,NextSong)" in plan
    assert "struct<user_id:string,ts:bigint,page:string>" in plan


def test_json_is_parsed_once_regardless_of_filters(spark, tmp_path):
    write_files(tmp_path, {"day.json": "{}"})
    plan = get_executed_plan(
        facts.plays(json_files.read_log(spark, str(tmp_path), "drop")).where("ts > 0")
    )
    assert plan.count("from_json(StructField(record,") == 1


@pytest.mark.parametrize(
    "module", [tables, music, audience], ids=lambda module: module.__name__
)
def test_queries_avoid_cross_joins_and_python_udfs(spark, odd_dir, module):
    for name, query in get_named_queries().items():
        if query.__module__ == module.__name__:
            plan = get_physical_plan(query(spark, odd_dir))
            assert not re.search(
                "Cartesian|NestedLoop|EvalPython|InPandas|InArrow", plan
            ), name


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first, second = (session.create_scratch_folder(spark, "test") for _ in range(2))
    assert first != second and first.startswith(session.get_shared_folder(spark).path)


def make_skewed_star(spark, num_plays: int, num_records: int) -> star.Star:
    """Build a star schema in which all plays and catalog records share one artist and title.

    All plays belong to a single user ID with many different last names.
    """
    constants = {
        "artist": "A",
        "song": "T",
        "user_id": "u",
        "level": "free",
        "session_id": 1,
    }
    blank_columns = ("location", "user_agent", "first_name", "gender")
    plays = spark.range(num_plays, numPartitions=4).withColumns(
        {
            name: lit(value)
            for name, value in (constants | dict.fromkeys(blank_columns, "")).items()
        }
        | {"ts": col("id") * 1000, "last_name": (col("id") % 300).cast("string")}
    )
    constants = {
        "artist_name": "A",
        "title": "T",
        "artist_id": "a",
        "artist_location": "",
        "year": 0,
    }
    numeric_defaults = dict.fromkeys(
        ("duration", "artist_latitude", "artist_longitude"), 0.0
    )
    catalog = spark.range(num_records, numPartitions=4).withColumns(
        {name: lit(value) for name, value in (constants | numeric_defaults).items()}
        | {"song_id": col("id").cast("string")}
    )
    return star.build_star(plays, catalog)


def test_facts_are_counted_without_being_materialized(spark):
    tables = make_skewed_star(spark, NUM_ROWS, NUM_ROWS)
    expected_count = NUM_ROWS * NUM_ROWS
    counts = dict(star.summarize_row_counts(tables).collect())
    assert (counts["songplays"], counts["report"]) == (expected_count, 20)
    hourly_usage = usage.compute_usage_by_hour(tables.plays, tables.catalog).collect()
    assert sum(row.plays for row in hourly_usage) == expected_count
    assert {(row.listeners, row.songs) for row in hourly_usage} == {(1, NUM_ROWS)}


@pytest.mark.parametrize(
    "plays, records, join, rows",
    [
        (
            600,
            1,
            lambda tables: star.join_users(tables.songplays, tables.users),
            600 * 300,
        ),
        (
            2,
            300,
            lambda tables: star.join_artists(tables.songplays, tables.artists),
            600 * 300,
        ),
        (600, 1, star.star_join, 600 * 300),
    ],
    ids=["users", "artists", "star"],
)
def test_duplicate_key_fan_out_is_distributed_across_partitions(
    spark, plays, records, join, rows
):
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = join(make_skewed_star(spark, plays, records))
        assert joined_df.count() == rows
        assert get_max_partition_rows(joined_df) < rows / 3


@pytest.mark.parametrize("as_if", [LARGE_SCALE_CONF, {}], ids=["shuffled", "broadcast"])
@pytest.mark.parametrize(
    "hot_facts", [2400, 150], ids=["most facts", "hot on neither side"]
)
def test_key_is_split_based_on_join_output_size(spark, as_if, hot_facts):
    def make_join_input(num_rows: int, num_hot_rows: int, column_name: str):
        key = when(col("id") < num_hot_rows, -1).otherwise(col("id")).cast("string")
        return (
            spark.range(num_rows, numPartitions=1)
            .select(key, "id")
            .toDF("user_id", column_name)
        )

    songplays = make_join_input(3000, hot_facts, "songplay_id")
    users = make_join_input(4000, 200, "last_name")
    with settings(spark, as_if):
        joined_df = star.join_users(songplays, users, "last_name")
        assert joined_df.exceptAll(songplays.join(users, "user_id")).isEmpty()
        assert joined_df.count() == hot_facts * 200 + 3000 - max(hot_facts, 200)
        assert get_max_partition_rows(joined_df) < hot_facts * 200 / 3


def get_max_shuffle_rows(df) -> int:
    """Return the maximum number of rows written by any single shuffle in the plan."""

    def get_shuffle_counts(node) -> list[int]:
        if node.nodeName() == "AdaptiveSparkPlan":
            return get_shuffle_counts(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return get_shuffle_counts(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_counts = [
            count
            for i in range(children.size())
            for count in get_shuffle_counts(children.apply(i))
        ]
        return (
            [metric.get().value(), *child_counts]
            if metric.isDefined()
            else child_counts
        )

    get_executed_plan(df)
    return max(get_shuffle_counts(df._jdf.queryExecution().executedPlan()))


def songs_and_plays(spark):
    """Return catalog and plays DataFrames in which 40% of the plays match a catalog record."""
    title = col("id").cast("string")
    columns = ("artist_name", "title", "song_id", "artist_id")
    catalog = (
        spark.range(NUM_ROWS)
        .where("id % 5 < 2")
        .withColumns(dict.fromkeys(columns, title))
    )
    return catalog, spark.range(NUM_ROWS).withColumns(
        dict.fromkeys(facts.SONG_JOIN_KEY, title)
    )


def test_unmatched_plays_are_filtered_before_shuffle(spark):
    catalog, plays = songs_and_plays(spark)
    lookup_df = facts.with_song_join_key(catalog, "song_id", "artist_id")
    with settings(spark, LARGE_SCALE_CONF):
        baseline_df = plays.join(lookup_df, list(facts.SONG_JOIN_KEY))
        filtered_df = facts.match(plays, catalog)
        assert get_max_shuffle_rows(baseline_df) == NUM_ROWS
        assert 0.4 * NUM_ROWS <= get_max_shuffle_rows(filtered_df) < 0.41 * NUM_ROWS
        assert_tables_equal(filtered_df, baseline_df)


@pytest.mark.parametrize("blocks, passing", [(300, (0.4, 0.5)), (150, (1, 1))])
def test_capped_bloom_filter_has_more_false_positives_but_no_false_negatives(
    spark, blocks, passing
):
    catalog, plays = songs_and_plays(spark)
    filtered_df = apply_bloom_filter(
        plays, facts.with_song_join_key(catalog), facts.SONG_JOIN_KEY, blocks
    )
    row_count, matched_count = filtered_df.agg(
        F.count("*"), count_if(col("id") % 5 < 2)
    ).first()
    assert (
        matched_count == 0.4 * NUM_ROWS
        and passing[0] <= row_count / NUM_ROWS <= passing[1]
    )


@pytest.mark.parametrize("query", [tables.join_plays_catalog, quality.unmatched_plays])
def test_large_catalog_plans_return_same_rows_on_edge_case_data(spark, odd_dir, query):
    expected = query(spark, odd_dir).toArrow()
    with settings(spark, LARGE_SCALE_CONF):
        assert_tables_equal(query(spark, odd_dir), expected)


@pytest.mark.parametrize("artist", [None, "0"])
def test_unmatched_plays_for_one_artist_are_distributed_across_partitions(
    spark, skewed, artist
):
    artist_name = when(col("key") != "0", col("key")).otherwise(artist)
    plays = skewed.select(artist_name.alias("artist"), col("text").alias("song"))
    with settings(spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        assert (
            get_max_partition_rows(
                unmatched_with_reason(plays, songs_and_plays(spark)[0])
            )
            < NUM_ROWS / 3
        )


def test_scratch_tables_are_deleted_on_context_exit_unless_retained(spark, skewed):
    with session.Scratch(spark) as scratch:
        temp_df = scratch.store(skewed)
        retained_df = scratch.keep(scratch.store(skewed))
        folder = Folder(spark, temp_df.inputFiles()[0])
        assert folder.exists()
    assert not folder.exists() and retained_df.count() == NUM_ROWS


def test_only_temporary_folders_can_be_removed(spark, tmp_path):
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).remove_temporary()
