"""Tests for table updates: idempotency, crash recovery and late-arriving data."""

from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import col, floor

from playmart.operators import facts
from playmart.plans.increments import BackfilledFacts, IncrementalFacts, refresh_months
from playmart.plans.intake import validate_inputs
from playmart.plans.upserts import CurrentSongs, CurrentUsers
from playmart.schemas import BIGINT, DELIVERY_SCHEMA, SONGPLAYS, schema_of
from playmart.sources.tables import load_log_lines, load_song_files
from playmart.store.runs import Run
from playmart.store.versioned import VersionedTable
from tests.support import (
    assert_tables_equal,
    assert_unique_ids,
    make_catalog_df,
    get_data_file_mtimes,
    read_input_rows,
    to_epoch_ms,
    make_plays_df,
    collect_sorted_rows,
    crash_before_commit,
    make_df,
)


def make_catalog_record(title):
    return {
        "artist_name": "Alpha",
        "title": title,
        "song_id": title.upper(),
        "artist_id": "A",
    }


def plays(spark, *title_time_pairs):
    return make_plays_df(
        spark,
        [
            {
                "artist": "Alpha",
                "song": title,
                "ts": played_at and to_epoch_ms(played_at),
            }
            for title, played_at in title_time_pairs
        ],
    )


@pytest.fixture
def catalog(spark):
    return make_catalog_df(
        spark, [make_catalog_record("one"), make_catalog_record("two")]
    )


def test_incremental_load_is_idempotent_and_preserves_ids(spark, catalog, tmp_path):
    table = IncrementalFacts(spark, str(tmp_path))
    assert table.add(
        "november", plays(spark, ("one", "2024-11-01"), ("one", "2024-11-01")), catalog
    )
    rows_before = collect_sorted_rows(table.read())
    assert table.add("nothing", plays(spark, ("unknown", "2024-11-02")), catalog)
    december_df = plays(
        spark, ("two", "2024-11-30"), ("two", "2024-12-01"), ("two", None)
    )
    assert table.add("december", december_df, catalog)
    assert not table.add("december", december_df, catalog)
    rows_after = collect_sorted_rows(table.read())
    assert len(rows_after) == 5 and set(rows_before) < set(rows_after)
    assert_unique_ids(table.read())


def test_uncommitted_load_is_not_visible_and_is_replaced_on_retry(
    spark, catalog, tmp_path
):
    table = IncrementalFacts(spark, str(tmp_path))
    plays_df = plays(spark, ("one", "2024-11-01"))
    with crash_before_commit("_loads"), pytest.raises(InterruptedError):
        table.add("november", plays_df, catalog)
    assert get_data_file_mtimes(tmp_path) and table.read().count() == 0
    assert table.add("november", plays_df, catalog)
    assert table.read().count() == 1


def test_refresh_overwrites_only_affected_months_and_is_idempotent(
    spark, catalog, tmp_path
):
    existing_plays_df = plays(
        spark, ("one", "2024-10-31 23:59:59.999"), ("one", "2024-11-01"), ("one", None)
    )
    new_plays_df = plays(
        spark,
        ("two", "2024-11-30 23:59:59.999"),
        ("two", "2025-01-01"),
        ("two", None),
        ("unknown", "2024-10-05"),
    )
    all_plays_df = existing_plays_df.unionByName(new_plays_df)
    run = Run(spark, str(tmp_path), "run")
    run.write(SONGPLAYS, facts.songplays(existing_plays_df, catalog))
    october_mtimes = get_data_file_mtimes(f"{run.path(SONGPLAYS)}/year=2024/month=10")
    for _ in range(2):
        assert refresh_months(run, new_plays_df, all_plays_df, catalog) == {
            (2024, 11),
            (2025, 1),
            (None, None),
        }
        assert_tables_equal(
            run.read(SONGPLAYS).drop("songplay_id"),
            facts.songplays(all_plays_df, catalog),
        )
        assert_unique_ids(run.read(SONGPLAYS))
    assert (
        october_mtimes
        and get_data_file_mtimes(f"{run.path(SONGPLAYS)}/year=2024/month=10")
        == october_mtimes
    )


@pytest.fixture
def backfilled(spark, catalog, tmp_path):
    table = BackfilledFacts(spark, str(tmp_path))
    table.start(
        plays(
            spark,
            ("one", "2024-11-01"),
            ("three", "2024-11-02"),
            ("three", None),
            ("four", "2024-11-03"),
        ),
        catalog,
    )
    return table


def test_backfill_recovers_each_unmatched_play_once(spark, backfilled):
    rows_before = collect_sorted_rows(backfilled.facts.read())
    updates_df = make_catalog_df(
        spark,
        [
            make_catalog_record("three"),
            make_catalog_record("three"),
            make_catalog_record("one"),
        ],
    )
    assert collect_sorted_rows(backfilled.backfill(updates_df).select("song_id")) == [
        ("THREE",),
        ("THREE",),
    ]
    assert backfilled.backfill(updates_df).count() == 0
    assert collect_sorted_rows(backfilled.waiting().select("song")) == [("four",)]
    assert set(rows_before) < set(collect_sorted_rows(backfilled.facts.read()))
    assert_unique_ids(backfilled.facts.read())


@pytest.mark.parametrize(
    "marker, recovered",
    [("_versions", ["FOUR"]), ("_loads", ["FOUR", "THREE", "THREE"])],
)
def test_interrupted_backfill_does_not_lose_or_duplicate_plays(
    spark, backfilled, marker, recovered
):
    with crash_before_commit(marker), pytest.raises(InterruptedError):
        backfilled.backfill(make_catalog_df(spark, [make_catalog_record("three")]))
    backfilled.backfill(make_catalog_df(spark, [make_catalog_record("four")]))
    assert sorted(row.song_id for row in backfilled.facts.read().collect()) == sorted(
        ["ONE", *recovered]
    )
    assert backfilled.waiting().count() == 3 - len(recovered)


def test_late_arriving_plays_do_not_overwrite_newer_user_records(spark, tmp_path):
    users = CurrentUsers(spark, str(tmp_path))
    users.merge(
        make_plays_df(
            spark,
            [
                {"user_id": "a", "ts": 5, "level": "paid"},
                {"user_id": "b", "ts": 5, "level": "paid"},
            ],
        )
    )
    second_batch_df = make_plays_df(
        spark,
        [
            {"user_id": "a", "ts": 4, "level": "free"},
            {"user_id": "b", "ts": 6},
            {"user_id": ""},
            {"ts": 9},
        ],
    )
    users.merge(second_batch_df)
    assert collect_sorted_rows(users.read().select("user_id", "level", "change")) == [
        ("", None, "inserted"),
        ("a", "paid", "unchanged"),
        ("b", None, "updated"),
    ]
    users.merge(second_batch_df)
    assert {row.change for row in users.read().collect()} == {"unchanged"}


def test_song_upserts_are_order_independent(spark, tmp_path):
    def make_update_df(title, day):
        delivered_at = datetime(2024, 11, day, tzinfo=timezone.utc)
        return make_df(
            spark,
            DELIVERY_SCHEMA,
            [{"song_id": "S", "title": title, "delivered_at": delivered_at}],
        )

    versions = [
        make_catalog_df(spark, [{"song_id": "S", "title": "A"}]),
        make_update_df("B", 1),
        make_update_df(None, 2),
        make_update_df("C", 2),
    ]
    for name, ordered_versions in {
        "forward": versions + versions[-1:],
        "backward": versions[::-1],
    }.items():
        songs = CurrentSongs(spark, str(tmp_path / name))
        for version_df in ordered_versions:
            songs.merge(version_df)
        assert collect_sorted_rows(songs.read().select("title", "change")) == [
            ("C", "unchanged")
        ]


def test_new_version_replaces_only_its_partitions(spark, tmp_path):
    def make_numbers_df(*values):
        return make_df(spark, "n long", [{"n": value} for value in values])

    table = VersionedTable(
        spark, str(tmp_path), schema_of(n=BIGINT), floor(col("n") / 10)
    )
    assert table.replace(0, make_numbers_df(-5, 1, 2, 11))
    assert table.replace(3, make_numbers_df(3, 21), slices=[0, 1])
    assert not table.replace(3, make_numbers_df(99))
    with pytest.raises(ValueError):
        table.replace(4, make_numbers_df(-6), slices=[0])
    assert collect_sorted_rows(table.read()) == [(-5,), (21,), (3,)]
    assert collect_sorted_rows(table.read([2, 7])) == [(21,)]
    assert table.superseded_folders() == []
    table.replace(4, make_numbers_df(), slices=[-1])
    assert table.superseded_folders() == [
        f"{tmp_path}/version=0",
        f"{tmp_path}/version=4",
    ]
    assert collect_sorted_rows(table.read()) == [(21,), (3,)]


def test_validation_accepts_or_quarantines_each_record_once(spark, odd_dir, tmp_path):
    result = validate_inputs(
        load_song_files(spark, odd_dir), load_log_lines(spark, odd_dir), str(tmp_path)
    )
    rejected_counts = dict(result.quarantine.groupBy("dataset").count().collect())
    for dataset, valid_df, source_table in [
        ("catalog", result.catalog, "song_files"),
        ("log", result.log, "log_lines"),
    ]:
        assert valid_df.count() + rejected_counts[dataset] == sum(
            bool(row["raw_json"].strip())
            for row in read_input_rows(odd_dir, source_table)
        )
    assert result.log.filter("page = 'NextSong' AND ts IS NULL").isEmpty()
