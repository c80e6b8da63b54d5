"""Tests for keyed tables: one current row per key, with upsert cost proportional to batch size."""

import random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from playmart.plans.upserts import CurrentUsers
from playmart.schemas import BIGINT, STRING, schema_of
from playmart.session import settings
from playmart.store.keyed import KeyedTable
from tests.support import (
    get_data_file_mtimes,
    get_executed_plan,
    make_plays_df,
    collect_sorted_rows,
    crash_before_commit,
    make_df,
)

PAIRS_SCHEMA = schema_of(name=STRING, n=BIGINT)


def make_pairs_df(spark, values: dict):
    return make_df(
        spark, PAIRS_SCHEMA, [{"name": name, "n": n} for name, n in values.items()]
    )


def test_appends_and_merges_keep_latest_row_per_key(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), PAIRS_SCHEMA, "name", buckets=3, most_folders=2
    )
    rng = random.Random(0)
    names = ["", *map(str, range(2000))]
    expected = {}
    for revision, size in enumerate([1900, 5, 0, 1, 30, 2, 400]):
        batch = {
            name: rng.choice([None, rng.randrange(99)])
            for name in rng.sample(names, size)
        }
        assert table.append(str(revision), make_pairs_df(spark, batch))
        expected |= {name: (name, n, revision) for name, n in batch.items()}
        assert sorted(collect_sorted_rows(table.read())) == sorted(expected.values())
    assert not table.append("1", make_pairs_df(spark, {"again": 1}))

    table.merge(most_folders=1)
    assert "Exchange" not in get_executed_plan(table.read())
    assert sorted(collect_sorted_rows(table.read())) == sorted(expected.values())


def test_lookup_prunes_buckets_and_filters_before_shuffle(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAIRS_SCHEMA, "name", buckets=4)
    assert collect_sorted_rows(table.lookup(make_pairs_df(spark, {"7": 0}))) == []
    for n in range(2):
        table.append(
            str(n), make_pairs_df(spark, dict.fromkeys(map(str, range(500)), n))
        )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = table.lookup(make_pairs_df(spark, {"7": 0}))
        assert collect_sorted_rows(matched_df) == [("7", 1, 1)]
        pre_shuffle_plan = (
            get_executed_plan(matched_df).split("partial_max")[1].split("FileScan")[0]
        )
    assert "word0" in pre_shuffle_plan
    assert len(matched_df.inputFiles()) == 2


def test_merge_writes_only_changed_rows(spark, tmp_path):
    def make_plays(*rows):
        return make_plays_df(
            spark, [dict(zip(("user_id", "ts", "level"), row)) for row in rows]
        )

    def collect_changes(since: int) -> list[tuple]:
        return collect_sorted_rows(
            users.changes(since).select("revision", "user_id", "level", "change")
        )

    users = CurrentUsers(spark, str(tmp_path), buckets=2)
    users.merge(make_plays(*((str(user_id), 5, "free") for user_id in range(3000))))
    mtimes_before = get_data_file_mtimes(tmp_path)
    updates_df = make_plays(
        ("1", 9, "paid"), ("2", 9, "free"), ("3", 1, "paid"), ("new", None, None)
    )
    with crash_before_commit("_loads"), pytest.raises(InterruptedError):
        users.merge(make_plays(("4", 9, "paid")))
    assert collect_changes(since=1) == []

    users.merge(updates_df)
    users.merge(updates_df.union(make_plays(("2", 7, "paid"))))
    assert mtimes_before.items() < get_data_file_mtimes(tmp_path).items()
    assert [users.table.read([load_id]).count() for load_id in "12"] == [3, 0]
    assert users.read().filter(col("change") == "unchanged").count() == 3001
    users.table.merge(most_folders=1)
    with patch.object(users.table, "_read", wraps=users.table._read) as read_spy:
        assert collect_changes(since=1) == [
            (1, "1", "paid", "updated"),
            (1, "new", None, "inserted"),
        ]
    assert all(folder.startswith("load=1/") for folder in read_spy.call_args.args[0])
