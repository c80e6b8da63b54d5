"""Tests for erasing listeners from loaded tables and rejecting rewrites of corrupt tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playmart.cli import main
from playmart.plans.erasure import erase_listeners
from playmart.schemas import BIGINT, INT, STRING, USERS, TableLayout, schema_of
from playmart.session import settings
from playmart.store.appended import AppendTable, DamagedTable, DeleteStats
from playmart.store.keyed import KeyedTable
from playmart.streaming.activity import open_activity_tables
from tests.support import (
    get_data_file_mtimes,
    collect_sorted_rows,
    crash_before_commit,
    make_df,
)

VISITS_LAYOUT = TableLayout(
    "visits",
    schema_of(visit_id=BIGINT, user_id=STRING, month=INT),
    partition_by=("month",),
    id_column="visit_id",
)


def make_visits_df(spark, *rows: tuple):
    return make_df(
        spark,
        VISITS_LAYOUT.schema,
        [{"user_id": user_id, "month": month} for user_id, month in rows],
    )


def requests(spark, *user_ids: str | None):
    return make_df(
        spark, "user_id string", [{"user_id": user_id} for user_id in user_ids]
    )


@pytest.fixture
def table(spark, tmp_path) -> AppendTable:
    """Build a skewed table: the user to erase has most rows, all of month 2 and none of month 3."""
    visits_table = AppendTable(spark, str(tmp_path), VISITS_LAYOUT, most_folders=2)
    visits_table.append(
        "a",
        make_visits_df(
            spark, *[("gone", 1)] * 3000, ("stays", 1), ("gone", 2), ("", 3)
        ),
    )
    visits_table.append(
        "b",
        make_visits_df(spark, ("gone", 1), (None, 1), ("gone", None), ("Gone", None)),
    )
    visits_table.append("c", make_visits_df(spark, ("stays", 1), ("stays", 3)))
    return visits_table


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_erasure_rewrites_only_affected_partitions(
    spark, table, tmp_path, broadcast_limit
):
    initial_rows = collect_sorted_rows(table.read())
    unaffected_files = set(table.read_partitions([(3,)]).inputFiles())
    requests_df = requests(spark, "gone", "gone", "", None, " stays", "unknown")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        (erasure,) = erase_listeners([table], requests_df)

    assert collect_sorted_rows(table.read()) == [
        row for row in initial_rows if row[1] != "gone"
    ]
    assert set(erasure.partitions) == {
        DeleteStats((1,), 3004, 3001),
        DeleteStats((2,), 1, 1),
        DeleteStats((3,), 2, 0),
        DeleteStats((None,), 2, 1),
    }
    assert set(table.read_partitions([(3,)]).inputFiles()) == unaffected_files

    retained_files = [
        file
        for file in get_data_file_mtimes(tmp_path)
        if not any(Path(file).is_relative_to(folder) for folder in erasure.to_expire)
    ]
    user_ids_per_file = [
        pq.ParquetFile(file).read()["user_id"].to_pylist() for file in retained_files
    ]
    assert sorted(sum(user_ids_per_file, []), key=str) == [
        "",
        "Gone",
        None,
        "stays",
        "stays",
        "stays",
    ]


def test_erasure_is_atomic_and_idempotent(spark, table, tmp_path):
    initial_rows = collect_sorted_rows(table.read())
    requests_df = requests(spark, "gone")
    with crash_before_commit("_loads"), pytest.raises(InterruptedError):
        erase_listeners([table], requests_df)
    assert collect_sorted_rows(table.read()) == initial_rows

    erase_listeners([table], requests_df)
    mtimes = get_data_file_mtimes(tmp_path)
    (rerun,) = erase_listeners([table], requests_df)
    assert get_data_file_mtimes(tmp_path) == mtimes and not any(
        stats.removed for stats in rerun.partitions
    )

    assert not table.append("a", make_visits_df(spark, ("gone", 1)))
    assert table.append("d", make_visits_df(spark, ("new", 2)))
    visit_ids = {
        user_id: visit_id for visit_id, user_id, _ in collect_sorted_rows(table.read())
    }
    assert "gone" not in visit_ids and visit_ids["new"] > max(
        visit_id for visit_id, _, _ in initial_rows
    )


def test_erasure_removes_all_versions_of_a_key(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), VISITS_LAYOUT.schema, "user_id", buckets=1
    )
    assert erase_listeners([keyed_table], requests(spark, "gone"))[0].partitions == []
    keyed_table.append("0", make_visits_df(spark, ("gone", 1), ("stays", 1)))
    keyed_table.append("1", make_visits_df(spark, ("gone", 2), ("stays", 2)))
    erase_listeners([keyed_table], requests(spark, "gone"))
    assert collect_sorted_rows(keyed_table.read().select("user_id", "month")) == [
        ("stays", 2)
    ]
    erase_listeners([keyed_table], requests(spark, "stays"))
    assert collect_sorted_rows(keyed_table.read()) == []


def test_compaction_fails_instead_of_masking_missing_data_file(table, tmp_path):
    assert table.damaged_folders() == []
    next((tmp_path / "load=c" / "month=3").glob("part-*")).unlink()
    assert [Path(folder) for folder in table.damaged_folders()] == [
        tmp_path / "load=c" / "month=3"
    ]
    mtimes = get_data_file_mtimes(tmp_path)
    with pytest.raises(DamagedTable, match="load=c/month=3"):
        table.merge(most_folders=1)
    assert get_data_file_mtimes(tmp_path) == mtimes


def test_erase_command_deletes_from_streaming_tables(spark, tmp_path, capsys):
    root = str(tmp_path / "live")
    requests_path = str(tmp_path / "requests")
    requests(spark, "gone").write.parquet(requests_path)
    with pytest.raises(SystemExit, match="no loaded tables"):
        main(["erase", "--root", root, "--requests", requests_path])

    _, users, _ = open_activity_tables(spark, root, user_buckets=1)
    users.append(
        "0", make_df(spark, USERS.schema, [{"user_id": "gone"}, {"user_id": "stays"}])
    )
    main(["erase", "--root", root, "--requests", requests_path])
    assert [row.user_id for row in users.read().collect()] == ["stays"]
    assert capsys.readouterr().out.splitlines() == [
        "songplays: 0 rows removed from 0 partitions",
        "users: 1 rows removed from 1 partitions",
        f"to expire: {root}/users/load=0",
    ]
