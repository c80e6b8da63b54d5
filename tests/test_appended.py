"""Tests for append-only tables across multiple loads, and for their commit markers."""

import json
from itertools import count
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st
from playmart.folders import Folder
from playmart.operators import facts
from playmart.schemas import BIGINT, USERS, TableLayout, schema_of
from playmart.session import settings
from playmart.sources.json_files import read_log, stream_log
from playmart.store import parquet
from playmart.store.appended import (
    MAX_DIRS_PER_PARTITION,
    AppendTable,
    count_dirs_to_compact,
)
from playmart.store.distinct import BucketedDeduplicatedTable
from playmart.store.journal import Journal
from playmart.store.versioned import VersionedTable
from tests.support import (
    assert_tables_equal,
    get_data_file_mtimes,
    collect_sorted_rows,
    make_df,
    crash_during_marker_write,
    write_files,
)

NUMBERS_LAYOUT = TableLayout(
    "numbers",
    schema_of(id=BIGINT, n=BIGINT, day=BIGINT),
    partition_by=("day",),
    id_column="id",
)


def make_numbers_df(spark, n: int, *days: int | None):
    return make_df(spark, NUMBERS_LAYOUT.schema, [{"n": n, "day": day} for day in days])


def get_input_dirs(df) -> set[str]:
    return {path.rpartition("/")[0] for path in df.inputFiles()}


def test_marker_truncated_at_any_offset_is_ignored(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with patch.object(
        Folder, "rename", side_effect=AssertionError("no rename may be needed")
    ):
        folder.publish("done", "größe")
    marker_bytes = (tmp_path / "done").read_bytes()
    for size in range(len(marker_bytes)):
        (tmp_path / "done").write_bytes(marker_bytes[:size])
        assert folder.marker("done") is None
    (tmp_path / "done").write_bytes(marker_bytes.replace(b"gr", b"rg"))
    with pytest.raises(OSError, match="damaged"):
        folder.marker("done")
    folder.publish("done")
    assert (folder.marker("done"), folder.marker("other")) == ("", None)


def test_journal_recovers_from_partial_write_without_directory_listing(spark, tmp_path):
    journal = Journal(Folder(spark, str(tmp_path)))
    with patch.object(
        Folder, "names", side_effect=AssertionError("no listing may be needed")
    ):
        for index in range(18):
            with crash_during_marker_write(), pytest.raises(InterruptedError):
                journal.add({"n": -1})
            assert (len(journal), journal.last().get("n", -1)) == (index, index - 1)
            journal.add({"n": index})
    assert [journal.get(index)["n"] for index in range(18)] == list(range(18))


def test_interrupted_commit_keeps_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), NUMBERS_LAYOUT.schema)
    table.replace(0, make_numbers_df(spark, 1, 1))
    with crash_during_marker_write(), pytest.raises(InterruptedError):
        table.replace(1, make_numbers_df(spark, 2, 1))
    assert (table.version(), table.read().first().n) == (0, 1)
    assert (
        table.replace(1, make_numbers_df(spark, 3, 1)) and table.read().first().n == 3
    )


@given(st.lists(st.integers(1, 10**12), max_size=30), st.integers(1, 10))
def test_single_compaction_satisfies_directory_limit(sizes, max_dirs):
    num_dirs = count_dirs_to_compact(sizes, max_dirs)
    assert (
        num_dirs == 0
        if len(sizes) <= max_dirs
        else 1 <= len(sizes) - num_dirs + 1 <= max_dirs
    )


@pytest.mark.parametrize("loads, rewrites", [(50, 3), (1000, 7), (100_000, 25)])
def test_compaction_write_amplification_stays_low(loads, rewrites):
    sizes, rows_rewritten = [], 0
    for _ in range(loads):
        sizes.append(1)
        if num_dirs := count_dirs_to_compact(sizes, MAX_DIRS_PER_PARTITION):
            sizes[-num_dirs:] = [sum(sizes[-num_dirs:])]
            rows_rewritten += sizes[-1]
    assert rows_rewritten < rewrites * loads


def test_compaction_preserves_rows_and_ids_and_skips_partitions_within_limit(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), NUMBERS_LAYOUT, most_folders=2)
    table.append("a", make_numbers_df(spark, 1, 1, 2, None))
    table.append("b", make_numbers_df(spark, 2, 2, None))
    initial_rows = collect_sorted_rows(table.read())
    mtimes = get_data_file_mtimes(tmp_path)
    with patch.object(AppendTable, "merge"):
        table.append("c", make_numbers_df(spark, 3, 2, 2, None))
    uncompacted_rows = collect_sorted_rows(table.read())
    with crash_during_marker_write(), pytest.raises(InterruptedError):
        table.merge()
    assert collect_sorted_rows(table.read()) == uncompacted_rows and set(
        initial_rows
    ) < set(uncompacted_rows)

    assert not table.append("c", make_numbers_df(spark, 3, 2, 2, None))
    assert not table.append("b", make_numbers_df(spark, 2, 2, None))
    assert (
        collect_sorted_rows(table.read()) == uncompacted_rows
        and len({row[0] for row in uncompacted_rows}) == 8
    )
    assert [
        len(get_input_dirs(table.read_partitions([[day]]))) for day in (2, None, 3)
    ] == [1, 1, 0]
    assert get_input_dirs(table.read_partitions([[1]])) == {
        f"file://{tmp_path}/load=a/day=1"
    }
    *load_dirs, orphaned_dir = table.superseded_folders()
    assert load_dirs == [f"{tmp_path}/load=b", f"{tmp_path}/load=c"]
    assert "_merged/" in orphaned_dir and not any(
        orphaned_dir in path for path in get_input_dirs(table.read())
    )
    assert mtimes.items() < get_data_file_mtimes(tmp_path).items()
    assert table.read(["b", "never"]).count() == 2
    assert spark.read.parquet(str(tmp_path)).count() == 8
    assert table.merge(most_folders=1) == 0


def test_append_reads_only_affected_buckets_and_keeps_original_bucket_count(
    spark, tmp_path
):
    def make_users_df(*user_ids):
        return make_df(
            spark, USERS.schema, [{"user_id": user_id} for user_id in user_ids]
        )

    existing_ids = [None, *map(str, range(40))]
    BucketedDeduplicatedTable(spark, str(tmp_path), USERS, "user_id", buckets=4).append(
        "a", make_users_df(*existing_ids, "1")
    )
    table = BucketedDeduplicatedTable(spark, str(tmp_path), USERS, "user_id", buckets=7)
    with patch.object(table, "_read", wraps=table._read) as read_spy:
        table.append("b", make_users_df("5"))
    assert [len(call.args[0]) for call in read_spy.call_args_list] == [1]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        table.append("c", make_users_df(*existing_ids[:20], "new"))
    assert_tables_equal(table.read(), make_users_df(*existing_ids, "new"))


def test_write_recounts_rows_when_observation_times_out(spark, tmp_path):
    df = make_numbers_df(spark, 1, 5, 5, 5)
    observed = parquet.write_table(df, NUMBERS_LAYOUT, f"{tmp_path}/a", first_id=7)
    with patch.object(parquet, "OBSERVATION_SECONDS", 0):
        recounted = parquet.write_table(df, NUMBERS_LAYOUT, f"{tmp_path}/b", first_id=7)
    assert recounted == observed == (3, 10)
