"""Tests for full rebuilds from JSON files, using a small synthetic dataset."""

import json
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from playmart import cli
from playmart.folders import Folder
from playmart.operators import star
from playmart.plans import compaction
from playmart.plans.rebuild import (
    LostRows,
    load_catalog_files,
    load_log_files,
    rebuild,
    write_star,
)
from playmart.schemas import ARTISTS, SONGPLAYS, SONGS, STAR_LAYOUTS, TIME, USERS
from playmart.session import settings
from playmart.sources import json_files
from playmart.sources.tables import load_catalog, load_plays
from playmart.store.runs import RUN_ID_FORMAT, Run, list_completed_runs
from tests.support import (
    assert_tables_equal,
    assert_unique_ids,
    get_data_file_mtimes,
    get_executed_plan,
    to_epoch_ms,
    collect_sorted_rows,
    crash_before_commit,
    write_files,
)

CATALOG_RECORDS = [
    {
        "song_id": "S1",
        "title": "One",
        "artist_id": "A1",
        "artist_name": "Alpha",
        "artist_location": "",
        "year": 0,
    },
    {
        "song_id": "S2",
        "title": "Two",
        "artist_id": "A1",
        "artist_name": "Alpha",
        "artist_latitude": 59.9,
        "year": 2001,
    },
    {
        "song_id": "S3",
        "title": "Same",
        "artist_id": "A2",
        "artist_name": "Beta",
        "year": 1999,
    },
    {
        "song_id": "S4",
        "title": "Same",
        "artist_id": "A2",
        "artist_name": "Beta",
        "year": 2005,
    },
    {
        "song_id": "S5",
        "title": "Unplayed",
        "artist_id": "A3",
        "artist_name": "Gamma",
        "year": 2010,
    },
]


def make_play_event(user_id, level, artist, song, event_time):
    ts = event_time and to_epoch_ms(event_time)
    return {
        "page": "NextSong",
        "userId": user_id,
        "lastName": f"Name{user_id}",
        "level": level,
        "artist": artist,
        "song": song,
        "ts": ts,
    }


LOG_EVENTS = [
    make_play_event(10, "free", "Alpha", "One", "2018-11-12 02:37:38"),
    make_play_event("10", "paid", "Alpha", "Two", "2018-11-12 02:37:38.796"),
    make_play_event("2", "free", "Beta", "Same", "2018-12-31 00:00:00"),
    make_play_event("30", "free", "alpha", "One", "2018-11-11 00:00:00"),
    make_play_event("2", "free", "Alpha", "One", None),
    {"page": "Home", "userId": "40", "ts": to_epoch_ms("2018-11-12 03:00:00")},
    {
        "userId": "50",
        "artist": "Alpha",
        "song": "One",
        "ts": to_epoch_ms("2018-11-12 04:00:00"),
    },
]
EXPECTED_ROW_COUNTS = {"songs": 5, "artists": 5, "users": 4, "time": 4, "songplays": 5}


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> tuple[str, str]:
    folder = tmp_path_factory.mktemp("json")
    files = {
        f"song_data/A/B/C/{record['song_id']}.json": json.dumps(record)
        for record in CATALOG_RECORDS
    }
    lines = [
        *map(json.dumps, LOG_EVENTS),
        '{"page":"NextSong","gender", "F","userId":"60"}',
    ]
    write_files(folder, files | {"log_data/2018/11/events.json": "\n".join(lines)})
    return f"{folder}/song_data/*/*/*/*.json", f"{folder}/log_data/*/*/*.json"


@pytest.fixture(scope="module")
def built(spark, inputs, tmp_path_factory):
    return rebuild(spark, *inputs, str(tmp_path_factory.mktemp("runs")))


def test_rebuild_writes_five_tables_suffixed_with_start_time(built):
    datetime.strptime(built.run.run_id, RUN_ID_FORMAT)
    assert built.row_counts == EXPECTED_ROW_COUNTS
    assert sorted(path.name for path in Path(built.run.root).iterdir()) == sorted(
        f"{name}_table.parquet_{built.run.run_id}" for name in EXPECTED_ROW_COUNTS
    )


def test_stored_tables_have_expected_schemas_and_rows(built):
    for table in STAR_LAYOUTS:
        assert built.run.read(table).dtypes == [
            (field.name, field.dataType.simpleString()) for field in table.schema
        ]
    assert [row[1] for row in collect_sorted_rows(built.stored.artists)] == [
        "Alpha",
        "Alpha",
        "Beta",
        "Beta",
        "Gamma",
    ]
    assert collect_sorted_rows(
        built.stored.songplays.select("song_id", "year", "month")
    ) == [
        ("S1", 2018, 11),
        ("S1", None, None),
        ("S2", 2018, 11),
        ("S3", 2018, 12),
        ("S4", 2018, 12),
    ]
    assert_unique_ids(built.stored.songplays)


def test_time_table_uses_iso_weeks_calendar_years_and_sunday_as_first_weekday(built):
    assert collect_sorted_rows(built.stored.time) == [
        ("2018-11-11 00:00:00", 0, 11, 45, 11, 2018, 1),
        ("2018-11-12 02:37:38", 2, 12, 46, 11, 2018, 2),
        ("2018-12-31 00:00:00", 0, 31, 1, 12, 2018, 2),
        (None,) * 7,
    ]


def test_report_keeps_only_whole_second_plays_and_fans_out_on_duplicate_keys(built):
    assert [(row.user_id, row.song_id, row.name) for row in built.report] == (
        [("10", "S1", "Alpha")] * 4
        + [("2", "S3", "Beta")] * 2
        + [("2", "S4", "Beta")] * 2
    )
    assert len({row.songplay_id for row in built.report}) == 3


def test_limited_report_matches_first_rows_of_sorted_star_join(spark, odd_dir):
    tables = star.build_star(load_plays(spark, odd_dir), load_catalog(spark, odd_dir))
    sort_columns = ["start_time", "user_id", "song_id", "last_name", "name", "title"]
    for limit in (1, 300):
        assert_tables_equal(
            star.report(tables, limit).select(*sort_columns),
            star.star_join(tables)
            .select(*sort_columns)
            .orderBy(*sort_columns)
            .limit(limit),
        )


def test_catalog_and_log_jobs_match_full_rebuild(spark, inputs, built, tmp_path):
    run = Run(spark, f"{tmp_path}/", "halves")
    load_catalog_files(run, inputs[0])
    assert list_completed_runs(spark, str(tmp_path)) == []
    load_log_files(run, inputs[1], inputs[0])
    for table in STAR_LAYOUTS:
        assert_tables_equal(
            run.read(table).drop("songplay_id"),
            built.run.read(table).drop("songplay_id"),
        )


def test_rerun_overwrites_only_its_own_files(spark, inputs, tmp_path):
    first_run, second_run = (
        rebuild(spark, *inputs, str(tmp_path), run_id).run
        for run_id in ("first", "second")
    )
    mtimes_before = {
        table.name: get_data_file_mtimes(second_run.path(table))
        for table in STAR_LAYOUTS
    }
    assert (
        rebuild(spark, *inputs, f"{tmp_path}/", "first").row_counts
        == EXPECTED_ROW_COUNTS
    )
    assert mtimes_before == {
        table.name: get_data_file_mtimes(second_run.path(table))
        for table in STAR_LAYOUTS
    }
    assert list_completed_runs(spark, str(tmp_path)) == [first_run, second_run]


def test_resumed_rebuild_skips_completed_tables_and_overwrites_partial_output(
    spark, inputs, built, tmp_path
):
    run = Run(spark, str(tmp_path), "stopped")
    load_catalog_files(run, inputs[0])
    mtimes_before = get_data_file_mtimes(tmp_path)
    writer_without_marker = built.stored.time.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet(run.path(TIME), partitionBy=["year", "month"])
    with pytest.raises(FileNotFoundError):
        run.read(TIME)

    resumed = rebuild(spark, *inputs, str(tmp_path), "stopped", resume=True)
    assert (resumed.written, resumed.row_counts) == (
        ["users", "time", "songplays"],
        EXPECTED_ROW_COUNTS,
    )
    mtimes_after = get_data_file_mtimes(tmp_path)
    assert mtimes_before.items() <= mtimes_after.items()
    assert rebuild(spark, *inputs, str(tmp_path), "stopped", resume=True).written == []
    assert get_data_file_mtimes(tmp_path) == mtimes_after


def test_resumed_rebuild_does_not_reparse_json(spark, inputs, built, tmp_path):
    with crash_before_commit("_built"), pytest.raises(InterruptedError):
        rebuild(spark, *inputs, str(tmp_path), "stopped")
    [staging_path] = tmp_path.glob("_parsed_stopped*")
    # The staging folder is not registered for deletion on application exit.
    with pytest.raises(PermissionError):
        Folder(spark, str(staging_path)).remove_temporary()

    with patch.object(
        json_files, "read_texts", side_effect=AssertionError("read again")
    ):
        resumed = rebuild(
            spark.newSession(), *inputs, str(tmp_path), "stopped", resume=True
        )
    assert (built.parsed, resumed.parsed, resumed.written) == (
        ["catalog", "log"],
        [],
        list(EXPECTED_ROW_COUNTS),
    )
    for name, df in built.stored.tables().items():
        assert_tables_equal(
            resumed.stored.tables()[name].drop("songplay_id"), df.drop("songplay_id")
        )


def test_resumed_rebuild_reparses_only_the_failed_input(spark, inputs, tmp_path):
    with pytest.raises(AnalysisException):
        rebuild(spark, inputs[0], str(tmp_path / "mistyped"), str(tmp_path), "stopped")
    resumed = rebuild(spark, *inputs, str(tmp_path), "stopped", resume=True)
    assert (resumed.parsed, resumed.written) == (
        ["log"],
        ["users", "time", "songplays"],
    )
    assert resumed.row_counts == EXPECTED_ROW_COUNTS


def test_rebuild_fails_on_row_count_mismatch(spark, inputs, tmp_path):
    original_note_built = Run.note_built

    def note_built_with_data_loss(run: Run, table, rows: int) -> None:
        if table == TIME:
            Path(min(get_data_file_mtimes(run.path(table)))).unlink()
        original_note_built(run, table, rows)

    with patch.object(Run, "note_built", note_built_with_data_loss):
        with pytest.raises(LostRows, match="wrote .*'time': 4.* hold .*'time': 2"):
            rebuild(spark, *inputs, str(tmp_path), "lossy")
    resumed = rebuild(spark, *inputs, str(tmp_path), "lossy", resume=True)
    assert (resumed.parsed, resumed.written, resumed.row_counts) == (
        [],
        ["time"],
        EXPECTED_ROW_COUNTS,
    )


def test_compact_rebuild_writes_same_songs_partitioned_by_year_only(
    spark, inputs, built, tmp_path
):
    compacted = rebuild(spark, *inputs, str(tmp_path), compact=True)
    assert_tables_equal(compacted.stored.songs, built.stored.songs)
    assert not any(
        "artist_id=" in path for path in get_data_file_mtimes(compacted.run.path(SONGS))
    )


def test_run_id_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError):
        Run(spark, str(tmp_path), "../other")


@pytest.fixture(scope="module")
def sample_run(spark, sample_dir, tmp_path_factory) -> Run:
    run = Run(spark, str(tmp_path_factory.mktemp("sample")), "sample")
    write_star(run, load_plays(spark, sample_dir), load_catalog(spark, sample_dir))
    return run


def read_sort_keys(path: str, columns) -> list[tuple]:
    rows = pq.ParquetFile(path).read(list(columns)).to_pylist()
    return [
        tuple((row[name] is not None, row[name]) for name in columns) for row in rows
    ]


@pytest.mark.parametrize(
    "table", [SONGS, TIME, SONGPLAYS], ids=lambda table: table.name
)
def test_partitioned_tables_are_sorted_within_each_file(sample_run, table):
    for path in get_data_file_mtimes(sample_run.path(table)):
        assert (
            tuple(part.split("=")[0] for part in Path(path).parts[-3:-1])
            == table.partition_by
        )
        keys = read_sort_keys(path, table.order_by)
        assert keys == sorted(keys)


@pytest.mark.parametrize("table", [ARTISTS, USERS], ids=lambda table: table.name)
def test_unpartitioned_tables_are_sorted_across_files(sample_run, table):
    keys = [
        key
        for path in sorted(get_data_file_mtimes(sample_run.path(table)))
        for key in read_sort_keys(path, table.order_by)
    ]
    assert keys and keys == sorted(keys, reverse=table.descending)


def test_songs_layout_is_identical_with_task_and_job_commit(spark, odd_dir, tmp_path):
    (tmp_path / "mounted").mkdir()
    mount_conf = {
        "fs.viewfs.mounttable.songs.link./runs": (tmp_path / "mounted").as_uri()
    }
    with settings(spark, mount_conf):
        roots = str(tmp_path / "local"), "viewfs://songs/runs"
        local_run, viewfs_run = (Run(spark, root, "odd") for root in roots)
        for run in (local_run, viewfs_run, viewfs_run):
            run.write(SONGS, load_catalog(spark, odd_dir))
        assert_tables_equal(viewfs_run.read(SONGS), local_run.read(SONGS))
        assert viewfs_run.built_rows(SONGS) == viewfs_run.read(SONGS).count()

    def get_partition_paths(root: Path) -> set[Path]:
        return {
            Path(file).parent.relative_to(root) for file in get_data_file_mtimes(root)
        }

    assert get_partition_paths(tmp_path / "local") == get_partition_paths(
        tmp_path / "mounted"
    )
    assert not list((tmp_path / "local").rglob(".part-*.crc"))


def test_read_month_prunes_partitions(sample_run):
    assert "(1 paths)" in (
        plan := get_executed_plan(sample_run.read_month(SONGPLAYS, 2024, 12))
    )
    assert "PartitionFilters: [isnotnull(year" in plan
    assert sample_run.read_month(SONGPLAYS, 1999, 1).count() == 0


def test_compaction_preserves_rows_and_retains_old_files(spark, odd_dir, tmp_path):
    run = Run(spark, str(tmp_path), "odd")
    run.write(SONGS, load_catalog(spark, odd_dir))
    expected = run.read(SONGS).toArrow()
    original_file_count = len(get_data_file_mtimes(tmp_path))
    backup_path = compaction.compact_songs(run)
    assert_tables_equal(run.read(SONGS), expected)
    assert (
        len(get_data_file_mtimes(run.path(SONGS)))
        == len(set(expected["year"].to_pylist()))
        < original_file_count
        == len(get_data_file_mtimes(backup_path))
    )


def test_compaction_leaves_table_unchanged_on_row_count_mismatch(
    spark, odd_dir, tmp_path, monkeypatch
):
    run = Run(spark, str(tmp_path), "odd")
    run.write(SONGS, load_catalog(spark, odd_dir))
    mtimes_before = get_data_file_mtimes(tmp_path)
    original_write = compaction.write_table
    monkeypatch.setattr(
        compaction, "write_table", lambda df, *args: original_write(df.limit(3), *args)
    )
    with pytest.raises(RuntimeError, match="holds 3 rows"):
        compaction.compact_songs(run)
    assert get_data_file_mtimes(run.path(SONGS)) == mtimes_before


@pytest.mark.parametrize("moving", ["~retired", "~compacted"])
def test_partially_renamed_table_is_not_treated_as_complete(
    spark, built, tmp_path, moving
):
    run = Run(spark, str(tmp_path), "halfway")
    original_rename = Folder.rename
    run.write(SONGS, built.stored.songs)

    def rename_partially(source: Folder, target: Folder) -> None:
        if Path(source.path).is_file() or moving not in source.path + target.path:
            return original_rename(source, target)
        target.create()
        for name in (
            source.names()[:-2] if moving == "~compacted" else source.names()[-2:]
        ):
            original_rename(source / name, target / name)
        raise InterruptedError("stopped for the test")

    with patch.object(Folder, "rename", rename_partially), pytest.raises(
        InterruptedError
    ):
        compaction.compact_songs(run)
    assert get_data_file_mtimes(run.path(SONGS)) and not run.has(SONGS)


def test_cli_rebuilds_and_queries(spark, inputs, sample_dir, tmp_path, capsys):
    source_args = ["--catalog", inputs[0], "--log", inputs[1]]
    root_args = ["--root", str(tmp_path / "runs")]
    cli.main(["rebuild", *source_args, *root_args, "--run-id", "today"])
    assert "songplays: 5 rows" in capsys.readouterr().out
    cli.main(["compact", *root_args])
    cli.main(["runs", *root_args])
    assert (
        "today songs=5 artists=5 users=4 time=4 songplays=5" in capsys.readouterr().out
    )
    cli.main(
        [
            "sql",
            "SELECT title FROM songs ANTI JOIN songplays USING (song_id)",
            *root_args,
        ]
    )
    assert "Unplayed" in capsys.readouterr().out
    cli.main(["stream", *source_args, "--root", str(tmp_path / "live")])
    assert spark.read.parquet(str(tmp_path / "live" / "songplays")).count() == 5
    cli.main(["queries"])
    assert "top_songs: The hundred most played songs" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "top_songs",
            "--data",
            sample_dir,
            "--output",
            str(tmp_path / "chart"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "chart")).count() == 100
