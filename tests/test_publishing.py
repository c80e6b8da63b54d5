"""Tests for table audits and served run selection. Stored files are corrupted deliberately."""

from pathlib import Path

import pytest

from playmart import cli
from playmart.plans.compaction import compact_songs
from playmart.plans.increments import refresh_months
from playmart.plans.publishing import TableAudit, audit_table, publish, get_served_run
from playmart.plans.rebuild import write_star
from playmart.schemas import ARTISTS, SONGPLAYS, SONGS, TIME, USERS
from playmart.store.runs import Run
from tests.support import (
    make_catalog_df,
    get_data_file_mtimes,
    to_epoch_ms,
    make_plays_df,
    make_df,
    crash_during_marker_write,
)


@pytest.fixture
def sources(spark):
    timestamps = [to_epoch_ms("2024-11-01"), to_epoch_ms("2024-12-01"), None]
    plays = make_plays_df(
        spark, [{"artist": "A", "song": "T", "ts": ts} for ts in timestamps]
    )
    return plays, make_catalog_df(
        spark, [{"artist_name": "A", "title": "T", "artist_id": "7"}]
    )


def stored(spark, root: Path, run_id: str, sources) -> Run:
    run = Run(spark, str(root), run_id)
    write_star(run, *sources)
    return run


def duplicate_data_file(folder: str) -> None:
    file = Path(min(get_data_file_mtimes(folder)))
    file.with_name("part-copy.parquet").write_bytes(file.read_bytes())


def test_audit_reports_each_failure_type(spark, tmp_path, sources):
    run = stored(spark, tmp_path, "faulty", sources)
    run.read(SONGS).write.parquet(run.path(ARTISTS), mode="append")
    duplicate_data_file(run.path(SONGPLAYS))
    with crash_during_marker_write(), pytest.raises(InterruptedError):
        run.write(USERS, sources[0])
    run.write(TIME, make_df(spark, TIME.schema, []))
    assert publish(run) == [
        TableAudit("songs", 1, 1, "ok"),
        TableAudit("artists", 1, 2, "wrong_columns"),
        TableAudit("users", None, None, "unfinished"),
        TableAudit("time", 0, 0, "ok"),
        TableAudit("songplays", 3, 4, "wrong_count"),
    ]
    assert get_served_run(spark, str(tmp_path)) is None


def test_serves_latest_run_that_passed_its_last_audit(spark, tmp_path, sources, capsys):
    old_run, new_run = (
        stored(spark, tmp_path, run_id, sources) for run_id in ("2024", "2025")
    )
    root = str(tmp_path)
    mtimes_before = get_data_file_mtimes(tmp_path)
    with pytest.raises(SystemExit, match="no published run"):
        cli.main(["sql", "SELECT 1", "--root", root, "--published"])
    publish(old_run)
    with crash_during_marker_write(), pytest.raises(InterruptedError):
        publish(new_run)
    assert get_served_run(spark, root) == old_run
    cli.main(["publish", "--root", root])
    assert (
        get_served_run(spark, root) == new_run
        and get_data_file_mtimes(tmp_path) == mtimes_before
    )

    new_run.write(USERS, sources[0])
    assert get_served_run(spark, root) == old_run
    cli.main(
        [
            "sql",
            "SELECT 'users: ' || count(*) FROM users",
            "--root",
            root,
            "--published",
        ]
    )
    assert "users: 1" in capsys.readouterr().out

    duplicate_data_file(old_run.path(TIME))
    with pytest.raises(SystemExit, match="failed its audit"):
        cli.main(["publish", "--root", root, "--run-id", "2024"])
    assert get_served_run(spark, root) is None


def test_audit_passes_after_refresh_and_compaction(spark, tmp_path, sources):
    run, (plays, catalog) = stored(spark, tmp_path, "kept", sources), sources
    late_plays = make_plays_df(
        spark, [{"artist": "A", "song": "T", "ts": to_epoch_ms("2024-12-02")}]
    )
    refresh_months(run, late_plays, plays.unionByName(late_plays), catalog)
    compact_songs(run)
    assert audit_table(run, SONGPLAYS) == TableAudit("songplays", 4, 4, "ok")
    assert audit_table(run, SONGS) == TableAudit("songs", 1, 1, "ok")
