"""Compaction of the songs table, which a rebuild splits into a partition per year and artist."""

import uuid

from playmart.folders import Folder
from playmart.schemas import COMPACT_SONGS, SONGS
from playmart.store.parquet import SUCCESS_FILE, read_table, write_table
from playmart.store.runs import Run


def compact_songs(run: Run) -> str:
    """Rewrite the run's songs table partitioned by year, and swap it in for the original.

    The swap happens only after verifying that the row counts match. The original is not deleted:
    it is moved to a backup path, which is returned. ``Run.read`` supports both layouts.
    Neither directory has a success marker while it is being moved, so a partial move is never
    read as the table, and a resumed rebuild rewrites it.
    """
    spark = run.spark
    path = run.path(SONGS)
    attempt_id = uuid.uuid4().hex
    table_dir = Folder(spark, path)
    staging_dir = Folder(spark, f"{path}~compacted-{attempt_id}")
    backup_dir = Folder(spark, f"{path}~retired-{attempt_id}")

    songs_df = run.read(SONGS, gather=True)
    write_table(songs_df, COMPACT_SONGS, staging_dir.path)
    expected_count = songs_df.count()
    actual_count = read_table(spark, COMPACT_SONGS, staging_dir.path).count()
    if actual_count != expected_count:
        raise RuntimeError(
            f"{staging_dir.path} holds {actual_count} rows, not {expected_count}; {path} is unchanged"
        )

    recorded_count = run.built_rows(SONGS)
    for folder in (staging_dir, table_dir):
        (folder / SUCCESS_FILE).rename(folder / "_MOVED")
    table_dir.rename(backup_dir)
    staging_dir.rename(table_dir)
    if recorded_count is not None:
        run.note_built(SONGS, recorded_count)
    table_dir.write(SUCCESS_FILE)
    spark.catalog.refreshByPath(path)
    return backup_dir.path
