"""Tests for tables and catalogs made up of many small files. All records are synthetic."""

import io
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, nullif, raise_error, sha2

from playmart.plans.compaction import compact_songs
from playmart.plans.rebuild import load_catalog_files, rebuild
from playmart.schemas import ARTISTS, SONGS
from playmart.session import settings
from playmart.sources.json_files import read_catalog
from playmart.store.parquet import is_write_complete, read_table, write_table
from playmart.store.runs import Run
from tests.support import (
    assert_tables_equal,
    get_data_file_mtimes,
    make_df,
    write_files,
)

NUM_FILES = 300
# Forces one task per file in Spark's file sources, simulating a much larger file count.
MANY_FILES_CONF = {"spark.sql.files.maxPartitionBytes": "1m"}


@contextmanager
def stage_sizes(spark) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with settings(spark, MANY_FILES_CONF):
            yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for job_id in tracker.getJobIdsForGroup(job_group):
        stages = map(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        task_counts.extend(stage.numTasks for stage in stages if stage)


def songs_with_distinct_artists(spark):
    id_str = col("id").cast("string")
    return spark.range(NUM_FILES).select(
        id_str.alias("song_id"),
        id_str.alias("title"),
        id_str.alias("artist_id"),
        (col("id") % 3).alias("year"),
        lit(1.5).alias("duration"),
    )


def test_reading_songs_avoids_one_task_per_partition_dir(spark, tmp_path):
    songs_df = songs_with_distinct_artists(spark)
    path = f"{tmp_path}/songs"
    with stage_sizes(spark) as task_counts:
        assert write_table(songs_df, SONGS, path).rows == NUM_FILES
        assert_tables_equal(read_table(spark, SONGS, path), songs_df)
    assert len(get_data_file_mtimes(path)) == NUM_FILES and max(task_counts) < NUM_FILES


def test_songs_partition_layout_matches_spark_writer(spark, tmp_path):
    artist_ids = [
        None,
        "",
        "007",
        "a/b",
        "a b=c",
        "%41",
        "x+y",
        "..",
        "_x",
        "é\t{*}[?]^'\"#:\\",
    ]
    rows = [
        {"song_id": f"S{(7 * n) % 40:02}", "artist_id": artist_id, "year": year}
        for n, (artist_id, year) in enumerate(
            (a, y) for a in artist_ids for y in (None, 0, 0, -5)
        )
    ]
    songs_df = make_df(spark, SONGS.schema, rows)
    custom_dir = tmp_path / "a b"
    spark_dir = tmp_path / "c"
    # Use tiny Arrow batches so that a partition's rows span multiple batches.
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        write_table(songs_df, SONGS, str(custom_dir))
    songs_df.write.parquet(str(spark_dir), partitionBy=list(SONGS.partition_by))
    expected = songs_df.withColumn("artist_id", nullif("artist_id", lit(""))).toArrow()
    assert_tables_equal(
        spark.read.schema(SONGS.schema)
        .parquet(str(custom_dir))
        .select(*songs_df.columns),
        expected,
    )
    for root in (custom_dir, spark_dir):
        assert_tables_equal(read_table(spark, SONGS, str(root)), expected)
    partition_dirs = [
        {Path(f).parent.relative_to(r) for f in get_data_file_mtimes(r)}
        for r in (custom_dir, spark_dir)
    ]
    assert partition_dirs[0] == partition_dirs[1]
    for path in get_data_file_mtimes(custom_dir):
        song_ids = pq.ParquetFile(path).read()["song_id"].to_pylist()
        assert song_ids == sorted(song_ids)


def test_writing_songs_handles_existing_path_overwrite_and_failure(spark, tmp_path):
    songs_df = songs_with_distinct_artists(spark).filter("song_id < '11'")
    path = f"{tmp_path}/songs"
    write_table(songs_df, SONGS, path)
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(songs_df, SONGS, path)
    write_table(subset_df := songs_df.filter("year = 1"), SONGS, path, "replace")
    assert_tables_equal(read_table(spark, SONGS, path), subset_df)
    with pytest.raises(Exception, match="broken"):
        write_table(
            songs_df.withColumn("title", raise_error("broken")), SONGS, path, "replace"
        )
    assert not is_write_complete(spark, path)


@pytest.mark.parametrize("mounted", [True, False], ids=["mounted", "through Hadoop"])
def test_compaction_avoids_one_task_per_partition_dir(spark, tmp_path, mounted):
    songs_df = songs_with_distinct_artists(spark)
    Run(spark, str(tmp_path), "many").write(SONGS, songs_df)
    with settings(spark, {"fs.viewfs.mounttable.many.link./runs": tmp_path.as_uri()}):
        run = Run(spark, str(tmp_path) if mounted else "viewfs://many/runs", "many")
        with stage_sizes(spark) as task_counts:
            compact_songs(run)
        assert_tables_equal(run.read(SONGS), songs_df)
    # Spark's file listing uses one task per artist within a year, but that is only a third of the directories.
    assert max(task_counts) < NUM_FILES


@pytest.fixture(scope="module")
def catalog_folder(tmp_path_factory) -> Path:
    catalog_dir = tmp_path_factory.mktemp("catalog")
    base_record = {"title": "T", "artist_name": "A", "year": 0}
    files = {
        f"A/{n % 2}/{n % 5}/{n}.json": json.dumps(
            base_record | {"song_id": f"S{n}", "artist_id": n}
        )
        for n in range(NUM_FILES)
    }
    write_files(catalog_dir, files)
    return catalog_dir


def test_rebuild_avoids_one_task_per_file(spark, catalog_folder, tmp_path):
    play = {"page": "NextSong", "userId": "1", "artist": "A", "song": "T", "ts": 1000}
    write_files(tmp_path, {"log/day.json": json.dumps(play)})
    with stage_sizes(spark) as task_counts:
        result = rebuild(
            spark, str(catalog_folder), f"{tmp_path}/log", f"{tmp_path}/runs"
        )
    assert result.row_counts == dict(
        songs=NUM_FILES, artists=NUM_FILES, users=1, time=1, songplays=NUM_FILES
    )
    assert len(result.report) == 20 and max(task_counts) < NUM_FILES


def test_distributed_catalog_listing_matches_spark_listing(spark, tmp_path):
    filenames = [
        "a b+%é.json",
        "_x=1/b.json",
        "_hidden.json",
        ".hidden.json",
        "_tmp/c.json",
        "d.txt",
    ]
    files = {f"in/{name}": json.dumps({"title": name}) for name in filenames}
    files |= {
        "in/1/2/3/4/5/cut.json": '{"title',
        "in/e.json/f.json": "{}",
        "in/empty.json": "",
    }
    write_files(tmp_path, files)
    (tmp_path / "in" / "bytes.json").write_bytes(b'{"title": "\xff"}')
    directory_df, glob_df = (
        read_catalog(spark, f"{tmp_path}/{path}") for path in ("in", "i[n]")
    )
    binary_cols = [
        col(name).cast("string").cast("binary") for name in directory_df.columns
    ]
    assert_tables_equal(directory_df.select(binary_cols), glob_df.select(binary_cols))
    assert directory_df.count() == 5


def test_catalog_job_avoids_one_task_per_file(spark, catalog_folder, tmp_path):
    run = Run(spark, str(tmp_path), "many")
    with stage_sizes(spark) as task_counts:
        load_catalog_files(run, str(catalog_folder))
        rows_per_table = [
            run.read(table).select("artist_id").collect() for table in (SONGS, ARTISTS)
        ]
    assert [sorted(int(row[0]) for row in rows) for rows in rows_per_table] == [
        [*range(NUM_FILES)]
    ] * 2
    assert (
        len(get_data_file_mtimes(run.path(SONGS))) == NUM_FILES
        and max(task_counts) < NUM_FILES
    )


@pytest.mark.parametrize("pattern", ["", "/*/*/*/*.json"], ids=["folder", "pattern"])
def test_read_catalog_avoids_one_task_per_file(spark, catalog_folder, pattern):
    with stage_sizes(spark) as task_counts:
        records = (
            read_catalog(spark, f"{catalog_folder}{pattern}")
            .select("song_id")
            .collect()
        )
    assert sorted(row.song_id for row in records) == sorted(
        f"S{n}" for n in range(NUM_FILES)
    )
    assert max(task_counts) < NUM_FILES


def test_small_files_use_one_io_call_per_read_or_write(spark, tmp_path, monkeypatch):
    songs_df = songs_with_distinct_artists(spark)
    path = f"{tmp_path}/songs"
    open_calls = spark.sparkContext.accumulator(0)
    io_calls = spark.sparkContext.accumulator(0)
    original_map_in_arrow = type(songs_df).mapInArrow

    def instrumented_map_in_arrow(df, func, schema):
        def run_with_io_counters(batches):
            class CountingFileIO(io.FileIO):
                def write(self, content):
                    io_calls.add(1)
                    return super().write(content)

                def read(self, size=-1):
                    io_calls.add(1)
                    return super().read(size)

            def open_file(name, mode="r"):
                open_calls.add(1)
                return pa.PythonFile(CountingFileIO(name, mode), mode[0])

            with patch("pyarrow.OSFile", open_file):
                yield from func(batches)

        return original_map_in_arrow(df, run_with_io_counters, schema)

    monkeypatch.setattr(type(songs_df), "mapInArrow", instrumented_map_in_arrow)
    write_table(songs_df, SONGS, path)
    assert (open_calls.value, io_calls.value) == (NUM_FILES, NUM_FILES)
    assert_tables_equal(read_table(spark, SONGS, path), songs_df)
    assert (open_calls.value, io_calls.value) == (2 * NUM_FILES, 2 * NUM_FILES)


def test_large_file_among_small_files_round_trips(spark, tmp_path):
    title = sha2(col("id").cast("string"), 256)
    large_partition_df = spark.range(50_000).select(
        title, title, lit("many"), lit(0), lit(2.5)
    )
    songs_df = songs_with_distinct_artists(spark).union(large_partition_df)
    path = f"{tmp_path}/songs"
    write_table(songs_df, SONGS, path)
    assert max(get_data_file_mtimes(path).values()) > 32 << 10
    assert_tables_equal(read_table(spark, SONGS, path), songs_df)
