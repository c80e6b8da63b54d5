"""Compare each streaming job with a reference computation over the full input.

Rows arrive out of order in three batches, each processed by a new job instance. The first
attempt at the second batch crashes before committing, to exercise recovery.
"""

import json
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from playmart.functions.timeparts import DAY_MS, HOUR_MS, MINUTE_MS
from playmart.operators import dimensions, facts
from playmart.schemas import DELIVERY_SCHEMA, LOG_SCHEMA
from playmart.sources.json_files import read_log, stream_log
from playmart.sources.tables import load_catalog, load_plays
from playmart.streaming.activity import ActivityLoadJob
from playmart.streaming.distinct_plays import PLAY_DEDUP_KEY, DeduplicatePlaysJob
from playmart.streaming.hourly import HourlyPlaysJob
from playmart.streaming.late_matches import LateCatalogMatchJob, union_plays_and_updates
from playmart.streaming.sittings import SessionizationJob
from playmart.streaming.trending import TrendingSongsJob
from playmart.streaming.users import LatestUsersJob
from tests.support import (
    assert_tables_equal,
    assert_unique_ids,
    read_input_rows,
    collect_sorted_rows,
    crash_before_commit,
    make_df,
    write_files,
)

NUM_BATCHES = 3


def from_epoch_ms(ts: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(milliseconds=ts)


def split_into_batches(rows: list) -> list[list]:
    shuffled = random.Random(1).sample(rows, len(rows))
    return [shuffled[batch_index::NUM_BATCHES] for batch_index in range(NUM_BATCHES)]


def feed(job_factory, write_batch, dies_at: str):
    for batch_index in range(NUM_BATCHES):
        stream_df = write_batch(batch_index)
        if batch_index == 1:
            with crash_before_commit(dies_at), pytest.raises(
                StreamingQueryException, match="stopped for the test"
            ):
                job_factory().catch_up(stream_df)
        job_factory().catch_up(stream_df)
    job_factory().catch_up(stream_df)
    return job_factory()


def make_batch_writer(spark, landing_dir, schema, rows):
    batches = split_into_batches(rows)

    def write_batch(batch_index: int):
        make_df(spark, schema, batches[batch_index]).write.parquet(
            str(landing_dir), mode="append"
        )
        return spark.readStream.schema(schema).parquet(str(landing_dir))

    return write_batch


@pytest.fixture
def land_log(spark, odd_dir, tmp_path):
    return make_batch_writer(
        spark, tmp_path / "landing", LOG_SCHEMA, read_input_rows(odd_dir, "log_data")
    )


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture(scope="module")
def plays(odd_dir) -> list[dict]:
    return [
        event
        for event in read_input_rows(odd_dir, "log_data")
        if event["page"] == "NextSong"
    ]


@pytest.fixture(scope="module")
def timed_plays(plays) -> list[dict]:
    return [play for play in plays if play["ts"] is not None]


def matches(play: dict, records: list[dict]) -> list[dict]:
    join_key = (play["artist"], play["song"])
    return (
        []
        if None in join_key
        else [
            record
            for record in records
            if (record["artist_name"], record["title"]) == join_key
        ]
    )


def test_latest_users(spark, odd_dir, plays, land_log, folder):
    users_df = feed(
        lambda: LatestUsersJob(spark, folder), land_log, "users/_loads"
    ).read()
    assert_tables_equal(
        users_df.drop("plays"), dimensions.dedupe_users(load_plays(spark, odd_dir))
    )
    assert dict(users_df.select("user_id", "plays").collect()) == Counter(
        play["user_id"] for play in plays if play["user_id"] is not None
    )


def test_deduplicates_plays(spark, plays, land_log, folder):
    deduplicated_df = feed(
        lambda: DeduplicatePlaysJob(spark, folder), land_log, "plays/_loads"
    ).read()
    assert Counter(collect_sorted_rows(deduplicated_df)) == Counter(
        {tuple(play[name] for name in PLAY_DEDUP_KEY) for play in plays}
    )


def test_hourly_plays(spark, timed_plays, land_log, folder):
    job = feed(
        lambda: HourlyPlaysJob(spark, folder), land_log, "hourly_plays/_versions"
    )
    counts = defaultdict(lambda: [0, 0])
    for play in timed_plays:
        is_late = (play["file_date"] - from_epoch_ms(play["ts"]).date()).days > 3
        counts[from_epoch_ms(play["ts"] // HOUR_MS * HOUR_MS), play["level"]][
            is_late
        ] += 1
    assert Counter(collect_sorted_rows(job.read())) == Counter(
        (*key, *count) for key, count in counts.items()
    )
    assert (
        job.late_plays.read().count()
        == sum(late_count for _, late_count in counts.values())
        > 0
    )


def test_trending_songs(spark, odd_dir, timed_plays, land_log, folder):
    chart_df = feed(
        lambda: TrendingSongsJob(spark, folder, load_catalog(spark, odd_dir)),
        land_log,
        "chart/_versions",
    ).read()
    catalog_records = read_input_rows(odd_dir, "song_data")
    slide_ms = 6 * HOUR_MS
    counts_by_window = defaultdict(Counter)
    for play in timed_plays:
        for window_offset in range(4):
            song_ids = (
                record["song_id"]
                for record in matches(play, catalog_records)
                if record["song_id"] is not None
            )
            counts_by_window[
                (play["ts"] // slide_ms - window_offset) * slide_ms
            ].update(song_ids)
    assert Counter(collect_sorted_rows(chart_df)) == Counter(
        (
            from_epoch_ms(window_start),
            from_epoch_ms(window_start + DAY_MS),
            rank,
            *entry,
        )
        for window_start, song_counts in counts_by_window.items()
        for rank, entry in enumerate(
            sorted(song_counts.items(), key=lambda entry: (-entry[1], entry[0]))[:10], 1
        )
    )


def compute_expected_sessions(plays: list[dict]) -> Counter:
    sessions = []
    for user_id, ts in sorted(
        (play["user_id"], play["ts"]) for play in plays if play["user_id"]
    ):
        if (
            sessions
            and sessions[-1][0] == user_id
            and ts - sessions[-1][2] <= 30 * MINUTE_MS
        ):
            sessions[-1][2:] = ts, sessions[-1][3] + 1
        else:
            sessions.append([user_id, ts, ts, 1])
    return Counter(
        (user_id, from_epoch_ms(start_ts), from_epoch_ms(end_ts), count)
        for user_id, start_ts, end_ts, count in sessions
    )


def test_sessionization(spark, timed_plays, land_log, folder):
    sessions_df = feed(
        lambda: SessionizationJob(spark, folder), land_log, "sittings/_versions"
    ).read()
    assert Counter(collect_sorted_rows(sessions_df)) == compute_expected_sessions(
        timed_plays
    )


def test_late_play_merges_sessions_across_week_partitions(spark, tmp_path, folder):
    week_boundary_ms = 2800 * 7 * DAY_MS
    gap_ms = 30 * MINUTE_MS
    batches = [
        [
            week_boundary_ms - gap_ms,
            week_boundary_ms + gap_ms,
            week_boundary_ms + 2 * gap_ms + 1,
        ],
        [],
        [week_boundary_ms],
    ]
    ingested_plays = []
    for batch in batches:
        ingested_plays += (
            rows := [{"page": "NextSong", "user_id": "a", "ts": ts} for ts in batch]
        )
        make_df(spark, LOG_SCHEMA, rows).write.parquet(
            str(tmp_path / "landing"), mode="append"
        )
        job = SessionizationJob(spark, folder)
        job.catch_up(
            spark.readStream.schema(LOG_SCHEMA).parquet(str(tmp_path / "landing"))
        )
        assert Counter(collect_sorted_rows(job.read())) == compute_expected_sessions(
            ingested_plays
        )
    assert sorted(row.plays for row in job.read().collect()) == [1, 3]


@pytest.mark.parametrize("dies_at", ["matches/_loads", "deliveries/_loads"])
def test_late_catalog_match(
    spark, odd_dir, timed_plays, land_log, tmp_path, folder, dies_at
):
    catalog_records = read_input_rows(odd_dir, "song_data")
    updates = read_input_rows(odd_dir, "song_updates")
    write_update_batch = make_batch_writer(
        spark, tmp_path / "deliveries", DELIVERY_SCHEMA, updates
    )
    job = feed(
        lambda: LateCatalogMatchJob(spark, folder, load_catalog(spark, odd_dir)),
        lambda batch_index: union_plays_and_updates(
            land_log(batch_index), write_update_batch(batch_index)
        ),
        dies_at,
    )
    expected = Counter(
        (
            from_epoch_ms(play["ts"]),
            play["user_id"],
            play["session_id"],
            update["song_id"],
            update["artist_id"],
            delivered_at,
        )
        for play in timed_plays
        if not matches(play, catalog_records)
        for update in matches(play, updates)
        if from_epoch_ms(play["ts"])
        <= (delivered_at := update["delivered_at"].replace(tzinfo=None))
        <= from_epoch_ms(play["ts"] + 7 * DAY_MS)
    )
    assert expected and Counter(collect_sorted_rows(job.read())) == expected


def test_activity_load_matches_full_rebuild(spark, odd_dir, tmp_path, folder):
    batches = split_into_batches(
        [line["raw_json"] for line in read_input_rows(odd_dir, "log_lines")]
    )
    batches[2].append(json.dumps({"page": "NextSong", "userId": "new", "ts": 0}))
    catalog_df = load_catalog(spark, odd_dir)
    log_dir = tmp_path / "log_data"

    def write_batch(batch_index: int):
        write_files(
            log_dir,
            {f"2024/{batch_index}/events.json": "\n".join(batches[batch_index])},
        )
        return stream_log(spark, f"{log_dir}/*/*/*.json")

    job = feed(
        lambda: ActivityLoadJob(spark, folder, catalog_df), write_batch, "users/_loads"
    )
    all_plays_df = facts.plays(read_log(spark, str(log_dir)))
    assert_tables_equal(
        job.read().drop("songplay_id"), facts.songplays(all_plays_df, catalog_df)
    )
    assert_unique_ids(job.read())
    assert_tables_equal(job.users.read(), dimensions.users(all_plays_df))
    assert_tables_equal(job.time.read(), dimensions.time(all_plays_df))
