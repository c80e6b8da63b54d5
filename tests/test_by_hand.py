"""Small test cases with synthetic records and hand-computed expected results."""

import json

from playmart.analytics import feedback, royalties
from playmart.functions.timeparts import HOUR_MS
from playmart.operators.sequences import global_sort
from playmart.plans.rebuild import rebuild
from playmart.schemas import BIGINT, SONGPLAYS, TableLayout, schema_of
from playmart.sources.json_files import read_catalog, stream_log
from playmart.store.appended import AppendTable
from playmart.streaming.activity import ActivityLoadJob
from tests.support import (
    make_catalog_df,
    make_plays_df,
    collect_sorted_rows,
    make_df,
    write_files,
)


def test_facts_sort_lexicographically_by_user_id(spark):
    plays_df = make_plays_df(
        spark, [{"user_id": user_id} for user_id in ("2", None, "10")]
    )
    sorted_df = global_sort(plays_df, SONGPLAYS.sort_key())
    assert [row.user_id for row in sorted_df.collect()] == [None, "10", "2"]


def test_royalties_allocate_cents_by_largest_remainder_with_nulls_last(spark):
    songs = ["a", "b", "b", "b", "c", "lost"]
    plays = [{"artist": "A", "song": song, "ts": ts} for ts, song in enumerate(songs)]
    records = [("a", "1"), ("b", "2"), ("b", "9"), ("c", None), ("c", "3")]
    catalog = [
        {"artist_name": "A", "title": title, "artist_id": artist_id}
        for title, artist_id in records
    ]
    royalties_df = royalties.statement(
        make_plays_df(spark, plays + plays[:1]), make_catalog_df(spark, catalog), 10
    )
    assert {row.artist_id: row.cents for row in royalties_df.collect()} == {
        "1": 2,
        "2": 5,
        "3": 2,
        None: 1,
    }


def test_feedback_is_attributed_to_preceding_play_in_session(spark):
    events = [
        (0, "Thumbs Up", None),
        (1, "Thumbs Up", None),
        (1, "NextSong", "a"),
        (4, "Add to Playlist", None),
        (4, "Add to Playlist", None),
        (9, "Thumbs Up", None),
        (10, "NextSong", None),
        (11, "Thumbs Up", None),
        (12, "NextSong", "a"),
    ]
    base_event = {"user_id": "u", "session_id": 1, "artist": "A"}
    rows = [
        base_event | {"ts": hour * HOUR_MS, "page": page, "song": song}
        for hour, page, song in events
    ]
    rows.append(base_event | {"ts": 13 * HOUR_MS, "page": "Thumbs Up", "session_id": 2})
    assert collect_sorted_rows(feedback.song_feedback(make_plays_df(spark, rows))) == [
        ("A", "a", 2, 2, 1, 1, 0.5)
    ]


def test_rebuild_and_stream_keep_rows_with_out_of_range_timestamps(spark, tmp_path):
    play = {"page": "NextSong", "artist": "A", "song": "T", "userId": "1"}
    lines = [
        json.dumps(play | {"ts": ts})
        for ts in (0, 1_700_000_000_000_000_000, -(2**63), None)
    ]
    song_record = {"artist_name": "A", "title": "T", "song_id": "S", "artist_id": "R"}
    write_files(
        tmp_path,
        {"log/day.json": "\n".join(lines), "songs/S.json": json.dumps(song_record)},
    )
    log_dir = str(tmp_path / "log")
    songs_dir = str(tmp_path / "songs")
    stored = rebuild(spark, songs_dir, log_dir, str(tmp_path / "runs")).stored
    job = ActivityLoadJob(
        spark, str(tmp_path / "stream"), read_catalog(spark, songs_dir)
    )
    job.catch_up(stream_log(spark, log_dir))
    for facts_df, time_df in [
        (stored.songplays, stored.time),
        (job.read(), job.time.read()),
    ]:
        assert collect_sorted_rows(facts_df.select("year")) == [
            (1970,),
            (None,),
            (None,),
            (None,),
        ]
        assert collect_sorted_rows(time_df.select("year")) == [(1970,), (None,)]


def test_read_partitions_scans_only_loads_with_matching_partitions(spark, tmp_path):
    layout = TableLayout(
        "rows", schema_of(load_number=BIGINT, day=BIGINT), partition_by=("day",)
    )
    table = AppendTable(spark, str(tmp_path), layout)
    for load_number, day in enumerate([1, 2, None, 2, 3]):
        load_df = make_df(
            spark, layout.schema, [{"load_number": load_number, "day": day}]
        )
        table.append(str(load_number), load_df)
    pruned_df = table.read_partitions([(2,), (None,), (7,)])
    assert collect_sorted_rows(pruned_df) == [(1, 2), (2, None), (3, 2)]
    assert len(pruned_df.inputFiles()) == 3
