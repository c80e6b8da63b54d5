"""Small synthetic input tables with edge cases: nulls, ties, duplicates and invalid values."""

import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from playmart.schemas import (
    CATALOG_SCHEMA,
    DELIVERY_SCHEMA,
    ERASURE_SCHEMA,
    EVENT_JSON_NAMES,
    FEED_SCHEMA,
    LOG_SCHEMA,
    RAW_FILE_SCHEMA,
    RAW_LINE_SCHEMA,
)

SCHEMAS = {
    "log_data": LOG_SCHEMA,
    "song_data": CATALOG_SCHEMA,
    "song_updates": DELIVERY_SCHEMA,
    "log_lines": RAW_LINE_SCHEMA,
    "song_files": RAW_FILE_SCHEMA,
    "log_feed": FEED_SCHEMA,
    "erasure_requests": ERASURE_SCHEMA,
}

NAN, INF = float("nan"), float("inf")
ARTISTS = ["Alba", "ALBA", " alba ", "Bo  Bo", "bo bo", "Čeněk", "D/E=F", "", None] + [
    f"Act {n}" for n in range(12)
]
TITLES = ["One", "one", "Onne", "Two 🎵", "Two", "a", "", None]
# Timestamps near both US daylight saving transitions, a month boundary and a year boundary.
EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 11, 3, 5, 30),
    datetime(2024, 11, 3, 6, 30),
    datetime(2024, 11, 3, 2, 30),
    datetime(2024, 11, 30, 23, 30),
    datetime(2024, 12, 29, 23, 30),
    datetime(2024, 12, 31, 23, 30),
    datetime(2025, 1, 2, 12, 0),
    datetime(2025, 3, 9, 2, 0),
]
# Inputs that are deliberately blank or not a single valid JSON object.
MALFORMED_JSON_TEXTS = [
    "",
    "  ",
    '{"page":"NextSong","ts":17',
    '{"page","NextSong"}',
    "gateway error",
    "[1]",
    "null",
    '{"a":1} x',
]


def write_table(folder: Path, name: str, rows: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name])),
        folder / f"{name}.parquet",
    )


def write_empty_tables(folder: Path) -> str:
    for name in SCHEMAS:
        write_table(folder, name, [])
    return str(folder)


def _random_catalog_record(rng: random.Random) -> dict:
    return {
        "song_id": rng.choice([None, ""] + [f"S{n}" for n in range(60)]),
        "title": rng.choice(TITLES),
        "duration": rng.choice(
            [None, NAN, INF, -3.0, 0.0, 99.5, 100.0, 100.25, 101.0, 250.0]
        ),
        "year": rng.choice([None, 0, -5, 1999, 2000]),
        "num_songs": 1,
        "artist_id": rng.choice(
            [None, "", "007", "7", "a/b c=d", "%41"] + [f"A{n}" for n in range(24)]
        ),
        "artist_name": rng.choice(ARTISTS),
        "artist_location": rng.choice([None, "", "Oslo", "Ås"]),
        "artist_latitude": rng.choice([None, NAN, -0.1, -5.0, 90.0, 91.0, 12.3]),
        "artist_longitude": rng.choice([None, -180.0, 0.0, 180.5, 44.9]),
    }


def _random_event(rng: random.Random) -> dict:
    event_time = rng.choice(EDGE_CASE_TIMESTAMPS) + timedelta(
        minutes=rng.choice([0, 0, 1, 2, 30, 60, 61, 95])
    )
    ts = int(event_time.replace(tzinfo=timezone.utc).timestamp()) * 1000 + rng.choice(
        [0, 0, 1, 999]
    )
    return {
        # Skew the data: one user accounts for about a third of the rows.
        "user_id": rng.choice(["7"] * 4 + [None, "", "10", "2", "é", "Z", "20", "21"]),
        "session_id": rng.choice([None, 1, 1, 2, 3]),
        "item_in_session": rng.choice([None, 0, 1, 2, 5]),
        "ts": None if rng.random() < 0.04 else ts,
        "page": rng.choice(
            ["NextSong"] * 14 + ["nextsong", "NextSong ", "Home", "Upgrade", None]
        ),
        "artist": rng.choice(ARTISTS),
        "song": rng.choice(TITLES),
        "length": rng.choice(
            [None, NAN, INF, -1.0, 0.0, 0.5, 60.0, 99.75, 100.5, 120.0, 3600.9, 1e6]
        ),
        "level": rng.choice(["free"] * 5 + ["paid"] * 3 + ["Paid", None]),
        "first_name": rng.choice(["Ann"] * 8 + [None]),
        "last_name": rng.choice(["Ng"] * 8 + ["Öz", None]),
        "gender": "F",
        "registration": rng.choice(["1.5e+12", "1500000000000", None]),
        "location": rng.choice([None, "", "Oslo", "oslo"]),
        "user_agent": rng.choice(
            [None, "", "App/12.1 (x/9)", "App/012", "App/x1", "plain", "/5"]
        ),
        "auth": "Logged In",
        "method": "PUT",
        "status": 200,
        "file_date": event_time.date()
        + timedelta(days=rng.choice([-1, 0, 0, 0, 3, 4, 20])),
    }


def _to_json(rng: random.Random, row: dict, numeric_field: str) -> str:
    if rng.random() < 0.1:
        return rng.choice(MALFORMED_JSON_TEXTS)
    fields = {
        name: value
        for name, value in row.items()
        if not isinstance(value, date) and value not in (NAN, INF)
    }
    if rng.random() < 0.1:
        fields[numeric_field] = rng.choice(["", "12", 1.5, True, [1]])
    if fields.get("user_id") == "10" and rng.random() < 0.5:
        fields["user_id"] = 10
    payload = {
        EVENT_JSON_NAMES.get(name, name): value for name, value in fields.items()
    }
    return json.dumps(
        payload | {"extra": {"kept": False}}, ensure_ascii=rng.random() < 0.5
    )


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(7)
    catalog = [_random_catalog_record(rng) for _ in range(110)]
    catalog += catalog[:6]
    deliveries = [
        _random_catalog_record(rng)
        | {
            "delivered_at": (
                rng.choice(EDGE_CASE_TIMESTAMPS) + timedelta(days=rng.choice([0, 7]))
            ).replace(tzinfo=timezone.utc)
        }
        for _ in range(80)
    ]
    deliveries += deliveries[:4] + [
        catalog[0] | {"delivered_at": deliveries[0]["delivered_at"]}
    ]
    events = [_random_event(rng) for _ in range(1500)]
    events += events[:40] + [
        event | {"file_date": event["file_date"] + timedelta(days=45)}
        for event in events[20:60]
    ]
    log_lines = [
        {
            "file_path": f"log_data/{event['file_date']:%Y/%m/%Y-%m-%d}-events.json",
            "line_no": line_no,
            "raw_json": _to_json(rng, event, "ts"),
        }
        for line_no, event in enumerate(events[:500] + events[:10], 1)
    ]
    song_files = [
        {
            "file_path": f"song_data/A/B/{i % 3}/TR {i}+%.json",
            "raw_json": _to_json(rng, record, "year"),
        }
        for i, record in enumerate(catalog)
    ]
    erasure_requests = [
        {"request_id": request_id, "user_id": user_id}
        for request_id, user_id in enumerate(
            ["7", "7", "é", None, "", " 2", "z", "nobody"]
        )
    ]
    for name, rows in zip(
        SCHEMAS,
        (events, catalog, deliveries, log_lines, song_files, events, erasure_requests),
    ):
        write_table(folder, name, rows)
    return str(folder)
