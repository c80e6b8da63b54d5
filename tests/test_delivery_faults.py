"""Tests that delivery faults injected into a synthetic feed are detected and classified."""

from datetime import date, timedelta

from playmart.functions.timeparts import HOUR_MS
from playmart.operators import log_checks
from playmart.schemas import FEED_SCHEMA
from tests.support import to_epoch_ms, collect_sorted_rows, make_df

FIRST_DAY = date(2024, 11, 1)


def make_daily_events(
    day_offset: int, hours: range = range(24), sessions: int = 6, delay: int = 0
) -> list[dict]:
    day_start_ms = to_epoch_ms(str(FIRST_DAY + timedelta(day_offset)))
    file_date = FIRST_DAY + timedelta(day_offset + delay)
    return [
        {
            "session_id": session_id,
            "ts": day_start_ms + hour * HOUR_MS,
            "file_date": file_date,
        }
        for hour in hours
        for session_id in range(sessions)
    ]


def test_daily_file_audit_classifies_each_delivery_fault(spark):
    rows = [
        *make_daily_events(0),
        *make_daily_events(2) * 2,
        *make_daily_events(3, range(9)),
        *make_daily_events(2, range(22, 24), delay=1),
        *make_daily_events(4, range(21), sessions=90),
        *make_daily_events(5, range(9), sessions=1),
        *make_daily_events(0, delay=6),
    ]
    audit_df = log_checks.audit_daily_files(make_df(spark, FEED_SCHEMA, rows)).orderBy(
        "file_date"
    )
    assert [tuple(row)[1:] for row in audit_df.collect()] == [
        (144, 144, 0, 23, "ok"),
        (0, 0, 0, None, "missing"),
        (288, 144, 144, 23, "doubled"),
        (66, 66, 0, 8, "cut_short"),
        (1890, 1890, 0, 20, "ok"),
        (9, 9, 0, 8, "ok"),
        (144, 144, 0, None, "late_only"),
    ]


def test_finds_missing_ranges_across_session_buckets(spark, monkeypatch):
    monkeypatch.setattr(log_checks, "SESSION_BUCKET_ITEMS", 4)
    gaps = [(0, 1), (4, 4), (7, 8), (11, 29), (31, 31)]
    items = [
        item
        for item in range(40)
        if not any(first <= item <= last for first, last in gaps)
    ]
    rows = [
        {"session_id": 1, "item_in_session": item}
        for item in [*items, *items[:3], -1, None]
    ]
    rows += [
        {"session_id": 2, "item_in_session": 0},
        {"session_id": None, "item_in_session": 9},
    ]
    missing_ranges_df = log_checks.find_missing_ranges(
        make_df(spark, FEED_SCHEMA, rows)
    )
    assert sorted(
        collect_sorted_rows(missing_ranges_df.drop("sent_after", "sent_before"))
    ) == [(1, first, last, last - first + 1) for first, last in gaps]
