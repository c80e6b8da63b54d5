"""Compare page funnels and shared account detection with brute-force implementations."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import product

import pytest

from playmart.analytics.accounts import shared_accounts
from playmart.analytics.funnels import page_funnel
from playmart.functions.timeparts import DAY_MS, HOUR_MS, SECOND_MS
from tests.support import make_plays_df, collect_sorted_rows


@pytest.mark.parametrize("pages", ["ABC", "AABA", "C"])
def test_page_funnel_matches_brute_force(spark, pages):
    rng, window_days = random.Random(6), 3
    timestamps = [
        None,
        *(
            half_day * DAY_MS // 2 + offset_ms
            for half_day in range(-8, 24)
            for offset_ms in (0, 1)
        ),
    ]
    users = [None, "", *map(str, range(30))]
    events = [
        {
            "user_id": rng.choice(users),
            "ts": rng.choice(timestamps),
            "page": rng.choice("AABCa"),
        }
        for _ in range(900)
    ]
    visit_times = defaultdict(set)
    step_users = defaultdict(set)
    for event in events:
        if event["user_id"] and event["ts"] is not None:
            visit_times[event["user_id"], event["page"]].add(event["ts"])
    for user, step in product(users, range(1, len(pages) + 1)):
        for sequence in product(*(visit_times[user, page] for page in pages[:step])):
            if (
                list(sequence) == sorted(set(sequence))
                and sequence[-1] - sequence[0] <= window_days * DAY_MS
            ):
                entry_date = date(1970, 1, 1) + timedelta(sequence[0] // DAY_MS)
                step_users[entry_date - timedelta(entry_date.weekday()), step].add(user)

    assert Counter(
        collect_sorted_rows(
            page_funnel(make_plays_df(spark, events), pages, window_days)
        )
    ) == Counter(
        (
            week,
            step,
            page,
            (count := len(step_users[week, step])),
            count / len(step_users[week, 1]),
        )
        for week in {week for week, _ in step_users}
        for step, page in enumerate(pages, 1)
    )


def test_shared_account_overlap_matches_brute_force(spark):
    rng = random.Random(9)
    plays = [
        {
            "user_id": rng.choice([None, "", *map(str, range(25))]),
            "location": rng.choice([None, "", "Oslo", "oslo", "Rome", "Lima"]),
            "ts": rng.randint(-1, 2) * HOUR_MS
            + rng.choice([-60, -30, 0, 30]) * SECOND_MS,
            "length": rng.choice(
                [None, 0.9, 1, 30, 30.9, 60, 60, 3600, 7230, 86_400.5]
            ),
        }
        for _ in range(400)
    ]
    active_locations = defaultdict(lambda: defaultdict(set))
    for play in plays:
        if (
            play["user_id"]
            and play["location"]
            and 1 <= (play["length"] or 0) <= 86_400
        ):
            for second in range(int(play["length"])):
                active_locations[play["user_id"]][play["ts"] // SECOND_MS + second].add(
                    play["location"]
                )
    expected = Counter()
    for user, locations_by_second in active_locations.items():
        if overlap_seconds := [
            second
            for second, locations in locations_by_second.items()
            if len(locations) > 1
        ]:
            first_overlap = datetime(1970, 1, 1) + timedelta(
                seconds=min(overlap_seconds)
            )
            peak_locations = max(map(len, locations_by_second.values()))
            expected[
                user,
                len(locations_by_second) * SECOND_MS,
                len(overlap_seconds) * SECOND_MS,
                first_overlap,
                peak_locations,
            ] += 1

    assert 0 < len(expected) < len(active_locations)
    assert (
        Counter(
            collect_sorted_rows(
                shared_accounts(make_plays_df(spark, plays + plays[:50]))
            )
        )
        == expected
    )
