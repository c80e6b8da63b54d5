"""Test operators that avoid all-pairs joins and data skew against brute force on random input."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, groupby, pairwise

import pytest
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64

from playmart.analytics import similarity
from playmart.operators import graphs, joins, matching, sequences
from playmart.queries import music
from playmart.session import settings
from tests.support import (
    make_catalog_df,
    read_input_rows,
    make_plays_df,
    collect_sorted_rows,
    make_df,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def pick() -> random.Random:
    return random.Random(11)


@pytest.fixture
def steps(pick) -> list[dict]:
    """Return sorted rows with long runs of one value in some groups and short runs in others."""
    return [
        {
            "group": group,
            "step": step,
            "value": pick.choice("a" * a_weight + "b"),
            "amount": pick.randint(-3, 3),
        }
        for group, a_weight in [("calm", 30), ("hot", 1), ("single", 1)]
        for step in sorted(
            pick.sample(range(-200, 400), 1 if group == "single" else 150)
        )
    ]


@pytest.fixture
def step_table(spark, steps, pick):
    return make_df(
        spark,
        "group string, step long, value string, amount long",
        pick.sample(steps, len(steps)),
    ).repartition(5)


parametrize_bucket_widths = pytest.mark.parametrize("width", [1, 16, 1000])


@parametrize_bucket_widths
def test_lead_finds_next_row_across_buckets(steps, step_table, width):
    result = sequences.with_lead(
        step_table, ["group"], ["step"], floor(col("step") / width), ["step"]
    )
    next_steps = {
        (a["group"], a["step"]): b["step"]
        for a, b in pairwise(steps)
        if a["group"] == b["group"]
    }
    assert Counter(
        collect_sorted_rows(result.select("group", "step", "next.step"))
    ) == Counter(
        (row["group"], row["step"], next_steps.get((row["group"], row["step"])))
        for row in steps
    )


@parametrize_bucket_widths
def test_runs_continue_across_buckets(steps, step_table, width):
    result = sequences.with_run_number(
        step_table, ["group"], ["step"], floor(col("step") / width), "value"
    )
    assert Counter(
        collect_sorted_rows(result.select("group", "step", "run"))
    ) == Counter(
        (group, row["step"], run_number)
        for group, rows in groupby(steps, lambda row: row["group"])
        for run_number, (_, run) in enumerate(
            groupby(rows, lambda row: row["value"]), 1
        )
        for row in run
    )


@parametrize_bucket_widths
def test_running_total_carries_across_buckets(steps, step_table, width):
    hot_rows = [row for row in steps if row["group"] == "hot"]
    result = sequences.with_running_total(
        step_table.filter("group = 'hot'"),
        ["step"],
        floor(col("step") / width),
        "amount",
        "total",
    )
    assert [row.total for row in result.orderBy("step").collect()] == list(
        accumulate(row["amount"] for row in hot_rows)
    )


def test_ranks_continue_across_partitions(spark, steps, step_table):
    with settings(spark, NO_COALESCE_CONF):
        result = sequences.with_rank_in_group(step_table, ["group"], ["step"])
    group_sizes = Counter(row["group"] for row in steps)
    assert Counter(
        collect_sorted_rows(result.select("group", "step", "rank", "size"))
    ) == Counter(
        (group, row["step"], rank, group_sizes[group])
        for group, rows in groupby(steps, lambda row: row["group"])
        for rank, row in enumerate(rows)
    )


def test_duplicate_rows_get_consecutive_indexes(spark, steps, step_table):
    with settings(spark, NO_COALESCE_CONF):
        result = sequences.with_row_index(
            step_table.select("value"), ["value"], "index"
        )
    assert sorted(collect_sorted_rows(result)) == list(
        enumerate(sorted(row["value"] for row in steps))
    )


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        curr_row = [i]
        for j, right_char in enumerate(right, 1):
            curr_row.append(
                min(
                    prev_row[j] + 1,
                    curr_row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
        prev_row = curr_row
    return prev_row[-1]


def brute_force_suggestions(
    plays: list[dict], records: list[dict], max_edits: int
) -> Counter:
    catalog_entries = [
        (r["artist_name"], r["title"], r["song_id"])
        for r in records
        if None not in (r["artist_name"], r["title"])
    ]
    catalog_keys = {(artist, title) for artist, title, _ in catalog_entries}
    expected = Counter()
    for (artist, song), count in Counter(
        (play["artist"], play["song"]) for play in plays
    ).items():
        if None in (artist, song) or (artist, song) in catalog_keys:
            continue
        candidates = [
            (edit_distance(play_text.lower(), catalog_text.lower()), song_id)
            for artist_name, title, song_id in catalog_entries
            for other_field_matches, play_text, catalog_text in [
                (artist.lower() == artist_name.lower(), song, title),
                (song.lower() == title.lower(), artist, artist_name),
            ]
            if other_field_matches and song_id is not None
        ]
        if candidates and min(candidates)[0] <= max_edits:
            expected[artist, song, count, *min(candidates)[::-1]] += 1
    return expected


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_fuzzy_matches_equal_brute_force(spark, pick, max_edits):
    alphabet = "abAé🎵 "

    def generate_word() -> str:
        return "".join(
            pick.choices(alphabet, k=pick.choice([0, 1, 2, 3, 4, 5, 7, 10, 17]))
        )

    def add_typos(text: str) -> str:
        for _ in range(pick.randint(0, 4)):
            position = pick.randint(0, len(text))
            inserted = pick.choice(["", pick.choice(alphabet)])
            num_deleted = pick.randint(0, 1)
            text = text[:position] + inserted + text[position + num_deleted :]
        return text

    artists = [generate_word() for _ in range(40)]
    records = [
        {
            "artist_name": pick.choice(artists),
            "title": generate_word(),
            "song_id": pick.choice([None] + [f"S{n}"] * 9),
        }
        for n in range(150)
    ]
    plays = [{"artist": None, "song": "a"}]
    for record in pick.choices(records, k=1500):
        play = {"artist": record["artist_name"], "song": record["title"]}
        field = pick.choice(list(play))
        plays.append(play | {field: add_typos(play[field])})
    actual = matching.find_fuzzy_matches(
        make_plays_df(spark, plays), make_catalog_df(spark, records), max_edits
    )
    assert Counter(collect_sorted_rows(actual)) == brute_force_suggestions(
        plays, records, max_edits
    )


def test_fuzzy_matches_on_sample_tables(spark, sample_dir):
    plays = [
        event
        for event in read_input_rows(sample_dir, "log_data")
        if event["page"] == "NextSong"
    ]
    records = read_input_rows(sample_dir, "song_data")
    actual = matching.find_fuzzy_matches(
        make_plays_df(spark, plays), make_catalog_df(spark, records)
    )
    assert Counter(collect_sorted_rows(actual)) == brute_force_suggestions(
        plays, records, 2
    )


def test_resolves_songplays_by_closest_duration(spark, pick):
    def generate_duration():
        return pick.choice([None, float("nan")] + [pick.randint(-8, 80) / 4] * 12)

    records = [
        {
            "artist_name": "A",
            "title": pick.choice("xyz"),
            "song_id": f"S{n:02}",
            "duration": generate_duration(),
        }
        for n in range(40)
    ]
    plays = [
        {
            "artist": " a",
            "song": pick.choice("XYZW"),
            "length": generate_duration(),
            "item_in_session": n,
        }
        for n in range(400)
    ]

    def get_expected_song_id(play):
        def sort_key(record):
            durations = (play["length"], record["duration"])
            diff = math.nan if None in durations else abs(durations[0] - durations[1])
            return (math.inf if math.isnan(diff) else diff, record["song_id"])

        candidates = [
            record for record in records if record["title"] == play["song"].lower()
        ]
        return min(candidates, key=sort_key)["song_id"] if candidates else None

    resolved = matching.resolve_songplays(
        make_plays_df(spark, plays), make_catalog_df(spark, records)
    )
    actual = sorted(collect_sorted_rows(resolved.select("item_in_session", "song_id")))
    assert actual == list(enumerate(map(get_expected_song_id, plays)))


@pytest.mark.parametrize(
    "min_sessions, large_session", [(5, 200), (5, 12), (3, 0), (1, 0)]
)
def test_song_cooccurrence_is_exact_for_any_large_session_threshold(
    spark, pick, monkeypatch, min_sessions, large_session
):
    monkeypatch.setattr(joins, "TILE_ROWS", 7)
    songs = [f"S{n:02}" for n in range(60)]
    sessions = [
        set(pick.sample(songs, size))
        for size in [60, 45, 30, 30, 20, 15, 15]
        + [pick.randint(1, 12) for _ in range(40)]
    ]
    plays = [
        {"user_id": str(i % 3), "session_id": i // 3, "artist": "A", "song": song}
        for i, session in enumerate(sessions)
        for song in [*session, min(session)]
    ]
    catalog = make_catalog_df(
        spark, [{"artist_name": "A", "title": song, "song_id": song} for song in songs]
    )
    actual = similarity.songs_played_together(
        make_plays_df(spark, plays), catalog, min_sessions, large_session
    )
    pair_counts = Counter(
        pair for session in sessions for pair in combinations(sorted(session), 2)
    )
    assert {
        (row.song_id_a, row.song_id_b): row.sessions for row in actual.collect()
    } == {pair: count for pair, count in pair_counts.items() if count >= min_sessions}


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8])
def test_similar_listeners_are_exact_when_sets_are_chunked(
    spark, pick, monkeypatch, threshold
):
    monkeypatch.setattr(joins, "TILE_ROWS", 3)
    monkeypatch.setattr(similarity, "LIST_LENGTH", 8)
    artist_pools = [pick.sample(range(150), size) for size in (12, 20, 40, 90)]
    artist_sets = {
        f"u{n}": {
            *pick.sample(
                pool := pick.choice(artist_pools),
                pick.randint(len(pool) // 2, len(pool)),
            ),
            pick.randrange(150),
        }
        for n in range(80)
    }
    plays = [
        {"user_id": user, "artist": str(artist)}
        for user, artists in artist_sets.items()
        for artist in artists
    ]
    actual = similarity.similar_listeners(
        make_plays_df(spark, plays + plays[:50]), threshold
    )
    eligible_users = sorted(
        user for user in artist_sets if len(artist_sets[user]) >= 10
    )
    assert Counter(collect_sorted_rows(actual)) == Counter(
        (a, b, len(artist_sets[a] & artist_sets[b]), jaccard)
        for a, b in combinations(eligible_users, 2)
        if (
            jaccard := len(artist_sets[a] & artist_sets[b])
            / len(artist_sets[a] | artist_sets[b])
        )
        >= threshold
    )


def _find_similar_with_lsh(spark, artist_sets):
    plays = [
        {"user_id": user, "artist": str(artist)}
        for user in artist_sets
        for artist in artist_sets[user]
    ]
    return similarity.similar_listeners(
        make_plays_df(spark, plays), miss_probability=1e-3
    )


def test_lsh_finds_listeners_at_similarity_threshold(spark):
    artist_sets = {
        f"u{pair}{side}": range(20 * pair + start, 20 * pair + start + 15)
        for pair in range(300)
        for side, start in (("a", 0), ("b", 5))
    }
    actual = collect_sorted_rows(_find_similar_with_lsh(spark, artist_sets))
    assert set(actual) <= {(f"u{pair}a", f"u{pair}b", 10, 0.5) for pair in range(300)}
    assert len(actual) == len(set(actual)) >= 297


def test_lsh_pairs_all_listeners_with_identical_sets(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 3)
    artist_sets = {f"u{n:02}": range(n % 2, 12) for n in range(20)} | {
        "other": range(50, 62)
    }
    actual = _find_similar_with_lsh(spark, artist_sets)
    assert Counter(collect_sorted_rows(actual)) == Counter(
        (a, b, num_shared, num_shared / max(len(artist_sets[a]), len(artist_sets[b])))
        for a, b in combinations(sorted(artist_sets), 2)
        if (num_shared := len({*artist_sets[a]} & {*artist_sets[b]}))
    )


def test_lsh_candidate_count_grows_subquadratically(spark):
    def count_candidates(num_listeners: int) -> int:
        user_artists = spark.range(20 * num_listeners).select(
            (col("id") % num_listeners).alias("user_id"),
            pmod(xxhash64("id"), lit(300)).alias("artist"),
            lit(20).alias("size"),
        )
        candidates = similarity._find_lsh_candidates(
            user_artists, *similarity._choose_lsh_params(num_listeners, 0.5, 1e-3)
        )
        return similarity._filter_candidate_pairs(candidates, 0.5).count()

    assert count_candidates(5_000) < 20 * count_candidates(500)


def test_connected_components_with_long_chains_and_hubs(spark, pick):
    nodes = pick.sample([f"n{n:03}" for n in range(400)], 400)
    chain_nodes = nodes[:200]
    star_nodes = nodes[200:300]
    sparse_nodes = nodes[300:]
    edges = [
        *pairwise(chain_nodes),
        *((star_nodes[0], spoke) for spoke in star_nodes),
        *(pick.sample(sparse_nodes, 2) for _ in range(60)),
    ]
    roots = {node: node for node in nodes}
    for _ in nodes:
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    actual = graphs.connected_components(
        make_df(
            spark,
            "node string, other string",
            [{"node": a, "other": b} for a, b in edges],
        )
    )
    assert Counter(collect_sorted_rows(actual)) == Counter(
        (node, root) for node, root in roots.items() if node != root
    )


def test_artist_pagerank_matches_reference_implementation(spark, any_dir, monkeypatch):
    monkeypatch.setattr(graphs, "HUB_EDGES", 8)
    required_columns = ("user_id", "session_id", "ts", "artist", "song")
    plays = {
        (
            event["user_id"],
            event["session_id"],
            event["ts"],
            -1 if event["item_in_session"] is None else event["item_in_session"],
        )
        + (event["artist"], event["song"])
        for event in read_input_rows(any_dir, "log_data")
        if event["page"] == "NextSong"
        and event["user_id"]
        and all(event[name] is not None for name in required_columns)
    }
    edges = defaultdict(Counter)
    for prev_play, next_play in pairwise(sorted(plays)):
        if prev_play[:2] == next_play[:2] and prev_play[4] != next_play[4]:
            edges[prev_play[4]][next_play[4]] += 1
    artists = {play[4] for play in plays}
    scores = {artist: 1 / len(artists) for artist in artists}
    for _ in range(20):
        dangling_mass = sum(
            score for artist, score in scores.items() if artist not in edges
        )
        contributions = {artist: dangling_mass / len(artists) for artist in artists}
        for artist, targets in edges.items():
            for target, weight in targets.items():
                contributions[target] += scores[artist] * weight / targets.total()
        scores = {
            artist: 0.15 / len(artists) + 0.85 * mass
            for artist, mass in contributions.items()
        }
    assert dict(music.artist_flow_rank(spark, any_dir).collect()) == pytest.approx(
        scores, rel=1e-9
    )
