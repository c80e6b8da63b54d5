"""Compare sketch estimates with exact counts and evaluate models on holdout data."""

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, floor, lit, sqrt, when

from playmart.analytics import sketches
from playmart.functions.timeparts import DAY_MS, HOUR_MS
from playmart.models import communities, forecast, propensity, recommendations, segments
from playmart.queries import estimates
from playmart.queries.definitions import load_sql_definition
from playmart.sources.tables import load_catalog, load_log, load_plays
from tests.support import (
    assert_tables_equal,
    make_catalog_df,
    read_input_rows,
    make_plays_df,
    collect_sorted_rows,
    run_sql,
)


def read_timestamped_plays(data_dir: str) -> pd.DataFrame:
    plays = run_sql(data_dir, load_sql_definition("plays")).to_pandas()
    return plays.dropna(subset="ts").astype({"ts": "int64"})


def read_user_plays(data_dir: str) -> pd.DataFrame:
    plays = read_timestamped_plays(data_dir)
    return plays[plays.user_id.fillna("") != ""]


def read_user_facts(data_dir: str) -> pd.DataFrame:
    catalog = pd.DataFrame(read_input_rows(data_dir, "song_data"))
    catalog = catalog.dropna(subset=["artist_name", "title", "song_id"])
    return read_user_plays(data_dir).merge(
        catalog, left_on=["artist", "song"], right_on=["artist_name", "title"]
    )


def get_holdout_start_ms(timestamps: pd.Series, holdout_days: int) -> int:
    return (int(timestamps.max()) // DAY_MS - holdout_days + 1) * DAY_MS


def auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def test_artist_audience_estimate_is_exact_at_low_cardinality(spark, any_dir):
    exact = run_sql(any_dir, load_sql_definition("artist_audience"))
    assert_tables_equal(estimates.approx_artist_listeners(spark, any_dir), exact)


def test_reach_estimate_is_exact_at_low_cardinality(spark, any_dir):
    exact = run_sql(any_dir, load_sql_definition("reach_by_period"))
    assert_tables_equal(estimates.approx_reach_rollup(spark, any_dir), exact)


def test_high_cardinality_reach_is_within_tolerance_and_ignores_duplicates_and_partitioning(
    spark,
):
    row_id = col("id")
    plays_df = spark.range(600_000).select(
        (row_id % 250_000).cast("string").alias("user_id"),
        (row_id % 3 * DAY_MS).alias("ts"),
        lit("A").alias("artist"),
        (row_id % 70_001).cast("string").alias("song"),
    )
    reach_df, reach_with_duplicates_df = (
        sketches.reach_by_period(sketches.build_daily_reach_sketches(df))
        for df in (plays_df, plays_df.union(plays_df).repartition(3))
    )
    overall = reach_df.where("grain = 'all'").first()
    assert (overall.listeners, overall.songs) == pytest.approx(
        (250_000, 70_001), rel=0.03
    )
    assert collect_sorted_rows(reach_df.drop("plays")) == collect_sorted_rows(
        reach_with_duplicates_df.drop("plays")
    )


def test_percentile_rank_error_is_within_tolerance(spark, any_dir):
    exact = collect_sorted_rows(run_sql(any_dir, load_sql_definition("play_lengths")))
    lengths_by_group = {row[:3]: np.array(row[3]) for row in exact}
    rows = estimates.approx_play_length_quantiles(spark, any_dir).collect()
    assert Counter(row[:4] for row in rows) == Counter(
        (*key, p) for key in lengths_by_group for p in (10, 50, 90, 99)
    )
    for row in rows:
        lengths = lengths_by_group[row[:3]]
        assert row.plays == len(lengths) and row.length in lengths
        assert (
            (lengths < row.length).mean() - 0.001
            <= row.percentile / 100
            <= (lengths <= row.length).mean() + 0.001
        )


@pytest.mark.parametrize("tasks", [1, 300])
def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tasks):
    total, row_id = 400_000, col("id")
    # Put the heavy hitters last, so they arrive after single-play songs have filled the sketch.
    song = when(row_id >= 390_000, floor(sqrt((row_id - 390_000) / 8))).otherwise(
        -row_id - 1
    )
    plays_df = spark.range(total, numPartitions=tasks).select(
        lit('A "B"').alias("artist"), song.cast("string").alias("song")
    )
    exact_counts = dict(plays_df.groupBy("song").count().where("count > 1").collect())
    heavy_hitters = sketches.heavy_songs(plays_df).collect()
    assert (
        {song for song, count in exact_counts.items() if count >= total / 1000}
        <= {row.song for row in heavy_hitters}
        != set()
    )
    for row in heavy_hitters:
        assert (row.artist, row.total_plays) == ('A "B"', total)
        assert (
            exact_counts[row.song] >= total / 2000
            and abs(row.estimated_plays - exact_counts[row.song]) <= total / 2000
        )


def test_heavy_hitters_are_exact_for_small_tables(spark, any_dir):
    exact = run_sql(any_dir, load_sql_definition("heavy_songs"))
    assert_tables_equal(estimates.approx_heavy_songs(spark, any_dir), exact)


def test_communities_recover_synthetic_genres_despite_popular_artist_and_shared_account(
    spark,
):
    rng = random.Random(3)
    genres = [[f"{genre}{n}" for n in range(12)] for genre in "xyz"]
    artists = [artist for genre in genres for artist in genre] + ["hit"]
    plays = [{"user_id": "shared", "artist": artist, "song": "s"} for artist in artists]
    for user in range(150):
        played_artists = [*rng.sample(genres[user % 3], 7), rng.choice(artists), "hit"]
        plays += [
            {"user_id": str(user), "artist": artist, "song": "s"}
            for artist in played_artists
        ]
    catalog_df = make_catalog_df(
        spark,
        [
            {"artist_name": name, "title": "s", "artist_id": name, "song_id": name}
            for name in artists
        ],
    )
    assignments = {
        row.artist_id: row
        for row in communities.artist_communities(
            make_plays_df(spark, plays), catalog_df
        ).collect()
    }
    assert sorted(
        sorted({assignments[artist].community for artist in genre}) for genre in genres
    ) == [[1], [2], [3]]
    assert assignments["hit"].loyalty == min(
        row.loyalty for row in assignments.values()
    )


@pytest.mark.parametrize("tables", ["odd_dir", "large_dir"])
def test_recommendations_exclude_played_songs_and_beat_popularity_baseline(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    facts = read_user_facts(data_dir)
    is_training = facts.ts < get_holdout_start_ms(facts.ts, 14)
    train_songs, holdout_songs = (
        split.groupby("user_id").song_id.agg(set).to_dict()
        for split in (facts[is_training], facts[~is_training])
    )
    listener_counts = Counter(song for songs in train_songs.values() for song in songs)
    by_popularity = sorted(
        listener_counts, key=lambda song: (-listener_counts[song], song)
    )

    result = recommendations.recommend(
        load_plays(spark, data_dir), load_catalog(spark, data_dir)
    )
    recs_by_user = defaultdict(list)
    for row in result.songs.orderBy("position").collect():
        recs_by_user[row.user_id].append(row)
    assert recs_by_user.keys() <= train_songs.keys()
    hits = popularity_hits = 0
    for user, played in train_songs.items():
        songs, scores = {row.song_id for row in recs_by_user[user]}, [
            row.score for row in recs_by_user[user]
        ]
        popular = [song for song in by_popularity if song not in played][:10]
        assert [row.position for row in recs_by_user[user]] == list(
            range(1, len(popular) + 1)
        )
        assert (
            len(songs) == len(popular)
            and songs <= listener_counts.keys() - played
            and scores == sorted(scores, reverse=True)
        )
        hits += len(songs & holdout_songs.get(user, set()))
        popularity_hits += len(set(popular) & holdout_songs.get(user, set()))
    assert (result.hits, result.popularity_hits) == (hits, popularity_hits)
    if tables == "large_dir":
        assert hits > 1.5 * popularity_hits


@pytest.fixture(scope="module")
def history(large_dir):
    """Return the training plays, holdout plays (last four weeks) and cutoff timestamp."""
    plays = read_user_plays(large_dir)
    cutoff = get_holdout_start_ms(plays.ts, 28)
    return plays[plays.ts < cutoff], plays[plays.ts >= cutoff], cutoff


def test_churn_auc_is_comparable_to_recency_baseline(spark, large_dir, history):
    train, holdout, _ = history
    prediction = propensity.predict_churn(load_plays(spark, large_dir))
    scores = prediction.scores.toPandas().set_index("user_id").sort_index()
    inactivity = -train.groupby("user_id").ts.max()
    assert scores.churned.to_dict() == dict(
        zip(inactivity.index, ~inactivity.index.isin(holdout.user_id))
    )
    assert scores.score.between(0, 1).all()
    assert (prediction.auc, prediction.baseline_auc) == pytest.approx(
        (auc(scores.churned, scores.score), auc(scores.churned, inactivity))
    )
    assert prediction.auc > prediction.baseline_auc - 0.01


def test_upgrade_auc_beats_play_count_baseline(spark, large_dir, history):
    train, holdout, cutoff = history
    prediction = propensity.predict_upgrade(load_log(spark, large_dir))
    scores = prediction.scores.toPandas().set_index("user_id").sort_index()
    latest_plays = train[train.ts == train.groupby("user_id").ts.transform("max")]
    free_users = sorted(
        set(latest_plays.user_id)
        - set(latest_plays.user_id[latest_plays.level != "free"])
    )
    paid_users = set(holdout.user_id[holdout.level == "paid"])
    assert scores.upgraded.to_dict() == {
        user: user in paid_users for user in free_users
    }
    play_counts = (
        train[train.ts >= cutoff - 28 * DAY_MS]
        .groupby("user_id")
        .size()
        .reindex(free_users, fill_value=0)
    )
    assert (prediction.auc, prediction.baseline_auc) == pytest.approx(
        (auc(scores.upgraded, scores.score), auc(scores.upgraded, play_counts))
    )
    assert prediction.auc > prediction.baseline_auc + 0.05


@pytest.mark.parametrize(
    "held_out_days, learn",
    [
        (28, lambda log_df, _: propensity.predict_churn(log_df).scores.drop("churned")),
        (
            28,
            lambda log_df, _: propensity.predict_upgrade(log_df).scores.drop(
                "upgraded"
            ),
        ),
        (
            14,
            lambda log_df, catalog_df: recommendations.recommend(
                log_df.where("page = 'NextSong'"), catalog_df
            ).songs,
        ),
        (
            7,
            lambda log_df, _: forecast.forecast_hourly_plays(
                log_df.where("page = 'NextSong'")
            ).drop("actual"),
        ),
    ],
    ids=["churn", "upgrade", "recommendations", "forecast"],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, sample_dir, held_out_days, learn
):
    log_df = load_log(spark, sample_dir)
    catalog_df = load_catalog(spark, sample_dir)
    cutoff = get_holdout_start_ms(read_user_plays(sample_dir).ts, held_out_days)
    holdout_df = log_df.where(col("ts") >= cutoff).withColumns(
        {"user_id": lit("7"), "level": lit("paid")}
    )
    altered_df = log_df.where(col("ts") < cutoff).union(holdout_df).union(holdout_df)
    assert_tables_equal(learn(altered_df, catalog_df), learn(log_df, catalog_df))


@pytest.mark.parametrize("tables", ["odd_dir", "large_dir"])
def test_segments_converge_and_match_or_beat_peak_daypart_baseline(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    plays = read_user_plays(data_dir)
    hourly_counts = pd.crosstab(plays.user_id, plays.ts // HOUR_MS % 24).reindex(
        columns=range(24), fill_value=0
    )
    assignments = (
        estimates.listener_segments(spark, data_dir)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    assert assignments.plays.to_dict() == hourly_counts.sum(axis=1).to_dict()
    profiles = hourly_counts.div(hourly_counts.sum(axis=1), axis=0)

    def compute_squared_distances(labels) -> np.ndarray:
        return (
            ((profiles - profiles.groupby(labels).transform("mean")) ** 2)
            .sum(axis=1)
            .to_numpy()
        )

    assert assignments.distance.to_numpy() == pytest.approx(
        compute_squared_distances(assignments.segment), abs=1e-12
    )
    centroids = profiles.groupby(assignments.segment).mean().to_numpy()
    min_distances = (
        ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    assert (
        set(assignments.segment) == {0, 1, 2, 3}
        and (assignments.distance <= min_distances + 1e-12).mean() >= 0.99
    )
    assert (
        assignments.distance.sum()
        <= compute_squared_distances(
            hourly_counts.to_numpy().reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
        ).sum()
    )


def test_identical_profiles_share_a_segment(spark):
    plays_df = make_plays_df(
        spark, [{"user_id": str(user), "ts": user % 2 * HOUR_MS} for user in range(6)]
    )
    assignments = segments.segment_listeners(plays_df).collect()
    assert (
        len({(int(row.user_id) % 2, row.segment) for row in assignments})
        == len({row.segment for row in assignments})
        == 2
    )


def test_forecast_beats_mean_baseline(spark, large_dir):
    timestamps = read_timestamped_plays(large_dir).ts
    cutoff = get_holdout_start_ms(timestamps, 7)
    result = (
        estimates.hourly_plays_forecast(spark, large_dir)
        .orderBy("hour_start")
        .toPandas()
    )
    assert (
        result.actual.tolist()
        == np.bincount(
            (timestamps[timestamps >= cutoff] - cutoff) // HOUR_MS, minlength=168
        ).tolist()
    )
    hourly_mean = timestamps.between(cutoff - 28 * DAY_MS, cutoff - 1).sum() / (28 * 24)
    assert (result.forecast - result.actual).abs().sum() < 0.8 * (
        hourly_mean - result.actual
    ).abs().sum()


def test_oldest_week_affects_forecast(spark):
    daily_plays = [{"ts": day * DAY_MS} for day in range(140)]
    baseline, with_spike = (
        forecast.forecast_hourly_plays(make_plays_df(spark, rows))
        .orderBy("hour_start")
        .toPandas()
        .forecast
        for rows in (daily_plays, daily_plays + [{"ts": 5 * HOUR_MS}] * 50)
    )
    assert baseline.tolist() == pytest.approx([1, *[0] * 23] * 7)
    assert with_spike[5] > 0.01


@pytest.mark.parametrize("days", [[100], [0, 100], [92, 100]])
def test_forecast_handles_sparse_history(spark, days):
    result = forecast.forecast_hourly_plays(
        make_plays_df(spark, [{"ts": day * DAY_MS} for day in days] + [{}])
    ).toPandas()
    assert (
        len(result) == 168
        and result.actual.sum() == 1
        and np.isfinite(result.forecast).all()
        and (result.forecast >= 0).all()
    )


@pytest.mark.parametrize(
    "query",
    [
        estimates.artist_taste_communities,
        estimates.song_recommendations,
        estimates.listener_churn_score,
        estimates.upgrade_propensity,
        estimates.listener_segments,
        estimates.hourly_plays_forecast,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
