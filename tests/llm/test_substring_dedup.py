"""Test substring deduplication against a brute-force index of all word windows."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from playmart.llm import queries, superkmers
from playmart.llm.definitions import DEDUPLICATED_PASSAGES_SQL
from playmart.llm.substring_dedup import (
    Exchange,
    shuffle_to_buckets,
    count_windows,
    remove_repeats,
    find_removed_passages,
)
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_dicts,
    run_corpus_sql,
)
from tests.support import assert_tables_equal, make_df

# Forces hundreds of buckets, multiple passes and a relay shuffle, with most minimisers as hot keys.
LARGE_SCALE_EXCHANGE = Exchange(bucket_bytes=2000, fan_out=8, sample=1.0)


def split_row_words(row: dict) -> list[str]:
    return [word.decode() for word in (row["text"] or "").encode().split()]


def get_word_windows(row: dict, size: int) -> list[str]:
    words = split_row_words(row) if row["doc_id"] is not None else []
    return [
        " ".join(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def get_first_doc_ids(rows: list[dict], size: int) -> dict[str, int]:
    first_doc_ids = {}
    for row in rows:
        for window in get_word_windows(row, size):
            first_doc_ids[window] = min(
                first_doc_ids.get(window, row["doc_id"]), row["doc_id"]
            )
    return first_doc_ids


def get_removed_positions(
    row: dict, first_doc_ids: dict[str, int], size: int
) -> set[int]:
    windows = enumerate(get_word_windows(row, size))
    starts = [
        start for start, window in windows if first_doc_ids[window] < row["doc_id"]
    ]
    return {start + offset for start in starts for offset in range(size)}


def compute_expected_dedup(rows: list[dict], size: int) -> Counter:
    first_doc_ids = get_first_doc_ids(rows, size)
    results = Counter()
    for row in rows:
        words, removed = split_row_words(row), get_removed_positions(
            row, first_doc_ids, size
        )
        kept_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        results[row["doc_id"], len(words), len(removed), kept_text] += 1
    return results


def collect_results(result) -> Counter:
    columns = ("doc_id", "n_words", "n_removed", "kept_text")
    return Counter(
        tuple(row[name] for name in columns) for row in collect_dicts(result)
    )


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    """Return edge-case rows plus documents built from overlapping slices of one passage."""
    rng = random.Random(3)
    passage = generate_text(500, 120).split()

    def make_overlapping_text(seed: int) -> str:
        starts = (rng.randrange(100) for _ in range(3))
        parts = [
            rng.choice(" \n\t").join(passage[start:][: rng.randint(9, 30)])
            for start in starts
        ]
        return f"  {generate_text(seed, 4)} ".join(parts)

    return [
        *make_edge_case_rows(),
        *(
            {"doc_id": rng.randint(-99, 99) << 40, "text": make_overlapping_text(seed)}
            for seed in range(60)
        ),
        *(
            {"doc_id": doc_id, "text": generate_text(7, 37)}
            for doc_id in range(100, 130)
        ),
        {"doc_id": 131, "text": generate_text(7, 37).upper()},
        {"doc_id": 132, "text": "la " * 300},
        {"doc_id": 133, "text": "do re " * 20 + "la " * 13 + "do re " * 20},
        {"doc_id": 134, "text": "la " * 12},
        {
            "doc_id": 135,
            "text": " ".join(generate_text(45, 30_000).split()[20_000:20_060]),
        },
        {"doc_id": None, "text": generate_text(7, 37)},
    ]


@pytest.mark.parametrize(
    "size, exchange",
    [
        (13, Exchange()),
        (13, LARGE_SCALE_EXCHANGE),
        (3, LARGE_SCALE_EXCHANGE),
        (1, Exchange()),
    ],
)
def test_remove_repeats_matches_brute_force(spark, rows, size, exchange):
    docs = make_documents_df(spark, rows).repartition(3)
    assert collect_results(
        remove_repeats(docs, size, exchange)
    ) == compute_expected_dedup(rows, size)


@pytest.mark.parametrize("exchange", [Exchange(), LARGE_SCALE_EXCHANGE])
def test_windows_are_counted_exactly(spark, rows, exchange):
    counts = Counter(w for row in rows for w in get_word_windows(row, 13))
    first_doc_ids = get_first_doc_ids(rows, 13)
    result = count_windows(
        make_documents_df(spark, rows).repartition(3), exchange=exchange
    )
    assert Counter(map(tuple, result.collect())) == Counter(
        (window, count, first_doc_ids[window])
        for window, count in counts.items()
        if count > 1
    )


def test_preserves_input_columns_that_share_internal_names(spark):
    columns = (
        "_id",
        "_checksum",
        "_repeats",
        "_key",
        "_computed",
        "checksum",
        "start",
        "route",
    )
    docs = make_documents_df(
        spark, [{"doc_id": doc_id, "text": generate_text(1, 20)} for doc_id in (1, 2)]
    )
    docs = docs.withColumns({name: lit(name) for name in (*columns, "n_words")})
    result = remove_repeats(docs)
    assert result.columns == [*docs.columns, "n_removed", "kept_text"]
    assert sorted(result.select("n_words", "n_removed").collect()) == [
        (20, 0),
        (20, 20),
    ]
    assert all(row[name] == name for row in collect_dicts(result) for name in columns)


def test_finds_duplicate_windows_across_chunk_boundary(spark):
    words = [f"word{i:09}" for i in range(superkmers.WINDOWS_PER_CHUNK + 500)]
    boundary_words = words[
        superkmers.WINDOWS_PER_CHUNK - 30 : superkmers.WINDOWS_PER_CHUNK + 30
    ]
    rows = [
        {"doc_id": 1, "text": " ".join(boundary_words)},
        {"doc_id": 2, "text": " ".join(words)},
    ]
    result = remove_repeats(make_documents_df(spark, rows)).select(
        "doc_id", "n_words", "n_removed"
    )
    assert sorted(result.collect()) == [(1, 60, 0), (2, len(words), 60)]


@pytest.mark.parametrize(
    "shared", [generate_text(1, 60), "one very common phrase of few words"]
)
def test_text_shared_by_all_documents_does_not_skew_buckets(spark, shared):
    rows = [
        {
            "doc_id": n,
            "text": f"{generate_text(n, 12)} {shared} {generate_text(-n, 12)}",
        }
        for n in range(3000)
    ]
    docs = make_documents_df(spark, rows).repartition(4)
    exchange = Exchange(20_000, sample=0.2)
    [shuffled_df] = shuffle_to_buckets(docs, 13, exchange)
    bucket_sizes = shuffled_df.groupBy("route").sum("size").toArrow()[1].to_numpy()
    assert len(bucket_sizes) > 50 and bucket_sizes.max() < 2 * bucket_sizes.mean()


def test_shuffle_output_is_independent_of_row_order(spark, rows):
    def collect_shuffle_output(input_rows: list[dict]) -> list:
        docs = make_documents_df(spark, input_rows).coalesce(1)
        passes = shuffle_to_buckets(docs, 13, Exchange(20_000, fan_out=8, sample=1.0))
        return [sorted(df.collect()) for df in passes]

    assert collect_shuffle_output(rows) == collect_shuffle_output(rows[::-1])


def test_passes_are_balanced_and_keep_bucket_count_within_fan_out(spark):
    docs = make_documents_df(
        spark, [{"doc_id": n, "text": generate_text(n, 200)} for n in range(100)]
    )

    def get_pass_stats(exchange: Exchange) -> list[tuple[int, int]]:
        """Return the shuffled bytes and bucket count for each pass."""
        passes = shuffle_to_buckets(docs, 13, exchange)
        return [
            tuple(df.agg(F.sum("size"), F.max("route") + 1).first()) for df in passes
        ]

    [(total_bytes, num_buckets)] = get_pass_stats(
        Exchange(30_000, fan_out=8, sample=0.0, passes=1)
    )
    pass_stats = get_pass_stats(Exchange(30_000, fan_out=8, sample=0.0))
    assert num_buckets > 8 and sum(size for size, _ in pass_stats) == total_bytes
    assert all(
        size < 0.55 * total_bytes and num_buckets <= 8
        for size, num_buckets in pass_stats
    )
    with pytest.raises(ValueError, match="at least one pass"):
        Exchange(passes=0)


def test_grouping_windows_into_runs_limits_shuffle_size():
    text = generate_text(1, 5000)
    batch = pa.record_batch({"doc_id": [1], "checksum": [0], "text": [text]})
    [runs] = superkmers.split_into_runs(batch, 13, np.empty(0, np.uint64))
    assert sum(runs["windows"].to_pylist()) == 5000 - 12
    assert sum(map(len, runs["text"].to_pylist())) < 3.5 * len(text)


def test_fingerprint_collisions_do_not_merge_distinct_windows(monkeypatch):
    original_fingerprints = superkmers._fingerprints
    monkeypatch.setattr(
        superkmers,
        "_fingerprints",
        lambda *args: original_fingerprints(*args) * (args[-1] > 0),
    )
    ids = np.array([1, 2, 3, 1, 2, 4], np.uint32)
    order, group_starts = superkmers.sort_windows(ids, np.arange(5), 2)
    assert sorted(map(sorted, np.split(order, group_starts[1:]))) == [
        [0, 3],
        [1],
        [2],
        [4],
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, DEDUPLICATED_PASSAGES_SQL)
    assert_tables_equal(queries.deduplicated_passages(spark, sample_dir), expected)
    assert (
        0
        < sum(expected["n_removed"].to_pylist())
        < sum(expected["n_words"].to_pylist()) / 2
    )


def test_removed_passages_are_contiguous_runs_of_removed_words(spark, rows):
    first_doc_ids = get_first_doc_ids(rows, 13)
    expected = Counter()
    for row in rows:
        words = split_row_words(row)
        removed = get_removed_positions(row, first_doc_ids, 13)
        for is_removed, run in groupby(range(len(words)), removed.__contains__):
            start, *rest = run
            if is_removed:
                passage = words[start : start + 1 + len(rest)]
                expected[row["doc_id"], start, len(passage), " ".join(passage)] += 1
    docs = make_df(spark, "doc_id long, text string, passages string", rows)
    assert Counter(map(tuple, find_removed_passages(docs).collect())) == expected
    assert find_removed_passages(docs.filter("text IS NULL OR text = ''")).count() == 0
