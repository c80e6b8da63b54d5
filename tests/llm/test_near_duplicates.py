import random
from collections import Counter
from itertools import combinations
from operator import eq

import pytest

from playmart.llm import near_duplicates, queries
from playmart.llm.near_duplicates import SimilarityConfig
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_dicts,
    split_words,
)
from tests.support import read_input_rows


def get_shingles(text: str | None, size: int) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size, 0) + 1)
        if words
    }


def brute_force_clusters(rows: list[dict], shingle_size: int) -> Counter:
    """Compute each row's ID, shingle count and connected component by comparing all pairs."""
    shingle_sets = [get_shingles(row["text"], shingle_size) for row in rows]
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = components[a] | components[b]
            for i in merged:
                components[i] = merged
    doc_ids = [row["doc_id"] for row in rows]
    component_ids = [
        min({doc_ids[i] for i in component} - {None}, default=None)
        for component in components
    ]
    return Counter(
        zip(
            doc_ids,
            map(len, shingle_sets),
            component_ids,
            map(eq, doc_ids, component_ids),
        )
    )


def apply_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


@pytest.mark.parametrize("size, edits", [(2, 11), (5, 4)])
def test_chain_and_star_clusters_near_threshold_match_brute_force(
    spark, monkeypatch, size, edits
):
    monkeypatch.setattr(near_duplicates, "TILE_MEMBERS", 8)
    base_text = generate_text(1000, 200)
    chain = [generate_text(1001, 200)]
    for step in range(12):
        chain.append(apply_edits(chain[-1], edits - 1, step))
    # Most variants are too dissimilar to match each other and connect only through the base text.
    variants = [
        apply_edits(base_text, edits + seed % 3 - 1, seed) for seed in range(60)
    ]
    short_texts = ["a b c d e", "a b c d e f", "A  B", "a b", "a", "É", "é"]
    texts = [*variants, base_text, *chain, *short_texts]
    rows = make_edge_case_rows() + [
        {"doc_id": 300 - i, "text": text} for i, text in enumerate(texts)
    ]
    result_df = near_duplicates.find_near_duplicate_groups(
        make_documents_df(spark, rows), SimilarityConfig(size)
    )
    assert Counter(
        tuple(row.values()) for row in collect_dicts(result_df)
    ) == brute_force_clusters(rows, size)


def test_sample_components_match_brute_force(spark, sample_dir):
    actual = collect_dicts(queries.near_duplicate_components(spark, sample_dir))
    expected = brute_force_clusters(read_input_rows(sample_dir, "documents"), 2)
    assert Counter(tuple(row.values()) for row in actual) == expected


def test_posterior_bound_tightens_with_each_batch():
    config = SimilarityConfig()
    mismatch_rates = [
        config.most_mismatches(num_hashes) / num_hashes for num_hashes in (64, 128, 320)
    ]
    assert 0.5 > mismatch_rates[0] > mismatch_rates[1] > mismatch_rates[2] > 0.2
    assert (1 - 0.8**config.band_hashes) ** config.bands <= config.miss_probability


def test_keeps_one_row_when_duplicates_share_an_id(spark):
    text = generate_text(1, 100)
    rows = [{"doc_id": 2, "text": text}] * 3 + [
        {"doc_id": 2, "text": f"{text} x"},
        {"text": text},
    ]
    deduplicated_df = near_duplicates.drop_near_duplicates(
        make_documents_df(spark, rows)
    )
    assert [row["doc_id"] for row in collect_dicts(deduplicated_df)] == [2]
