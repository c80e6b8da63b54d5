"""Compare the trie with a brute-force dictionary of all prefixes. The chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from playmart.llm import prefix_trie
from playmart.llm.prefix_trie import (
    TilingConfig,
    build_trie,
    with_end_digests,
    with_last_turns,
)
from playmart.llm.range_minima import SparseTable
from playmart.session import settings
from tests.support import make_df

TURNS_SCHEMA = """conv_id long, turn long, role string, text string,
    rank string, size string, tier string, digest string, words string, depth string"""
SAMPLE_MESSAGES = [
    ("user", "hi"),
    ("user", "how  are\nyou"),
    ("bot", "hi"),
    ("use", "rhi"),
    ("", ""),
]


def make_turns_df(spark, conversations: dict[int, list[tuple]]):
    rows = [
        {
            "conv_id": conv_id,
            "turn": 7 * i or None,
            "role": role or None,
            "text": text or None,
        }
        for conv_id, turns in conversations.items()
        for i, (role, text) in enumerate(turns)
    ]
    return make_df(spark, TURNS_SCHEMA, random.Random(0).sample(rows, len(rows)))


def compute_expected_nodes(conversations: dict[int, list[tuple]]) -> Counter:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    nodes = Counter()
    for prefix, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(prefix)] == prefix]
        saved_tokens = sum(
            (len(ids_by_prefix[node]) - 1) * len(node[-1][1].split())
            for node in subtree
            if node
        )
        terminal_ids = ",".join(
            str(member_id)
            for member_id in ids
            if len(conversations[member_id]) == len(prefix)
        )
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        num_leaves = sum(node not in child_counts for node in subtree)
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        nodes[
            ids[0],
            len(prefix),
            parent_id,
            len(ids),
            child_counts[prefix],
            num_leaves,
            saved_tokens,
            digest,
        ] += 1
    return nodes


def collect_trie_nodes(trie) -> Counter:
    return Counter(map(tuple, with_end_digests(trie).drop("first_rank").collect()))


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple]]:
    """Generate conversations with shared prefixes; a third are identical and some are empty."""
    rng, generated = random.Random(2), [[]]
    for _ in range(120):
        base_turns = rng.choice(generated)
        prefix_length = rng.choice([len(base_turns), rng.randint(0, len(base_turns))])
        generated.append(
            base_turns[:prefix_length]
            + rng.choices(SAMPLE_MESSAGES, k=rng.randint(0, 4))
        )
    generated += [
        [],
        *[SAMPLE_MESSAGES[:4]] * 60,
        SAMPLE_MESSAGES * 8,
        SAMPLE_MESSAGES * 8 + SAMPLE_MESSAGES[:1],
    ]
    return dict(zip(rng.sample(range(-50, 1000), len(generated)), generated))


@pytest.mark.parametrize(
    "tiling", [TilingConfig(), TilingConfig(conversations=1, turns=4)]
)
def test_nodes_match_brute_force_prefix_dictionary(
    spark, conversations, tiling, monkeypatch
):
    monkeypatch.setattr(prefix_trie, "DIGEST_IDS", 7)
    ids_df = make_df(
        spark,
        "conv_id long",
        [{"conv_id": conv_id} for conv_id in [*conversations, None]],
    )
    trie = build_trie(make_turns_df(spark, conversations), ids_df, tiling)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert collect_trie_nodes(trie) == compute_expected_nodes(conversations)

    ranked_ids = [row.conv_id for row in trie.members.orderBy("rank").collect()]
    for node in trie.nodes.collect():
        prefix = conversations[node.conv_id][: node.depth]
        assert set(ranked_ids[node.first_rank :][: node.n_convs]) == {
            conv_id
            for conv_id, turns in conversations.items()
            if turns[: node.depth] == prefix
        }


def test_node_paths_cover_each_prefix_exactly_once(spark, conversations):
    turns_df = make_turns_df(spark, {**conversations, None: SAMPLE_MESSAGES})
    paths = {}
    for node in (
        with_last_turns(build_trie(turns_df), turns_df).orderBy("depth").collect()
    ):
        parent_path = paths[node.parent_conv_id, node.depth - 1] if node.depth else None
        paths[node.conv_id, node.depth] = (
            (*parent_path, (node.role, node.text)) if node.depth else ()
        )
        assert node.depth or (node.role, node.text) == (None, None)
    assert sorted(paths.values()) == sorted(
        {
            tuple(turns[:depth])
            for turns in conversations.values()
            for depth in range(len(turns) + 1)
        }
    )


def test_counts_tied_and_duplicate_turns_and_does_not_truncate_long_text(spark):
    long_text = "word " * 1_500_000
    tied_turns = [
        (1, "a"),
        (1, "b"),
        (1, "b"),
        (2, "b"),
        (2, "a"),
        (2, "b"),
        (None, "c"),
    ]
    rows = [
        {"conv_id": conv_id, "turn": 0, "text": text} for conv_id, text in tied_turns
    ]
    rows += [{"conv_id": conv_id, "turn": 1, "text": long_text} for conv_id in (1, 2)]
    rows += [
        {"conv_id": conv_id, "turn": 2, "text": f"{long_text}{conv_id}"}
        for conv_id in (1, 2)
    ]
    nodes = (
        build_trie(make_df(spark, TURNS_SCHEMA, rows)).nodes.orderBy("depth").collect()
    )
    assert [node.n_convs for node in nodes] == [2, 2, 2, 2, 2, 1, 1]
    assert (nodes[0].n_leaves, nodes[0].saved_tokens) == (2, 1_500_003)


def test_empty_input_produces_no_nodes(spark):
    assert not collect_trie_nodes(build_trie(make_turns_df(spark, {})))


@given(st.lists(st.integers(-1, 5), min_size=1, max_size=40), st.integers(0, 5))
def test_sparse_table_queries_match_linear_scans(values, threshold):
    table = SparseTable(np.array(values))
    indices = np.arange(len(values))
    indices_below = [i for i, value in enumerate(values) if value < threshold]
    assert table.next_below(indices, threshold).tolist() == [
        min((j for j in indices_below if j >= i), default=len(values)) for i in indices
    ]
    assert table.last_below(indices, threshold).tolist() == [
        max((j for j in indices_below if j <= i), default=-1) for i in indices
    ]
    assert table.minimum(indices // 3, indices).tolist() == [
        min(values[i // 3 : i + 1]) for i in indices
    ]
