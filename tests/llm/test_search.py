import math
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkContext
from pyspark.sql.functions import col

from playmart.llm import queries, search, search_shards
from playmart.llm.search_shards import (
    Bm25,
    QueryBatch,
    Shard,
    build_shard,
    pack_queries,
)
from playmart.llm.text import Words
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import read_input_rows


def brute_force_search(rows: list[dict], asked: dict[int, set], k: int) -> list[tuple]:
    named = [row for row in rows if row["doc_id"] is not None]
    docs = [(row["doc_id"], Counter(split_words(row["text"]))) for row in named]
    average = sum(words.total() for _, words in docs) / len(docs)
    holders = Counter(word for _, words in docs for word in words)
    idf = {
        word: math.log1p((len(docs) - n + 0.5) / (n + 0.5))
        for word, n in holders.items()
    }

    def score(terms: set, words: Counter) -> float:
        damping = 1.2 * (0.25 + 0.75 * words.total() / average)
        shared = terms & words.keys()
        return sum(
            idf[term] * words[term] * 2.2 / (words[term] + damping) for term in shared
        )

    hits = []
    for query, terms in sorted(asked.items()):
        costs = ((-round(score(terms, words), 6), doc) for doc, words in docs)
        ranked = sorted((cost, doc) for cost, doc in costs if cost)
        hits += [
            (query, rank, doc, -cost) for rank, (cost, doc) in enumerate(ranked[:k], 1)
        ]
    return hits


def assert_hits_match(found, expected: list[tuple]) -> None:
    rows = sorted(found.select("query_id", "rank", "doc_id", "score").collect())
    assert np.array(rows) == pytest.approx(np.array(expected), abs=2e-6)


def test_every_hundredth_document_finds_what_an_exhaustive_search_does(
    spark, sample_dir
):
    rows = read_input_rows(sample_dir, "documents")
    asked = {
        row["doc_id"]: set(split_words(row["text"]))
        for row in rows
        if row["doc_id"] % 100 == 0
    }
    assert_hits_match(
        queries.most_similar_documents(spark, sample_dir),
        brute_force_search(rows, asked, 10),
    )


def test_many_shards_and_query_blocks_merge_exactly_with_ties(spark):
    rows = make_edge_case_rows() + [
        make_edge_case_rows()[5] | {"doc_id": 100 + copy} for copy in range(20)
    ]
    rows += [
        {"doc_id": doc_id, "text": generate_text(7, 40)}
        for doc_id in (-(2**63), -1, 2**63 - 1)
    ]
    docs = make_documents_df(spark, rows).repartition(24)
    asked = {}
    for row in (row for row in rows if row["doc_id"] is not None):
        asked.setdefault(row["doc_id"], set()).update(split_words(row["text"]))
    index = search.build_index(docs)
    as_queries = docs.withColumn("query_id", col("doc_id"))
    tiling = search.TilingConfig(block_terms=2000, panel_blocks=2, group_shards=5)
    with (
        patch.object(
            SparkContext,
            "broadcast",
            side_effect=AssertionError("nothing is broadcast"),
        ),
        patch.object(
            type(docs), "toArrow", side_effect=AssertionError("no terms are fetched")
        ),
    ):
        found = search.search(index, as_queries, k=3, tiling=tiling)
    assert_hits_match(found, brute_force_search(rows, asked, 3))


def search_and_verify(shards: list[list[dict]], texts: list[str], k: int) -> QueryBatch:
    """The queries ``texts`` after the shards in turn, checked against an exhaustive search."""

    def named(schema: str, values: tuple) -> dict:
        return dict(zip((field.split()[0] for field in schema.split(",")), values))

    def term_sets(texts: list[str]) -> list[set]:
        return [
            set(each.view(np.int64))
            for each in Words.of(pa.array(texts)).hashes_by_text()
        ]

    rows = [row for shard in shards for row in shard]
    holders = Counter(
        term for each in term_sets([row["text"] for row in rows]) for term in each
    )
    terms = [
        {"query_id": query, "term": term, "docs": holders[term]}
        for query, each in enumerate(term_sets(texts))
        for term in each
    ]
    packed = pack_queries(pa.Table.from_pylist(terms))
    asking = QueryBatch(named(search_shards.QUERIES_SCHEMA, packed), len(rows), k)
    average = np.mean([len(split_words(row["text"])) for row in rows])
    for shard in map(build_shard, map(pa.RecordBatch.from_pylist, shards)):
        Shard(named(search_shards.SHARD_SCHEMA, shard), Bm25(), average).search(asking)

    expected = brute_force_search(
        rows, dict(enumerate(set(split_words(text)) for text in texts)), k
    )
    unranked = np.array([(query, doc, score) for query, _, doc, score in expected])
    assert np.column_stack(asking.hits()) == pytest.approx(
        unranked.reshape(-1, 3), abs=2e-6
    )
    return asking


def test_block_maxima_spare_most_documents(sample_dir):
    rows = read_input_rows(sample_dir, "documents")
    asking = search_and_verify([rows], [rows[7]["text"]], k=1)
    blocks = math.ceil(len(rows) / search_shards.BLOCK_DOCS)
    assert asking.scored_blocks + asking.skipped_blocks == blocks
    assert 0 < asking.scored_blocks * search_shards.BLOCK_DOCS < len(rows) / 4


def test_shards_without_the_telling_word_are_skipped_whole():
    rows = [
        {"doc_id": doc, "text": f"common {generate_text(doc, 20)}"}
        for doc in range(400)
    ]
    for row in rows[:3]:
        row["text"] += " rare"
    shards = [rows[start : start + 40] for start in range(0, 400, 40)]
    asking = search_and_verify(shards, ["rare common"], k=3)
    assert (asking.skipped_shards, asking.scored_blocks + asking.skipped_blocks) == (
        9,
        5,
    )


def test_a_later_copy_with_a_smaller_id_is_not_skipped():
    shards = [[{"doc_id": doc, "text": "the same"}] for doc in (3, 2, 1)]
    assert search_and_verify(shards, ["same"], k=1).hits()[1].tolist() == [1]


def text_strategy(least_words: int):
    return st.lists(
        st.sampled_from("aaabbcdefgh"), min_size=least_words, max_size=9
    ).map(" ".join)


@settings(deadline=None)
@given(
    st.lists(st.lists(text_strategy(0), min_size=1, max_size=60), max_size=4),
    st.lists(text_strategy(1), min_size=1, max_size=7),
    st.integers(1, 6),
)
def test_pruning_never_loses_a_hit(texts, asked, k):
    shards = [
        [
            {"doc_id": (7 * doc + shard) % 50, "text": text}
            for doc, text in enumerate(own)
        ]
        for shard, own in enumerate([*texts, ["a"]])
    ]
    with patch.multiple(search_shards, BLOCK_DOCS=2, WAVE_CELLS=100, WAVE_BLOCKS=2):
        search_and_verify(shards, asked, k)
