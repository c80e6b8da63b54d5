"""Test token counting and sequence packing against the reference tokenizer libraries."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement, permutations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from playmart.llm import packing, packing_plan, queries, token_counts, tokenization
from playmart.llm.tokenization import JsonTokenizer
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_dicts,
    write_input_tables,
)
from tests.support import make_df

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    " ",
    "a",
    "the",
    "'ll",
    "é",
    "1",
    "<",
    "<|endoftext|>",
    "😀",
]


def load_reference_encoder(path: str):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoders():
    return JsonTokenizer(queries.default_tokenizer_path()), load_reference_encoder(
        queries.default_tokenizer_path()
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1, max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    tokenizer, reference_encode = encoders
    assert tokenizer.encode(pa.array(["x", *texts])[1:]).to_pylist() == list(
        map(reference_encode, texts)
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_token_counts_match_full_text_counts(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    mixed_text = "".join(np.random.RandomState(0).choice(TEXT_FRAGMENTS, 3000))
    # Words longer than the chunk overlap force a larger overlap.
    edge_cases = [mixed_text, generate_text(1, 60) + "a" * 400 + generate_text(2, 60)]
    edge_cases += [" " * 500, "😀" * 300, "<|endoftext|>" * 60]
    rows = make_edge_case_rows() + [
        {"doc_id": 100 + i, "text": text} for i, text in enumerate(edge_cases)
    ]
    encode = load_reference_encoder(path)
    texts = [row["text"] or "" for row in rows]
    sizes = [(len(text.encode()), len(encode(text))) for text in texts]
    expected = [(row["doc_id"], *size) for row, size in zip(rows, sizes)]
    counts = token_counts.count_tokens(
        make_documents_df(spark, rows), path, chunk_size=200, overlap=32
    )
    assert Counter(tuple(row.values()) for row in collect_dicts(counts)) == Counter(
        expected
    )


def test_pieces_cover_every_token_once_and_sequences_have_no_gaps(
    spark, odd_corpus, encoders
):
    expected = Counter()
    for row in make_edge_case_rows():
        ids = [*encoders[1](row["text"] or ""), 0]
        stops = list(range(len(ids), 0, -2048))[::-1]
        for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
            checksum = zlib.crc32(np.array(ids[start:stop], "<u4").tobytes())
            expected[row["doc_id"], piece, start, stop - start, checksum] += 1
    pieces = collect_dicts(queries.packed_pieces(spark, odd_corpus))
    assert Counter(tuple(piece.values())[:5] for piece in pieces) == expected
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == seq_lengths[piece["sequence_id"]]
        seq_lengths[piece["sequence_id"]] += piece["length"]
    assert max(seq_lengths.values()) <= 2048 and len(seq_lengths) == -(
        -sum(seq_lengths.values()) // 2048
    )


def test_sequences_concatenate_pieces_in_order(spark, encoders):
    rows = [
        {"doc_id": doc_id, "text": generate_text(doc_id, doc_id)} for doc_id in range(9)
    ]
    pieces = packing.tokenize_into_pieces(
        make_documents_df(spark, rows), queries.default_tokenizer_path(), capacity=32
    )
    for sequence in collect_dicts(
        packing.assemble_sequences(packing.pack_pieces(pieces, capacity=32))
    ):
        texts = [rows[doc_id]["text"] for doc_id in sequence["doc_ids"]]
        ids = [token for text in texts for token in (*encoders[1](text), 0)]
        assert np.frombuffer(sequence["ids"], "<u4").tolist() == ids


def test_piece_exceeding_capacity_raises(spark):
    with pytest.raises(ValueError):
        packing.pack_pieces(
            make_df(spark, "length long", [{"length": 33}]), capacity=32
        )


def test_linear_program_beats_best_fit_when_packing_requires_triples():
    demand = np.bincount(
        np.random.RandomState(0).randint(110, 230, 5000), minlength=513
    )
    plan = packing_plan.plan_sequences(demand)
    packed_lengths = [length for lengths, count in plan for length in lengths * count]
    assert np.array_equal(np.bincount(packed_lengths, minlength=513), demand)
    assert max(sum(lengths) for lengths, _ in plan) <= 512
    num_sequences = sum(count for _, count in plan)
    assert (
        num_sequences
        <= 1.01 * sum(packed_lengths) / 512
        < packing_plan.pack_best_fit_decreasing(Counter(), demand).total()
    )


@pytest.mark.parametrize("lengths", [[1], [70, 90, 127]])
def test_uses_linear_program_when_all_pieces_are_short(lengths):
    demand = np.bincount(lengths * 3000, minlength=2049)
    solver = packing_plan.fractional_packing
    with patch.object(packing_plan, "fractional_packing", wraps=solver) as solver_spy:
        plan = packing_plan.plan_sequences(demand)
    assert np.array_equal(solver_spy.call_args.args[0], demand)
    packed_lengths = [length for pieces, count in plan for length in pieces * count]
    assert Counter(packed_lengths) == Counter(lengths * 3000)
    assert sum(count for _, count in plan) <= 1.005 * 3000 * sum(lengths) / 2048 + 1


def test_knapsack_pricing_matches_brute_force():
    capacity = 17
    lengths = [3, 4, 7, 11]
    waste_cost = 0.3
    feasible = [
        pieces
        for size in range(1, 6)
        for pieces in combinations_with_replacement(lengths, size)
        if sum(pieces) <= capacity
    ]
    for seed in range(20):
        values = np.full(capacity + 1, -np.inf)
        values[lengths] = np.random.RandomState(seed).normal(size=len(lengths))

        def get_best_value(length: int, configurations) -> float:
            candidates = (pieces for pieces in configurations if length in pieces)
            return max(
                values[list(config)].sum() + waste_cost * sum(config)
                for config in candidates
            )

        priced = packing_plan.price_configurations(values, waste_cost)
        for length in lengths:
            assert get_best_value(length, priced) == pytest.approx(
                get_best_value(length, feasible)
            )


@pytest.mark.parametrize("seed", range(8))
def test_small_plan_matches_brute_force_optimum(seed):
    def count_next_fit_sequences(order: tuple[int, ...]) -> int:
        count, remaining = 0, 0
        for length in order:
            count, remaining = (
                (count, remaining - length)
                if length <= remaining
                else (count + 1, 30 - length)
            )
        return count

    lengths = np.random.RandomState(seed).randint(6, 18, 8).tolist()
    plan = packing_plan.plan_sequences(np.bincount(lengths, minlength=31))
    assert sum(count for _, count in plan) == min(
        map(count_next_fit_sequences, permutations(lengths))
    )


def test_encodes_text_spanning_multiple_gather_batches(encoders):
    texts = ["", generate_text(1, 2 * tokenization.GATHER_BATCH_WORDS + 5), "end"]
    assert encoders[0].encode(pa.array(texts)).to_pylist() == list(
        map(encoders[1], texts)
    )


def test_over_limit_is_set_only_above_token_limit(spark, tmp_path):
    rows = [{"doc_id": size, "text": " the" * size} for size in (512, 513)]
    counts = queries.document_token_counts(spark, write_input_tables(tmp_path, rows))
    assert sorted(counts.select("n_tokens", "over_limit").collect()) == [
        (512, False),
        (513, True),
    ]


def test_packing_stage_preserves_token_ids_of_edge_case_rows(
    spark, odd_corpus, encoders
):
    docs = make_documents_df(spark, make_edge_case_rows())
    actual = Counter()
    for piece in collect_dicts(corpus_pipeline.pack_sequences(spark, docs, odd_corpus)):
        ids = np.frombuffer(piece["ids"], "<u4").tolist()
        actual.update(
            (piece["doc_id"], *token) for token in enumerate(ids, piece["start"])
        )
    assert actual == Counter(
        (row["doc_id"], *token)
        for row in make_edge_case_rows()
        for token in enumerate([*encoders[1](row["text"] or ""), 0])
    )
