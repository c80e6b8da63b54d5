import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from playmart.llm import language_model, queries
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_dicts,
    split_words,
)


def _tokenize(row: dict) -> list:
    return [*split_words(row["text"]), None]


def _get_trigrams(row: dict) -> list[tuple]:
    padded = ["start", "start", *_tokenize(row)]
    return list(zip(padded, padded[1:], padded[2:]))


@pytest.mark.parametrize(
    "fan_out", [language_model.FAN_OUT, 2], ids=["direct", "two relays"]
)
def test_scores_match_reference_trigram_model(spark, monkeypatch, fan_out):
    monkeypatch.setattr(language_model, "FAN_OUT", fan_out)
    weights = np.append(0, np.linspace(0.2, 0.9, language_model.NUM_BUCKETS - 1))
    monkeypatch.setattr(language_model, "mixture_weights", lambda *args: weights)
    rows = make_edge_case_rows()
    train_rows = [
        row for row in rows if row["doc_id"] is not None and row["doc_id"] % 4
    ]
    train_ngrams = [
        ngram[-size:]
        for row in train_rows
        for ngram in _get_trigrams(row)
        for size in (1, 2, 3)
    ]
    ngram_counts = Counter(train_ngrams)
    context_counts = Counter(ngram[:-1] for ngram in train_ngrams)
    total_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)

    def compute_probability(ngram: tuple) -> float:
        interpolated = 1 / (vocab_size + 1)
        for suffix in (ngram[-1:], ngram[-2:], ngram):
            weight = weights[context_counts[suffix[:-1]].bit_length()]
            interpolated += weight * (
                ngram_counts[suffix] / max(context_counts[suffix[:-1]], 1)
                - interpolated
            )
        return interpolated

    def compute_expected(row: dict) -> tuple:
        unigram_counts = [ngram_counts[token,] for token in _tokenize(row)]
        base_score = sum(
            math.log10((count + 0.5) / (total_tokens + 0.5 * (vocab_size + 1)))
            for count in unigram_counts
        )
        score = sum(
            math.log10(compute_probability(ngram)) for ngram in _get_trigrams(row)
        )
        return (
            row["doc_id"] or -1,
            len(unigram_counts),
            sum(map(bool, unigram_counts)),
            total_tokens,
            base_score,
            score,
        )

    scores_df = language_model.score_texts(
        make_documents_df(spark, rows), col("doc_id") % 4 != 0
    )
    columns = "n_tokens", "n_known", "train_tokens", "base_score", "score"
    actual = [
        (row["doc_id"] or -1, *(row[column] for column in columns))
        for row in collect_dicts(scores_df)
    ]
    assert np.array(sorted(actual)) == pytest.approx(
        np.array(sorted(map(compute_expected, rows)))
    )


def test_shuffled_rows_scale_roughly_linearly_with_corpus_size(spark, monkeypatch):
    original_answers = language_model._answers
    request_counts = []

    def count_requests(requests_df, *args):
        request_counts[-1] += requests_df.count()
        return original_answers(requests_df, *args)

    monkeypatch.setattr(language_model, "_answers", count_requests)
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 201)
    monkeypatch.setattr(language_model, "FAN_OUT", 9)
    original_cut_blocks = language_model._cut_blocks
    monkeypatch.setattr(
        language_model,
        "_cut_blocks",
        lambda batches: original_cut_blocks(batches, limit=1),
    )
    for num_blocks in (8, 80):
        request_counts.append(0)
        rows = [
            {"doc_id": doc_id, "text": generate_text(doc_id, 200)}
            for doc_id in range(num_blocks)
        ]
        language_model.score_texts(
            make_documents_df(spark, rows), lit(True), order=1, tuning_share=0
        )
    # The larger corpus uses a two-stage shuffle. A direct shuffle would write 80 * 80 rows.
    assert request_counts[0] == 8 * 8 and request_counts[1] <= 2 * 80 * 9


def test_expectation_maximisation_recovers_known_mixture():
    higher_order = np.array([0.7, 0.3, 0.0])
    lower_order = np.array([0.1, 0.3, 0.6])
    token_counts = np.concatenate(
        [
            1e6 * (weight * higher_order + (1 - weight) * lower_order)
            for weight in (0.2, 0.75)
        ]
    )
    buckets = np.repeat([1, 2], 3)
    ratios = np.tile(higher_order / lower_order, 2)
    weights = language_model.mixture_weights(buckets, ratios, token_counts)
    assert weights[:4] == pytest.approx([0, 0.2, 0.75, 0.75], abs=1e-3)


def test_held_out_likelihood_exceeds_unigram_baseline(spark, sample_dir):
    held_out = collect_dicts(
        queries.language_model_scores(spark, sample_dir).filter("held_out")
    )
    assert sum(row["score"] for row in held_out) > sum(
        row["base_score"] for row in held_out
    )
