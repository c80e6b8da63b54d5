import numpy as np
import pyarrow as pa
import pytest

from playmart.llm import language_id, queries
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_dicts,
)
from tests.support import read_input_rows


def test_kernel_counts_shared_ngrams_of_all_lengths():
    def get_ngrams(text: str) -> set[str]:
        padded = f" {text} "
        return {
            padded[i : i + size] for size in range(1, 5) for i in range(len(padded))
        }

    first, second = "pineapple pi", "apple pie"
    vectors = language_id.vectorize_texts([first, second.upper()])
    num_shared = len(get_ngrams(first) & get_ngrams(second))
    expected = num_shared / (len(get_ngrams(first)) * len(get_ngrams(second))) ** 0.5
    assert vectors[0] @ vectors[1] == pytest.approx(expected, abs=1e-6)


def test_preserves_ngrams_across_window_boundaries(monkeypatch):
    expected = language_id.vectorize_texts([generate_text(1, 30)])
    monkeypatch.setattr(language_id, "WINDOW_CHARS", 5)
    assert np.array_equal(language_id.vectorize_texts([generate_text(1, 30)]), expected)


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(
    spark, monkeypatch
):
    monkeypatch.setattr(language_id, "_sharpness", lambda *args: 1.0)
    rows, ridge = make_edge_case_rows()[:18], 0.1
    model = language_id.fit_language_id_model(
        make_documents_df(spark, rows), ridge=ridge
    )
    texts = [row["text"] for row in rows]
    train_vectors = language_id.vectorize_texts(
        [*texts, *map(language_id._sample_excerpt, texts)]
    )
    labels = np.array([row["lang"] for row in rows] * 2)[:, None] == np.array(
        model.languages
    )
    dual_coefs = np.linalg.solve(
        train_vectors @ train_vectors.T + ridge * np.eye(len(train_vectors)),
        np.where(labels, 1.0, -1.0),
    )
    test_vectors = language_id.vectorize_texts(
        [generate_text(99, 20, lang) for lang in SYLLABLES]
    )
    assert test_vectors @ model.weights == pytest.approx(
        test_vectors @ train_vectors.T @ dual_coefs, abs=1e-3
    )


def test_tie_resolves_to_first_language():
    model = language_id.LanguageIdModel(
        ("de", "en"), np.zeros((1 << language_id.FEATURE_BITS, 2))
    )
    assert [column[0] for column in model.predict(pa.array(["word"]))] == ["de", 0.5]


def test_identifies_very_long_text_with_high_confidence(spark, large_dir):
    model = language_id.fit_language_id_model(
        queries.load_table(spark, large_dir, "documents"), 200
    )
    english_texts = (
        row["text"]
        for row in read_input_rows(large_dir, "documents")
        if row["lang"] == "en"
    )
    [language], [score] = model.predict(pa.array([" ".join(english_texts)]))
    assert language == "en" and score > 0.95


def test_identifies_short_texts_and_marks_non_alphabetic_texts_undetermined(spark):
    model = language_id.fit_language_id_model(
        make_documents_df(spark, make_edge_case_rows())
    )
    rows = [
        {"text": generate_text(seed, 4, lang), "lang": lang}
        for lang in SYLLABLES
        for seed in (90, 91)
    ]
    rows += [{"text": text, "lang": "und"} for text in (None, "", "12 + 3 😀")]
    for row in collect_dicts(
        language_id.identify_languages(make_documents_df(spark, rows), model)
    ):
        assert row["lang_pred"] == row["lang"]
        assert row["score"] == 0 if row["lang"] == "und" else 0.5 < row["score"] <= 1


def test_filter_drops_only_non_alphabetic_texts_without_labels(spark):
    docs_df = make_documents_df(
        spark, [{"doc_id": 1, "text": "word"}, {"doc_id": 2, "text": "12"}]
    )
    model = language_id.fit_language_id_model(docs_df)
    predictions = collect_dicts(language_id.identify_languages(docs_df, model))
    assert {row["lang_pred"] for row in predictions} == {"und"}
    assert [
        row["doc_id"]
        for row in collect_dicts(language_id.filter_by_language(docs_df, model))
    ] == [1]


def test_held_out_accuracy(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_input_rows(sample_dir, "documents")
    }
    held_out = collect_dicts(
        queries.predicted_languages(spark, sample_dir).filter("held_out")
    )
    assert sum(
        row["lang_pred"] == labels[row["doc_id"]] for row in held_out
    ) >= 0.98 * len(held_out)
