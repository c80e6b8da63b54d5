"""Language identification with string kernels (Ionescu, Popescu and Cahill, 2014).

The kernel counts the character n-grams, up to a maximum length, that two texts share, normalised
so that identical texts score 1. One-vs-rest kernel ridge regression is solved in the span of a
small set of landmark texts (the Nystrom method), which keeps the model size fixed.
"""

import random
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playmart.functions.names import unique_column_name
from playmart.llm.batches import (
    ColumnBatch,
    map_batches,
    sanitize_text,
    with_text_columns,
)
from playmart.llm.sampling import sample_per_label
from playmart.llm.text import to_letter_code_points
from playmart.session import Scratch

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 4
FEATURE_BITS = 16
# Number of texts per matrix multiplication, and number of characters hashed at a time.
MATMUL_BATCH_ROWS = 32
WINDOW_CHARS = 1 << 20
MAX_EXCERPT_WORDS = 40
# Longer texts saturate the feature vector, so they are scored as the mean over passages this long.
PASSAGE_CHARS = 1 << 18

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_VECTOR_DTYPE = np.dtype((np.float32, 1 << FEATURE_BITS))


def vectorize_texts(texts: list[str]) -> np.ndarray:
    """Return a unit vector of hashed n-grams for each text; the kernel is their dot product."""
    vectors = np.zeros(len(texts), _VECTOR_DTYPE)
    for vector, text in zip(vectors, texts):
        code_points = to_letter_code_points(text)
        for start in range(0, len(code_points), WINDOW_CHARS):
            window = code_points[start : start + WINDOW_CHARS + MAX_NGRAM_SIZE - 1]
            hashes = np.zeros_like(window)
            for offset in range(min(MAX_NGRAM_SIZE, len(window))):
                hashes = (
                    hashes[: len(window) - offset] ^ window[offset:]
                ) * _HASH_MULTIPLIER
                vector[(hashes >> np.uint32(32 - FEATURE_BITS)).astype(np.intp)] = 1
        vector *= 1 / np.sqrt(vector @ vector)
    return vectors


def _project_texts(texts: list[str], matrix: np.ndarray) -> np.ndarray:
    starts = range(0, len(texts), MATMUL_BATCH_ROWS)
    return np.vstack(
        [vectorize_texts(texts[i : i + MATMUL_BATCH_ROWS]) @ matrix for i in starts]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageIdModel:
    """A language classifier with one column of ``weights`` per language.

    ``weights`` is the product of the landmark vectors and their coefficients. Multiplying a text's
    vector by it is equivalent to multiplying its kernel row by the coefficients, but much cheaper.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    def _margins(self, texts: list[str]) -> np.ndarray:
        passage_counts = np.array([len(text) // PASSAGE_CHARS + 1 for text in texts])
        passages = [
            text[len(text) * i // count : len(text) * (i + 1) // count]
            for text, count in zip(texts, passage_counts.tolist())
            for i in range(count)
        ]
        sums = np.add.reduceat(
            _project_texts(passages, self.weights),
            np.cumsum(passage_counts) - passage_counts,
        )
        return sums / passage_counts[:, None]

    def predict(self, batch: pa.Array) -> ColumnBatch:
        texts = batch.to_pylist()
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        probs = _softmax(self._margins(texts))
        has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
        predictions = np.array(self.languages)[probs.argmax(axis=1)]
        return np.where(has_letters, predictions, UNDETERMINED), np.where(
            has_letters, probs.max(axis=1), 0
        )


def _sample_excerpt(text: str) -> str:
    """Deterministically sample a few consecutive words as a short-text training example."""
    words, rng = text.split(), random.Random(text)
    length = round(MAX_EXCERPT_WORDS ** rng.random())
    start = rng.randrange(max(1, len(words) - length))
    return " ".join(words[start : start + length])


def _build_training_examples(batch: pa.RecordBatch) -> tuple[list[str], list[str]]:
    texts = batch["text"].to_pylist()
    return batch["label"].to_pylist() * 2, [*texts, *map(_sample_excerpt, texts)]


def _encode_landmarks(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for batch in batches:
        vectors = (
            vectorize_texts([text]) for text in _build_training_examples(batch)[1]
        )
        yield [[np.packbits(vector > 0).tobytes() for vector in vectors]]


def _decode_landmark(bits: np.ndarray) -> np.ndarray:
    features = np.unpackbits(bits).astype(np.float32)
    return features / np.sqrt(features.sum())


def _compute_landmark_kernel(bits: np.ndarray) -> np.ndarray:
    overlaps = np.array([np.bitwise_count(bits & row).sum(axis=1) for row in bits])
    return overlaps / np.sqrt(np.outer(overlaps.diagonal(), overlaps.diagonal()))


def _compute_kernel_rows(
    bits: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for batch in batches:
        landmarks = np.fromiter(map(_decode_landmark, bits), _VECTOR_DTYPE, len(bits))
        labels, texts = _build_training_examples(batch)
        yield labels, [row.tobytes() for row in _project_texts(texts, landmarks.T)]


def _sharpness(margins: np.ndarray, one_hot_labels: np.ndarray) -> float:
    """Return the inverse temperature that best calibrates the softmax of ``margins``."""
    scales = np.geomspace(0.5, 16, 21)
    log_likelihoods = [
        np.log(_softmax(margins * scale)[one_hot_labels] + 1e-9).sum()
        for scale in scales
    ]
    return scales[np.argmax(log_likelihoods)]


def fit_language_id_model(
    labelled_df: DataFrame,
    texts_per_language: int = 1000,
    num_landmarks: int = 256,
    ridge: float = 0.01,
) -> LanguageIdModel:
    """Fit a model on ``text`` and ``lang``, using up to ``texts_per_language`` rows per language.

    Rows are sampled by ``doc_id``. About ``num_landmarks`` texts and excerpts, at least two per
    language, are used as landmarks. Rows with a null ``lang`` or no letters are ignored.
    """
    training_df = labelled_df.select(
        "doc_id", col("lang").alias("label"), sanitize_text()
    )
    with Scratch(labelled_df.sparkSession) as scratch:
        sample_df = sample_per_label(training_df, "doc_id", texts_per_language)
        sample_df = scratch.store(sample_df.filter(col("text").rlike(r"\p{L}")))
        languages = tuple(
            sorted(row.label for row in sample_df.select("label").distinct().collect())
        )
        if not languages:
            return LanguageIdModel((), np.zeros((1 << FEATURE_BITS, 0), np.float32))
        landmarks_df = sample_df.orderBy("rank", "label").limit(
            max(num_landmarks // 2, len(languages))
        )
        packed = (
            map_batches(landmarks_df, _encode_landmarks, "bits binary")
            .toArrow()[0]
            .to_pylist()
        )
        bits = np.array([np.frombuffer(row, np.uint8) for row in sorted(packed)])
        kernel_rows = map_batches(
            sample_df,
            partial(_compute_kernel_rows, bits),
            "label string, kernel binary",
        )
        kernel_rows = kernel_rows.toArrow()
    kernel = np.array(
        [np.frombuffer(row, np.float32) for row in kernel_rows[1].to_pylist()],
        np.float64,
    )
    one_hot_labels = np.array(kernel_rows[0].to_pylist())[:, None] == np.array(
        languages
    )
    # Diagonal jitter keeps the matrix non-singular when there are duplicate landmarks.
    normal_matrix = kernel.T @ kernel + ridge * (
        _compute_landmark_kernel(bits) + 1e-3 * np.eye(len(bits))
    )
    coefficients = np.linalg.solve(
        normal_matrix, kernel.T @ np.where(one_hot_labels, 1.0, -1.0)
    )
    coefficients *= _sharpness(kernel @ coefficients, one_hot_labels)
    weights = sum(
        map(np.outer, map(_decode_landmark, bits), coefficients.astype(np.float32))
    )
    return LanguageIdModel(languages, weights)


def identify_languages(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, using only ``text``.

    Texts that are null, empty or have no letters get ``und`` with score 0, as do all texts if the
    model has no languages. Ties are broken alphabetically. Very long texts are not truncated but
    scored as the mean over all their passages. Each input row, including duplicates, produces one
    output row; empty input returns an empty DataFrame.
    """
    return with_text_columns(
        docs, "text", model.predict, "lang_pred string, score double"
    )


def filter_by_language(
    docs: DataFrame, model: LanguageIdModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the ``docs`` that score at least ``min_score`` in one of the model's languages.

    Texts with no letters are always dropped. If the model has no languages, all others are kept.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    language_col = unique_column_name("_language", docs)
    score_col = unique_column_name("_score", docs)
    scored_df = with_text_columns(
        docs, "text", model.predict, f"{language_col} string, {score_col} double"
    )
    is_accepted = (col(language_col) != UNDETERMINED) & (col(score_col) >= min_score)
    return scored_df.filter(is_accepted).drop(language_col, score_col)
