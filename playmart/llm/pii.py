"""Detect and redact PII using gradient-boosted trees over candidate spans.

Values with a strict format are always treated as PII. For everything else, permissive patterns
generate overlapping candidates, and the trees score each one on its format and context. Per-kind
thresholds, calibrated on held-out examples, determine which candidates are redacted.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from playmart.functions.names import unique_column_name
from playmart.llm.batches import (
    ColumnBatch,
    map_batches,
    sanitize_text,
    with_text_columns,
)
from playmart.llm.boosting import BoostedTrees, fit_calibration, fit_trees, sigmoid
from playmart.llm.pii_examples import inject_synthetic_value
from playmart.llm.pii_spans import (
    PII_KINDS,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    find_rule_based_spans,
    extract_span_features,
)
from playmart.llm.sampling import sample_per_label
from playmart.session import single_row_df

PASSAGE_CHARS = 160
# Number of candidate spans scored per batch.
SCORING_BATCH_ROWS = 4096

_SPAN_ARRAY_TYPE = "array<struct<kind string, start int, end int, certain boolean>>"

LabelledExample = tuple[str, Span, bool]


@dataclass(frozen=True)
class PiiModel:
    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: Mapping[str, float]

    def _probabilities(self, text: str, spans: list[Span]) -> Iterator[float]:
        slope, intercept = self.calibration
        for start in range(0, len(spans), SCORING_BATCH_ROWS):
            features = [
                extract_span_features(text, span)
                for span in spans[start : start + SCORING_BATCH_ROWS]
            ]
            yield from sigmoid(
                slope * self.trees.margins(np.array(features, float)) + intercept
            )

    def spans(self, text: str) -> list[tuple[Span, bool]]:
        """Return rule-based spans and the best non-overlapping candidates, sorted by kind and start."""
        rule_spans = find_rule_based_spans(text)
        candidates = find_candidate_spans(text)
        detections = [(span, True) for span in rule_spans]
        occupied = _merge_overlapping_spans(rule_spans)
        ranked = sorted(
            zip(self._probabilities(text, candidates), candidates), reverse=True
        )
        for probability, span in ranked:
            index = bisect_left(occupied, span.end, key=lambda other: other.start)
            is_disjoint = not index or occupied[index - 1].end <= span.start
            if is_disjoint and probability >= self.thresholds[span.kind]:
                occupied.insert(index, span)
                detections.append((span, False))
        return sorted(detections, key=lambda detection: detection[0].order())

    def _suspects(self, texts: pa.Array) -> list[str | None]:
        """Return the texts, replacing those that fail the regex prefilter with None."""
        # Avoid Arrow's if_else here because it corrupts the strings of a sliced array.
        matches = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
        return [
            text.as_py() if is_match else None for text, is_match in zip(texts, matches)
        ]

    def find(self, texts: pa.Array) -> ColumnBatch:
        spans_by_text = (
            self.spans(text) if text else [] for text in self._suspects(texts)
        )
        return [
            [
                [(*span, is_certain) for span, is_certain in spans]
                for spans in spans_by_text
            ]
        ]

    def redact(self, texts: pa.Array) -> ColumnBatch:
        """Return each text with its PII spans replaced by placeholders, or null if it has none."""
        redacted = []
        for text in self._suspects(texts):
            spans = (
                _merge_overlapping_spans(span for span, _ in self.spans(text))
                if text
                else []
            )
            starts = [0, *(span.end for span in spans)]
            segments = [
                f"{text[start : span.start]}<{span.kind.upper()}>"
                for start, span in zip(starts, spans)
            ]
            redacted.append("".join(segments) + text[starts[-1] :] if spans else None)
        return [redacted]


def _merge_overlapping_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans by position and merge overlapping ones, keeping the kind of the first."""
    merged = []
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(merged[-1].end, span.end))
        else:
            merged.append(span)
    return merged


def _label_candidates(
    examples: Iterable[LabelledExample],
) -> Iterator[tuple[str, bool, list[float]]]:
    """Label the candidates overlapping each example's span. Only an exact match can be positive."""
    for text, target_span, is_pii in examples:
        for span in find_candidate_spans(text):
            if span.start < target_span.end and target_span.start < span.end:
                yield span.kind, is_pii and span == target_span, extract_span_features(
                    text, span
                )


def _generate_synthetic_candidates(
    each: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        text, rng = row["text"], Random(f"{row['rank']} {row['text']}")
        starts = (rng.randrange(max(1, len(text) - PASSAGE_CHARS)) for _ in range(each))
        examples = (
            inject_synthetic_value(text[start : start + PASSAGE_CHARS], rng)
            for start in starts
        )
        if candidates := list(_label_candidates(examples)):
            kinds, labels, features = zip(*candidates)
            yield kinds, labels, list(np.array(features, float))


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold in [0.5, 0.99] reaching ``precision`` on held-out data, else 0.99."""
    thresholds = np.linspace(0.5, 0.99, 50)
    predictions = probabilities >= thresholds[:, None]
    meets_precision = (predictions & labels).sum(axis=1) >= precision * predictions.sum(
        axis=1
    )
    return thresholds[meets_precision.argmax() if meets_precision.any() else -1]


def fit_pii_model(
    docs: DataFrame,
    max_docs: int = 400,
    num_examples: int = 8000,
    precision: float = 0.98,
) -> PiiModel:
    """Train on ``num_examples`` synthetic PII values and decoys injected into up to ``max_docs`` texts.

    Texts are sampled by ``doc_id``. If ``docs`` is empty, the values are used without surrounding
    text. A quarter of the candidates is held out to calibrate the probabilities and to select a
    threshold for each kind that targets ``precision``.
    """
    texts = docs.select("doc_id", lit(0).alias("label"), sanitize_text())
    blank_passage = single_row_df(docs.sparkSession).select(
        lit(0).alias("rank"), lit("").alias("text")
    )
    passages = (
        sample_per_label(texts, "doc_id", max_docs)
        .select("rank", "text")
        .union(blank_passage)
    )
    examples_per_doc = -(-num_examples // (docs.limit(max_docs).count() + 1))
    schema = "kind string, personal boolean, features array<double>"
    table = map_batches(
        passages, partial(_generate_synthetic_candidates, examples_per_doc), schema
    ).toArrow()
    kinds, labels = np.array(table["kind"].to_pylist()), table["personal"].to_numpy()
    features = pc.list_flatten(table["features"]).to_numpy().reshape(len(labels), -1)
    is_holdout = np.arange(len(labels)) % 4 == 0
    trees = fit_trees(features[~is_holdout], labels[~is_holdout])
    margins, labels, kinds = (
        trees.margins(features[is_holdout]),
        labels[is_holdout],
        kinds[is_holdout],
    )
    slope, intercept = calibration = fit_calibration(margins, labels)
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _select_threshold(
            probabilities[kinds == kind], labels[kinds == kind], precision
        )
        for kind in PII_KINDS
    }
    return PiiModel(trees, calibration, thresholds)


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add a ``pii`` column with the PII spans found in ``text``, sorted by kind and then by start.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, and a ``certain`` flag
    that is true for rule-based matches on format alone. Rule-based spans of different kinds may
    overlap. Null or empty texts have no spans, and long texts are scanned in full. Every row,
    including duplicates, is returned exactly once. Empty input gives empty output.
    """
    return with_text_columns(docs, "text", model.find, f"pii {_SPAN_ARRAY_TYPE}")


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each span found by ``find_pii`` with a placeholder for its kind, such as ``<EMAIL>``.

    Texts without PII, including nulls, are left unchanged.
    """
    redacted_col = unique_column_name("_redacted", docs)
    with_redacted = with_text_columns(
        docs, "text", model.redact, f"{redacted_col} string"
    )
    return with_redacted.withColumn("text", coalesce(redacted_col, "text")).drop(
        redacted_col
    )
