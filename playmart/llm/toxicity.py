"""Toxicity scoring on deobfuscated text.

A single abusive word makes a text toxic regardless of its length, so the model is a noisy-OR: each
word or stem in a learned lexicon has an independent probability of making a text toxic. An often
harmless term is stronger evidence in a text with a high density of lexicon terms, so each term has
a separate probability for every density level that the text reaches.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, log, when

from playmart.llm.batches import (
    ColumnBatch,
    map_batches,
    rebatch_by_text_size,
    sanitize_text,
    with_text_columns,
)
from playmart.llm.deobfuscation import CharacterModel, fit_character_model
from playmart.llm.sampling import sample_per_label
from playmart.llm.text import Words, normalize_letters, shingle_hashes
from playmart.session import Scratch

STEM_LENGTHS = range(4, 9)
# Thresholds per level: (minimum number, minimum fraction) of a text's words in the lexicon.
DENSITY_LEVELS = ((1, 0.0), (2, 0.005), (2, 0.01), (3, 0.015))
# The cap on a term's count per text, and the minimum log-likelihood ratio to select a term.
VOTES_PER_TEXT = 4
MIN_EVIDENCE = 8.0
MIN_TOXIC_TEXTS = 3
# Smoothing prior: the pseudo-count of clean texts that contain each term.
PRIOR_CLEAN_TEXTS = 0.3
EM_STEPS = 30


class _TermMatcher:
    """Aho-Corasick term matcher. Every term starts with a space; whole words also end with one."""

    def __init__(self, terms: Sequence[str]):
        self._automaton = ahocorasick.Automaton()
        for term_id, term in enumerate(terms):
            self._automaton.add_word(term, (term_id, len(term)))
        self._automaton.make_automaton()

    def causes(self, text: str) -> list[int]:
        """Return a feature id for each pair of matched term and density level ``text`` reaches."""
        matches = (
            list(self._automaton.iter(normalize_letters(text)))
            if len(self._automaton)
            else []
        )
        if not matches:
            return []
        num_matched = len({end - length for end, (_, length) in matches})
        num_words = len(text.split())
        num_levels = sum(
            num_matched >= max(min_count, min_ratio * num_words)
            for min_count, min_ratio in DENSITY_LEVELS
        )
        term_ids = sorted({term_id for _, (term_id, _) in matches})
        return [
            term_id * len(DENSITY_LEVELS) + level
            for term_id in term_ids
            for level in range(num_levels)
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model with per-feature probabilities (``chances``) and a background ``leak``."""

    characters: CharacterModel
    terms: Sequence[str]
    chances: np.ndarray
    leak: float

    @cached_property
    def _tools(self) -> tuple:
        return self.characters.restorer(), _TermMatcher(self.terms)

    def score(self, batch: pa.Array) -> ColumnBatch:
        restore, matcher = self._tools
        texts = batch.to_pylist()
        restored = list(map(restore, texts))
        clean_probs = np.array(
            [np.prod(1 - self.chances[matcher.causes(text)]) for text in restored]
        )
        changed_texts = [
            new if new != old else None for old, new in zip(texts, restored)
        ]
        return 1 - (1 - self.leak) * clean_probs, changed_texts


def _restore_sample(
    model: CharacterModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    restore = model.restorer()
    for batch in rebatch_by_text_size(batches):
        shingles = (
            shingle_hashes(words, 5)
            for words in Words.of(batch["text"]).hashes_by_text()
        )
        dedup_keys = np.array(
            [hashes[0] if len(hashes) else 0 for hashes in shingles], np.uint64
        )
        texts = list(map(restore, batch["text"].to_pylist()))
        yield batch["label"], batch["label_rows"], dedup_keys.view(np.int64), texts


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for batch in rebatch_by_text_size(batches):
        for label in (True, False):
            term_freqs, doc_freqs = Counter(), Counter()
            for text in batch.filter(pc.field("label") == label)["text"].to_pylist():
                words = normalize_letters(text).split()
                term_counts = Counter(f" {word} " for word in words)
                for length in STEM_LENGTHS:
                    term_counts.update(
                        f" {word[:length]}" for word in words if len(word) >= length
                    )
                doc_freqs.update(term_counts.keys())
                term_freqs.update(
                    {
                        term: min(count, VOTES_PER_TEXT)
                        for term, count in term_counts.items()
                    }
                )
            yield [label] * len(term_freqs), list(term_freqs), list(
                term_freqs.values()
            ), list(doc_freqs.values())


def _select_candidate_terms(term_counts: DataFrame) -> list[str]:
    """Return terms that occur in several toxic texts and are significantly over-represented."""

    def sum_for_label(col_name: str, label: bool) -> Column:
        return F.sum(when(col("label") == label, col(col_name)).otherwise(0))

    toxic_total, clean_total = term_counts.agg(
        sum_for_label("votes", True), sum_for_label("votes", False)
    ).first()
    if not toxic_total or not clean_total:
        return []
    base_rate = toxic_total / (toxic_total + clean_total)
    toxic = col("toxic")
    clean = col("clean")
    toxic_rate = toxic / (toxic + clean)
    clean_llr = when(
        clean > 0, clean * log((1 - toxic_rate) / (1 - base_rate))
    ).otherwise(0)
    terms = (
        term_counts.groupBy("term")
        .agg(
            sum_for_label("votes", True).alias("toxic"),
            sum_for_label("votes", False).alias("clean"),
            sum_for_label("texts", True).alias("texts"),
        )
        .filter((col("texts") >= MIN_TOXIC_TEXTS) & (toxic_rate > base_rate))
        .select(
            "term", (toxic * log(toxic_rate / base_rate) + clean_llr).alias("evidence")
        )
        .filter(col("evidence") >= MIN_EVIDENCE)
    )
    return [row.term for row in terms.orderBy(desc("evidence"), "term").collect()]


def _extract_features(
    terms: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    matcher = _TermMatcher(terms)
    for batch in batches:
        feature_ids = [matcher.causes(text) for text in batch["text"].to_pylist()]
        yield batch["label"], batch["label_rows"], feature_ids


def fit_noisy_or(
    text_ids: np.ndarray,
    feature_ids: np.ndarray,
    is_toxic: np.ndarray,
    weights: np.ndarray,
    num_features: int,
) -> tuple[np.ndarray, float]:
    """Estimate each feature's probability and the leak probability by expectation-maximisation.

    Text ``text_ids[i]`` contains feature ``feature_ids[i]``. The probability of a feature that only
    co-occurs with stronger predictors shrinks towards zero.
    """
    prior = PRIOR_CLEAN_TEXTS * weights.max(initial=1)
    exposure = np.bincount(feature_ids, weights[text_ids], num_features) + prior
    probs = (
        np.bincount(feature_ids, (weights * is_toxic)[text_ids], num_features)
        / exposure
    )
    leak = 0.01
    for _ in range(EM_STEPS):
        clean_probs = np.exp(
            np.bincount(text_ids, np.log1p(-probs[feature_ids]), len(is_toxic))
        ) * (1 - leak)
        posterior_scale = weights * is_toxic / (1 - clean_probs)
        probs = np.minimum(
            probs
            * np.bincount(feature_ids, posterior_scale[text_ids], num_features)
            / exposure,
            0.999,
        )
        leak = (leak * posterior_scale.sum() + 0.01) / (weights.sum() + 1)
    return probs, leak


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, texts_per_label: int = 3000
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and the lexicon on the labelled ones.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Up to ``texts_per_label`` texts are sampled
    per label and weighted to represent the full class; near-duplicates count once. Null ids and
    labels are ignored, and an id with conflicting labels is treated as toxic. If either class is
    missing, the lexicon is empty and all texts get the same score.
    """
    char_model = fit_character_model(docs)
    doc_labels = labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("label"))
    with Scratch(docs.sparkSession) as scratch:
        sampled_labels = scratch.store(
            sample_per_label(doc_labels, "doc_id", texts_per_label)
        )
        # Safe to broadcast because the sample size is bounded.
        texts = docs.select("doc_id", sanitize_text()).join(
            broadcast(sampled_labels), "doc_id"
        )
        schema = "label boolean, label_rows long, origin long, text string"
        restored = map_batches(texts, partial(_restore_sample, char_model), schema)
        dedup_aggs = [F.min(name).alias(name) for name in ("label_rows", "text")]
        sample = scratch.store(restored.groupBy("label", "origin").agg(*dedup_aggs))
        schema = "label boolean, term string, votes long, texts long"
        term_counts = map_batches(sample, _count_terms, schema)
        terms = _select_candidate_terms(scratch.store(term_counts))
        schema = "label boolean, label_rows long, causes array<int>"
        table = (
            map_batches(sample, partial(_extract_features, terms), schema)
            .toArrow()
            .combine_chunks()
        )
    is_toxic = table["label"].to_numpy()
    weights = np.maximum(table["label_rows"].to_numpy() / texts_per_label, 1)
    text_ids = pc.list_parent_indices(table["causes"]).to_numpy()
    feature_ids = pc.list_flatten(table["causes"]).to_numpy()
    num_features = len(terms) * len(DENSITY_LEVELS)
    probs, leak = fit_noisy_or(text_ids, feature_ids, is_toxic, weights, num_features)
    return ToxicityModel(char_model, terms, probs, leak)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic, and ``restored_text``.

    Null and empty texts score the same as a text with no lexicon terms, and long texts are not
    truncated. Returns one row per input row, including duplicates; empty input gives empty output.
    """
    scored = with_text_columns(
        docs, "text", model.score, "score double, restored_text string"
    )
    return scored.withColumn("restored_text", coalesce("restored_text", "text"))
