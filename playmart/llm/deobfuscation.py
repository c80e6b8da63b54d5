"""Restore words obfuscated with leetspeak, spacing or repeated letters.

Obfuscation is modelled as a noisy channel. Each character of a suspect word has a few candidate
replacements, each with a cost, which form a lattice. The Viterbi algorithm finds the path with
the lowest combined cost under the channel and a character language model trained on the corpus.
The decoded word must be in the corpus vocabulary, which leaves "mp3" unchanged. Doubled letters,
a trailing symbol and a split word also occur in normal spelling, as in "too", "A+" or "a part",
so in those cases the correction must also have a clearly lower cost and replace a rare spelling.
"""

import math
import re
import string
import sys
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playmart.llm.batches import (
    ColumnBatch,
    map_batches,
    rebatch_by_text_size,
    sanitize_text,
)
from playmart.llm.text import SPACE, to_letter_code_points, normalize_letters

# Candidate letters for each leetspeak character.
LEET_MAP = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
}
LEET_MAP |= {"@": "a", "$": "s", "!": "i", "+": "t"}
SEPARATORS = " .-_*"
# Channel costs in nats: decoding a leetspeak character as a letter or as itself, dropping a
# repeated character, and dropping or keeping a separator between spaced letters.
LEET_COST = 1.0
LITERAL_COST = 4.0
REPEAT_COST = 1.5
JOIN_COST = 0.2
SPLIT_COST = 2.0
# Extra cost of treating a pattern that also occurs in normal spelling as obfuscation.
AMBIGUITY_PENALTY = 4.0
# A symbol is a word boundary, a letter from a to z, or one of five classes of other letters.
SYMBOL_BITS, ORDER = 5, 4
# Pseudo-count given to the lower-order estimate when smoothing.
SMOOTHING = 8.0
WORD_CACHE_SIZE = 1 << 17
# Words are counted in hash buckets. A spelling is in the vocabulary once its count reaches both
# ESTABLISHED_USES and the mean bucket count, which is about one occurrence per million words.
WORD_BUCKETS, ESTABLISHED_USES = 1 << 20, 5
# A spelling that costs this many nats more than its count implies is treated as a hash collision.
COLLISION_PENALTY = 8.0

_NUM_SYMBOLS = 1 << SYMBOL_BITS
_NUM_NGRAMS = _NUM_SYMBOLS**ORDER
_CONTEXT_MASK = _NUM_SYMBOLS ** (ORDER - 1) - 1
_LETTER = r"[^\W\d_]"
_SIGN = f"[{re.escape(''.join(LEET_MAP))}]"
_SINGLE_CHAR_PATTERN = f"(?:{_LETTER}|{_SIGN})"
_SPACED_LETTERS_PATTERN = rf"[\"'(]?(?:{_SINGLE_CHAR_PATTERN}[{re.escape(SEPARATORS)}]){{2,}}{_SINGLE_CHAR_PATTERN}(?!\w)"
_OBFUSCATED_PATTERN = (
    rf"{_SIGN}{_LETTER}|(?P<letter>{_LETTER})(?:(?P=letter){{2}}|[0-9]|\$(?!\$\$))"
)
_OBFUSCATED_RE = re.compile(_OBFUSCATED_PATTERN)
_AMBIGUOUS_PATTERN = (
    rf"{_SIGN}{_LETTER}|(?P<letter>{_LETTER})(?:(?i:(?P=letter))|{_SIGN}|[0-9])"
)
_SUSPECT_WORD_RE = re.compile(
    rf"(?<!\S)(?:(?P<spaced>{_SPACED_LETTERS_PATTERN})|\S*?(?:{_AMBIGUOUS_PATTERN})\S*)"
)
_REPEATED_LETTER_RE = re.compile(rf"(?<=({_LETTER}))\1", re.IGNORECASE)
# Ordinals, email addresses and URLs.
_ALLOWLIST_RE = re.compile(
    r"^\W*[0-9]*(?:1st|2nd|3rd|[0-9]th)\W*$|@[\w-]+\.\w|://", re.IGNORECASE
)

ScoredCandidates = list[tuple[str, float]]


@cache
def _get_symbol_table() -> np.ndarray:
    table = (27 + np.arange(sys.maxunicode + 1) % 5).astype(np.int32)
    table[SPACE], table[ord("a") : ord("z") + 1] = 0, np.arange(1, 27)
    return table


def _encode_code_points(code_points: np.ndarray) -> np.ndarray:
    return _get_symbol_table().take(code_points)


@cache
def _encode_char(char: str) -> int:
    return int(_encode_code_points(to_letter_code_points(char))[1])


def _word_bucket(word: str) -> int:
    return zlib.crc32(word.encode()) % WORD_BUCKETS


@cache
def _normalize_letter(char: str) -> str:
    return normalize_letters(char)[1]


def _extract_letter_runs(word: str) -> set[str]:
    """Return the words ``normalize_letters`` yields, avoiding its array overhead on short input."""
    return set("".join(map(_normalize_letter, word)).split())


@cache
def _get_char_class_tables() -> np.ndarray:
    """Return code point lookup tables for whitespace, leetspeak or digits, and separators.

    The last entry of each table represents all higher code points.
    """
    chars = list(map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 2)))
    predicates = (
        str.isspace,
        {*LEET_MAP, *string.digits}.__contains__,
        SEPARATORS.__contains__,
    )
    return np.array([list(map(predicate, chars)) for predicate in predicates])


def find_suspect_words(text: str) -> Iterator[re.Match]:
    """Yield the words and runs of spaced letters that may be obfuscated, from left to right.

    The regex is slow, so it is only tried at words with a leetspeak character or digit, a repeated
    character, or two separators one character apart. Every match contains one of these.
    """
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    letters = to_letter_code_points(text)
    is_space, is_suspect, is_separator = (
        table.take(code_points, mode="clip") for table in _get_char_class_tables()
    )
    # Outside ASCII, the regex also treats numerals such as fractions as letters.
    is_suspect[:-1] |= (letters[:-1] == letters[1:]) & (
        (letters != SPACE) | (code_points > 127)
    )[:-1]
    is_suspect[:-3] |= is_separator[1:-2] & is_separator[3:]
    starts, end = np.flatnonzero(is_space), 0
    for start in starts[np.logical_or.reduceat(is_suspect, starts)].tolist():
        if start >= end and (match := _SUSPECT_WORD_RE.match(text, start)):
            end = match.end()
            yield match


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    """Yield the nonzero counts by index: character n-grams first, then word hash buckets."""
    counts = np.zeros(_NUM_NGRAMS + WORD_BUCKETS, np.int64)
    for batch in rebatch_by_text_size(batches, 1 << 20):
        text = " ".join(batch["text"].to_pylist())
        symbols = _encode_code_points(to_letter_code_points(text))
        ngrams = symbols.copy()
        in_word = np.ones(len(symbols), bool)
        # Contexts do not cross word boundaries.
        for lag in range(1, ORDER):
            in_word[lag:] &= symbols[:-lag] > 0
            ngrams[lag:] |= symbols[:-lag] * in_word[lag:] << lag * SYMBOL_BITS
        counts[:_NUM_NGRAMS] += np.bincount(ngrams, minlength=_NUM_NGRAMS)
        word_counts = Counter(normalize_letters(text).split())
        buckets = np.fromiter(map(_word_bucket, word_counts), np.int64)
        np.add.at(
            counts[_NUM_NGRAMS:], buckets, np.fromiter(word_counts.values(), np.int64)
        )
    counts[0] = 0
    yield np.flatnonzero(counts), counts[counts > 0]


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram costs in nats, given a three-symbol context, and hashed word counts."""

    costs: np.ndarray
    word_counts: np.ndarray
    established: float

    def _readings(self, word: str, spaced: bool) -> Iterator[ScoredCandidates]:
        """Yield each character's candidates and their costs, starting with the character itself."""
        for i, char in enumerate(word):
            if char in LEET_MAP:
                candidates = [
                    (char, LITERAL_COST),
                    *((letter, LEET_COST) for letter in LEET_MAP[char]),
                ]
            elif spaced and char in SEPARATORS:
                candidates = [(char, SPLIT_COST), ("", JOIN_COST)]
            else:
                candidates = [(char, 0.0)]
            is_repeat = char.lower() == word[i - 1 : i].lower()
            if char == "!" and not any(map(str.isalnum, word[i + 1 : i + 3])):
                candidates = [(char, 0.0), (LEET_MAP[char], AMBIGUITY_PENALTY)]
            elif is_repeat and (char.isalpha() or char in LEET_MAP):
                candidates.append(("", REPEAT_COST))
            yield candidates

    def _cheapest(self, lattice: Iterable[ScoredCandidates]) -> tuple[float, str]:
        costs = memoryview(self.costs)
        # Lowest-cost path to each context, stored as a linked list of candidates in reverse order.
        paths = {0: (0.0, None)}
        for candidates in lattice:
            next_paths = {}
            for context, (cost, backpointer) in paths.items():
                for candidate, channel_cost in candidates:
                    next_context, total = context, cost + channel_cost
                    if candidate:
                        ngram = context << SYMBOL_BITS | _encode_char(candidate)
                        next_context = (
                            ngram & _CONTEXT_MASK if ngram % _NUM_SYMBOLS else 0
                        )
                        total += costs[ngram]
                    if (
                        next_context not in next_paths
                        or total < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = total, (candidate, backpointer)
            paths = next_paths
        totals = {
            context: paths[context][0] + costs[context << SYMBOL_BITS]
            for context in paths
        }
        best_context = min(totals, key=totals.get)
        backpointer = paths[best_context][1]
        candidates = []
        while backpointer:
            candidate, backpointer = backpointer
            candidates.append(candidate)
        return totals[best_context], "".join(reversed(candidates))

    def _is_commoner(self, word: str, candidate: str) -> bool:
        """Check that ``candidate`` only replaces rare spellings in ``word`` with more frequent ones."""
        before, after = (_extract_letter_runs(form) for form in (word, candidate))
        original_count = max(
            (self.word_counts[_word_bucket(part)] for part in before - after), default=0
        )
        candidate_count = min(
            (self.word_counts[_word_bucket(part)] for part in after - before), default=0
        )
        return original_count < min(candidate_count, self.established)

    @cached_property
    def _words(self) -> float:
        return float(self.word_counts.sum())

    def _is_known(self, word: str) -> bool:
        """Check whether a run of lowercase letters is in the corpus vocabulary."""
        count = self.word_counts[_word_bucket(word)]
        if count < self.established:
            return False
        cost, _ = self._cheapest([(char, 0.0)] for char in word)
        return cost < math.log(self._words / count) + COLLISION_PENALTY

    def _is_plain_double(self, word: str) -> bool:
        """Check whether the only alternative, collapsing one doubled letter, would be rejected."""
        collapsed, num_repeats = _REPEATED_LETTER_RE.subn("", word)
        return (
            num_repeats == 1
            and LEET_MAP.keys().isdisjoint(word)
            and not self._is_commoner(word, collapsed)
        )

    def decode(self, word: str, spaced: bool = False) -> str:
        """Return the most likely original form of a word or a run of ``spaced`` letters."""
        if not spaced and self._is_plain_double(word):
            return word
        cost, decoded = self._cheapest(self._readings(word, spaced))
        if decoded == word or spaced:
            return decoded
        if _ALLOWLIST_RE.search(word):
            return word
        if _OBFUSCATED_RE.search(word):
            return (
                decoded
                if all(map(self._is_known, normalize_letters(decoded).split()))
                else word
            )
        if not self._is_commoner(word, decoded):
            return word
        original_cost, _ = self._cheapest(
            candidates[:1] for candidates in self._readings(word, spaced)
        )
        return decoded if cost + AMBIGUITY_PENALTY < original_cost else word

    def _cheaper_closed(self, code_points: np.ndarray, gaps: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the ``gaps`` that cost less to remove than to keep.

        The two paths converge once the gap leaves the n-gram context, so only that span is scored.
        """
        windows = _encode_code_points(
            code_points.take(np.arange(1 - ORDER, ORDER)[:, None] + gaps, mode="clip")
        )

        def score_path(path: Iterable[np.ndarray], context: np.ndarray | int) -> tuple:
            total = 0.0
            for symbols in path:
                ngrams = context << SYMBOL_BITS | symbols
                total = total + self.costs.take(ngrams)
                context = (ngrams & _CONTEXT_MASK) * (symbols > 0)
            return total, context

        _, context = score_path(windows[: ORDER - 1], 0)
        savings = (
            score_path(windows[ORDER - 1 :], context)[0]
            - score_path(windows[ORDER:], context)[0]
        )
        return savings > JOIN_COST + AMBIGUITY_PENALTY

    def _belong_together(self, first: str, second: str) -> bool:
        min_count = min(
            self.word_counts[_word_bucket(part)] for part in (first, second)
        )
        return min_count < self.established and self._is_known(first + second)

    def _mend_breaks(self, text: str) -> str:
        """Remove single separators that split a word, as in "st.upid" or "id iot"."""
        code_points = to_letter_code_points(text)
        gaps = np.flatnonzero(code_points == SPACE)
        cuts = [-1]
        for i in np.flatnonzero(self._cheaper_closed(code_points, gaps[1:-1])):
            prev_gap, gap, next_gap = gaps[i : i + 3] - 1
            parts = normalize_letters(text[prev_gap + 1 : next_gap]).split()
            if text[gap] in SEPARATORS and self._belong_together(*parts):
                cuts.append(gap)
        return "".join(
            text[start + 1 : stop] for start, stop in zip(cuts, [*cuts[1:], None])
        )

    def restorer(self) -> Callable[[str], str]:
        """Return a function that deobfuscates a text, with an LRU cache of decoded words."""
        decode = lru_cache(WORD_CACHE_SIZE)(self.decode)

        def restore(text: str) -> str:
            pieces, end = [], 0
            for match in find_suspect_words(text):
                pieces += text[end : match.start()], decode(
                    match[0], bool(match["spaced"])
                )
                end = match.end()
            return self._mend_breaks("".join([*pieces, text[end:]]))

        return restore


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit character n-gram and word counts on the untruncated ``text``, in fixed-size tables."""
    partial_counts_df = map_batches(
        docs.select(sanitize_text()), _count_ngrams, "gram long, n long"
    )
    indices, totals = partial_counts_df.groupBy("gram").sum("n").toArrow().columns
    counts = np.zeros(_NUM_NGRAMS + WORD_BUCKETS)
    counts[indices.to_numpy()] = totals.to_numpy()
    counts, word_counts = np.split(counts, [_NUM_NGRAMS])
    probabilities = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
    for order in range(1, ORDER + 1):
        ngram_counts = counts.reshape(-1, *[_NUM_SYMBOLS] * order).sum(axis=0)
        totals = ngram_counts.sum(axis=-1, keepdims=True)
        probabilities = (ngram_counts + SMOOTHING * probabilities) / (
            totals + SMOOTHING
        )
    costs = -np.log(probabilities).ravel().astype(np.float32)
    # Non-letters outside a word have zero cost.
    costs[0] = 0
    return CharacterModel(
        costs, word_counts.astype(np.float32), max(ESTABLISHED_USES, word_counts.mean())
    )
