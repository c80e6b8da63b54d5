"""Word splitting, hashing and letter normalization of text, using NumPy arrays."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SPACE = ord(" ")
# A word is a sequence of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each string."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, split on ASCII whitespace with ASCII letters lowercased."""

    vocabulary: np.ndarray  # 64-bit hash of each distinct word
    ids: np.ndarray  # vocabulary index of every word, concatenated across texts
    counts: np.ndarray  # number of words in each text

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        tokens = token_lists.flatten()
        # Leading or trailing whitespace produces an empty token.
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(non_empty).dictionary_encode()
        text_indices = pc.list_parent_indices(token_lists).to_numpy()[non_empty]
        return cls(
            string_hashes(encoded.dictionary),
            encoded.indices.to_numpy(),
            np.bincount(text_indices, minlength=len(texts)),
        )

    def hashes_by_text(self) -> list[np.ndarray]:
        return np.split(self.vocabulary[self.ids], np.cumsum(self.counts)[:-1])


def extend_hash(sequences: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the hash of the next item in that sequence."""
    mixed = sequences * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += items
    mixed *= _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all ``size``-word shingles.

    An input with fewer than ``size`` words is hashed as a single shingle.
    """
    size = min(size, len(word_hashes))
    num_shingles = len(word_hashes) - size + 1
    hashes = word_hashes[:num_shingles]
    for offset in range(1, size):
        hashes = extend_hash(hashes, word_hashes[offset : offset + num_shingles])
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


@cache
def _build_letter_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    for code_point in range(len(table)):
        if unicodedata.category(chr(code_point))[0] in "LM":
            table[code_point] = ord(chr(code_point).lower()[0])
    return table


def to_letter_code_points(text: str) -> np.ndarray:
    """Return the code points of ``text``, padded with one space at each end.

    Letters and combining marks are kept in lowercase; all other characters become spaces.
    """
    return _build_letter_table().take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    )


def normalize_letters(text: str) -> str:
    """Return the result of ``to_letter_code_points`` as a string."""
    return (
        to_letter_code_points(text)
        .astype("<u4", copy=False)
        .tobytes()
        .decode("utf-32-le")
    )
