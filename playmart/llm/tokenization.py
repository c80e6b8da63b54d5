"""A common interface for ``tokenizers`` and ``sentencepiece`` tokenizer files."""

import json
import os
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from playmart.llm.batches import slice_by_bytes, concat_ranges

# Size limits, in bytes of text, for a worker's word cache and for a single encode call.
CACHE_BYTES = 12 << 20
ENCODE_BATCH_BYTES = 64 << 10
# Words per gather step. Gathering allocates several 64-bit integers per token id.
GATHER_BATCH_WORDS = 1 << 16
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_TOKEN_IDS_TYPE = pa.large_list(pa.int32())


class Anchor(NamedTuple):
    """A token at which two encodings can be spliced, with its character span."""

    start: int
    end: int
    token: int
    index: int


def _splits_at_spaces(config: dict) -> bool:
    """Return True for a byte-level tokenizer where a space before a word always starts a token."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    )


class JsonTokenizer:
    """Wrapper for a ``tokenizers`` file. Caches token ids per word when that gives the same ids."""

    def __init__(self, path: str):
        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        config = json.loads(self._library.to_str())
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self.edge = max(map(len, added_tokens), default=0)
        self._by_word = _splits_at_spaces(config)
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            [*_UNICODE_SPACE_LEAD_BYTES, *(text.encode()[0] for text in added_tokens)]
        ] = False
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, without adding special tokens."""
        if not self._by_word:
            return self._encode_each(texts)
        words, first_word_indices = self._cut(texts)
        dict_encoded = words.dictionary_encode()
        word_token_ids = self._lookup(dict_encoded.dictionary)
        indices = dict_encoded.indices.to_numpy()
        offsets = word_token_ids.offsets.to_numpy()
        lengths = np.diff(offsets)[indices]
        output_offsets = np.append(0, np.cumsum(lengths))
        values = word_token_ids.values.to_numpy()
        ids = np.empty(output_offsets[-1], np.int32)
        for start in range(0, len(indices), GATHER_BATCH_WORDS):
            chunk = slice(start, min(start + GATHER_BATCH_WORDS, len(indices)))
            gathered = values[concat_ranges(offsets[indices[chunk]], lengths[chunk])]
            ids[output_offsets[chunk.start] : output_offsets[chunk.stop]] = gathered
        return pa.LargeListArray.from_arrays(output_offsets[first_word_indices], ids)

    def anchors(self, text: str) -> tuple[int, list[Anchor]]:
        """Return the token count and an anchor at the start of each word but the first and last.

        Words are encoded independently and pre-tokenization has no lookbehind, so two encodings
        that start a word at the same position are identical from there on.
        """
        encoding = self._library.encode(text, add_special_tokens=False)
        word_starts = np.flatnonzero(np.diff(encoding.word_ids))[:-1] + 1
        spans, ids = encoding.offsets, encoding.ids
        return len(ids), [
            Anchor(*spans[index], ids[index], index) for index in word_starts.tolist()
        ]

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for batch_slice in slice_by_bytes(texts, ENCODE_BATCH_BYTES):
            batch = texts[batch_slice].to_numpy(zero_copy_only=False).tolist()
            encodings = self._library.encode_batch_fast(batch, add_special_tokens=False)
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(chunks)

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split before each word-leading space; return words and each text's first word index."""
        _, offsets_buffer, data_buffer = pa.concat_arrays(
            [texts.cast(pa.string())]
        ).buffers()
        text_offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1)
        text_bytes = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        is_boundary[: len(text_bytes[1:])] = (
            text_bytes[:-1] == ord(" ")
        ) & self._opens_word[text_bytes[1:]]
        is_boundary[text_offsets[text_offsets > 0] - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), data_buffer
        )
        return words, np.searchsorted(word_offsets, text_offsets)

    def _lookup(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``words``, encoding only the cache misses."""
        # This argument order makes Arrow build its hash table on the smaller side, the batch.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        is_miss = cache_indices < 0
        cache_indices[is_miss] = len(self._words) + np.arange(is_miss.sum())
        new_words = words.filter(is_miss)
        ids = pa.concat_arrays([self._word_ids, self._encode_each(new_words)])
        if self._words.nbytes + new_words.nbytes <= CACHE_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                ids,
            )
        return ids.take(cache_indices)


class SentencePieceTokenizer:
    """Wrapper for a ``sentencepiece`` byte-pair encoding (BPE) model file."""

    edge = 0

    def __init__(self, path: str):
        self._library = SentencePieceProcessor(model_file=path)

    def encode(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self._library.encode(texts.to_pylist(), num_threads=1), _TOKEN_IDS_TYPE
        )

    def anchors(self, text: str) -> tuple[int, list[Anchor]]:
        """Return the token count and an anchor for each non-empty token but the first and last.

        A token sequence is the BPE encoding of a text if and only if every adjacent pair is the
        encoding of its own text, so two encodings can be spliced at any token they share.
        """
        encoding = self._library.encode(text, return_type="offset_mapping")
        tokens = enumerate(zip(encoding["offsets"], encoding["ids"]))
        candidates = [
            Anchor(*span, token, index)
            for index, (span, token) in tokens
            if span[0] < span[1]
        ]
        return len(encoding["ids"]), candidates[1:-1]


def distribute_tokenizer(spark: SparkSession, path: str) -> str:
    """Distribute a tokenizer file to the executors; return its name for ``shipped_tokenizer``."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


@cache
def shipped_tokenizer(name: str) -> JsonTokenizer | SentencePieceTokenizer:
    # Spark allocates one core per task, so disable the library's own parallelism.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer_cls = SentencePieceTokenizer if name.endswith(".model") else JsonTokenizer
    return tokenizer_cls(SparkFiles.get(name))
