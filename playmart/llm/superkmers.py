"""Word-level super-k-mers: extraction, encoding for the shuffle, and window sorting.

A window's minimiser is the smallest hash among its short word n-grams. Adjacent windows usually
share a minimiser and together form a super-k-mer, called a run here. Identical windows have the
same minimiser, so they are partitioned into the same bucket (Deorowicz et al., "KMC 2", 2015).

Runs are stored in an Arrow table. ``text`` holds the words, each followed by one space. ``doc_id``
and ``checksum`` identify the source row, ``start`` is the offset of the run's first word in that
row, and ``copies`` is the number of identical runs that this one represents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from playmart.llm.batches import ColumnBatch, pack_ints, concat_ranges, unpack_ints
from playmart.llm.text import SPACE, extend_hash, string_hashes

PACKET_SCHEMA = "route long, size long, numbers binary, words binary"
# Shorter minimisers give slightly longer runs, but many more of them become hot keys.
MINIMISER_WORDS = 4
# Number of windows processed at a time, which bounds memory usage regardless of text length.
WINDOWS_PER_CHUNK = 1 << 19

_NUMERIC_COLUMNS = ("bucket", "doc_id", "checksum", "start", "windows", "copies")
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


@dataclass(frozen=True)
class SpacedWords:
    """Space-terminated words in a single buffer, so that consecutive words form a slice."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, data: np.ndarray) -> "SpacedWords":
        return cls(data, np.append(0, np.flatnonzero(data == SPACE) + 1))

    @classmethod
    def from_strings(cls, strings: pa.Array) -> "SpacedWords":
        """Build from the raw buffers of ``strings``, treating each string as one word."""
        _, offsets, data = pa.concat_arrays([strings.cast(pa.large_binary())]).buffers()
        bounds = np.frombuffer(offsets, np.int64, len(strings) + 1)
        return cls(np.frombuffer(data, np.uint8, bounds[-1]), bounds)

    @classmethod
    def of(cls, texts: pa.Array) -> tuple["SpacedWords", np.ndarray]:
        """Split ``texts`` into words without normalizing them.

        Also returns each text's starting word offset, followed by the total word count.
        """
        terminated = cls.from_strings(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        is_space = _IS_SPACE[terminated.data]
        is_word_end = is_space & ~np.append(True, is_space[:-1])
        data = np.where(is_space, np.uint8(SPACE), terminated.data)[
            ~is_space | is_word_end
        ]
        return cls.split(data), np.searchsorted(
            np.flatnonzero(is_word_end), terminated.bounds
        )

    def strings(self, word_offsets: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return zero-copy strings of the words between consecutive ``word_offsets``."""
        bounds = np.ascontiguousarray(self.bounds[word_offsets])
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)

    def gather(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return one string per word range given by ``starts`` and ``lengths``, which may overlap."""
        gathered = self.from_strings(
            self.strings().take(concat_ranges(starts, lengths))
        )
        return gathered.strings(np.append(0, np.cumsum(lengths)))


def _find_group_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the first index and every index at which any of ``keys`` changes value."""
    changes = reduce(np.logical_or, (key[1:] != key[:-1] for key in keys))
    return np.flatnonzero(np.append(len(keys[0]) > 0, changes))


def _compute_minimisers(
    words: pa.Array, window: int, hot_minimisers: np.ndarray
) -> np.ndarray:
    """Return each window's minimiser, or a hash of the whole window if the minimiser is hot."""
    encoded = words.dictionary_encode()
    hashes = string_hashes(encoded.dictionary)[encoded.indices.to_numpy()]
    ngram_size = min(MINIMISER_WORDS, window)
    num_windows = len(words) - window + 1
    ngram_hashes = reduce(
        extend_hash,
        (hashes[i : len(words) - ngram_size + 1 + i] for i in range(ngram_size)),
    )
    shifted_hashes = [
        ngram_hashes[i : i + num_windows] for i in range(window - ngram_size + 1)
    ]
    minimisers = reduce(np.minimum, shifted_hashes)
    if len(hot_minimisers):
        hot_indices = np.flatnonzero(
            hot_minimisers[
                np.searchsorted(hot_minimisers, minimisers) % len(hot_minimisers)
            ]
            == minimisers
        )
        minimisers[hot_indices] = reduce(
            extend_hash, (shifted[hot_indices] for shifted in shifted_hashes)
        )
    return minimisers


def split_into_runs(
    docs: pa.RecordBatch, window: int, hot_minimisers: np.ndarray
) -> Iterator[pa.Table]:
    """Yield the runs of all texts, with the minimiser as ``bucket``.

    ``hot_minimisers`` must be sorted.
    """
    words, doc_offsets = SpacedWords.of(docs["text"])
    for chunk_start in range(0, doc_offsets[-1] - window + 1, WINDOWS_PER_CHUNK):
        positions = np.arange(
            chunk_start,
            min(chunk_start + WINDOWS_PER_CHUNK, doc_offsets[-1] - window + 1),
        )
        keys = _compute_minimisers(
            words.strings(slice(chunk_start, positions[-1] + window + 1)),
            window,
            hot_minimisers,
        )
        doc_indices = np.searchsorted(doc_offsets, positions, side="right") - 1
        within_doc = positions + window <= doc_offsets[doc_indices + 1]
        positions = positions[within_doc]
        keys = keys[within_doc]
        doc_indices = doc_indices[within_doc]
        run_starts = _find_group_starts(keys, doc_indices)
        window_counts = np.diff(run_starts, append=len(positions))
        doc_indices = doc_indices[run_starts]
        yield pa.table(
            {
                "text": words.gather(positions[run_starts], window_counts + window - 1),
                "bucket": keys[run_starts].view(np.int64),
                "doc_id": docs["doc_id"].take(doc_indices),
                "checksum": docs["checksum"].take(doc_indices),
                "start": positions[run_starts] - doc_offsets[doc_indices],
                "windows": window_counts,
                "copies": np.ones_like(window_counts),
            }
        )


def replace_columns(runs: pa.Table, **columns: np.ndarray | pa.Array) -> pa.Table:
    return pa.table({name: columns.get(name, runs[name]) for name in runs.column_names})


def combine_runs(runs: pa.Table) -> pa.Table:
    """Merge identical runs into the first one, so that a common passage does not skew a bucket.

    A run identical to one with a smaller ``doc_id`` is resolved: all its windows are known repeats.
    Its text is dropped and it is assigned to an arbitrary bucket, which just passes it through.
    """
    texts = runs["text"].combine_chunks()
    bucket, doc_id, checksum, start, _, copies = (
        runs[name].to_numpy() for name in _NUMERIC_COLUMNS
    )
    text_ids = texts.dictionary_encode().indices.to_numpy()
    order = np.lexsort((doc_id, text_ids))
    first_indices = order[_find_group_starts(text_ids[order])][text_ids]
    is_resolved = doc_id > doc_id[first_indices]
    # Only a duplicate input row can produce exactly the same run again.
    is_duplicate = (
        ~is_resolved
        & (checksum == checksum[first_indices])
        & (start == start[first_indices])
    )
    is_duplicate[first_indices] = False
    is_merged = is_resolved | is_duplicate
    total_copies = np.where(is_merged, 0, copies)
    np.add.at(total_copies, first_indices[is_merged], copies[is_merged])
    new_buckets = np.where(
        is_resolved, np.resize(np.unique(bucket), len(bucket)), bucket
    )
    new_texts = texts.take(pa.array(np.arange(len(texts)), mask=is_resolved)).fill_null(
        b""
    )
    return replace_columns(
        runs, text=new_texts, bucket=new_buckets, copies=total_copies
    ).filter(~is_duplicate)


def encode_packets(runs: pa.Table, span: int) -> ColumnBatch:
    """Encode runs as one compressed ``PACKET_SCHEMA`` row per route (``span`` adjacent buckets)."""
    routes = runs["bucket"].to_numpy() // span
    order = np.argsort(routes, kind="stable")
    texts = SpacedWords.from_strings(runs["text"].take(order).combine_chunks())
    metadata = np.array([runs[name].to_numpy()[order] for name in _NUMERIC_COLUMNS])
    route_offsets = np.append(_find_group_starts(routes[order]), len(order))
    compress = zstandard.ZstdCompressor(level=1).compress
    return [
        routes[order[route_offsets[:-1]]],
        np.diff(
            texts.bounds[route_offsets]
            + route_offsets * len(_NUMERIC_COLUMNS) * metadata.itemsize
        ),
        [
            pack_ints(metadata[:, start:stop].ravel())
            for start, stop in zip(route_offsets, route_offsets[1:])
        ],
        [compress(words.as_buffer()) for words in texts.strings(route_offsets)],
    ]


def _decompress_packets(packets: pa.Table) -> tuple[SpacedWords, dict[str, np.ndarray]]:
    data = b"".join(
        map(zstandard.ZstdDecompressor().decompress, packets["words"].to_pylist())
    )
    parts = [
        unpack_ints(part).reshape(len(_NUMERIC_COLUMNS), -1)
        for part in packets["numbers"].to_pylist()
    ]
    return SpacedWords.split(np.frombuffer(data, np.uint8)), dict(
        zip(_NUMERIC_COLUMNS, np.hstack(parts))
    )


def _word_offsets(metadata: dict[str, np.ndarray], window: int) -> np.ndarray:
    """Return each run's starting word offset, then the end offset. Resolved runs have no words."""
    lengths = np.where(metadata["copies"] > 0, metadata["windows"] + window - 1, 0)
    return np.append(0, np.cumsum(lengths))


def decode_packets(packets: pa.Table, window: int) -> pa.Table:
    """Decode the output of ``encode_packets`` back into runs."""
    words, metadata = _decompress_packets(packets)
    return pa.table(
        {"text": words.strings(_word_offsets(metadata, window)), **metadata}
    )


def _fingerprints(
    ids: np.ndarray, places: np.ndarray, window: int, seed: int
) -> np.ndarray:
    coefficients = np.random.default_rng(seed).integers(0, 1 << 64, window, np.uint64)
    return sum(
        ids[i:][places] * coefficient for i, coefficient in enumerate(coefficients)
    )


def sort_windows(
    ids: np.ndarray, places: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group identical windows starting at ``places``; return the sort order and group starts.

    Windows are sorted by fingerprint, and adjacent windows with the same fingerprint are compared
    word by word. On a hash collision the sort is retried with a new seed, so the groups are exact.
    """
    for seed in count():
        fingerprints = _fingerprints(ids, places, window, seed)
        order = np.argsort(fingerprints)
        fingerprints = fingerprints[order]
        ties = np.flatnonzero(fingerprints[1:] == fingerprints[:-1])
        left, right = places[order[ties]], places[order[ties + 1]]
        if all(np.array_equal(ids[i:][left], ids[i:][right]) for i in range(window)):
            return order, _find_group_starts(fingerprints)


class WindowBucket:
    """The windows decoded from one bucket's packets, with identical windows grouped together."""

    def __init__(self, packets: pa.Table, window: int):
        self.window = window
        self._words, self._runs = _decompress_packets(packets)
        self._firsts = _word_offsets(self._runs, window)[:-1]
        window_counts = np.where(self._runs["copies"] > 0, self._runs["windows"], 0)
        self._owners = np.repeat(np.arange(len(window_counts)), window_counts)
        self._places = concat_ranges(self._firsts, window_counts)
        word_ids = (
            self._words.strings().dictionary_encode().indices.to_numpy().view(np.uint32)
        )
        self._order, self._opens = sort_windows(word_ids, self._places, window)

    def _per_group(self, ufunc: np.ufunc, name: str) -> np.ndarray:
        return ufunc.reduceat(self._runs[name][self._owners[self._order]], self._opens)

    def counts(self, at_least: int) -> ColumnBatch:
        """Return the words, count and smallest ``doc_id`` of windows seen ``at_least`` times."""
        occurrences = self._per_group(np.add, "copies")
        is_frequent = occurrences >= at_least
        positions = self._places[self._order[self._opens[is_frequent]]]
        words = self._words.gather(
            positions, np.full(len(positions), self.window)
        ).cast(pa.string())
        first_doc_ids = self._per_group(np.minimum, "doc_id")
        return (
            pc.ascii_rtrim(words, " "),
            occurrences[is_frequent],
            first_doc_ids[is_frequent],
        )

    def repeats(self) -> ColumnBatch:
        """Return each row's word ranges covered by windows that also occur in a smaller ``doc_id``."""
        runs = self._runs
        group_sizes = np.diff(self._opens, append=len(self._order))
        first_doc_ids = np.repeat(self._per_group(np.minimum, "doc_id"), group_sizes)
        repeated = np.sort(
            self._order[runs["doc_id"][self._owners[self._order]] > first_doc_ids]
        )
        range_starts = _find_group_starts(
            self._owners[repeated], repeated - np.arange(len(repeated))
        )
        run_indices = self._owners[repeated[range_starts]]
        resolved = np.flatnonzero(runs["copies"] == 0)
        offsets_in_run = (
            self._places[repeated[range_starts]] - self._firsts[run_indices]
        )
        starts = np.append(
            runs["start"][run_indices] + offsets_in_run, runs["start"][resolved]
        )
        window_counts = np.append(
            np.diff(range_starts, append=len(repeated)), runs["windows"][resolved]
        )
        rows = np.append(run_indices, resolved)
        stops = starts + window_counts + self.window - 1
        return runs["doc_id"][rows], runs["checksum"][rows], starts, stops
