"""One shard of an inverted index, searched with block-max WAND (Ding and Suel, 2011).

WAND scores a document only if the summed upper bounds of the posting lists that could contain it
reach the current k-th best score. This implementation vectorizes that check over many queries
instead of using cursors, and prunes at two levels: per-list maxima skip a whole shard, and block
maxima skip blocks within it. The remaining blocks are scored in batches, highest upper bound
first, and each batch raises the thresholds for the next.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from playmart.llm.batches import (
    pack_ints,
    pack_sorted_hashes,
    concat_ranges,
    unpack_ints,
    unpack_sorted_hashes,
)
from playmart.llm.text import Words

BLOCK_DOCS = 8
# A posting list is long if it contains at least this fraction of a shard's documents.
LONG_LIST_SHARE = 1 / 16
# Number of blocks scored per matrix multiplication.
WAVE_BLOCKS = 16
# Budget of postings and scores for queries searched together, which bounds memory usage.
WAVE_CELLS = 1 << 21
# Scores are rounded to this many decimals so that summation order cannot break a tie.
SCORE_DECIMALS = 6

SHARD_SCHEMA = """doc_ids array<long>, lengths array<long>, terms binary, list_sizes binary,
    postings binary, frequencies binary"""
QUERIES_SCHEMA = (
    "query_ids binary, sizes binary, places binary, vocabulary binary, holders binary"
)

_EMPTY_SCORE = -1.0


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters.

    Each term scores ``idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / average length))``.
    """

    k1: float = 1.2
    b: float = 0.75


def build_shard(docs: pa.RecordBatch) -> tuple:
    """Build an inverted index of ``docs``, ordered by length to keep the block maxima tight."""
    words = Words.of(docs["text"])
    num_docs = docs.num_rows
    order = np.argsort(words.counts, kind="stable")
    terms, term_ids = np.unique(words.vocabulary, return_inverse=True)
    posting_keys = term_ids[words.ids] * num_docs + np.repeat(
        np.argsort(order), words.counts
    )
    posting_keys, frequencies = np.unique(posting_keys, return_counts=True)
    return (
        docs["doc_id"].to_numpy()[order],
        words.counts[order],
        pack_sorted_hashes(terms),
        pack_ints(np.bincount(posting_keys // num_docs, minlength=len(terms))),
        pack_ints(posting_keys % num_docs),
        pack_ints(frequencies),
    )


def pack_queries(terms: pa.Table) -> tuple:
    """Pack rows of ``query_id``, ``term`` and ``docs`` (document frequency) into a single row."""
    terms = terms.sort_by([("query_id", "ascending"), ("term", "ascending")])
    query_ids, sizes = np.unique(terms["query_id"].to_numpy(), return_counts=True)
    hashes = terms["term"].to_numpy().view(np.uint64)
    vocabulary, first_indices, term_ids = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    doc_freqs = terms["docs"].to_numpy()[first_indices]
    return (
        pack_ints(query_ids),
        pack_ints(sizes),
        pack_ints(term_ids),
        pack_sorted_hashes(vocabulary),
        pack_ints(doc_freqs),
    )


class TopK:
    """The running top-k documents per query, ranked by score with ties going to the smaller id."""

    def __init__(self, num_queries: int, k: int):
        self._k = k
        self._doc_ids = np.zeros((num_queries, k), np.int64)
        self._scores = np.full((num_queries, k), _EMPTY_SCORE)

    def thresholds(self, query_indices: np.ndarray) -> np.ndarray:
        """Return the score a candidate must exceed to enter each top k, allowing for ties."""
        return (self._scores[query_indices, -1] - 10.0**-SCORE_DECIMALS).clip(min=0)

    def offer(
        self, query_indices: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        affected = np.unique(query_indices)
        query_indices = np.append(query_indices, np.repeat(affected, self._k))
        doc_ids = np.append(doc_ids, self._doc_ids[affected])
        scores = np.append(scores.round(SCORE_DECIMALS), self._scores[affected])
        order = np.lexsort((doc_ids, -scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], affected)[:, None]
            + np.arange(self._k)
        ]
        self._doc_ids[affected], self._scores[affected] = doc_ids[top_k], scores[top_k]

    def hits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, document id and score of each filled slot."""
        is_filled = self._scores != _EMPTY_SCORE
        return (
            np.nonzero(is_filled)[0],
            self._doc_ids[is_filled],
            self._scores[is_filled],
        )


class QueryBatch:
    """A batch of queries and their search state across shards, for a corpus of ``docs`` documents.

    ``skipped_shards``, ``skipped_blocks`` and ``scored_blocks`` are counted once per query. The
    blocks of a skipped shard are not counted.
    """

    def __init__(self, row: dict, docs: int, k: int):
        self.ids = unpack_ints(row["query_ids"])
        self.sizes = unpack_ints(row["sizes"])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.places = unpack_ints(row["places"]).astype(np.int32)
        self.vocabulary = unpack_sorted_hashes(row["vocabulary"])
        doc_freqs = unpack_ints(row["holders"])
        self.idf = np.log1p((docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        self.best = TopK(len(self.ids), k)
        self.skipped_shards = self.skipped_blocks = self.scored_blocks = 0

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which are aligned with the vocabulary, over each query's terms."""
        return np.add.reduceat(values[self.places], self.starts)

    def hits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_indices, doc_ids, scores = self.best.hits()
        return self.ids[query_indices], doc_ids, scores


class Shard:
    """A deserialized shard, with per-posting impact scores computed from corpus statistics."""

    def __init__(self, row: dict, bm25: Bm25, average_length: float):
        self._terms = unpack_sorted_hashes(row["terms"])
        self._sizes = unpack_ints(row["list_sizes"])
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._docs = unpack_ints(row["postings"])
        frequencies = unpack_ints(row["frequencies"])
        length_norms = bm25.k1 * (
            1 - bm25.b + bm25.b * np.array(row["lengths"]) / average_length
        )
        self._impacts = (
            frequencies * (bm25.k1 + 1) / (frequencies + length_norms[self._docs])
        )
        self._list_maxima = np.maximum.reduceat(self._impacts, self._starts)
        padded_ids = np.pad(row["doc_ids"], (0, -len(length_norms) % BLOCK_DOCS))
        self._doc_ids = padded_ids.reshape(-1, BLOCK_DOCS)

        # Store long posting lists densely, so skipping to any document takes constant time.
        long_list_ids = np.flatnonzero(
            self._sizes >= max(BLOCK_DOCS, LONG_LIST_SHARE * len(length_norms))
        )
        self._column = np.full(len(self._terms), -1)
        self._column[long_list_ids] = np.arange(len(long_list_ids))
        dense_impacts = np.zeros((len(padded_ids), len(long_list_ids)))
        postings = concat_ranges(
            self._starts[long_list_ids], self._sizes[long_list_ids]
        )
        columns = np.repeat(np.arange(len(long_list_ids)), self._sizes[long_list_ids])
        dense_impacts[self._docs[postings], columns] = self._impacts[postings]
        self._long_lists = dense_impacts.reshape(
            *self._doc_ids.shape, len(long_list_ids)
        )
        self._block_maxima = self._long_lists.max(axis=1)
        self._short_sizes = np.where(self._column < 0, self._sizes, 0)

    def _find(self, terms: np.ndarray) -> np.ndarray:
        """Return the posting list index of each term hash, or -1 if it is not in the shard."""
        if not len(self._terms):
            return np.full(len(terms), -1)
        list_ids = np.searchsorted(self._terms, terms).clip(max=len(self._terms) - 1)
        return np.where(self._terms[list_ids] == terms, list_ids, -1)

    def search(self, queries: QueryBatch) -> None:
        """Update each query's top k with the candidate documents in this shard."""
        list_ids = self._find(queries.vocabulary)
        upper_bounds = queries.sums(
            queries.idf * np.append(self._list_maxima, 0)[list_ids]
        )
        active = np.flatnonzero(
            upper_bounds > queries.best.thresholds(np.arange(len(upper_bounds)))
        )
        queries.skipped_shards += len(upper_bounds) - len(active)
        # Batch queries of similar size together, since they tend to skip the same blocks.
        cell_counts = (
            queries.sums(np.append(self._short_sizes, 0)[list_ids]) + self._doc_ids.size
        )
        active = active[np.argsort(cell_counts[active])]
        batch_ids = np.cumsum(cell_counts[active]) // WAVE_CELLS
        for query_indices in np.split(active, np.flatnonzero(np.diff(batch_ids)) + 1):
            term_ids = queries.places[
                concat_ranges(
                    queries.starts[query_indices], queries.sizes[query_indices]
                )
            ]
            in_shard = list_ids[term_ids] >= 0
            rows = np.repeat(
                np.arange(len(query_indices)), queries.sizes[query_indices]
            )[in_shard]
            term_ids = term_ids[in_shard]
            self._search_blocks(
                queries, query_indices, rows, list_ids[term_ids], queries.idf[term_ids]
            )

    def _short_postings(
        self, rows: np.ndarray, list_ids: np.ndarray, idf: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each posting's score and its flat index in the query-by-document matrix."""
        sizes = self._sizes[list_ids]
        postings = concat_ranges(self._starts[list_ids], sizes)
        cells = np.repeat(rows * self._doc_ids.size, sizes) + self._docs[postings]
        return self._impacts[postings] * np.repeat(idf, sizes), cells

    def _search_blocks(
        self,
        queries: QueryBatch,
        query_indices: np.ndarray,
        rows: np.ndarray,
        list_ids: np.ndarray,
        idf: np.ndarray,
    ) -> None:
        """Score the blocks that survive block-max pruning and update each query's top k.

        ``rows``, ``list_ids`` and ``idf`` have one entry per query term: the position of its query
        in ``query_indices``, its posting list and its weight.
        """
        is_long = self._column[list_ids] >= 0
        weights = np.zeros((len(query_indices), self._block_maxima.shape[1]))
        weights[rows[is_long], self._column[list_ids[is_long]]] = idf[is_long]
        upper_bounds = weights @ self._block_maxima.T
        # A short list is as cheap to read as its block maxima, so use its scores as the bound.
        short_scores, cells = self._short_postings(
            rows[~is_long], list_ids[~is_long], idf[~is_long]
        )
        block_cells = cells // BLOCK_DOCS
        upper_bounds += np.bincount(
            block_cells, short_scores, upper_bounds.size
        ).reshape(upper_bounds.shape)

        is_candidate = upper_bounds > queries.best.thresholds(query_indices)[:, None]
        block_queue = np.argsort(-(upper_bounds * is_candidate).sum(axis=0))[
            : is_candidate.any(axis=0).sum()
        ]
        selected = np.flatnonzero(is_candidate.take(block_cells))
        partial_scores = np.bincount(
            cells[selected], short_scores[selected], upper_bounds.size * BLOCK_DOCS
        )
        partial_scores = partial_scores.reshape(*upper_bounds.shape, BLOCK_DOCS)
        num_scored = 0
        for start in range(0, len(block_queue), WAVE_BLOCKS):
            blocks = block_queue[start : start + WAVE_BLOCKS]
            thresholds = queries.best.thresholds(query_indices)[:, None]
            is_candidate = upper_bounds[:, blocks] > thresholds
            rows = np.flatnonzero(is_candidate.any(axis=1))
            blocks = blocks[is_candidate.any(axis=0)]
            if len(rows):
                scores = np.tensordot(weights[rows], self._long_lists[blocks], (1, 2))
                scores += partial_scores[np.ix_(rows, blocks)]
                row_idx, block_idx, doc_idx = hit_indices = np.nonzero(
                    scores > thresholds[rows, None]
                )
                doc_ids = self._doc_ids[blocks[block_idx], doc_idx]
                queries.best.offer(
                    query_indices[rows[row_idx]], doc_ids, scores[hit_indices]
                )
                num_scored += len(rows) * len(blocks)
        queries.scored_blocks += num_scored
        queries.skipped_blocks += upper_bounds.size - num_scored
