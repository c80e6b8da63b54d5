"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

The n-gram counts are as large as the corpus, so they are never collected on one machine. The
corpus is split into blocks of a few megabytes. Each block sends its pre-aggregated n-gram counts
to shards partitioned by hash range, and each shard sums them and replies with the totals. This
avoids skew: even a word that makes up a third of the corpus costs only one entry per block. When
the shard count exceeds the fan-out limit, intermediate relays merge the requests of many blocks
over a wider hash range and forward them. N-grams are identified by 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    pmod,
    when,
    xxhash64,
)

from playmart.llm.batches import (
    BATCH_BYTES,
    ColumnBatch,
    map_batches,
    map_groups,
    pack_ints,
    pack_sorted_hashes,
    compute_routing_spans,
    rebatch_by_text_size,
    unpack_ints,
    unpack_sorted_hashes,
    sanitize_text,
)
from playmart.llm.text import Words, extend_hash
from playmart.operators.joins import union_all
from playmart.session import Scratch, get_shuffle_partitions

SHARD_TOKENS = 500_000
# Maximum number of request rows emitted by a block or relay.
FAN_OUT = 512
# Contexts whose counts have the same bit length share a mixture weight.
NUM_BUCKETS = 64
# Held-out tokens are binned by the ratio of two estimates, with this many bins per doubling.
RATIO_STEPS = 32
EM_TOLERANCE = 1e-7

_START, _END = np.uint64(1), np.uint64(2)
_UNSEEN_SENTINEL = -(1 << 20)

_BLOCK_SCHEMA = """block long, tuning boolean, doc_ids array<long>, trains array<boolean>,
    lengths array<long>, vocabulary binary, tokens binary"""
_REQUEST_SCHEMA = "shard long, block long, tuning boolean, grams binary, counts binary"
_REPLY_SCHEMA = """block long, tuning boolean, shard long, counts binary, kept_counts binary,
    types long, kept_types long"""
_SCORE_SCHEMA = """doc_id long, trains boolean, n_tokens long, n_known long, base_score double,
    score double"""


@dataclass(frozen=True)
class _NgramModel:
    """Training corpus totals and the per-bucket mixture weights for each n-gram order."""

    texts: int
    tokens: int
    types: int
    weights: tuple[np.ndarray, ...] = ()

    def estimates(
        self, counts: list[np.ndarray], starts: np.ndarray
    ) -> Iterator[tuple]:
        """Yield every token's context bucket and maximum-likelihood estimate, for each order."""
        context_counts = np.full(len(counts[0]), self.tokens)
        for ngram_counts in counts:
            yield np.frexp(context_counts)[1], ngram_counts / np.maximum(
                context_counts, 1
            )
            # Each n-gram is the next token's context; a text's first token uses the text count.
            context_counts = np.roll(ngram_counts, 1)
            context_counts[starts] = self.texts

    def mix(self, estimates: Iterator[tuple]) -> np.ndarray | float:
        """Return interpolated probabilities, consuming one ``estimates`` item per fitted order."""
        probability = 1 / (self.types + 1)
        for weights, (buckets, estimate) in zip(self.weights, estimates):
            probability = probability + weights[buckets] * (estimate - probability)
        return probability


class _TokenBlock:
    """A block of tokenized texts, each terminated by an end token."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, row_index: int = 0):
        self.row = {name: rows[name][row_index].as_py() for name in rows.column_names}
        self.lengths = np.array(self.row["lengths"])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def grams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-grams and the index of the n-gram ending at each token."""
        vocabulary = unpack_ints(self.row["vocabulary"], np.uint64)
        token_ids = unpack_ints(self.row["tokens"])
        if order == 1:
            unigrams, inverse = np.unique(vocabulary, return_inverse=True)
            return unigrams, inverse[token_ids]
        hashes = tokens = vocabulary[token_ids]
        for _ in range(1, order):
            contexts = np.roll(hashes, 1)
            contexts[self.starts] = _START
            hashes = extend_hash(contexts, tokens)
        return np.unique(hashes, return_inverse=True)

    def corpus_counts(self, replies: pa.Table, column: str) -> list[np.ndarray]:
        """Return the corpus count of the n-gram ending at each token, for each order."""
        counts = []
        for order in range(1, pc.max(replies["order"]).as_py() + 1):
            shard_counts = replies.filter(pc.field("order") == order).sort_by("shard")[
                column
            ]
            totals = np.concatenate(
                [unpack_ints(packed) for packed in shard_counts.to_pylist()]
            )
            counts.append(totals[self.grams(order)[1]])
        return counts


def _cut_blocks(
    batches: Iterator[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Iterator[ColumnBatch]:
    block_id = TaskContext.get().partitionId() << 32
    for batch in rebatch_by_text_size(batches, limit):
        for is_tuning in (False, True):
            docs = batch.filter(pc.field("tuning") == is_tuning)
            if not docs.num_rows:
                continue
            words = Words.of(docs["text"])
            tokens = np.insert(
                words.ids, np.cumsum(words.counts), len(words.vocabulary)
            )
            doc_columns = (
                docs["doc_id"].to_pylist(),
                docs["trains"].to_pylist(),
                words.counts + 1,
            )
            packed_columns = pack_ints(np.append(words.vocabulary, _END)), pack_ints(
                tokens
            )
            block_id += 1
            yield [
                [value]
                for value in (block_id, is_tuning, *doc_columns, *packed_columns)
            ]


def _requests(
    block: int,
    is_tuning: bool,
    ngrams: np.ndarray,
    counts: np.ndarray,
    shards: int,
    span: int,
) -> ColumnBatch:
    """Partition the sorted ``ngrams`` into one request row per range of ``span`` shards."""
    shift = np.uint64(32)
    range_ids = ((ngrams >> shift) * np.uint64(shards) >> shift).astype(
        np.int64
    ) // span
    offsets = np.flatnonzero(np.diff(range_ids, prepend=-1))
    return (
        range_ids[offsets],
        [block] * len(offsets),
        [is_tuning] * len(offsets),
        [pack_sorted_hashes(part) for part in np.split(ngrams, offsets[1:])],
        [pack_ints(part) for part in np.split(counts, offsets[1:])],
    )


def _build_count_requests(
    order: int, shards: int, span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for block in (
        _TokenBlock(batch, i) for batch in batches for i in range(batch.num_rows)
    ):
        ngrams, inverse = block.grams(order)
        train_indices = inverse[np.repeat(block.row["trains"], block.lengths)]
        counts = np.bincount(train_indices, minlength=len(ngrams))
        yield _requests(
            block.row["block"], block.row["tuning"], ngrams, counts, shards, span
        )


class _RequestedNgrams:
    """The deduplicated n-grams of a group of count requests."""

    def __init__(self, requests: pa.Table):
        ngrams = [
            unpack_sorted_hashes(packed) for packed in requests["grams"].to_pylist()
        ]
        self._requests = requests
        self._sizes = [len(part) for part in ngrams]
        self._counts = np.concatenate(
            [unpack_ints(packed) for packed in requests["counts"].to_pylist()]
        )
        self.grams, self._places = np.unique(
            np.concatenate(ngrams), return_inverse=True
        )

    def totals(self, with_tuning: bool = True) -> np.ndarray:
        mask = np.repeat(
            with_tuning | ~self._requests["tuning"].to_numpy(), self._sizes
        )
        return np.bincount(self._places, self._counts * mask).astype(np.int64)

    def replies(
        self, totals: np.ndarray, kept: np.ndarray, types: int, kept_types: int
    ) -> pa.Table:
        """Build one reply per request with the ``totals`` of its n-grams.

        Tuning requests also receive ``kept``, the counts excluding the tuning set.
        """
        indices = np.split(self._places, np.cumsum(self._sizes)[:-1])
        tuning_mask = self._requests["tuning"].to_numpy()
        is_first = np.arange(len(indices)) == 0
        count_columns = {
            "counts": [pack_ints(totals[idx]) for idx in indices],
            "kept_counts": [
                pack_ints(kept[idx]) if is_tuning else b""
                for idx, is_tuning in zip(indices, tuning_mask)
            ],
            "types": is_first * types,
            "kept_types": is_first * kept_types,
        }
        key_columns = {
            name: self._requests[name] for name in ("block", "tuning", "shard")
        }
        return pa.table(key_columns | count_columns)


def _build_count_replies(requests: pa.Table) -> pa.Table:
    requested = _RequestedNgrams(requests)
    totals = requested.totals()
    kept = requested.totals(with_tuning=False)
    return requested.replies(
        totals, kept, np.count_nonzero(totals), np.count_nonzero(kept)
    )


def _forward_requests(shards: int, span: int, requests: pa.Table) -> ColumnBatch:
    requested = _RequestedNgrams(requests)
    relay_key = (requests[name][0].as_py() for name in ("relay", "tuning"))
    return _requests(*relay_key, requested.grams, requested.totals(), shards, span)


def _relay_replies(requests: pa.Table, replies: pa.Table) -> pa.Table:
    columns = replies.sort_by("shard").to_pydict()
    totals, kept = (
        np.concatenate(
            [unpack_ints(packed) if packed else [] for packed in columns[name]]
        )
        for name in ("counts", "kept_counts")
    )
    return _RequestedNgrams(requests).replies(
        totals, kept, sum(columns["types"]), sum(columns["kept_types"])
    )


def _answers(
    requests: DataFrame, shards: int, spans: list[int], scratch: Scratch
) -> DataFrame:
    """Return one reply per request, where each request covers ``spans[0]`` shards."""
    span, *remaining_spans = spans
    if not remaining_spans:
        return requests.groupBy("shard").applyInArrow(
            _build_count_replies, _REPLY_SCHEMA
        )
    # Salt each range across one relay per shard, with separate relays for tuning blocks.
    salted_key = col("shard") * span + pmod(xxhash64("block"), lit(span))
    routed_df = scratch.store(
        requests.withColumn("relay", 2 * salted_key + col("tuning").cast("long"))
    )
    merged_df = map_groups(
        routed_df,
        ["relay"],
        partial(_forward_requests, shards, remaining_spans[0]),
        _REQUEST_SCHEMA,
    )
    replies = scratch.store(
        _answers(merged_df, shards, remaining_spans, scratch)
    ).groupBy("block")
    return (
        routed_df.groupBy("relay")
        .cogroup(replies)
        .applyInArrow(_relay_replies, _REPLY_SCHEMA)
    )


def _cogroup_with_replies(
    blocks: DataFrame,
    replies: DataFrame,
    func: Callable[[_TokenBlock, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    cogrouped = blocks.groupBy("block").cogroup(replies.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, block_replies: func(_TokenBlock(block), block_replies), schema
    )


def _build_ratio_histogram(
    model: _NgramModel, block: _TokenBlock, replies: pa.Table
) -> pa.Table:
    """Count tokens by bucket and by the likelihood ratio of the next order to the lower orders."""
    estimates = model.estimates(
        block.corpus_counts(replies, "kept_counts"), block.starts
    )
    lower_order_probs = model.mix(estimates)
    buckets, estimate = next(estimates)
    steps = np.rint(
        RATIO_STEPS * np.log2(np.where(estimate > 0, estimate / lower_order_probs, 1))
    )
    steps = np.where(estimate > 0, steps, _UNSEEN_SENTINEL).astype(np.int64)
    bins, token_counts = np.unique(steps * NUM_BUCKETS + buckets, return_counts=True)
    return pa.table(
        {
            "bucket": bins % NUM_BUCKETS,
            "step": bins // NUM_BUCKETS,
            "tokens": token_counts,
        }
    )


def mixture_weights(
    buckets: np.ndarray, ratios: np.ndarray, tokens: np.ndarray
) -> np.ndarray:
    """Fit each bucket's weight for the higher of two orders by expectation-maximisation.

    The inputs form a histogram: ``tokens[i]`` held-out tokens in ``buckets[i]`` are ``ratios[i]``
    times as likely under the higher order. Add-one smoothing keeps weights strictly between 0 and
    1, except for bucket 0 (unseen contexts), which gets weight 0.
    """
    totals = np.bincount(buckets, tokens, NUM_BUCKETS) + 2
    weights, delta = np.full(NUM_BUCKETS, 0.5), 1.0
    while delta > EM_TOLERANCE:
        weighted_ratios = weights[buckets] * ratios
        expected_counts = (
            tokens * weighted_ratios / (weighted_ratios + 1 - weights[buckets])
        )
        new_weights = (np.bincount(buckets, expected_counts, NUM_BUCKETS) + 1) / totals
        weights, delta = new_weights, np.abs(new_weights - weights).max()
    # The full training set has higher context counts than tuning saw, so extend the last weight.
    max_bucket = buckets.max(initial=0)
    weights[max_bucket:] = weights[max_bucket]
    weights[0] = 0
    return weights


def _fit_mixture_weights(
    model: _NgramModel, blocks: DataFrame, replies: DataFrame, max_order: int
) -> _NgramModel:
    """Fit the weights one order at a time, collecting at most buckets * steps rows per order."""
    for order in range(1, max_order + 1):
        histograms_df = _cogroup_with_replies(
            blocks.filter("tuning"),
            replies.filter(col("tuning") & (col("order") <= order)).drop("counts"),
            partial(_build_ratio_histogram, model),
            "bucket long, step long, tokens long",
        )
        histogram = histograms_df.groupBy("bucket", "step").sum("tokens").toArrow()
        buckets, steps, token_counts = (
            column.to_numpy() for column in histogram.columns
        )
        weights = mixture_weights(buckets, np.exp2(steps / RATIO_STEPS), token_counts)
        model = replace(model, weights=(*model.weights, weights))
    return model


def _score_block(model: _NgramModel, block: _TokenBlock, replies: pa.Table) -> pa.Table:
    counts = block.corpus_counts(replies, "counts")
    unigram_probs = (counts[0] + 0.5) / (model.tokens + 0.5 * (model.types + 1))
    interpolated_probs = model.mix(model.estimates(counts, block.starts))
    return pa.table(
        {
            "doc_id": pa.array(block.row["doc_ids"], pa.int64()),
            "trains": block.row["trains"],
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(counts[0] > 0, block.starts, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(unigram_probs), block.starts),
            "score": np.add.reduceat(np.log10(interpolated_probs), block.starts),
        }
    )


def _compute_corpus_totals(blocks: DataFrame) -> dict[bool, tuple[int, int, int]]:
    """Return counts of (training texts, training tokens, all tokens), keyed by the tuning flag."""
    docs = blocks.select("tuning", inline(arrays_zip("trains", "lengths")))
    train_tokens = F.sum(when(col("trains"), col("lengths")).otherwise(0))
    totals = (
        docs.groupBy("tuning")
        .agg(count_if("trains"), train_tokens, F.sum("lengths"))
        .collect()
    )
    return {False: (0, 0, 0), True: (0, 0, 0)} | {
        row[0]: tuple(row[1:]) for row in totals
    }


def score_texts(
    docs: DataFrame, trains: Column, order: int = 3, tuning_share: float = 0.1
) -> DataFrame:
    """Train a word n-gram model on the ``docs`` where ``trains`` is true, then score all ``docs``.

    Tokens are the words of ``text``, with ASCII letters lowercased, plus one end token. Mixture
    weights are fitted on a held-out ``tuning_share`` of the training texts, sampled by ``doc_id``,
    using counts from the rest; scoring uses counts from all training texts. The output columns are
    ``doc_id``, ``trains``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under an add-half unigram model), ``score`` (log10
    probability under this model) and ``perplexity``.

    A null or empty text consists of just the end token, and a very long text gets its own block.
    Rows where ``trains`` is null are scored but not trained on, and null ids are preserved.
    Duplicate rows are counted and returned once per occurrence.
    With no training data, every token has probability 1. Empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    trains = coalesce(trains, lit(False))
    is_tuning = trains & (pmod(xxhash64("doc_id"), lit(1000)) < 1000 * tuning_share)
    texts_df = docs.select(
        "doc_id", trains.alias("trains"), is_tuning.alias("tuning"), sanitize_text()
    )
    with Scratch(spark) as scratch:
        blocks = scratch.store(map_batches(texts_df, _cut_blocks, _BLOCK_SCHEMA))
        totals = _compute_corpus_totals(blocks)
        train_texts, train_tokens, total_tokens = map(sum, zip(*totals.values()))
        shards = max(
            get_shuffle_partitions(spark), math.ceil(total_tokens / SHARD_TOKENS)
        )
        spans = compute_routing_spans(shards, FAN_OUT)

        def count_ngrams(n: int) -> DataFrame:
            build_requests = partial(_build_count_requests, n, shards, spans[0])
            with Scratch(spark) as relay_scratch:
                counts_df = _answers(
                    map_batches(blocks, build_requests, _REQUEST_SCHEMA),
                    shards,
                    spans,
                    relay_scratch,
                )
                return scratch.store(counts_df).withColumn("order", lit(n))

        replies_by_order = [count_ngrams(n) for n in range(1, order + 1)]
        replies = union_all(replies_by_order)
        types, kept_types = (
            replies_by_order[0].agg(F.sum("types"), F.sum("kept_types")).first()
        )
        tuned_model = _fit_mixture_weights(
            _NgramModel(*totals[False][:2], kept_types or 0), blocks, replies, order
        )
        model = _NgramModel(train_texts, train_tokens, types or 0, tuned_model.weights)
        score_func = partial(_score_block, model)
        scores_df = _cogroup_with_replies(
            blocks, replies.drop("kept_counts"), score_func, _SCORE_SCHEMA
        )
        scores_df = scratch.keep(scratch.store(scores_df))
    perplexity = F.pow(lit(10), -col("score") / col("n_tokens"))
    return scores_df.withColumns(
        {"train_tokens": lit(train_tokens).cast("long"), "perplexity": perplexity}
    )
