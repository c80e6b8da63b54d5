"""Exact substring deduplication: remove passages that also occur in an earlier document.

Shuffling every window would multiply the corpus size by the window length. Instead, consecutive
windows that share a minimiser are shuffled as one string (a super-k-mer, or run), which totals
about three times the corpus before compression. Each bucket then sorts and counts its windows
exactly.

Three measures keep buckets small: the bucket count scales with the corpus, identical strings are
combined before each shuffle, and the windows of a hot minimiser are distributed individually.

Buckets can be processed in multiple passes over the texts. Each pass releases its shuffle files
before the next starts, so only one pass has to fit on disk (Rizk et al., "DSK", 2013).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    crc32,
    desc,
    inline,
    lit,
    octet_length,
    spark_partition_id,
    struct,
)

from playmart.functions.aggregates import total
from playmart.functions.names import unique_column_name
from playmart.llm.batches import (
    ColumnBatch,
    map_batches,
    map_groups,
    compute_routing_spans,
    rebatch_by_text_size,
    sanitize_text,
    with_text_columns,
)
from playmart.llm.superkmers import (
    PACKET_SCHEMA,
    WindowBucket,
    SpacedWords,
    combine_runs,
    split_into_runs,
    encode_packets,
    decode_packets,
    replace_columns,
)
from playmart.operators.joins import SPLITS_PER_TASK, lookup_join, union_all
from playmart.session import Scratch, get_shuffle_partitions

# Approximate bytes of super-k-mers per byte of input text.
EXPANSION_FACTOR = 3
# Maximum number of hot minimisers (8 bytes each) collected on the driver and sent to tasks.
MAX_HOT_MINIMISERS = 1 << 20


@dataclass(frozen=True)
class Exchange:
    """Settings for shuffling windows. They affect load balancing, never the result.

    Each bucket receives about ``bucket_bytes`` of words. A batch of texts is encoded into at most
    ``fan_out`` rows, so a higher bucket count requires a multi-stage shuffle. ``sample`` is the
    fraction of texts used to detect hot minimisers.

    More ``passes`` use less disk, but each one splits the texts again. The default is one pass per
    shuffle stage that a single pass would need, so at most one copy of all super-k-mers is on disk.
    """

    bucket_bytes: int = 12 << 20
    fan_out: int = 1024
    sample: float = 0.01
    passes: int | None = None

    def __post_init__(self):
        if self.passes is not None and self.passes < 1:
            raise ValueError(f"the texts need at least one pass, not {self.passes}")


def _checksum() -> Column:
    """Return a checksum of ``text`` to distinguish rows that share a ``doc_id``."""
    return crc32(coalesce("text", lit("")).cast("binary"))


def _measure_minimiser_bytes(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for batch in rebatch_by_text_size(batches):
        for runs in map(
            combine_runs, split_into_runs(batch, window, np.empty(0, np.uint64))
        ):
            yield runs["bucket"].to_numpy(), pc.binary_length(runs["text"]).to_numpy()


def _find_hot_minimisers(
    texts: DataFrame, window: int, exchange: Exchange
) -> np.ndarray:
    """Return the sorted minimisers whose runs are estimated to exceed a quarter of a bucket."""
    sample_df = texts.sample(exchange.sample, seed=0)
    sizes_df = map_batches(
        sample_df,
        partial(_measure_minimiser_bytes, window),
        "minimiser long, size long",
    )
    hot_df = (
        sizes_df.groupBy("minimiser")
        .agg(F.sum("size").alias("size"))
        .filter(col("size") > exchange.sample * exchange.bucket_bytes / 4)
        .orderBy(desc("size"))
        .limit(MAX_HOT_MINIMISERS)
    )
    return np.sort(hot_df.toArrow()["minimiser"].to_numpy().view(np.uint64))


def _emit_packets(
    window: int,
    crowded: np.ndarray,
    buckets: int,
    passes: int,
    turn: int,
    span: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    """Yield packets for the runs assigned to pass number ``turn`` out of ``passes``.

    Runs are hash-partitioned into ``buckets`` buckets. ``crowded`` holds the hot minimisers.
    """
    for batch in rebatch_by_text_size(batches):
        for runs in split_into_runs(batch, window, crowded):
            quotient, bucket = np.divmod(runs["bucket"].to_numpy(), buckets)
            pass_runs = replace_columns(runs, bucket=bucket).filter(
                quotient % passes == turn
            )
            yield encode_packets(combine_runs(pass_runs), span)


def _batch_by_route(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.Table]:
    """Group consecutive packets of a route into tables of about ``limit`` uncompressed bytes."""
    buffer, buffered_bytes = [], 0
    for packet in (row for batch in batches for row in batch.to_pylist()):
        if buffer and (
            buffered_bytes >= limit or packet["route"] != buffer[0]["route"]
        ):
            yield pa.Table.from_pylist(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(packet)
        buffered_bytes += packet["size"]
    if buffer:
        yield pa.Table.from_pylist(buffer)


def _repack_packets(
    window: int, limit: int, span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for packets in _batch_by_route(batches, limit):
        yield encode_packets(combine_runs(decode_packets(packets, window)), span)


def _shuffle_in_stages(
    packets: DataFrame, window: int, buckets: int, spans: list[int], exchange: Exchange
) -> DataFrame:
    """Shuffle and repack ``packets`` through successive ``spans`` until each route is one bucket."""
    num_partitions = get_shuffle_partitions(packets.sparkSession)
    for input_span, span in zip(spans, spans[1:]):
        salt = spark_partition_id() % math.ceil(
            SPLITS_PER_TASK * num_partitions * input_span / buckets
        )
        shuffled_df = packets.withColumn("piece", salt).repartition("route", "piece")
        repack = partial(_repack_packets, window, exchange.bucket_bytes, span)
        packets = map_batches(
            shuffled_df.sortWithinPartitions("route", "numbers"), repack, PACKET_SCHEMA
        )
    return packets


def shuffle_to_buckets(
    docs: DataFrame, window: int, exchange: Exchange
) -> Iterator[DataFrame]:
    """Yield one DataFrame of super-k-mer packets per pass, with the bucket number as ``route``.

    Rows with a null ``doc_id`` are skipped.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), _checksum().alias("checksum"), sanitize_text()
    )
    estimated_bytes = (
        EXPANSION_FACTOR * docs.agg(total(octet_length("text"))).first()[0]
    )
    required_buckets = max(1, math.ceil(estimated_bytes / exchange.bucket_bytes))
    passes = exchange.passes or len(
        compute_routing_spans(required_buckets, exchange.fan_out)
    )
    # Buckets added only for parallelism do not justify an extra shuffle stage.
    min_buckets = min(get_shuffle_partitions(docs.sparkSession), exchange.fan_out)
    buckets = max(min_buckets, math.ceil(required_buckets / passes))
    hot_minimisers = _find_hot_minimisers(texts, window, exchange)
    spans = compute_routing_spans(buckets, exchange.fan_out)

    # Row order determines which runs are combined, so sort to keep it deterministic: a task
    # retried after an executor loss must produce the same output as before.
    sorted_df = texts.sortWithinPartitions("doc_id", "checksum")
    for pass_index in range(passes):
        emit = partial(
            _emit_packets, window, hot_minimisers, buckets, passes, pass_index, spans[0]
        )
        yield _shuffle_in_stages(
            map_batches(sorted_df, emit, PACKET_SCHEMA),
            window,
            buckets,
            spans,
            exchange,
        )


def _map_buckets(
    docs: DataFrame,
    window: int,
    exchange: Exchange,
    func: Callable[[WindowBucket], ColumnBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to every bucket, materializing each pass to release its shuffle files."""

    def process_bucket(packets: pa.Table) -> ColumnBatch:
        return func(WindowBucket(packets, window))

    with Scratch(docs.sparkSession) as scratch:
        pass_dfs = shuffle_to_buckets(docs, window, exchange)
        results = [
            scratch.store(map_groups(df, ["route"], process_bucket, schema))
            for df in pass_dfs
        ]
        return union_all([scratch.keep(result_df) for result_df in results])


def count_windows(
    docs: DataFrame,
    window: int = 13,
    at_least: int = 2,
    exchange: Exchange = Exchange(),
) -> DataFrame:
    """Return ``words``, ``occurrences`` and ``first_doc_id`` for each frequent window.

    A window must occur ``at_least`` times or more. Every occurrence counts, including those within
    a single text and in duplicate rows. Rows with a null id are ignored.
    """
    schema = "words string, occurrences long, first_doc_id long"
    return _map_buckets(
        docs, window, exchange, partial(WindowBucket.counts, at_least=at_least), schema
    )


def _repeat_mask(doc_offsets: np.ndarray, repeats: pa.Array) -> np.ndarray:
    """Return a mask of the words in ``repeats``, given each text's starting word offset."""
    range_offsets = np.repeat(
        doc_offsets[:-1], pc.list_value_length(repeats).fill_null(0).to_numpy()
    )
    starts, stops = (
        np.bincount(bound.to_numpy() + range_offsets, minlength=doc_offsets[-1] + 1)
        for bound in repeats.flatten().flatten()
    )
    return np.cumsum(starts - stops)[:-1] > 0


def _map_with_repeats(
    docs: DataFrame,
    window: int,
    exchange: Exchange,
    func: Callable[..., ColumnBatch],
    schema: str,
) -> DataFrame:
    """Add the columns that ``func`` computes from the texts and their repeated word ranges."""
    id_col, checksum_col, repeats_col = (
        unique_column_name(name, docs) for name in ("_id", "_checksum", "_repeats")
    )
    range_schema = f"{id_col} long, {checksum_col} long, start int, stop int"
    ranges_df = _map_buckets(docs, window, exchange, WindowBucket.repeats, range_schema)
    # A row has fewer distinct ranges than words, which bounds the collected list.
    grouped = ranges_df.distinct().groupBy(id_col, checksum_col)
    repeats_df = grouped.agg(collect_list(struct("start", "stop")).alias(repeats_col))
    keyed_df = docs.withColumns(
        {id_col: col("doc_id").cast("long"), checksum_col: _checksum()}
    )
    joined_df = lookup_join(keyed_df, repeats_df, [id_col, checksum_col], "left").drop(
        id_col, checksum_col
    )
    return with_text_columns(joined_df, "text", func, schema, col(repeats_col)).drop(
        repeats_col
    )


def _strip_repeats(texts: pa.Array, repeats: pa.Array) -> ColumnBatch:
    words, doc_offsets = SpacedWords.of(texts)
    keep_mask = ~_repeat_mask(doc_offsets, repeats)
    kept_offsets = np.append(0, np.cumsum(keep_mask))[doc_offsets]
    kept_texts = SpacedWords.from_strings(words.strings().filter(keep_mask)).strings(
        kept_offsets
    )
    word_counts = np.diff(doc_offsets)
    return (
        word_counts,
        word_counts - np.diff(kept_offsets),
        pc.ascii_rtrim(kept_texts.cast(pa.string()), " "),
    )


def remove_repeats(
    docs: DataFrame, window: int = 13, exchange: Exchange = Exchange()
) -> DataFrame:
    """Remove repeated passages, adding ``n_words``, ``n_removed`` and ``kept_text`` columns.

    ``kept_text`` holds the remaining words joined by single spaces. Words are split on ASCII
    whitespace and compared without normalization. A word is removed if it is part of a sequence of
    ``window`` words that also occurs in the original ``text`` of a smaller ``doc_id``, even if it
    is removed there too. A text is therefore never deduplicated against itself or a row with the
    same id, and rows with a null id neither lose words nor cause removals.

    A null or empty text has no words, and very long texts are split into windows chunk by chunk.
    Every input row is returned exactly once; empty input gives an empty result.
    """
    schema = "n_words long, n_removed long, kept_text string"
    return _map_with_repeats(docs, window, exchange, _strip_repeats, schema)


def _extract_passages(texts: pa.Array, repeats: pa.Array) -> ColumnBatch:
    words, doc_offsets = SpacedWords.of(texts)
    is_removed = _repeat_mask(doc_offsets, repeats)
    # A passage ends at the document boundary, even if the next document starts with another.
    prev_removed = np.append(False, is_removed)
    prev_removed[doc_offsets] = False
    starts = np.flatnonzero(is_removed & ~prev_removed[:-1])
    lengths = np.diff(np.append(np.cumsum(is_removed)[starts] - 1, is_removed.sum()))
    passage_texts = pc.ascii_rtrim(words.gather(starts, lengths).cast(pa.string()), " ")
    relative_starts = (
        starts - doc_offsets[np.searchsorted(doc_offsets, starts, "right") - 1]
    )
    passages = pa.StructArray.from_arrays(
        [relative_starts, lengths, passage_texts], ["start", "n_words", "words"]
    )
    return [
        pa.ListArray.from_arrays(
            np.searchsorted(starts, doc_offsets).astype(np.int32), passages
        )
    ]


def find_removed_passages(
    docs: DataFrame, window: int = 13, exchange: Exchange = Exchange()
) -> DataFrame:
    """Return one row per contiguous passage that ``remove_repeats`` would remove.

    The columns are ``doc_id``, ``start`` (the zero-based word offset in the text), ``n_words`` and
    ``words`` (joined by single spaces). Texts with no removals produce no rows, and duplicate input
    rows produce duplicate passages.
    """
    schema = "passages array<struct<start: long, n_words: long, words: string>>"
    passages_df = _map_with_repeats(
        docs.select("doc_id", "text"), window, exchange, _extract_passages, schema
    )
    return passages_df.select("doc_id", inline("passages"))
