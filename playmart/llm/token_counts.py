"""Exact token counts, with very large texts tokenized in parallel as overlapping chunks.

Adjacent chunks both encode the text around their shared boundary. They are spliced at an anchor: a
token that both produced, away from either chunk's truncated edge, and that the tokenizer verifies
as stable (see its ``anchors`` method). If any boundary has no such token, the text is retried with
a larger overlap.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline_outer,
    min_by,
    monotonically_increasing_id,
    octet_length,
    when,
)

from playmart.llm.batches import (
    ColumnBatch,
    map_batches,
    sanitize_text,
    with_text_columns,
)
from playmart.llm.tokenization import distribute_tokenizer, shipped_tokenizer
from playmart.operators.joins import union_all
from playmart.session import Scratch, get_shuffle_partitions

OVERLAP_GROWTH_FACTOR = 4

_CHUNK_SCHEMA = "row long, chunk long, last boolean, origin long, text string"
_BOUNDARY_ANCHORS_SCHEMA = """row long, seam long, closes boolean,
    anchors array<struct<start long, end long, token long, index long>>"""
_SENTINEL_ANCHOR = {"start": -1, "end": -1, "token": -1}


def _count_unchunked_tokens(tokenizer: str, texts: pa.Array) -> ColumnBatch:
    return [pc.list_value_length(shipped_tokenizer(tokenizer).encode(texts))]


def _split_into_chunks(
    size: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for batch in batches:
        for row_id, text_scalar in zip(batch["row"].to_pylist(), batch["text"]):
            text = text_scalar.as_py()
            for chunk_index, start in enumerate(range(0, len(text), size)):
                offset, is_last = max(0, start - overlap), start + size >= len(text)
                chunk_text = text[offset : start + size + overlap]
                yield [
                    [value]
                    for value in (row_id, chunk_index, is_last, offset, chunk_text)
                ]


def _find_boundary_anchors(
    tokenizer: str, size: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    """Yield the anchors near the start and end boundaries of each chunk."""
    encoder = shipped_tokenizer(tokenizer)
    max_distance = overlap - encoder.edge
    for chunk in (row for batch in batches for row in batch.to_pylist()):
        num_tokens, anchors = encoder.anchors(chunk["text"])
        chunk_index, offset = chunk["chunk"], chunk["origin"]

        def get_anchors_near(boundary: int) -> list[dict]:
            position = boundary * size - offset
            return [
                anchor._asdict()
                | {"start": anchor.start + offset, "end": anchor.end + offset}
                for anchor in anchors
                if position - max_distance <= anchor.start
                and anchor.end <= position + max_distance
            ]

        start_anchors = (
            get_anchors_near(chunk_index)
            if chunk_index
            else [_SENTINEL_ANCHOR | {"index": 0}]
        )
        end_anchors = (
            [_SENTINEL_ANCHOR | {"index": num_tokens}]
            if chunk["last"]
            else get_anchors_near(chunk_index + 1)
        )
        # The end of the last chunk wraps around to pair with the start of the first at boundary 0.
        boundaries = [chunk_index, 0 if chunk["last"] else chunk_index + 1]
        yield [chunk["row"]] * 2, boundaries, [False, True], [
            start_anchors,
            end_anchors,
        ]


def _count_chunked_tokens(
    texts: DataFrame, tokenizer: str, size: int, overlap: int
) -> DataFrame:
    """Return ``n_tokens`` per ``row``, or null if any chunk boundary has no shared anchor."""
    chunks_df = map_batches(
        texts, partial(_split_into_chunks, size, overlap), _CHUNK_SCHEMA
    )
    chunks_df = chunks_df.repartition(
        get_shuffle_partitions(texts.sparkSession), "row", "chunk"
    )
    anchors_df = map_batches(
        chunks_df,
        partial(_find_boundary_anchors, tokenizer, size, overlap),
        _BOUNDARY_ANCHORS_SCHEMA,
    )
    is_chunk_end = col("closes")
    token_index = col("index")
    # Each chunk contributes the tokens between its start and end splice points.
    index_delta = F.max(when(is_chunk_end, token_index)) - F.max(
        when(~is_chunk_end, token_index)
    )
    return (
        anchors_df.select("row", "seam", "closes", inline_outer("anchors"))
        .groupBy("row", "seam", "start", "end", "token")
        .agg(index_delta.alias("gain"))
        .groupBy("row", "seam")
        .agg(min_by("gain", when(col("gain").isNotNull(), col("start"))).alias("gain"))
        .groupBy("row")
        .agg(when(count("gain") == count("*"), F.sum("gain")).alias("n_tokens"))
    )


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_size: int = 32_768, overlap: int = 128
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each ``text``, without added tokens.

    A text of up to ``chunk_size`` bytes is encoded as a single chunk. Longer texts are split every
    ``chunk_size`` characters, with ``overlap`` extra characters on each side. The overlap, and the
    chunk size with it, grows until every boundary can be spliced; a text consisting of one very
    long word ends up as a single chunk.

    A null or empty text has zero bytes and zero tokens. Every input row is returned exactly once,
    including duplicates and rows with a null id; empty input gives an empty result.
    """
    if min(chunk_size, overlap) < 1:
        raise ValueError("chunk_size and overlap must be positive")
    tokenizer = distribute_tokenizer(docs.sparkSession, tokenizer_path)
    n_bytes = octet_length("text").cast("long")
    texts = docs.select("doc_id", sanitize_text()).withColumn("n_bytes", n_bytes)
    short_df = texts.filter(col("n_bytes") <= chunk_size)
    results = [
        with_text_columns(
            short_df,
            "text",
            partial(_count_unchunked_tokens, tokenizer),
            "n_tokens long",
        )
    ]
    with Scratch(docs.sparkSession) as scratch:
        long_df = texts.filter(col("n_bytes") > chunk_size)
        pending_df = scratch.store(
            long_df.withColumn("row", monotonically_increasing_id())
        )
        while not pending_df.isEmpty():
            counts_df = _count_chunked_tokens(
                pending_df, tokenizer, max(chunk_size, 2 * overlap), overlap
            )
            attempt_df = scratch.keep(
                scratch.store(pending_df.drop("text").join(counts_df, "row"))
            )
            results.append(attempt_df.filter(col("n_tokens").isNotNull()))
            failed_df = attempt_df.filter(col("n_tokens").isNull())
            pending_df = scratch.store(pending_df.join(failed_df, "row", "left_semi"))
            overlap *= OVERLAP_GROWTH_FACTOR
    return union_all([df.select("doc_id", "n_bytes", "n_tokens") for df in results])
