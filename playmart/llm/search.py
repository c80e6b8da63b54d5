"""Exact BM25 top-k search over a sharded inverted index.

Shards are built within the input partitions, so a frequent term's postings are spread across all
of them. Every shard scores with global corpus statistics, which makes the merged top k exact.

The search runs as one job over a grid of tiles, with one task per tile. Each task keeps a bounded
panel of query blocks in memory and streams over a group of shards. Neither side is broadcast or
collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from playmart.llm.batches import (
    ColumnBatch,
    map_batches,
    map_groups,
    rebatch_by_text_size,
    unpack_ints,
    unpack_sorted_hashes,
    sanitize_text,
)
from playmart.llm.search_shards import (
    QUERIES_SCHEMA,
    SHARD_SCHEMA,
    Bm25,
    QueryBatch,
    Shard,
    build_shard,
    pack_queries,
)
from playmart.llm.text import Words
from playmart.operators.joins import explode_range, lookup_join, union_all
from playmart.session import Scratch, empty_df

SHARD_BYTES = 14 << 20

_HITS_SCHEMA = "query_id long, doc_id long, score double"


@dataclass(frozen=True)
class SearchIndex:
    """Materialized shards, per-term document frequencies, and corpus document and word counts."""

    shards: DataFrame
    frequencies: DataFrame
    docs: int
    words: int


@dataclass(frozen=True)
class TilingConfig:
    """Partitioning of queries and shards into tasks. These settings never affect the result.

    A block has about ``block_terms`` query terms and top-k slots, of roughly ten bytes each. A task
    holds at most ``panel_blocks`` blocks and searches up to about ``group_shards`` shards. The
    index is shuffled once per panel, and the queries once per group.
    """

    block_terms: int = 250_000
    panel_blocks: int = 64
    group_shards: int = 64


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    """Build shards, each with a sequence number (``turn``) for round-robin assignment to groups."""
    partition_id = TaskContext.get().partitionId()
    for seq_num, docs in enumerate(
        rebatch_by_text_size(batches, SHARD_BYTES), partition_id
    ):
        yield [[value] for value in (seq_num, *build_shard(docs))]


def _extract_doc_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    for shard in (row for batch in batches for row in batch.to_pylist()):
        yield unpack_sorted_hashes(shard["terms"]).view(np.int64), unpack_ints(
            shard["list_sizes"]
        )


def build_index(docs: DataFrame) -> SearchIndex:
    """Build an inverted index of the full ``text``, splitting on ASCII whitespace and lowercasing A-Z.

    A null or empty text counts as a document but matches no query. Duplicate rows are indexed as
    separate documents. Rows with a null ``doc_id`` cannot be returned as hits, so they are dropped.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitize_text()).dropna(
        subset="doc_id"
    )
    shard_rows = map_batches(texts, _build_shards, f"turn long, {SHARD_SCHEMA}")
    with Scratch(docs.sparkSession) as scratch:
        shards = scratch.keep(scratch.store(shard_rows))
    vocabularies = shards.select("terms", "list_sizes")
    doc_freqs = map_batches(vocabularies, _extract_doc_frequencies, "term long, n long")
    doc_lengths = shards.select(explode("lengths").alias("length"))
    n_docs, n_words = doc_lengths.agg(count("*"), F.sum("length")).first()
    return SearchIndex(
        shards,
        doc_freqs.groupBy("term").agg(F.sum("n").alias("docs")),
        n_docs,
        n_words or 0,
    )


def _extract_query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for queries in rebatch_by_text_size(batches):
        terms = [
            np.unique(word_hashes)
            for word_hashes in Words.of(queries["text"]).hashes_by_text()
        ]
        query_ids = np.repeat(
            queries["query_id"].to_numpy(), [len(query_terms) for query_terms in terms]
        )
        yield query_ids, np.concatenate(terms).view(np.int64)


def _build_query_blocks(terms: DataFrame, n_blocks: int) -> DataFrame:
    """Hash-partition queries into blocks and pack each non-empty ``block`` into one row."""

    def pack_block(block_terms: pa.Table) -> ColumnBatch:
        return [
            [value]
            for value in (block_terms["block"][0].as_py(), *pack_queries(block_terms))
        ]

    bucketed_terms = terms.withColumn(
        "block", pmod(xxhash64("query_id"), lit(n_blocks))
    )
    return map_groups(
        bucketed_terms, ["block"], pack_block, f"block long, {QUERIES_SCHEMA}"
    )


def _build_tiles(
    shards: DataFrame, query_blocks: DataFrame, n_blocks: int, tiling: TilingConfig
) -> DataFrame:
    """Build one partition per (panel, group), with ``queries`` rows sorted before ``shard`` rows."""
    n_panels = math.ceil(n_blocks / tiling.panel_blocks)
    n_shards = shards.count()
    # Each group starts without pruning thresholds and emits its own hits, so use only as many
    # groups as are needed to keep all cores busy and to bound the task size.
    n_cores = shards.sparkSession.sparkContext.defaultParallelism
    n_groups = min(
        n_shards, math.ceil(max(n_cores / n_panels, n_shards / tiling.group_shards))
    )
    replicated_queries = query_blocks.select(
        (col("block") % n_panels).alias("panel"),
        explode_range(lit(n_groups)).alias("group"),
        struct(*query_blocks.columns).alias("queries"),
    )
    replicated_shards = shards.select(
        explode_range(lit(n_panels)).alias("panel"),
        (col("turn") % n_groups).alias("group"),
        struct(*shards.columns).alias("shard"),
    )
    tile_id = (col("panel") * n_groups + col("group")).cast("int")
    tiles = union_all([replicated_queries, replicated_shards]).repartitionById(
        n_panels * n_groups, tile_id
    )
    return tiles.select("queries", "shard").sortWithinPartitions(isnull("queries"))


def _search_tile(
    k: int, bm25: Bm25, docs: int, words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    """Yield each query's top ``k`` hits in a tile, carrying pruning thresholds across shards."""
    query_batches = []
    for row in (row for batch in batches for row in batch.to_pylist()):
        if row["queries"]:
            query_batches.append(QueryBatch(row["queries"], docs, k))
        else:
            shard = Shard(row["shard"], bm25, words / docs)
            for query_batch in query_batches:
                shard.search(query_batch)
    yield from (query_batch.hits() for query_batch in query_batches)


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")
    return hits.withColumn("rank", row_number().over(window)).filter(col("rank") <= k)


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    bm25: Bm25 = Bm25(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each query's top ``k`` documents as ``query_id``, ``doc_id``, ``score`` and ``rank``.

    A query's terms are the distinct words of its ``text``, with no truncation. A term that occurs
    in ``n`` of ``N`` documents has IDF ``ln(1 + (N - n + 0.5) / (n + 0.5))``. Scores are rounded to
    six decimals, and ties are broken by ascending ``doc_id``. Only documents that share a term with
    the query match, so a null or empty query or an empty index returns no rows. Rows with the same
    ``query_id`` are merged into one query, and rows with a null ``query_id`` are dropped.
    """
    if k < 1:
        raise ValueError(f"a search needs at least one place for hits, not {k}")
    texts = queries.select(col("query_id").cast("long"), sanitize_text()).dropna(
        subset="query_id"
    )
    query_terms = map_batches(
        texts, _extract_query_terms, "query_id long, term long"
    ).distinct()
    with Scratch(queries.sparkSession) as scratch:
        matched_terms = scratch.store(
            lookup_join(query_terms, index.frequencies, ["term"])
        )
        n_entries = matched_terms.agg(
            count("*") + k * approx_count_distinct("query_id")
        ).first()[0]
        if not n_entries:
            return empty_df(
                queries.sparkSession, StructType.fromDDL(f"{_HITS_SCHEMA}, rank int")
            )
        n_blocks = math.ceil(n_entries / tiling.block_terms)
        tiles = _build_tiles(
            index.shards, _build_query_blocks(matched_terms, n_blocks), n_blocks, tiling
        )
        hits = map_batches(
            tiles, partial(_search_tile, k, bm25, index.docs, index.words), _HITS_SCHEMA
        )
        return scratch.keep(scratch.store(_rank_top_k(hits, k)))
