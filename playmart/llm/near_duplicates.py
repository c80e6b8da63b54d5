"""Near-duplicate text detection using MinHash LSH with sequential Bayesian verification.

Texts with identical shingle sets are collapsed into one node. Nodes whose signatures match in an
LSH band share a bucket. Candidate pairs are compared one batch of hashes at a time and pruned as
soon as they are unlikely to meet the similarity threshold (Satuluri and Parthasarathy, 2012). The
remaining pairs are verified exactly on their full shingle sets.

Only the connected components are needed, not every edge, so each bucket's members are first
compared with a single pivot. This merges large clusters of near-duplicates in linear time. A bucket
that still spans several groups may hold many texts that share a passage without being duplicates.
To avoid comparing all pairs, two nodes must share one of their rarest shingles at an early enough
position (the prefix and position filters of Xiao et al., 2008), and the parity bitmaps of their
shingle hashes must differ in few bits (the bitmap filter of Sandes et al., 2020). These filters
introduce no false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from playmart.functions.names import unique_column_name
from playmart.llm.batches import (
    ColumnBatch,
    map_batches,
    rebatch_by_text_size,
    sanitize_text,
    with_text_columns,
)
from playmart.llm.text import Words, extend_hash, shingle_hashes
from playmart.operators.graphs import connected_components
from playmart.operators.joins import explode_range, lookup_join
from playmart.session import Scratch

# Bits kept per MinHash value. A sketch stores one 64-bit word per bit plane and batch.
SKETCH_BITS = 4
HASHES_PER_BATCH = 64
# Shingles hashed per chunk, and the target number of nodes per side of a self-join tile.
SHINGLE_ROWS = 256
TILE_MEMBERS = 512
# Limit on the frequent shingles to broadcast. Affects the prefix filter's cost, not its result.
MAX_COMMON_SHINGLES = 200_000
BITMAP_WORDS = 8
# LRU cache size. Pairs are verified sorted by one side, so that side's set is built only once.
RECENT_TEXTS = 8

_SIGNATURE_SCHEMA = (
    "n_shingles long, digest binary, bands array<long>, sketch array<long>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose Jaccard similarity is at least ``percent`` percent.

    Shingles are ``shingle_words`` words long. Text is split on ASCII whitespace, and only A-Z are
    lowercased. For a pair exactly at the threshold, LSH banding and each verification batch have a
    false negative rate of about ``miss_probability``; the rate is far lower for more similar
    pairs. There are no false positives.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-6
    band_hashes: int = 6

    @cached_property
    def bands(self) -> int:
        band_match_prob = min(
            (self.percent / 100) ** self.band_hashes, 1 - self.miss_probability
        )
        return math.ceil(math.log(self.miss_probability) / math.log1p(-band_match_prob))

    @cached_property
    def batches(self) -> int:
        return math.ceil(self.bands * self.band_hashes / HASHES_PER_BATCH)

    def most_mismatches(self, num_hashes: int) -> int:
        """Return the maximum number of hash mismatches allowed before a pair is pruned.

        Up to this count, the posterior probability of a match under a uniform prior is at least
        ``miss_probability``.
        """
        similarity = (np.arange(2000) + 0.5) / 2000
        mismatch_prob = (1 - similarity) * (1 - 0.5**SKETCH_BITS)
        mismatches = np.arange(num_hashes + 1)[:, None]
        log_likelihood = mismatches * np.log(mismatch_prob) + (
            num_hashes - mismatches
        ) * np.log1p(-mismatch_prob)
        posterior = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
        match_mass = posterior[
            :, similarity >= min(self.percent / 100, similarity[-1])
        ].sum(axis=1)
        return int(
            np.flatnonzero(
                match_mass >= self.miss_probability * posterior.sum(axis=1)
            ).max()
        )

    def plausible(self) -> Column:
        """Build a predicate that applies the size and sketch filters to nodes ``a`` and ``b``."""
        sizes = col("a.n_shingles"), col("b.n_shingles")
        predicate = 100 * least(*sizes) >= self.percent * greatest(*sizes)
        mismatches = lit(0)
        for batch in range(self.batches):
            bit_planes = _xor_words(
                "sketch", range(batch * SKETCH_BITS, (batch + 1) * SKETCH_BITS)
            )
            mismatches += bit_count(
                reduce(lambda left, right: left.bitwiseOR(right), bit_planes)
            )
            # AND short-circuits at the first false term, which makes the test sequential.
            predicate &= mismatches <= self.most_mismatches(
                (batch + 1) * HASHES_PER_BATCH
            )
        return predicate

    def hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        word_hashes = Words.of(texts).hashes_by_text()
        return [shingle_hashes(words, self.shingle_words) for words in word_hashes]

    def sign(self, texts: pa.Array) -> ColumnBatch:
        """Compute each text's shingle count, shingle set digest, LSH band keys and sketch."""
        shingle_sets = self.hashed_sets(texts)
        signatures = _compute_minhash_signatures(
            shingle_sets, self.batches * HASHES_PER_BATCH
        ).astype(np.uint64)
        band_keys = np.tile(
            np.arange(self.bands, dtype=np.uint64), (len(shingle_sets), 1)
        )
        for row in range(self.band_hashes):
            band_keys = extend_hash(
                band_keys, signatures[:, row * self.bands : (row + 1) * self.bands]
            )
        rehashed = (
            extend_hash(signatures, signatures)
            .astype(np.uint8)
            .reshape(len(shingle_sets), -1, 1, HASHES_PER_BATCH)
        )
        bits = (rehashed >> np.arange(SKETCH_BITS, dtype=np.uint8)[:, None]) & 1
        sketches = (
            np.packbits(bits, axis=-1).reshape(len(shingle_sets), -1).view(np.int64)
        )
        return (
            [len(shingles) for shingles in shingle_sets],
            [xxh3_128_digest(shingles) for shingles in shingle_sets],
            list(band_keys.view(np.int64)),
            list(sketches),
        )

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        """Yield the group roots of text pairs whose exact Jaccard similarity meets the threshold."""
        get_shingles = lru_cache(RECENT_TEXTS)(self.shingles)
        for batch in batches:
            is_match = []
            for text_pair in zip(batch["text"], batch["other_text"]):
                left, right = (get_shingles(text.as_py()) for text in text_pair)
                overlap = len(left & right)
                is_match.append(
                    100 * overlap >= self.percent * (len(left) + len(right) - overlap)
                )
            matches = batch.filter(pa.array(is_match, pa.bool_()))
            yield matches["root"], matches["other_root"]


def _xor_words(column: str, words: range) -> list[Column]:
    """XOR the given 64-bit words of an array column between aliases ``a`` and ``b``."""
    return [
        col(f"a.{column}")[word].bitwiseXOR(col(f"b.{column}")[word]) for word in words
    ]


def _compute_minhash_signatures(
    shingle_sets: list[np.ndarray], num_hashes: int
) -> np.ndarray:
    """Return the MinHash signature of each set of shingle hashes."""
    multipliers, offsets = np.random.RandomState(0).randint(
        1 << 32, size=(2, num_hashes), dtype=np.uint32
    )
    multipliers |= 1
    signatures = np.full(
        (len(shingle_sets), num_hashes), np.iinfo(np.uint32).max, np.uint32
    )
    for signature, shingles in zip(signatures, shingle_sets):
        for start in range(0, len(shingles), SHINGLE_ROWS):
            permuted = (
                shingles[start : start + SHINGLE_ROWS, None].astype(np.uint32)
                * multipliers
            )
            permuted += offsets
            np.minimum(signature, permuted.min(axis=0), out=signature)
    return signatures


def _row_key() -> Column:
    return xxhash64("doc_id", "text")


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = lookup_join(rows, roots, ["node"], "left")
    return joined.withColumn("root", coalesce("root", "node"))


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``pivot`` for LSH buckets with more than one node."""
    members = nodes.select(explode("bands").alias("bucket"), "node")
    pivots = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("size")
    )
    return lookup_join(members, pivots.filter(col("size") > 1).drop("size"), ["bucket"])


def _get_unresolved_nodes(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the ``members`` of buckets that still span multiple groups."""
    with_roots = _with_root(members, roots)
    bucket_flags = with_roots.groupBy("bucket").agg(
        (F.min("root") < F.max("root")).alias("mixed")
    )
    return (
        lookup_join(with_roots, bucket_flags.filter("mixed"), ["bucket"])
        .select("node", "root")
        .distinct()
    )


def _count_repeated_shingles(
    rule: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for batch in rebatch_by_text_size(batches):
        shingles = np.concatenate(rule.hashed_sets(batch["text"])).view(np.int64)
        shingles, counts = np.unique(shingles, return_counts=True)
        yield shingles[counts > 1], counts[counts > 1]


def _compute_prefixes(
    rule: SimilarityConfig,
    common: np.ndarray,
    counts: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    """Yield each node's prefix: its rarest shingles, at least one of which any match must share.

    ``rest`` is the number of shingles from that position to the end of the rarity-ordered set.
    """
    for batch in rebatch_by_text_size(batches):
        prefixes, suffix_lengths, bitmaps = [], [], []
        for shingles in rule.hashed_sets(batch["text"]):
            shingles = shingles.view(np.int64)
            indices = np.searchsorted(common[:-1], shingles)
            rarity_order = np.lexsort(
                (shingles, counts[indices] * (common[indices] == shingles))
            )
            suffix_lengths.append(
                np.arange(len(shingles), (rule.percent * len(shingles) - 1) // 100, -1)
            )
            prefixes.append(shingles[rarity_order[: len(suffix_lengths[-1])]])
            bin_counts = np.bincount(
                shingles % (64 * BITMAP_WORDS), minlength=64 * BITMAP_WORDS
            )
            bitmaps.append(np.packbits(bin_counts % 2).view(np.int64))
        row_indices = np.repeat(
            np.arange(batch.num_rows), [len(prefix) for prefix in prefixes]
        )
        node_columns = (
            batch["node"],
            batch["root"],
            batch["n_shingles"],
            pa.array(bitmaps),
        )
        yield *(column.take(row_indices) for column in node_columns), *map(
            np.concatenate, (prefixes, suffix_lengths)
        )


def _build_prefix_index(nodes: DataFrame, rule: SimilarityConfig) -> DataFrame:
    batch_counts = map_batches(
        nodes, partial(_count_repeated_shingles, rule), "shingle long, n long"
    )
    totals = batch_counts.groupBy("shingle").agg(F.sum("n").alias("n"))
    top_shingles = (
        totals.orderBy(desc("n"), "shingle")
        .limit(MAX_COMMON_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    common, counts = (
        np.append(column.to_numpy(), 0) for column in top_shingles.columns
    )
    schema = "node long, root long, n_shingles long, bitmap array<long>, shingle long, rest long"
    return map_batches(nodes, partial(_compute_prefixes, rule, common, counts), schema)


def _find_cross_group_pairs(
    prefix_index: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return node pairs from different groups that pass the prefix, position and bitmap filters.

    For each shingle, only the nodes outside its largest group (flagged ``stray``) are paired with
    the other nodes, using a tiled self-join.
    """

    def passes_position_filter(suffix_length: Column, total_size: Column) -> Column:
        return (100 + rule.percent) * suffix_length >= rule.percent * total_size

    # The smaller node of a matching pair passes the filter even against a node of its own size.
    in_short_prefix = passes_position_filter(col("rest"), 2 * col("n_shingles"))
    shingle_stats = (
        prefix_index.groupBy("shingle", "root")
        .agg(count("*").alias("count"), F.max(in_short_prefix).alias("early"))
        .groupBy("shingle")
        .agg(
            max_by("root", struct("count", "root")).alias("main_root"),
            ceil((F.sum("count") - F.max("count")) / TILE_MEMBERS).alias("rows"),
            ceil(F.sum("count") / TILE_MEMBERS).alias("columns"),
            F.max("early").alias("early"),
        )
        .filter(col("early") & (col("rows") > 0))
    )
    postings = lookup_join(prefix_index, shingle_stats, ["shingle"])
    postings = postings.withColumn("stray", col("root") != col("main_root"))
    minority_postings = postings.filter("stray").withColumn(
        "row", pmod(xxhash64("node"), "rows")
    )
    all_postings = postings.withColumn("column", pmod(xxhash64("node"), "columns"))
    a = minority_postings.withColumn("column", explode_range(col("columns"))).alias("a")
    b = all_postings.withColumn("row", explode_range(col("rows"))).alias("b")
    node_ids = (col("a.node"), col("b.node"))
    total_size = col("a.n_shingles") + col("b.n_shingles")
    # The bitmaps' Hamming distance is a lower bound on the number of shingles in only one set.
    hamming_distance = sum(map(bit_count, _xor_words("bitmap", range(BITMAP_WORDS))))
    conditions = [
        *(col(f"a.{key}") == col(f"b.{key}") for key in ("shingle", "row", "column")),
        passes_position_filter(least("a.rest", "b.rest"), total_size),
        col("a.root") != col("b.root"),
        ~col("b.stray") | (node_ids[0] > node_ids[1]),
        (100 + rule.percent) * hamming_distance <= (100 - rule.percent) * total_size,
    ]
    pairs = a.join(b.hint("merge"), conditions)
    return pairs.select(
        greatest(*node_ids).alias("node"), least(*node_ids).alias("other")
    ).distinct()


def _prefilter_pairs_by_sketch(
    pairs: DataFrame, candidates: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    sketches = candidates.select("node", "n_shingles", "sketch")
    return (
        lookup_join(pairs, sketches, ["node"])
        .alias("a")
        .join(sketches.alias("b"), (col("a.other") == col("b.node")) & rule.plausible())
        .select("a.node", "a.other")
    )


def _find_verified_merges(
    pairs: DataFrame, candidates: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Verify ``pairs`` and return the new ``root`` of each group merged into one with a lower id."""
    texts = candidates.select("node", "root", "text")
    other_texts = texts.toDF("other", "other_root", "other_text")
    text_pairs = lookup_join(
        _prefilter_pairs_by_sketch(pairs, candidates, rule), texts, ["node"]
    )
    text_pairs = lookup_join(text_pairs, other_texts, ["other"])
    return connected_components(
        map_batches(text_pairs, rule.verify, "node long, other long")
    )


def _assign_groups(
    docs: DataFrame, nodes: DataFrame, rule: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return each node's ``digest`` and ``first`` row, along with the ``root`` of its group."""
    members = scratch.store(_get_bucket_members(nodes))
    bucketed_nodes = nodes.join(members.select("node").distinct(), "node")
    keyed_texts = docs.select(_row_key().alias("key"), sanitize_text())
    candidates = keyed_texts.join(
        bucketed_nodes.select("node", "n_shingles", "sketch", "first.key"), "key"
    )
    candidates = scratch.store(candidates.dropDuplicates(["node"]).drop("key"))

    members = members.filter(col("node") != col("pivot"))
    pivot_pairs = members.select("node", col("pivot").alias("other")).distinct()
    pivot_roots = _find_verified_merges(
        pivot_pairs, candidates.withColumn("root", col("node")), rule
    )

    unresolved = scratch.store(
        _get_unresolved_nodes(members, pivot_roots).join(candidates, "node")
    )
    prefix_index = scratch.store(_build_prefix_index(unresolved.drop("sketch"), rule))
    final_roots = _find_verified_merges(
        _find_cross_group_pairs(prefix_index, rule), unresolved, rule
    )

    with_roots = _with_root(nodes.select("node", "digest", "first"), pivot_roots)
    return _with_root(
        with_roots.select(col("root").alias("node"), "digest", "first"), final_roots
    )


def _get_group_representatives(docs: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``key``, with its group's representative.

    The representative is the group's first row. Its id and key are in the ``leader`` struct.
    """
    # Order rows by id, nulls last, and then by row key.
    sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "key")
    keyed_docs = docs.select("doc_id", "text", _row_key().alias("key"))
    with Scratch(docs.sparkSession) as scratch:
        signatures = scratch.store(
            with_text_columns(keyed_docs, "text", rule.sign, _SIGNATURE_SCHEMA).drop(
                "text"
            )
        )
        signature_aggs = [
            first(name).alias(name) for name in ("n_shingles", "bands", "sketch")
        ]
        nodes = signatures.filter(col("n_shingles") > 0).groupBy("digest")
        nodes = nodes.agg(F.min(sort_key).alias("first"), *signature_aggs)
        nodes = scratch.store(nodes.withColumn("node", monotonically_increasing_id()))
        node_groups = _assign_groups(docs, nodes, rule, scratch)
        representatives = node_groups.groupBy("root").agg(
            F.min("first").alias("leader")
        )
        digest_lookup = lookup_join(node_groups, representatives, ["root"]).select(
            "digest", "leader"
        )
        joined = lookup_join(
            signatures.drop("bands", "sketch"), digest_lookup, ["digest"], "left"
        )
        representative = coalesce("leader", sort_key).alias("leader")
        return scratch.keep(
            scratch.store(joined.select("doc_id", "n_shingles", "key", representative))
        )


def find_near_duplicate_groups(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if
    that is the row's own id. It is null only if every id in the component is null.

    A text shorter than the shingle size forms a single shingle. Null or blank texts have no
    shingles and match nothing. Each row is compared on its own text and returned exactly once,
    even if its id is duplicated. Empty input gives empty output. Each text, however long, is
    shingled by a single task and shuffled at eight bytes per shingle.
    """
    component_id = col("leader.doc_id")
    is_kept = col("doc_id").eqNullSafe(component_id).alias("kept")
    assignments = _get_group_representatives(docs, rule)
    return assignments.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group found by ``find_near_duplicate_groups``.

    Rows with the same id and text are deduplicated to one. Otherwise, blank texts are not treated
    as duplicates of each other.
    """
    representatives = _get_group_representatives(docs, rule).filter(
        col("key") == col("leader.key")
    )
    key_col = unique_column_name("_row", docs)
    count_col = unique_column_name("_copies", docs)
    key_counts = representatives.groupBy(col("key").alias(key_col)).agg(
        count("*").alias(count_col)
    )
    retained = lookup_join(docs.withColumn(key_col, _row_key()), key_counts, [key_col])
    # Avoid a second shuffle of the texts unless there are exact duplicate rows to drop.
    has_duplicates = not key_counts.filter(col(count_col) > 1).isEmpty()
    return (retained.dropDuplicates([key_col]) if has_duplicates else retained).drop(
        key_col, count_col
    )
