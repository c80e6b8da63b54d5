"""Build a prefix trie of conversation turns and measure the savings from prefix sharing.

Sorting makes conversations with a common prefix adjacent, and gives each a longest common prefix
(LCP) with its predecessor. The members of a prefix of depth d form an interval in which all LCPs
are at least d. Both bounds of each candidate prefix are found by binary search in a sparse table of
range minima, so candidates are independent and no sequential stack-based scan is needed.

Each task processes one tile: a block of adjacent conversations and a tier (a range) of their turns.
A node that crosses a block boundary looks up its first block in a second sparse table, of per-block
minimum LCPs, and its fragments are then aggregated. This keeps tasks bounded even with very common
prefixes or very long conversations.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    col,
    collect_list,
    concat_ws,
    element_at,
    expr,
    length,
    lit,
    lpad,
    min_by,
    regexp_count,
    sha2,
    sort_array,
    struct,
    zip_with,
)

from playmart.llm.batches import (
    ColumnBatch,
    map_batches,
    map_groups,
    concat_ranges,
    sanitize_text,
)
from playmart.llm.range_minima import SparseTable
from playmart.llm.text import WORD_PATTERN
from playmart.operators.joins import lookup_join, salted_join, union_all
from playmart.operators.sequences import with_rank_in_group, with_row_index
from playmart.session import Scratch

# Maximum number of conversation ids serialized per chunk when computing a digest.
DIGEST_IDS = 4096

# Sentinel digest appended after a conversation's last turn. It sorts before all other digests.
_END_MARKER = ""
_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_FRAGMENT_SCHEMA = ", ".join(
    f"{name} long"
    for name in ("anchor", "depth", "parent", "conv_id", "first_rank", *_SUM_COLUMNS)
)


@dataclass(frozen=True)
class TilingConfig:
    """Tile dimensions for each task. These never affect the result.

    The block size is raised to the square root of the conversation count if that is larger. This
    also bounds the number of blocks, for each of which two values are collected to the driver.
    """

    conversations: int = 8192
    turns: int = 128


@dataclass(frozen=True)
class Trie:
    """Trie ``nodes`` and conversations (``members``), ranked so each node covers a contiguous range.

    A node has ``conv_id`` (its smallest member id), ``depth``, ``parent_conv_id``, ``n_children``
    and ``n_convs`` members starting at ``first_rank``. ``n_leaves`` and ``saved_tokens`` are totals
    over its subtree, including itself. Each node saves the word count of its last turn for every
    member but one. A member has ``rank``, ``conv_id``, ``n_turns`` and a ``sequence`` hash shared
    by identical conversations.
    """

    nodes: DataFrame
    members: DataFrame


def _int_div(name: str, divisor: int) -> Column:
    return expr(f"{name} DIV {divisor}")


def _collect_sorted(key: str, *col_names: str) -> Column:
    """Aggregate a group's rows into an array of structs sorted by ``key``."""
    return sort_array(collect_list(struct(key, *col_names)))


def _turn_digest() -> Column:
    role = sanitize_text("role")
    text = sanitize_text("text")
    return (
        sha2(concat_ws(":", length(role), role, text), 256)
        .substr(1, 32)
        .alias("digest")
    )


def _hash_turns(
    turns: DataFrame, conv_ids: DataFrame | None, scratch: Scratch
) -> DataFrame:
    """Return each turn's 128-bit digest and word count, plus an end marker per conversation."""
    word_count = regexp_count(sanitize_text("text"), lit(WORD_PATTERN)).cast("long")
    conv_id = col("conv_id").cast("long")
    hashed_turns = scratch.store(
        turns.select(conv_id, "turn", _turn_digest(), word_count.alias("words"))
    )
    all_ids = union_all(
        [df.select(conv_id) for df in (hashed_turns, conv_ids) if df is not None]
    )
    end_markers = all_ids.distinct().withColumns(
        {"digest": lit(_END_MARKER), "words": lit(0)}
    )
    return union_all([hashed_turns, end_markers]).dropna(subset="conv_id")


def _build_segments(hashed_turns: DataFrame, size: int) -> DataFrame:
    """Return a row per conversation and ``tier``, with ``digests`` and word prefix sums (``above``)."""
    ranked = with_rank_in_group(
        hashed_turns, ["conv_id"], [col("digest") == _END_MARKER, "turn", "digest"]
    )
    tiers = ranked.groupBy("conv_id", _int_div("rank", size).alias("tier")).agg(
        _collect_sorted("rank", "digest", "words").alias("turns"),
        F.sum("words").alias("words"),
        (F.max("size") - 1).alias("n_turns"),
    )
    # This window processes only one value per tier, so its partitions stay small.
    preceding_words = F.sum("words").over(
        Window.partitionBy("conv_id").orderBy("tier")
    ) - col("words")
    offsets = tiers.select("conv_id", "tier", preceding_words.alias("earlier"))
    prefix_sums = aggregate(
        col("turns.words"),
        array("earlier"),
        lambda acc, n_words: array_append(acc, element_at(acc, -1) + n_words),
    )
    return tiers.join(offsets, ["conv_id", "tier"]).select(
        "conv_id",
        "tier",
        "n_turns",
        col("turns.digest").alias("digests"),
        prefix_sums.alias("above"),
    )


def _sort_conversations(segments: DataFrame, size: int, scratch: Scratch) -> DataFrame:
    """Rank conversations lexicographically by their turn digests, breaking ties by id.

    While any conversation has multiple segments, segments are replaced by their ranks. Each pass
    preserves the order and shortens the sort keys by a factor of ``size``.
    """
    conv_cols = ["conv_id", "n_turns"]
    sort_keys = segments.select(
        *conv_cols, "tier", array_join("digests", "").alias("key")
    )
    max_tier = segments.agg(F.max("tier")).first()[0]
    while max_tier:
        key_ranks = with_row_index(sort_keys.select("key").distinct(), ["key"], "place")
        compressed_keys = (
            salted_join(sort_keys, key_ranks, ["key"])
            .withColumn("key", lpad(F.hex("place"), 16, "0"))
            .groupBy(*conv_cols, _int_div("tier", size).alias("tier"))
            .agg(array_join(_collect_sorted("tier", "key")["key"], "").alias("key"))
        )
        sort_keys = scratch.store(compressed_keys)
        max_tier = max_tier // size
    ranked = with_row_index(sort_keys, ["key", "conv_id"], "rank")
    return ranked.select("rank", *conv_cols, sha2("key", 256).alias("sequence"))


def _compute_common_prefixes(segments: DataFrame, size: int) -> DataFrame:
    """Compute each ``rank``'s ``lcp`` with the previous one (-1 at rank 0) and ``shared`` word count.

    ``forks`` is 1 if the previous conversation continues past the common prefix, which adds a leaf.
    """
    prev_segments = segments.select(
        (col("rank") + 1).alias("rank"), "tier", col("digests").alias("before")
    )
    matches = zip_with(
        "digests", "before", lambda curr, prev: (curr == prev) & (curr != _END_MARKER)
    )
    mismatch_pos = col("place")
    mismatch = struct(
        (col("tier") * size + mismatch_pos - 1).alias("lcp"),
        element_at("above", mismatch_pos).alias("shared"),
        (element_at("before", mismatch_pos) != _END_MARKER).cast("long").alias("forks"),
    )
    first_mismatches = (
        segments.join(prev_segments, ["rank", "tier"])
        .withColumn("place", array_position(matches, False).cast("int"))
        .filter(mismatch_pos > 0)
        .groupBy("rank")
        .agg(F.min(mismatch).alias("parting"))
    )
    first_row = segments.filter("rank = 0 AND tier = 0").select(
        "rank", lit(-1), lit(0), lit(0)
    )
    return first_mismatches.select("rank", "parting.*").union(first_row)


@dataclass(frozen=True)
class _Blocks:
    """Each block's minimum LCP (``least``) and LCP at the boundary with the next block (``exits``)."""

    least: SparseTable
    exits: np.ndarray

    @classmethod
    def of(cls, prefixes: DataFrame) -> "_Blocks":
        block_stats = prefixes.groupBy("block").agg(F.min("lcp"), min_by("lcp", "rank"))
        _, min_lcps, first_lcps = block_stats.toArrow().sort_by("block").columns
        return cls(
            SparseTable(min_lcps.to_numpy()), np.append(first_lcps.to_numpy()[1:], -1)
        )


def _build_node_fragments(blocks: _Blocks, size: int, tile: pa.Table) -> ColumnBatch:
    """Compute partial aggregates for every node that overlaps a tile.

    A node is keyed by its depth and anchor. The anchor is its first rank or, if it spans multiple
    blocks, the bitwise complement of its first block's index. The latter is unique because only one
    node per depth can extend past the end of a block.
    """
    tile = tile.sort_by("rank").combine_chunks()
    block = tile["block"][0].as_py()
    base_depth = tile["tier"][0].as_py() * size
    ranks = tile["rank"].to_numpy()
    lcps = tile["lcp"].to_numpy()

    # A row's candidate prefixes range from its LCP with the previous row to its last turn in this tier.
    min_depths = np.append(base_depth, np.maximum(lcps[1:], base_depth))
    counts = np.maximum(
        np.minimum(tile["n_turns"].to_numpy(), base_depth + size) - min_depths + 1, 0
    )
    rows = np.repeat(np.arange(len(ranks)), counts)
    depths = concat_ranges(min_depths, counts)
    lcp_table = SparseTable(lcps)
    lefts, rights = (
        lcp_table.last_below(rows, depths),
        lcp_table.next_below(rows + 1, depths) - 1,
    )

    anchors = ranks[lefts]
    starts_before_block = lefts < 0
    anchors[(rights == len(ranks) - 1) & (blocks.exits[block] >= depths)] = ~block
    prev_blocks = np.full(starts_before_block.sum(), block - 1)
    anchors[starts_before_block] = ~blocks.least.last_below(
        prev_blocks, depths[starts_before_block]
    )

    # A candidate that starts a new node is a child of the preceding candidate.
    child_idx = np.flatnonzero((lefts == rows) & (depths > base_depth))
    _, unique_idx, node_ids = np.unique(lefts * (size + 1) + depths, True, True)
    n_children = np.bincount(node_ids[child_idx - 1], minlength=len(unique_idx))
    parents = pa.array(anchors[unique_idx - 1], mask=~np.isin(unique_idx, child_idx))
    rows, depths, lefts, rights = (
        rows[unique_idx],
        depths[unique_idx],
        lefts[unique_idx],
        rights[unique_idx],
    )
    first_rows = np.maximum(lefts, 0)

    def sum_after_first_member(name: str) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(tile[name].to_numpy()))
        return prefix_sums[rights + 1] - prefix_sums[lefts + 1]

    word_sums = tile["above"].chunk(0)
    positions = word_sums.offsets.to_numpy()[rows] + np.maximum(
        depths - base_depth - 1, 0
    )
    saved_tokens = (
        sum_after_first_member("shared")
        - (rights - lefts) * word_sums.values.to_numpy()[positions]
    )
    # The previous tier already counted the nodes at the base depth, so only add their child counts.
    owned_by_tier = (depths > base_depth) | (base_depth == 0)
    return [
        anchors[unique_idx],
        depths,
        parents,
        SparseTable(tile["conv_id"].to_numpy()).minimum(first_rows, rights),
        ranks[first_rows],
        owned_by_tier * (rights - first_rows + 1),
        n_children,
        owned_by_tier * (sum_after_first_member("forks") + (lefts >= 0)),
        owned_by_tier * saved_tokens,
    ]


def _with_parents(nodes: DataFrame) -> DataFrame:
    parents = nodes.filter(col("n_children") > 0).select(
        col("anchor").alias("parent"),
        (col("depth") + 1).alias("depth"),
        col("conv_id").alias("parent_conv_id"),
    )
    joined = salted_join(nodes, parents, ["parent", "depth"], "left")
    return joined.select(
        "conv_id", "depth", "parent_conv_id", *_SUM_COLUMNS, "first_rank"
    )


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    tiling: TilingConfig = TilingConfig(),
) -> Trie:
    """Build a trie from ``turns``, with columns ``conv_id``, ``turn`` (sortable), ``role`` and ``text``.

    Each distinct prefix of turns is a node, and the root is the empty prefix. A ``conv_id`` found
    only in ``conv_ids`` is an empty conversation. Null roles and texts are treated as empty, null
    turns sort first, and rows with a null id are ignored. Rows that tie on ``turn`` are all kept,
    including duplicates, and ordered by digest. Only digests are shuffled, regardless of text
    length. If there are no conversations, the trie has no nodes, not even a root.
    """
    tier_size = tiling.turns
    if tier_size < 2:
        raise ValueError(f"a tier needs at least two turns, not {tier_size}")
    with Scratch(turns.sparkSession) as scratch:
        segments = scratch.store(
            _build_segments(_hash_turns(turns, conv_ids, scratch), tier_size)
        )
        members = _sort_conversations(segments, tier_size, scratch)
        ranks = members.select("conv_id", "rank")
        segments = scratch.store(lookup_join(segments, ranks, ["conv_id"]))
        block = _int_div("rank", max(tiling.conversations, math.isqrt(members.count())))
        prefixes = scratch.store(
            _compute_common_prefixes(segments, tier_size)
        ).withColumn("block", block)
        tiles = lookup_join(segments.drop("digests"), prefixes, ["rank"])
        build_fragments = partial(
            _build_node_fragments, _Blocks.of(prefixes), tier_size
        )
        fragments = map_groups(
            tiles, ["block", "tier"], build_fragments, _FRAGMENT_SCHEMA
        )
        nodes = fragments.groupBy("anchor", "depth").agg(
            *(F.min(name).alias(name) for name in ("parent", "conv_id", "first_rank")),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        )
        return Trie(_with_parents(scratch.keep(scratch.store(nodes))), members)


def with_last_turns(trie: Trie, turns: DataFrame) -> DataFrame:
    """Return the nodes with the ``role`` and ``text`` of their last turn (null for the root).

    The result contains all the ``turns`` the trie was built from, with shared prefixes deduplicated.
    A conversation is the path from the root to its last node. A node's parent is identified by
    ``parent_conv_id`` and ``depth - 1``. Null roles and texts are returned as empty strings.
    """
    conv_id = col("conv_id").cast("long")
    hashed_turns = turns.filter(conv_id.isNotNull()).select(
        conv_id, "turn", _turn_digest(), sanitize_text("role"), sanitize_text("text")
    )
    ranked = with_rank_in_group(
        hashed_turns.drop("role", "text"), ["conv_id"], ["turn", "digest"]
    )
    turn_depths = ranked.select("conv_id", (col("rank") + 1).alias("depth"), "digest")
    node_digests = trie.nodes.join(turn_depths, ["conv_id", "depth"], "left")
    node_texts = lookup_join(
        node_digests,
        hashed_turns.drop("turn").distinct(),
        ["conv_id", "digest"],
        "left",
    )
    return node_texts.select(*trie.nodes.columns, "role", "text")


def _hash_id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    """Incrementally hash the id chunks of each sequence. Chunks must arrive in order."""
    current_sequence, pending = None, []

    def to_columns(completed: list[tuple]) -> ColumnBatch:
        ranks, depths, hashers = zip(*completed)
        return ranks, depths, [hasher.hexdigest() for hasher in hashers]

    for batch in batches:
        for sequence, rank, depth, ids in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            if sequence == current_sequence:
                pending[-1][-1].update(b"," + ids)
            else:
                current_sequence = sequence
                pending.append((rank, depth, hashlib.sha256(ids)))
        if pending[:-1]:
            yield to_columns(pending[:-1])
            del pending[:-1]
    if pending:
        yield to_columns(pending)


def with_end_digests(trie: Trie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a hash of the ids of conversations ending at each node.

    The ids are sorted ascending and comma-separated. A hash cannot be split across tasks, so they
    are serialized in parallel chunks and streamed through one task, never held in memory all at once.
    """
    joined_ids = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    )
    id_chunks = (
        trie.members.groupBy("sequence", "n_turns", _int_div("rank", DIGEST_IDS))
        .agg(F.min("rank").alias("first_rank"), joined_ids.cast("binary").alias("ids"))
        .select("sequence", "first_rank", "n_turns", "ids")
    )
    sorted_chunks = id_chunks.repartition("sequence").sortWithinPartitions("first_rank")
    digests = map_batches(
        sorted_chunks, _hash_id_lists, "first_rank long, depth long, ends_sha256 string"
    )
    return (
        trie.nodes.join(digests, ["first_rank", "depth"], "left")
        .select(*trie.nodes.columns, "ends_sha256")
        .fillna({"ends_sha256": hashlib.sha256().hexdigest()})
    )
