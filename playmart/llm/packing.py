"""Pack tokenized documents into as few training sequences as possible.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). The packing plan is computed from the histogram of piece lengths. Pieces of equal
length are interchangeable, so each is assigned a slot in the plan by its rank within that length.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from playmart.functions.names import unique_column_name
from playmart.llm.batches import (
    ColumnBatch,
    map_batches,
    concat_ranges,
    rebatch_by_text_size,
    sanitize_text,
)
from playmart.llm.packing_plan import Configuration, plan_sequences
from playmart.llm.tokenization import distribute_tokenizer, shipped_tokenizer
from playmart.session import Scratch, get_shuffle_partitions

SEQUENCE_TOKENS = 2048
# Bytes of text that a task tokenizes per batch.
TOKENIZE_BATCH_BYTES = 3 << 20

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def _cut(
    tokenizer: str, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for batch in rebatch_by_text_size(batches, TOKENIZE_BATCH_BYTES):
        encoded = shipped_tokenizer(tokenizer).encode(batch["text"])
        doc_offsets = encoded.offsets.to_numpy()
        token_ids = np.insert(
            encoded.values.to_numpy(), doc_offsets[1:], end_id
        ).astype("<u4")
        doc_lengths = np.diff(doc_offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        stops = (
            doc_lengths[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
        )
        starts = np.maximum(stops - capacity, 0)
        byte_offsets = np.append(
            0, np.cumsum(stops - starts) * token_ids.itemsize
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
        piece_bytes = pa.Array.from_buffers(pa.binary(), len(piece_indices), buffers)
        yield batch["doc_id"].take(
            doc_indices
        ), piece_indices, starts, stops - starts, piece_bytes


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split into pieces of up to ``capacity`` tokens.

    Output columns are ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (token
    ids as little-endian 32-bit integers). Only a document's first piece can be shorter than
    ``capacity``. A null or empty text yields just the end token. Duplicate rows yield duplicate
    pieces, and null ids are preserved. Each text, however long, is tokenized by a single task,
    which needs a few times the text's size in memory.
    """
    tokenizer = distribute_tokenizer(docs.sparkSession, tokenizer_path)
    texts = docs.select(col("doc_id").cast("long"), sanitize_text())
    return map_batches(texts, partial(_cut, tokenizer, capacity, end_id), _PIECE_SCHEMA)


def _compute_slot_ranges(plan: list[tuple[Configuration, int]]) -> np.ndarray:
    """Return the first slot, first sequence id and token offset of each slot range.

    Each position in a configuration has a contiguous range of slots, one per sequence that uses
    the configuration. Slots are numbered in ascending order of piece length.
    """
    slot_ranges, sequence_id = [], 0
    for lengths, count in plan:
        offsets = np.cumsum(lengths) - lengths
        slot_ranges += [
            (length, count, sequence_id, offset)
            for length, offset in zip(lengths, offsets)
        ]
        sequence_id += count
    _, counts, first_sequence_ids, offsets = (
        np.array(sorted(slot_ranges), np.int64).reshape(-1, 4).T
    )
    return np.array([np.cumsum(counts) - counts, first_sequence_ids, offsets])


def _assign_slots(lengths: DataFrame, demand: np.ndarray) -> DataFrame:
    """Assign each ``row`` a ``slot`` by ascending ``length``, salting the ranking to avoid skew."""
    partition_cols = ["length", "salt"]
    num_salts = get_shuffle_partitions(lengths.sparkSession)
    salted = lengths.withColumn("salt", pmod(xxhash64("row"), lit(num_salts)))
    length_offset = lit(np.cumsum(demand) - demand)[col("length").cast("int")]
    # This window runs on aggregated counts, so each partition has only one row per salt.
    salt_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    first_slots = (
        salted.groupBy(*partition_cols)
        .count()
        .select(*partition_cols, (length_offset + salt_offset).alias("first"))
    )
    rank = row_number().over(Window.partitionBy(*partition_cols).orderBy("row"))
    ranked = salted.withColumn("rank", rank).join(first_slots, partition_cols)
    return ranked.select("row", (col("first") + col("rank") - 1).alias("slot"))


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` columns that pack the pieces contiguously into sequences.

    Every row, including duplicates, is assigned exactly once, and all other columns pass through.
    Empty input gives empty output. Raises ``ValueError`` if a ``length`` is null or not between 1
    and ``capacity``. Only the length histogram is collected to the driver, and ``capacity`` bounds
    the size of both the histogram and the plan.
    """
    row_id_col = unique_column_name("_row", pieces)
    with Scratch(pieces.sparkSession) as scratch:
        with_row_ids = pieces.withColumn(row_id_col, monotonically_increasing_id())
        materialized = scratch.keep(scratch.store(with_row_ids))
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    demand = np.zeros(capacity + 1, np.int64)
    for length, count in materialized.groupBy(length_or_zero).count().collect():
        demand[length] = count
    if demand[0]:
        raise ValueError(f"{demand[0]} pieces have no length from 1 to {capacity}")
    first_slots, first_sequence_ids, offsets = _compute_slot_ranges(
        plan_sequences(demand)
    )

    @arrow_udf("sequence_id long, offset long")
    def locate_slot(slot: pa.Array) -> pa.Array:
        slots = slot.to_numpy()
        range_indices = np.searchsorted(first_slots, slots, side="right") - 1
        fields = [
            first_sequence_ids[range_indices] + slots - first_slots[range_indices],
            offsets[range_indices],
        ]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    # Assign slots on a narrow projection so the token data is shuffled only once, in the final join.
    slots = _assign_slots(
        materialized.select(col(row_id_col).alias("row"), "length"), demand
    )
    positions = slots.select(
        col("row").alias(row_id_col), locate_slot("slot").alias("at")
    ).select(row_id_col, "at.*")
    packed = materialized.drop("sequence_id", "offset").join(
        positions.hint("shuffle_hash"), row_id_col
    )
    return packed.select(*dict.fromkeys([*pieces.columns, "sequence_id", "offset"]))


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its pieces' concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        col("pieces.ids"), lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
