"""Helpers for running NumPy code over size-bounded Arrow batches."""

import ctypes
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.functions.names import unique_column_name
from playmart.session import distribute_library

# Target bytes of text per batch, which bounds task memory. An oversized text is never split.
BATCH_BYTES = 6 << 20
# Spark's default Arrow batches reach 64 MB, and the JVM and Python each hold several copies.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 4 << 20

ColumnBatch = Sequence[Sequence | np.ndarray | pa.Array]


def _configure_session(spark: SparkSession) -> None:
    """Ship the library to executors and cap the Arrow batch size unless it is already set."""
    distribute_library(spark)
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, str(_TRANSFER_BYTES))


def sanitize_text(col_name: str = "text") -> Column:
    """Replace invalid UTF-8 and convert nulls to empty strings, keeping the column name."""
    return coalesce(make_valid_utf8(col(col_name)), lit("")).alias(col_name)


def slice_by_bytes(
    texts: pa.Array | pa.ChunkedArray, target_bytes: int
) -> Iterator[slice]:
    """Return consecutive slices of ``texts``, one per ``target_bytes`` window of start offsets."""
    sizes = pc.binary_length(texts).to_numpy() + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that each batch holds about ``target_bytes`` of the ``text`` column."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        if table.num_rows:
            *full_spans, last_span = slice_by_bytes(table["text"], target_bytes)
            yield from (
                pa.concat_batches(table[span].to_batches()) for span in full_spans
            )
            pending = [pa.concat_batches(table[last_span].to_batches())]
    yield from pending


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _release_memory() -> None:
    """Return unused memory to the OS, since reused Python workers would retain their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield lists of columns in ``schema`` order."""
    _configure_session(df.sparkSession)
    arrow_schema = _arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], ColumnBatch],
    schema: str,
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. The caller must bound the group size."""
    _configure_session(df.sparkSession)
    arrow_schema = _arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        result = pa.table(list(func(group)), schema=arrow_schema)
        _release_memory()
        return result

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def with_text_columns(
    df: DataFrame,
    text_col: str,
    func: Callable[..., ColumnBatch],
    schema: str,
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to batches of ``text_col``.

    Only ``text_col`` and ``extra_cols`` are serialized to Python, and there is no shuffle. Null
    text is passed as an empty string.
    """
    _configure_session(df.sparkSession)
    arrow_schema = _arrow_schema(schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        output_batches = [
            pa.record_batch(
                list(func(*(column[span] for column in columns))), schema=arrow_schema
            )
            for span in slice_by_bytes(columns[0], BATCH_BYTES)
        ]
        _release_memory()
        return pa.concat_batches(output_batches).to_struct_array()

    # Mark as nondeterministic so Catalyst does not evaluate the UDF again for a filter on its result.
    udf = arrow_udf(process_batch, schema).asNondeterministic()
    result_col = unique_column_name("_computed", df)
    result_df = df.withColumn(result_col, udf(sanitize_text(text_col), *extra_cols))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in arrow_schema.names}
    ).drop(result_col)


def pack_ints(values: np.ndarray) -> bytes:
    """Compress integers with a byte shuffle and Zstandard, so small values take little space."""
    unsigned = values.astype("<u8", copy=False)
    byte_planes = unsigned.view(np.uint8).reshape(-1, 8).T
    byte_width = max(1, (int(unsigned.max(initial=0)).bit_length() + 7) // 8)
    return bytes([byte_width]) + zstandard.compress(
        byte_planes[:byte_width].tobytes(), 1
    )


def unpack_ints(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    """Decode integers encoded by ``pack_ints``."""
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    value_bytes = np.zeros((byte_planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(byte_planes):
        value_bytes[:, byte_index] = plane
    return value_bytes.view("<u8").ravel().view(dtype)


def pack_sorted_hashes(hashes: np.ndarray) -> bytes:
    """Delta-encode and compress 64-bit hashes sorted in ascending order."""
    return pack_ints(np.diff(hashes, prepend=np.uint64(0)))


def unpack_sorted_hashes(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack_ints(packed, np.uint64))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def compute_routing_spans(num_targets: int, fan_out: int) -> list[int]:
    """Return the number of targets covered by one route at each stage of a multi-stage shuffle.

    If every sender emitted a row per target, the row count would grow quadratically with the data.
    Routing in stages limits each sender to ``fan_out`` rows.
    """
    num_levels = max(1, math.ceil(math.log(num_targets, fan_out)))
    branching_factor = math.ceil(num_targets ** (1 / num_levels))
    return [branching_factor**level for level in reversed(range(num_levels))]
