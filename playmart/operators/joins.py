"""Skew-resistant joins, for data in which one key holds a large share of the rows."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from playmart.functions.literals import struct_array
from playmart.functions.names import unique_column_name
from playmart.functions.predicates import all_not_null
from playmart.session import single_row_df, get_shuffle_partitions

# Fraction of rows sampled to detect hot keys. It affects a join's balance, not its result.
HOT_KEY_SAMPLE_FRACTION = 0.01
# Split a hot key into salt buckets of about an eighth of an average task, to even out the load.
SPLITS_PER_TASK = 8
# Target number of left rows per tile in a many-to-many join.
TILE_ROWS = 256
# A broadcast join runs in its scan's tasks unless a key's fan-out reaches this factor.
BROADCAST_FAN_OUT = 32

# (key hash, number of salt buckets) for each key to split.
HotKeys = list[tuple[int, int]]


def explode_range(count: Column) -> Column:
    """Generate one row per integer from 0 to ``count - 1``. ``count`` must be positive."""
    return explode(sequence(lit(0), count - 1))


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split hot keys across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle. A side that was
    just grouped by ``keys`` keeps its partitioning instead, and the hot key stays in one task.
    Adding the hash of the keys to the join key forces a shuffle on both sides, and lets them be
    sorted by an integer instead of a string. Spark still broadcasts ``lookup`` if it is small
    enough.
    """
    hash_column = unique_column_name("_key", rows, lookup)
    left, right = (df.withColumn(hash_column, xxhash64(*keys)) for df in (rows, lookup))
    return left.join(right, [hash_column, *keys], how).drop(hash_column)


def fits_broadcast(table: DataFrame) -> bool:
    """Return True if the table's estimated size is within the session's broadcast threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_in_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_in_bytes)) <= threshold


def _collect_oversized_keys(key_sizes: DataFrame) -> HotKeys:
    """Collect each non-null ``key`` whose total ``size`` exceeds the average per task.

    There are fewer such keys than tasks, which bounds the data collected and broadcast.
    """
    num_partitions = get_shuffle_partitions(key_sizes.sparkSession)
    # Allow two extra rows: the rollup's grand total, which is the largest, and the null key.
    totals = key_sizes.rollup("key").agg(F.sum("size").alias("size"))
    top_keys = totals.orderBy(desc("size")).limit(num_partitions + 2).collect()
    avg_task_size = max((size for _, size in top_keys), default=0) / num_partitions
    return [
        (key, math.ceil(SPLITS_PER_TASK * size / avg_task_size))
        for key, size in top_keys
        if key is not None and size > avg_task_size
    ]


def _detect_hot_keys(rows: DataFrame, key_hash: Column) -> HotKeys:
    """Sample ``rows`` to find the keys with more rows than an average task."""
    sample = rows.select(key_hash.alias("key")).sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
    return _collect_oversized_keys(sample.withColumn("size", lit(1)))


def _add_salt(
    rows: DataFrame,
    lookup: DataFrame,
    key_hash: Column,
    hot_keys: HotKeys,
    salt_source: Column,
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides: split ``rows`` into buckets and replicate ``lookup`` to each."""
    hot_key_array = struct_array(hot_keys, _hash="long", _pieces="int")
    hot_keys_df = broadcast(
        single_row_df(rows.sparkSession).select(inline(hot_key_array))
    )
    num_buckets = coalesce("_pieces", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_hash", key_hash).join(hot_keys_df, "_hash", "left")
        return joined.select(*df.columns, salt.alias("_salt"))

    return with_salt(rows, pmod(salt_source, num_buckets).cast("int")), with_salt(
        lookup, explode_range(num_buckets)
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Run a ``lookup_join`` with hot keys salted, for ``rows`` that are cheap to scan twice.

    AQE detects skew by compressed size, so it misses large runs of near-identical rows. Unless
    ``lookup`` will be broadcast, hot keys are therefore detected eagerly from a sample. Their rows
    are split into salt buckets, and the matching ``lookup`` rows are replicated to every bucket.
    If ``rows`` is expensive to compute, pass a superset as ``source`` to sample that instead.
    """
    key_hash = xxhash64(*keys)
    hot_keys = (
        [] if fits_broadcast(lookup) else _detect_hot_keys(source or rows, key_hash)
    )
    if not hot_keys:
        return lookup_join(rows, lookup, keys, how)
    salted_rows, replicated_lookup = _add_salt(
        rows, lookup, key_hash, hot_keys, spark_partition_id()
    )
    return lookup_join(salted_rows, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def compute_join_sizes(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Count ``rows``, ``lookup_rows`` and ``joined_rows`` for each ``key`` of an inner join."""
    left_counts, right_counts = (
        df.groupBy(key).agg(F.count("*").alias(name))
        for df, name in ((rows, "rows"), (lookup, "lookup_rows"))
    )
    return left_counts.join(right_counts, key).withColumn(
        "joined_rows", col("rows") * col("lookup_rows")
    )


def heavy_keys(rows: DataFrame, lookup: DataFrame, key: str) -> HotKeys:
    """Count both sides to find the keys that produce more joined rows than an average task."""
    join_sizes = compute_join_sizes(rows, lookup, key)
    min_fan_out = BROADCAST_FAN_OUT if fits_broadcast(lookup) else 1
    candidate_hash = when(col("lookup_rows") >= min_fan_out, xxhash64(key))
    return _collect_oversized_keys(
        join_sizes.select(candidate_hash.alias("key"), col("joined_rows").alias("size"))
    )


def fan_out_join(
    rows: DataFrame, lookup: DataFrame, key: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Run an inner ``lookup_join`` that spreads the output of its ``heavy_keys`` across tasks.

    A key's output size is the product of its row counts on both sides. AQE sees only the inputs,
    and neither has to be skewed. Keys are counted eagerly unless ``hot_keys`` is provided.
    """
    hot_keys = heavy_keys(rows, lookup, key) if hot_keys is None else hot_keys
    if not hot_keys:
        return lookup_join(rows, lookup, [key])
    salt_source = xxhash64(*rows.columns, spark_partition_id())
    salted_rows, replicated_lookup = _add_salt(
        rows.filter(all_not_null(key)), lookup, xxhash64(key), hot_keys, salt_source
    )
    # Set the partition count explicitly so that AQE does not coalesce the small partitions.
    salted_rows = salted_rows.repartition(
        get_shuffle_partitions(rows.sparkSession), key, "_salt"
    )
    return salted_rows.join(replicated_lookup.hint("merge"), [key, "_salt"]).drop(
        "_salt"
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    group_size_column: str,
    member_column: str,
) -> DataFrame:
    """Run a many-to-many join, aliased ``a`` and ``b``, that splits large groups across tasks.

    Such groups have a small input and a large output, so AQE does not detect the skew. Left rows
    are hashed into tiles by ``member_column``, and right rows are replicated to every tile. Both
    sides must have the same value of ``group_size_column`` for each group.
    """
    num_tiles = ceil(col(group_size_column) / TILE_ROWS)
    tiled_left = left.withColumn("_tile", pmod(xxhash64(member_column), num_tiles))
    replicated_right = right.withColumn("_tile", explode_range(num_tiles))
    return tiled_left.alias("a").join(
        replicated_right.alias("b").hint("merge"), [*keys, "_tile"]
    )


def null_safe_anti_join(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ``rows`` not in ``existing``, comparing all columns with null-safe equality."""
    conditions = [
        col(f"new.{name}").eqNullSafe(col(f"old.{name}")) for name in rows.columns
    ]
    return rows.alias("new").join(existing.alias("old"), conditions, "left_anti")


def union_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Union ``tables`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def labelled_union(label: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``tables``, prepending a ``label`` column with each row's source table name."""
    return union_all(
        [df.select(lit(name).alias(label), "*") for name, df in tables.items()]
    )
