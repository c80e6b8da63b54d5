"""Write Parquet tables using their layout and read them with the declared column order and types."""

import time
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    xxhash64,
)

from playmart.folders import Folder, join_path
from playmart.operators.sequences import global_sort
from playmart.schemas import STRING, TableLayout
from playmart.session import materialize, empty_df, get_shuffle_partitions
from playmart.small_files import get_file_task_count
from playmart.store.scattered import (
    is_fully_partitioned,
    read_partition_files,
    write_partition_files,
)

IfExistsMode = Literal["refuse", "replace", "replace_partitions"]

SUCCESS_FILE = "_SUCCESS"

_WRITE_MODES = {
    "refuse": ("error", "static"),
    "replace": ("overwrite", "static"),
    "replace_partitions": ("overwrite", "dynamic"),
}
# Have each task commit its own output. Otherwise the driver sequentially moves every directory
# whose parent was written by several tasks. A retried task overwrites its own files.
_TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
# Observed metrics arrive in a listener event, which Spark drops if its event queue is full.
OBSERVATION_SECONDS = 60


class WriteResult(NamedTuple):
    """The number of rows counted by the write tasks, and the next unused ID."""

    rows: int
    next_id: int


def _get_observed_metrics(observation: Observation) -> dict | None:
    deadline = time.monotonic() + OBSERVATION_SECONDS
    while time.monotonic() < deadline:
        if observation._jo.future().isCompleted():
            return observation.get
        time.sleep(0.002)
    return None


def _get_direct_io_root(
    spark: SparkSession, layout: TableLayout, path: str
) -> str | None:
    """Return the mounted path for direct I/O on a heavily partitioned table, or None."""
    return Folder(spark, path).mounted_path() if layout.many_folders else None


def _repartition_and_sort(rows: DataFrame, layout: TableLayout) -> DataFrame:
    """Repartition and sort ``rows`` to produce few, sorted files without task skew."""
    sort_columns = [*layout.partition_by, *layout.sort_key()]
    if layout.many_folders:
        # Fix the task count: coalescing by size would leave one task opening every file in turn.
        spark = rows.sparkSession
        num_tasks = max(get_file_task_count(spark), get_shuffle_partitions(spark))
        return global_sort(rows, sort_columns, num_tasks)
    if layout.partition_by:
        # Unlike a repartition, a rebalance coalesces small partitions and splits oversized ones.
        salt = pmod(
            xxhash64(*layout.partition_by, *layout.order_by), lit(layout.pieces)
        )
        return (
            rows.withColumn("_piece", salt)
            .hint("rebalance", *layout.partition_by, "_piece")
            .drop("_piece")
            .sortWithinPartitions(*sort_columns)
        )
    return global_sort(rows, sort_columns) if sort_columns else rows


def _write_direct(
    rows: DataFrame, layout: TableLayout, path: str, root: str, mode: str
) -> int:
    """Apply the save ``mode`` with an empty write, write files with Arrow, then add ``_SUCCESS``."""
    spark = rows.sparkSession
    # Empty strings go to the null partition, so they must be sorted together with nulls.
    string_columns = [
        name for name in layout.partition_by if layout.schema[name].dataType == STRING
    ]
    rows = rows.withColumns({name: nullif(name, lit("")) for name in string_columns})
    sorted_df = _repartition_and_sort(rows.select(*layout.schema.names), layout)
    (
        empty_df(spark, layout.schema)
        .write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .parquet(path, partitionBy=list(layout.partition_by))
    )
    row_count = write_partition_files(sorted_df, layout, root)
    Folder(spark, path).write(SUCCESS_FILE)
    spark.catalog.refreshByPath(path)
    return row_count


def write_table(
    rows: DataFrame,
    layout: TableLayout,
    path: str,
    existing: IfExistsMode = "refuse",
    first_id: int = 0,
) -> WriteResult:
    """Write ``rows`` to ``path`` and create a ``_SUCCESS`` file once the write is complete.

    If a table already exists at ``path``, ``existing`` determines whether to fail, overwrite the
    whole table, or overwrite only the partitions present in ``rows``.
    """
    mode, overwrite_mode = _WRITE_MODES[existing]
    root = _get_direct_io_root(rows.sparkSession, layout, path)
    if root and overwrite_mode == "static" and not layout.id_column:
        return WriteResult(_write_direct(rows, layout, path, root, mode), first_id)
    non_id_columns = [name for name in layout.schema.names if name != layout.id_column]
    sorted_df = _repartition_and_sort(rows.select(*non_id_columns), layout)
    # Observe after the last shuffle, where Spark accumulates each task's metrics only once.
    observation = Observation()
    metric_exprs = [count("*").alias("rows")]
    if layout.id_column:
        # Assign IDs after the last shuffle, in the task that writes the rows, so that a retried
        # task cannot reuse an ID that another task has already written.
        ids = monotonically_increasing_id() + first_id
        sorted_df = sorted_df.withColumn(layout.id_column, ids)
        metric_exprs.append((F.max(layout.id_column) + 1).alias("next_id"))
    (
        sorted_df.select(*layout.schema.names)
        .observe(observation, *metric_exprs)
        .write.mode(mode)
        .options(**(_TASK_COMMIT_OPTIONS if layout.many_folders else {}))
        .option("partitionOverwriteMode", overwrite_mode)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .parquet(path, partitionBy=list(layout.partition_by))
    )
    if metrics := _get_observed_metrics(observation):
        return WriteResult(metrics["rows"], metrics.get("next_id") or first_id)
    stored_df = read_table(rows.sparkSession, layout, path)
    next_id = get_next_id(stored_df, layout) if layout.id_column else 0
    return WriteResult(rows.count(), max(first_id, next_id))


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return True if the table at ``path`` has a ``_SUCCESS`` file."""
    return Folder(spark, join_path(path, SUCCESS_FILE)).exists()


def read_table(
    spark: SparkSession, layout: TableLayout, path: str, gather: bool = False
) -> DataFrame:
    """Read the table at ``path``. Empty strings in partition columns are read as null.

    A heavily partitioned table on a mounted disk is eagerly materialized into a few scratch files,
    so each source file is opened only once and Spark knows the table's actual size. Set ``gather``
    to materialize any other table too.
    """
    root = _get_direct_io_root(spark, layout, path)
    if root and is_fully_partitioned(layout, root):
        return materialize(read_partition_files(spark, layout, root))
    df = spark.read.schema(layout.schema).parquet(path).select(*layout.schema.names)
    return materialize(df.coalesce(get_file_task_count(spark))) if gather else df


def get_next_id(stored_df: DataFrame, layout: TableLayout) -> int:
    """Return a ``first_id`` for the next write that avoids the IDs already in ``stored_df``."""
    max_id = stored_df.agg(F.max(layout.id_column)).first()[0]
    return 0 if max_id is None else max_id + 1
