"""Distributed listing and reading of large numbers of small files on a mounted filesystem.

Spark's file sources keep an entry for every file on the driver, and give each task only a few
dozen files. With one file per song or artist, that overhead far exceeds the cost of reading the
data, so this module lists files on the executors instead.
"""

import math
import os
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playmart.session import single_row_df, distribute_library

# Each folder is expanded into roughly this many paths, which are then repartitioned.
FAN_OUT = 64
# An output batch is flushed to Spark when it reaches this many files or bytes.
BATCH_FILES = 2048
BATCH_BYTES = 8 << 20


def get_file_task_count(spark: SparkSession) -> int:
    """Return a task count that balances load across cores.

    Tasks stream their files, so the count does not need to grow with the number of files.
    """
    return 2 * spark.sparkContext.defaultParallelism


def _is_hidden(name: str) -> bool:
    """Return whether Spark's file readers would skip ``name`` as hidden."""
    return name.startswith(".") or name.startswith("_") and "=" not in name


def children(folder: str) -> Iterator[str]:
    """Yield the non-hidden paths in ``folder``. Folder paths in this module end with a slash."""
    with os.scandir(folder) as entries:
        for entry in entries:
            if not _is_hidden(entry.name) and not entry.name.endswith("._COPYING_"):
                yield f"{entry.path}/" if entry.is_dir() else entry.path


def _expand_path(path: str, min_paths: float) -> Iterator[str]:
    """Recursively expand ``path`` until it yields at least ``min_paths`` paths or only files."""
    if min_paths <= 1 or not path.endswith("/"):
        yield path
        return
    child_paths = children(path)
    first_children = list(islice(child_paths, FAN_OUT))
    for child in chain(first_children, child_paths):
        yield from _expand_path(child, min_paths / len(first_children))


def _expand_path_batches(
    batches: Iterable[pa.RecordBatch], min_paths: float
) -> Iterator[str]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            yield from _expand_path(path, min_paths)


def iter_files(batches: Iterable[pa.RecordBatch]) -> Iterator[str]:
    """Yield every file under the paths in one partition of the ``distribute_paths`` output."""
    return _expand_path_batches(batches, math.inf)


def distribute_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Split ``folder`` into non-overlapping files and subfolders, as evenly partitioned paths.

    The result has a single ``path`` column.
    """

    def expand_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expanded_paths = _expand_path_batches(batches, FAN_OUT)
        while paths := list(islice(expanded_paths, BATCH_FILES)):
            yield pa.record_batch({"path": paths})

    distribute_library(spark)
    paths_df = single_row_df(spark).select(lit(f"{folder}/").alias("path"))
    for _ in range(2):
        paths_df = paths_df.mapInArrow(expand_folders, "path string").repartition(
            get_file_task_count(spark), "path"
        )
    return paths_df


def read_whole_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Return the ``path`` and ``content`` of each file under ``folder`` ending in ``suffix``."""

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, contents, buffered_bytes = [], [], 0
        for path in iter_files(batches):
            if not path.endswith(suffix):
                continue
            with open(path, "rb", buffering=0) as file:
                contents.append(file.read())
            paths.append(path)
            buffered_bytes += len(contents[-1])
            if len(paths) >= BATCH_FILES or buffered_bytes >= BATCH_BYTES:
                yield pa.record_batch({"path": paths, "content": contents})
                paths, contents, buffered_bytes = [], [], 0
        if paths:
            yield pa.record_batch({"path": paths, "content": contents})

    return distribute_paths(spark, folder).mapInArrow(
        read_partition, "path string, content binary"
    )
