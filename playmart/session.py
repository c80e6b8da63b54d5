"""Spark session utilities: configuration, shared scratch storage, caching and checkpointing."""

import io
import math
import sys
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from threading import Lock
from typing import TypeVar
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from playmart.folders import Folder

Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this type carries statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Loads and micro-batches repeat the same plans. These settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# PySpark ships without Hadoop's native library, so every local file or folder spawns a subprocess.
# On Linux, VFORK lets the JVM launch these without an extra helper process each time.
if sys.platform == "linux":
    RECOMMENDED_SETTINGS["spark.driver.defaultJavaOptions"] = (
        "-Djdk.lang.Process.launchMechanism=VFORK"
    )
# Sorting and grouping this many narrow rows takes a few hundred MB.
TASK_ROWS = 500_000
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Check the size from the first row, so row groups stay bounded even with multi-megabyte rows.
_SCRATCH_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}

_supplied_contexts, _shipping = WeakSet(), Lock()


def session_builder(app_name: str = "playmart") -> SparkSession.Builder:
    """Return a session builder with the recommended settings.

    The caller configures the master, resources and connectors.
    """
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count for ``rows`` rows that averages at most ``TASK_ROWS`` per task."""
    return max(get_shuffle_partitions(spark), math.ceil(rows / TASK_ROWS))


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the ``spark.checkpoint.dir`` folder, which must be accessible to all executors.

    Only a local session may leave it unset, in which case a temporary folder is used.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="playmart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder on shared storage that is deleted on application exit; return its path."""
    folder = get_shared_folder(spark) / f"{label}-{uuid.uuid4().hex}"
    folder.create_temporary()
    return folder.path


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it without having it installed."""
    with _shipping:
        if spark.sparkContext in _supplied_contexts:
            return
        package_dir = Path(__file__).parent
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for source in package_dir.rglob("*.py"):
                zip_file.write(source, source.relative_to(package_dir.parent))
        folder = Folder(spark, create_scratch_folder(spark, "library"))
        folder.write("playmart.zip", archive.getvalue())
        spark.sparkContext.addPyFile((folder / "playmart.zip").uri())
        _supplied_contexts.add(spark.sparkContext)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    The result survives executor loss, freezes nondeterministic values, and has accurate size
    statistics for Spark's broadcast decisions.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'stage')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class Scratch:
    """Context manager for intermediate tables on shared storage, deleted on exit or by ``drop``.

    The tables survive executor loss. A table's shuffle files are cleaned up as soon as it is
    written, so a multi-step job retains only the data it will read again.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[int, tuple[DataFrame, Folder]] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.drop(*(table for table, _ in self._folders.values()))

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to scratch storage and read them back."""
        folder = Folder(self._spark, create_scratch_folder(self._spark, "stage"))
        path = (folder / "rows").path
        with settings(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            rows.write.options(**_SCRATCH_WRITE_OPTIONS).parquet(path)
        table = self._spark.read.schema(rows.schema).parquet(path)
        self._folders[id(table)] = table, folder
        return table

    def keep(self, table: DataFrame) -> DataFrame:
        """Retain a table returned by ``store`` until the application exits."""
        del self._folders[id(table)]
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store``."""
        for table in tables:
            self._folders.pop(id(table))[1].remove_temporary()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def scale_partitions_for(
    spark: SparkSession, rows: int
) -> AbstractContextManager[None]:
    """Size scans and shuffles with ``estimate_partitions`` for the duration of a ``with`` block.

    Applies only when ``rows`` exceeds ``TASK_ROWS``. AQE partition coalescing is disabled because
    it relies on compressed size, which is a poor estimate of memory use.
    """
    num_partitions = str(estimate_partitions(spark, rows))
    overrides = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.files.minPartitionNum": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return settings(spark, overrides if rows > TASK_ROWS else {})


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` with a reliable checkpoint, as iterative jobs require."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block, unless it is already cached."""
    level = rows.storageLevel
    if level.useMemory or level.useDisk:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently to make use of idle cores.

    If one fails, the others still run to completion before the error is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def run_once(action: Callable[[], Result]) -> Callable[[], Result]:
    """Wrap ``action`` to run only on the first call. All callers share its result or exception."""
    future, lock = Future(), Lock()

    def wrapper() -> Result:
        if lock.acquire(blocking=False):
            try:
                future.set_result(action())
            except BaseException as exc:
                future.set_exception(exc)
        return future.result()

    return wrapper


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals in a single task."""
    return spark.range(0, 1, numPartitions=1).drop("id")


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return single_row_df(spark).select(*columns).limit(0)
