"""A Parquet table with idempotent, exactly-once appends of named loads."""

import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from playmart.folders import Folder
from playmart.functions.aggregates import sum_where
from playmart.operators.joins import salted_join, union_all
from playmart.schemas import TableLayout
from playmart.session import empty_df
from playmart.store.journal import Journal
from playmart.store.parquet import write_table

# A lower limit speeds up partition reads but increases write amplification.
MAX_DIRS_PER_PARTITION = 8

# The folder name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Spark skips this folder, so reading the table path directly returns each load's rows only once.
_COMPACTED = "_merged"

# Maps each partition, such as ``year=2024/month=11/``, to its bytes per folder, oldest first.
PartitionManifest = dict[str, dict[str, int]]


class DamagedTable(RuntimeError):
    """Raised when a table's folders no longer match its manifest."""


class DeleteStats(NamedTuple):
    """Row counts for one ``partition``: ``rows`` before the delete, and rows ``removed``."""

    partition: tuple[int | None, ...]
    rows: int
    removed: int


def count_dirs_to_compact(sizes: Sequence[int], max_dirs: int) -> int:
    """Return how many of a partition's newest folders to compact to leave at most ``max_dirs``.

    Compaction is size-tiered: an older folder is included unless it is several times the combined
    size of the newer ones. Sizes then decrease geometrically, and each row is rewritten about once
    per tier.
    """
    if len(sizes) <= max_dirs:
        return 0
    size_ratio = max(2, (sum(sizes) / min(sizes)) ** (1 / max_dirs))
    count = len(sizes) - max_dirs + 1
    while count < len(sizes) and sizes[-count - 1] <= size_ratio * sum(sizes[-count:]):
        count += 1
    return count


def _get_manifest_dirs(manifest: PartitionManifest) -> set[str]:
    return {folder for folders in manifest.values() for folder in folders}


class AppendTable:
    """A table where each load is written to ``load=<name>/`` and committed by a journal entry.

    The entry holds a manifest of the folders in each partition. Readers use the latest manifest,
    so they never see a partial load. When a partition spans more than ``most_folders`` folders,
    the newest are compacted with the same write-then-commit protocol, which bounds the number of
    folders per read. Compaction preserves ids and deletes nothing. Concurrent writers are not
    supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        most_folders: int = MAX_DIRS_PER_PARTITION,
    ):
        if most_folders < 1:
            raise ValueError(
                f"a partition needs at least one folder, not {most_folders}"
            )
        self.spark = spark
        self.layout = layout
        self.most_folders = most_folders
        self._root = Folder(spark, path)
        self._journal = Journal(self._root / "_loads")
        # Records the journal index at which each load last attempted to commit.
        self._attempts = self._root / "_attempts"

    def _holders(self) -> PartitionManifest:
        return self._journal.last().get("holders", {})

    def _partitions(self, folder: str) -> list[str]:
        partitions = [""]
        for column in self.layout.partition_by:
            partitions = [
                f"{parent}{child}/"
                for parent in partitions
                for child in (self._root / f"{folder}/{parent}").names()
                if child.startswith(f"{column}=")
            ]
        return partitions

    def _note(self, manifest: PartitionManifest, folder: str) -> None:
        for partition in self._partitions(folder):
            size = (self._root / f"{folder}/{partition}").size()
            manifest.setdefault(partition, {})[folder] = size

    def _read(self, folders: Sequence[str]) -> DataFrame:
        schema, scans = self.layout.schema, []
        for base, prefix in (
            (self._root, "load="),
            (self._root / _COMPACTED, _COMPACTED),
        ):
            if paths := [
                (self._root / name).path for name in folders if name.startswith(prefix)
            ]:
                reader = self.spark.read.schema(schema).option("basePath", base.path)
                scans.append(reader.parquet(*paths).select(*schema.names))
        return union_all(scans) if scans else empty_df(self.spark, schema)

    def _read_held(self, manifest: PartitionManifest) -> DataFrame:
        return self._read(
            [f"{folder}/{part}" for part in manifest for folder in manifest[part]]
        )

    def _accepted(self, df: DataFrame) -> DataFrame:
        """Return the rows to write for a load. Subclasses override this to filter or transform."""
        return df

    def load_count(self) -> int:
        """Return the number of committed loads, including empty ones."""
        return self._journal.last().get("loads", 0)

    def has(self, load_name: str) -> bool:
        """Return whether ``load_name`` was committed, even if it has since been compacted."""
        if not re.fullmatch(r"\w[\w.-]*", load_name):
            raise ValueError(
                f"load name {load_name!r} may hold only letters, digits and inner . _ -"
            )
        entry_index = self._attempts.marker(load_name)
        return (
            entry_index is not None
            and self._journal.get(int(entry_index)).get("load") == load_name
        )

    def append(self, load_name: str, df: DataFrame) -> bool:
        """Append ``df`` as ``load_name``, overwriting any interrupted attempt at that load.

        Returns false and appends nothing if the load was already committed.
        """
        is_new = not self.has(load_name)
        if is_new:
            self._store(load_name, self._accepted(df))
        self.merge()
        return is_new

    def _store(self, load_name: str, df: DataFrame) -> None:
        last_entry = self._journal.last()
        folder = f"load={load_name}"
        manifest = last_entry.get("holders", {})
        path = (self._root / folder).path
        write_result = write_table(
            df, self.layout, path, "replace", first_id=last_entry.get("next_id", 0)
        )
        if write_result.rows:
            self._note(manifest, folder)
        self._attempts.publish(load_name, str(len(self._journal)))
        counters = {
            "loads": last_entry.get("loads", 0) + 1,
            "next_id": write_result.next_id,
        }
        self._journal.add({"load": load_name, **counters, "holders": manifest})

    def merge(self, most_folders: int | None = None) -> int:
        """Compact each partition to at most ``most_folders`` and return the rewritten row count.

        A single job compacts all partitions over the limit. Others, such as past months, are left
        untouched.
        """
        to_compact = {}
        for partition, sizes in self._holders().items():
            if count := count_dirs_to_compact(
                list(sizes.values()), most_folders or self.most_folders
            ):
                to_compact[partition] = dict(sizes.popitem() for _ in range(count))
        return (
            self._rewrite(to_compact, self._read_intact(to_compact))
            if to_compact
            else 0
        )

    def _damaged(self, manifest: PartitionManifest) -> list[str]:
        expected_sizes = (
            (self._root / f"{folder}/{partition}", size)
            for partition, sizes in manifest.items()
            for folder, size in sizes.items()
        )
        return [
            folder.path
            for folder, size in expected_sizes
            if not folder.exists() or folder.size() != size
        ]

    def damaged_folders(self) -> list[str]:
        """Return the active folders that are missing or differ in size from the manifest."""
        return self._damaged(self._holders())

    def _read_intact(self, manifest: PartitionManifest) -> DataFrame:
        """Validate folder sizes, then read. A rewrite would otherwise mask existing data loss."""
        if corrupt_paths := self._damaged(manifest):
            raise DamagedTable(
                f"files were lost, added or changed in {', '.join(corrupt_paths)}"
            )
        return self._read_held(manifest)

    def _rewrite(self, to_replace: PartitionManifest, df: DataFrame) -> int:
        """Write ``df`` to a new folder that supersedes those in ``to_replace``, preserving ids."""
        last_entry = self._journal.last()
        folder = f"{_COMPACTED}/merge={len(self._journal)}-{uuid.uuid4().hex}"
        rewrite_layout = replace(self.layout, id_column=None)
        path = (self._root / folder).path
        write_result = write_table(df, rewrite_layout, path)
        manifest = {}
        for partition, sizes in last_entry["holders"].items():
            if retained := {
                name: sizes[name]
                for name in sizes
                if name not in to_replace.get(partition, {})
            }:
                manifest[partition] = retained
        if write_result.rows:
            self._note(manifest, folder)
        self._journal.add(last_entry | {"load": None, "holders": manifest})
        return write_result.rows

    def remove(self, deletes_df: DataFrame, key: str) -> list[DeleteStats]:
        """Delete the rows whose ``key`` is in ``deletes_df`` and return per-partition counts.

        Only partitions with matching rows are rewritten, in one atomic commit. Null keys never
        match. Deleted rows remain on storage until the ``stale_folders`` are expired, and a later
        load can reinsert their keys.
        """
        partition_cols = self.layout.partition_by
        keys_df = deletes_df.select(key).distinct()
        key_counts_df = (
            self._read_held(self._holders()).groupBy(key, *partition_cols).count()
        )
        flagged_df = key_counts_df.join(
            keys_df.withColumn("_unwanted", lit(True)), key, "left"
        )
        aggregates = F.sum("count"), sum_where("count", col("_unwanted"))
        totals = flagged_df.groupBy(*partition_cols).agg(*aggregates).collect()
        delete_stats = [
            DeleteStats(tuple(part), rows, removed)
            for *part, rows, removed in totals
            if rows
        ]
        if affected := self._holders_of(
            stats.partition for stats in delete_stats if stats.removed
        ):
            existing_df = self._read_intact(affected)
            self._rewrite(
                affected, salted_join(existing_df, keys_df, [key], "left_anti")
            )
        return delete_stats

    def read(self, loads: Iterable[str] | None = None) -> DataFrame:
        """Read all committed rows, or only the given ``loads`` from their original folders."""
        if loads is None:
            return self._read_held(self._holders())
        folders = [
            f"load={load_name}"
            for load_name in sorted(set(loads))
            if self.has(load_name)
        ]
        return self._read(
            [
                f"{folder}/{part}"
                for folder in folders
                for part in self._partitions(folder)
            ]
        )

    def _holders_of(
        self, partitions: Iterable[Sequence[int | None]]
    ) -> PartitionManifest:
        partition_paths, manifest = set(), self._holders()
        for values in partitions:
            path_values = (
                _NULL_PARTITION if value is None else value for value in values
            )
            partition_paths.add(
                "".join(map("{}={}/".format, self.layout.partition_by, path_values))
            )
        return {part: manifest[part] for part in manifest if part in partition_paths}

    def read_partitions(self, partitions: Iterable[Sequence[int | None]]) -> DataFrame:
        """Read committed rows from ``partitions``, each identified by integer or null values."""
        return self._read_held(self._holders_of(partitions))

    def stale_folders(self) -> list[str]:
        """Return the ``superseded_folders`` plus replaced partitions within active folders.

        Once these are expired, deleted rows no longer exist in any file.
        """
        manifest = self._holders()
        replaced_paths = [
            (self._root / f"{folder}/{partition}").path
            for folder in sorted(_get_manifest_dirs(manifest))
            for partition in self._partitions(folder)
            if folder not in manifest.get(partition, {})
        ]
        return self.superseded_folders() + replaced_paths

    def superseded_folders(self) -> list[str]:
        """Return folders not in the manifest, which can be expired while no load is running."""
        active_dirs = _get_manifest_dirs(self._holders())
        load_dirs = [name for name in self._root.names() if name.startswith("load=")]
        compacted_dirs = [
            f"{_COMPACTED}/{name}" for name in (self._root / _COMPACTED).names()
        ]
        return [
            (self._root / folder).path
            for folder in load_dirs + compacted_dirs
            if folder not in active_dirs
        ]
