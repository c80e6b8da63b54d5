"""A copy-on-write Parquet table with numbered versions."""

import json
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from playmart.folders import Folder, join_path
from playmart.schemas import BIGINT, TableLayout, schema_of
from playmart.session import empty_df
from playmart.store.parquet import write_table


class VersionedTable:
    """A table that writes each version to ``version=<n>/`` and commits it with a marker file.

    ``slice_by`` assigns each row to an integer partition (a slice), such as its week. A version
    rewrites only the slices that change, and its commit marker maps every slice to the version
    that contains it. Readers use the latest marker, so they never see a partial write, and older
    versions are retained for in-flight readers. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        slice_by: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._is_sliced = slice_by is not None
        self.slice_by = slice_by if self._is_sliced else lit(0)
        self._markers = Folder(spark, join_path(path, "_versions"))

    def _versions(self) -> Iterator[int]:
        """Iterate over the committed versions, newest first."""
        candidates = sorted(
            map(int, filter(str.isdigit, self._markers.names())), reverse=True
        )
        return (
            version
            for version in candidates
            if self._markers.marker(str(version)) is not None
        )

    def _holders(self) -> dict[int, int]:
        """Map each non-empty slice to the version that contains its rows."""
        version = self.version()
        return (
            dict(json.loads(self._markers.marker(str(version)))) if version >= 0 else {}
        )

    def _folder(self, version: int) -> str:
        return join_path(self.path, f"version={version}")

    def _write(self, version: int, df: DataFrame) -> set[int]:
        """Write the version's directory and return the slices it contains."""
        if not self._is_sliced:
            # A single slice needs no shuffle, so keep the existing partitioning.
            path = f"{self._folder(version)}/slice=0"
            write_table(df, TableLayout("rows", self.schema), path, existing="replace")
            return {0}
        layout = TableLayout(
            "slices", schema_of(self.schema, slice=BIGINT), partition_by=("slice",)
        )
        sliced_df = df.withColumn("slice", self.slice_by)
        write_table(sliced_df, layout, self._folder(version), existing="replace")
        names = Folder(self.spark, self._folder(version)).names()
        return {
            int(name.removeprefix("slice="))
            for name in names
            if name.startswith("slice=")
        }

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return next(self._versions(), -1)

    def slices(self) -> set[int]:
        """Return the non-empty slices."""
        return set(self._holders())

    def slices_of(self, df: DataFrame) -> set[int]:
        """Return the distinct slices that the rows of ``df`` belong to."""
        return {row[0] for row in df.select(self.slice_by).distinct().collect()}

    def read(self, slices: Iterable[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to ``slices``."""
        manifest = self._holders()
        selected_slices = (
            manifest.keys() if slices is None else manifest.keys() & set(slices)
        )
        if not selected_slices:
            return empty_df(self.spark, self.schema)
        paths = [
            f"{self._folder(manifest[slice_id])}/slice={slice_id}"
            for slice_id in sorted(selected_slices)
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(
        self, version: int, df: DataFrame, slices: Iterable[int] | None = None
    ) -> bool:
        """Overwrite the whole table, or only the given ``slices``, with ``df``.

        Returns False without writing if the table is already at ``version`` or later.
        """
        if version <= self.version():
            return False
        manifest = self._holders()
        for slice_id in list(manifest) if slices is None else slices:
            manifest.pop(slice_id, None)
        written_slices = self._write(version, df)
        if conflicting_slices := written_slices & manifest.keys():
            raise ValueError(
                f"rows fall into slices that are not being replaced: {sorted(conflicting_slices)}"
            )
        manifest |= dict.fromkeys(written_slices, version)
        self._markers.publish(str(version), json.dumps(sorted(manifest.items())))
        return True

    def superseded_folders(self) -> list[str]:
        """Return the version directories that contain no current slice and can be expired."""
        live_versions = set(self._holders().values())
        return [
            self._folder(version)
            for version in sorted(set(self._versions()) - live_versions)
        ]
