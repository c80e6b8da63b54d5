"""Append tables that deduplicate rows within and across loads."""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from playmart.operators.bloom import apply_bloom_filter
from playmart.operators.joins import fits_broadcast, null_safe_anti_join
from playmart.schemas import BIGINT, TableLayout, schema_of
from playmart.store.appended import MAX_DIRS_PER_PARTITION, AppendTable

DEFAULT_NUM_BUCKETS = 16


class DeduplicatedTable(AppendTable):
    """A partitioned table that appends only rows it does not already contain.

    Duplicates always share a partition, so a load is compared only with the partitions it touches.
    If those are large, a Bloom filter built from the load prunes their rows before the shuffle.
    """

    def _accepted(self, df: DataFrame) -> DataFrame:
        incoming_df = df.to(self.layout.schema).distinct()
        if not self._holders():
            return incoming_df
        existing_df = self.read_partitions(
            df.select(*self.layout.partition_by).distinct().collect()
        )
        if not fits_broadcast(existing_df):
            # Key the Bloom filter on a row hash so that the comparison is null-safe.
            hashed_existing_df, hashed_incoming_df = (
                side.withColumn("_row", xxhash64("*"))
                for side in (existing_df, incoming_df)
            )
            existing_df = apply_bloom_filter(
                hashed_existing_df, hashed_incoming_df, ["_row"]
            )
        return null_safe_anti_join(incoming_df, existing_df)


class BucketedTable(AppendTable):
    """An ``AppendTable`` that buckets an unpartitioned layout by the hash of ``key``.

    The first load permanently sets the number of ``buckets``, since changing it would map existing
    keys to the wrong bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        key: str,
        buckets: int = DEFAULT_NUM_BUCKETS,
        most_folders: int = MAX_DIRS_PER_PARTITION,
    ):
        schema = schema_of(layout.schema, bucket=BIGINT)
        bucketed_layout = replace(layout, schema=schema, partition_by=("bucket",))
        super().__init__(spark, path, bucketed_layout, most_folders)
        self.key = key
        self._first_buckets = buckets

    def _bucketed(self, df: DataFrame) -> DataFrame:
        if self._root.marker("_buckets") is None:
            self._root.publish("_buckets", str(self._first_buckets))
        bucket = pmod(xxhash64(self.key), lit(int(self._root.marker("_buckets"))))
        return df.withColumn("bucket", bucket)

    def _accepted(self, df: DataFrame) -> DataFrame:
        return super()._accepted(self._bucketed(df))

    def read(self, loads: Iterable[str] | None = None) -> DataFrame:
        return super().read(loads).drop("bucket")


class BucketedDeduplicatedTable(BucketedTable, DeduplicatedTable):
    """A ``DeduplicatedTable`` partitioned by bucket, so a load scans only its keys' buckets."""
