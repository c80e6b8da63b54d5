"""Append tables with upsert semantics: one current row per key."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from playmart.functions.ordering import unpack_struct
from playmart.operators.bloom import apply_bloom_filter
from playmart.operators.joins import fits_broadcast
from playmart.schemas import BIGINT, TableLayout, schema_of
from playmart.store.appended import MAX_DIRS_PER_PARTITION, PartitionManifest
from playmart.store.distinct import DEFAULT_NUM_BUCKETS, BucketedTable


class KeyedTable(BucketedTable):
    """A merge-on-read table where each load's rows supersede older rows with the same ``key``.

    An upsert writes only its own rows, so its cost is independent of the table size. Keys must be
    unique and non-null within a load. Each row is tagged with its load's zero-based ``revision``.

    Reading a bucket that spans several folders requires a shuffle. Compaction drops superseded
    rows, and a bucket in a single folder is read with a plain scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        buckets: int = DEFAULT_NUM_BUCKETS,
        most_folders: int = MAX_DIRS_PER_PARTITION,
    ):
        layout = TableLayout(
            f"by_{key}", schema_of(schema, revision=BIGINT), order_by=(key,)
        )
        super().__init__(spark, path, layout, key, buckets, most_folders)
        self.values = [name for name in schema.names if name != key]

    def _accepted(self, df: DataFrame) -> DataFrame:
        return super()._accepted(
            df.withColumn("revision", lit(self.load_count()).cast(BIGINT))
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        columns = ["revision", "bucket", *self.values]
        latest_df = df.groupBy(self.key).agg(F.max(struct(*columns)).alias("_newest"))
        return latest_df.select(self.key, *unpack_struct("_newest", *columns)).select(
            *df.columns
        )

    def _read_held(self, manifest: PartitionManifest) -> DataFrame:
        single_folder_buckets = {
            part: folders for part, folders in manifest.items() if len(folders) == 1
        }
        multi_folder_buckets = {
            part: folders
            for part, folders in manifest.items()
            if part not in single_folder_buckets
        }
        return (
            super()
            ._read_held(single_folder_buckets)
            .unionByName(self._newest(super()._read_held(multi_folder_buckets)))
        )

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows whose key is in ``lookup_df``, which is evaluated several times.

        Only the matching buckets are scanned. If those are large, a Bloom filter prunes their rows
        before the shuffle.
        """
        if not self._holders():
            return self.read()
        keys_df = lookup_df.select(self.key)
        matching_buckets = self._bucketed(keys_df).select("bucket").distinct().collect()
        existing_df = super()._read_held(self._holders_of(matching_buckets))
        if not fits_broadcast(existing_df):
            existing_df = apply_bloom_filter(existing_df, keys_df, [self.key])
        return self._newest(existing_df.join(keys_df, self.key, "left_semi")).drop(
            "bucket"
        )
