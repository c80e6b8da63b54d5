"""Dimension tables with one row per key, upserted incrementally without rereading earlier input.

Each stored row retains the columns used to rank it, so a merge just re-aggregates the incoming
rows together with the stored rows for the same keys. Late, duplicate or out-of-order input
therefore produces the same table. A merge writes only the rows it modifies, and those rows also
serve as a change feed for downstream systems.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, unix_micros, when

from playmart.functions.ordering import unpack_struct, nulls_last_sort_keys
from playmart.functions.predicates import all_not_null
from playmart.operators.dimensions import (
    PLAY_ORDER,
    SONG_ATTRIBUTES,
    USER_ATTRIBUTES,
    latest_play,
)
from playmart.operators.joins import lookup_join, union_all
from playmart.schemas import (
    DELIVERY_SCHEMA,
    EVENT_SCHEMA,
    STRING,
    schema_of,
    select_fields,
)
from playmart.session import cached
from playmart.store.distinct import DEFAULT_NUM_BUCKETS
from playmart.store.keyed import KeyedTable


class UpsertTable:
    """A table that stores, for each key, the struct that ``dedupe_agg`` selects from all input.

    The ``change`` column records a merge's effect on a row's ``tracked_cols``: ``inserted``,
    ``updated`` or ``unchanged``. The ``hidden`` columns are used only for deduplication.
    """

    def __init__(
        self,
        table: KeyedTable,
        dedupe_agg: Column,
        tracked_cols: Sequence[str],
        hidden: Sequence[str] = (),
    ):
        self.table = table
        self._winner = dedupe_agg
        self._details = tracked_cols
        self._hidden = hidden
        self._values = [name for name in table.values if name != "change"]

    def _winners(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        key = self.table.key
        extra_aggs = (F.max(name).alias(name) for name in extra_cols)
        deduped_df = df.groupBy(key).agg(self._winner.alias("winner"), *extra_aggs)
        return deduped_df.select(
            key, *unpack_struct("winner", *self._values), *extra_cols
        )

    def merge(self, df: DataFrame) -> None:
        """Upsert ``df`` as the next revision, ignoring rows with a null key."""
        is_unchanged = struct(*unpack_struct("before", *self._details)) == struct(
            *self._details
        )
        change_type = (
            when(isnull("before"), "inserted")
            .when(is_unchanged, "unchanged")
            .otherwise("updated")
        )
        with cached(
            self._winners(df.filter(all_not_null(self.table.key)))
        ) as incoming_df:
            existing_df = self.table.lookup(incoming_df).withColumn(
                "before", struct(*self._values)
            )
            merged_df = self._winners(union_all([existing_df, incoming_df]), "before")
            modified_df = merged_df.filter(
                ~col("before").eqNullSafe(struct(*self._values))
            )
            self.table.append(
                str(self.table.load_count()),
                modified_df.withColumn("change", change_type),
            )

    def read(self) -> DataFrame:
        """Return the current rows, with ``change`` showing the effect of the latest merge."""
        is_latest_revision = col("revision") == self.table.load_count() - 1
        change_type = when(is_latest_revision, col("change")).otherwise("unchanged")
        return (
            self.table.read()
            .withColumn("change", change_type)
            .drop("revision", *self._hidden)
        )

    def changes(self, since: int = 0) -> DataFrame:
        """Return the row versions inserted or updated by each ``revision`` from ``since`` onward.

        Changes are read from each merge's own folder, so they are lost when that folder expires.
        """
        revisions_df = self.table.read(map(str, range(since, self.table.load_count())))
        return revisions_df.filter(col("change") != "unchanged").drop(*self._hidden)


class CurrentUsers(UpsertTable):
    """One row per user, with the name and level from their latest play."""

    def __init__(
        self, spark: SparkSession, path: str, buckets: int = DEFAULT_NUM_BUCKETS
    ):
        base_schema = select_fields(
            EVENT_SCHEMA, "user_id", *USER_ATTRIBUTES, *PLAY_ORDER
        )
        table = KeyedTable(
            spark, path, schema_of(base_schema, change=STRING), "user_id", buckets
        )
        super().__init__(table, latest_play(), USER_ATTRIBUTES, hidden=PLAY_ORDER)


class CurrentSongs(UpsertTable):
    """The latest delivered record for each song. A missing ``delivered_at`` counts as oldest."""

    def __init__(
        self, spark: SparkSession, path: str, buckets: int = DEFAULT_NUM_BUCKETS
    ):
        base_schema = select_fields(
            DELIVERY_SCHEMA, "song_id", *SONG_ATTRIBUTES, "delivered_at"
        )
        table = KeyedTable(
            spark, path, schema_of(base_schema, change=STRING), "song_id", buckets
        )
        newest_first = struct(
            isnull("delivered_at").alias("undated"),
            (-unix_micros("delivered_at")).alias("age"),
            *nulls_last_sort_keys(*SONG_ATTRIBUTES),
            "delivered_at",
        )
        super().__init__(table, F.min(newest_first), SONG_ATTRIBUTES)

    def merge(self, df: DataFrame) -> None:
        if "delivered_at" not in df.columns:
            df = df.withColumn("delivered_at", lit(None).cast("timestamp"))
        super().merge(df)


def apply_catalog_corrections(catalog: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return ``catalog`` with each song's records replaced by its latest delivery, if any."""
    latest_delivery_df = deliveries.groupBy("song_id").agg(
        F.max("delivered_at").alias("delivered_at")
    )
    updates_df = lookup_join(
        deliveries, latest_delivery_df, ["song_id", "delivered_at"], "left_semi"
    )
    unchanged_df = lookup_join(
        catalog, latest_delivery_df.select("song_id"), ["song_id"], "left_anti"
    )
    return unchanged_df.unionByName(updates_df.select(*catalog.columns))
