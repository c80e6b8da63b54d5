"""Join plays of songs missing from the catalog to the catalog updates that add them soon after."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, isnull, unix_millis

from playmart.functions.predicates import all_not_null
from playmart.functions.timeparts import DAY_MS, epoch_ms_to_timestamp, period_index
from playmart.operators import facts
from playmart.operators.facts import SONG_JOIN_KEY
from playmart.operators.joins import salted_join, union_all
from playmart.schemas import BIGINT, STRING, TIMESTAMP, TableLayout, schema_of
from playmart.session import run_concurrently
from playmart.store.appended import AppendTable
from playmart.streaming.job import StreamJob, collect_batch_periods

_JOIN_KEY_SCHEMA = schema_of(artist=STRING, song=STRING, span=BIGINT)
_USER_SESSION_SCHEMA = schema_of(user_id=STRING, session_id=BIGINT)
_CATALOG_RECORD_SCHEMA = schema_of(
    song_id=STRING, artist_id=STRING, delivered_at=TIMESTAMP
)

_WAITING = TableLayout(
    "waiting",
    schema_of(_JOIN_KEY_SCHEMA, _USER_SESSION_SCHEMA, ts=BIGINT),
    partition_by=("span",),
)
_CATALOG_UPDATES_LAYOUT = TableLayout(
    "deliveries",
    schema_of(_JOIN_KEY_SCHEMA, _CATALOG_RECORD_SCHEMA),
    partition_by=("span",),
)
_MATCHES_LAYOUT = TableLayout(
    "matches",
    schema_of(
        schema_of(start_time=TIMESTAMP), _USER_SESSION_SCHEMA, _CATALOG_RECORD_SCHEMA
    ),
)


def union_plays_and_updates(events: DataFrame, catalog_updates: DataFrame) -> DataFrame:
    """Union both streams into the input for ``LateCatalogMatchJob``. Only plays have a ``ts``."""
    plays = (
        facts.plays(events)
        .filter(all_not_null("ts"))
        .select(*SONG_JOIN_KEY, *_USER_SESSION_SCHEMA.names, "ts")
    )
    return union_all(
        [
            plays,
            facts.with_song_join_key(catalog_updates, *_CATALOG_RECORD_SCHEMA.names),
        ]
    )


class LateCatalogMatchJob(StreamJob):
    """Append a match for each catalog update within ``days`` after an unmatched play of its song.

    Both sides of the join are persisted in tables. Each batch appends the matches in which at
    least one side is new, so arrival order does not matter. Time is bucketed (``span``) by the
    length of the match window, so an update falls in the same bucket as its play or the next one,
    and only those buckets are read and joined.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, catalog: DataFrame, days: int = 7
    ):
        super().__init__(spark, output_dir)
        self.catalog = catalog
        self.wait_ms = days * DAY_MS
        self.waiting, self.deliveries, self.matches = (
            AppendTable(spark, self.path(layout.name), layout)
            for layout in (_WAITING, _CATALOG_UPDATES_LAYOUT, _MATCHES_LAYOUT)
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        time_bucket = period_index(
            coalesce("ts", unix_millis("delivered_at")), self.wait_ms
        )
        return events.withColumn("span", time_bucket).filter(
            all_not_null(*_JOIN_KEY_SCHEMA.names)
        )

    def _pairs(self, plays: DataFrame, catalog_updates: DataFrame) -> DataFrame:
        exploded_updates = catalog_updates.withColumn(
            "span", explode(array(col("span") - 1, "span"))
        )
        deadline = epoch_ms_to_timestamp(col("ts") + self.wait_ms)
        return (
            salted_join(plays, exploded_updates, _JOIN_KEY_SCHEMA.names)
            .withColumn("start_time", epoch_ms_to_timestamp("ts"))
            .filter(col("delivered_at").between(col("start_time"), deadline))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        load_id = str(batch_id)
        time_bucket = col("span")
        plays = batch_df.filter(all_not_null("ts")).select(*_WAITING.schema.names)
        new_plays = facts.find_unmatched_plays(plays, self.catalog)
        new_updates = batch_df.filter(isnull("ts")).select(
            *_CATALOG_UPDATES_LAYOUT.schema.names
        )
        candidate_partitions = {
            (bucket + offset,)
            for bucket in collect_batch_periods(batch_df, time_bucket)
            for offset in (-1, 0, 1)
        }
        stored_plays = self.waiting.read_partitions(candidate_partitions)
        stored_updates = self.deliveries.read_partitions(candidate_partitions)

        # Write the matches first, so they are always computed from tables that exclude this batch.
        new_play_matches = self._pairs(
            new_plays, stored_updates.unionByName(new_updates)
        )
        self.matches.append(
            load_id,
            new_play_matches.unionByName(self._pairs(stored_plays, new_updates)),
        )
        state_writes = [(self.waiting, new_plays), (self.deliveries, new_updates)]
        run_concurrently(
            self.spark,
            [partial(table.append, load_id, df) for table, df in state_writes],
        )

    def read(self) -> DataFrame:
        return self.matches.read()
