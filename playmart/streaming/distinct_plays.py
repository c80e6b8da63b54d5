"""Deduplicate plays, regardless of how far apart the duplicates arrive."""

from pyspark.sql import DataFrame, SparkSession

from playmart.functions.timeparts import DAY_MS, period_index
from playmart.operators import facts
from playmart.schemas import BIGINT, EVENT_SCHEMA, TableLayout, schema_of, select_fields
from playmart.store.distinct import DeduplicatedTable
from playmart.streaming.job import StreamJob

PLAY_DEDUP_KEY = (*facts.PLAY_KEY, *facts.SONG_JOIN_KEY)
_PLAYS_LAYOUT = TableLayout(
    "plays",
    schema_of(select_fields(EVENT_SCHEMA, *PLAY_DEDUP_KEY), day=BIGINT),
    partition_by=("day",),
)


class DeduplicatePlaysJob(StreamJob):
    """Deduplicate each batch against only its own day partitions, since duplicates share a ``ts``."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.plays = DeduplicatedTable(spark, self.path("plays"), _PLAYS_LAYOUT)

    def prepare(self, events: DataFrame) -> DataFrame:
        return facts.plays(events).select(
            *PLAY_DEDUP_KEY, period_index("ts", DAY_MS).alias("day")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.plays.append(str(batch_id), batch_df)

    def read(self) -> DataFrame:
        return self.plays.read().drop("day")
