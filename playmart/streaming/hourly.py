"""Streaming play counts by hour and level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_millis

from playmart.functions.timeparts import (
    HOUR_MS,
    WEEK_MS,
    epoch_ms_to_timestamp,
    is_valid_epoch_ms,
    period_index,
    period_start,
)
from playmart.operators import facts
from playmart.operators.log_checks import days_late
from playmart.schemas import (
    BIGINT,
    LOG_SCHEMA,
    STRING,
    TIMESTAMP,
    TableLayout,
    schema_of,
)
from playmart.store.appended import AppendTable
from playmart.store.versioned import VersionedTable
from playmart.streaming.job import StreamJob

_COUNTS_SCHEMA = schema_of(
    hour_start=TIMESTAMP, level=STRING, plays=BIGINT, late_plays=BIGINT
)
_LATE_PLAYS_LAYOUT = TableLayout("late_plays", LOG_SCHEMA)


class HourlyPlaysJob(StreamJob):
    """Maintain hourly play counts.

    Plays more than ``grace_days`` late are counted separately and written to a side table.
    """

    def __init__(self, spark: SparkSession, output_dir: str, grace_days: int = 3):
        super().__init__(spark, output_dir)
        self.grace_days = grace_days
        week = period_index(unix_millis("hour_start"), WEEK_MS)
        self.counts = VersionedTable(
            spark, self.path("hourly_plays"), _COUNTS_SCHEMA, week
        )
        self.late_plays = AppendTable(
            spark, self.path("late_plays"), _LATE_PLAYS_LAYOUT
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return facts.plays(events).filter(is_valid_epoch_ms("ts"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = days_late() > self.grace_days
        self.late_plays.append(str(batch_id), batch_df.filter(is_late))
        increments = batch_df.select(
            epoch_ms_to_timestamp(period_start("ts", HOUR_MS)).alias("hour_start"),
            "level",
            (~is_late).cast("long").alias("plays"),
            is_late.cast("long").alias("late_plays"),
        )
        affected_weeks = self.counts.slices_of(increments)
        totals = (
            self.counts.read(affected_weeks)
            .unionByName(increments)
            .groupBy("hour_start", "level")
            .agg(F.sum("plays").alias("plays"), F.sum("late_plays").alias("late_plays"))
        )
        self.counts.replace(batch_id, totals, affected_weeks)

    def read(self) -> DataFrame:
        return self.counts.read()
