"""Sessionize each user's plays by inactivity gap."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from playmart.functions.timeparts import (
    MINUTE_MS,
    WEEK_MS,
    epoch_ms_to_timestamp,
    period_index,
)
from playmart.operators import facts
from playmart.schemas import BIGINT, STRING, schema_of
from playmart.store.versioned import VersionedTable
from playmart.streaming.job import StreamJob

# An interval of plays; ``first`` and ``last`` are epoch milliseconds.
_INTERVALS_SCHEMA = schema_of(user_id=STRING, first=BIGINT, last=BIGINT, plays=BIGINT)


def _aggregate_intervals(intervals: DataFrame, group_key: Column) -> DataFrame:
    """Aggregate to one interval per user and ``group_key``."""
    return (
        intervals.groupBy("user_id", group_key)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("plays").alias("plays"),
        )
        .select(*_INTERVALS_SCHEMA.names)
    )


def _merge_into_sessions(intervals: DataFrame, gap_ms: int) -> DataFrame:
    """Merge each user's intervals that overlap or are at most ``gap_ms`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("first", "last")
    max_previous_end = F.max("last").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized = intervals.withColumn(
        "after_silence", col("first") - max_previous_end > gap_ms
    )
    sessionized = sessionized.withColumn(
        "sitting", count_if("after_silence").over(user_window)
    )
    return _aggregate_intervals(sessionized, col("sitting"))


class SessionizationJob(StreamJob):
    """Group plays into sessions that end after more than ``gap_minutes`` of inactivity.

    A user's plays within one gap-sized time bucket always share a session, so each batch is
    pre-aggregated to one row per user and bucket. This bounds the row count by the time range,
    even for the most active user. Sessions are partitioned by the week in which they end: those
    that ended well before a batch's earliest play cannot change and are not read.
    """

    def __init__(self, spark: SparkSession, output_dir: str, gap_minutes: int = 30):
        super().__init__(spark, output_dir)
        self.gap_ms = gap_minutes * MINUTE_MS
        week = period_index("last", WEEK_MS)
        self.sittings = VersionedTable(
            spark, self.path("sittings"), _INTERVALS_SCHEMA, week
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return facts.filter_valid_plays(facts.plays(events)).select("user_id", "ts")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        min_ts = batch_df.agg(F.min("ts")).first()[0]
        if min_ts is None:
            return
        first_week = (min_ts - self.gap_ms) // WEEK_MS
        affected_weeks = {week for week in self.sittings.slices() if week >= first_week}
        plays = batch_df.withColumns(
            {"first": col("ts"), "last": col("ts"), "plays": lit(1)}
        )
        new_intervals = _aggregate_intervals(plays, period_index("ts", self.gap_ms))
        sessions = _merge_into_sessions(
            self.sittings.read(affected_weeks).unionByName(new_intervals), self.gap_ms
        )
        self.sittings.replace(batch_id, sessions, affected_weeks)

    def read(self) -> DataFrame:
        return self.sittings.read().select(
            "user_id",
            epoch_ms_to_timestamp("first").alias("first_play"),
            epoch_ms_to_timestamp("last").alias("last_play"),
            "plays",
        )
