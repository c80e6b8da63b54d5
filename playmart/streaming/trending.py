"""Top songs by play count per sliding window, updated when late plays arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from playmart.analytics.charts import rank_songs_by_plays
from playmart.functions.aggregates import fact_count
from playmart.functions.predicates import all_not_null
from playmart.functions.timeparts import (
    HOUR_MS,
    WEEK_MS,
    epoch_ms_to_timestamp,
    is_valid_epoch_ms,
    period_index,
    period_start,
)
from playmart.operators import facts
from playmart.schemas import BIGINT, INT, STRING, schema_of
from playmart.store.versioned import VersionedTable
from playmart.streaming.job import (
    StreamJob,
    build_partition_filter,
    collect_batch_periods,
)

# Steps (slide intervals) and windows are keyed by their start time in epoch milliseconds.
_COUNTS_SCHEMA = schema_of(step=BIGINT, song_id=STRING, facts=BIGINT)
_CHART_SCHEMA = schema_of(window=BIGINT, position=INT, song_id=STRING, plays=BIGINT)


def _get_week_partitions(start_times: set[int]) -> set[int]:
    return {start_ms // WEEK_MS for start_ms in start_times}


class TrendingSongsJob(StreamJob):
    """Rank the top ``size`` songs per sliding window of ``steps_per_window`` * ``step_hours`` hours.

    Plays are pre-aggregated per step rather than per window. Each batch updates these counts and
    re-ranks only the affected windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        catalog: DataFrame,
        size: int = 10,
        step_hours: int = 6,
        steps_per_window: int = 4,
    ):
        super().__init__(spark, output_dir)
        self.catalog = catalog.filter(all_not_null("song_id"))
        self.size = size
        self.step_ms = step_hours * HOUR_MS
        self.window_ms = steps_per_window * self.step_ms
        self.offsets = list(range(0, self.window_ms, self.step_ms))
        self.counts = VersionedTable(
            spark, self.path("counts"), _COUNTS_SCHEMA, period_index("step", WEEK_MS)
        )
        self.chart = VersionedTable(
            spark, self.path("chart"), _CHART_SCHEMA, period_index("window", WEEK_MS)
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        valid_plays = facts.plays(events).filter(
            is_valid_epoch_ms("ts") & all_not_null(*facts.SONG_JOIN_KEY)
        )
        return valid_plays.select(
            *facts.SONG_JOIN_KEY, period_start("ts", self.step_ms).alias("step")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        steps = collect_batch_periods(batch_df, col("step"))
        increments = facts.build_aggregated_facts(
            batch_df, self.catalog, ["step"], "song_id"
        )
        totals = (
            self.counts.read(_get_week_partitions(steps))
            .unionByName(increments.select(*_COUNTS_SCHEMA.names))
            .groupBy("step", "song_id")
            .agg(fact_count("facts"))
        )
        self.counts.replace(batch_id, totals, _get_week_partitions(steps))
        self._rank(
            {step - offset for step in steps for offset in self.offsets}, batch_id
        )

    def _rank(self, windows: set[int], batch_id: int) -> None:
        steps = {window + offset for window in windows for offset in self.offsets}
        is_affected = build_partition_filter(col("window"), windows)
        counts = (
            self.counts.read(_get_week_partitions(steps))
            .withColumn("offset", explode(lit(self.offsets)))
            .withColumn("window", col("step") - col("offset"))
            .filter(is_affected)
            .groupBy("window", "song_id")
            .agg(fact_count())
        )
        unchanged_rankings = self.chart.read(_get_week_partitions(windows)).filter(
            ~is_affected
        )
        new_rankings = rank_songs_by_plays(counts, ["window"], self.size)
        self.chart.replace(
            batch_id,
            unchanged_rankings.unionByName(new_rankings),
            _get_week_partitions(windows),
        )

    def read(self) -> DataFrame:
        return self.chart.read().select(
            epoch_ms_to_timestamp("window").alias("window_start"),
            epoch_ms_to_timestamp(col("window") + self.window_ms).alias("window_end"),
            "position",
            "song_id",
            "plays",
        )
