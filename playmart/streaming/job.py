"""Base class and shared helpers for streaming jobs.

Events can arrive weeks late and must not be dropped, so no job sets a watermark, and Spark's
state store could never evict state. Only the job with one state row per user uses the state store.
The others keep state in their output tables and read only the partitions affected by a batch.

Spark replays a micro-batch with the same batch ID if the query stopped before committing it. The
output tables skip batch IDs they have already written, giving every job exactly-once semantics.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from playmart.folders import join_path
from playmart.session import cached


def collect_batch_periods(batch_df: DataFrame, period: Column) -> set[int | None]:
    """Collect the distinct periods, such as days, weeks or months, in a batch."""
    return {row[0] for row in batch_df.select(period).distinct().collect()}


def build_partition_filter(period: Column, periods: set[int | None]) -> Column:
    """Build a partition filter for ``periods``. ``None`` matches the null partition."""
    in_periods = period.isin([value for value in periods if value is not None])
    return in_periods | period.isNull() if None in periods else in_periods


class StreamJob(ABC):
    """A streaming job that writes its tables and checkpoint under ``output_dir``."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = output_dir

    def path(self, name: str) -> str:
        return join_path(self.folder, name)

    @abstractmethod
    def prepare(self, events: DataFrame) -> DataFrame:
        """Apply the streaming transformations: filters and stateful aggregations."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch of prepared rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def start(
        self, events: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if there is one.

        With a ``trigger_interval`` such as ``"1 hour"``, the job runs until stopped. Otherwise it
        terminates after processing all available data.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(events)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.path("_checkpoint"))
            .trigger(**trigger)
            .foreachBatch(self._on_batch)
            .start()
        )

    def catch_up(self, events: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(events).awaitTermination()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # In Spark 4.1 an aggregation's micro-batch reports an output ordering on columns it no
        # longer has, which breaks caching. Adding a column clears that ordering.
        with cached(batch_df.withColumn("_batch", lit(batch_id))) as cached_df:
            self.store(cached_df.drop("_batch"), batch_id)
