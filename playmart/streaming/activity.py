"""Streaming version of the activity load job."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playmart.folders import join_path
from playmart.operators import dimensions, facts
from playmart.schemas import SONGPLAYS, TIME, USERS
from playmart.session import run_concurrently
from playmart.store.appended import MAX_DIRS_PER_PARTITION, AppendTable
from playmart.store.distinct import (
    DEFAULT_NUM_BUCKETS,
    DeduplicatedTable,
    BucketedDeduplicatedTable,
)
from playmart.streaming.job import StreamJob


def open_activity_tables(
    spark: SparkSession,
    output_dir: str,
    user_buckets: int = DEFAULT_NUM_BUCKETS,
    most_folders: int = MAX_DIRS_PER_PARTITION,
) -> tuple[AppendTable, BucketedDeduplicatedTable, DeduplicatedTable]:
    """Open the ``songplays``, ``users`` and ``time`` tables written by ``ActivityLoadJob``."""
    songplays_path, users_path, time_path = (
        join_path(output_dir, table.name) for table in (SONGPLAYS, USERS, TIME)
    )
    return (
        AppendTable(spark, songplays_path, SONGPLAYS, most_folders),
        BucketedDeduplicatedTable(
            spark, users_path, USERS, "user_id", user_buckets, most_folders
        ),
        DeduplicatedTable(spark, time_path, TIME, most_folders),
    )


class ActivityLoadJob(StreamJob):
    """Append each micro-batch's ``songplays`` and any new ``users`` and ``time`` rows.

    A batch reads only the affected months and user buckets, each from at most ``most_folders``
    directories, so its cost does not grow with the number of previous batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        catalog: DataFrame,
        user_buckets: int = DEFAULT_NUM_BUCKETS,
        most_folders: int = MAX_DIRS_PER_PARTITION,
    ):
        super().__init__(spark, output_dir)
        self.catalog = catalog
        tables = open_activity_tables(spark, output_dir, user_buckets, most_folders)
        self.songplays, self.users, self.time = tables

    def prepare(self, events: DataFrame) -> DataFrame:
        return facts.plays(events).select(*facts.STAR_PLAY_COLUMNS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        dfs_by_table = {
            self.songplays: facts.songplays(batch_df, self.catalog),
            self.users: dimensions.users(batch_df),
            self.time: dimensions.time(batch_df),
        }
        append_tasks = [
            partial(table.append, str(batch_id), df)
            for table, df in dfs_by_table.items()
        ]
        run_concurrently(self.spark, append_tasks)

    def read(self) -> DataFrame:
        return self.songplays.read()
