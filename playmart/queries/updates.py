"""Queries that incrementally update stored tables from new log files and catalog deliveries."""

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last_day, lit, trunc, unix_millis

from playmart.functions.aggregates import total
from playmart.functions.timeparts import to_local_timestamp
from playmart.operators import dimensions, facts
from playmart.operators.joins import union_all
from playmart.plans.erasure import erase_listeners
from playmart.plans.increments import BackfilledFacts, IncrementalFacts, refresh_months
from playmart.plans.upserts import CurrentSongs, CurrentUsers
from playmart.queries.storage import (
    delivered_before,
    delivered_from,
    create_scratch_run,
)
from playmart.schemas import SONGPLAYS, TIME, USERS
from playmart.session import materialize, create_scratch_folder
from playmart.sources.tables import (
    load_catalog,
    load_catalog_updates,
    load_erasure_requests,
    load_log,
    load_plays,
)
from playmart.store.distinct import DeduplicatedTable, BucketedDeduplicatedTable


def songplays_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the facts in monthly batches, replaying the last batch to demonstrate idempotency."""
    log = load_log(spark, data_dir)
    catalog = load_catalog(spark, data_dir)
    table = IncrementalFacts(spark, create_scratch_folder(spark, "songplays"))
    month_rows = log.select(trunc("file_date", "month")).distinct().collect()
    months = sorted(row[0] for row in month_rows)
    for month in months + months[-1:]:
        batch_df = log.filter(col("file_date").between(month, last_day(lit(month))))
        table.add(f"{month:%Y-%m}", facts.plays(batch_df), catalog)
    return table.read()


def _loads(log: DataFrame, max_loads: int) -> Iterator[tuple[str, DataFrame]]:
    """Yield ``(start date, plays)`` for up to ``max_loads`` equal ranges of ``file_date``."""
    start_date, max_date = log.agg(F.min("file_date"), F.max("file_date")).first()
    interval = (
        timedelta((max_date - start_date).days // max_loads + 1) if start_date else None
    )
    while start_date and start_date <= max_date:
        batch_df = delivered_before(
            delivered_from(log, str(start_date)), str(start_date + interval)
        )
        yield str(start_date), facts.plays(batch_df)
        start_date += interval


def songplays_merged_loads(
    spark: SparkSession, data_dir: str, loads: int = 5, most_folders: int = 2
) -> DataFrame:
    """Load the facts incrementally, compacting each month into a few folders between loads."""
    table = IncrementalFacts(
        spark, create_scratch_folder(spark, "songplays"), most_folders
    )
    for load_id, plays in _loads(load_log(spark, data_dir), loads):
        table.add(load_id, plays, load_catalog(spark, data_dir))
    return table.read()


def users_incremental_load(
    spark: SparkSession, data_dir: str, loads: int = 5, most_folders: int = 2
) -> DataFrame:
    """Load the bucketed users dimension incrementally, appending only rows not already stored."""
    path = create_scratch_folder(spark, "users")
    table = BucketedDeduplicatedTable(
        spark, path, USERS, "user_id", most_folders=most_folders
    )
    for load_id, plays in _loads(load_log(spark, data_dir), loads):
        table.append(load_id, dimensions.users(plays))
    return table.read()


def time_incremental_load(
    spark: SparkSession, data_dir: str, loads: int = 5, most_folders: int = 2
) -> DataFrame:
    """Load the time dimension incrementally, appending only seconds not already stored."""
    table = DeduplicatedTable(
        spark, create_scratch_folder(spark, "time"), TIME, most_folders
    )
    for load_id, plays in _loads(load_log(spark, data_dir), loads):
        table.append(load_id, dimensions.time(plays))
    return table.read()


def songplays_after_erasure(
    spark: SparkSession, data_dir: str, loads: int = 2
) -> DataFrame:
    """Load the facts, apply listener erasure requests, and return the remaining rows."""
    fact_table = IncrementalFacts(spark, create_scratch_folder(spark, "songplays"))
    for load_id, plays in _loads(load_log(spark, data_dir), loads):
        fact_table.add(load_id, plays, load_catalog(spark, data_dir))
    erase_listeners([fact_table.table], load_erasure_requests(spark, data_dir))
    return fact_table.read()


def users_after_erasure(
    spark: SparkSession, data_dir: str, loads: int = 2
) -> DataFrame:
    """Load the users dimension, apply listener erasure requests, and return the remaining rows."""
    table = BucketedDeduplicatedTable(
        spark, create_scratch_folder(spark, "users"), USERS, "user_id"
    )
    for load_id, plays in _loads(load_log(spark, data_dir), loads):
        table.append(load_id, dimensions.users(plays))
    erase_listeners([table], load_erasure_requests(spark, data_dir))
    return table.read()


def songplays_partition_refresh(
    spark: SparkSession, data_dir: str, late_from: str = "2025-01-01"
) -> DataFrame:
    """Count facts per month before and after loading late files, flagging rewritten partitions."""
    plays = load_plays(spark, data_dir)
    catalog = load_catalog(spark, data_dir)
    run = create_scratch_run(
        SONGPLAYS, facts.songplays(delivered_before(plays, late_from), catalog)
    )

    def count_by_month(count_col: str) -> DataFrame:
        return (
            run.read(SONGPLAYS)
            .groupBy("year", "month")
            .agg(count("*").alias(count_col))
        )

    counts_before = materialize(count_by_month("rows_before"))
    refreshed_months = refresh_months(
        run, delivered_from(plays, late_from), plays, catalog
    )
    is_replaced = lit(False)
    for year, month in refreshed_months:
        is_replaced |= col("year").eqNullSafe(year) & col("month").eqNullSafe(month)
    return (
        union_all([counts_before, count_by_month("rows_after")])
        .groupBy("year", "month")
        .agg(
            total("rows_before").alias("rows_before"),
            total("rows_after").alias("rows_after"),
        )
        .withColumn("replaced", is_replaced)
    )


def users_upsert(
    spark: SparkSession, data_dir: str, late_from: str = "2025-01-01"
) -> DataFrame:
    """Upsert users from the late files and return one row per user with its change type."""
    plays = load_plays(spark, data_dir)
    users = CurrentUsers(spark, create_scratch_folder(spark, "users"))
    users.merge(delivered_before(plays, late_from))
    users.merge(delivered_from(plays, late_from))
    return users.read()


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert later catalog deliveries and return one row per song with its change type."""
    songs = CurrentSongs(spark, create_scratch_folder(spark, "songs"))
    songs.merge(load_catalog(spark, data_dir))
    songs.merge(load_catalog_updates(spark, data_dir))
    return songs.read()


def _split_by_month(rows: DataFrame, day: Column) -> Iterator[DataFrame]:
    """Yield one DataFrame per non-empty month, in chronological order."""
    for month in sorted(
        row[0] for row in rows.select(trunc(day, "month")).distinct().collect()
    ):
        yield rows.filter(day.between(month, last_day(lit(month))))


def user_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of user inserts and updates per monthly batch, for replication."""
    users = CurrentUsers(spark, create_scratch_folder(spark, "users"))
    for plays in _split_by_month(load_plays(spark, data_dir), col("file_date")):
        users.merge(plays)
    return users.changes()


def song_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song change feed: the catalog as revision 0, then monthly inserts and updates."""
    songs = CurrentSongs(spark, create_scratch_folder(spark, "songs"))
    songs.merge(load_catalog(spark, data_dir))
    delivery_date = to_local_timestamp(unix_millis("delivered_at")).cast("date")
    for deliveries in _split_by_month(
        load_catalog_updates(spark, data_dir), delivery_date
    ):
        songs.merge(deliveries)
    return songs.changes()


def songplays_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts backfilled from unmatched plays whose songs arrive in later deliveries."""
    table = BackfilledFacts(spark, create_scratch_folder(spark, "songplays"))
    table.start(load_plays(spark, data_dir), load_catalog(spark, data_dir))
    return table.backfill(load_catalog_updates(spark, data_dir)).drop("year", "month")
