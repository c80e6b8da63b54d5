"""Incremental fact table updates: appends, monthly partition refreshes and backfills."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from playmart.folders import join_path
from playmart.functions.timeparts import YearMonth, in_months, utc_year_month
from playmart.operators import facts
from playmart.operators.joins import salted_join, union_all
from playmart.schemas import (
    BOOLEAN,
    DATE,
    EVENT_SCHEMA,
    SONGPLAYS,
    STRING,
    schema_of,
    select_fields,
)
from playmart.session import empty_df
from playmart.store.appended import MAX_DIRS_PER_PARTITION, AppendTable
from playmart.store.parquet import get_next_id, write_table
from playmart.store.runs import Run
from playmart.store.versioned import VersionedTable

DATED_SONGPLAYS = replace(SONGPLAYS, schema=schema_of(SONGPLAYS.schema, file_date=DATE))


class IncrementalFacts:
    """A fact table with stable ids, appended to one batch of log files at a time."""

    def __init__(
        self, spark: SparkSession, path: str, most_folders: int = MAX_DIRS_PER_PARTITION
    ):
        self.table = AppendTable(spark, path, DATED_SONGPLAYS, most_folders)

    def add(self, load_id: str, plays: DataFrame, catalog: DataFrame) -> bool:
        """Append the facts for ``plays`` as ``load_id``, unless that load is already complete."""
        return self.table.append(load_id, facts.songplays(plays, catalog, "file_date"))

    def read(self) -> DataFrame:
        return self.table.read()


def refresh_months(
    run: Run, new_plays: DataFrame, all_plays: DataFrame, catalog: DataFrame
) -> set[YearMonth]:
    """Overwrite the monthly partitions to which ``new_plays`` add facts, and return those months.

    The partitions are rebuilt from ``all_plays``, which includes ``new_plays``, so a rerun creates
    no duplicates. New ids are greater than all existing ones. Other partitions are not rewritten.
    Spark replaces partitions one at a time, so an interrupted refresh must be rerun.
    """
    new_facts_df = facts.build_aggregated_facts(
        new_plays, catalog, utc_year_month("ts")
    )
    months = {
        tuple(row) for row in new_facts_df.select("year", "month").distinct().collect()
    }
    if months:
        existing_df = run.read(SONGPLAYS)
        monthly_counts = existing_df.groupBy("year", "month").count().collect()
        unchanged_count = sum(
            count
            for year, month, count in monthly_counts
            if (year, month) not in months
        )
        write_result = write_table(
            facts.songplays(all_plays.filter(in_months("ts", months)), catalog),
            SONGPLAYS,
            run.path(SONGPLAYS),
            existing="replace_partitions",
            first_id=get_next_id(existing_df, SONGPLAYS),
        )
        run.note_built(SONGPLAYS, unchanged_count + write_result.rows)
    return months


class BackfilledFacts:
    """A fact table, plus the unmatched plays whose songs are not in the catalog yet.

    A backfill moves plays from the waiting slice to the recovered slice in a single new version,
    and then appends that slice to the facts. If it is interrupted between the two steps, the next
    backfill completes the append first, so no play is lost or duplicated.
    """

    _WAITING, _RECOVERED = 0, 1
    _SCHEMA = schema_of(
        select_fields(EVENT_SCHEMA, *facts.PLAY_COLUMNS),
        song_id=STRING,
        artist_id=STRING,
        recovered=BOOLEAN,
    )

    def __init__(self, spark: SparkSession, root: str):
        slice_by = when(col("recovered"), self._RECOVERED).otherwise(self._WAITING)
        self.facts = AppendTable(spark, join_path(root, "songplays"), SONGPLAYS)
        self._plays = VersionedTable(
            spark, join_path(root, "unmatched"), self._SCHEMA, slice_by
        )

    def start(self, plays: DataFrame, catalog: DataFrame) -> None:
        """Write the facts for ``plays``, and save the plays that have no match in ``catalog``."""
        self.facts.append("start", facts.songplays(plays, catalog))
        unmatched_df = facts.find_unmatched_plays(
            plays.select(*facts.PLAY_COLUMNS), catalog
        )
        self._plays.replace(
            0, union_all([empty_df(plays.sparkSession, self._SCHEMA), unmatched_df])
        )

    def waiting(self) -> DataFrame:
        return self._plays.read([self._WAITING]).select(*facts.PLAY_COLUMNS)

    def _append_recovered(self) -> str:
        """Idempotently append the latest version's recovered plays, and return their load id."""
        version = self._plays.version()
        load_id = f"backfill-{version}"
        if version > 0:
            self.facts.append(
                load_id, facts.select_fact_columns(self._plays.read([self._RECOVERED]))
            )
        return load_id

    def backfill(self, catalog_updates: DataFrame) -> DataFrame:
        """Append and return the facts for waiting plays that match ``catalog_updates``."""
        if self._plays.version() < 0:
            raise RuntimeError(
                "there is nothing to backfill before start() has finished"
            )
        self._append_recovered()
        new_songs_df = facts.with_song_join_key(
            catalog_updates, "song_id", "artist_id"
        ).distinct()
        song_lookup_df = new_songs_df.withColumn("recovered", lit(True))
        plays = salted_join(self.waiting(), song_lookup_df, facts.SONG_JOIN_KEY, "left")
        self._plays.replace(self._plays.version() + 1, plays)
        return self.facts.read([self._append_recovered()])
