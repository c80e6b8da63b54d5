"""Queries that write tables to storage and read them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playmart.operators import dimensions, facts
from playmart.operators.joins import labelled_union
from playmart.operators.star import row_counts
from playmart.operators.star_checks import diff_facts
from playmart.plans.compaction import compact_songs
from playmart.plans.rebuild import write_star
from playmart.plans.upserts import apply_catalog_corrections
from playmart.schemas import ARTISTS, SONGPLAYS, SONGS, TIME, USERS, TableLayout
from playmart.session import run_concurrently, create_scratch_folder
from playmart.sources.tables import load_catalog, load_catalog_updates, load_plays
from playmart.store.runs import Run, list_completed_runs, generate_run_id


def create_scratch_run(table: TableLayout, rows: DataFrame) -> Run:
    """Create a run in a scratch folder and write ``rows`` to it as ``table``."""
    spark = rows.sparkSession
    run = Run(spark, create_scratch_folder(spark, table.name), generate_run_id())
    run.write(table, rows)
    return run


def delivered_before(plays: DataFrame, date: str) -> DataFrame:
    """Return the plays whose ``file_date`` is before ``date``."""
    return plays.filter(col("file_date") < lit(date).cast("date"))


def delivered_from(plays: DataFrame, date: str) -> DataFrame:
    """Return the plays whose ``file_date`` is on or after ``date``."""
    return plays.filter(col("file_date") >= lit(date).cast("date"))


def sink_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the songs dimension partitioned by year and artist, and read it back."""
    return create_scratch_run(
        SONGS, dimensions.songs(load_catalog(spark, data_dir))
    ).read(SONGS)


def sink_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the artists dimension sorted by descending artist id, and read it back."""
    return create_scratch_run(
        ARTISTS, dimensions.artists(load_catalog(spark, data_dir))
    ).read(ARTISTS)


def users_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the users dimension sorted by last name, and read it back."""
    return create_scratch_run(
        USERS, dimensions.users(load_plays(spark, data_dir))
    ).read(USERS)


def time_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the time dimension partitioned by year and month, and read it back."""
    return create_scratch_run(TIME, dimensions.time(load_plays(spark, data_dir))).read(
        TIME
    )


def _create_songplays_run(spark: SparkSession, data_dir: str) -> Run:
    plays = load_plays(spark, data_dir)
    catalog = load_catalog(spark, data_dir)
    return create_scratch_run(SONGPLAYS, facts.songplays(plays, catalog))


def songplays_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table partitioned by year and month, and read it back."""
    return _create_songplays_run(spark, data_dir).read(SONGPLAYS)


def read_stored_month(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 12
) -> DataFrame:
    """Write the fact table and read back one month without scanning other partitions."""
    return _create_songplays_run(spark, data_dir).read_month(SONGPLAYS, year, month)


def compact_songs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the songs dimension, compact its small files into a few per year, and read it back."""
    run = create_scratch_run(SONGS, dimensions.songs(load_catalog(spark, data_dir)))
    compact_songs(run)
    return run.read(SONGS)


def versioned_runs(
    spark: SparkSession,
    data_dir: str,
    early: str = "2024-12-01",
    late: str = "2025-02-01",
) -> DataFrame:
    """Write two runs under one root, rerun the earlier one, and return their row counts.

    Run ids are derived from the dates. The early run includes only files dated before ``early``;
    the late run includes all files.
    """
    root = create_scratch_folder(spark, "runs")
    plays = load_plays(spark, data_dir)
    catalog = load_catalog(spark, data_dir)
    early_run = Run(spark, root, f"{early}-00-00-00-000000", compact=True)
    late_run = Run(spark, root, f"{late}-00-00-00-000000", compact=True)
    write_star(early_run, delivered_before(plays, early), catalog)
    write_star(late_run, plays, catalog)
    write_star(early_run, delivered_before(plays, early), catalog)
    counts = {
        run.run_id: row_counts(run.star()) for run in list_completed_runs(spark, root)
    }
    return labelled_union("run_id", counts)


def run_diff(
    spark: SparkSession, data_dir: str, old_as_of: str = "2025-01-01"
) -> DataFrame:
    """Diff the facts by month between an old run and one with all plays and catalog corrections."""
    root = create_scratch_folder(spark, "runs")
    plays = load_plays(spark, data_dir)
    catalog = load_catalog(spark, data_dir)
    old_run = Run(spark, root, "old")
    new_run = Run(spark, root, "new")
    old_facts = facts.songplays(delivered_before(plays, old_as_of), catalog)
    new_facts = facts.songplays(
        plays, apply_catalog_corrections(catalog, load_catalog_updates(spark, data_dir))
    )
    run_concurrently(
        spark,
        [
            lambda: old_run.write(SONGPLAYS, old_facts),
            lambda: new_run.write(SONGPLAYS, new_facts),
        ],
    )
    return diff_facts(old_run.read(SONGPLAYS), new_run.read(SONGPLAYS))
