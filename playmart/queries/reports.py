"""Joins, row counts and reports over the full star schema."""

from pyspark.sql import DataFrame, SparkSession

from playmart.operators import star
from playmart.operators.facts import FACT_COLUMNS
from playmart.sources.tables import load_catalog, load_plays

DECADES_BY_LEVEL_SQL = """
    SELECT level,
           CASE WHEN songs.year > 0 THEN songs.year DIV 10 * 10 END AS decade,
           count(*) AS plays,
           count(DISTINCT song_id) AS songs
    FROM songplays JOIN songs USING (song_id)
    GROUP BY level, decade
"""


def _load_star(spark: SparkSession, data_dir: str) -> star.Star:
    return star.build_star(load_plays(spark, data_dir), load_catalog(spark, data_dir))


def songplays_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 earliest rows of the fact table joined to all four dimensions."""
    return star.report(_load_star(spark, data_dir))


def songplays_report_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 20 earliest facts without duplicates, including those with fractional seconds."""
    tables = star.build_deduplicated_star(
        load_plays(spark, data_dir), load_catalog(spark, data_dir)
    )
    return star.report(tables, exact_time=False)


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the star join underlying the songplays report."""
    return star.star_join(_load_star(spark, data_dir))


def heaviest_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten keys per dimension that produce the most rows when joined to the facts."""
    return star.find_heaviest_keys(_load_star(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the five tables and the report, as an end-of-run check."""
    return star.summarize_row_counts(_load_star(spark, data_dir))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the five tables."""
    return star.row_counts(_load_star(spark, data_dir))


def count_table(
    spark: SparkSession, data_dir: str, table: str = "songplays"
) -> DataFrame:
    """Return the row count of one table."""
    return _load_star(spark, data_dir).row_count(table)


def sql_over_star(
    spark: SparkSession, data_dir: str, statement: str = DECADES_BY_LEVEL_SQL
) -> DataFrame:
    """Run SQL over the five tables; by default, count plays and songs by level and decade."""
    return _load_star(spark, data_dir).sql(statement)


def top_k_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 earliest facts with a non-null start time."""
    timestamped_facts = _load_star(spark, data_dir).songplays.dropna(
        subset="start_time"
    )
    return star.earliest_facts(
        timestamped_facts.select("start_time", "user_id", "song_id")
    )


def join_fact_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact to every matching user row, adding name and gender."""
    tables = _load_star(spark, data_dir)
    facts = tables.songplays.select(*FACT_COLUMNS)
    return star.join_users(facts, tables.users, "first_name", "last_name", "gender")


def join_fact_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact to every matching song row, adding title, release year and duration."""
    tables = _load_star(spark, data_dir)
    facts = tables.songplays.select(*FACT_COLUMNS)
    return star.join_songs(facts, tables.songs, "title", "year", "duration")


def join_fact_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact to every matching artist row, adding the artist name."""
    tables = _load_star(spark, data_dir)
    facts = tables.songplays.select("start_time", "user_id", "artist_id")
    return star.join_artists(facts, tables.artists, "name")


def join_fact_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join facts to the time dimension; only those starting on a whole second match."""
    tables = _load_star(spark, data_dir)
    facts = tables.songplays.select(*FACT_COLUMNS)
    return star.join_time(
        facts, tables.time, "hour", "day", "week", "month", "year", "weekday"
    )
