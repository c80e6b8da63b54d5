"""Build, join and count the star schema, and query it with SQL."""

from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, lit, unix_millis

from playmart.functions.aggregates import total
from playmart.functions.predicates import all_not_null
from playmart.functions.timeparts import (
    SECOND_MS,
    format_local_timestamp,
    epoch_ms_to_timestamp,
    is_valid_epoch_ms,
    to_local_timestamp,
)
from playmart.operators import dimensions, facts
from playmart.operators.joins import (
    fan_out_join,
    heavy_keys,
    compute_join_sizes,
    labelled_union,
    lookup_join,
    union_all,
)
from playmart.operators.sequences import top_n_per_group
from playmart.session import materialize, run_concurrently

REPORT_ROWS = 20
REPORT_COLUMNS = (
    "songplay_id",
    "user_id",
    "song_id",
    "last_name",
    "start_time",
    "name",
    "title",
)
_FACT_ORDER = ("start_time", "user_id", "song_id")
_JOIN_KEYS = (*_FACT_ORDER, "artist_id")
# (table, join key, report column) for each dimension that contributes a column to the report.
_REPORT_DIMENSIONS = (
    ("songs", "song_id", "title"),
    ("users", "user_id", "last_name"),
    ("artists", "artist_id", "name"),
)


@dataclass(frozen=True)
class Star:
    """The fact table and its four dimensions, all built from the same plays and catalog.

    The fact table has no ``songplay_id`` until it has been written.
    """

    songs: DataFrame
    artists: DataFrame
    users: DataFrame
    time: DataFrame
    songplays: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {field.name: getattr(self, field.name) for field in fields(Star)}

    def row_count(self, table_name: str) -> DataFrame:
        """Return a single row with ``table_name`` and ``row_count``."""
        return row_count(table_name, self.tables()[table_name])

    def first_facts(self, n: int, exact_time: bool) -> DataFrame:
        """Return joinable facts that include at least the ``n`` earliest and their ties."""
        return _filter_joinable_facts(self.songplays, exact_time)

    def sql(self, statement: str) -> DataFrame:
        """Register the five tables as temporary views under their names and run ``statement``."""
        tables = self.tables()
        if "songplay_id" not in self.songplays.columns:
            tables["songplays"] = facts.with_songplay_id(self.songplays)
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return self.songplays.sparkSession.sql(statement)


@dataclass(frozen=True)
class DerivedStarSchema(Star):
    """A star schema that retains its sources, so it can count facts without the row-level join."""

    plays: DataFrame
    catalog: DataFrame

    def row_count(self, table_name: str) -> DataFrame:
        if table_name != "songplays":
            return super().row_count(table_name)
        counts_df = facts.build_aggregated_facts(self.plays, self.catalog, [])
        return counts_df.select(
            lit(table_name).alias("table_name"), total("facts").alias("row_count")
        )

    def first_facts(self, n: int, exact_time: bool) -> DataFrame:
        valid_catalog_df = self.catalog.filter(all_not_null("song_id", "artist_id"))
        plays = self.plays.filter(is_valid_epoch_ms("ts") & all_not_null("user_id"))
        plays = plays.filter(col("ts") % SECOND_MS == 0) if exact_time else plays
        song_keys_df = facts.with_song_join_key(valid_catalog_df).distinct()
        matched_df = lookup_join(
            plays.select("ts", *facts.SONG_JOIN_KEY), song_keys_df, facts.SONG_JOIN_KEY
        )
        earliest_rows = matched_df.select("ts").orderBy("ts").limit(n).collect()
        earliest_plays_df = plays.filter(
            col("ts") <= max((row.ts for row in earliest_rows), default=0)
        )
        song_lookup_df = facts.with_song_join_key(
            valid_catalog_df, "song_id", "artist_id"
        )
        return facts.select_fact_columns(
            lookup_join(earliest_plays_df, song_lookup_df, facts.SONG_JOIN_KEY)
        )


def build_star(plays: DataFrame, catalog: DataFrame) -> Star:
    """Build the standard star schema. Its dimensions may contain duplicate keys."""
    return DerivedStarSchema(
        songs=dimensions.songs(catalog),
        artists=dimensions.artists(catalog),
        users=dimensions.users(plays),
        time=dimensions.time(plays),
        songplays=facts.songplays(plays, catalog),
        plays=plays,
        catalog=catalog,
    )


def build_deduplicated_star(plays: DataFrame, catalog: DataFrame) -> Star:
    """Build a star schema with unique dimension keys, so that joins never fan out."""
    return DerivedStarSchema(
        songs=dimensions.dedupe_songs(catalog),
        artists=dimensions.dedupe_artists(catalog),
        users=dimensions.dedupe_users(plays),
        time=dimensions.time(plays),
        songplays=facts.songplays(plays, catalog),
        plays=plays,
        catalog=catalog,
    )


def row_count(table_name: str, df: DataFrame) -> DataFrame:
    """Return a single row with ``table_name`` and ``row_count``."""
    return df.select(lit(table_name).alias("table_name"), count("*").alias("row_count"))


def row_counts(star: Star) -> DataFrame:
    """Return the ``row_count`` of each of the five tables in a single query."""
    return union_all([star.row_count(name) for name in star.tables()])


def count_partition_rows(star: Star) -> DataFrame:
    """Count rows per table, ``year`` and ``month``, using null where a table lacks the column."""
    partition_cols = ["year", "month"]
    tables = {
        name: df.select([column for column in partition_cols if column in df.columns])
        for name, df in star.tables().items()
    }
    combined_df = labelled_union("table_name", tables)
    return combined_df.groupBy("table_name", *partition_cols).agg(
        count("*").alias("row_count")
    )


def _is_whole_second() -> Column:
    return unix_millis("start_time") % SECOND_MS == 0


def _time_join_key() -> Column:
    """Return the time dimension's key for a fact's ``start_time``, truncated to the second."""
    return format_local_timestamp(to_local_timestamp(unix_millis("start_time")))


def join_users(songplays: DataFrame, users: DataFrame, *columns: str) -> DataFrame:
    """Join ``columns`` from ``users`` on ``user_id``, producing one row per match."""
    return fan_out_join(songplays, users.select("user_id", *columns), "user_id")


def join_songs(songplays: DataFrame, songs: DataFrame, *columns: str) -> DataFrame:
    """Join ``columns`` from ``songs`` on ``song_id``, producing one row per match."""
    return fan_out_join(songplays, songs.select("song_id", *columns), "song_id")


def join_artists(songplays: DataFrame, artists: DataFrame, *columns: str) -> DataFrame:
    """Join ``columns`` from ``artists`` on ``artist_id``, producing one row per match."""
    return fan_out_join(songplays, artists.select("artist_id", *columns), "artist_id")


def join_time(
    songplays: DataFrame, time: DataFrame, *columns: str, exact_time: bool = True
) -> DataFrame:
    """Join ``columns`` from ``time`` on the fact's ``start_time``.

    The time dimension has one-second granularity. With ``exact_time``, facts with fractional
    seconds have no match and are dropped; otherwise they match on the truncated second.
    """
    if exact_time:
        songplays = songplays.filter(_is_whole_second())
    time_lookup_df = time.select(col("start_time").alias("_second"), *columns)
    keyed_df = songplays.withColumn("_second", _time_join_key())
    return lookup_join(keyed_df, time_lookup_df, ["_second"]).drop("_second")


def _filter_joinable_facts(songplays: DataFrame, exact_time: bool) -> DataFrame:
    """Return the facts that have a match in all four dimensions."""
    non_null_df = songplays.filter(all_not_null(*_JOIN_KEYS))
    return non_null_df.filter(_is_whole_second()) if exact_time else non_null_df


def _select_ids_and_join_keys(songplays: DataFrame) -> DataFrame:
    """Select ids and join keys. New ids are materialized so task retries cannot change them."""
    if "songplay_id" in songplays.columns:
        return songplays.select("songplay_id", *_JOIN_KEYS)
    return materialize(facts.with_songplay_id(songplays.select(*_JOIN_KEYS)))


def star_join(star: Star, exact_time: bool = True) -> DataFrame:
    """Join the facts to all four dimensions and return the report columns.

    ``time`` has one row for the second of every play and adds no columns, so it is applied as a
    filter. Artists have the largest fan-out and are joined last.
    """
    df = _select_ids_and_join_keys(_filter_joinable_facts(star.songplays, exact_time))
    lookups = {
        key: star.tables()[name].select(key, column)
        for name, key, column in _REPORT_DIMENSIONS
    }
    # Detect skewed keys on the unjoined facts, to avoid running a join just to count its rows.
    skew_checks = [
        partial(heavy_keys, df, lookup_df, key) for key, lookup_df in lookups.items()
    ]
    for (key, lookup_df), skewed_keys in zip(
        lookups.items(), run_concurrently(df.sparkSession, skew_checks)
    ):
        df = fan_out_join(df, lookup_df, key, skewed_keys)
    return df.select(*REPORT_COLUMNS)


def find_heaviest_keys(star: Star, n: int = 10) -> DataFrame:
    """Return, per dimension, the ``n`` keys that produce the most rows when joined to the facts.

    Each key has its ``facts`` and ``dimension_rows`` counts, and their product as ``joined_rows``.
    """
    join_sizes = {
        name: compute_join_sizes(
            star.songplays, star.tables()[name], key
        ).withColumnRenamed(key, "key")
        for name, key, _ in _REPORT_DIMENSIONS
    }
    order_by = [desc("joined_rows"), "key"]
    top_keys_df = top_n_per_group(
        labelled_union("dimension", join_sizes), ["dimension"], order_by, n
    )
    return top_keys_df.withColumnsRenamed(
        {"rows": "facts", "lookup_rows": "dimension_rows"}
    )


def earliest_facts(songplays: DataFrame, n: int = REPORT_ROWS) -> DataFrame:
    """Return the first ``n`` facts ordered by start time, user and song, with nulls first."""
    return songplays.orderBy(*_FACT_ORDER).limit(n)


def report(star: Star, n: int = REPORT_ROWS, exact_time: bool = True) -> DataFrame:
    """Return the ``n`` earliest rows of ``star_join`` without running the full join.

    Every joinable fact produces at least one row, so the result comes from the first ``n`` facts
    and their ties. Their keys are collected and pushed down as scan filters. Likewise, only the
    first ``n`` rows per key are needed from each table, however many it has.
    """
    joinable_df = star.first_facts(n, exact_time)
    earliest = earliest_facts(joinable_df.select(*_FACT_ORDER), n)
    earliest = earliest.select(
        unix_millis("start_time").alias("ts"), "user_id", "song_id"
    ).collect()
    user_filter = col("user_id").isin([row.user_id for row in earliest])
    song_filter = col("song_id").isin([row.song_id for row in earliest])
    time_filter = col("start_time") <= epoch_ms_to_timestamp(
        lit(max((row.ts for row in earliest), default=0))
    )
    candidates_df = _select_ids_and_join_keys(
        joinable_df.filter(time_filter & user_filter & song_filter)
    )
    df = top_n_per_group(candidates_df, _JOIN_KEYS, ["songplay_id"], n).drop("position")
    for dimension_df, key, column in [
        (star.songs.filter(song_filter), "song_id", "title"),
        (star.users.filter(user_filter), "user_id", "last_name"),
        (
            star.artists.join(candidates_df, "artist_id", "left_semi"),
            "artist_id",
            "name",
        ),
    ]:
        df = df.join(
            top_n_per_group(dimension_df, [key], [column], n).select(key, column), key
        )
    sorted_df = df.select(*REPORT_COLUMNS).orderBy(
        *_FACT_ORDER, "last_name", "name", "title"
    )
    return sorted_df.limit(n)


def summarize_row_counts(star: Star) -> DataFrame:
    """Return the five tables' row counts, plus the report's row count labelled ``report``."""
    return row_counts(star).unionByName(row_count("report", report(star)))
