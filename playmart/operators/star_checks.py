"""Star schema checks: key integrity audits and diffs between two runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, isnull, least, lit, when

from playmart.functions.aggregates import total, sum_where
from playmart.functions.timeparts import SECOND_MS
from playmart.operators import dimensions
from playmart.operators.facts import build_aggregated_facts, build_weighted_facts
from playmart.operators.joins import labelled_union, union_all
from playmart.session import materialize, single_row_df, scale_partitions_for

_DIMENSION_KEYS = {
    "songs": "song_id",
    "artists": "artist_id",
    "users": "user_id",
    "time": "ts",
}


def _key(dimension: str) -> Column:
    return col(_DIMENSION_KEYS[dimension]).cast("string")


def _select_foreign_keys(facts_df: DataFrame, *dimension_names: str) -> DataFrame:
    """Unpivot weighted facts into one foreign ``key`` row for each of the given dimensions."""
    keys = [_key(name).alias(name) for name in dimension_names]
    return facts_df.select("facts", *keys).unpivot("facts", None, "dimension", "key")


def audit_star(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Audit key quality and referential integrity for each dimension of the standard star schema.

    Foreign keys from the catalog are counted separately from those from plays, and are never
    joined to the dimensions, so the audit avoids the fan-out that it reports. It runs eagerly,
    with enough partitions to keep the number of keys per task small.
    """
    with scale_partitions_for(plays.sparkSession, plays.count() + catalog.count()):
        return materialize(_audit_dimensions(plays, catalog))


def _audit_dimensions(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    tables = {
        "songs": catalog,
        "artists": catalog,
        "users": dimensions.users(plays),
        "time": dimensions.distinct_start_seconds(plays),
    }
    keys_by_dimension = {
        name: df.select(_key(name).alias("key")) for name, df in tables.items()
    }
    dimension_keys_df = labelled_union("dimension", keys_by_dimension).withColumn(
        "rows", lit(1)
    )
    # The time dimension only has whole seconds. Other timestamps never match, so null them out.
    keyed_plays_df = plays.withColumn("ts", when(col("ts") % SECOND_MS == 0, col("ts")))
    foreign_key_dfs = [
        _select_foreign_keys(
            build_aggregated_facts(plays, catalog, [], "song_id", "artist_id"),
            "songs",
            "artists",
        ),
        _select_foreign_keys(
            build_weighted_facts(keyed_plays_df, catalog), "users", "time"
        ),
    ]
    # Add a placeholder row per dimension so that empty dimensions are still reported.
    placeholders_df = single_row_df(plays.sparkSession).select(
        explode(lit(list(tables))).alias("dimension")
    )
    matching_rows = when(isnull("key"), 0).otherwise(col("rows"))
    return (
        union_all([dimension_keys_df, *foreign_key_dfs, placeholders_df])
        .groupBy("dimension", "key")
        .agg(total("rows").alias("rows"), total("facts").alias("facts"))
        .groupBy("dimension")
        .agg(
            total("rows").alias("row_count"),
            sum_where("rows", isnull("key")).alias("null_keys"),
            count_if(matching_rows > 1).alias("repeated_keys"),
            sum_where("facts", matching_rows == 0).alias("facts_without_row"),
            sum_where("facts", matching_rows > 1).alias("facts_with_many_rows"),
        )
    )


def diff_facts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count the ``kept``, ``removed`` and ``added`` facts per month, ignoring ``songplay_id``."""
    compare_cols = [name for name in old_df.columns if name != "songplay_id"]
    unchanged_count = least("old", "new")
    return (
        labelled_union("run", {"old": old_df, "new": new_df})
        .groupBy(*compare_cols)
        .agg(*[count_if(col("run") == run).alias(run) for run in ("old", "new")])
        .groupBy("year", "month")
        .agg(
            F.sum(unchanged_count).alias("kept"),
            F.sum(col("old") - unchanged_count).alias("removed"),
            F.sum(col("new") - unchanged_count).alias("added"),
        )
    )
