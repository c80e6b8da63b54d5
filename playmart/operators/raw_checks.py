"""Data quality checks on raw JSON: record validation, schema drift and row count reconciliation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    map_from_arrays,
    when,
)
from pyspark.sql.types import DataType

from playmart.functions.aggregates import total, sum_where
from playmart.functions.predicates import (
    is_non_empty,
    is_listener,
    is_play,
    all_not_null,
)
from playmart.operators.facts import SONG_JOIN_KEY, count_catalog_records
from playmart.operators.joins import lookup_join
from playmart.sources.json_records import (
    BLANK,
    MALFORMED,
    OVERSIZED_INTEGER,
    UNDECLARED,
    WRONG_TYPE,
    parse_catalog,
    parse_events,
    extract_field_types,
)

MISSING_KEY = "missing_key"


def _with_reject_reason(records: DataFrame, is_missing_key: Column) -> DataFrame:
    return (
        records.filter(~col("fault").eqNullSafe(BLANK))
        .withColumn("reason", coalesce("fault", when(is_missing_key, MISSING_KEY)))
        .drop("fault")
    )


def validate_catalog(raw_json: DataFrame) -> DataFrame:
    """Parse catalog records and add a reject ``reason``, null if valid. Both ids are required."""
    return _with_reject_reason(
        parse_catalog(raw_json), ~(is_non_empty("song_id") & is_non_empty("artist_id"))
    )


def validate_events(raw_json: DataFrame) -> DataFrame:
    """Parse events and add a reject ``reason``, null if valid. Plays need a timestamp and user."""
    return _with_reject_reason(
        parse_events(raw_json), is_play() & ~(all_not_null("ts") & is_listener())
    )


def reconcile(log_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count each log file's lines by outcome, along with the fact rows they produce."""
    line_type = (
        when(col("fault").isin(BLANK, MALFORMED), col("fault"))
        .when(is_play(), "play")
        .otherwise("other")
    )
    join_key = [when(is_play(), col(name)).alias(name) for name in SONG_JOIN_KEY]
    line_counts = (
        parse_events(log_lines)
        .groupBy("file_path", line_type.alias("kind"), *join_key)
        .count()
    )
    is_unmatched = (col("kind") == "play") & isnull("facts")
    return (
        lookup_join(line_counts, count_catalog_records(catalog), SONG_JOIN_KEY, "left")
        .groupBy("file_path")
        .agg(
            total("count").alias("lines"),
            sum_where("count", col("kind") == BLANK).alias("blank_lines"),
            sum_where("count", col("kind") == MALFORMED).alias("malformed_lines"),
            sum_where("count", col("kind") == "other").alias("other_events"),
            sum_where("count", all_not_null("facts")).alias("matched_plays"),
            sum_where("count", is_unmatched).alias("unmatched_plays"),
            total(col("count") * col("facts")).alias("songplay_rows"),
        )
    )


def schema_drift(
    raw_json: DataFrame, declared_fields: Mapping[str, DataType]
) -> DataFrame:
    """Count the values that do not conform to ``declared_fields``, by field and observed type.

    ``problem`` is ``undeclared`` or ``wrong_type``. ``first_file`` shows where the drift began.
    """
    type_names = [data_type.simpleString() for data_type in declared_fields.values()]
    declared_types = map_from_arrays(lit(list(declared_fields)), lit(type_names))
    expected_type = col("declared_type")
    found_type = col("found_type")
    widens_to_double = (expected_type == "double") & found_type.isin(
        "bigint", OVERSIZED_INTEGER
    )
    is_compatible = (
        (expected_type == "string") | (expected_type == found_type) | widens_to_double
    )
    return (
        extract_field_types(raw_json)
        .groupBy("field", col("type").alias("found_type"))
        .agg(count("*").alias("records"), F.min("file_path").alias("first_file"))
        .withColumn("declared_type", declared_types[col("field")])
        .withColumn(
            "problem",
            when(expected_type.isNull(), UNDECLARED).when(~is_compatible, WRONG_TYPE),
        )
        .filter(all_not_null("found_type", "problem"))
        .select(
            "field", "declared_type", "found_type", "problem", "records", "first_file"
        )
    )
