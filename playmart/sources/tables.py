"""Loaders for the input tables in a data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playmart.folders import join_path
from playmart.functions.predicates import is_play
from playmart.schemas import (
    CATALOG_SCHEMA,
    DELIVERY_SCHEMA,
    ERASURE_SCHEMA,
    FEED_SCHEMA,
    LOG_SCHEMA,
    RAW_FILE_SCHEMA,
    RAW_LINE_SCHEMA,
)


def _load_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(join_path(data_dir, f"{name}.parquet"))


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load parsed events, each with the date of its daily source file."""
    return _load_table(spark, data_dir, "log_data", LOG_SCHEMA)


def load_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load song play events."""
    return load_log(spark, data_dir).filter(is_play())


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load parsed catalog records, each describing a song and its artist."""
    return _load_table(spark, data_dir, "song_data", CATALOG_SCHEMA)


def load_catalog_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incremental catalog updates: new songs, corrections and redelivered records."""
    return _load_table(spark, data_dir, "song_updates", DELIVERY_SCHEMA)


def load_erasure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load account erasure requests."""
    return _load_table(spark, data_dir, "erasure_requests", ERASURE_SCHEMA)


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events from the feed with unreliable delivery, each with its daily file's date."""
    return _load_table(spark, data_dir, "log_feed", FEED_SCHEMA)


def load_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw text of the daily log files, one row per line."""
    return _load_table(spark, data_dir, "log_lines", RAW_LINE_SCHEMA)


def load_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw text of the catalog files, one row per file."""
    return _load_table(spark, data_dir, "song_files", RAW_FILE_SCHEMA)
