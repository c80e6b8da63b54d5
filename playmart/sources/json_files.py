"""Readers for the catalog and event log JSON files.

A ``path`` is either a folder, whose ``*.json`` files are read recursively, or a glob such as
``song_data/*/*/*/*.json``, ``log_data/*/*/*.json`` or ``log_data/*.json``. Any Hadoop-compatible
URI is supported.
"""

import os
import re
from typing import Literal
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    format_string,
    isnull,
    lit,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)

from playmart.folders import Folder
from playmart.functions.text import is_blank
from playmart.session import materialize
from playmart.small_files import get_file_task_count, read_whole_files
from playmart.sources.json_records import parse_catalog, parse_events

OnCorrupt = Literal["keep", "drop", "fail"]


def _resolve_listing(path: str) -> tuple[str, dict[str, str]]:
    """Return the path to list and the reader options that filter its files.

    Folders are passed to Spark wherever possible. Given a file-level glob, Spark would make an
    extra lookup for each of the millions of matches.
    """
    folder_glob, _, file_glob = path.rpartition("/")
    if folder_glob and "*" in file_glob and file_glob.endswith(".json"):
        return folder_glob, {"pathGlobFilter": file_glob}
    return path, {"pathGlobFilter": "*.json", "recursiveFileLookup": "true"}


def _select_raw_json(files_df: DataFrame, content: str = "value") -> DataFrame:
    # Spark reports the path as a URI. Escape "+" so that url_decode does not turn it into a space.
    uri = replace(col("_metadata.file_path"), lit("+"), lit("%2B"))
    return files_df.select(
        url_decode(uri).alias("file_path"),
        col(content).cast("string").alias("raw_json"),
    ).filter(~is_blank("raw_json"))


def _read_mounted_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read whole files, materialized so that each is opened once and the total size is known."""
    files_df = read_whole_files(spark, folder, ".json").select(
        concat(lit("file:"), "path").alias("file_path"),
        col("content").cast("string").alias("raw_json"),
    )
    return materialize(files_df.filter(~is_blank("raw_json")))


def read_texts(spark: SparkSession, path: str, whole_files: bool = False) -> DataFrame:
    """Return ``file_path`` and ``raw_json`` for each non-blank line or whole file.

    With ``whole_files``, a folder on a mounted filesystem is listed and read eagerly on the
    executors.
    """
    folder = Folder(spark, path).mounted_path() if whole_files else None
    if folder and os.path.isdir(folder):
        return _read_mounted_files(spark, folder)
    listing_path, options = _resolve_listing(path)
    reader = spark.read.options(**options)
    if whole_files:
        # The binaryFile source opens small files three times as fast as the text source.
        files_df = reader.format("binaryFile").load(listing_path)
        return _select_raw_json(files_df, "content").coalesce(
            get_file_task_count(spark)
        )
    return _select_raw_json(reader.text(listing_path))


def _handle_corrupt_records(df: DataFrame, on_corrupt: OnCorrupt) -> DataFrame:
    is_valid = isnull("fault")
    if on_corrupt == "drop":
        df = df.filter(is_valid)
    elif on_corrupt == "fail":
        error_message = format_string(
            "%s record in %s: %s", "fault", "file_path", "raw_json"
        )
        df = df.filter(assert_true(is_valid, error_message).isNull())
    elif on_corrupt != "keep":
        raise ValueError(
            f"on_corrupt must be 'keep', 'drop' or 'fail', not {on_corrupt!r}"
        )
    corrupt_record = when(~is_valid, col("raw_json"))
    return df.withColumn("corrupt_record", corrupt_record).drop("raw_json", "fault")


def read_catalog(
    spark: SparkSession,
    path: str,
    on_corrupt: OnCorrupt = "keep",
    json_lines: bool = False,
) -> DataFrame:
    """Read catalog files into ``file_path``, the catalog columns and ``corrupt_record``.

    ``corrupt_record`` holds the raw text of a record that is malformed or has a type mismatch;
    ``on_corrupt`` controls whether to keep such records, drop them or fail the job. Expects one
    record per file, or one per line with ``json_lines``.
    """
    raw_df = read_texts(spark, path, whole_files=not json_lines)
    return _handle_corrupt_records(parse_catalog(raw_df), on_corrupt)


def read_log(
    spark: SparkSession, path: str, on_corrupt: OnCorrupt = "keep"
) -> DataFrame:
    """Read JSON Lines logs into ``file_path``, the event columns and ``corrupt_record``."""
    return _handle_corrupt_records(parse_events(read_texts(spark, path)), on_corrupt)


def stream_log(
    spark: SparkSession,
    path: str,
    on_corrupt: OnCorrupt = "keep",
    batch_bytes: int = 64 * 2**30,
) -> DataFrame:
    """Stream log files as they arrive, with the same schema as ``read_log``."""
    listing_path, options = _resolve_listing(path)
    # By default, Spark ignores files that are more than a week older than the newest file.
    reader = spark.readStream.options(
        **options, maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    return _handle_corrupt_records(
        parse_events(_select_raw_json(reader.text(listing_path))), on_corrupt
    )


def relative_path(spark: SparkSession, root: str) -> Column:
    """Return ``file_path`` relative to ``root``."""
    prefix = unquote(urlsplit(Folder(spark, root).uri()).path).rstrip("/")
    return regexp_replace("file_path", f"^.*?{re.escape(prefix)}/", "")


def file_name() -> Column:
    """Return the last segment of ``file_path``."""
    return substring_index("file_path", "/", -1)
