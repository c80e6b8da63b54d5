"""Data quality queries: problems in the inputs and their impact on the star schema."""

from pyspark.sql import DataFrame, SparkSession

from playmart.operators import log_checks, matching, raw_checks, star_checks
from playmart.operators.facts import PLAY_KEY, SONG_JOIN_KEY
from playmart.operators.joins import labelled_union
from playmart.plans.intake import validate_inputs
from playmart.session import create_scratch_folder
from playmart.sources.json_records import (
    CATALOG_FIELDS,
    EVENT_FIELDS,
    parse_catalog,
    extract_rescued_values,
)
from playmart.sources.tables import (
    load_catalog,
    load_feed,
    load_log,
    load_log_lines,
    load_plays,
    load_song_files,
)


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records that fail validation, with their source location and reason."""
    root = create_scratch_folder(spark, "intake")
    song_files = load_song_files(spark, data_dir)
    log_lines = load_log_lines(spark, data_dir)
    return validate_inputs(song_files, log_lines, root).quarantine


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each log file's line counts from raw input through to the fact table."""
    catalog = parse_catalog(load_song_files(spark, data_dir))
    return raw_checks.reconcile(load_log_lines(spark, data_dir), catalog)


def dedupe_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate log events that were written twice or resent."""
    return log_checks.dedupe_events(load_log(spark, data_dir))


def log_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values and cardinality per log field, for plays and for other events."""
    return log_checks.profile_fields(load_log(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late events arrive in the daily files, to size a load's lookback window."""
    return log_checks.profile_lateness(load_log(spark, data_dir))


def daily_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily event counts to their weekday baseline to detect missing or duplicate files."""
    return log_checks.check_daily_volume(load_log(spark, data_dir))


def lost_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events missing from the log, based on gaps in each session's sequence numbers."""
    return log_checks.lost_events(load_log(spark, data_dir))


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit an unreliable feed for missing, duplicated or truncated daily files."""
    return log_checks.audit_daily_files(load_feed(spark, data_dir))


def feed_missing_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of session events missing from an unreliable feed, with their times."""
    return log_checks.find_missing_ranges(load_feed(spark, data_dir))


def rescued_json_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw JSON value dropped by parsing, verbatim and with its source location."""
    log = extract_rescued_values(load_log_lines(spark, data_dir), EVENT_FIELDS)
    catalog = extract_rescued_values(load_song_files(spark, data_dir), CATALOG_FIELDS)
    return labelled_union("dataset", {"log": log, "catalog": catalog}).drop("raw_json")


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fields and types in the raw JSON that the declared schemas do not cover."""
    catalog = raw_checks.schema_drift(load_song_files(spark, data_dir), CATALOG_FIELDS)
    log = raw_checks.schema_drift(load_log_lines(spark, data_dir), EVENT_FIELDS)
    return labelled_union("dataset", {"catalog": catalog, "log": log})


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where joining to each dimension would drop or fan out fact rows."""
    return star_checks.audit_star(
        load_plays(spark, data_dir), load_catalog(spark, data_dir)
    )


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays that produce no fact row, with the reason."""
    plays = load_plays(spark, data_dir).select(*PLAY_KEY, *SONG_JOIN_KEY)
    return matching.unmatched_with_reason(plays, load_catalog(spark, data_dir))


def ambiguous_catalog_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (artist, title) join keys that fan out one play into multiple fact rows."""
    return matching.find_ambiguous_keys(
        load_plays(spark, data_dir), load_catalog(spark, data_dir)
    )


def songplays_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one fact row per play, ignoring case and whitespace when matching."""
    return matching.resolve_songplays(
        load_plays(spark, data_dir), load_catalog(spark, data_dir)
    )


def near_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the best fuzzy match in the catalog for each misspelled, unmatched play."""
    return matching.find_fuzzy_matches(
        load_plays(spark, data_dir), load_catalog(spark, data_dir)
    )
