"""Diagnostics for the exact join of plays to the catalog, plus normalized and fuzzy matching."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    floor,
    inline,
    isnan,
    isnull,
    least,
    length,
    levenshtein,
    lit,
    lower,
    struct,
    when,
    xxhash64,
)

from playmart.functions.literals import struct_array
from playmart.functions.ordering import unpack_struct, nulls_last_sort_keys
from playmart.functions.predicates import is_finite, all_not_null
from playmart.functions.text import normalize_text
from playmart.functions.timeparts import epoch_ms_to_timestamp
from playmart.operators.facts import (
    SONG_JOIN_KEY,
    with_song_join_key,
    find_unmatched_plays,
)
from playmart.operators.joins import lookup_join, salted_join

# A string segment: (the other string's length minus this one's, segment index, position shift).
Segment = tuple[int, int, int]


def unmatched_with_reason(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the plays that match no catalog record, with the ``reason``."""
    known_artists = (
        with_song_join_key(catalog)
        .select("artist", lit(True).alias("_known"))
        .distinct()
    )
    reason = (
        when(~all_not_null(*SONG_JOIN_KEY), "missing_text")
        .when(isnull("_known"), "unknown_artist")
        .otherwise("unknown_title")
    )
    unmatched = salted_join(
        find_unmatched_plays(plays, catalog),
        known_artists,
        ["artist"],
        "left",
        source=plays,
    )
    return unmatched.select(*plays.columns, reason.alias("reason"))


def _count_plays_per_song(plays: DataFrame) -> DataFrame:
    return (
        plays.filter(all_not_null(*SONG_JOIN_KEY))
        .groupBy(*SONG_JOIN_KEY)
        .agg(count("*").alias("plays"))
    )


def find_ambiguous_keys(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find the join keys shared by several catalog records, and the surplus facts each causes."""
    return (
        with_song_join_key(catalog, "song_id", "artist_id")
        .filter(all_not_null(*SONG_JOIN_KEY))
        .groupBy(*SONG_JOIN_KEY)
        .agg(
            count("*").alias("records"),
            count_distinct("song_id").alias("song_ids"),
            count_distinct("artist_id").alias("artist_ids"),
        )
        .filter(col("records") > 1)
        .join(_count_plays_per_song(plays), list(SONG_JOIN_KEY), "left")
        .fillna(0, ["plays"])
        .withColumn("surplus_facts", col("plays") * (col("records") - 1))
        .withColumnsRenamed({"artist": "artist_name", "song": "title"})
    )


def _normalize_match_key(df: DataFrame, duration_column: str) -> DataFrame:
    """Normalize the join key and add ``seconds``, using NaN if invalid so that it still joins."""
    duration = when(is_finite(duration_column), col(duration_column)).otherwise(
        float("nan")
    )
    return df.withColumns(
        {
            "artist": normalize_text("artist"),
            "song": normalize_text("song"),
            "seconds": duration,
        }
    )


def _preceding_rows_window(partition_by: Sequence[str], order_by: Column) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_neighbours(durations: DataFrame) -> DataFrame:
    """Add the key's nearest ``record`` by duration, ``below`` and ``above``, and ``first_choice``.

    Durations are grouped into one-second buckets (``cell``), so a hot key is split across tasks
    and the per-key windows process only one row per bucket.
    """
    bucket_key = [*SONG_JOIN_KEY, "cell"]
    durations = durations.withColumn("cell", floor("seconds"))
    buckets = durations.groupBy(*bucket_key).agg(
        F.max("record").alias("highest"),
        F.min("record").alias("lowest"),
        F.min("choice").alias("choice"),
    )
    bucket_neighbours = buckets.select(
        *bucket_key,
        F.max("highest")
        .over(_preceding_rows_window(SONG_JOIN_KEY, asc("cell")))
        .alias("cells_below"),
        F.min("lowest")
        .over(_preceding_rows_window(SONG_JOIN_KEY, desc("cell")))
        .alias("cells_above"),
        F.min("choice").over(Window.partitionBy(*SONG_JOIN_KEY)).alias("first_choice"),
    )
    below_in_bucket = F.max("record").over(
        _preceding_rows_window(bucket_key, asc("seconds"))
    )
    above_in_bucket = F.min("record").over(
        _preceding_rows_window(bucket_key, desc("seconds"))
    )
    return durations.join(bucket_neighbours, bucket_key).withColumns(
        {
            "below": coalesce("record", below_in_bucket, "cells_below"),
            "above": coalesce("record", above_in_bucket, "cells_above"),
        }
    )


def _find_nearest_records(play_keys: DataFrame, records: DataFrame) -> DataFrame:
    """Find the ids of the nearest record for each join key and ``seconds`` in ``play_keys``.

    Play lengths and record durations are sorted together per key, so the nearest record is the
    neighbour below or above. This avoids joining every play length to every record.
    """
    candidate_ids = struct("song_id", *nulls_last_sort_keys("artist_id"))
    is_record_with_duration = all_not_null("choice") & ~isnan("seconds")
    durations = (
        records.select(*SONG_JOIN_KEY, "seconds", candidate_ids.alias("choice"))
        .unionByName(
            play_keys.select(*SONG_JOIN_KEY, "seconds"), allowMissingColumns=True
        )
        .groupBy(*SONG_JOIN_KEY, "seconds")
        .agg(F.min("choice").alias("choice"))
        .withColumn(
            "record", when(is_record_with_duration, struct("seconds", "choice"))
        )
    )

    def distance_sort_key(neighbour: str) -> Column:
        distance = F.abs(col(f"{neighbour}.seconds") - col("seconds"))
        return when(
            distance < float("inf"),
            struct(distance.alias("gap"), col(f"{neighbour}.choice")),
        )

    nearest = least(distance_sort_key("below"), distance_sort_key("above"))["choice"]
    return (
        _with_neighbours(durations)
        .withColumn("winner", coalesce(nearest, "first_choice"))
        .select(
            *SONG_JOIN_KEY, "seconds", *unpack_struct("winner", "song_id", "artist_id")
        )
    )


def resolve_songplays(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build exactly one fact per play.

    Matching ignores case and whitespace differences. If several records match, the one whose
    duration is nearest to the play's length is used, with ties broken by the smallest id.
    Unmatched plays get null ids.
    """
    records = with_song_join_key(catalog, "song_id", "artist_id", "duration")
    play_keys = plays.select(*SONG_JOIN_KEY, "length")
    resolved_ids = _find_nearest_records(
        _normalize_match_key(play_keys.filter(all_not_null(*SONG_JOIN_KEY)), "length"),
        _normalize_match_key(
            records.filter(all_not_null("song_id", *SONG_JOIN_KEY)), "duration"
        ),
    )
    return salted_join(
        _normalize_match_key(plays, "length"),
        resolved_ids,
        [*SONG_JOIN_KEY, "seconds"],
        "left",
    ).select(
        epoch_ms_to_timestamp("ts").alias("start_time"),
        "user_id",
        "level",
        "song_id",
        "artist_id",
        "session_id",
        "item_in_session",
        "location",
        "user_agent",
    )


def _with_blocking_keys(df: DataFrame, fuzzy_column: str) -> DataFrame:
    """Emit two rows each: lowercased artist as ``equal``, title as ``fuzzy_column``, and vice versa."""
    artist, song = (lower(name) for name in SONG_JOIN_KEY)
    blocking_keys = [
        struct(lit(index).alias("way"), exact.alias("equal"), fuzzy.alias(fuzzy_column))
        for index, (exact, fuzzy) in enumerate([(artist, song), (song, artist)])
    ]
    return df.select("*", inline(array(*blocking_keys)))


def _candidate_segments(max_edits: int) -> list[Segment]:
    """List the possible positions of a segment left unchanged by up to ``max_edits`` edits.

    For some unchanged segment, the number of edits before it is at most its index, and the
    remaining edits come after it.
    """
    offsets = range(-max_edits, max_edits + 1)
    return [
        (length_diff, index, shift)
        for length_diff in offsets
        for index in range(max_edits + 1)
        for shift in offsets
        if abs(shift) <= index and abs(length_diff + shift) <= max_edits - index
    ]


def _with_segment_keys(
    df: DataFrame, text_column: str, segments: list[Segment], num_segments: int
) -> DataFrame:
    """Emit one row per segment, with a hash of its substring and position as ``piece_key``."""
    target_length = length(text_column) + col("growth")
    start, end = (
        floor(target_length * (col("piece") + offset) / num_segments).cast("int")
        + col("shift")
        for offset in (0, 1)
    )
    substring = F.substring(col(text_column), start + 1, end - start)
    return (
        df.select(
            "*", inline(struct_array(segments, growth="int", piece="int", shift="int"))
        )
        .filter((target_length >= 0) & (start >= 0) & (end <= length(text_column)))
        .select(
            *df.columns, xxhash64(target_length, "piece", substring).alias("piece_key")
        )
    )


def find_fuzzy_matches(
    plays: DataFrame, catalog: DataFrame, max_edits: int = 2
) -> DataFrame:
    """For each unmatched join key, find the closest record that differs only in artist or title.

    Case is ignored, and ``edits`` is the Levenshtein distance of the differing field. When split
    into ``max_edits + 1`` segments, a string within that distance has one unchanged segment at
    nearly the same position (Li et al., "Pass-Join", 2011). Joining on segments finds every such
    record without comparing a misspelled title with all other titles by its artist.
    """
    num_segments = max_edits + 1
    catalog_keys = with_song_join_key(catalog).distinct()
    play_blocks = _with_blocking_keys(
        _count_plays_per_song(plays).join(
            catalog_keys, list(SONG_JOIN_KEY), "left_anti"
        ),
        "typed",
    )
    records = with_song_join_key(catalog, "song_id").filter(
        all_not_null("song_id", *SONG_JOIN_KEY)
    )
    catalog_blocks = (
        _with_blocking_keys(records, "listed")
        .groupBy("way", "equal", "listed")
        .agg(F.min("song_id").alias("song_id"))
    )
    candidates = lookup_join(
        _with_segment_keys(
            play_blocks, "typed", _candidate_segments(max_edits), num_segments
        ),
        _with_segment_keys(
            catalog_blocks,
            "listed",
            [(0, index, 0) for index in range(num_segments)],
            num_segments,
        ),
        ["piece_key", "way", "equal"],
    )
    return (
        candidates.withColumn("edits", levenshtein("typed", "listed", max_edits))
        .filter(col("edits") >= 0)
        .groupBy(*SONG_JOIN_KEY, "plays")
        .agg(F.min(struct("edits", "song_id")).alias("best"))
        .select(*SONG_JOIN_KEY, "plays", *unpack_struct("best", "song_id", "edits"))
    )
