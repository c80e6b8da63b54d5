"""Song co-occurrence and listener similarity.

Song pairs are found exactly using prefix filtering (Chaudhuri et al., 2006): two sets with a given
minimum overlap must share an element in their prefixes under any fixed ordering. Ordering the
largest groups last keeps them from generating candidate pairs.

Listener pairs can be found the same way, but the listener count grows faster than the catalog, so
eventually even the rarest artist generates many candidates. When occasional false negatives are
acceptable, candidates are generated with banded MinHash LSH instead (Indyk and Motwani, 1998).
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_intersect,
    array_size,
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline_outer,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from playmart.analytics.sessions import SESSION_KEYS
from playmart.functions.predicates import is_listener, all_not_null
from playmart.operators.facts import build_weighted_facts
from playmart.operators.joins import (
    explode_range,
    fan_out_join,
    lookup_join,
    tiled_join,
)
from playmart.operators.sequences import top_n_per_group, with_rank_in_group
from playmart.session import materialize, get_shuffle_partitions, estimate_partitions

# Approximate maximum chunk size when comparing listeners' artist sets.
LIST_LENGTH = 4096
# Approximate upper bound on the similarity of listeners who share only popular artists. It affects
# the number of candidate pairs compared, not the number of matches found.
BASELINE_SIMILARITY = 0.1
# Tolerance for size filters, so that floating-point rounding cannot drop a valid pair.
_EPSILON = 1e-9
# Looking up a row's aggregation group costs more than hashing it, so bands are batched per group.
_BANDS_PER_GROUP = 8
_PAIR_SIDES = ("a", "b")


def _add_side_suffix(rows: DataFrame, side: str, *columns: str) -> DataFrame:
    """Append the ``side`` suffix to the given columns, or to all columns if none are given."""
    return rows.withColumnsRenamed(
        {name: f"{name}_{side}" for name in columns or rows.columns}
    )


def _count_cooccurrences(items: DataFrame) -> DataFrame:
    """For each song pair, count the ``sessions`` in ``items`` that contain both songs."""
    return (
        tiled_join(items, items, SESSION_KEYS, "size", "song_id")
        .filter(col("a.song_id") < col("b.song_id"))
        .groupBy(
            *[col(f"{side}.song_id").alias(f"song_id_{side}") for side in _PAIR_SIDES]
        )
        .agg(count("*").alias("sessions"))
    )


def _add_deferred_cooccurrences(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Add co-occurrences from either song's deferred sessions to the ``sessions`` count."""
    pair_cols = ["song_id_a", "song_id_b", "sessions", "sessions_a", "sessions_b"]
    deferred_sessions = array_union(
        *[coalesce(f"postponed_{side}", array()) for side in _PAIR_SIDES]
    )
    membership = items.select(*SESSION_KEYS, "song_id", lit(True).alias("held"))
    pair_sessions = pairs.select(*pair_cols, inline_outer(deferred_sessions))
    for side in _PAIR_SIDES:
        lookup = _add_side_suffix(membership, side, "song_id", "held")
        pair_sessions = lookup_join(
            pair_sessions, lookup, [*SESSION_KEYS, f"song_id_{side}"], "left"
        )
    return (
        pair_sessions.groupBy(*pair_cols)
        .agg(count_if(col("held_a") & col("held_b")).alias("more"))
        .withColumn("sessions", col("sessions") + col("more"))
    )


def _find_frequent_pairs(
    items: DataFrame, songs: DataFrame, min_sessions: int, large_session_threshold: int
) -> DataFrame:
    """Return song pairs in at least ``min_sessions`` sessions, with each song's session count."""
    is_large = col("size") > large_session_threshold
    large_session_items = items.filter(is_large)
    deferred = top_n_per_group(
        large_session_items,
        ["song_id"],
        [desc("size"), *SESSION_KEYS],
        min_sessions - 1,
    )
    not_deferred = large_session_items.join(
        deferred, [*SESSION_KEYS, "song_id"], "left_anti"
    )
    deferred_by_song = deferred.groupBy("song_id").agg(
        collect_list(struct(*SESSION_KEYS)).alias("postponed")
    )
    songs = materialize(songs.join(deferred_by_song, "song_id", "left"))
    max_deferred = songs.agg(F.max(array_size("postponed"))).first()[0] or 0

    pairs = _count_cooccurrences(items.filter(~is_large).unionByName(not_deferred))
    pairs = pairs.filter(col("sessions") + 2 * max_deferred >= min_sessions)
    for side in _PAIR_SIDES:
        pairs = lookup_join(pairs, _add_side_suffix(songs, side), [f"song_id_{side}"])
    if max_deferred:
        pairs = _add_deferred_cooccurrences(pairs, large_session_items)
    return pairs.filter(col("sessions") >= min_sessions)


def songs_played_together(
    plays: DataFrame,
    catalog: DataFrame,
    min_sessions: int = 5,
    large_session_threshold: int = 200,
) -> DataFrame:
    """Return song pairs that co-occur in at least ``min_sessions`` sessions, with their ``lift``.

    For each song, the ``min_sessions - 1`` largest sessions with more than
    ``large_session_threshold`` songs are deferred. A qualifying pair must still co-occur in another
    session, so only those candidates are checked against the deferred sessions.
    ``large_session_threshold`` affects performance only, never the result.
    """
    session_plays = plays.filter(is_listener() & all_not_null("session_id"))
    facts = build_weighted_facts(
        session_plays, catalog.filter(all_not_null("song_id")), "song_id"
    )
    session_songs = materialize(facts.select(*SESSION_KEYS, "song_id").distinct())
    session_sizes = session_songs.groupBy(*SESSION_KEYS).agg(count("*").alias("size"))
    frequent_songs = (
        session_songs.groupBy("song_id")
        .agg(count("*").alias("sessions"))
        .filter(col("sessions") >= min_sessions)
    )
    frequent_items = lookup_join(
        session_songs, frequent_songs.select("song_id"), ["song_id"]
    )
    items = materialize(
        lookup_join(frequent_items, session_sizes.filter(col("size") > 1), SESSION_KEYS)
    )

    support_product = col("sessions_a").cast("double") * col("sessions_b")
    lift = col("sessions").cast("double") * session_sizes.count() / support_product
    return _find_frequent_pairs(
        items, frequent_songs, min_sessions, large_session_threshold
    ).select(
        "song_id_a",
        "song_id_b",
        "sessions",
        "sessions_a",
        "sessions_b",
        lift.alias("lift"),
    )


def _choose_lsh_params(
    num_sets: int, threshold: float, miss_probability: float
) -> tuple[int, int]:
    """Return the number of LSH bands and the number of hashes per band.

    Band width grows with ``num_sets`` so that each set has about one random collision per band.
    The band count keeps the false negative rate at the threshold within ``miss_probability``.
    """
    band_width = math.ceil(
        math.log(max(num_sets, 2)) / -math.log(min(BASELINE_SIMILARITY, threshold / 2))
    )
    collision_probability = min(threshold**band_width, 1 - miss_probability)
    return (
        math.ceil(math.log(miss_probability) / math.log1p(-collision_probability)),
        band_width,
    )


def _filter_candidate_pairs(candidates: DataFrame, threshold: float) -> DataFrame:
    """Apply the size filter and deduplicate candidate pairs, with ``a`` as the smaller set."""
    a, b = (struct(f"{side}.size", f"{side}.user_id") for side in _PAIR_SIDES)
    return (
        candidates.filter((a < b) & (a["size"] >= threshold * b["size"] - _EPSILON))
        .select(
            a["user_id"].alias("user_id_a"),
            a["size"].alias("size_a"),
            b["user_id"].alias("user_id_b"),
            b["size"].alias("size_b"),
        )
        .distinct()
    )


def _buckets(hashed: DataFrame, num_bands: int, band_width: int) -> DataFrame:
    """Compute each set's LSH ``bucket`` for every band."""

    def hash_band(band: Column) -> Column:
        return xxhash64(
            *(F.min(xxhash64(band, lit(seed), "hash")) for seed in range(band_width))
        )

    first_band = col("first_band")
    buckets = array(
        *(hash_band(first_band + offset) for offset in range(_BANDS_PER_GROUP))
    )
    first_bands = sequence(lit(0), lit(num_bands - 1), lit(_BANDS_PER_GROUP))
    return (
        hashed.sortWithinPartitions("user_id")
        .withColumn("first_band", explode(first_bands))
        .groupBy("user_id", "size", first_band)
        .agg(buckets.alias("buckets"))
        .select(
            "user_id",
            "size",
            explode(F.slice("buckets", 1, num_bands - first_band)).alias("bucket"),
        )
    )


def _find_lsh_candidates(
    user_artists: DataFrame, num_bands: int, band_width: int
) -> DataFrame:
    """Return candidate sets ``a`` and ``b``, once for each band in which they collide.

    One row per set and band is much larger than the input, so these rows are generated within the
    set's partition, shuffled once, and materialized only if their bucket has multiple members.
    """
    spark = user_artists.sparkSession
    is_large = col("size") > LIST_LENGTH
    num_partitions = estimate_partitions(
        spark, num_bands * user_artists.agg(approx_count_distinct("user_id")).first()[0]
    )
    hashed = user_artists.select("user_id", "size", xxhash64("artist").alias("hash"))
    small_sets = hashed.filter(~is_large).repartition(num_partitions, "user_id")
    # Only the few large sets span partitions and need an extra shuffle of their MinHash values.
    large_sets = hashed.filter(is_large).repartition(
        get_shuffle_partitions(spark), "hash"
    )
    bucket_members = _buckets(small_sets, num_bands, band_width).unionByName(
        _buckets(large_sets, num_bands, band_width)
    )
    # A bucket has at most one row per set, a small fraction of all rows, which limits window skew.
    collisions = materialize(
        bucket_members.repartition(num_partitions, "bucket")
        .withColumn("group_size", count("*").over(Window.partitionBy("bucket")))
        .filter(col("group_size") > 1)
    )
    return tiled_join(collisions, collisions, ["bucket"], "group_size", "user_id")


def _find_prefix_candidates(user_artists: DataFrame, threshold: float) -> DataFrame:
    """Return candidate sets ``a`` and ``b``, once per shared rare artist, with no false negatives.

    Uses the prefix and positional filters from Xiao et al., "PPJoin", 2008.
    """

    def in_prefix(min_overlap_ratio: float) -> Column:
        return col("size") - col("rank") >= min_overlap_ratio * col("size") - _EPSILON

    artist_frequencies = user_artists.groupBy("artist").agg(
        count("*").alias("audience")
    )
    with_frequency = lookup_join(
        user_artists.drop("size"), artist_frequencies, ["artist"]
    )
    ranked = materialize(
        with_rank_in_group(with_frequency, ["user_id"], ["audience", "artist"])
    )

    overlap_factor = threshold / (1 + threshold)
    in_index_prefix = in_prefix(2 * overlap_factor)
    prefixes = ranked.filter(in_prefix(threshold) & (col("audience") > 1))
    group_sizes = (
        prefixes.filter(in_index_prefix)
        .groupBy("artist")
        .agg(count("*").alias("group_size"))
    )
    sized_prefixes = lookup_join(prefixes, group_sizes, ["artist"])

    max_overlap = least(
        *[col(f"{side}.size") - col(f"{side}.rank") for side in _PAIR_SIDES]
    )
    required_overlap = overlap_factor * (col("a.size") + col("b.size"))
    candidates = tiled_join(
        sized_prefixes.filter(in_index_prefix),
        sized_prefixes,
        ["artist"],
        "group_size",
        "user_id",
    )
    return candidates.filter(max_overlap >= required_overlap - _EPSILON)


def _num_chunks(size: str) -> Column:
    """Return a power-of-two chunk count, so a larger set's chunks each map to one of a smaller set."""
    exponent = greatest(ceil(log2(col(size) / LIST_LENGTH)), lit(0))
    return F.pow(2, exponent).cast("long")


def _with_overlap(candidates: DataFrame, user_artists: DataFrame) -> DataFrame:
    """Add the exact ``shared_artists`` count. Large sets are chunked to limit row size."""
    chunk_id = pmod(xxhash64("artist"), _num_chunks("size")).alias("part")
    chunks = user_artists.groupBy("user_id", chunk_id).agg(
        collect_list("artist").alias("artists")
    )
    chunk_pairs = candidates.withColumn("part_b", explode_range(_num_chunks("size_b")))
    chunk_pairs = chunk_pairs.withColumn(
        "part_a", col("part_b") % _num_chunks("size_a")
    )
    for side in _PAIR_SIDES:
        chunk_pairs = lookup_join(
            chunk_pairs,
            _add_side_suffix(chunks, side),
            [f"user_id_{side}", f"part_{side}"],
        )
    overlap = F.sum(F.size(array_intersect("artists_a", "artists_b")))
    return chunk_pairs.groupBy(*candidates.columns).agg(overlap.alias("shared_artists"))


def _group_listeners_by_artist_set(
    user_artists: DataFrame, min_artists: int
) -> DataFrame:
    """Group listeners with identical artist sets.

    Returns each listener with the set's ``size``, its smallest user id (``first``) and its listener
    count (``copies``).
    """
    digest = struct(*(bit_xor(xxhash64(lit(seed), "artist")) for seed in range(2)))
    listeners = (
        user_artists.groupBy("user_id")
        .agg(count("*").alias("size"), digest.alias("digest"))
        .filter(col("size") >= min_artists)
    )
    distinct_sets = listeners.groupBy("size", "digest").agg(
        F.min("user_id").alias("first"), count("*").alias("copies")
    )
    return lookup_join(listeners, distinct_sets, ["size", "digest"]).drop("digest")


def _expand_to_listener_pairs(pairs: DataFrame, listeners: DataFrame) -> DataFrame:
    """Expand each pair of artist sets into all pairs of their listeners."""
    set_listeners = listeners.select(
        col("first").alias("user_id"), col("user_id").alias("copy")
    )
    for side in _PAIR_SIDES:
        pairs = fan_out_join(
            pairs, _add_side_suffix(set_listeners, side), f"user_id_{side}"
        )
    return pairs.filter(
        (col("user_id_a") != col("user_id_b")) | (col("copy_a") < col("copy_b"))
    )


def similar_listeners(
    plays: DataFrame,
    threshold: float = 0.5,
    min_artists: int = 10,
    miss_probability: float = 0.0,
) -> DataFrame:
    """Return listener pairs whose artist sets have a Jaccard similarity of at least ``threshold``.

    Every pair is verified with its exact overlap, so there are no false positives. By default there
    are no false negatives either, but the cost is quadratic in an artist's listener count. A
    nonzero ``miss_probability`` enables LSH, which scales almost linearly with the number of
    listeners. Pairs at the threshold are then missed with that probability, more similar pairs far
    less often, and pairs with identical sets never.
    """
    if not (0 < threshold <= 1 and 0 <= miss_probability < 1):
        raise ValueError("threshold must be in (0, 1] and miss_probability in [0, 1)")
    valid_plays = plays.filter(is_listener() & all_not_null("artist"))
    user_artists = materialize(valid_plays.select("user_id", "artist").distinct())
    listeners = materialize(_group_listeners_by_artist_set(user_artists, min_artists))
    distinct_sets = listeners.filter(col("user_id") == col("first"))
    user_artists = materialize(
        lookup_join(user_artists, distinct_sets.select("user_id", "size"), ["user_id"])
    )
    if miss_probability:
        candidates = _find_lsh_candidates(
            user_artists,
            *_choose_lsh_params(distinct_sets.count(), threshold, miss_probability),
        )
    else:
        candidates = _find_prefix_candidates(user_artists, threshold)
    different_set_pairs = _with_overlap(
        _filter_candidate_pairs(candidates, threshold), user_artists
    )
    identical_set_pairs = distinct_sets.filter(col("copies") > 1).select(
        *(
            col(name).alias(f"{name}_{side}")
            for side in _PAIR_SIDES
            for name in ("user_id", "size")
        ),
        col("size").alias("shared_artists"),
    )
    union_size = col("size_a") + col("size_b") - col("shared_artists")
    pairs = (
        different_set_pairs.unionByName(identical_set_pairs)
        .withColumn("similarity", col("shared_artists") / union_size)
        .filter(col("similarity") >= threshold)
    )
    return _expand_to_listener_pairs(materialize(pairs), listeners).select(
        least("copy_a", "copy_b").alias("user_id_a"),
        greatest("copy_a", "copy_b").alias("user_id_b"),
        "shared_artists",
        "similarity",
    )
