"""Segments of listeners who listen at similar hours of the day.

This is k-means, started from each listener's busiest block of hours instead of from random
points. It gives the same segments on every run and can only improve on that rule of thumb.
MLlib's DataFrame API takes no starting point, so the iteration is written out: one aggregate each.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    zip_with,
)

from playmart.functions.literals import struct_array
from playmart.functions.timeparts import utc_hour
from playmart.operators.facts import listener_plays
from playmart.session import materialize

HOURS = 24
SEGMENTS = 4
# The segments count as settled once no more than this share of the listeners would move.
SETTLED_SHARE = 0.005

Centres = dict[int, list[float]]


@dataclass(frozen=True)
class _Grouping:
    """A rule that gives each profile a segment, the means it leads to, and the share it moved."""

    segment: Column
    means: Centres
    moved_share: float


def _sum_of(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda so_far, value: so_far + value)


def hourly_profiles(plays: DataFrame) -> DataFrame:
    """Each listener's ``plays``, their shares by UTC hour as ``profile``, and ``busiest`` block."""
    width = HOURS // SEGMENTS
    counts = transform(
        sequence(lit(0), lit(HOURS - 1)),
        lambda hour: coalesce(col("by_hour")[hour], lit(0)),
    )
    blocks = array(
        *[_sum_of(F.slice("counts", at + 1, width)) for at in range(0, HOURS, width)]
    )
    return (
        listener_plays(plays)
        .groupBy("user_id", utc_hour("ts").alias("hour"))
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("plays"),
            map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour"),
        )
        .withColumn("counts", counts)
        .select(
            "user_id",
            "plays",
            transform("counts", lambda count: count / col("plays")).alias("profile"),
            (array_position(blocks, array_max(blocks)) - 1)
            .cast("int")
            .alias("busiest"),
        )
    )


def _distances(centres: Centres) -> Column:
    """An array with the squared ``distance`` from ``profile`` to the centre of each ``segment``."""

    def measured(entry: Column) -> Column:
        squares = zip_with("profile", entry["centre"], lambda a, b: (a - b) * (a - b))
        return struct(
            _sum_of(squares).alias("distance"), entry["segment"].alias("segment")
        )

    entries = struct_array(centres.items(), segment="int", centre="array<double>")
    return transform(entries, measured)


def _group(profiles: DataFrame, segment: Column, previous: Column) -> _Grouping:
    mean = expr(f"array({', '.join(f'avg(profile[{hour}])' for hour in range(HOURS))})")
    moved = count_if(col("segment") != col("previous"))
    groups = (
        profiles.select("profile", segment.alias("segment"), previous.alias("previous"))
        .groupBy("segment")
        .agg(mean.alias("mean"), F.count("*").alias("size"), moved.alias("moved"))
        .collect()
    )
    listeners = max(sum(group.size for group in groups), 1)
    means = {group.segment: group.mean for group in groups}
    return _Grouping(segment, means, sum(group.moved for group in groups) / listeners)


def _with_empty_segment_seeded(profiles: DataFrame, centres: Centres) -> Centres:
    """``centres`` and, if a segment has nobody, the worst-served profile as its new centre."""
    empty = [segment for segment in range(SEGMENTS) if segment not in centres]
    if not empty:
        return centres
    distance = array_min(_distances(centres))["distance"]
    worst = profiles.agg(F.max(struct(distance.alias("distance"), "profile"))).first()[
        0
    ]
    return centres | {empty[0]: worst.profile} if worst.distance > 1e-12 else centres


def _settle(profiles: DataFrame) -> _Grouping:
    current = _group(profiles, col("busiest"), col("busiest"))
    if not current.means:
        return current
    # Every move lowers the sum of squared distances, so the moves come to an end.
    while True:
        centres = _with_empty_segment_seeded(profiles, current.means)
        following = _group(
            profiles, array_min(_distances(centres))["segment"], current.segment
        )
        if following.moved_share <= SETTLED_SHARE and len(following.means) <= len(
            current.means
        ):
            return current
        current = following


def listener_segments(plays: DataFrame) -> DataFrame:
    """Each listener's ``plays``, ``segment``, and squared ``distance`` from the segment's mean."""
    profiles = materialize(hourly_profiles(plays))
    grouping = _settle(profiles)
    own = F.filter(
        _distances(grouping.means), lambda entry: entry["segment"] == col("segment")
    )
    return profiles.withColumn("segment", grouping.segment).select(
        "user_id", "plays", "segment", own[0]["distance"].alias("distance")
    )
