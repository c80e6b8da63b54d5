"""Allocate a monthly royalty pool among artists, exact to the cent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, lit

from playmart.functions.timeparts import is_valid_epoch_ms, utc_year_month
from playmart.operators.facts import PLAY_KEY, SONG_JOIN_KEY, with_song_join_key
from playmart.operators.joins import lookup_join
from playmart.operators.sequences import with_rank_in_group
from playmart.session import materialize

_MONTH_KEYS = ["year", "month"]


def _count_monthly_artist_plays(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count deduplicated ``plays`` per month and ``artist_id``."""
    song_counts = (
        plays.filter(is_valid_epoch_ms("ts"))
        .select(*PLAY_KEY, *SONG_JOIN_KEY)
        .distinct()
        .groupBy(*utc_year_month("ts"), *SONG_JOIN_KEY)
        .count()
    )
    song_artists = with_song_join_key(catalog, "artist_id").groupBy(*SONG_JOIN_KEY)
    song_artists = song_artists.agg(F.min("artist_id").alias("artist_id"))
    attributed_counts = lookup_join(song_counts, song_artists, SONG_JOIN_KEY, "left")
    return attributed_counts.groupBy(*_MONTH_KEYS, "artist_id").agg(
        F.sum("count").alias("plays")
    )


def statement(
    plays: DataFrame, catalog: DataFrame, pool_cents: int = 100_000_000
) -> DataFrame:
    """Return ``plays`` and ``cents`` per artist and UTC month. Each month sums to ``pool_cents``.

    A play is attributed to the smallest artist id among its song's catalog records. Royalties for
    plays with no matching artist are withheld under a null id. Allocation uses the largest
    remainder method: shares are rounded down and leftover cents go to the largest remainders, with
    ties broken by ascending id.
    """
    artist_plays = materialize(_count_monthly_artist_plays(plays, catalog))
    monthly_totals = artist_plays.groupBy(*_MONTH_KEYS).agg(
        F.sum("plays").alias("total")
    )
    # Use decimals because the product of plays and cents can overflow a 64-bit integer.
    numerator = col("plays").cast("decimal(19,0)") * lit(pool_cents).cast(
        "decimal(18,0)"
    )
    shares = lookup_join(artist_plays, monthly_totals, _MONTH_KEYS).withColumn(
        "claim", numerator
    )
    shares = shares.withColumns(
        {"cents": expr("claim DIV total"), "remainder": col("claim") % col("total")}
    )
    leftover_cents = shares.groupBy(*_MONTH_KEYS).agg(
        (pool_cents - F.sum("cents")).alias("spare")
    )
    order_by = [desc("remainder"), asc_nulls_last("artist_id")]
    ranked = with_rank_in_group(shares, _MONTH_KEYS, order_by)
    cents = col("cents") + (col("rank") < col("spare")).cast("long")
    return lookup_join(ranked, leftover_cents, _MONTH_KEYS).select(
        *_MONTH_KEYS, "artist_id", "plays", cents.alias("cents")
    )
