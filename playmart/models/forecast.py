"""Hourly play forecasts based on daily and weekly seasonality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    lit,
    pmod,
    try_divide,
    when,
)

from playmart.functions.timeparts import (
    DAY_MS,
    HOUR_MS,
    epoch_ms_to_timestamp,
    is_valid_epoch_ms,
    period_index,
)

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY


def forecast_hourly_plays(
    plays: DataFrame, seasonal_decay: float = 0.85, level_decay: float = 0.4
) -> DataFrame:
    """Return hourly ``actual`` and ``forecast`` plays for the last week, fitted on earlier data.

    The forecast is the hourly mean multiplied by hour-of-day and day-of-week seasonal factors.
    Weeks are exponentially weighted, with decay rates below 1: seasonality is estimated from a long
    history and the current level from a short one. After the initial aggregation, every step
    operates on one row per hour of the week.
    """
    plays = plays.filter(is_valid_epoch_ms("ts"))
    min_ts, max_ts = plays.agg(F.min("ts"), F.max("ts")).first()
    test_start = ((max_ts or 0) // DAY_MS + 1) * HOURS_PER_DAY - HOURS_PER_WEEK
    train_hours = test_start - (min_ts or 0) // DAY_MS * HOURS_PER_DAY
    decays = {"rhythm": seasonal_decay, "volume": level_decay}

    slot = col("slot")
    hour_offset = period_index("ts", HOUR_MS) - test_start
    # The week immediately before the test week has age 0.
    age_weeks = -floor(hour_offset / HOURS_PER_WEEK) - 1
    slot_totals = plays.groupBy(
        pmod(hour_offset, lit(HOURS_PER_WEEK)).alias("slot")
    ).agg(
        count_if(age_weeks < 0).alias("actual"),
        *(
            F.sum(when(age_weeks >= 0, F.pow(decay, age_weeks))).alias(name)
            for name, decay in decays.items()
        ),
    )
    # Hours with no plays count too, so a slot's weekly weights form a geometric series.
    num_weeks = greatest(floor((train_hours + slot) / HOURS_PER_WEEK), lit(0))

    def weighted_mean(name: str, partition_key: Column = lit(0)) -> Column:
        weights = (1 - F.pow(decays[name], num_weeks)) / (1 - decays[name])
        window = Window.partitionBy(partition_key)
        return try_divide(F.sum(name).over(window), F.sum(weights).over(window))

    def seasonal_factor(partition_key: Column) -> Column:
        return coalesce(
            try_divide(weighted_mean("rhythm", partition_key), weighted_mean("rhythm")),
            lit(1.0),
        )

    level = coalesce(weighted_mean("volume"), lit(0.0))
    forecast = (
        level
        * seasonal_factor(slot % HOURS_PER_DAY)
        * seasonal_factor(floor(slot / HOURS_PER_DAY))
    )
    return (
        plays.sparkSession.range(
            0, 0 if max_ts is None else HOURS_PER_WEEK, numPartitions=1
        )
        .toDF("slot")
        .join(slot_totals, "slot", "left")
        .fillna(0)
        .select(
            epoch_ms_to_timestamp((test_start + slot) * HOUR_MS).alias("hour_start"),
            "actual",
            forecast.alias("forecast"),
        )
    )
