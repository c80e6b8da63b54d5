"""Data quality checks on the parsed log: duplicates, empty values, late and missing events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    explode,
    floor,
    isnull,
    lead,
    length,
    lit,
    percentile,
    sequence,
    weekday,
    when,
)

from playmart.functions.aggregates import total, sum_where
from playmart.functions.predicates import is_play, all_not_null
from playmart.functions.timeparts import epoch_ms_to_timestamp, utc_date, utc_hour
from playmart.operators.sequences import with_lead
from playmart.schemas import EVENT_SCHEMA, STRING

# Number of consecutive events of a session that are sorted in one task.
SESSION_BUCKET_ITEMS = 1 << 16


def dedupe_events(log: DataFrame) -> DataFrame:
    """Deduplicate events, adding each one's earliest file date and its number of ``copies``."""
    return log.groupBy(*EVENT_SCHEMA.names).agg(
        F.min("file_date").alias("first_file_date"), count("*").alias("copies")
    )


def profile_fields(events: DataFrame) -> DataFrame:
    """Profile each field's nulls, empty strings, distinct values and max length by ``is_play``."""
    string_fields = [field.name for field in EVENT_SCHEMA if field.dataType == STRING]
    # Adding zero normalizes -0.0 to 0.0, which would otherwise cast to a different string.
    string_columns = [
        (
            col(name)
            if name in string_fields
            else (col(name) + 0).cast("string").alias(name)
        )
        for name in EVENT_SCHEMA.names
    ]
    string_length = when(col("field").isin(string_fields), length("value"))
    return (
        events.select(is_play().eqNullSafe(True).alias("is_play"), *string_columns)
        .unpivot("is_play", None, "field", "value")
        .groupBy("is_play", "field", "value")
        .count()
        .groupBy("is_play", "field")
        .agg(
            F.sum("count").alias("row_count"),
            sum_where("count", isnull("value")).alias("nulls"),
            sum_where("count", col("value") == "").alias("empties"),
            count("value").alias("distinct_values"),
            F.max(string_length).alias("max_length"),
        )
    )


def days_late() -> Column:
    """Return the number of days from an event's UTC date to the date of its file."""
    return datediff("file_date", utc_date("ts"))


def profile_lateness(log: DataFrame) -> DataFrame:
    """Compute the distribution of ``days_late`` for each daily file."""
    events_per_file = F.sum("events").over(Window.partitionBy("file_date"))
    return (
        log.groupBy("file_date", days_late().alias("days_late"))
        .agg(count("*").alias("events"), count_if(is_play()).alias("plays"))
        .withColumn("share", col("events") / events_per_file)
    )


def check_daily_volume(
    log: DataFrame, weeks: int = 4, tolerance: float = 2.0
) -> DataFrame:
    """Compare daily event counts to ``usual``, the weekday's median over the previous ``weeks``.

    ``verdict`` is ``missing`` for a day without a file, ``low`` or ``high`` if the volume deviates
    by more than a factor of ``tolerance``, and otherwise ``ok``. The window functions process only
    one row per day.
    """
    next_file_date = lead("delivered").over(Window.orderBy("delivered"))
    weekday_window = Window.partitionBy(weekday("file_date")).orderBy("file_date")
    event_count = when(col("file_date") == col("delivered"), col("count"))
    verdict = (
        when(isnull("events"), "missing")
        .when(col("events") * tolerance < col("usual"), "low")
        .when(col("events") > col("usual") * tolerance, "high")
        .otherwise("ok")
    )
    return (
        log.groupBy(col("file_date").alias("delivered"))
        .count()
        .withColumn("until", coalesce(date_sub(next_file_date, 1), "delivered"))
        .withColumn("file_date", explode(sequence("delivered", "until")))
        .select("file_date", event_count.alias("events"))
        .withColumn(
            "usual",
            percentile("events", 0.5).over(weekday_window.rowsBetween(-weeks, -1)),
        )
        .withColumn("verdict", verdict)
        .fillna(0, ["events"])
    )


def lost_events(events: DataFrame) -> DataFrame:
    """Compute a lower bound on the number of lost events, by session start date.

    Clients number a session's events from 0, so each skipped sequence number is a lost event.
    Sessions are keyed by ``session_id`` alone here, because they include pre-login events.
    """
    lost_count = col("sent") - col("received")
    return (
        events.filter(all_not_null("session_id") & (col("item_in_session") >= 0))
        .groupBy("session_id")
        .agg(
            utc_date(F.min("ts")).alias("day"),
            count_distinct("item_in_session").alias("received"),
            (F.max("item_in_session") + 1).alias("sent"),
        )
        .groupBy("day")
        .agg(
            count("*").alias("sessions"),
            count_if(lost_count > 0).alias("incomplete_sessions"),
            F.sum("received").alias("received_events"),
            F.sum(lost_count).alias("lost_events"),
        )
    )


def find_missing_ranges(events: DataFrame) -> DataFrame:
    """Find the gaps in each session's sequence numbers, so that a resend can be requested.

    The events from ``first_item`` to ``last_item`` were sent between ``sent_after``, which is null
    at a session's start, and ``sent_before``. Duplicate events count once, with their earliest
    timestamp. Events lost after a session's last received event leave no gap and are not detected.
    """
    item = col("item_in_session")
    received = (
        events.filter(all_not_null("session_id") & (item >= 0))
        .groupBy("session_id", "item_in_session")
        .agg(F.min("ts").alias("ts"))
    )
    # The sort is descending, so ``next`` is the event before the gap.
    bucket = -floor(item / SESSION_BUCKET_ITEMS)
    lead_columns = ["item_in_session", "ts"]
    with_previous = with_lead(
        received, ["session_id"], [item.desc()], bucket, lead_columns
    )
    gap_start = coalesce(col("next.item_in_session") + 1, lit(0))
    return with_previous.filter(gap_start < item).select(
        "session_id",
        gap_start.alias("first_item"),
        (item - 1).alias("last_item"),
        (item - gap_start).alias("lost_events"),
        epoch_ms_to_timestamp("next.ts").alias("sent_after"),
        epoch_ms_to_timestamp("ts").alias("sent_before"),
    )


def audit_daily_files(log: DataFrame, min_missing_events: int = 50) -> DataFrame:
    """Check each day's file for delivery problems, from the first file date to the last.

    ``events`` counts the file's distinct rows, and ``last_hour`` is the latest UTC hour among its
    on-time (same-day) events. ``verdict`` is the first of these that applies, or ``ok``:

    - ``missing``: there is no file;
    - ``doubled``: most of its events are duplicated;
    - ``late_only``: it has no on-time events;
    - ``cut_short``: across all files, at least a quarter of a day's events occur after
      ``last_hour``, which at this file's volume would be at least ``min_missing_events``.

    The window functions process only one row per file and hour.
    """
    on_time_hour = when(days_late() == 0, utc_hour("ts"))
    on_time_events = when(col("hour").isNotNull(), col("events"))
    running_total, grand_total = (
        F.sum(on_time_events).over(window)
        for window in (Window.orderBy("hour"), Window.partitionBy())
    )
    file_stats = (
        log.groupBy(*log.columns)
        .agg(count("*").alias("copies"))
        .groupBy("file_date", on_time_hour.alias("hour"))
        .agg(count("*").alias("events"), count_if(col("copies") > 1).alias("repeated"))
        .withColumn("later_per_earlier", (grand_total - running_total) / running_total)
        .groupBy("file_date")
        .agg(
            F.sum("events").alias("events"),
            F.sum("repeated").alias("repeated_events"),
            F.max("hour").alias("last_hour"),
            F.min("later_per_earlier").alias("later"),
            total(on_time_events).alias("on_time"),
        )
    )
    remaining_ratio = col("later")
    verdict = (
        when(isnull("events"), "missing")
        .when(col("repeated_events") * 2 > col("events"), "doubled")
        .when(isnull("last_hour"), "late_only")
        .when(
            (remaining_ratio * 3 >= 1)
            & (remaining_ratio * col("on_time") >= min_missing_events),
            "cut_short",
        )
        .otherwise("ok")
    )
    daily_counts = check_daily_volume(log).select(
        "file_date", col("events").alias("row_count")
    )
    audited = daily_counts.join(file_stats, "file_date", "left").withColumn(
        "verdict", verdict
    )
    return audited.drop("later", "on_time").fillna(0, ["events", "repeated_events"])
