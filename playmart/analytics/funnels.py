"""Funnel analysis over an ordered list of pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    isnull,
    lit,
    posexplode,
    when,
)

from playmart.functions.timeparts import (
    DAY_MS,
    HOUR_MS,
    week_start_date,
    period_index,
    utc_date,
)
from playmart.operators.facts import filter_valid_plays
from playmart.operators.joins import union_all
from playmart.operators.sequences import with_forward_fill
from playmart.session import materialize


def _advance_funnel_step(
    attempts: DataFrame, visits: DataFrame, window_ms: int
) -> DataFrame:
    """Advance each attempt to the listener's first strictly later visit in the conversion window.

    The earliest visit leaves the most time for later steps. Among a week's attempts that reach the
    same visit, so does the one that started last, so all other attempts can be pruned.
    """
    # Sort by descending time. On ties, attempts sort first so they only match later visits.
    is_visit = isnull("started")
    order_by = [desc("ts"), is_visit]
    bucket = -period_index("ts", HOUR_MS)
    combined = union_all([attempts, visits])
    return (
        with_forward_fill(
            combined,
            ["user_id"],
            order_by,
            bucket,
            when(is_visit, col("ts")),
            "next_visit",
        )
        .filter(col("next_visit") - col("started") <= window_ms)
        .groupBy("user_id", "week_start", col("next_visit").alias("ts"))
        .agg(F.max("started").alias("started"))
    )


def page_funnel(
    events: DataFrame, pages: Sequence[str], window_days: float = 28
) -> DataFrame:
    """Count the ``listeners`` reaching each ``step`` per ``week_start``, with the conversion rate.

    Every visit to the first of ``pages`` starts a funnel attempt in its UTC week. The remaining
    pages must be visited in order, at strictly increasing timestamps, within ``window_days`` of the
    start. Other events may occur in between. Each listener is counted once per week, using their
    furthest attempt. Visits are never self-joined, so the cost is that of a sort no matter how
    often one account visits a page.
    """
    if not pages:
        raise ValueError("a funnel needs at least one page")
    funnel_events = filter_valid_plays(events).filter(col("page").isin(list(pages)))
    visits = materialize(funnel_events.select("user_id", "ts", "page").distinct())

    def get_page_visits(page: str) -> DataFrame:
        return visits.filter(col("page") == page).drop("page")

    start_cols = {"week_start": week_start_date(utc_date("ts")), "started": col("ts")}
    steps = [get_page_visits(pages[0]).withColumns(start_cols)]
    for page in pages[1:]:
        steps.append(
            materialize(
                _advance_funnel_step(
                    steps[-1], get_page_visits(page), window_days * DAY_MS
                )
            )
        )

    step_counts = array(
        *(count_if(col("furthest") >= index) for index in range(len(pages)))
    )
    return (
        union_all(
            [
                attempts.withColumn("place", lit(index))
                for index, attempts in enumerate(steps)
            ]
        )
        .groupBy("week_start", "user_id")
        .agg(F.max("place").alias("furthest"))
        .groupBy("week_start")
        .agg(step_counts.alias("reached"))
        .select("*", posexplode("reached").alias("place", "listeners"))
        .select(
            "week_start",
            (col("place") + 1).alias("step"),
            lit(list(pages))[col("place")].alias("page"),
            "listeners",
            (col("listeners") / col("reached")[0]).alias("conversion"),
        )
    )
