"""Churn and upgrade propensity models.

Both are logistic regressions on a listener's behaviour before a cutoff. They are trained on earlier
cutoffs whose label windows end before the holdout starts, which prevents data leakage.
"""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    explode,
    lit,
    log1p,
    sqrt,
    struct,
    when,
)

from playmart.functions.aggregates import sum_where
from playmart.functions.predicates import (
    FREE_LEVEL,
    PAID_LEVEL,
    has_level,
    is_listener,
    is_play,
)
from playmart.functions.timeparts import DAY_MS, is_valid_epoch_ms, period_index
from playmart.models.holdout import get_holdout_start_day
from playmart.session import materialize

logger = logging.getLogger(__name__)

HORIZON_DAYS = 28
REGULARIZATION = 0.02
# The page that offers the paid subscription.
UPGRADE_PAGE = "Upgrade"


@dataclass(frozen=True)
class Prediction:
    """The actual outcome and predicted ``score`` per ``user_id``, with the holdout ROC AUC.

    ``baseline_auc`` is the AUC of the single-feature heuristic that the model should beat.
    Both AUCs are None unless the holdout contains both classes.
    """

    scores: DataFrame
    auc: float | None
    baseline_auc: float | None


def _aggregate_listener_days(events: DataFrame) -> DataFrame:
    """Aggregate all model inputs to one row per listener and day, in one pass over the events."""
    # Break timestamp ties in favour of the non-free play.
    play_sort_key = struct(
        "ts", (~col("level").eqNullSafe(FREE_LEVEL)).alias("not_free")
    )
    return (
        events.filter(is_listener() & is_valid_epoch_ms("ts"))
        .groupBy("user_id", period_index("ts", DAY_MS).alias("day"))
        .agg(
            count_if(is_play()).alias("plays"),
            count_if(is_play() & has_level(PAID_LEVEL)).alias("paid_plays"),
            count_if(col("page") == UPGRADE_PAGE).alias("upgrade_visits"),
            F.max(when(is_play(), play_sort_key)).alias("last_play"),
        )
    )


def _build_snapshots(events: DataFrame, training_cutoffs: int) -> DataFrame:
    """Build each listener's features and four-week labels at the holdout and training cutoffs."""
    daily_activity = materialize(_aggregate_listener_days(events))
    cutoff = get_holdout_start_day(daily_activity, "last_play.ts", HORIZON_DAYS)
    cutoffs = [cutoff] + [
        cutoff - HORIZON_DAYS - 7 * week for week in range(training_cutoffs)
    ]
    age_days = col("cutoff") - col("day")
    is_past = age_days > 0
    is_recent = age_days.between(1, HORIZON_DAYS)
    in_horizon = age_days.between(1 - HORIZON_DAYS, 0)
    has_plays = col("plays") > 0
    last_play = F.max(when(is_past, col("last_play")))
    return (
        daily_activity.withColumn("cutoff", explode(lit(cutoffs)))
        .groupBy("user_id", "cutoff")
        .agg(
            (col("cutoff") - last_play["ts"] / DAY_MS).alias("days_silent"),
            (~last_play["not_free"]).alias("is_free"),
            F.max(when(is_past & has_plays, age_days)).alias("days_known"),
            count_if(is_past & has_plays).alias("active_days"),
            count_if(is_recent & has_plays).alias("recent_active_days"),
            sum_where("plays", is_past).alias("plays"),
            sum_where("plays", is_recent).alias("recent_plays"),
            sum_where("upgrade_visits", is_past).alias("upgrade_visits"),
            sum_where("upgrade_visits", is_recent).alias("recent_upgrade_visits"),
            (sum_where("plays", in_horizon) == 0).alias("churned"),
            (sum_where("paid_plays", in_horizon) > 0).alias("upgraded"),
        )
        .filter(has_plays)
        .withColumn("held_out", col("cutoff") == cutoff)
    )


def _count_labels(examples: DataFrame) -> tuple[int, int]:
    """Count the positive and negative examples."""
    return examples.agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    ).first()


def _fit(examples: DataFrame, feature_cols: list[str]) -> Column:
    """Fit a logistic regression and return the probability of ``label`` as a column expression."""
    positives, negatives = _count_labels(examples)
    if not (positives and negatives):
        # Too little history to observe both classes: fall back to the smoothed base rate.
        return lit((positives + 1) / (positives + negatives + 2))
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        examples
    )
    model = LogisticRegression(regParam=REGULARIZATION).fit(assembled)
    terms = [
        float(weight) * col(name)
        for name, weight in zip(feature_cols, model.coefficients)
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _compute_auc(scored: DataFrame, score_col: str) -> float:
    predictions = scored.select(
        col(score_col).cast("double").alias("rawPrediction"), "label"
    )
    return BinaryClassificationEvaluator(numBins=0).evaluate(predictions)


def _predict(
    snapshots: DataFrame, label_col: str, features: dict[str, Column], baseline: str
) -> Prediction:
    examples = materialize(
        snapshots.withColumns(
            {**features, "label": col(label_col).cast("double")}
        ).select("user_id", "held_out", label_col, "label", baseline, *features)
    )
    score = _fit(examples.filter(~col("held_out")), list(features))
    scored = examples.filter("held_out").withColumn("score", score)
    auc = baseline_auc = None
    if all(_count_labels(scored)):
        auc = _compute_auc(scored, "score")
        baseline_auc = _compute_auc(scored, baseline)
    logger.info(
        "%s: held-out ROC area %s, %s by %s", label_col, auc, baseline_auc, baseline
    )
    return Prediction(scored.select("user_id", label_col, "score"), auc, baseline_auc)


def predict_churn(events: DataFrame, training_cutoffs: int = 3) -> Prediction:
    """Predict the probability that each listener has no plays in the last four weeks.

    Each listener contributes a training example at up to ``training_cutoffs`` earlier cutoffs, a
    week apart. This limits the training set size; features still use all history before a cutoff.
    """
    avg_gap_days = (col("days_known") - col("days_silent") + 7) / col("active_days")
    features = {
        "silence": log1p("days_silent"),
        "missed_visits": log1p(col("days_silent") / avg_gap_days),
        "recent_habit": log1p("recent_active_days"),
        "recent_volume": log1p("recent_plays"),
    }
    snapshots = _build_snapshots(events, training_cutoffs)
    return _predict(snapshots, "churned", features, baseline="days_silent")


def predict_upgrade(events: DataFrame, training_cutoffs: int = 3) -> Prediction:
    """Predict the probability that each free-tier listener has a paid play in the last four weeks.

    A listener's tier is taken from their last play before the cutoff. ``training_cutoffs`` limits
    the training set size as in ``predict_churn``.
    """
    features = {
        "interest": log1p("upgrade_visits"),
        "recent_interest": log1p("recent_upgrade_visits"),
        "interest_per_play": sqrt(col("upgrade_visits") / (col("plays") + 10)),
        "silence": log1p("days_silent"),
        "volume": log1p("plays"),
        "recent_habit": log1p("recent_active_days"),
    }
    free_snapshots = _build_snapshots(events, training_cutoffs).filter("is_free")
    return _predict(free_snapshots, "upgraded", features, baseline="recent_plays")
