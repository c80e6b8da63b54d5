"""Time-based holdout split for evaluating models on unseen data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.timeparts import DAY_MS


def get_holdout_start_day(df: DataFrame, ts_col: str, num_days: int) -> int:
    """Return the first of the last ``num_days`` UTC days in the data, as days since the epoch.

    The holdout ends on the day of the latest ``ts_col``. Returns 0 if there are no timestamps.
    """
    max_ts = df.agg(F.max(ts_col)).first()[0]
    return 0 if max_ts is None else max_ts // DAY_MS - num_days + 1
