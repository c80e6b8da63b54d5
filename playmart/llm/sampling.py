"""Deterministic, bounded-size sampling for classifier training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, create_map, lit, pmod, row_number, xxhash64

_HASH_RANGE = 1 << 40


def sample_per_label(df: DataFrame, key_col: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows per non-null ``label``, based on the hash of ``key_col``.

    Adds ``rank`` (1-based, within the label) and ``label_rows`` (the label's row count before
    sampling). Rows are filtered during the scan, so only the sample is shuffled. Labels are
    classifier classes, so their counts are few enough to collect to the driver.
    """
    label_counts = (
        df.filter(col("label").isNotNull()).groupBy("label").count().collect()
    )
    count_map = create_map(*(lit(value) for row in label_counts for value in row))
    label_rows = (count_map[col("label")] if label_counts else lit(None)).cast("long")
    key_hash = pmod(xxhash64(key_col), lit(_HASH_RANGE))
    window = Window.partitionBy("label").orderBy(key_hash, xxhash64(*df.columns))
    return (
        df.withColumn("label_rows", label_rows)
        .filter(key_hash / _HASH_RANGE * col("label_rows") < limit)
        .withColumn("rank", row_number().over(window))
        .filter(col("rank") <= limit)
    )
