"""Pre-load validation: valid records go to typed tables and invalid ones are quarantined."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from playmart.folders import join_path
from playmart.operators.joins import labelled_union
from playmart.operators.raw_checks import validate_catalog, validate_events
from playmart.schemas import (
    BIGINT,
    CATALOG_SCHEMA,
    EVENT_SCHEMA,
    STRING,
    TableLayout,
    schema_of,
)
from playmart.session import cached, run_concurrently
from playmart.store.parquet import read_table, write_table

ACCEPTED_CATALOG = TableLayout("catalog", CATALOG_SCHEMA)
ACCEPTED_LOG = TableLayout("log", EVENT_SCHEMA)
QUARANTINE = TableLayout(
    "quarantine",
    schema_of(
        dataset=STRING, file_path=STRING, line_no=BIGINT, reason=STRING, raw_json=STRING
    ),
    order_by=("file_path", "line_no"),
    partition_by=("dataset",),
)


@dataclass(frozen=True)
class IntakeResult:
    """The output tables. Together they contain every non-blank record exactly once."""

    catalog: DataFrame
    log: DataFrame
    quarantine: DataFrame


def validate_inputs(
    song_files: DataFrame, log_lines: DataFrame, output_root: str
) -> IntakeResult:
    """Validate the raw JSON and write it to new ``catalog``, ``log`` and ``quarantine`` tables.

    Rejected records keep their raw text and source location, so they can be fixed and reprocessed.
    """
    spark = song_files.sparkSession
    layouts = (ACCEPTED_CATALOG, ACCEPTED_LOG, QUARANTINE)
    paths = [join_path(output_root, layout.name) for layout in layouts]
    is_valid = isnull("reason")
    # Only rejected records need their raw JSON, so avoid caching it for valid ones.
    raw_json_if_rejected = when(~is_valid, col("raw_json"))
    validated_catalog_df = validate_catalog(
        song_files.withColumn("line_no", lit(1).cast("long"))
    )
    with (
        cached(
            validated_catalog_df.withColumn("raw_json", raw_json_if_rejected)
        ) as catalog,
        cached(
            validate_events(log_lines).withColumn("raw_json", raw_json_if_rejected)
        ) as log,
    ):
        rejected_df = labelled_union(
            "dataset", {"catalog": catalog, "log": log}
        ).filter(~is_valid)
        output_dfs = (catalog.filter(is_valid), log.filter(is_valid), rejected_df)
        run_concurrently(
            spark,
            [partial(write_table, *args) for args in zip(output_dfs, layouts, paths)],
        )
    return IntakeResult(
        *(read_table(spark, layout, path) for layout, path in zip(layouts, paths))
    )
