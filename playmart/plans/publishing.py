"""Write-audit-publish: audit a written run, and serve only the runs that passed.

Publishing does not move or copy data. It writes a single marker under the root, so a run's five
tables become visible atomically, and a rejected run stays in place for investigation.
"""

import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit
from pyspark.sql.types import StructType

from playmart.folders import Folder, join_path
from playmart.functions.literals import struct_array
from playmart.schemas import STAR_LAYOUTS, TableLayout
from playmart.session import single_row_df, run_concurrently
from playmart.store.journal import Journal
from playmart.store.runs import Run

logger = logging.getLogger(__name__)

# Table audit verdicts, from most to least severe.
UNFINISHED = "unfinished"
WRONG_COLUMNS = "wrong_columns"
WRONG_COUNT = "wrong_count"
OK = "ok"


@dataclass(frozen=True)
class TableAudit:
    """A table's expected row count, the actual count in its files, and the audit ``verdict``."""

    table_name: str
    built_rows: int | None
    stored_rows: int | None
    verdict: str


def _column_types(schema: StructType, table: TableLayout) -> dict[str, str | None]:
    """Map column names to types. Partition columns map to None, as directory names are untyped."""
    return {
        field.name: (
            None if field.name in table.partition_by else field.dataType.simpleString()
        )
        for field in schema
    }


def _read_schema_and_count(run: Run, table: TableLayout) -> tuple[StructType, int]:
    """Return the table's merged schema and total row count, read from the Parquet footers."""
    try:
        df = run.spark.read.option("mergeSchema", "true").parquet(run.path(table))
    except AnalysisException as exc:
        # An empty partitioned table has no data files.
        if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return table.schema, 0
    return df.schema, df.count()


def audit_table(run: Run, table: TableLayout) -> TableAudit:
    """Check the table's files against its declared schema and the row count observed on write."""
    expected_count = run.built_rows(table)
    if expected_count is None or not run.has(table):
        return TableAudit(table.name, expected_count, None, UNFINISHED)
    schema, actual_count = _read_schema_and_count(run, table)
    if _column_types(schema, table) != _column_types(table.schema, table):
        return TableAudit(table.name, expected_count, actual_count, WRONG_COLUMNS)
    return TableAudit(
        table.name,
        expected_count,
        actual_count,
        OK if actual_count == expected_count else WRONG_COUNT,
    )


def audit_run(run: Run) -> list[TableAudit]:
    """Audit all five tables concurrently."""
    return run_concurrently(
        run.spark, [partial(audit_table, run, table) for table in STAR_LAYOUTS]
    )


def _decisions_folder(spark: SparkSession, root: str) -> Folder:
    return Folder(spark, join_path(root, "_published"))


def publish(run: Run) -> list[TableAudit]:
    """Audit ``run``, and publish it if all five tables pass.

    The latest audit takes precedence, so a failed audit unpublishes a previously published run.
    """
    writes, audits = run.writes(), audit_run(run)
    failures = {
        audit.table_name: audit.verdict for audit in audits if audit.verdict != OK
    }
    Journal(_decisions_folder(run.spark, run.root) / run.run_id).add(
        {"faults": failures, "writes": writes}
    )
    if failures:
        logger.warning("run %s is not published: %s", run.run_id, failures)
    return audits


def get_served_run(spark: SparkSession, root: str) -> Run | None:
    """Return the published run with the highest id, or None if there is none.

    If a table is rewritten after the audit, its run is not served until it passes a new audit.
    """
    decisions_dir = _decisions_folder(spark, root)
    for run_id in reversed(decisions_dir.names()):
        run = Run(spark, root, run_id)
        if Journal(decisions_dir / run_id).last() == {
            "faults": {},
            "writes": run.writes(),
        }:
            return run
    return None


def build_audit_report(run: Run, audits: Sequence[TableAudit]) -> DataFrame:
    """Return ``audits`` as a DataFrame, with the current ``served_run_id`` for the run's root."""
    served_run = get_served_run(run.spark, run.root)
    column_types = dict(
        table_name="string", built_rows="long", stored_rows="long", verdict="string"
    )
    return single_row_df(run.spark).select(
        inline(struct_array(map(astuple, audits), **column_types)),
        lit(served_run and served_run.run_id).cast("string").alias("served_run_id"),
    )
