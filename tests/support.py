"""Test helpers for building small DataFrames and comparing results."""

import math
from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.folders import Folder
from playmart.schemas import CATALOG_SCHEMA, LOG_SCHEMA
from tests.odd_tables import SCHEMAS


def to_epoch_ms(timestamp: str) -> int:
    """Convert an ISO timestamp, interpreted as UTC, to epoch milliseconds."""
    return round(
        datetime.fromisoformat(timestamp).replace(tzinfo=timezone.utc).timestamp()
        * 1000
    )


def make_df(
    spark: SparkSession, schema: StructType | str, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def make_plays_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, LOG_SCHEMA, [{"page": "NextSong"} | row for row in rows])


def make_catalog_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, CATALOG_SCHEMA, rows)


def read_input_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(statement).to_arrow_table()


def _to_naive_utc(table: pa.Table) -> pa.Table:
    """Cast the timestamp columns of ``table`` to timezone-naive UTC."""
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, dtypes)))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    table = _to_naive_utc(result.toArrow() if isinstance(result, DataFrame) else result)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [
            f"{value:.9g}" if isinstance(value, float) else repr(value) for value in row
        ],
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual_table, expected_table = (
        _to_naive_utc(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert list(zip(actual_table.column_names, actual_table.schema.types)) == list(
        zip(expected_table.column_names, expected_table.schema.types)
    )
    assert actual_table.num_rows == expected_table.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual_table), collect_sorted_rows(expected_table)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_unique_ids(songplays: DataFrame) -> None:
    ids = songplays.select("songplay_id").toArrow()["songplay_id"].to_pylist()
    assert None not in ids and len(set(ids)) == len(ids)


def get_data_file_mtimes(folder: str | Path) -> dict[str, int]:
    """Map each Parquet data file under ``folder`` to its modification time in nanoseconds."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(folder).rglob("part-*.parquet")
    }


def write_files(folder: Path, contents: dict[str, str]) -> None:
    for name, text in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text, encoding="utf-8")


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().split("== Initial Plan ==")[0]


def crash_before_commit(path_fragment: str):
    """Return a patch that fails a job just before it commits to a path containing ``path_fragment``."""
    original_publish = Folder.publish

    def publish_or_fail(folder: Folder, *marker: str) -> None:
        if path_fragment in folder.path:
            raise InterruptedError("stopped for the test")
        original_publish(folder, *marker)

    return patch.object(Folder, "publish", publish_or_fail)


def crash_during_marker_write():
    """Return a patch that fails a job after it writes all but the last byte of its next marker."""
    original_write = Folder.write

    def write_partial_and_fail(folder: Folder, name: str, content: bytes) -> None:
        original_write(folder, name, content[:-1])
        raise InterruptedError("stopped for the test")

    return patch.object(Folder, "write", write_partial_and_fail)
