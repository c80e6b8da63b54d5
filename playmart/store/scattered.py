"""Read and write heavily partitioned tables on a mounted disk using Arrow.

Without its native library, Hadoop spawns a process for each local file and directory it creates.
The files and directory names used here match Spark's writer, so the two are interoperable.
"""

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from playmart import small_files
from playmart.schemas import STRING, TableLayout, schema_of, select_fields
from playmart.session import distribute_library

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_PARQUET_WRITE_OPTIONS = {
    "use_dictionary": False,
    "store_schema": False,
    "write_page_checksum": True,
}
# Parquet I/O takes about a dozen calls per file. Files up to this size are buffered into one call.
_SMALL_FILE_BYTES = 32 << 10


def _format_partition_dir(column: str, value: object) -> str:
    text = _NULL_PARTITION if value is None else str(value)
    return (
        f"{column}={_ESCAPE_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', text)}"
    )


def _parse_partition_values(path: str) -> dict[str, str | None]:
    """Parse the Hive-style partition values from the directories in a file's ``path``."""
    segments = (name.partition("=") for name in path.split("/")[:-1])
    return {
        column: None if text == _NULL_PARTITION else unquote(text)
        for column, _, text in segments
    }


def _get_data_columns(layout: TableLayout) -> list[str]:
    return [name for name in layout.schema.names if name not in layout.partition_by]


def _open_output_stream(path: str) -> pa.NativeFile:
    return pa.BufferedOutputStream(pa.OSFile(path, "wb"), _SMALL_FILE_BYTES)


def _open(path: str) -> pa.NativeFile:
    file = pa.OSFile(path)
    if file.size() > _SMALL_FILE_BYTES:
        return file
    with file:
        return pa.BufferReader(file.read_buffer(file.size()))


def write_partition_files(sorted_df: DataFrame, layout: TableLayout, root: str) -> int:
    """Write one file per task and group of consecutive rows with the same partition values.

    Each file is written under a temporary name and renamed once complete, and a retried task
    overwrites its own files. Returns the number of rows written.
    """
    partition_columns = layout.partition_by
    data_columns = _get_data_columns(layout)
    job_id = uuid.uuid4().hex
    arrow_schema = to_arrow_schema(select_fields(layout.schema, *data_columns))

    def split_by_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            data = batch.select(data_columns).cast(arrow_schema)
            offset = 0
            for values, group in groupby(
                zip(*(batch[column].to_pylist() for column in partition_columns))
            ):
                length = sum(1 for _ in group)
                yield values, data.slice(offset, length)
                offset += length

    def write_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context, row_count = TaskContext.get(), 0
        for file_index, (values, chunks) in enumerate(
            groupby(split_by_partition(batches), itemgetter(0))
        ):
            partition_dir = os.path.join(
                root, *map(_format_partition_dir, partition_columns, values)
            )
            file_name = f"part-{context.partitionId():05}-{job_id}.c{file_index:03}.snappy.parquet"
            temp_path = f"{partition_dir}/.{file_name}.{context.taskAttemptId()}"
            os.makedirs(partition_dir, exist_ok=True)
            with _open_output_stream(temp_path) as sink, pq.ParquetWriter(
                sink, arrow_schema, **_PARQUET_WRITE_OPTIONS
            ) as writer:
                for _, chunk in chunks:
                    writer.write_batch(chunk)
                    row_count += chunk.num_rows
            os.replace(temp_path, f"{partition_dir}/{file_name}")
        yield pa.record_batch({"rows": [row_count]})

    distribute_library(sorted_df.sparkSession)
    return sum(
        result.rows
        for result in sorted_df.mapInArrow(write_batches, "rows long").collect()
    )


def is_fully_partitioned(layout: TableLayout, root: str) -> bool:
    """Return True if each partition column has a directory level, unlike in a compacted table."""
    path = f"{root}/"
    for column in layout.partition_by:
        path = next(small_files.children(path), "") if os.path.isdir(path) else ""
        if not (path.endswith("/") and path.split("/")[-2].startswith(f"{column}=")):
            return False
    return True


def read_partition_files(
    spark: SparkSession, layout: TableLayout, root: str
) -> DataFrame:
    """Read all files under ``root``, both listing and opening them on the executors."""
    partition_columns = layout.partition_by
    data_columns = _get_data_columns(layout)
    data_schema = select_fields(layout.schema, *data_columns)
    arrow_schema = to_arrow_schema(data_schema)

    def conform_to_schema(chunk: pa.Table) -> pa.Table:
        """Drop extra columns and fill missing ones with nulls, as Spark's reader does."""
        if chunk.schema == arrow_schema:
            return chunk
        file_columns = chunk.column_names
        nulls = pa.nulls(chunk.num_rows)
        return pa.table(
            {c: chunk[c] if c in file_columns else nulls for c in data_columns}
        ).cast(arrow_schema)

    def concat_chunks(chunks: list[tuple[dict, pa.Table]]) -> list[pa.RecordBatch]:
        table = pa.concat_tables([chunk for _, chunk in chunks]).combine_chunks()
        row_partitions = [
            values for values, chunk in chunks for _ in range(chunk.num_rows)
        ]
        for column in partition_columns:
            table = table.append_column(
                column,
                pa.array(
                    [partition.get(column) for partition in row_partitions], pa.string()
                ),
            )
        return table.to_batches()

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, buffered_bytes = [], 0
        for path in small_files.iter_files(batches):
            values = _parse_partition_values(path.removeprefix(root))
            with _open(path) as source:
                parquet_file = pq.ParquetFile(source, pre_buffer=False)
                for row_group in range(parquet_file.num_row_groups):
                    chunk = conform_to_schema(
                        parquet_file.read_row_group(row_group, use_threads=False)
                    )
                    chunks.append((values, chunk))
                    buffered_bytes += chunk.get_total_buffer_size()
                    if (
                        len(chunks) >= small_files.BATCH_FILES
                        or buffered_bytes >= small_files.BATCH_BYTES
                    ):
                        yield from concat_chunks(chunks)
                        chunks, buffered_bytes = [], 0
        if chunks:
            yield from concat_chunks(chunks)

    raw_schema = schema_of(data_schema, **dict.fromkeys(partition_columns, STRING))
    df = small_files.distribute_paths(spark, root).mapInArrow(read_files, raw_schema)
    return df.select(*(col(field.name).cast(field.dataType) for field in layout.schema))
