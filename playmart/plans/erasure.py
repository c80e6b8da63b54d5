"""Apply listeners' erasure requests to incrementally loaded tables.

Readers stop seeing a listener's rows as soon as the table has been processed. The library never
deletes stored data, so an erasure is complete only once the directories it returns are expired.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from playmart.functions.predicates import is_listener
from playmart.session import Scratch, run_concurrently
from playmart.store.appended import AppendTable, DeleteStats


class ErasureResult(NamedTuple):
    """Per-partition delete statistics for one ``table``, and the directories ``to_expire``."""

    table: str
    partitions: list[DeleteStats]
    to_expire: list[str]


def _erase_from_table(table: AppendTable, listeners: DataFrame) -> ErasureResult:
    return ErasureResult(
        table.layout.name, table.remove(listeners, "user_id"), table.stale_folders()
    )


def erase_listeners(
    tables: Sequence[AppendTable], requests_df: DataFrame
) -> list[ErasureResult]:
    """Remove every row whose ``user_id`` is in ``requests_df``. Must not run during a load.

    Null and empty ids are ignored, and tables without ``user_id`` are skipped. Remaining rows
    keep their ids, and unaffected partitions are not rewritten. The operation is idempotent:
    rerunning it completes an interrupted erasure and otherwise rewrites nothing.
    """
    tables_with_user_id = [
        table for table in tables if "user_id" in table.layout.schema.names
    ]
    with Scratch(requests_df.sparkSession) as scratch:
        # Snapshot the ids so that every table erases the same listeners even if new requests arrive.
        listeners = scratch.store(
            requests_df.filter(is_listener()).select("user_id").distinct()
        )
        erasure_jobs = [
            partial(_erase_from_table, table, listeners)
            for table in tables_with_user_id
        ]
        return run_concurrently(requests_df.sparkSession, erasure_jobs)
