"""Pipeline run output: the five star schema tables under one root, identified by a run ID."""

import re
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart.folders import Folder, join_path
from playmart.operators.star import Star
from playmart.schemas import COMPACT_SONGS, SONGS, STAR_LAYOUTS, TableLayout
from playmart.store.journal import Journal
from playmart.store.parquet import is_write_complete, read_table, write_table

# Downstream consumers depend on these naming formats.
RUN_ID_FORMAT = "%Y-%m-%d-%H-%M-%S-%f"
TABLE_DIR_TEMPLATE = "{table}_table.parquet_{run_id}"

_RUN_ID_PATTERN = r"[\w.-]+"


def generate_run_id() -> str:
    """Return the current time as a run ID, in UTC so that IDs sort by start time across hosts."""
    return datetime.now(timezone.utc).strftime(RUN_ID_FORMAT)


@dataclass(frozen=True)
class Run:
    """The output tables of one run. Rewriting a table overwrites it for this run only.

    With ``compact``, songs are partitioned by year instead of by year and artist.
    """

    spark: SparkSession
    root: str
    run_id: str
    compact: bool = False

    def __post_init__(self):
        if not re.fullmatch(_RUN_ID_PATTERN, self.run_id):
            raise ValueError(
                f"run id {self.run_id!r} may hold only letters, digits and . _ -"
            )

    def path(self, table: TableLayout) -> str:
        return join_path(
            self.root, TABLE_DIR_TEMPLATE.format(table=table.name, run_id=self.run_id)
        )

    def write(self, table: TableLayout, df: DataFrame) -> None:
        layout = COMPACT_SONGS if self.compact and table == SONGS else table
        self.note_built(
            table, write_table(df, layout, self.path(table), existing="replace").rows
        )

    def _receipts(self, table: TableLayout) -> Journal:
        return Journal(Folder(self.spark, join_path(self.path(table), "_built")))

    def note_built(self, table: TableLayout, row_count: int | None) -> None:
        """Record the table's expected row count, or None if the table must be rewritten."""
        self._receipts(table).add({"rows": row_count, "write": uuid.uuid4().hex})

    def built_rows(self, table: TableLayout) -> int | None:
        """Return the table's expected row count, or None if no valid write is recorded."""
        return self._receipts(table).last().get("rows")

    def writes(self) -> list[str | None]:
        """Return a token for each of the five tables that changes on every write."""
        return [self._receipts(table).last().get("write") for table in STAR_LAYOUTS]

    def has(self, table: TableLayout) -> bool:
        """Return True if the table was written completely."""
        return is_write_complete(self.spark, self.path(table))

    def read(self, table: TableLayout, gather: bool = False) -> DataFrame:
        """Read a table, raising ``FileNotFoundError`` if it is missing or partially written.

        With ``gather``, the result is materialized so that its files are opened only once.
        """
        if not self.has(table):
            raise FileNotFoundError(f"no finished table at {self.path(table)}")
        return read_table(self.spark, table, self.path(table), gather)

    def read_month(self, table: TableLayout, year: int, month: int) -> DataFrame:
        """Read one month of ``time`` or ``songplays``, pruning all other partitions."""
        return self.read(table).filter((col("year") == year) & (col("month") == month))

    def star(self, gather: bool = False) -> Star:
        """Read all five tables. With ``gather``, songs are materialized to avoid reopening files."""
        return Star(
            **{t.name: self.read(t, gather and t.many_folders) for t in STAR_LAYOUTS}
        )


def list_completed_runs(spark: SparkSession, root: str) -> list[Run]:
    """Return the runs under ``root`` whose five tables are all complete, sorted by run ID."""
    pattern = re.compile(
        TABLE_DIR_TEMPLATE.format(table="[a-z]+", run_id=f"({_RUN_ID_PATTERN})")
    )
    matches = filter(None, map(pattern.fullmatch, Folder(spark, root).names()))
    runs = [
        Run(spark, root, run_id) for run_id in sorted({match[1] for match in matches})
    ]
    return [run for run in runs if all(run.has(table) for table in STAR_LAYOUTS)]
