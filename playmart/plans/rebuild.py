"""Full rebuilds: build and write a run's tables from the catalog and the log."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from playmart.operators import dimensions, facts, star
from playmart.plans.parsed_inputs import Source, parsed_inputs
from playmart.schemas import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAR_LAYOUTS,
    TIME,
    USERS,
    TableLayout,
)
from playmart.session import run_concurrently
from playmart.sources.json_files import OnCorrupt
from playmart.store.runs import Run, generate_run_id

logger = logging.getLogger(__name__)

_CATALOG_TABLES = (SONGS, ARTISTS)
_LOG_TABLES = (USERS, TIME, SONGPLAYS)


class LostRows(RuntimeError):
    """Raised when a stored table's row count differs from the number of rows written to it."""


@dataclass(frozen=True)
class RebuildResult:
    """The stored star schema, its five row counts and the report of the earliest plays.

    ``parsed`` lists the inputs that this attempt parsed, and ``written`` the tables that it wrote.
    """

    run: Run
    stored: star.Star
    parsed: list[str]
    written: list[str]
    row_counts: dict[str, int]
    report: list[Row]


def _store(
    run: Run, tables: Sequence[TableLayout], plays: Source | None, catalog: Source
) -> list[str]:
    """Build and write ``tables`` concurrently, each as soon as its own sources are ready."""
    builders = {
        SONGS.name: lambda: dimensions.songs(catalog()),
        ARTISTS.name: lambda: dimensions.artists(catalog()),
        USERS.name: lambda: dimensions.users(plays()),
        TIME.name: lambda: dimensions.time(plays()),
        SONGPLAYS.name: lambda: facts.songplays(plays(), catalog()),
    }

    def build_and_write(table: TableLayout) -> None:
        run.write(table, builders[table.name]())
        logger.info("stored %s", run.path(table))

    run_concurrently(run.spark, [partial(build_and_write, table) for table in tables])
    return [table.name for table in tables]


def _get_pending_tables(run: Run, resume: bool) -> list[TableLayout]:
    def is_complete(table: TableLayout) -> bool:
        return run.has(table) and run.built_rows(table) is not None

    return [table for table in STAR_LAYOUTS if not (resume and is_complete(table))]


def write_star(
    run: Run, plays: DataFrame, catalog: DataFrame, resume: bool = False
) -> list[str]:
    """Write all five tables, and return the names of those written.

    With ``resume``, tables completed by an earlier attempt are skipped, so the input must not
    have changed since that attempt.
    """
    return _store(run, _get_pending_tables(run, resume), lambda: plays, lambda: catalog)


def load_catalog_files(
    run: Run, catalog_path: str, on_corrupt: OnCorrupt = "keep"
) -> None:
    """Run the catalog job: write ``songs`` and ``artists`` from the JSON catalog."""
    with parsed_inputs(run, on_corrupt) as inputs:
        _store(run, _CATALOG_TABLES, None, inputs.catalog(catalog_path))


def load_log_files(
    run: Run, log_path: str, catalog_path: str, on_corrupt: OnCorrupt = "keep"
) -> None:
    """Run the activity job: write ``users``, ``time`` and ``songplays`` from the JSON files."""
    with parsed_inputs(run, on_corrupt) as inputs:
        _store(run, _LOG_TABLES, inputs.plays(log_path), inputs.catalog(catalog_path))


def _verify_row_counts(run: Run, actual_counts: dict[str, int]) -> None:
    """Raise if stored and written row counts differ, marking those tables for rewrite on resume."""
    expected_counts = {table.name: run.built_rows(table) for table in STAR_LAYOUTS}
    if mismatched_tables := [
        table
        for table in STAR_LAYOUTS
        if actual_counts[table.name] != expected_counts[table.name]
    ]:
        for table in mismatched_tables:
            run.note_built(table, None)
        raise LostRows(
            f"run {run.run_id} wrote {expected_counts}, but its files hold {actual_counts}"
        )


def rebuild(
    spark: SparkSession,
    catalog_path: str,
    log_path: str,
    output_root: str,
    run_id: str | None = None,
    resume: bool = False,
    on_corrupt: OnCorrupt = "keep",
    compact: bool = False,
) -> RebuildResult:
    """Build the full star schema from the JSON files under one run id, by default the start time.

    Each input is parsed once and cached as a table under the root. To continue an interrupted
    rebuild, pass its ``run_id`` and ``resume``: it then builds from the cached tables, so it does
    not parse them again and ignores files that have arrived since. The counts and the report come
    from the stored files, and ``LostRows`` is raised if a count differs from the one
    observed on write. For a large catalog, pass ``compact`` to avoid partitioning songs by artist.
    """
    run = Run(spark, output_root, run_id or generate_run_id(), compact)
    with parsed_inputs(run, on_corrupt, resume) as inputs:
        sources = inputs.plays(log_path), inputs.catalog(catalog_path)
        written_tables = _store(run, _get_pending_tables(run, resume), *sources)
        # Opening the many small files dominates the cost of reading songs, so do it only once.
        stored_star = run.star(gather=not compact)
        queries = [
            star.row_counts(stored_star).collect,
            lambda: star.report(stored_star).collect(),
        ]
        count_rows, report = run_concurrently(spark, queries)
        counts = dict(count_rows)
        _verify_row_counts(run, counts)
    logger.info("run %s holds %s", run.run_id, counts)
    return RebuildResult(
        run, stored_star, sorted(inputs.parsed), written_tables, counts, report
    )
