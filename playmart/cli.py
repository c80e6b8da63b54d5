"""Command-line interface. See ``python -m playmart --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import timezone
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

import playmart
from playmart.operators.star import REPORT_COLUMNS, REPORT_ROWS, row_counts
from playmart.plans import publishing
from playmart.plans.compaction import compact_songs
from playmart.plans.erasure import erase_listeners
from playmart.plans.parsed_inputs import parsed_catalog
from playmart.plans.rebuild import LostRows, rebuild
from playmart.queries import (
    audience,
    estimates,
    music,
    quality,
    reports,
    storage,
    tables,
    updates,
)
from playmart.session import materialize, session_builder
from playmart.sources.json_files import OnCorrupt, stream_log
from playmart.store.appended import DamagedTable
from playmart.store.runs import Run, list_completed_runs
from playmart.streaming.activity import ActivityLoadJob, open_activity_tables


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the predefined queries, keyed by name."""
    return {
        name: function
        for module in (
            tables,
            reports,
            storage,
            updates,
            quality,
            music,
            audience,
            estimates,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _resolve_stored_run(options: argparse.Namespace) -> Run:
    if options.run_id:
        return Run(_get_spark_session(), options.root, options.run_id)
    runs = list_completed_runs(_get_spark_session(), options.root)
    if not runs:
        raise SystemExit(f"no finished run under {options.root}")
    return runs[-1]


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=60)


def _rebuild(options: argparse.Namespace) -> None:
    """Rebuild all five tables from the JSON files, then print row counts and the earliest plays."""
    if options.resume and not options.run_id:
        raise SystemExit("--resume needs the --run-id of the rebuild that stopped")
    result = rebuild(
        _get_spark_session(),
        options.catalog,
        options.log,
        options.root,
        run_id=options.run_id,
        resume=options.resume,
        on_corrupt=options.on_corrupt,
        compact=options.compact,
    )
    print(f"run {result.run.run_id}")
    for name, count in result.row_counts.items():
        print(f"{name}: {count} rows")
    print(*REPORT_COLUMNS, sep="\t")
    for row in result.report:
        # Spark returns collected timestamps in the host's time zone.
        utc_row = row.asDict() | {"start_time": row.start_time.astimezone(timezone.utc)}
        print(*utc_row.values(), sep="\t")


def _stream(options: argparse.Namespace) -> None:
    """Incrementally load songplays, users and time from log files as they arrive."""
    spark = _get_spark_session()
    catalog = materialize(parsed_catalog(spark, options.catalog, options.on_corrupt))
    events = stream_log(spark, options.log, options.on_corrupt)
    ActivityLoadJob(spark, options.root, catalog).start(
        events, options.every
    ).awaitTermination()


def _merge(options: argparse.Namespace) -> None:
    """Compact a stopped stream's tables to one folder per partition and list superseded folders."""
    for table in open_activity_tables(_get_spark_session(), options.root):
        print(f"{table.layout.name}: {table.merge(most_folders=1)} rows rewritten")
        for folder in table.superseded_folders():
            print(f"superseded: {folder}")


def _erase(options: argparse.Namespace) -> None:
    """Erase listeners from a stopped stream's tables and list the folders to expire."""
    activity_tables = open_activity_tables(_get_spark_session(), options.root)
    if not any(table.load_count() for table in activity_tables):
        raise SystemExit(f"no loaded tables under {options.root}")
    requests = _get_spark_session().read.parquet(options.requests)
    for name, partitions, folders_to_expire in erase_listeners(
        activity_tables, requests
    ):
        removed_counts = [
            partition.removed for partition in partitions if partition.removed
        ]
        print(
            f"{name}: {sum(removed_counts)} rows removed from {len(removed_counts)} partitions"
        )
        for folder in folders_to_expire:
            print(f"to expire: {folder}")


def _runs(options: argparse.Namespace) -> None:
    """List completed runs with their row counts."""
    for run in list_completed_runs(_get_spark_session(), options.root):
        print(
            run.run_id,
            *(f"{name}={count}" for name, count in row_counts(run.star()).collect()),
        )


def _compact(options: argparse.Namespace) -> None:
    """Compact the small files in a run's songs table."""
    print(f"the old files are now at {compact_songs(_resolve_stored_run(options))}")


def _publish(options: argparse.Namespace) -> None:
    """Audit a run's stored files and publish the run if all five tables pass."""
    run = _resolve_stored_run(options)
    audits = publishing.publish(run)
    publishing.build_audit_report(run, audits).show(truncate=False)
    if any(audit.verdict != publishing.OK for audit in audits):
        raise SystemExit(f"run {run.run_id} failed its audit")


def _sql(options: argparse.Namespace) -> None:
    """Run SQL against the songs, artists, users, time and songplays tables of a stored run."""
    if not options.published:
        run = _resolve_stored_run(options)
    elif options.run_id:
        raise SystemExit("--published chooses the run itself; leave out --run-id")
    elif not (run := publishing.get_served_run(_get_spark_session(), options.root)):
        raise SystemExit(f"no published run under {options.root}")
    _write_or_show(run.star().sql(options.statement), options)


def _queries(_: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in get_named_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _query(options: argparse.Namespace) -> None:
    """Run a predefined query against a folder of input tables."""
    _write_or_show(
        get_named_queries()[options.name](_get_spark_session(), options.data), options
    )


def _add_root_args(parser: argparse.ArgumentParser, with_run: bool = True) -> None:
    parser.add_argument("--root", required=True, help="folder of the stored tables")
    if with_run:
        parser.add_argument(
            "--run-id", help="default: a new run for rebuild, else the last one"
        )


def _add_input_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--catalog", required=True, help="folder or pattern of the catalog's JSON"
    )
    parser.add_argument(
        "--log", required=True, help="folder or pattern of the log's JSON"
    )
    parser.add_argument("--on-corrupt", choices=get_args(OnCorrupt), default="keep")


def _add_result_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new folder for the result, instead of showing it"
    )
    parser.add_argument("--rows", type=int, default=REPORT_ROWS, help="rows to show")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playmart", description=playmart.__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        return subparser

    command = add_command("rebuild", _rebuild)
    _add_input_args(command)
    _add_root_args(command)
    command.add_argument(
        "--resume", action="store_true", help="keep the run's finished tables"
    )
    command.add_argument(
        "--compact", action="store_true", help="partition songs by year alone"
    )

    command = add_command("stream", _stream)
    _add_input_args(command)
    _add_root_args(command, with_run=False)
    command.add_argument("--every", help='such as "1 hour"; default: catch up and stop')

    command = add_command("erase", _erase)
    command.add_argument(
        "--requests", required=True, help="Parquet table with a column user_id"
    )
    _add_root_args(command, with_run=False)

    _add_root_args(add_command("merge", _merge), with_run=False)
    _add_root_args(add_command("runs", _runs), with_run=False)
    _add_root_args(add_command("compact", _compact))
    _add_root_args(add_command("publish", _publish))

    command = add_command("sql", _sql)
    command.add_argument("statement")
    command.add_argument(
        "--published", action="store_true", help="use the newest published run"
    )
    _add_root_args(command)
    _add_result_args(command)

    add_command("queries", _queries)

    command = add_command("query", _query)
    command.add_argument("name", choices=get_named_queries(), metavar="name")
    command.add_argument("--data", required=True, help="folder of the input tables")
    _add_result_args(command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    try:
        options.action(options)
    except (AnalysisException, DamagedTable, FileNotFoundError, LostRows) as exc:
        raise SystemExit(f"playmart: {exc}") from exc
