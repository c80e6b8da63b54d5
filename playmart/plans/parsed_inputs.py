"""Parse a run's JSON inputs once and cache them as tables that survive an application restart."""

import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from playmart.folders import Folder
from playmart.operators import facts
from playmart.schemas import CATALOG_SCHEMA, EVENT_SCHEMA, TableLayout, select_fields
from playmart.session import run_once
from playmart.sources.json_files import OnCorrupt, read_catalog, read_log
from playmart.store.parquet import is_write_complete, read_table, write_table
from playmart.store.runs import Run, generate_run_id

logger = logging.getLogger(__name__)

_RECORD_COLUMNS = [name for name in CATALOG_SCHEMA.names if name != "num_songs"]
_CATALOG = TableLayout("catalog", select_fields(CATALOG_SCHEMA, *_RECORD_COLUMNS))
_PLAYS = TableLayout("log", select_fields(EVENT_SCHEMA, *facts.STAR_PLAY_COLUMNS))

Source = Callable[[], DataFrame]


def parsed_catalog(
    spark: SparkSession, path: str, on_corrupt: OnCorrupt = "keep"
) -> DataFrame:
    """Read the catalog columns the star schema needs, rebalancing the many tiny input partitions."""
    return (
        read_catalog(spark, path, on_corrupt).select(*_RECORD_COLUMNS).hint("rebalance")
    )


def parsed_plays(
    spark: SparkSession, path: str, on_corrupt: OnCorrupt = "keep"
) -> DataFrame:
    """Read the plays from the log, with only the columns the star schema needs."""
    return facts.plays(read_log(spark, path, on_corrupt)).select(
        *facts.STAR_PLAY_COLUMNS
    )


class ParsedInputCache:
    """Lazy sources that parse their files into ``folder`` on first call, unless already cached.

    The cache key is derived from the path and the corrupt record mode, so a table is never reused
    for a different input. ``parsed`` lists the inputs that were cache misses.
    """

    def __init__(self, folder: Folder, on_corrupt: OnCorrupt):
        self.folder = folder
        self.on_corrupt = on_corrupt
        self.parsed: list[str] = []

    def _source(
        self, layout: TableLayout, parse: Callable[..., DataFrame], path: str
    ) -> Source:
        spark = self.folder.spark
        cache_key = sha256(f"{self.on_corrupt} {path}".encode()).hexdigest()[:16]
        prefix = f"{layout.name}-{cache_key}-"

        def read_or_parse() -> DataFrame:
            for name in self.folder.names():
                if name.startswith(prefix) and is_write_complete(
                    spark, (self.folder / name).path
                ):
                    return read_table(spark, layout, (self.folder / name).path)
            table_path = (self.folder / f"{prefix}{uuid.uuid4().hex}").path
            write_table(parse(spark, path, self.on_corrupt), layout, table_path)
            self.parsed.append(layout.name)
            return read_table(spark, layout, table_path)

        return run_once(read_or_parse)

    def catalog(self, path: str) -> Source:
        return self._source(_CATALOG, parsed_catalog, path)

    def plays(self, path: str) -> Source:
        return self._source(_PLAYS, parsed_plays, path)


@contextmanager
def parsed_inputs(
    run: Run, on_corrupt: OnCorrupt, resume: bool = False
) -> Iterator[ParsedInputCache]:
    """Yield an input cache in a new directory under the run's root, which is removed on success.

    With ``resume``, the last interrupted attempt's directory is reused instead, and is not removed.
    """
    root = Folder(run.spark, run.root)
    prefix = f"_parsed_{run.run_id}~"
    previous_attempts = (
        [name for name in root.names() if name.startswith(prefix)] if resume else []
    )
    if previous_attempts:
        yield ParsedInputCache(root / previous_attempts[-1], on_corrupt)
        logger.info(
            "the parsed inputs at %s are no longer needed",
            (root / previous_attempts[-1]).path,
        )
    else:
        with root.workspace(prefix + generate_run_id()) as folder:
            yield ParsedInputCache(folder, on_corrupt)
