"""Reference SQL definitions of the queries, in DuckDB's dialect, used to verify results in tests.

A definition omits ``songplay_id`` when that column's values are arbitrary.
"""

from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def with_shared_ctes(statement: str) -> str:
    """Wrap ``statement`` so it can reference ``plays``, ``facts`` and the other shared CTEs."""
    return f"{(_SQL_FOLDER / 'shared_tables.sql').read_text()}SELECT * FROM (\n{statement})"


def load_sql_definition(name: str) -> str:
    """Load ``sql/<name>.sql`` as a self-contained statement over the input tables."""
    return with_shared_ctes((_SQL_FOLDER / f"{name}.sql").read_text())
