"""Constant lookup tables as column expressions."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def struct_array(rows: Iterable[Sequence], **types: str) -> Column:
    """Convert ``rows`` to a constant array of structs, with field names and types from ``types``.

    The values are sent as a single JSON string, since ``lit`` would make a Py4J call per value.
    """
    fields_ddl = ", ".join(f"{name}: {data_type}" for name, data_type in types.items())
    rows_json = json.dumps([dict(zip(types, row)) for row in rows])
    return from_json(lit(rows_json), f"array<struct<{fields_ddl}>>")
