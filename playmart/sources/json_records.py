"""Parse raw JSON text into typed records and classify parse errors.

Files, streams and archived text all use these functions, so corrupt records are detected
consistently. The parsers take a DataFrame with a ``raw_json`` column and keep its other columns.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    coalesce,
    col,
    collect_set,
    concat,
    create_map,
    explode,
    expr,
    forall,
    from_json,
    inline,
    isnull,
    json_array_length,
    json_object_keys,
    lit,
    map_from_arrays,
    nullif,
    posexplode_outer,
    schema_of_variant,
    size,
    when,
)
from pyspark.sql.types import DataType, MapType, VariantType

from playmart.functions import json_text
from playmart.functions.predicates import all_not_null
from playmart.functions.text import is_blank
from playmart.schemas import (
    BOOLEAN,
    CATALOG_SCHEMA,
    EVENT_JSON_NAMES,
    EVENT_SCHEMA,
    STRING,
    schema_of,
)

# Parse error categories, reported in the ``fault`` column.
BLANK = "blank"
MALFORMED = "malformed"
WRONG_TYPE = "wrong_type"
# Other reasons a value can be missing from the parsed record.
UNDECLARED = "undeclared"
OVERRIDDEN = "overridden"

# JSON value types with no corresponding Spark type name.
EMPTY_STRING = "empty string"
OVERSIZED_INTEGER = "oversized integer"

# Data types of the declared fields, keyed by JSON field name.
CATALOG_FIELDS = {field.name: field.dataType for field in CATALOG_SCHEMA}
EVENT_FIELDS = {
    EVENT_JSON_NAMES.get(field.name, field.name): field.dataType
    for field in EVENT_SCHEMA
}

_SERIALIZED_DOUBLE_PATTERN = r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?$"
# How the parser serializes -0 and numbers that overflow a double.
_SERIALIZED_DOUBLE_EXTREMES = ("0", '"Infinity"', '"-Infinity"')
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}


def _parse_with_envelope(**record: DataType) -> Column:
    """Parse ``raw_json`` wrapped in the envelope ``{"record": <raw_json>, "_closed": true}``.

    Spark's parser normally ignores anything after the first JSON value. With the envelope,
    ``_closed`` is reached only if the input is exactly one value.
    """
    envelope = concat(lit('{"record":'), "raw_json", lit(',"_closed":true}'))
    return from_json(
        envelope,
        schema_of(**record, _closed=BOOLEAN, _error=STRING),
        _STRICT_JSON_OPTIONS,
    )


def _has_no_trailing_members() -> Column:
    """Return false for input such as ``{...},"key":1``, which adds members to the envelope.

    Such input never parses as a single array element. The extra parse runs only on rows where a
    comma could follow the first value.
    """
    needs_check = ~col("raw_json").startswith("{") | col("raw_json").rlike(r"\}\s*,")
    element_count = json_array_length(concat(lit("["), "raw_json", lit("]")))
    return ~needs_check | element_count.eqNullSafe(1)


def _with_parsed_record(raw_df: DataFrame, record_type: DataType) -> DataFrame:
    """Add ``record`` (null unless the input is one JSON object) and ``fault`` (null if valid)."""
    # Only the few rows with an error are parsed again, as a syntax-only check.
    is_object = (
        all_not_null("record", "_closed")
        & col("_whole")
        & (isnull("_error") | _parse_with_envelope()["_error"].isNull())
    )
    fault = (
        when(is_object, when(all_not_null("_error"), WRONG_TYPE))
        .when(is_blank("raw_json"), BLANK)
        .otherwise(MALFORMED)
    )
    # The single-row generator blocks predicate pushdown, which would make each downstream filter
    # parse the JSON again.
    parsed = _parse_with_envelope(record=record_type)
    checked_df = raw_df.withColumn("_whole", _has_no_trailing_members())
    return checked_df.select("*", inline(array(parsed))).select(
        *raw_df.columns,
        when(is_object, col("record")).alias("record"),
        fault.alias("fault"),
    )


def _extract_field(json_name: str, data_type: DataType) -> Column:
    """Extract a field from ``record``, preserving the original text in string fields.

    The parser reserializes non-string values in a string field: 1.50 becomes 1.5, and objects lose
    their whitespace. The few values that may be affected are read from ``raw_json`` instead.
    """
    field_path = f"record.{json_name}"
    if data_type != STRING:
        return col(field_path)
    may_be_reserialized = f"""startswith({field_path}, '{{') OR startswith({field_path}, '[')
        OR {field_path} IN {_SERIALIZED_DOUBLE_EXTREMES}
        OR octet_length({field_path}) < 32 AND contains({field_path}, '.')
            AND {field_path} RLIKE r'{_SERIALIZED_DOUBLE_PATTERN}'"""
    raw_value = json_text.raw_value_sql("raw_json", json_name)
    restored_value = f"filter(array({raw_value}, {field_path}), text -> text <> '')[0]"
    return expr(f"IF({may_be_reserialized}, {restored_value}, {field_path})")


def _parse_fields(
    raw_df: DataFrame, column_names: Sequence[str], fields: Mapping[str, DataType]
) -> DataFrame:
    columns = [
        _extract_field(*field).alias(name)
        for name, field in zip(column_names, fields.items())
    ]
    return _with_parsed_record(raw_df, schema_of(**fields)).select(
        *raw_df.columns, *columns, "fault"
    )


def parse_catalog(raw_df: DataFrame) -> DataFrame:
    """Add the catalog columns and ``fault``: ``blank``, ``malformed``, ``wrong_type`` or null.

    A value of the wrong type becomes null without affecting other fields. Unknown fields are
    ignored.
    """
    return _parse_fields(raw_df, CATALOG_SCHEMA.names, CATALOG_FIELDS)


def parse_events(raw_df: DataFrame) -> DataFrame:
    """Add the snake_case event columns and ``fault``, as described in ``parse_catalog``."""
    return _parse_fields(raw_df, EVENT_SCHEMA.names, EVENT_FIELDS)


def extract_rescued_values(
    raw_df: DataFrame, fields: Mapping[str, DataType]
) -> DataFrame:
    """Return one row per value that is dropped when parsing with the declared ``fields``.

    Each row has the decoded ``field``, the original ``json_text`` and the ``reason``: the field is
    ``undeclared``, is ``overridden`` by a later duplicate key, or has the ``wrong_type``. Null
    values are excluded. These rows allow a column to be backfilled without the raw files.
    """
    field = col("member.field")
    members = col("members")
    is_parsed = map_from_arrays(
        lit(list(fields)), array(*(col("record")[name].isNotNull() for name in fields))
    )
    later_fields = F.slice(members["field"], col("place") + 2, size(members))
    reason = (
        when(~field.isin(list(fields)), UNDECLARED)
        .when(array_contains(later_fields, field), OVERRIDDEN)
        .when(~is_parsed[field], WRONG_TYPE)
    )
    # Scan only the few records that may have dropped values.
    keys = json_object_keys("raw_json")
    has_extra_keys = size(keys) > size(array_intersect(keys, lit(list(fields))))
    return (
        _with_parsed_record(raw_df, schema_of(**fields))
        .filter(all_not_null("record") & (all_not_null("fault") | has_extra_keys))
        .withColumn("members", expr(json_text.members("raw_json")))
        .select("*", posexplode_outer(members).alias("place", "member"))
        .select(*raw_df.columns, "member.*", reason.alias("reason"))
        .filter(all_not_null("reason") & (col("json_text") != "null"))
    )


def _infer_json_type(value: Column) -> Column:
    variant_type = schema_of_variant(value)
    string_type = when(value.cast("string") == "", EMPTY_STRING).otherwise("string")
    is_decimal = variant_type.startswith("DECIMAL")
    return (
        when(variant_type == "STRING", string_type)
        .when(variant_type == "BIGINT", "bigint")
        .when(is_decimal & variant_type.rlike(r"\((19|[23].),0\)"), OVERSIZED_INTEGER)
        .when(is_decimal | (variant_type == "DOUBLE"), "double")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("OBJECT"), "struct")
        .when(variant_type.startswith("ARRAY"), "array")
    )


def extract_field_types(raw_df: DataFrame) -> DataFrame:
    """Return one row per top-level ``field`` of each record, with the ``type`` of its value.

    Null values have a null ``type``. Input that is not a single JSON object is reported as a null
    in the ``_corrupt_record`` field.
    """
    parsed_df = _with_parsed_record(
        raw_df.filter(~is_blank("raw_json")), MapType(STRING, VariantType())
    )
    corrupt_placeholder = create_map(lit("_corrupt_record"), lit(None).cast("variant"))
    entries = explode(coalesce("record", corrupt_placeholder)).alias("field", "value")
    return parsed_df.select(*raw_df.columns, entries).select(
        *raw_df.columns, "field", _infer_json_type(col("value")).alias("type")
    )


def infer_field_types(raw_df: DataFrame) -> DataFrame:
    """Infer a ``data_type`` for each ``field`` that can represent all of its values.

    Nulls and empty strings are compatible with any type.
    """
    types = col("types")
    all_numeric = forall(
        types, lambda type_name: type_name.isin("bigint", OVERSIZED_INTEGER, "double")
    )
    data_type = (
        when(array_contains(types, "double") & all_numeric, "double")
        .when((size(types) == 1) & ~array_contains(types, OVERSIZED_INTEGER), types[0])
        .otherwise("string")
    )
    return (
        extract_field_types(raw_df)
        .select("field", "type")
        .distinct()
        .groupBy("field")
        .agg(collect_set(nullif("type", lit(EMPTY_STRING))).alias("types"))
        .select("field", data_type.alias("data_type"))
    )
