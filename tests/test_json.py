"""Tests for parsing JSON text and reading JSON files. The malformed records are synthetic."""

import json
import random
from collections import Counter
from contextlib import suppress

import pytest
from pyspark.errors import PySparkException

from playmart.functions import json_text
from playmart.queries import quality
from playmart.schemas import STRING
from playmart.sources import json_files
from playmart.sources.json_records import (
    CATALOG_FIELDS,
    EVENT_FIELDS,
    infer_field_types,
    parse_catalog,
    parse_events,
    extract_rescued_values,
)
from tests.support import read_input_rows, collect_sorted_rows, make_df, write_files


def texts(spark, *json_strings):
    return make_df(
        spark, "raw_json string", [{"raw_json": text} for text in json_strings]
    )


def test_text_that_is_not_a_single_object_is_malformed_with_null_fields(spark):
    malformed = [
        '{"title":"cut sho',
        '{"title":"One","year":19',
        '{"title","One"}',
        '{"year":1,"title":"bad \\q escape","song_id":"S"}',
        '{"title":"One",}',
        "{'title':'One'}",
        '{"title":"One","duration":NaN}',
        '{"title":"One"} and more',
        '{"title":"One"}{"title":"Two"}',
        '{"title":"One"}}',
        '{"title":"One"},"x":1',
        '{"title":"One"} , "record":{"title":"Two"}',
        '{"title":"One"},"_closed":true} junk',
        '1,"record":{"title":"Two"}',
        '[{"title":"One"}]',
        "null",
        "12",
        '"One"',
        "upstream timed out",
    ]
    for row in parse_catalog(texts(spark, *malformed)).collect():
        assert row.fault == "malformed", row.raw_json
        assert set(row[1:-1]) == {None}, row.raw_json


@pytest.mark.parametrize(
    "year",
    ['"1999"', '""', "1999.0", "true", "[1999]", '{"y":1999}', "99999999999999999999"],
)
def test_type_mismatch_nulls_only_the_affected_field(spark, year):
    [row] = parse_catalog(
        texts(spark, f'{{"title":"One","year":{year},"duration":240}}')
    ).collect()
    assert (row.fault, row.title, row.year, row.duration) == (
        "wrong_type",
        "One",
        None,
        240.0,
    )


def test_valid_records_parse_identically_regardless_of_formatting(spark):
    raw = [
        '{"userId":25,"ts":1,"song":"Caf\\u00e9"}',
        ' { "song" : "Café", "unknown" : {"a":[1]}, "ts" : 1, "userId" : "25", "length" : null } ',
    ]
    assert (
        collect_sorted_rows(
            parse_events(texts(spark, *raw)).select(
                "user_id", "ts", "song", "length", "fault"
            )
        )
        == [("25", 1, "Café", None, None)] * 2
    )


@pytest.mark.parametrize(
    "spelling", ["1.541078e+12", "1540919166796.0", "1540919166796", "-0.50", "true"]
)
def test_unquoted_value_in_string_field_is_preserved_verbatim(spark, spelling):
    raw = [
        f'{{"registration": {spelling},"song":"1.5"}}',
        f'{{"song":1.5,"registration":"{spelling}"}}',
    ]
    assert (
        collect_sorted_rows(
            parse_events(texts(spark, *raw)).select("registration", "song")
        )
        == [(spelling, "1.5")] * 2
    )


@pytest.mark.parametrize(
    "spelling", ["1.50", "1e3", "-0", "1e999", '{"a": [1.0, "}"]}', "[ ]"]
)
def test_every_string_field_preserves_its_top_level_value_verbatim(spark, spelling):
    names = [name for name, dtype in EVENT_FIELDS.items() if dtype == STRING]
    nested_members = ",".join(f'"{name}":9.5' for name in names)
    members = ",".join(f'"{name}" : {spelling}' for name in names)
    raw = f'{{"song":2.50,"x":{{{nested_members}}},"y":"\\"song\\":7.5",{members},"z":[{{{nested_members}}}]}}'
    events = parse_events(texts(spark, raw)).drop("raw_json", "fault")
    [row] = events.select(
        [name for name, dtype in events.dtypes if dtype == "string"]
    ).collect()
    assert tuple(row) == (spelling,) * len(names)


def test_raw_values_are_preserved_with_escaped_keys_and_deep_nesting(spark):
    nested = '[{"song": 2.50, "x": ' * 400 + '"]}\\\\"' + "}]" * 400
    expected = {
        '{"so\\u006eg":1.50}': "1.50",
        '{"song":2.50,"\\u0073ong" : 1.50 }': "1.50",
        '{"song":2.50,"so\\u006Eg":"1.5"}': "1.5",
        '{"song":1.50,"so\\\\u006eg":2.50}': "1.50",
        f'{{"x":{"[" * 33}{"]" * 33},"song":1.50}}': "1.50",
        f'{{"é😀":{nested},"song":1.50,"y":{nested}}}': "1.50",
        f'\n {{"song":\n{nested}\n}}\n': nested,
    }
    parsed_df = parse_events(texts(spark, *expected))
    assert dict(parsed_df.select("raw_json", "song").collect()) == expected
    assert (
        parse_catalog(texts(spark, '{"artist\\u005fid":1e3}')).first().artist_id
        == "1e3"
    )


def test_member_scan_round_trips_random_objects(spark):
    rng = random.Random(8)

    def pad() -> str:
        return rng.choice(["", "", " ", "\t\r\n "])

    def make_string() -> str:
        text = "".join(rng.choices('ab"\\/{}[],: é😀\n\u2028', k=rng.randrange(5)))
        return json.dumps(text, ensure_ascii=rng.random() < 0.5)

    def make_members(depth: int) -> list[tuple[str, str]]:
        return [(make_string(), make_value(depth - 1)) for _ in range(rng.randrange(4))]

    def serialize(members: list[tuple[str, str]]) -> str:
        body = ",".join(
            f"{pad()}{key}{pad()}:{pad()}{text}{pad()}" for key, text in members
        )
        return f"{{{body or pad()}}}"

    def make_value(depth: int) -> str:
        if not depth or rng.random() < 0.5:
            return rng.choice([make_string(), "1.50", "-0", "1E+3", "true", "null"])
        members = make_members(depth)
        return rng.choice(
            [serialize(members), f"[{pad()}{','.join(text for _, text in members)}]"]
        )

    objects = {
        pad() + serialize(members) + pad(): members
        for members in map(make_members, [4] * 400)
    }
    members_df = texts(spark, *objects).selectExpr(
        "raw_json", json_text.members("raw_json")
    )
    for raw, actual in members_df.collect():
        assert actual == [(json.loads(key), text) for key, text in objects[raw]], raw


def test_values_dropped_by_parsing_are_rescued_verbatim(spark):
    raw = '{"ts":1, "a\\u0062": {"k": [1.50]}, "ts":2, "length":"long", "song":1.50, "gone":null}'
    rescued_df = extract_rescued_values(
        texts(spark, raw, '{"ts":5}', '{"extra":1', "{}", ""), EVENT_FIELDS
    )
    assert collect_sorted_rows(rescued_df.drop("raw_json")) == [
        ("ab", '{"k": [1.50]}', "undeclared"),
        ("length", '"long"', "wrong_type"),
        ("ts", "1", "overridden"),
    ]


def test_rescued_values_match_python_json_parser(spark, any_dir):
    python_types = {"bigint": (int,), "double": (int, float)}
    expected = Counter()
    for table, fields in (("log_lines", EVENT_FIELDS), ("song_files", CATALOG_FIELDS)):
        for row in read_input_rows(any_dir, table):
            with suppress(ValueError, AttributeError):
                for name, value in json.loads(row["raw_json"]).items():
                    valid_types = (
                        python_types.get(fields[name].simpleString())
                        if name in fields
                        else ()
                    )
                    if (
                        value is not None
                        and valid_types is not None
                        and type(value) not in valid_types
                    ):
                        location = row["file_path"], row.get("line_no"), name
                        expected[
                            *location,
                            "wrong_type" if valid_types else "undeclared",
                            repr(value),
                        ] += 1
    assert expected == Counter(
        (
            row.file_path,
            row.line_no,
            row.field,
            row.reason,
            repr(json.loads(row.json_text)),
        )
        for row in quality.rescued_json_values(spark, any_dir).collect()
    )


def test_strings_resembling_other_json_types_are_unescaped(spark):
    [row] = parse_events(texts(spark, '{"song":"[\\u00e9]","artist":"1.5"}')).collect()
    assert (row.song, row.artist) == ("[é]", "1.5")


def test_blank_text_is_flagged_as_blank(spark):
    assert [
        row.fault for row in parse_events(texts(spark, "", " \t", "{}")).collect()
    ] == ["blank", "blank", None]


def test_inferred_types_are_compatible_with_all_field_values(spark):
    records = [
        {
            "whole": 1,
            "mixed_number": 1,
            "flag": True,
            "quoted": 1,
            "nothing": None,
            "gaps": "",
            "object": {},
            "list": [],
        },
        {
            "whole": -2,
            "mixed_number": 1.0,
            "flag": False,
            "quoted": "2",
            "gaps": 3,
            "object": {"a": 1},
            "list": [1],
        },
        {"huge": 2**64, "exponent": 1e30, "clash": True},
        {"clash": 1},
    ]
    assert dict(
        infer_field_types(
            texts(spark, *map(json.dumps, records), "", '{"cut":1,"off')
        ).collect()
    ) == {
        "whole": "bigint",
        "mixed_number": "double",
        "flag": "boolean",
        "quoted": "string",
        "nothing": "string",
        "gaps": "bigint",
        "object": "struct",
        "list": "array",
        "huge": "string",
        "exponent": "double",
        "clash": "string",
        "_corrupt_record": "string",
    }


JSON_LINES = '{"userId":1,"ts":5}\n\n{"userId":2,"ts":"soon"}\n{"userId":3\n'


@pytest.mark.parametrize(
    "file, path",
    [
        ("log/2024/11/day.json", "log/*/*/*.json"),
        ("log/2024/11/day.json", "log"),
        ("log/day.json", "log/*.json"),
        ("log/day.json", "log/"),
        ("log/day.json", "log/day.json"),
    ],
)
def test_log_is_read_from_nested_and_flat_folders(spark, tmp_path, file, path):
    write_files(tmp_path, {file: JSON_LINES, file.replace(".json", ".txt"): JSON_LINES})
    events = json_files.read_log(spark, f"file://{tmp_path}/{path}")
    assert collect_sorted_rows(
        events.select(json_files.file_name(), "user_id", "ts", "corrupt_record")
    ) == [
        ("day.json", "1", 5, None),
        ("day.json", "2", None, '{"userId":2,"ts":"soon"}'),
        ("day.json", None, None, '{"userId":3'),
    ]


def test_flat_glob_excludes_nested_files(spark, tmp_path):
    write_files(tmp_path, {"day.json": '{"ts":1}', "old/day.json": '{"ts":2}'})
    assert collect_sorted_rows(
        json_files.read_log(spark, f"{tmp_path}/*.json").select("ts")
    ) == [(1,)]


def test_corrupt_records_can_be_dropped_or_fail_the_job(spark, tmp_path):
    write_files(tmp_path, {"day.json": JSON_LINES})
    assert collect_sorted_rows(
        json_files.read_log(spark, str(tmp_path), "drop").select("user_id")
    ) == [("1",)]
    with pytest.raises(PySparkException, match="wrong_type record in .*day.json"):
        json_files.read_log(spark, str(tmp_path), "fail").count()
    with pytest.raises(ValueError):
        json_files.read_log(spark, str(tmp_path), "ignore")


def test_catalog_file_is_one_record_regardless_of_whitespace(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "A/B/C/a b+%.json": json.dumps({"title": "One"}, indent=2),
            "A/B/D/blank.json": " \n",
        },
    )
    catalog = json_files.read_catalog(spark, f"{tmp_path}/*/*/*/*.json")
    assert collect_sorted_rows(
        catalog.select(json_files.relative_path(spark, str(tmp_path)), "title")
    ) == [("A/B/C/a b+%.json", "One")]


def test_read_catalog_supports_json_lines(spark, tmp_path):
    write_files(tmp_path, {"all.json": '{"title":"One"}\n{"title":"Two"}\n'})
    catalog = json_files.read_catalog(spark, str(tmp_path), json_lines=True)
    assert collect_sorted_rows(catalog.select("title")) == [("One",), ("Two",)]
