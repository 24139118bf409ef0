"""Tests for JSON parsing. All malformed lines are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from riskfeeds.functions.json_text import EncodedObjects, json_entries, get_json_member
from riskfeeds.operators import records
from riskfeeds.schemas import (
    INT,
    TEXT,
    TZ_RESPONSE,
    prune_schema,
    map_type,
    struct_type,
)
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.support.lines import landed

TYPED_SCHEMA = struct_type(
    "t",
    n=INT,
    o=struct_type("t", n=INT),
    items=ArrayType(struct_type("t", n=INT, o=struct_type("t"))),
)
TREE_SCHEMA = struct_type(
    "t", o=struct_type("t", o=struct_type("t")), open=map_type(struct_type("t"))
)
NESTED_SCHEMA_CASES = [
    (TYPED_SCHEMA, None),
    (TREE_SCHEMA, EncodedObjects()),
    (TREE_SCHEMA, EncodedObjects(at_any_level=["o", "open"])),
]
SCALARS = (
    None,
    "",
    "5",
    "text",
    '中文 \\ "',
    "{",
    "[]",
    0,
    -7,
    2**31 - 1,
    2**31,
    10**20,
    5.5,
    True,
)

INVALID_OBJECT_LINES = [
    "",
    " \t",
    "null",
    "7",
    '"{}"',
    "[]",
    '[{"t": "a"}]',
    '{"t": "a"',
    '{"t": "a",}',
    '{"t": "a"} x',
    '{"t": "a"}}',
    '{"t": "a"}]',
    '{"t": "a"}]}',
    '{"t": "a"}{"t": "b"}',
    '{"t": "a"},{"t": "b"}',
    '{"t": "a"},null',
    '{"t": "a"},"n":1',
    '{"t": "a"}],"x":[1',
    '{"t": "a"}],"closed":true} junk',
    '{"t": "a"}],"items":[{"t": "b"}',
    '{"n": "x", "o": 1}],"x":[1',
    '{"n": "x", "o": 1}],"closed":true} junk',
    "{'t': 'a'}",
    '{"t": NaN}',
    '{"t": 01}',
    '{"o": {"n": "5", "t": [1,}}',
    "<html></html>",
]


def get_field_types(schema, open_keys):
    if isinstance(schema, MapType):
        return dict.fromkeys(open_keys, schema.valueType)
    return {field.name: field.dataType for field in schema}


def reference_parse(value, schema, encoded, path=()):
    if value is None:
        return None
    if schema == TEXT:
        return value if isinstance(value, str) else json.dumps(value)
    if schema == INT:
        return value if type(value) is int and -(2**31) <= value < 2**31 else None
    if isinstance(schema, ArrayType):
        is_list = isinstance(value, list)
        return (
            [reference_parse(element, schema.elementType, None) for element in value]
            if is_list
            else None
        )
    if (
        encoded
        and isinstance(value, str)
        and value.endswith("}")
        and (not path[1:] or path[0] in encoded.at_any_level)
    ):
        value = json.loads(value)
    if not isinstance(value, dict):
        return None
    field_types = get_field_types(schema, open_keys=value)
    return {
        key: reference_parse(value.get(key), data_type, encoded, (*path, key))
        for key, data_type in field_types.items()
    }


def generate_random_value(schema, rng, is_root=False):
    if schema == TEXT or not is_root and rng.random() < 0.15:
        return rng.choice((*SCALARS, [], {}, [[1]]))
    if schema == INT:
        return rng.randrange(-5, 5)
    if isinstance(schema, ArrayType):
        return [
            generate_random_value(schema.elementType, rng)
            for _ in range(rng.randrange(4))
        ]
    field_types = get_field_types(schema, open_keys="abc")
    members = {
        key: generate_random_value(data_type, rng)
        for key, data_type in field_types.items()
        if rng.random() < 0.9
    }
    return json.dumps(members) if not is_root and rng.random() < 0.15 else members


def parse_lines(spark, lines, schema, encoded=None):
    df = records.parse(landed(spark, lines), schema, encoded=encoded).orderBy("line_id")
    return [row.asDict(recursive=True)["record"] for row in df.collect()]


@pytest.mark.parametrize(("schema", "encoded"), NESTED_SCHEMA_CASES)
def test_type_mismatch_parses_as_null_without_affecting_other_fields(
    spark, schema, encoded
):
    rng = random.Random(3)
    documents = [generate_random_value(schema, rng, is_root=True) for _ in range(1500)]
    expected = [reference_parse(document, schema, encoded) for document in documents]
    assert parse_lines(spark, documents, schema, encoded) == expected


@pytest.mark.parametrize(
    ("schema", "encoded"),
    [*NESTED_SCHEMA_CASES, (struct_type("t"), None), (map_type(), None)],
)
def test_record_must_be_exactly_one_json_object(spark, schema, encoded):
    *invalid_records, padded_record = parse_lines(
        spark, [*INVALID_OBJECT_LINES, ' {"t": "a"} \r'], schema, encoded
    )
    assert invalid_records == [None] * len(INVALID_OBJECT_LINES)
    assert padded_record["t"] == "a"


def test_whole_number_floats_are_not_parsed_as_integers(spark):
    assert [
        row["n"]
        for row in parse_lines(
            spark, ['{"n": 5.0}', '{"n": 5e0}', '{"n": 5}'], TYPED_SCHEMA
        )
    ] == [None, None, 5]


def test_duplicate_keys_keep_last_value(spark):
    lines = [
        '{"t": "a", "t": "b", "n": 1, "n": 2}',
        '{"t": "a", "t": "b", "n": 1, "n": "x"}',
    ]
    assert [
        (row["t"], row["n"]) for row in parse_lines(spark, lines, TYPED_SCHEMA)
    ] == [("b", 2), ("b", None)]
    df = records.parse(
        landed(spark, ['{"a": 1, "b": 2, "a": 3, "c": null}']), map_type()
    ).select("record")
    expected_entries = [("b", "2"), ("a", "3"), ("c", None)]
    assert (
        collect_rows(records.explode_map(df, "record", "key", "value"))
        == expected_entries
    )
    assert (
        collect_rows(df.select(F.inline(json_entries(F.col("record")))))
        == expected_entries
    )
    assert collect_rows(
        df.select(get_json_member("record", "a"), get_json_member("record", "missing"))
    ) == [("3", None)]


def test_keys_are_case_sensitive(spark):
    df = records.extract_keys(
        landed(spark, [{"idcard": "a"}, {"idCard": 7}, "[]"]), ["idCard"]
    )
    assert_same_rows(df.select("line_id", "idCard"), [(0, None), (1, "7")])


def test_extract_paths_returns_null_for_missing_levels_and_flags_malformed_ones(spark):
    lines = [
        {"a": {"b": {"c": 1}}, "d": 2},
        {"a": json.dumps({"b": json.dumps({"c": "1"})})},
        {"a": {"b": None}},
        {"a": {"b": "pending"}, "d": 2},
        {"a": ""},
        {"a": '{"b": {"c": 1}} and more'},
        "cut off {",
    ]
    df = records.extract_paths(
        landed(spark, lines), {"deep": "a.b.c", "top": "d"}
    ).orderBy("line_id")
    assert collect_rows(df.select("deep", "top", "broken")) == [
        ("1", "2", False),
        ("1", None, False),
        (None, None, False),
        (None, "2", True),
        (None, None, True),
        (None, None, True),
    ]


def test_input_keys_do_not_collide_with_corrupt_record_flag(spark):
    nested_object = {"_broken": True, "broken": True, "b": 1}
    lines_df = landed(spark, [{"a": nested_object}, {"a": json.dumps(nested_object)}])
    df = records.extract_paths(lines_df, {"b": "a.b", "own": "a._broken"})
    assert collect_rows(df.select("b", "own", "broken")) == [("1", "true", False)] * 2


def test_extract_paths_supports_overlapping_paths_and_special_characters(spark):
    line = {"a": {"id": 1, "ID": 2}, "it's `odd`.\\": {"x y": 3}}
    paths = {
        "whole": "a",
        "lower": "a.id",
        "upper": "a.ID",
        "odd name": ["it's `odd`.\\", "x y"],
    }
    df = records.extract_paths(landed(spark, [line]), paths)
    assert collect_rows(df.select(*paths)) == [('{"id":1,"ID":2}', "1", "2", "3")]


@pytest.mark.parametrize("paths", [{}, {"empty": []}, {"line": "a"}, {"broken": "a"}])
def test_extract_paths_rejects_invalid_paths(spark, paths):
    with pytest.raises(ValueError):
        records.extract_paths(landed(spark, []), paths)


def test_prunes_schema_to_requested_paths():
    pruned_schema = prune_schema(
        TZ_RESPONSE,
        "idCard",
        "data.score_s",
        "data.mb_infos.describle",
        "data.report_info",
    )
    assert pruned_schema.simpleString() == (
        "struct<idCard:string,data:struct<score_s:int,mb_infos:array<struct<describle:string>>,"
        "report_info:struct<time:string,report_no:string>>>"
    )


def test_pushes_down_filters_without_reparsing_json(spark, samples):
    lines_df = spark.read.parquet(f"{samples}/sf0.001/br_responses.parquet")
    df = (
        records.extract_keys(lines_df, ["idCard", "code"])
        .where("code = '00' AND line_id > 5")
        .select("idCard")
    )
    plan = get_physical_plan(df)
    assert plan.count("from_json") == 1
    assert (
        "GreaterThan(line_id,5)" in plan
        and "file_name" not in plan
        and "Exchange" not in plan
    )
