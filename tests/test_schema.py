"""Tests for schema inference. The lines are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import json
import random

import pytest

from postharbor.operators import schema as inference
from postharbor.operators.schema import infer_field_types, infer_schema
from postharbor.sources.landing import LandingFolder
from postharbor.streaming.job import append_to_parquet
from postharbor.workspace import stage
from tests.support import (
    get_capture_dir,
    land,
    get_physical_plan,
    collect_sorted_rows,
    create_df,
)


def test_types_widen_or_fall_back_to_string(spark):
    lines = [
        '{"whole":1,"wide":1,"real":1,"mixed":{"a":1},"blank":1,"never":{},'
        '"none":null,"list":[],"rows":[{"a":1}],"Case":true}',
        '{"wide":9223372036854775808,"real":1.0,"mixed":[1],"blank":"","rows":[{"b":[1e3]},null],"case":"2024-03-09"}',
        '{"twice":1,"twice":2}',
        '{"glued":1}{"glued":2}',
        '[{"in_array":1}]',
        '{"cut":',
    ]
    types_df = infer_field_types(
        create_df(spark, "line string", [(line,) for line in lines])
    )
    assert dict(collect_sorted_rows(types_df, "path", "data_type")) == {
        "whole": "bigint",
        "wide": "decimal",
        "real": "double",
        "mixed": "string",
        "blank": "string",
        "none": "string",
        "list": "array",
        "list[]": "string",
        "rows": "array",
        "rows[]": "struct",
        "rows[].a": "bigint",
        "rows[].b": "array",
        "rows[].b[]": "double",
        "Case": "boolean",
        "case": "string",
        "twice": "bigint",
    }


def test_inferred_schema_matches_spark_and_supports_streaming_reads(spark, tmp_path):
    lines = [
        line
        for (line,) in collect_sorted_rows(
            spark.read.parquet(f"{get_capture_dir('sf0.01')}/landed_lines.parquet"),
            "line",
        )
    ]
    land(tmp_path / "landing", "all.log", lines)
    schema = infer_schema(LandingFolder(spark, str(tmp_path / "landing")).read())
    expected_df = spark.read.json(str(tmp_path / "landing")).drop("_corrupt_record")
    assert schema == expected_df.schema
    stream_df = spark.readStream.schema(schema).json(str(tmp_path / "landing"))
    assert collect_sorted_rows(
        append_to_parquet(stream_df, str(tmp_path / "out")), "id", "user.id"
    ) == collect_sorted_rows(expected_df, "id", "user.id")


def test_lines_are_deduplicated_by_json_shape(spark):
    numbers = [f"{i}.0" for i in range(50)] + [f"-{i}e30" for i in range(50)]
    lines = [
        f'{{"id":{i},"a\\"1.5":"2.5 \\\\","x":[{number}]}}'
        for i, number in enumerate(numbers)
    ]
    lines = create_df(
        spark,
        "line string",
        [(line,) for line in [*lines, '{"y":1.0}', '{"y":%d}' % 10**20]],
    )
    assert inference.distinct_json_shapes(lines).count() == 4
    expected = [
        ('a"1.5', "string"),
        ("id", "bigint"),
        ("x", "array"),
        ("x[]", "double"),
        ("y", "double"),
    ]
    assert (
        sorted(
            collect_sorted_rows(inference.infer_field_types(lines), "path", "data_type")
        )
        == expected
    )


def infer_reference_types(values, path=""):
    """Recursively infer the data type of `path` and each nested field path from parsed JSON values."""
    type_names = {
        bool: "boolean",
        str: "string",
        float: "double",
        list: "array",
        dict: "struct",
    }
    values = [value for value in values if value is not None]
    dtypes = {
        type_names.get(type(value))
        or ("bigint" if -(2**63) <= value < 2**63 else "decimal")
        for value in values
    }
    dtype = (
        max(dtypes)
        if len(dtypes) == 1 or dtypes and dtypes <= {"bigint", "decimal", "double"}
        else "string"
    )
    nested_types = (
        infer_reference_types(
            [element for value in values for element in value], f"{path}[]"
        )
        if dtype == "array"
        else {}
    )
    for key in {key for value in values for key in value} if dtype == "struct" else ():
        nested_types |= infer_reference_types(
            [value.get(key) for value in values], f"{path}.{key}"
        )
    return (
        nested_types
        if not path or dtype == "struct" and not any(values)
        else nested_types | {path[1:]: dtype}
    )


def test_infers_types_for_all_distinct_shapes_without_python_udfs(spark, monkeypatch):
    def generate_value(depth):
        scalars = [
            None,
            True,
            "",
            'a": {"1',
            "7",
            0,
            -(2**63),
            2**63 - 1,
            2**63,
            -(10**40),
            1.0,
            1e30,
            {},
            [],
        ]
        children = [
            generate_value(depth - 1) for _ in range(rng.randrange(3) if depth else 0)
        ]
        keys = rng.sample(["DOUBLE", "1.5", 'q"', "", "é"], len(children))
        return rng.choice([rng.choice(scalars), children, dict(zip(keys, children))])

    rng = random.Random(1)
    plans = []
    nested_object = json.loads('{"a":[' * 9 + "1" + "]}" * 9)
    objects = [
        {f"own{i}": generate_value(4), f"shared{i // 2}": generate_value(2)}
        for i in range(400)
    ] + [nested_object, {}]
    texts = [json.dumps(obj, indent=rng.choice([None, 1])) for obj in objects]
    lines_df = create_df(
        spark,
        "line string",
        [(text.replace("{}", "{ }").replace("[]", "[ ]"),) for text in texts],
    )
    monkeypatch.setattr(
        inference,
        "stage",
        lambda df, purpose: plans.append(get_physical_plan(df)) or stage(df, purpose),
    )
    assert dict(
        collect_sorted_rows(infer_field_types(lines_df), "path", "data_type")
    ) == infer_reference_types(objects)
    assert len(plans) == 3 and not any("Python" in plan for plan in plans)
    with pytest.raises(ValueError, match="more than 100 field paths"):
        infer_schema(lines_df.limit(200), max_fields=100)
