"""Tests for parsing and classifying post lines. The malformed lines are synthetic."""

from __future__ import annotations

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from postharbor.operators.parsing import (
    classify_lines,
    parse_with_schema,
    parse_feed,
    parse_lines,
)
from tests.support import collect_sorted_rows, create_df

STATUS_BY_LINE = {
    '{"id":1,"text":"ok"}': "post",
    '{"id":1,"text":""}': "post",
    '{"id":1,"text":42}': "post",
    ' {"id":-9223372036854775808,"text":"x"}\t': "post",
    '{"id":1,"text":"x","user":"someone","lang":7}': "post",
    '{"id":1,"text":"x","extra":{"a":1,"a":2}}': "post",
    "": "blank",
    " \t\x00": "blank",
    '{"id":2,"text":"cut': "malformed",
    '{"id":1,"text":"a"}{"id":2,"text":"b"}': "malformed",
    '{"id":1,"text":"a"},{"_seal":0}]': "malformed",
    '{"id":1,"text":"a"} and more': "malformed",
    '[{"id":6,"text":"a"}]': "malformed",
    "{'id':1,'text':'a'}": "malformed",
    '{"id":1,"text":"a",}': "malformed",
    '{"id":1,"text":"a","n":NaN}': "malformed",
    '{"id":1,"text":"raw\ttab"}': "malformed",
    '{"id":01,"text":"a"}': "malformed",
    "null": "malformed",
    "42": "malformed",
    '{"id":"7","text":"a"}': "bad_id",
    '{"id":7.0,"text":"a"}': "bad_id",
    '{"id":9223372036854775808,"text":"a"}': "bad_id",
    '{"id":{"a":1,"a":2},"text":"a"}': "bad_id",
    '{"id":true}': "bad_id",
    '{"id":3}': "incomplete",
    '{"id":null,"text":"a"}': "incomplete",
    '{"ID":1,"Text":"a"}': "incomplete",
    '{"limit":{"track":7}}': "incomplete",
}


def create_lines_df(spark, lines):
    return create_df(spark, "number int, line string", list(enumerate(lines)))


def test_classify_lines_assigns_expected_status(spark):
    assert (
        dict(
            collect_sorted_rows(
                classify_lines(create_lines_df(spark, STATUS_BY_LINE)), "line", "status"
            )
        )
        == STATUS_BY_LINE
    )


def test_parse_lines_accepts_same_posts_as_classify_lines(spark):
    parsed_df = parse_lines(create_lines_df(spark, STATUS_BY_LINE)).filter(
        "id is not null"
    )
    assert {line for (line,) in collect_sorted_rows(parsed_df, "line")} == {
        line for line, status in STATUS_BY_LINE.items() if status == "post"
    }


def test_mistyped_fields_are_null_and_ids_keep_full_precision(spark):
    lines = [
        '{"id":9007199254740993,"text":"a\\nb \\u00e9","user":{"id":5},"lang":"en"}',
        '{"id":2,"text":42,"user":{"id":"5"},"lang":7}',
    ]
    assert collect_sorted_rows(
        classify_lines(create_lines_df(spark, lines)), "id", "text", "user_id", "lang"
    ) == [
        (2, "42", None, None),
        (9007199254740993, "a\nb é", 5, "en"),
    ]


def test_parse_feed_trims_payloads_and_rejects_multiline_json(spark):
    payloads = [
        '\x00\t{"id":1,"text":"a"} \r\n',
        '{"id":2,\n"text":"a"}',
        '\xa0{"id":3,"text":"a"}',
        None,
    ]
    parsed_df = parse_feed(
        create_df(spark, "seq int, payload string", list(enumerate(payloads)))
    )
    assert collect_sorted_rows(parsed_df, "seq", "id", "line") == [
        (0, 1, '{"id":1,"text":"a"}'),
        (1, None, payloads[1]),
        (2, None, payloads[2]),
        (3, None, None),
    ]


def test_parse_with_schema_returns_nulls_for_invalid_input(spark):
    lines = [
        '{"id":1,"user":{"name":"ann"},"extra":1}',
        '{"id":2',
        '{"id":"x","user":{"name":"bob"}}',
    ]
    parsed_df = parse_with_schema(
        create_lines_df(spark, lines), "id bigint, user struct<name: string>"
    )
    assert collect_sorted_rows(parsed_df, "id", "user.name") == [
        (1, "ann"),
        (None, "bob"),
        (None, None),
    ]


def reference_is_post(line: str) -> bool:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return False
    return (
        isinstance(value, dict)
        and type(value.get("id")) is int
        and -(2**63) <= value["id"] < 2**63
        and value.get("text") is not None
    )


json_scalars = (
    st.none()
    | st.booleans()
    | st.integers(-(2**64), 2**64)
    | st.floats()
    | st.text(max_size=5)
)
values = st.recursive(
    json_scalars,
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(st.text(max_size=2), inner, max_size=2),
)
json_objects = st.fixed_dictionaries(
    {"id": st.integers() | values, "text": values}, optional={"user": values}
).map(json.dumps)
corrupted_lines = st.builds(
    lambda line, offset, noise: line[:offset] + noise + line[offset:],
    json_objects,
    st.integers(0, 60),
    st.text('{}[],:" \\1', max_size=2),
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(json_objects | corrupted_lines, min_size=40, max_size=60))
def test_parse_lines_matches_strict_reference_parser(spark, lines):
    parsed_indices = {
        index
        for (index,) in collect_sorted_rows(
            parse_lines(create_lines_df(spark, lines)).filter("id is not null"),
            "number",
        )
    }
    assert parsed_indices == {
        index for index, line in enumerate(lines) if reference_is_post(line)
    }
