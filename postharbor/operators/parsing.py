"""Parse raw JSON lines into fields without failing the job on malformed input.

All functions support batch and streaming DataFrames, and keep the raw line alongside the parsed fields.
A *post* is one complete JSON object whose ``id`` is a 64-bit integer and whose ``text`` is
not null. No other field affects validity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from postharbor.functions.text import strip_line
from postharbor.functions.variants import as_string

STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
POST_FIELDS = ("id: bigint", "text: string")
SENTINEL_FIELD = "_seal"
JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def with_json_struct(df: DataFrame, column: str, *fields: str) -> DataFrame:
    """Add a ``json`` struct with the given fields, null unless ``column`` is exactly one JSON object.

    Fields are DDL strings such as ``"user: struct<id: bigint>"``. A field with a mismatched type is null.
    """
    return _parse_with_sentinel(
        df, column, f"array<struct<{', '.join(fields)}, {SENTINEL_FIELD}: bigint>>"
    )


def with_json_map(df: DataFrame, column: str) -> DataFrame:
    """Add a ``json`` map of all top-level members, null unless ``column`` is exactly one JSON object."""
    return _parse_with_sentinel(df, column, "array<map<string, variant>>")


def parse_with_schema(
    lines: DataFrame, schema: StructType | str, column: str = "line"
) -> DataFrame:
    """Parse each line into a row with the given schema. All fields are null unless the line is one JSON object."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    wrapper_schema = ArrayType(
        StructType([*struct_type, StructField(SENTINEL_FIELD, LongType())])
    )
    return (
        _parse_with_sentinel(lines, column, wrapper_schema)
        .select("json.*")
        .drop(SENTINEL_FIELD)
    )


def _parse_with_sentinel(
    df: DataFrame, column: str, wrapper_schema: ArrayType | str
) -> DataFrame:
    """Parse each line as the first element of a two-element array that ends in a sentinel.

    Spark stops reading at the end of the first JSON value, so it would accept two concatenated
    posts. The sentinel holds the line's hash, which the line cannot forge, and is parsed as the
    second element only if nothing follows the object. The explode stops the optimizer from
    rewriting downstream filters into additional ``from_json`` calls.
    """
    line_hash = F.xxhash64(column)
    wrapped_line = F.concat(
        F.lit("["), column, F.lit(f',{{"{SENTINEL_FIELD}":'), line_hash, F.lit("}]")
    )
    parsed = F.from_json(wrapped_line, wrapper_schema, STRICT_JSON_OPTIONS)
    pair = F.col("_pair")
    has_valid_sentinel = (F.size(pair) == 2) & (
        F.get(pair, 1)[SENTINEL_FIELD].try_cast("bigint") == line_hash
    )
    return (
        df.withColumn("_pair", F.explode_outer(F.array(parsed)))
        .withColumn("json", F.when(has_valid_sentinel, F.get(pair, 0)))
        .drop("_pair")
    )


def parse_lines(lines: DataFrame, *fields: str, column: str = "line") -> DataFrame:
    """Add ``id`` and ``text``, both null unless the line is a post, and a ``json`` struct with any extra fields."""
    is_post = F.col("json.id").isNotNull() & F.col("json.text").isNotNull()
    return with_json_struct(lines, column, *POST_FIELDS, *fields).withColumns(
        {
            "id": F.when(is_post, F.col("json.id")),
            "text": F.when(is_post, F.col("json.text")),
        }
    )


def parse_posts(lines: DataFrame, *fields: str, column: str = "line") -> DataFrame:
    """Like :func:`parse_lines`, but filter out lines that are not posts."""
    return parse_lines(lines, *fields, column=column).filter(F.col("id").isNotNull())


def trim_payloads(messages: DataFrame) -> DataFrame:
    """Replace each feed message's ``payload`` column with a trimmed ``line`` column."""
    return messages.withColumn("line", strip_line("payload")).drop("payload")


def parse_feed(messages: DataFrame, *fields: str) -> DataFrame:
    """Trim and parse feed messages.

    A multiline payload is not a post, because it cannot be written to a landing file as a single line.
    Its ``json`` is still populated, so that notices can be read regardless of their formatting.
    """
    is_single_line = ~F.col("line").contains("\n") & ~F.col("line").contains("\r")
    return parse_lines(trim_payloads(messages), *fields).withColumns(
        {name: F.when(is_single_line, F.col(name)) for name in ("id", "text")}
    )


def classify_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Add each line's ``status`` and, for posts, ``id``, ``text``, ``user_id`` and ``lang``.

    The status is the first match in this order: blank, malformed, bad_id, incomplete, post.
    """
    parsed = with_json_struct(
        lines, column, *POST_FIELDS, "user: struct<id: bigint>", "lang: variant"
    )
    json, post_id = F.col("json"), F.col("json.id")
    status = (
        F.when(~F.coalesce(F.col(column).rlike(r"[^\x00-\x20]"), F.lit(False)), "blank")
        .when(json.isNull(), "malformed")
        .when(
            post_id.isNull() & F.get_json_object(column, "$.id").isNotNull(), "bad_id"
        )
        .when(post_id.isNull() | json["text"].isNull(), "incomplete")
        .otherwise("post")
    )
    fields = {
        "id": post_id,
        "text": json["text"],
        "user_id": json["user"]["id"],
        "lang": as_string(json["lang"]),
    }
    return (
        parsed.withColumn("status", status)
        .withColumns(
            {
                name: F.when(F.col("status") == "post", value)
                for name, value in fields.items()
            }
        )
        .drop("json")
    )
