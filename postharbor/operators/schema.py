"""Infer the schema of landed JSON from all lines and detect schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from postharbor.functions.variants import json_kind
from postharbor.operators.combine import union_by_name
from postharbor.operators.parsing import (
    JSON_STRING_PATTERN,
    with_json_map,
    with_json_struct,
)
from postharbor.sources.tables import LINE_KEY_COLUMNS
from postharbor.workspace import stage

# A field path is a list of segments, each either a dot followed by a key or this array element marker.
ARRAY_ELEMENT_MARKER = "[]"
# Matches through the next string value (not a key). Group 1 captures everything before it.
NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]++|{JSON_STRING_PATTERN}(?=\s*+:))*+){JSON_STRING_PATTERN}'
)
# Likewise for the next number, skipping integers that may overflow 64 bits. Group 2 marks a floating-point number.
LARGE_INTEGER_PATTERN = r"(?:9\d{18}|\d{20,}+)(?![\d.eE])"
NEXT_NUMBER_PATTERN = rf'\G((?:{JSON_STRING_PATTERN}|[^"\d]++|{LARGE_INTEGER_PATTERN})*+)\d++([.eE]?)[\d.eE+-]*+'
LEVELS_PER_PASS = 6
NUMBER_TYPES = ("bigint", "decimal", "double")
SCALAR_TYPES = {
    "boolean": BooleanType(),
    "string": StringType(),
    "bigint": LongType(),
    "decimal": DecimalType(38, 0),
    "double": DoubleType(),
}


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Infer the ``data_type`` of each field ``path`` from lines that contain a single JSON object.

    Fields that are always null or have no common wider type fall back to string.
    Objects that are always empty are omitted. ``steps`` holds the path segments.
    """
    fields = (
        _flatten_values(distinct_json_shapes(lines))
        .groupBy("steps")
        .agg(
            F.array_remove(F.collect_set("kind"), "null").alias("kinds"),
            F.bool_or("filled").alias("filled"),
        )
        .withColumn("data_type", _common_type(F.col("kinds")))
    )
    ancestors = F.transform("steps", lambda _, depth: F.slice("steps", 1, depth))
    string_parents = fields.filter(
        (F.col("data_type") == "string") & F.col("filled")
    ).select(F.col("steps").alias("ancestor"))
    pruned_paths = fields.select("steps", F.explode(ancestors).alias("ancestor")).join(
        string_parents, "ancestor", "left_semi"
    )
    return (
        fields.join(pruned_paths, "steps", "left_anti")
        .filter((F.col("data_type") != "struct") | F.col("filled"))
        .select(
            F.substr(F.array_join("steps", ""), F.lit(2)).alias("path"),
            "data_type",
            "steps",
        )
    )


def infer_schema(lines: DataFrame, max_fields: int = 100_000) -> StructType:
    """Infer the schema for reading these lines as a JSON stream, with fields sorted by name.

    Raises ``ValueError`` if there are more than ``max_fields`` paths, which can happen with dynamic keys.
    :func:`infer_field_types` has no such limit.
    """
    fields = (
        infer_field_types(lines)
        .select("steps", "data_type")
        .orderBy("steps")
        .take(max_fields + 1)
    )
    if len(fields) > max_fields:
        raise ValueError(f"the lines have more than {max_fields} field paths")
    children_by_path: dict[tuple, list] = {}
    for path, data_type in fields:
        children_by_path.setdefault(tuple(path[:-1]), []).append(
            (tuple(path), data_type)
        )

    def build_type(path: tuple, data_type: str) -> DataType:
        children = children_by_path.get(path, [])
        if data_type == "struct":
            return StructType(
                [
                    StructField(child[-1][1:], build_type(child, child_type))
                    for child, child_type in children
                ]
            )
        if data_type == "array":
            return ArrayType(build_type(*children[0]) if children else StringType())
        return SCALAR_TYPES[data_type]

    return build_type((), "struct")


def distinct_json_shapes(lines: DataFrame) -> DataFrame:
    """Return the distinct JSON objects as ``inside``, after blanking string values and normalizing numbers."""
    blanked_json = F.regexp_replace("line", NEXT_STRING_VALUE_PATTERN, '$1""')
    objects = with_json_struct(lines.select("line"), "line", "id: string").filter(
        F.col("json").isNotNull()
    )
    return objects.select(
        F.regexp_replace(blanked_json, NEXT_NUMBER_PATTERN, r"$1\1$2\0").alias("inside")
    ).distinct()


def _flatten_values(shapes: DataFrame) -> DataFrame:
    """Flatten JSON shapes into each value's path (``steps``), type (``kind``) and ``filled`` flag.

    Each pass expands several nesting levels and leaves deeper containers for the next pass.
    """
    children = _child_values()
    expanded_parent = F.array(
        F.struct("steps", "kind", "filled", F.lit(None).alias("inside"))
    )
    parent_and_children = F.when(F.col("inside").isNull(), expanded_parent).otherwise(
        F.concat(expanded_parent, children)
    )
    pass_results = []
    pending = shapes.withColumn("steps", F.array().cast("array<string>"))
    while not pass_results or not pending.isEmpty():
        values = pending.select(F.inline(children))
        for _ in range(LEVELS_PER_PASS - 1):
            values = values.select(F.inline(parent_and_children))
        pass_results.append(stage(values.distinct(), "fields"))
        pending = pass_results[-1].filter(F.col("inside").isNotNull())
    return union_by_name(*pass_results)


def _child_values() -> Column:
    """Return the direct children of the JSON container in ``inside``.

    Objects are parsed as string maps because, unlike variants, these tolerate duplicate keys.
    """

    def build_child(segment: Column, json: Column) -> Column:
        is_container = F.left(json, F.lit(1)).isin("{", "[")
        return F.struct(
            F.array_append("steps", segment).alias("steps"),
            _json_type(json).alias("kind"),
            F.coalesce(is_container & (json != "{}"), F.lit(False)).alias("filled"),
            F.when(json == "[]", "[null]").when(is_container, json).alias("inside"),
        )

    entries = F.map_entries(F.from_json("inside", "map<string, string>"))
    object_children = F.transform(
        entries,
        lambda entry: build_child(F.concat(F.lit("."), entry["key"]), entry["value"]),
    )
    array_children = F.transform(
        F.from_json("inside", "array<string>"),
        lambda element: build_child(F.lit(ARRAY_ELEMENT_MARKER), element),
    )
    return F.when(F.col("inside").startswith("["), array_children).otherwise(
        object_children
    )


def _json_type(json: Column) -> Column:
    first_char = F.left(json, F.lit(1))
    return (
        F.when(json.isNull(), "null")
        .when(first_char == "", "string")
        .when(first_char == "{", "struct")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .when(json.rlike("[.eE]"), "double")
        .when(json.try_cast("bigint").isNull(), "decimal")
        .otherwise("bigint")
    )


def _common_type(types: Column) -> Column:
    widest_numeric_type = F.get(
        F.reverse(F.array_intersect(F.lit(list(NUMBER_TYPES)), types)), 0
    )
    all_numeric = F.size(F.array_except(types, F.lit(list(NUMBER_TYPES)))) == 0
    return F.coalesce(
        F.when(F.size(types) == 1, F.get(types, 0)).when(
            all_numeric, widest_numeric_type
        ),
        F.lit("string"),
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Return the line count, file count and first and last file for each top-level key and JSON type.

    ``mixed`` flags keys with more than one non-null type. Lines are pre-aggregated by their
    list of keys and types before that list is exploded.
    """
    field_types = F.transform(
        F.map_entries("json"),
        lambda entry: F.struct(
            entry["key"].alias("field"), json_kind(entry["value"]).alias("kind")
        ),
    )
    return (
        with_json_map(lines, "line")
        .filter(F.col("json").isNotNull())
        .select(*LINE_KEY_COLUMNS, F.to_json(field_types).alias("members"))
        .distinct()
        .groupBy("file_name", "members")
        .count()
        .select(
            "file_name",
            "count",
            F.inline(
                F.array_distinct(
                    F.from_json("members", "array<struct<field: string, kind: string>>")
                )
            ),
        )
        .groupBy("field", "kind")
        .agg(
            F.sum("count").alias("lines"),
            F.count_distinct("file_name").alias("files"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
        )
        .withColumn(
            "mixed",
            F.count_if(F.col("kind") != "null").over(Window.partitionBy("field")) > 1,
        )
    )
