"""Repair invalid lines that contain a recoverable post. The JSON is edited as text, so no other field changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postharbor.functions.text import evaluate_once, is_digits_only
from postharbor.functions.variants import as_string, is_set
from postharbor.operators.parsing import (
    JSON_STRING_PATTERN,
    parse_lines,
    with_json_struct,
)

# Matches one token: an id member with a null or string value, any other string, a brace, or the text between them.
JSON_TOKEN_PATTERN = rf'"(?:i|\\u0069)(?:d|\\u0064)"\s*+:\s*+(?:null|{JSON_STRING_PATTERN})|{JSON_STRING_PATTERN}|[{{}}]|[^"{{}}]++'
# Matches a reversed line through the next brace outside a string. When reversed, a backslash follows the quote it escapes.
REVERSE_BRACE_PATTERN = r'\G(?:"(?:[^"]++|"(?=\\))*+"|[^"{}]++)*+[{}]'


def repair_lines(lines: DataFrame) -> DataFrame:
    """Repair invalid lines, adding the ``repair`` type, the repaired JSON as ``mended``, and its ``id`` and ``text``.

    For an object with a text, the repair is ``quoted_id`` if its id is a digit string that fits in 64 bits, or
    ``id_str`` if it has no id but has such a string in that field. Any other line that ends in a complete post
    with an ``id_str`` is labeled ``glued`` and yields that post. All four columns are null if no repair applies.
    """
    json = F.col("json")
    numeric_id = F.when(is_set(json["id"]), _parse_numeric_id(json["id"])).otherwise(
        _parse_numeric_id(json["id_str"])
    )
    can_repair_id = json["text"].isNotNull() & numeric_id.isNotNull()
    candidates = with_json_struct(
        lines, "line", "id: variant", "id_str: variant", "text: string"
    ).withColumns(
        {
            "repair": F.when(~can_repair_id, "glued")
            .when(is_set(json["id"]), "quoted_id")
            .otherwise("id_str"),
            "mended": F.when(
                can_repair_id, _set_json_id(F.col("line"), numeric_id)
            ).otherwise(_extract_last_object(F.col("line"))),
        }
    )
    # A retweet truncated right after its embedded original also ends in a post, but that post has no id_str.
    is_valid_repair = F.col("id").isNotNull() & (
        (F.col("repair") != "glued") | json["id_str"].isNotNull()
    )
    reparsed = parse_lines(candidates, "id_str: string", column="mended")
    repair_columns = [
        F.when(is_valid_repair, F.col(name)).alias(name)
        for name in ("repair", "mended", "id", "text")
    ]
    return reparsed.select(*lines.columns, *repair_columns)


def _parse_numeric_id(value: Column) -> Column:
    digits = as_string(value)
    return F.when(is_digits_only(digits), digits.try_cast("bigint"))


def _set_json_id(line: Column, numeric_id: Column) -> Column:
    """Replace the top-level id of a JSON object, or insert it as the first member if there is none."""
    id_member = F.concat(F.lit('"id":'), numeric_id.cast("string"))
    with_id_prepended = F.concat(
        F.lit("{"), id_member, F.lit(","), F.substr(line, F.instr(line, "{") + 1)
    )

    def rewrite_tokens(tokens: Column) -> Column:
        def replace_id_at(positions: Column) -> Column:
            replaced = F.transform(
                tokens,
                lambda token, i: F.when(
                    F.array_contains(positions, i), id_member
                ).otherwise(token),
            )
            return F.when(F.size(positions) > 0, F.array_join(replaced, "")).otherwise(
                with_id_prepended
            )

        return evaluate_once(_top_level_id_positions(tokens), replace_id_at)

    return evaluate_once(
        F.regexp_extract_all(line, F.lit(JSON_TOKEN_PATTERN), 0), rewrite_tokens
    )


def _top_level_id_positions(tokens: Column) -> Column:
    """Return the zero-based positions of the tokens that are id members of the top-level object."""

    def build_state(position: Column, depth: Column, id_positions: Column) -> Column:
        return F.struct(
            position.alias("place"), depth.alias("depth"), id_positions.alias("found")
        )

    def scan_token(acc: Column, token: Column) -> Column:
        is_top_level_id = (acc["depth"] == 1) & token.rlike(
            rf"^{JSON_STRING_PATTERN}\s*:"
        )
        id_positions = F.when(
            is_top_level_id, F.array_append(acc["found"], acc["place"])
        ).otherwise(acc["found"])
        return build_state(
            acc["place"] + 1, acc["depth"] + _depth_delta(token), id_positions
        )

    return F.aggregate(
        tokens,
        build_state(F.lit(0), F.lit(0), F.array().cast("array<int>")),
        scan_token,
    )["found"]


def _extract_last_object(line: Column) -> Column:
    """Return the suffix starting at the brace that matches the line's last brace.

    No other suffix can be a JSON object.
    """

    def scan_backward(acc: Column, segment: Column) -> Column:
        depth = acc["depth"] - _depth_delta(F.right(segment, F.lit(1)))
        length = acc["length"] + F.length(segment)
        is_balanced = (acc["length"] > 0) & (acc["depth"] <= 0)
        return F.when(is_balanced, acc).otherwise(
            F.struct(depth.alias("depth"), length.alias("length"))
        )

    segments = F.regexp_extract_all(F.reverse(line), F.lit(REVERSE_BRACE_PATTERN), 0)
    initial_state = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("length"))
    return F.right(line, F.aggregate(segments, initial_state, scan_backward)["length"])


def _depth_delta(token: Column) -> Column:
    return F.when(token == "{", 1).when(token == "}", -1).otherwise(0)
