"""Match texts against an arbitrarily large table of literal terms using equi-joins.

Instead of enumerating every substring, each text is probed at a fixed stride, small enough that
every occurrence of a term contains a full probe. A prefix filter maps the probed bytes to candidate
start offsets and term lengths. Only those substrings are extracted, and only those that pass a second,
full-term filter are joined to the terms. Both filters are hash bitmaps of bounded size. Terms with a
common prefix share entries in the prefix filter, so probes do not fan out with the number of such terms.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postharbor.functions.constants import constant_array
from postharbor.operators.keyed import Columns, as_list
from postharbor.workspace import stage

# Bitmap filters are broadcast, so their slot count is chosen to stay within this many rows of 64 bits each.
SIEVE_ROWS = 1 << 20
# Terms are indexed by a prefix of at most this many bytes. Terms of similar length share the width of the shortest.
MAX_NGRAM_WIDTH = 16
# Lookahead sizes in bytes, tried in order when searching for a later occurrence before scanning the rest of the text.
REACHES = (1 << 10, 1 << 14, 1 << 18, 1 << 22)


class TermMatcher:
    """Case-sensitive matcher that finds the rows of a term table whose ``term`` occurs in a text.

    The table is snapshotted on construction and may have extra columns. Null and empty terms never match,
    and duplicate rows are dropped. Only the distinct term lengths are collected to the driver, never the terms.
    """

    def __init__(self, terms: DataFrame):
        self._terms = stage(terms.filter(F.col("term") != "").distinct(), "terms")
        lengths = sorted(
            self._terms.agg(F.collect_set(F.octet_length("term"))).first()[0]
        ) or [MAX_NGRAM_WIDTH]
        self._widths: list[int] = []
        for width in (min(length, MAX_NGRAM_WIDTH) for length in lengths):
            if not self._widths or width > 2 * self._widths[-1]:
                self._widths.append(width)

        term_bytes = F.col("term").cast("binary")
        width = self._width_of(F.length(term_bytes))
        offsets = F.explode(F.sequence(F.lit(0), _stride(width) - 1))
        term_offsets = self._terms.withColumn(
            "_length", F.length(term_bytes)
        ).withColumn("_offset", offsets)
        max_groups = len(lengths) * MAX_NGRAM_WIDTH // 2
        self._beginnings = _HashBitmapFilter(
            term_offsets,
            _probe(term_bytes, F.col("_offset"), width),
            ["_offset", "_length"],
            max_groups,
        )
        self._wholes = _HashBitmapFilter(self._terms, F.col("term"), [], 1)

    def matches(self, rows: DataFrame, text: Column) -> DataFrame:
        """Return one row per input row and matching term row, with the columns of both. Supports streaming input."""
        width = F.col("_width")
        start = F.col("_probe") - F.col("_offset")
        length = F.col("_length")
        probes = (
            rows.withColumn("_bytes", text.cast("binary"))
            .withColumn("_width", F.explode(constant_array(self._widths, "array<int>")))
            .withColumn(
                "_probe",
                F.explode(F.sequence(F.lit(0), F.length("_bytes"), _stride(width))),
            )
        )
        is_valid_span = (
            (self._width_of(length) == width)
            & (start >= 0)
            & (start + length <= F.length("_bytes"))
        )
        candidates = self._beginnings.sift(
            probes, _probe(F.col("_bytes"), F.col("_probe"), width), is_valid_span
        )
        substrings = candidates.withColumn(
            "term", F.substr("_bytes", start + 1, length).cast("string")
        )
        is_last_occurrence = ~_has_later_occurrence(F.col("_bytes"), start, length)
        matched = self._wholes.sift(substrings, F.col("term"), is_last_occurrence).join(
            self._terms, "term"
        )
        return matched.drop("_bytes", "_width", "_probe", "_offset", "_length")

    def without_matches(self, rows: DataFrame, text: Column, key: Columns) -> DataFrame:
        """Return the rows whose text contains no term. ``key`` must uniquely identify each row."""
        return rows.join(
            self.matches(rows, text).select(*as_list(key)), key, "left_anti"
        )

    def _width_of(self, length: Column) -> Column:
        return F.coalesce(
            *(F.when(length >= width, width) for width in reversed(self._widths))
        )


class _HashBitmapFilter:
    """Single-hash Bloom filter with a separate bitmap for each of up to ``max_groups`` groups of ``kept`` columns."""

    def __init__(
        self, rows: DataFrame, value: Column, kept: list[str], max_groups: int
    ):
        self._slots = max(SIEVE_ROWS // max_groups, 1)
        slot, bit_mask = self._place_of(value)
        self.bits = rows.groupBy(slot.alias("_slot"), *kept).agg(
            F.bit_or(bit_mask).alias("_bits")
        )

    def sift(self, rows: DataFrame, value: Column, check: Column) -> DataFrame:
        """Return the rows whose value may be in the filter and that satisfy ``check``, adding the ``kept`` columns.

        ``check`` is evaluated only on bitmap hits. Wrapping it in ``when`` also hides it from the planner, so the
        join keeps a single integer key, which Spark looks up several times faster than a composite key.
        """
        slot, bit_mask = self._place_of(value)
        passes_filter = F.when(F.col("_bits").bitwiseAND(bit_mask) != 0, check)
        return rows.join(
            F.broadcast(self.bits), (slot == F.col("_slot")) & passes_filter
        ).drop("_slot", "_bits")

    def _place_of(self, value: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(value)
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), hashed.bitwiseAND(63).cast("int")
        )
        return F.shiftrightunsigned(hashed, 6) % self._slots, bit_mask


def get_rule_terms(rules: DataFrame, topic: str, action: str) -> DataFrame:
    """Return the lowercased terms in a rule table for the given topic and action."""
    condition = (F.col("topic") == topic) & (F.col("action") == action)
    return rules.filter(condition).select(F.lower("term").alias("term"))


def _has_later_occurrence(text: Column, start: Column, length: Column) -> Column:
    """Check whether the ``length`` bytes at ``start`` occur again at a later offset in the text.

    The lookahead grows in steps, so the cost is proportional to the distance to the next occurrence.
    Summed over all occurrences of a term, it is linear in the length of the text.
    """
    substring = F.substr(text, start + 1, length)
    remaining_length = F.length(text) - start
    lookahead_checks = [
        (remaining_length > lookahead)
        & F.contains(F.substr(text, start + 2, length + lookahead), substring)
        for lookahead in REACHES
    ]
    return reduce(
        or_, [*lookahead_checks, F.contains(F.substr(text, start + 2), substring)]
    )


def _stride(width: Column) -> Column:
    return F.shiftright(width + 1, 1)


def _probe(text: Column, offset: Column, width: Column) -> Column:
    """Extract the probe n-gram at ``offset``, sized so that any span of ``width`` bytes contains a full probe."""
    return F.substr(text, offset + 1, width - _stride(width) + 1)
