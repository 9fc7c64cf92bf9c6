"""Deduplicate substrings across a corpus using longest previous factors over a sparse suffix array.

Spark sorts the suffixes selected by ``anchors`` in byte order. Each task processes its partition of that
array in chunks of ``STRETCH_ROWS`` suffixes. The previous and next smaller positions in suffix order give
each suffix its longest earlier match. The order of suffixes that start before an anchor is induced from
the anchors' order, only at offsets where the text preceding the anchors diverges.

A substring too frequent to fit in one chunk is tracked across chunk boundaries. Text that a suffix may
share with other chunks is carried over to a second array, sorted by the reversed text. Anything still
unresolved goes on to arrays of individual windows, each array a small fraction of the previous one. So no
task has to collect all occurrences of a substring, and the result is exact.

All functions treat text as UTF-8 bytes and null as empty. The corpus is ordered by the integer ``doc_id``,
and matches never cross document boundaries. Rows with a null id are dropped, and duplicate ids keep only
the lexicographically greatest text. Empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postharbor.functions.text import evaluate_once
from postharbor.llm.anchors import (
    SPANS_TYPE,
    SUFFIX_SCHEMA,
    SUFFIX_ARROW_SCHEMA,
    AnchorSelector,
    build_anchored_suffixes,
    suspects,
)
from postharbor.llm.corpus import deduplicate_by_id, quoted
from postharbor.llm.suffixes import longest_previous_factors
from postharbor.llm.texts import limit_arrow_batch_size
from postharbor.operators.combine import union_by_name
from postharbor.session import SHUFFLE_PARTITIONS_KEY
from postharbor.workspace import stage

MIN_BYTES = 400
STRETCH_ROWS = 1 << 14
# A sweep emits two kinds of rows: unresolved suffixes for the next pass, and duplicate spans.
OUTCOME = f"{SUFFIX_SCHEMA}, start int, end int"
OUTCOME_ARROW_SCHEMA = pa.schema(
    [*SUFFIX_ARROW_SCHEMA, ("start", pa.int32()), ("end", pa.int32())]
)


def compute_repeat_removals(
    docs: DataFrame, min_bytes: int = MIN_BYTES, keep_first: bool = True
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_bytes``, the sorted ``spans`` to remove, and the ``kept`` bytes.

    A byte is removed if it lies in a substring of ``min_bytes`` bytes that also starts earlier, in the same
    or another document; the occurrences may overlap. If ``keep_first`` is false, any other occurrence counts.
    Duplicates are detected on the original input. Spans are maximal and end-exclusive.
    """
    texts = _encode_texts(deduplicate_by_id(docs))
    texts_with_spans = texts.join(
        _find_repeated_spans(texts, min_bytes, keep_first), "doc_id", "left"
    ).withColumn("spans", _spans_or_empty())
    return texts_with_spans.select(
        "doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        "spans",
        evaluate_once(
            F.col("bytes"), lambda text: _text_outside_spans(text, F.col("spans"))
        )
        .cast("binary")
        .alias("kept"),
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, keep_first: bool = True
) -> DataFrame:
    """Remove the spans found by ``compute_repeat_removals`` from each document, preserving all other columns.

    A multi-byte character that is only partly inside a span is kept whole. Null text stays null.
    """
    docs = deduplicate_by_id(docs)
    spans = _find_repeated_spans(_encode_texts(docs), min_bytes, keep_first)
    rows = docs.select(
        "doc_id", F.struct(*map(quoted, docs.columns)).alias("row")
    ).join(spans, "doc_id", "left")
    deduped_text = evaluate_once(
        F.col("row.text").cast("binary"),
        lambda text: _text_outside_spans(text, _align_spans_to_characters(text)),
    )
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(deduped_text)
    return rows.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, keep_first: bool
) -> DataFrame:
    """Return the duplicate ``spans`` per ``doc_id``, omitting documents that have none."""
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    spark = texts.sparkSession
    selector = AnchorSelector(min_bytes)
    with limit_arrow_batch_size(spark):
        candidates = suspects(texts, selector)
        span_dfs = [candidates.select("doc_id", F.inline("loops"))]
        suffixes, n_suffixes = (
            build_anchored_suffixes(texts, candidates),
            candidates.agg(F.sum(F.size("anchors"))).first()[0],
        )
        sweep_classes = chain([_Sweep], repeat(_BackwardSweep))
        while n_suffixes:
            sweep = next(sweep_classes)(
                selector,
                keep_first,
                STRETCH_ROWS,
                has_borders=n_suffixes > STRETCH_ROWS,
            )
            n_partitions = min(
                -(-n_suffixes // STRETCH_ROWS),
                int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
            )
            sorted_suffixes = suffixes.repartitionByRange(
                n_partitions, "ahead", "doc_id", "at"
            ).sortWithinPartitions("ahead")
            sweep_output = stage(sorted_suffixes.mapInArrow(sweep, OUTCOME), "factors")
            span_dfs.append(
                sweep_output.filter(F.col("start").isNotNull()).select(
                    "doc_id", "start", "end"
                )
            )
            suffixes = sweep_output.filter(F.col("start").isNull()).drop("start", "end")
            n_suffixes = suffixes.count() if sweep.has_borders else 0
    return _merge_spans(union_by_name(*span_dfs))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans within each document."""
    window = Window.partitionBy("doc_id").orderBy("start", "end")
    starts_new_span = F.col("start") > F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("apart", starts_new_span)
        .withColumn("span", F.count_if("apart").over(window))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


@dataclass(frozen=True)
class _Sweep:
    """One pass over sorted suffixes. Unresolved ones are emitted reversed, to be sorted by their preceding text."""

    anchoring: AnchorSelector
    keep_first: bool
    stretch_rows: int
    has_borders: bool

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _rechunk_batches(batches, self.stretch_rows):
            chunk = _SuffixChunk(suffixes)
            behind, ahead = np.zeros((2, len(suffixes)), np.int64)
            resolved = np.zeros(len(suffixes), bool)
            for rows, depth, length, sources in chunk.earlier_matches(self.anchoring):
                for duplicate_rows in [rows] if self.keep_first else [rows, sources]:
                    np.maximum.at(behind, duplicate_rows, depth)
                    np.maximum.at(ahead, duplicate_rows, length)
                # The earlier occurrence covers everything this suffix could share with another chunk.
                resolved[rows] |= (depth == chunk.behind.sizes[rows]) & (
                    length >= chunk.to_border[rows]
                )

            has_match = ahead > 0
            start, end = self._span(
                chunk.at[has_match], behind[has_match], ahead[has_match]
            )
            yield pa.record_batch(
                [chunk.doc_id[has_match], *[pa.nulls(len(start))] * 3, start, end],
                OUTCOME_ARROW_SCHEMA,
            )
            if self.has_borders:
                min_lcp = np.maximum(
                    self.anchoring.length - chunk.behind.sizes, self.anchoring.core
                )
                unresolved = np.flatnonzero((chunk.to_border >= min_lcp) & ~resolved)
                next_pass_rows = self._open(
                    suffixes.take(unresolved), chunk.to_border[unresolved]
                )
                while batch_rows := list(islice(next_pass_rows, self.stretch_rows)):
                    yield pa.RecordBatch.from_pylist(batch_rows, OUTCOME_ARROW_SCHEMA)

    def _open(
        self, suffixes: pa.RecordBatch, boundary_lcps: np.ndarray
    ) -> Iterator[dict]:
        for suffix, lcp in zip(suffixes.to_pylist(), boundary_lcps):
            for at, ahead, behind in self._passed_on(
                suffix["at"], suffix["ahead"][:lcp], suffix["behind"]
            ):
                yield {
                    "doc_id": suffix["doc_id"],
                    "at": at,
                    "ahead": ahead,
                    "behind": behind,
                }

    def _span(
        self, at: np.ndarray, behind: np.ndarray, ahead: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return at - behind, at + ahead

    def _passed_on(
        self, at: int, ahead: bytes, behind: bytes
    ) -> Iterator[tuple[int, bytes, bytes]]:
        core_length = self.anchoring.core
        yield at + core_length, ahead[:core_length][::-1] + behind, ahead[core_length:]


class _BackwardSweep(_Sweep):
    """A pass over reversed text. Unresolved suffixes are emitted as individual fixed-length windows."""

    def _span(
        self, at: np.ndarray, behind: np.ndarray, ahead: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return at - ahead, at + behind

    def _passed_on(
        self, at: int, ahead: bytes, behind: bytes
    ) -> Iterator[tuple[int, bytes, bytes]]:
        context = behind[::-1] + ahead
        window_size = self.anchoring.length
        for offset in range(len(context) - window_size + 1):
            yield at + len(behind) - offset, context[offset : offset + window_size], b""


class _SuffixChunk:
    """Consecutive rows of a sparse suffix array.

    ``to_border`` is each row's longest common prefix (LCP) length with the first or last row, whichever is greater.
    """

    def __init__(self, suffixes: pa.RecordBatch):
        self.doc_id = suffixes["doc_id"].to_numpy()
        self.at = suffixes["at"].to_numpy()
        self.ahead = _ByteStringMatrix(suffixes["ahead"])
        self.behind = _ByteStringMatrix(suffixes["behind"])
        self._positions = np.argsort(np.lexsort((self.at, self.doc_id)))
        self._rows = rows = np.arange(len(suffixes))
        self.to_border = np.maximum(
            self.ahead.common(rows, rows[:1]), self.ahead.common(rows, rows[-1:])
        )

    def earlier_matches(self, selector: AnchorSelector) -> Iterator[np.ndarray]:
        """Yield rows that match an earlier occurrence from ``depth`` bytes before the anchor to ``length`` after it.

        Rows that share the text preceding their anchors are already sorted by the suffixes starting at that text.
        So longest previous factors are computed once per group, which is then split on the next preceding byte.
        """
        rows = self._rows
        group_keys = np.zeros(len(self._rows), np.int64)
        while len(rows):
            lcp = np.append(
                0,
                self.ahead.common(rows[:-1], rows[1:])
                * (group_keys[:-1] == group_keys[1:]),
            )
            lcp[lcp < selector.core] = 0
            matches_neighbour = (lcp > 0) | (np.roll(lcp, -1) > 0)
            rows = rows[matches_neighbour]
            lcp = lcp[matches_neighbour]
            group_starts = np.flatnonzero(lcp == 0)
            group_ids = np.cumsum(lcp == 0) - 1
            depth = np.minimum.reduceat(
                self.behind.common(rows, rows[group_starts][group_ids]), group_starts
            )[group_ids]

            length, source = longest_previous_factors(self._positions[rows], lcp)
            matches = np.stack([rows, depth, length, rows.take(source, mode="clip")])
            yield matches[:, depth + length >= selector.length]

            rows, group_ids, depth = np.stack([rows, group_ids, depth])[
                :, depth < self.behind.sizes[rows]
            ]
            group_keys = group_ids * 256 + self.behind.bytes[rows, depth]
            sort_order = np.argsort(group_keys, kind="stable")
            rows = rows[sort_order]
            group_keys = group_keys[sort_order]


class _ByteStringMatrix:
    """Byte strings stored as the rows of a zero-padded matrix."""

    def __init__(self, strings: pa.Array):
        self.sizes = pc.binary_length(strings).to_numpy().astype(np.int64)
        width = int(self.sizes.max()) + 1
        self.bytes = (
            strings.to_numpy(zero_copy_only=False)
            .astype(f"S{width}")
            .view(np.uint8)
            .reshape(-1, width)
        )

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length for each pair of rows."""
        mismatch = self.bytes[left] != self.bytes[right]
        mismatch[:, -1] = True
        return np.minimum(
            mismatch.argmax(axis=1), np.minimum(self.sizes[left], self.sizes[right])
        )


def _rechunk_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    remainder: list[pa.RecordBatch] = []
    for batch in batches:
        buffer = pa.concat_batches([*remainder, batch])
        while len(buffer) >= rows:
            yield buffer[:rows]
            buffer = buffer[rows:]
        remainder = [buffer] if len(buffer) else []
    yield from remainder


def _encode_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("bytes")
    )


def _spans_or_empty() -> Column:
    return F.coalesce("spans", F.array().cast(SPANS_TYPE))


def _text_outside_spans(text: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans into a string."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text))
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substr(text, start + 1, end - start).cast("string"),
    )
    return F.array_join(parts, "")


def _align_spans_to_characters(text: Column) -> Column:
    """Shrink the ``spans`` to UTF-8 character boundaries, dropping any that become empty."""

    def nearest_boundary(offset: Column, step: int) -> Column:
        def is_char_boundary(position: Column) -> Column:
            return ~F.substr(text, position + 1, F.lit(1)).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            )

        return F.coalesce(
            *(
                F.when(is_char_boundary(offset + step * i), offset + step * i)
                for i in range(4)
            ),
            offset,
        )

    def shrink_span(span: Column) -> Column:
        return F.struct(
            nearest_boundary(span["start"], 1).alias("start"),
            nearest_boundary(span["end"], -1).alias("end"),
        )

    return F.filter(
        F.transform("spans", shrink_span), lambda span: span["start"] < span["end"]
    )
