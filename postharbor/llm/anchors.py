"""Select a sparse set of suffixes that is sufficient to find all long repeated substrings in a corpus.

Each byte window has an anchor (its minimizer): the position with the smallest hash. The anchor depends
only on the window's content, so identical windows have anchors at the same offset, and consecutive
windows usually share one. Hashes are used only to select anchors and prune those that cannot repeat,
never to decide that two texts are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postharbor.llm.corpus import keep_ids
from postharbor.llm.texts import TextBatch, pieces
from postharbor.workspace import stage

# ``ahead`` holds the bytes from the anchor on and ``behind`` the preceding bytes, reversed, within the anchor's windows.
SUFFIX_SCHEMA = "doc_id bigint, at int, ahead binary, behind binary"
SUFFIX_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "at": pa.int32(),
        "ahead": pa.binary(),
        "behind": pa.binary(),
    }
)
SPANS_TYPE = "array<struct<start: int, end: int>>"
ANCHORS_TYPE = "array<struct<start: int, at: int, end: int, fingerprint: bigint>>"
WINDOWS_PER_STEP = 1 << 15
# 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class AnchorSelector:
    """Select anchors for windows of ``length`` bytes, about one per 3/8 of the window length."""

    length: int

    @property
    def core(self) -> int:
        """The k-mer length: the number of bytes, starting at an anchor, that lie within all of its windows."""
        return max(self.length // 4, 1)

    def find(self, texts: TextBatch) -> pa.Array:
        """Return the ``anchors`` and ``loops`` (periodic spans) of each text."""
        padded = texts.raw + bytes(8)
        words = np.ndarray(len(texts.raw), "<u8", padded, strides=1)
        start, at, end = self._minimizers(words)
        text_index = texts.text_at(at)
        text_offset = texts.bounds[text_index]
        start = np.maximum(start, text_offset)
        end = np.minimum(end, text_offset + texts.sizes[text_index])
        anchors = np.stack([start, at, end, text_offset])[:, end - start >= self.length]

        fingerprints = self._fingerprints(words, anchors[1])
        keep_mask = np.ones(len(fingerprints), bool)
        periodic_spans = []
        for first, last in _find_periodic_anchor_ranges(
            texts.raw, *anchors[:3], fingerprints
        ):
            keep_mask[first : last + 1] = False
            periodic_spans.append(
                (anchors[0, first], anchors[2, last], anchors[3, first])
            )
        anchors = anchors[:, keep_mask]
        periodic_spans = np.array(periodic_spans, np.int64).reshape(-1, 3).T

        fields = [*(anchors[:3] - anchors[3]).astype(np.int32), fingerprints[keep_mask]]
        list_arrays = [
            texts.lists(
                anchors[1],
                pa.StructArray.from_arrays(
                    fields, ["start", "at", "end", "fingerprint"]
                ),
            ),
            texts.lists(
                periodic_spans[0],
                pa.StructArray.from_arrays(
                    np.int32(periodic_spans[:2] - periodic_spans[2]), ["start", "end"]
                ),
            ),
        ]
        return pa.StructArray.from_arrays(list_arrays, ["anchors", "loops"])

    def _minimizers(
        self, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each anchor's first window start, position and last window end. Ties go to the leftmost position."""
        num_windows = max(len(words) - self.length + 1, 0)
        kmers_per_window = self.length - self.core + 1
        position_mask = np.uint64(0xFFFFFFFF)
        positions = np.arange(WINDOWS_PER_STEP + kmers_per_window, dtype=np.uint64)
        change_points = [np.empty((2, 0), np.int64)]
        for offset in range(0, num_windows, WINDOWS_PER_STEP):
            minima = _hash_words(
                words[
                    offset : min(offset + WINDOWS_PER_STEP, num_windows)
                    + kmers_per_window
                    - 1
                ],
                self.core,
            )
            minima = minima & ~position_mask | positions[: len(minima)]
            covered = 1
            while covered < kmers_per_window:
                stride = min(covered, kmers_per_window - covered)
                minima = np.minimum(minima[:-stride], minima[stride:])
                covered = covered + stride
            run_starts = np.append(0, np.flatnonzero(minima[1:] != minima[:-1]) + 1)
            change_points.append(
                offset
                + np.stack(
                    [run_starts, (minima[run_starts] & position_mask).astype(np.int64)]
                )
            )
        change_points = np.concatenate(change_points, axis=1)
        start, at = change_points[:, np.diff(change_points[1], prepend=-1) != 0]
        return start, at, np.append(start, num_windows)[1:] + self.length - 1

    def _fingerprints(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        state = np.zeros(len(at), np.uint64)
        for offset in range(0, self.core, 8):
            state = (state ^ state >> np.uint64(32)) * HASH_MULTIPLIER + _hash_words(
                words[at + offset], self.core - offset
            )
        return state.view(np.int64)


def suspects(texts: DataFrame, selector: AnchorSelector) -> DataFrame:
    """Return candidate documents that may contain a repeat, with their ``anchors`` and ``loops``.

    ``texts`` needs ``doc_id`` and ``bytes``. Anchors with a unique fingerprint are dropped. ``loops`` are spans
    that only continue a short periodic pattern; they are known duplicates and would need an anchor per period.
    """

    def find_anchors(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [selector.find(TextBatch(batch[chunk])) for chunk in pieces(batch)]
        )

    doc_anchors = F.arrow_udf(
        find_anchors, f"struct<anchors: {ANCHORS_TYPE}, loops: {SPANS_TYPE}>"
    )("bytes")
    doc_anchors = stage(
        texts.select("doc_id", doc_anchors.alias("found")).select("doc_id", "found.*"),
        "anchors",
    )
    # Select the unique fingerprints rather than the repeated ones to avoid joining on hot keys.
    unique_anchors = (
        doc_anchors.select(
            "doc_id", F.posexplode("anchors.fingerprint").alias("place", "fingerprint")
        )
        .groupBy("fingerprint")
        .agg(
            F.count("*").alias("times"),
            F.min("doc_id").alias("doc_id"),
            F.min("place").alias("place"),
        )
        .filter("times = 1")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("place").alias("lone"))
    )
    repeated_indices = F.array_except(
        F.transform("anchors", lambda _, index: index), F.coalesce("lone", F.array())
    )
    candidates = doc_anchors.join(unique_anchors, "doc_id", "left").filter(
        F.size("anchors") > F.zeroifnull(F.array_size("lone"))
    )
    anchors = F.transform(
        repeated_indices,
        lambda index: F.get("anchors", index).dropFields("fingerprint"),
    )
    return stage(
        candidates.select("doc_id", anchors.alias("anchors"), "loops"), "suspects"
    )


def build_anchored_suffixes(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one ``SUFFIX_SCHEMA`` row per anchor in ``candidates``, the output of ``suspects``."""

    def extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pieces(batch["bytes"]):
                rows = [
                    _build_suffix_row(doc, **anchor)
                    for doc in batch[chunk].to_pylist()
                    for anchor in doc["anchors"]
                ]
                yield pa.RecordBatch.from_pylist(rows, SUFFIX_ARROW_SCHEMA)

    return (
        keep_ids(texts, candidates)
        .join(candidates.drop("loops"), "doc_id")
        .mapInArrow(extract_suffixes, SUFFIX_SCHEMA)
    )


def _hash_words(words: np.ndarray, max_bytes: int) -> np.ndarray:
    return (
        words << np.uint64(64 - 8 * min(max_bytes, 8))
    ) * HASH_MULTIPLIER + HASH_MULTIPLIER


def _find_periodic_anchor_ranges(
    raw: bytes,
    start: np.ndarray,
    at: np.ndarray,
    end: np.ndarray,
    fingerprints: np.ndarray,
) -> Iterator:
    """Yield the first and last index of each run of anchors that repeat the preceding two, byte for byte."""
    gaps = np.diff(at)
    matches_previous = (
        (np.diff(fingerprints) == 0)
        & (np.diff(start) == gaps)
        & (np.diff(end) == gaps)
        & (start[1:] < end[:-1])
    )
    is_periodic = matches_previous[1:] & matches_previous[:-1] & (gaps[1:] == gaps[:-1])
    for first, stop in np.flatnonzero(
        np.diff(is_periodic, prepend=False, append=False)
    ).reshape(-1, 2):
        last, period = stop + 1, gaps[first]
        if (
            raw[start[first] : end[last] - period]
            == raw[start[first] + period : end[last]]
        ):
            yield first + 2, last


def _build_suffix_row(doc: dict, start: int, at: int, end: int) -> dict:
    return {
        "doc_id": doc["doc_id"],
        "at": at,
        "ahead": doc["bytes"][at:end],
        "behind": doc["bytes"][start:at][::-1],
    }
