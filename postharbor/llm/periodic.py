"""Detect periodic runs (repetition loops), which are common in generated and scraped text.

A run with period ``q`` contains an aligned block of ``2**k <= q`` words that recurs ``q`` words later. So for
every aligned block, we look up its occurrences in the adjacent window. A block's occurrences form a range of
the suffix array, and a wavelet tree over that array returns the first two inside the window. All occurrences
in the window form one arithmetic progression, so at most three of them can give the period of a run. Each
candidate is verified by extending the match in both directions. Results are exact and do not rely on hashing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from postharbor.llm.suffixes import SuffixArray, WaveletTree
from postharbor.llm.texts import (
    END_BYTE,
    NOT_SPACE,
    TextBatch,
    TokenBatch,
    lengths_to_offsets,
    owners,
    apply_text_udf,
)

RUNS_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"


@dataclass(frozen=True)
class RunFinder:
    """Finds all runs of at least ``min_words`` words that repeat their smallest period at least ``min_repeats`` times.

    Words are split on ASCII whitespace, indexed from 0, and compared exactly. Runs are maximal: they cannot
    be extended by an adjacent word. Runs with different periods may overlap or nest.

    The public methods return column expressions, so duplicate rows get the same result and other columns
    are unaffected. Null text is treated as empty and has no runs. Long texts are never truncated.
    """

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self):
        if self.min_repeats < 3 or self.min_words < 1:
            raise ValueError(
                "a run must have a word and repeat its period at least three times"
            )

    def runs(self, text: Column | str = "text") -> Column:
        """Return each run's ``start``, ``length`` and ``period`` in words, sorted by start and then by period."""

        def runs(texts: pa.Array) -> pa.Array:
            words = TextBatch(texts).words()
            return _build_run_lists(words, *self._find(words))

        return apply_text_udf(runs, RUNS_TYPE, text)

    def collapse(self, text: Column | str = "text") -> Column:
        """Return the ``runs`` and the space-joined ``collapsed`` text, with each run reduced to its first period."""

        def collapse(texts: pa.Array) -> pa.Array:
            words = TextBatch(texts).words()
            start, end, period = self._find(words)
            fields = [
                _build_run_lists(words, start, end, period),
                _remove_word_ranges(words, start + period, end),
            ]
            return pa.StructArray.from_arrays(fields, ["runs", "collapsed"])

        return apply_text_udf(
            collapse, f"struct<runs: {RUNS_TYPE}, collapsed: string>", text
        )

    def without_loops(self, text: Column | str = "text") -> Column:
        """Remove the words that ``collapse`` drops, along with the whitespace preceding each.

        All other bytes are preserved, including line breaks and indentation. Text without runs is unchanged.
        """

        def without_loops(array: pa.Array) -> pa.Array:
            texts = TextBatch(array)
            words, word_starts = texts.runs(NOT_SPACE)
            start, end, period = self._find(words)
            word_ends = (
                word_starts + pc.binary_length(words.vocabulary).to_numpy()[words.ids]
            )
            keep_mask = _mask_outside_ranges(
                word_ends[start + period - 1], word_ends[end - 1], len(texts.data)
            ) & (texts.data != END_BYTE)
            buffers = [
                None,
                pa.py_buffer(lengths_to_offsets(keep_mask)[texts.bounds]),
                pa.py_buffer(texts.data[keep_mask]),
            ]
            return pa.Array.from_buffers(pa.large_string(), len(texts), buffers).cast(
                pa.string()
            )

        return apply_text_udf(without_loops, "string", text)

    def _find(self, words: TokenBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and period of every run, with start and end as indices into ``words.ids``."""
        # Give each text a disjoint symbol range and a sentinel so that matches cannot cross text boundaries.
        bounds = words.bounds + np.arange(len(words.bounds))
        text_ids = owners(bounds)
        suffix_array = SuffixArray(
            text_ids * (len(words.vocabulary) + 1)
            + np.insert(words.ids + 1, words.bounds[1:], 0)
        )

        block, period = np.concatenate(
            [np.empty((2, 0), np.int64), *self._candidates(suffix_array)], axis=1
        )
        start = block - suffix_array.common_before(block, block + period)
        end = block + period + suffix_array.common_after(block, block + period)
        long_enough = end - start >= np.maximum(
            self.min_words, self.min_repeats * period
        )
        start = start[long_enough]
        end = end[long_enough]
        period = period[long_enough]

        # Deduplicate, keeping the smallest period: a run is found from many blocks and at multiples of its period.
        by_period = np.argsort(period)
        unique_idx = by_period[
            np.unique((start * len(text_ids) + end)[by_period], return_index=True)[1]
        ]
        sorted_idx = unique_idx[np.lexsort((period[unique_idx], start[unique_idx]))]
        sentinels_before = text_ids[start[sorted_idx]]
        return (
            start[sorted_idx] - sentinels_before,
            end[sorted_idx] - sentinels_before,
            period[sorted_idx],
        )

    def _candidates(self, suffix_array: SuffixArray) -> Iterator[np.ndarray]:
        """Yield two-row arrays of block starts and candidate periods. Every run has a candidate with its period."""
        # Even the shortest run contains a block at this level, so these blocks also cover all shorter periods.
        min_level = ((self.min_words + 2) // 3).bit_length() - 1
        levels = range(min_level, len(suffix_array.names) - 1)
        tree = WaveletTree(suffix_array.order) if levels else None
        for level in levels:
            block_size = 1 << level
            blocks = np.arange(0, len(suffix_array.order), block_size)
            lo, hi = suffix_array.occurrences(level, blocks)
            repeated_blocks = np.stack([blocks, lo, hi])[:, hi - lo > 1]
            for min_period, period_limit in [
                (block_size, 2 * block_size),
                *[(1, block_size)] * (level == min_level),
            ]:
                yield from _find_candidate_periods(
                    suffix_array, tree, repeated_blocks, min_period, period_limit
                )


def strongest_run(runs: Column | str) -> Column:
    """Return the first run with the highest length-to-period ratio, or null if there are no runs."""

    def max_by_ratio(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_ratio)


def _find_candidate_periods(
    suffix_array: SuffixArray,
    tree: WaveletTree,
    repeated_blocks: np.ndarray,
    min_period: int,
    period_limit: int,
) -> Iterator[np.ndarray]:
    """Yield block starts with their candidate periods in ``[min_period, period_limit)``.

    If a block occurs twice in such a narrow window, the block and both occurrences lie in periodic regions
    whose period is the distance between the two occurrences. A run with a longer period must repeat one end
    of the region, so only occurrences at the same distance from an end as the block can belong to such a run.
    """
    block, lo, hi = repeated_blocks
    first_match = tree.successor(lo, hi, block + min_period)
    block, lo, hi, first_match = np.vstack([repeated_blocks, first_match])[
        :, (first_match >= 0) & (first_match < block + period_limit)
    ]
    yield np.stack([block, first_match - block])

    second_match = tree.successor(lo, hi, first_match + 1)
    block, first_match, step = np.stack(
        [block, first_match, second_match - first_match]
    )[:, (second_match >= 0) & (second_match < block + period_limit)]
    for match_length, sign in (
        (suffix_array.common_after, 1),
        (suffix_array.common_before, -1),
    ):
        distance = (
            first_match
            - block
            + sign
            * (
                match_length(first_match, first_match + step)
                - match_length(block, block + step)
            )
        )
        yield np.stack([block, distance])[
            :, (distance > first_match - block) & (distance < period_limit)
        ]


def _build_run_lists(
    words: TokenBatch, start: np.ndarray, end: np.ndarray, period: np.ndarray
) -> pa.Array:
    bounds = np.searchsorted(start, words.bounds)
    fields = [start - words.bounds[owners(bounds)], end - start, period]
    runs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
    return pa.ListArray.from_arrays(bounds.astype(np.int32), runs)


def _remove_word_ranges(
    words: TokenBatch, start: np.ndarray, end: np.ndarray
) -> pa.Array:
    """Drop the words in the given ranges and join each text's remaining words with spaces."""
    keep_mask = _mask_outside_ranges(start, end, len(words.ids))
    word_lists = pa.LargeListArray.from_arrays(
        lengths_to_offsets(keep_mask)[words.bounds],
        words.vocabulary.take(words.ids[keep_mask]),
    )
    return pc.binary_join(word_lists, pa.scalar(" ", pa.large_string())).cast(
        pa.string()
    )


def _mask_outside_ranges(start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true outside the given ranges, which may overlap."""
    return (
        np.cumsum(
            np.bincount(start, minlength=size + 1)
            - np.bincount(end, minlength=size + 1)
        )[:-1]
        == 0
    )
