"""Executor-side routines for near-duplicate detection: shingling, MinHash signatures and pair verification."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from postharbor.llm.texts import TextBatch, lengths_to_offsets, distinct_pairs, owners

Count = TypeVar("Count", np.ndarray, Column)

# Signatures keep 16 bits of each minimum, so different minima collide with probability 1/65,536.
SIGNATURE_DTYPE = np.dtype("<u2")
SKETCH_TYPE = "struct<n_shingles: long, digest: binary, signature: binary>"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ShingleSets:
    """The distinct shingles of each text in a batch, encoded as collision-free integer ids."""

    def __init__(self, array: pa.Array, width: int):
        self.texts = TextBatch(array, lower=True)
        self._words = words = self.texts.words()
        pad_id = len(words.vocabulary)
        word_counts = np.diff(words.bounds)
        padded = np.insert(
            words.ids.astype(np.int64), np.repeat(words.bounds[1:], width - 1), pad_id
        )
        offsets = lengths_to_offsets(
            np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
        )
        text_idx = owners(offsets)
        starts = (
            np.arange(len(text_idx))
            - offsets[text_idx]
            + words.bounds[text_idx]
            + text_idx * (width - 1)
        )
        self._columns = [padded[starts + step] for step in range(width)]

        self._numbers = self._columns[0]
        for column in self._columns[1:]:
            self._numbers = pd.factorize(self._numbers * (pad_id + 1) + column)[0]
        self._marked = np.zeros(self._numbers.max(initial=-1) + 1, bool)
        text_idx, self.members = distinct_pairs(text_idx, self._numbers)
        self.bounds = np.searchsorted(text_idx, np.arange(len(array) + 1))
        self.sizes = np.diff(self.bounds)

    def overlaps(self, text_idx: int, other_idx: np.ndarray) -> np.ndarray:
        """Count the shingles that the text at ``text_idx`` shares with each text in ``other_idx``."""
        shingle_ids = self.members[self.bounds[text_idx] : self.bounds[text_idx + 1]]
        offsets = lengths_to_offsets(self.sizes[other_idx])
        positions = np.arange(offsets[-1]) + np.repeat(
            self.bounds[other_idx] - offsets[:-1], self.sizes[other_idx]
        )
        self._marked[shingle_ids] = True
        cumulative_matches = lengths_to_offsets(self._marked[self.members[positions]])
        self._marked[shingle_ids] = False
        return np.diff(cumulative_matches[offsets])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle in ``members``. Hashes are stable across batches."""
        vocabulary = np.append(
            self._words.vocabulary.cast(pa.large_binary()).to_numpy(
                zero_copy_only=False
            ),
            None,
        )
        vocabulary[-1] = b""
        word_hashes = pd.util.hash_array(vocabulary, categorize=False)
        combined = np.zeros(len(self._numbers), np.uint64)
        for column in self._columns:
            combined = (
                combined ^ combined >> np.uint64(29) ^ word_hashes[column]
            ) * _ODD_MULTIPLIER
        hash_by_id = np.empty(len(self._marked), np.uint64)
        hash_by_id[self._numbers] = combined
        return hash_by_id[self.members]


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters that control the similarity threshold and recall.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``min_percent``. A pair becomes a candidate if its signatures match in any of ``bands`` bands
    of ``rows`` values. With the defaults, the false-negative rate is 3e-6 at exactly 80% similarity and
    7e-9 at 85%. Candidates are compared ``batch`` values at a time and pruned once the posterior
    probability of meeting the threshold falls below ``miss_probability``.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    rows: int = 5
    batch: int = 32
    miss_probability: float = 1e-7
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.rows, self.batch) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "sizes must be positive, and min_percent must lie between 1 and 100"
            )

    @property
    def length(self) -> int:
        """The number of values in a signature."""
        return self.bands * self.rows

    def sketch(self, array: pa.Array) -> pa.Array:
        """Return each text's shingle count, SHA-256 digest (for exact deduplication) and MinHash signature."""
        sets = ShingleSets(array, self.shingle_words)
        hashes = (sets.hashes() >> np.uint64(32)).astype(np.uint32)
        non_empty = np.flatnonzero(sets.sizes)
        permutations = np.random.RandomState(self.seed).randint(
            0, 2**32, (self.length, 2), np.uint32
        )
        signatures = np.zeros((len(array), self.length), SIGNATURE_DTYPE)
        permuted = np.empty_like(hashes)
        for position, (factor, shift) in enumerate(permutations):
            np.multiply(hashes, factor | np.uint32(1), out=permuted)
            permuted += shift
            signatures[non_empty, position] = np.minimum.reduceat(
                permuted, sets.bounds[non_empty]
            )
        raw = memoryview(sets.texts.raw)
        offsets = sets.texts.bounds.tolist()
        digests = [
            hashlib.sha256(raw[start:end]).digest()
            for start, end in zip(offsets, offsets[1:])
        ]
        columns = [
            sets.sizes,
            digests,
            [signature.tobytes() for signature in signatures],
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "digest", "signature"]
        )

    def shingle_hashes(self, array: pa.Array) -> pa.Array:
        """Return the hashes of each text's distinct shingles."""
        sets = ShingleSets(array, self.shingle_words)
        return pa.ListArray.from_arrays(
            sets.bounds.astype(np.int32), sets.hashes().view(np.int64)
        )

    def signatures(self, array: pa.Array) -> np.ndarray:
        """Decode binary signatures into a matrix with one row per signature."""
        return np.frombuffer(
            b"".join(array.to_numpy(zero_copy_only=False)), SIGNATURE_DTYPE
        ).reshape(-1, self.length)

    def required_matches(self) -> list[tuple[int, int]]:
        """Return (values compared so far, minimum matches to avoid pruning) for each comparison batch.

        With a uniform prior, ``m`` matches in ``n`` values give the similarity a Beta(m + 1, n - m + 1)
        posterior. Its mass above the threshold ``t`` equals the binomial probability of at most ``m``
        successes in ``n + 1`` trials with success probability ``t``.
        """
        t, thresholds = self.min_percent / 100, []
        for n in [*range(self.batch, self.length, self.batch), self.length]:
            cdf = accumulate(
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
                for m in range(n + 1)
            )
            thresholds.append(
                (n, min(n, sum(mass < self.miss_probability for mass in cdf)))
            )
        return thresholds

    def may_link(self, size: Count, other_size: Count, max_overlap: Count) -> Count:
        """Check if sets of these sizes can meet the Jaccard threshold with at most ``max_overlap`` shared items."""
        return 100 * max_overlap >= self.min_percent * (size + other_size - max_overlap)


def filter_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    thresholds: list[tuple[int, int]],
) -> np.ndarray:
    """Return the indices of the pairs that pass the sequential signature test."""
    active = np.arange(len(left))
    matches = np.zeros(len(left), np.int64)
    start = 0
    for end, min_matches in thresholds:
        if not len(active):
            break
        batch = signatures[:, start:end]
        matches = matches + np.count_nonzero(
            batch[left[active]] == batch[right[active]], axis=1
        )
        active = active[matches >= min_matches]
        matches = matches[matches >= min_matches]
        start = end
    return active


def prune_tiles(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    """Explode each tile's ``members``, keeping only those in a candidate pair that passes pruning."""
    for batch in batches:
        members = batch["members"].flatten()
        is_candidate = np.zeros(len(members), bool)
        for _, left, right in _candidates(batch, minhash):
            is_candidate[left] = is_candidate[right] = True
        tiles = batch.drop_columns("members").take(
            pc.list_parent_indices(batch["members"]).filter(is_candidate)
        )
        yield tiles.append_column("member", members.filter(is_candidate))


def verify_tiles(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    """Yield edges between components, verified by exact Jaccard similarity on the members' ``text``.

    Pairs already connected by earlier edges in the tile are skipped, so there are fewer edges than members.
    """
    for batch in batches:
        members, edges = batch["members"].flatten(), []
        component = members.field("component").to_numpy()
        for tile, left, right in _candidates(batch, minhash):
            sets = ShingleSets(members.field("text")[tile], minhash.shingle_words)
            labels = component[tile].copy()
            for probe, targets in zip(
                *_group_by_key(left - tile.start, right - tile.start), strict=True
            ):
                targets = targets[labels[targets] != labels[probe]]
                overlap = sets.overlaps(probe, targets)
                is_match = minhash.may_link(
                    sets.sizes[probe], sets.sizes[targets], overlap
                )
                for target_label in np.unique(labels[targets[is_match]]):
                    edges.append((labels[probe], target_label))
                    labels[labels == target_label] = labels[probe]
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["left", "right"]
        )


def _candidates(
    batch: pa.RecordBatch, minhash: MinHash
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For each tile with candidates, yield its slice of the batch's members and its pairs, sorted by probe.

    A probe (a member with ``seeks`` set) is paired with the targets in the bucket's largest component and
    in components with smaller ids. A pair that collides in several bands is emitted only for the first.
    """
    members = batch["members"].flatten()
    thresholds = minhash.required_matches()
    signatures = minhash.signatures(members.field("signature"))
    fields = map(
        members.field, ("component", "n_shingles", "shareable", "seeks", "in_largest")
    )
    component, size, overlap_bound, is_probe, in_largest = (
        field.to_numpy(zero_copy_only=False) for field in fields
    )
    offsets = lengths_to_offsets(batch["members"].value_lengths().to_numpy()).tolist()
    for band, start, end in zip(batch["band"].to_pylist(), offsets, offsets[1:]):
        tile = np.arange(start, end)
        probes = tile[is_probe[tile]][:, None]
        targets = tile[~is_probe[tile]]
        is_eligible = in_largest[targets] | (component[targets] < component[probes])
        max_overlap = np.minimum(overlap_bound[probes], overlap_bound[targets])
        row, column = np.nonzero(
            is_eligible & minhash.may_link(size[probes], size[targets], max_overlap)
        )
        passed = filter_candidate_pairs(
            signatures, probes[row, 0], targets[column], thresholds
        )
        left = probes[row[passed], 0]
        right = targets[column[passed]]
        if band and len(left):
            prefix = signatures[:, : band * minhash.rows]
            already_seen = (
                (prefix[left] == prefix[right])
                .reshape(len(left), band, -1)
                .all(axis=2)
                .any(axis=1)
            )
            left = left[~already_seen]
            right = right[~already_seen]
        if len(left):
            yield slice(start, end), left, right


def _group_by_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    unique_keys, starts = np.unique(keys, return_index=True)
    return unique_keys, np.split(values, starts[1:])
