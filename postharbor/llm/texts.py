"""Flat-array representations of text batches, for vectorized processing without looping over words or bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from string import whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from postharbor.session import defaults

# This byte never occurs in valid UTF-8, so it is safe to use as a separator between texts.
END_BYTE = 0xFF
# Intermediate arrays take tens of bytes per byte of text, so batches are processed in chunks of this size.
CHUNK_BYTES = 1 << 21


def byte_class(members: Iterable[int]) -> bytes:
    """Build a lookup table matching the given bytes, for ``TextBatch.mask`` and ``TextBatch.runs``."""
    members = set(members) - {END_BYTE}
    return bytes(byte in members for byte in range(256))


NOT_SPACE = byte_class(set(range(256)) - set(whitespace.encode()))


def sanitize_text(text: str | Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: str | Column
) -> Column:
    """Apply ``func`` to sanitized text as a chunked Arrow UDF. It must return one value per input text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in pieces(texts)])

    return F.arrow_udf(apply, return_type)(sanitize_text(text))


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to a few chunks, since the executor and its Python worker each hold one off-heap."""
    return defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * CHUNK_BYTES)}
    )


def pieces(texts: pa.Array) -> Iterator[slice]:
    """Return slices that split a batch into chunks of about ``CHUNK_BYTES``, without splitting any text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64) // CHUNK_BYTES
    )
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return each item's parent index: the index of the range in ``offsets`` that contains it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges with these lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort the element-wise pairs of two arrays of non-negative integers below 2^31."""
    keys = np.sort(first.astype(np.int64) << 32 | second)
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return keys >> 32, keys & 0xFFFFFFFF


@dataclass(frozen=True)
class TokenBatch:
    """Dictionary-encoded tokens: text ``i`` has ``ids[bounds[i]:bounds[i + 1]]``, which index ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, bounds: np.ndarray) -> TokenBatch:
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)


class TextBatch:
    """Texts concatenated into one UTF-8 buffer, each followed by ``padding`` copies of ``END_BYTE``."""

    def __init__(self, texts: pa.Array, lower: bool = False, padding: int = 1):
        encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        joined = (bytes([END_BYTE]) * padding).join([*encoded, b""])
        self.raw = joined.lower() if lower else joined
        self.data = np.frombuffer(self.raw, np.uint8)
        self.sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
        self.bounds = lengths_to_offsets(self.sizes + padding)

    def __len__(self) -> int:
        return len(self.sizes)

    def mask(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.raw.translate(lookup_table), bool)

    def runs(self, lookup_table: bytes) -> tuple[TokenBatch, np.ndarray]:
        """Return the maximal runs of bytes in a ``byte_class`` as tokens, with their start offsets."""
        in_class = self.mask(lookup_table)
        edges = np.flatnonzero(np.diff(in_class, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(ends - starts)),
            pa.py_buffer(self.data[in_class]),
        ]
        tokens = pa.Array.from_buffers(pa.large_string(), len(starts), buffers)
        return TokenBatch.of(tokens, np.searchsorted(starts, self.bounds)), starts

    def words(self) -> TokenBatch:
        """Tokenize the texts on ASCII whitespace."""
        return self.runs(NOT_SPACE)[0]

    def text_at(self, offsets: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte offset."""
        return np.searchsorted(self.bounds, offsets, side="right") - 1

    def code_points(self, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets to code point offsets relative to the start of their texts."""
        if not len(offsets):
            return offsets
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        starts = self.bounds[self.text_at(offsets)]
        return (
            offsets
            - starts
            - (
                np.searchsorted(continuations, offsets)
                - np.searchsorted(continuations, starts)
            )
        )

    def lists(self, offsets: np.ndarray, items: pa.Array) -> pa.Array:
        """Group items into one list per text by their byte offsets, which must be in ascending order."""
        return pa.ListArray.from_arrays(
            np.searchsorted(offsets, self.bounds).astype(np.int32), items
        )
