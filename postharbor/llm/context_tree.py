"""Context tree weighting (CTW) over byte n-gram counts, computed two levels at a time in bounded-size chunks.

A byte is predicted as eight binary decisions. Each decision has a context tree over the preceding bytes,
with a Krichevsky-Trofimov (KT) estimate at each node. A node's weighted probability is the average of its
own estimate and the product over its children, which yields a mixture over all depths.

Each n-gram is packed into an integer ``token``, with the most recent context byte most significant and the
predicted byte least significant. Its ``stem`` is the context without the two oldest bytes. In the upward
pass, the two levels below each stem are aggregated into rows of a tree that is two levels shallower. That
tree is weighted recursively, and the downward pass propagates its contribution to each prediction. Skewed
stems are split into chunks (the ``piece`` column) by the next context byte, each value of which covers at
most 65,536 n-grams.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postharbor.operators.combine import union_by_name
from postharbor.workspace import stage

BITS_PER_BYTE = 8
# Stems with more rows than this are split. The chunk size scales with the table so that at most
# MAX_SPLIT_STEMS stems are split, which bounds the size of the broadcast.
PIECE_ROWS = 1024
MAX_SPLIT_STEMS = 1 << 20
_MIXTURES_SCHEMA = "token long, own array<double>, passed array<double>"
_LOG_GAMMA_TABLE = np.array(
    [math.inf, *(math.lgamma(half / 2) for half in range(1, 256))]
)


def code_lengths(counts: DataFrame, depth: int) -> DataFrame:
    """Return each ``token`` with its ``uses`` and the code length of its last byte in ``bits``.

    ``counts`` is a materialized table of distinct tokens with ``depth`` bytes of context, their ``uses`` and
    their training ``count``, which may be 0.
    """
    return _map_with_mixtures(
        counts, depth, _bits, "token long, uses long, bits double"
    )


def _map_with_mixtures(
    rows: DataFrame, depth: int, finalize: Callable[..., pa.Table], schema: str
) -> DataFrame:
    """Apply ``finalize`` to complete chunks of rows, along with the mixtures of all levels above the deepest two."""
    finalize = partial(finalize, depth=depth)
    if depth < 2:
        return _by_pieces(rows.withColumn("piece", F.lit(0)), finalize, schema)

    oversized_stems = F.broadcast(_find_oversized_stems(rows))
    num_chunks = F.coalesce("pieces", F.lit(1))

    def assign_chunks(
        table: DataFrame, bytes_below_stem: int, chunk_index: Column
    ) -> DataFrame:
        with_stem = table.withColumn(
            "stem", F.shiftright("token", BITS_PER_BYTE * bytes_below_stem)
        ).join(oversized_stems, "stem", "left")
        chunk_id = F.col("stem") * 256 + F.col("number")
        return with_stem.withColumn("number", chunk_index).select(
            chunk_id.alias("piece"), *table.columns
        )

    rows = assign_chunks(
        rows, 3, F.shiftright("token", 2 * BITS_PER_BYTE) % 256 % num_chunks
    )
    summaries = _by_pieces(
        rows,
        partial(_summarize_subtrees, depth=depth),
        "token long, count long, below array<double>",
    )
    subtree_log_probs = F.array(
        *(F.sum(F.col("below")[bit]) for bit in range(BITS_PER_BYTE))
    ).alias("below")
    parent_rows = stage(
        summaries.groupBy("token").agg(
            F.sum("count").alias("count"), subtree_log_probs
        ),
        "tree-levels",
    )
    parent_mixtures = assign_chunks(
        _map_with_mixtures(
            parent_rows, depth - 2, _build_mixture_table, _MIXTURES_SCHEMA
        ),
        1,
        F.explode(F.sequence(F.lit(0), num_chunks - 1)),
    )
    return _by_pieces(union_by_name(rows, parent_mixtures), finalize, schema)


def _find_oversized_stems(rows: DataFrame) -> DataFrame:
    """Return each ``stem`` with too many rows for one chunk, and its chunk count as ``pieces``."""
    rows_per_chunk = max(PIECE_ROWS, rows.count() // MAX_SPLIT_STEMS)
    oversized = (
        rows.groupBy(F.shiftright("token", 3 * BITS_PER_BYTE).alias("stem"))
        .count()
        .filter(F.col("count") > rows_per_chunk)
    )
    num_chunks = F.least(F.ceil(F.col("count") / rows_per_chunk), F.lit(256))
    return stage(oversized.select("stem", num_chunks.alias("pieces")), "large-stems")


def _by_pieces(
    rows: DataFrame, work: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``work`` to tables of complete chunks, batching small ones. A task buffers one batch and one chunk at a time."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in filter(len, batches):
            chunk_ids = batch["piece"].to_numpy()
            last_chunk_start = int(np.searchsorted(chunk_ids, chunk_ids[-1]))
            if (
                last_chunk_start
                or buffered
                and buffered[-1]["piece"][0].as_py() != chunk_ids[-1]
            ):
                yield from work(
                    pa.Table.from_batches([*buffered, batch[:last_chunk_start]])
                ).to_batches()
                buffered = []
            buffered.append(batch[last_chunk_start:])
        if buffered:
            yield from work(pa.Table.from_batches(buffered)).to_batches()

    return (
        rows.repartition("piece")
        .sortWithinPartitions("piece", "token")
        .mapInArrow(process_partition, schema)
    )


def _summarize_subtrees(rows: pa.Table, depth: int) -> pa.Table:
    """Aggregate counts and partial subtree log probabilities by stem and predicted byte."""
    tokens, (_, _, log_probs) = rows["token"].to_numpy(), _weight_deepest_levels(
        rows, depth, predict=False
    )
    parent_tokens, parent_idx = np.unique(
        tokens >> 3 * BITS_PER_BYTE << BITS_PER_BYTE | tokens & 0xFF,
        return_inverse=True,
    )
    counts = np.bincount(parent_idx, rows["count"].to_numpy()).astype(np.int64)
    return pa.table(
        {
            "token": parent_tokens,
            "count": counts,
            "below": _matrix_to_lists(
                [np.bincount(parent_idx, bit_log_probs) for bit_log_probs in log_probs]
            ),
        }
    )


def _build_mixture_table(table: pa.Table, depth: int) -> pa.Table:
    rows, probs, residual_weights = _mix_levels(table, depth)
    return pa.table(
        {
            "token": rows["token"],
            "own": _matrix_to_lists(probs),
            "passed": _matrix_to_lists(residual_weights),
        }
    )


def _bits(table: pa.Table, depth: int) -> pa.Table:
    rows, probs, _ = _mix_levels(table, depth)
    return pa.table(
        {
            "token": rows["token"],
            "uses": rows["uses"],
            "bits": -np.log2(probs).sum(axis=0),
        }
    )


def _mix_levels(table: pa.Table, depth: int) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the rows that have a count, with their probabilities and residual weights mixed from the root down."""
    has_count = pc.is_valid(table["count"])
    rows = table.filter(has_count)
    parent_mixtures = table.filter(pc.invert(has_count))
    probs, residual_weights, _ = _weight_deepest_levels(rows, depth)
    if depth < 2:
        return rows, probs, residual_weights
    keys, parent_keys = (
        part["piece"].to_numpy() << BITS_PER_BYTE | part["token"].to_numpy() & 0xFF
        for part in (rows, parent_mixtures)
    )
    parent_idx = pc.index_in(keys, pa.array(parent_keys)).to_numpy()
    parent_probs, parent_weights = (
        _lists_to_matrix(parent_mixtures[name])[:, parent_idx]
        for name in ("own", "passed")
    )
    return (
        rows,
        parent_probs + parent_weights * probs,
        parent_weights * residual_weights,
    )


def _weight_deepest_levels(
    rows: pa.Table, depth: int, predict: bool = True
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply CTW to the two deepest levels of trees of the given ``depth``.

    Returns ``(probs, residual_weights, log_probs)``, each indexed by bit and row. With ``predict``, the
    probability of a row's bit is ``probs`` plus ``residual_weights`` times its probability under deeper levels.
    ``log_probs`` stores each topmost node's log probability in one of that node's rows. The ``below`` column
    holds the ``log_probs`` of deeper levels; if it is absent, the deepest level's nodes are leaves.
    """
    tokens = rows["token"].to_numpy()
    counts = rows["count"].to_numpy().astype(np.float64)
    subtree_log_probs = (
        _lists_to_matrix(rows["below"])
        if "below" in rows.column_names
        else [None] * BITS_PER_BYTE
    )
    contexts = [tokens >> BITS_PER_BYTE, tokens >> 2 * BITS_PER_BYTE][: depth + 1]
    symbols = tokens & 0xFF
    shape = (BITS_PER_BYTE, len(tokens))
    probs = np.zeros(shape)
    residual_weights = np.ones(shape)
    log_probs = np.zeros(shape)
    for bit, child_log_probs in enumerate(subtree_log_probs):
        prefix = symbols >> (BITS_PER_BYTE - bit)
        bit_value = symbols >> (BITS_PER_BYTE - 1 - bit) & 1
        for context in contexts:
            _, first_idx, node_idx = np.unique(
                context << BITS_PER_BYTE | prefix,
                return_index=True,
                return_inverse=True,
            )
            totals = np.bincount(node_idx, counts)
            ones = np.bincount(node_idx, counts * bit_value)
            log_weighted = log_kt = _log_kt_estimate(totals - ones, ones)
            if child_log_probs is not None:
                log_weighted = np.logaddexp(
                    log_kt, np.bincount(node_idx, child_log_probs)
                ) - math.log(2)
            if predict:
                node_weight = (
                    1
                    if child_log_probs is None
                    else np.minimum(np.exp(log_kt - math.log(2) - log_weighted), 1)[
                        node_idx
                    ]
                )
                kt_prob = (
                    np.where(bit_value, ones[node_idx], (totals - ones)[node_idx]) + 0.5
                ) / (totals[node_idx] + 1)
                probs[bit] = node_weight * kt_prob + (1 - node_weight) * probs[bit]
                residual_weights[bit] *= 1 - node_weight
            child_log_probs = np.zeros(len(node_idx))
            child_log_probs[first_idx] = log_weighted
        log_probs[bit] = child_log_probs
    return probs, residual_weights, log_probs


def _log_kt_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a binary sequence with the given counts."""
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log-gamma for positive multiples of 0.5, by table lookup for small values and Stirling's series otherwise."""
    table_idx = (2 * values).astype(np.int64)
    result = _LOG_GAMMA_TABLE.take(table_idx, mode="clip")
    large_idx = np.flatnonzero(table_idx >= len(_LOG_GAMMA_TABLE))
    x = values[large_idx]
    result[large_idx] = (
        (x - 0.5) * np.log(x)
        - x
        + math.log(2 * math.pi) / 2
        + (1 - 1 / (30 * x * x)) / (12 * x)
    )
    return result


def _matrix_to_lists(matrix: np.ndarray | list[np.ndarray]) -> pa.Array:
    flat = np.transpose(matrix).ravel()
    return pa.ListArray.from_arrays(
        np.arange(0, len(flat) + 1, BITS_PER_BYTE, dtype=np.int32), flat
    )


def _lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(-1, BITS_PER_BYTE).T
