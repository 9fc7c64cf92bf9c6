"""Count corpus tokens and sum per-token values for each document, at any vocabulary size.

Each operation scans the texts once, regardless of the number of token kinds. A bounded set of frequent
tokens is broadcast and summed map-side. The remaining tokens are joined, and none of them is frequent
enough to skew the join. No tokens are dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postharbor.llm.texts import (
    TokenBatch,
    owners,
    apply_text_udf,
    pieces,
    limit_arrow_batch_size,
    sanitize_text,
)
from postharbor.operators.combine import union_by_name
from postharbor.workspace import stage

# A token is broadcast if its relative frequency is at least the fraction of these slots that it would occupy.
BROADCAST_SLOTS = 1 << 22
SLOT_BYTES = 16


@dataclass(frozen=True)
class TokenKind:
    """A tokenizer, with the ``name`` used for its columns and the SQL ``type`` of its tokens."""

    name: str
    type: str
    tokenize: Callable[[pa.Array], TokenBatch]


def count_tokens(docs: DataFrame, *kinds: TokenKind) -> list[DataFrame]:
    """Return a staged table per kind: ``token``, ``uses`` in all documents and ``count`` where ``trains`` is true."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pieces(batch["text"]):
                tables = [
                    _count_chunk_tokens(
                        kind, batch["text"][chunk], batch["trains"][chunk]
                    )
                    for kind in kinds
                ]
                yield from pa.concat_tables(
                    tables, promote_options="default"
                ).to_batches()

    schema = ", ".join(
        ["uses long", "count long", *(f"{kind.name} {kind.type}" for kind in kinds)]
    )
    counts = docs.select(sanitize_text("text").alias("text"), "trains").mapInArrow(
        count_partition, schema
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("uses", "count")]
    with limit_arrow_batch_size(docs.sparkSession):
        counts = stage(
            counts.groupBy(*(kind.name for kind in kinds)).agg(*agg_exprs),
            "token-counts",
        )
    return [
        counts.select(F.col(kind.name).alias("token"), "uses", "count").dropna(
            subset="token"
        )
        for kind in kinds
    ]


def sum_per_document(docs: DataFrame, tables: dict[TokenKind, DataFrame]) -> DataFrame:
    """Return each ``doc_id`` with its token count per kind, named after the kind, and the sums of its token values.

    Each table must be materialized and have a row for every ``token`` in the documents, with its ``uses``.
    All other columns are values to sum, and their names must be unique across tables.
    """
    value_cols = {
        kind: table.drop("token", "uses").columns for kind, table in tables.items()
    }
    lookups, rare_tables, fields = [], {}, []
    for kind, table in tables.items():
        is_frequent = _is_frequent(kind, table)
        lookup_cols = [
            "token",
            *(F.col(name).cast("double") for name in value_cols[kind]),
        ]
        frequent_table = (
            table.filter(is_frequent).select(lookup_cols).toArrow().combine_chunks()
        )
        lookups.append((kind, docs.sparkSession.sparkContext.broadcast(frequent_table)))
        rare_tables[kind] = table.filter(~is_frequent).select(lookup_cols)
        sum_fields = ", ".join(f"{name}: double" for name in value_cols[kind])
        fields.append(
            f"{kind.name}: long, rare_{kind.name}: array<{kind.type}>, {sum_fields}"
        )

    def sum_frequent(texts: pa.Array) -> pa.Array:
        columns = dict(
            column
            for kind, lookup in lookups
            for column in _sum_chunk_tokens(kind, lookup.value, texts).items()
        )
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    frequent_sums = docs.select(
        "doc_id",
        apply_text_udf(sum_frequent, f"struct<{', '.join(fields)}>", "text").alias(
            "sums"
        ),
    )
    with limit_arrow_batch_size(docs.sparkSession):
        frequent_sums = stage(frequent_sums.select("doc_id", "sums.*"), "frequent-sums")
    rare_values = [
        frequent_sums.select("doc_id", F.explode(f"rare_{kind.name}").alias("token"))
        .join(table, "token")
        .drop("token")
        for kind, table in rare_tables.items()
    ]
    output_cols = [name for kind in tables for name in (kind.name, *value_cols[kind])]
    partial_sums = union_by_name(
        frequent_sums.select("doc_id", *output_cols), *rare_values
    )
    return partial_sums.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in output_cols)
    )


def _is_frequent(kind: TokenKind, table: DataFrame) -> Column:
    total_uses = table.agg(F.sum("uses")).first()[0] or 0
    slots = (
        F.ceil(F.octet_length("token") / SLOT_BYTES)
        if kind.type == "string"
        else F.lit(1)
    )
    return F.col("uses") >= slots * (total_uses / BROADCAST_SLOTS)


def _count_chunk_tokens(
    kind: TokenKind, texts: pa.Array, is_train: pa.Array
) -> pa.Table:
    tokens = kind.tokenize(texts)
    held_out = np.repeat(
        ~is_train.to_numpy(zero_copy_only=False), np.diff(tokens.bounds)
    )
    total_counts = np.bincount(tokens.ids)
    train_counts = total_counts - np.bincount(
        tokens.ids[held_out], minlength=len(total_counts)
    )
    return pa.table(
        {"uses": total_counts, "count": train_counts, kind.name: tokens.vocabulary}
    )


def _sum_chunk_tokens(
    kind: TokenKind, known: pa.Table, texts: pa.Array
) -> dict[str, np.ndarray | pa.Array]:
    """Return each text's token count, its tokens missing from ``known``, and the value sums of the rest."""
    tokens = kind.tokenize(texts)
    lookup_idx = (
        pc.index_in(tokens.vocabulary, known["token"])
        .fill_null(known.num_rows)
        .to_numpy()
    )
    text_idx = owners(tokens.bounds)
    rare_positions = np.flatnonzero((lookup_idx == known.num_rows)[tokens.ids])
    offsets = np.searchsorted(rare_positions, tokens.bounds).astype(np.int32)
    sums = {
        name: np.bincount(
            text_idx, np.append(known[name], 0.0)[lookup_idx][tokens.ids], len(texts)
        ).astype(np.float64)
        for name in known.column_names[1:]
    }
    rare_tokens = pa.ListArray.from_arrays(
        offsets, tokens.vocabulary.take(tokens.ids[rare_positions])
    )
    return {kind.name: np.diff(tokens.bounds), f"rare_{kind.name}": rare_tokens, **sums}
