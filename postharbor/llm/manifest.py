"""Build a Merkle manifest for a dataset: a root hash that commits to every row, plus per-row inclusion proofs.

Each source has its own Merkle tree, and the roots of those trees are the leaves of a top-level tree.
Trees are evaluated with time-forward processing, which avoids random access. Nodes are keyed by
(level, index). The forward sweep sends each digest to its parent's key through a priority queue and
hashes a node when its key is dequeued. The backward sweep visits keys in reverse order and sends each
child its parent's proof, extended by one step.

The priority queue is external: pending messages are stored in staged tables and sorted by key in Spark.
Each task keeps only one subtree's heap in memory, for at most ``BLOCK_NODES`` nodes, and writes messages
that leave the subtree back to the tables. With a fan-out of three, a billion-row source takes four passes.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postharbor.llm.corpus import quoted
from postharbor.operators.combine import union_by_name
from postharbor.workspace import stage

DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_NODES = 1024
# Fields propagated from parent to child: the tree's root, and the left and right sibling digests at each level.
PROOF_SUFFIX_SCHEMA = "subroot string, proof array<struct<left: string, right: string>>"
HEX_DIGESTS_PATTERN = r"\A(?:[0-9a-f]{64})*+\z"


def leaf_digest(columns: Sequence[str] = DOCUMENT_COLUMNS) -> Column:
    """Return the SHA-256 of a row, encoding each value as ``<byte length>:<value>`` and null as ``-``."""
    values = (F.col(quoted(name)).cast("string") for name in columns)
    encoded = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.sha2(F.concat(*(F.coalesce(value, F.lit("-")) for value in encoded)), 256)


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the Merkle root from a leaf and its proof. Return null if either is null."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.concat(step["left"], acc, step["right"]), 256),
    )


def verify_rows(
    rows: DataFrame,
    proofs: DataFrame,
    root: str | None,
    columns: Sequence[str] = DOCUMENT_COLUMNS,
) -> DataFrame:
    """Check rows against a Merkle root, returning ``doc_id``, ``leaf``, ``copies`` and ``verified`` per distinct row.

    Lets a consumer verify a subset of a dataset without the remaining rows or the manifest. ``proofs`` is
    the output of ``Manifest.proofs``. Only ``root`` is trusted, so a forged proof cannot verify a row.
    Null and empty values hash differently, texts are not truncated, and other columns are ignored. Empty
    input returns an empty DataFrame. If the proofs or the root are missing, no row is verified.
    """

    def has_only_digests(step: Column) -> Column:
        return step["left"].rlike(HEX_DIGESTS_PATTERN) & step["right"].rlike(
            HEX_DIGESTS_PATTERN
        )

    # Siblings must be hex digests. Otherwise a row containing a forged row's digest could pose as its parent node.
    is_valid = F.forall("proof", has_only_digests) & (
        folded_root("leaf", "proof") == F.lit(root)
    )
    valid_leaves = (
        proofs.where(is_valid).select("leaf", F.lit(True).alias("verified")).distinct()
    )
    counts = rows.groupBy("doc_id", leaf_digest(columns).alias("leaf")).agg(
        F.count("*").alias("copies")
    )
    return (
        counts.join(valid_leaves, "leaf", "left")
        .fillna(False, "verified")
        .select(*counts.columns, "verified")
    )


class Manifest:
    """Merkle trees over the given ``columns`` of a dataset. Digests are stored and hashed as lowercase hex.

    Each ``source`` has a tree with leaves sorted by ``doc_id``. At each level, groups of ``fan_out``
    consecutive nodes are hashed into a parent until one node remains; the last group may be smaller.
    The per-source roots (subroots) are sorted bytewise by source and combined the same way into the root.

    Every row becomes a leaf. Rows with a null source form the first tree, null ids sort first within a
    tree, and duplicate ids are ordered by digest. Null and empty values hash differently. Other columns
    are ignored. An empty DataFrame has no root and no proofs.
    """

    def __init__(
        self,
        docs: DataFrame,
        columns: Sequence[str] = DOCUMENT_COLUMNS,
        fan_out: int = 3,
    ):
        if fan_out < 2:
            raise ValueError("a node needs room for two children at least")
        self._digest = leaf_digest(columns).alias("digest")
        sweeper = _SubtreeSweeper.of(fan_out)
        digests = stage(
            docs.select(F.col("source").alias("tree"), "doc_id", self._digest),
            "digests",
        )
        self._rows = _MerkleForest(
            _add_node_indices(digests, "doc_id", "digest"), sweeper
        )
        subroots = self._rows.tops.select(
            F.lit("").alias("tree"), F.col("tree").alias("source"), "digest"
        )
        self._sources = _MerkleForest(_add_node_indices(subroots, "source"), sweeper)

    @property
    def root(self) -> str | None:
        """The Merkle root of the whole dataset."""
        root_row = self._sources.tops.first()
        return root_row.digest if root_row else None

    def subroots(self) -> DataFrame:
        """Return the ``subroot`` of each ``source``. Comparing subroots shows exactly which sources changed."""
        return self._sources.leaves.select("source", F.col("digest").alias("subroot"))

    def proofs(self) -> DataFrame:
        """Return each row's ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and leaf-to-root ``proof``."""
        return self._with_proofs(self._rows.leaves)

    def verify(self, replica: DataFrame) -> DataFrame:
        """Verify a replica against the manifest, returning the proofs with ``folded_root`` and ``verified`` added.

        The root is recomputed from each proof and the replica row with the same id. For duplicate ids, the
        unchanged row is used if present, otherwise the row with the smallest digest. Rows missing from the
        replica are not verified and have a null ``folded_root``.
        """
        replica_digests = stage(replica.select("doc_id", self._digest), "presented")
        distinct_digests = replica_digests.select(
            "digest", F.col("digest").alias("unchanged")
        ).distinct()
        min_digest_by_id = replica_digests.groupBy("doc_id").agg(
            F.min("digest").alias("changed")
        )
        leaves = self._rows.leaves
        leaves = (
            leaves.join(distinct_digests, "digest", "left")
            .join(min_digest_by_id, "doc_id", "left")
            .select(
                *leaves.columns, F.coalesce("unchanged", "changed").alias("presented")
            )
        )
        recomputed = self._with_proofs(
            leaves, folded_root("presented", "proof").alias("folded_root")
        )
        return recomputed.withColumn(
            "verified", F.col("folded_root").eqNullSafe(F.col("root"))
        )

    def unlisted(self, replica: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``leaf`` of added or modified replica rows, which are not in the manifest."""
        unmatched = replica.select("doc_id", self._digest).join(
            self._rows.leaves.select("digest"), "digest", "left_anti"
        )
        return unmatched.select("doc_id", F.col("digest").alias("leaf"))

    def _with_proofs(self, leaves: DataFrame, *extra_columns: Column) -> DataFrame:
        root_proof = self._sources.tops.select(
            "tree", F.col("digest").alias("subroot"), F.array().alias("proof")
        )
        subroot_proofs = self._sources.hand_down(
            root_proof, self._sources.leaves
        ).select(
            F.col("source").alias("tree"), F.col("digest").alias("subroot"), "proof"
        )
        proofs = self._rows.hand_down(subroot_proofs, leaves).withColumnsRenamed(
            {"tree": "source", "digest": "leaf"}
        )
        root = F.lit(self.root).cast("string").alias("root")
        return proofs.select(
            "doc_id", "source", "leaf", "subroot", root, "proof", *extra_columns
        )


class _MerkleForest:
    """Merkle trees built from leaves with ``tree``, ``index`` (within the tree), ``width`` and ``digest`` columns.

    Each tier holds the pending messages for one level, using the same columns. A tree that has already
    been reduced to its root passes through later tiers unchanged.
    """

    def __init__(self, leaves: DataFrame, sweeper: _SubtreeSweeper):
        self._shape = sweeper
        self._tiers = [leaves]
        max_width = leaves.agg(F.max("width")).first()[0] or 1
        while max_width > 1 or len(self._tiers) == 1:
            pending = self._tiers[-1].select("tree", "index", "width", "digest")
            self._tiers.append(
                stage(
                    _run_sweep(
                        self._in_blocks(pending), sweeper.forward, pending.schema
                    ),
                    "tier",
                )
            )
            max_width = -(-max_width // sweeper.block)
        self.leaves, self.tops = leaves, self._tiers[-1]

    def hand_down(self, suffixes: DataFrame, leaves: DataFrame) -> DataFrame:
        """Propagate each tree's ``PROOF_SUFFIX_SCHEMA`` fields to its leaves, preserving any extra leaf columns."""
        messages = suffixes.withColumn("block", F.lit(0))
        for tier in [*reversed(self._tiers[1:-1]), leaves]:
            schema = StructType(
                [*tier.schema, *StructType.fromDDL(PROOF_SUFFIX_SCHEMA)]
            )
            with_proofs = _run_sweep(
                union_by_name(self._in_blocks(tier), messages),
                self._shape.backward,
                schema,
            )
            messages = with_proofs.select(
                "tree", F.col("index").alias("block"), "subroot", "proof"
            )
        return with_proofs

    def _in_blocks(self, tier: DataFrame) -> DataFrame:
        return tier.withColumn("block", F.expr(f"index div {self._shape.block}"))


@dataclass(frozen=True)
class _SubtreeSweeper:
    """Forward and backward sweeps over a block: a subtree of up to ``levels`` levels, given as its sorted leaves."""

    fan_out: int
    levels: int

    @classmethod
    def of(cls, fan_out: int) -> _SubtreeSweeper:
        levels = 1
        while fan_out ** (levels + 1) <= BLOCK_NODES:
            levels += 1
        return cls(fan_out, levels)

    @property
    def block(self) -> int:
        return self.fan_out**self.levels

    def forward(self, nodes: list[dict]) -> Iterator[dict]:
        """Yield the block's root digest as a message for the next tier."""
        first, (root, _) = nodes[0], self._evaluate(nodes)
        yield {
            "tree": first["tree"],
            "index": first["block"],
            "width": -(-first["width"] // self.block),
            "digest": root,
        }

    def backward(self, messages: list[dict]) -> Iterator[dict]:
        """Yield the block's leaves with their proofs. The first message must come from the parent tier."""
        parent_message, *nodes = messages
        _, children_by_key = self._evaluate(nodes)
        # Negate the keys so that the min-heap pops the largest first.
        queue = [(-self._height(nodes), 0, parent_message["proof"])]
        while queue:
            level, index, suffix = heapq.heappop(queue)
            if level == 0:
                yield nodes[-index] | {
                    "subroot": parent_message["subroot"],
                    "proof": suffix,
                }
                continue
            children = children_by_key[-level, -index]
            for position in range(len(children)):
                step = {
                    "left": "".join(children[:position]),
                    "right": "".join(children[position + 1 :]),
                }
                heapq.heappush(
                    queue, (level + 1, index * self.fan_out - position, [step, *suffix])
                )

    def _evaluate(
        self, nodes: list[dict]
    ) -> tuple[str, dict[tuple[int, int], list[str]]]:
        """Return the block's root digest and the child digests of each internal node, keyed by (level, index)."""
        # Queue entries are (parent level, parent index, position among siblings, digest).
        queue = [
            (1, *divmod(index, self.fan_out), node["digest"])
            for index, node in enumerate(nodes)
        ]
        height, children_by_key = self._height(nodes), {}
        while queue[0][0] <= height:
            level, index = key = queue[0][:2]
            children = children_by_key[key] = []
            while queue and queue[0][:2] == key:
                children.append(heapq.heappop(queue)[-1])
            digest = hashlib.sha256("".join(children).encode()).hexdigest()
            heapq.heappush(queue, (level + 1, *divmod(index, self.fan_out), digest))
        return queue[0][-1], children_by_key

    def _height(self, nodes: list[dict]) -> int:
        """Return the block's height, which depends on the tree's width even if the block is only partly full."""
        return sum(
            self.fan_out**level < nodes[0]["width"] for level in range(self.levels)
        )


def _run_sweep(
    messages: DataFrame,
    sweep_fn: Callable[[list[dict]], Iterator[dict]],
    schema: StructType,
) -> DataFrame:
    """Partition pending messages by tree and block, sort them by index, and apply ``sweep_fn`` to each block."""
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def sweep_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = groupby(
            chain.from_iterable(batch.to_pylist() for batch in batches),
            itemgetter("tree", "block"),
        )
        output_rows = chain.from_iterable(sweep_fn(list(block)) for _, block in blocks)
        while rows := list(islice(output_rows, BLOCK_NODES)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    sorted_messages = messages.repartition("tree", "block").sortWithinPartitions(
        "tree", "block", "index"
    )
    return sorted_messages.mapInArrow(sweep_partition, schema)


def _add_node_indices(nodes: DataFrame, *order_by: str) -> DataFrame:
    """Add each node's ``index`` in its tree and the tree's ``width``. Large trees are indexed across partitions."""
    ranged = stage(
        nodes.repartitionByRange("tree", *order_by).withColumn(
            "slice", F.spark_partition_id()
        ),
        "slices",
    )
    tree_window = Window.partitionBy("tree")
    offsets = (
        ranged.groupBy("tree", "slice")
        .count()
        .select(
            F.struct("tree", "slice").alias("sized"),
            (F.sum("count").over(tree_window.orderBy("slice")) - F.col("count")).alias(
                "before"
            ),
            F.sum("count").over(tree_window).alias("width"),
        )
    )
    index = (
        F.col("before")
        + F.row_number().over(Window.partitionBy("tree", "slice").orderBy(*order_by))
        - 1
    )
    with_offsets = ranged.join(offsets, F.struct("tree", "slice") == F.col("sized"))
    return stage(
        with_offsets.select(*nodes.columns, index.alias("index"), "width"), "leaves"
    )
