"""Detect near duplicates with MinHash LSH, sequential Bayesian pruning and exact verification.

Exact duplicates are collapsed first, and the remaining texts are bucketed by signature band. Connected
components need only a spanning set of edges, so candidates are compared in three passes, skipping pairs
that an earlier pass has already connected:

1. Compare every bucket member with the bucket's first member, which resolves most components.
2. Compare each unresolved member with one block of its bucket.
3. Compare the remaining unresolved members with the whole bucket, so no edge between components is missed.

The first two passes run in linear time. Before the third, shingles are counted across the remaining texts.
A shingle unique to one component cannot overlap with another, so texts with too many such shingles are
pruned. This filter is lossless and avoids comparing pages that share only a boilerplate template.

Buckets of any size are split into bounded tiles, and a tile's pairs are generated only inside its task.
Pairs are pruned by signature first, so text is shuffled only for the remaining candidates. These are
verified on their full shingle sets, and only edges that merge two components are emitted.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postharbor.llm.components import connected_components, relabel
from postharbor.llm.corpus import deduplicate_by_id, keep_ids, exclude_ids
from postharbor.llm.minhash import (
    SKETCH_TYPE,
    SIGNATURE_DTYPE,
    MinHash,
    prune_tiles,
    filter_candidate_pairs,
    verify_tiles,
)
from postharbor.llm.texts import apply_text_udf, limit_arrow_batch_size, sanitize_text
from postharbor.operators.skew import join_many_to_one
from postharbor.workspace import stage

# Approximate limits on the number of texts and bytes per block. A tile consists of two blocks.
BLOCK_TEXTS = 256
BLOCK_BYTES = 1 << 20
TILE_KEY_COLUMNS = ["band", "bucket", "row", "column"]
MEMBER_COLUMNS = ["doc_id", "n_shingles", "shareable", "signature"]


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. A text shorter than
    the shingle width forms a single shingle. A null or blank text has no shingles and matches nothing.
    ``component_id`` is the smallest id in the connected component, and that document is the one kept.
    Null and duplicate ids are handled by ``deduplicate_by_id``. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    with limit_arrow_batch_size(docs.sparkSession):
        return _compute_components(
            deduplicate_by_id(docs.select("doc_id", "text")), minhash
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` marks as kept, with all columns unchanged."""
    docs = deduplicate_by_id(docs)
    with limit_arrow_batch_size(docs.sparkSession):
        duplicates = _compute_components(docs, minhash).filter(~F.col("kept"))
    return exclude_ids(docs, stage(duplicates.select("doc_id"), "near-copies"))


def _compute_components(docs: DataFrame, minhash: MinHash) -> DataFrame:
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    block_share = F.greatest(
        F.octet_length("text") / BLOCK_BYTES, F.lit(1 / BLOCK_TEXTS)
    ).cast("float")
    sketched = docs.select(
        "doc_id",
        block_share.alias("share"),
        apply_text_udf(minhash.sketch, SKETCH_TYPE, "text").alias("sketch"),
    )
    all_sketches = stage(sketched.select("doc_id", "share", "sketch.*"), "sketches")
    aggs = [F.first(name).alias(name) for name in ("share", "n_shingles", "signature")]
    canonical = (
        all_sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), *aggs)
    )
    canonical = stage(canonical, "originals")
    sketches = canonical.drop("digest").withColumn("shareable", F.col("n_shingles"))

    members = _find_bucket_members(sketches, minhash)
    components = connected_components(
        _verify(_build_first_member_tiles(members, sketches, minhash), docs, minhash)
    )
    unresolved = members.filter(
        (F.col("size") > 2) & (F.col("doc_id") != F.col("first"))
    )
    for full_scan in (False, True):
        if full_scan:
            sketches = _add_shareable_bound(
                sketches, unresolved, components, docs, minhash
            )
            unresolved = _prune_by_overlap_bound(unresolved, sketches, minhash)
        unresolved = _find_unresolved_members(unresolved, components)
        survivors = _build_pairwise_tiles(unresolved, sketches, minhash, full_scan)
        components = connected_components(_verify(survivors, docs, minhash), components)
        # Single-block buckets have already been searched exhaustively.
        unresolved = unresolved.filter("target_blocks > 1")
        if full_scan or unresolved.isEmpty():
            break

    canonical_ids = canonical.select("digest", F.col("doc_id").alias("component_id"))
    labelled = all_sketches.select("doc_id", "n_shingles", "digest").join(
        canonical_ids, "digest", "left"
    )
    labelled = labelled.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )
    return relabel(labelled, "component_id", components).withColumn(
        "kept", F.col("doc_id") == F.col("component_id")
    )


def _find_bucket_members(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members of all non-singleton LSH buckets, with each bucket's ``size`` and ``first`` (minimum) id."""
    band_bytes = minhash.rows * SIGNATURE_DTYPE.itemsize
    bands = sketches.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(minhash.bands - 1)))
    )
    band_values = F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    entries = bands.select(
        "band", F.xxhash64("band", band_values).alias("bucket"), "doc_id", "share"
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("size")
    )
    return stage(
        entries.join(stage(buckets.filter("size > 1"), "buckets"), "bucket"),
        "bucket-members",
    )


def _build_first_member_tiles(
    members: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Build tiles that pair one text with a block of its candidates, from all buckets where it is the first member."""

    def is_candidate(
        left: pa.Array, right: pa.Array, left_size: pa.Array, right_size: pa.Array
    ) -> pa.Array:
        signatures = np.concatenate(
            [minhash.signatures(left), minhash.signatures(right)]
        )
        sizes = left_size.to_numpy(), right_size.to_numpy()
        pairs = np.flatnonzero(minhash.may_link(*sizes, np.minimum(*sizes)))
        passed = filter_candidate_pairs(
            signatures, pairs, pairs + len(left), minhash.required_matches()
        )
        return pa.array(np.isin(np.arange(len(left)), pairs[passed]))

    def build_member(is_probe: bool) -> Column:
        role = [
            F.col("doc_id").alias("component"),
            F.lit(is_probe).alias("seeks"),
            F.lit(not is_probe).alias("in_largest"),
        ]
        return F.struct(*MEMBER_COLUMNS, *role)

    pairs = (
        members.filter(F.col("doc_id") != F.col("first"))
        .select("doc_id", "first")
        .distinct()
    )
    pairs = pairs.join(
        sketches.select("doc_id", "share", build_member(True).alias("seeker")), "doc_id"
    )
    pairs = pairs.join(
        sketches.select(
            F.col("doc_id").alias("first"), build_member(False).alias("target")
        ),
        "first",
    )
    udf_inputs = [
        f"{side}.{name}"
        for name in ("signature", "n_shingles")
        for side in ("seeker", "target")
    ]
    pairs = stage(
        pairs.filter(F.arrow_udf(is_candidate, "boolean")(*udf_inputs)), "candidates"
    )

    block_counts = stage(
        pairs.groupBy("first").agg(F.ceil(F.sum("share")).alias("blocks")), "blocks"
    )
    tile_key = [F.lit(0), F.col("first"), _block_index("blocks"), F.lit(0).cast("long")]
    assignments = pairs.join(block_counts, "first").withColumns(
        dict(zip(TILE_KEY_COLUMNS, tile_key, strict=True))
    )
    targets = assignments.select(*TILE_KEY_COLUMNS, "target").dropDuplicates(
        TILE_KEY_COLUMNS
    )
    return assignments.select(*TILE_KEY_COLUMNS, F.col("seeker").alias("member")).union(
        targets
    )


def _add_shareable_bound(
    sketches: DataFrame,
    members: DataFrame,
    components: DataFrame,
    docs: DataFrame,
    minhash: MinHash,
) -> DataFrame:
    """Return the members' sketches with ``shareable`` capped at the shingles their component shares with others."""
    labelled = (
        members.select("doc_id").distinct().withColumn("component", F.col("doc_id"))
    )
    labelled = stage(relabel(labelled, "component", components), "labelled-texts")
    shingle = F.explode(
        apply_text_udf(minhash.shingle_hashes, "array<long>", "text")
    ).alias("shingle")
    texts = keep_ids(docs, labelled).join(labelled, "doc_id")
    shingles = stage(texts.select("component", shingle).distinct(), "shingles")
    counts = shingles.groupBy("shingle").agg(
        F.min("component").alias("component"), F.count("*").alias("owners")
    )
    unique = counts.filter("owners = 1").select("component", F.lit(-1).alias("n"))
    shared = (
        unique.union(shingles.select("component", F.lit(1)))
        .groupBy("component")
        .agg(F.sum("n").alias("shared"))
    )
    bounded = sketches.join(
        join_many_to_one(labelled, stage(shared, "shared"), "component", "doc_id"),
        "doc_id",
    )
    return stage(
        bounded.withColumn("shareable", F.least("n_shingles", "shared")).select(
            sketches.columns
        ),
        "bounds",
    )


def _prune_by_overlap_bound(
    members: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep members that can still meet the threshold, given their overlap bound and the bucket's minimum set size."""
    with_sizes = stage(
        members.select("band", "bucket", "doc_id").join(
            sketches.drop("signature"), "doc_id"
        ),
        "sized",
    )
    min_sizes = with_sizes.groupBy("bucket").agg(F.min("n_shingles").alias("smallest"))
    can_match = minhash.may_link(
        F.col("n_shingles"), F.greatest("smallest", "shareable"), F.col("shareable")
    )
    return with_sizes.join(min_sizes, "bucket").filter(can_match)


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    All members are targets, but only those outside the bucket's largest component are probes (``seekers``).
    This keeps the cost linear for a skewed bucket with one huge component and a few other texts.
    """
    labelled = members.select(
        "band", "bucket", "doc_id", "share", F.col("doc_id").alias("component")
    )
    labelled = stage(relabel(labelled, "component", components), "labelled-members")
    component_sizes = labelled.groupBy("bucket", "component").agg(
        F.sum("share").alias("share")
    )
    buckets = component_sizes.groupBy("bucket").agg(
        F.count("*").alias("components"),
        F.max_by("component", F.struct("share", "component")).alias("largest"),
        F.sum("share").alias("targets"),
        (F.sum("share") - F.max("share")).alias("seekers"),
    )
    buckets = stage(buckets.filter("components > 1").drop("components"), "open-buckets")
    block_counts = {
        "target_blocks": F.ceil("targets"),
        "seeker_blocks": F.ceil("seekers"),
    }
    return _merge_buckets(labelled.join(buckets, "bucket"), buckets).withColumns(
        block_counts
    )


def _merge_buckets(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Merge buckets that have the same largest component when doing so reduces the shuffle to tiles.

    A cluster of very similar texts produces nearly the same bucket in every band. The merged bucket
    contains each text once and covers all pairs from the original buckets.
    """
    shuffle_cost = F.col("targets") * F.ceil("seekers") + F.col("seekers") * F.ceil(
        "targets"
    )
    texts = stage(
        members.select("largest", "doc_id", "share", "component").distinct(),
        "pool-members",
    )
    probe_share = F.when(F.col("component") != F.col("largest"), F.col("share"))
    merged = texts.groupBy("largest").agg(
        F.sum("share").alias("targets"), F.sum(probe_share).alias("seekers")
    )
    unmerged_costs = buckets.groupBy("largest").agg(F.sum(shuffle_cost).alias("apart"))
    merged = stage(
        merged.join(unmerged_costs, "largest")
        .filter(shuffle_cost < F.col("apart"))
        .drop("apart"),
        "pools",
    )
    merged_members = texts.join(merged, "largest").withColumns(
        {"band": F.lit(0), "bucket": F.xxhash64("largest")}
    )
    return members.join(merged, "largest", "left_anti").unionByName(merged_members)


def _build_pairwise_tiles(
    unresolved: DataFrame, sketches: DataFrame, minhash: MinHash, full_scan: bool
) -> DataFrame:
    """Build tiles of one probe block and one target block, keeping only members of pairs that pass pruning."""

    def assign_tiles(is_probe: bool, own_col: str, other_col: str) -> Column:
        def build_position(other_block: Column) -> Column:
            row, column = (
                (_block_index(own_col), other_block)
                if is_probe
                else (other_block, _block_index(own_col))
            )
            return F.struct(
                F.lit(is_probe).alias("seeks"), row.alias("row"), column.alias("column")
            )

        last_block = (
            F.col(other_col) - 1 if full_scan or not is_probe else F.lit(0).cast("long")
        )
        is_eligible = (
            ~F.col("in_largest")
            if is_probe
            else F.lit(full_scan) | (_block_index(own_col) == 0)
        )
        return F.when(
            is_eligible, F.transform(F.sequence(F.lit(0), last_block), build_position)
        ).otherwise(F.array())

    positions = F.concat(
        assign_tiles(True, "seeker_blocks", "target_blocks"),
        assign_tiles(False, "target_blocks", "seeker_blocks"),
    )
    members = unresolved.join(sketches, "doc_id").withColumn(
        "in_largest", F.col("component") == F.col("largest")
    )
    member = F.struct(*MEMBER_COLUMNS, "component", "seeks", "in_largest").alias(
        "member"
    )
    assignments = members.select("*", F.inline(positions)).select(
        *TILE_KEY_COLUMNS, member
    )
    return _group_into_tiles(assignments).mapInArrow(
        partial(prune_tiles, minhash=minhash), assignments.schema.toNullable()
    )


def _verify(survivors: DataFrame, docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Verify candidate pairs on their full shingle sets and return the resulting edges between components."""
    survivors = stage(
        survivors.withColumn("doc_id", F.col("member.doc_id")), "survivors"
    )
    member = F.col("member").withField("text", sanitize_text("text")).alias("member")
    assignments = (
        keep_ids(docs, survivors)
        .join(survivors, "doc_id")
        .select(*TILE_KEY_COLUMNS, member)
    )
    return _group_into_tiles(assignments).mapInArrow(
        partial(verify_tiles, minhash=minhash), "left long, right long"
    )


def _block_index(blocks: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), blocks)


def _group_into_tiles(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy(*TILE_KEY_COLUMNS).agg(
        F.collect_list("member").alias("members")
    )
