"""Exact deduplication by hierarchical dictionary encoding, using only DataFrame operations.

Texts are split into fixed-size blocks. Sorting groups equal blocks into runs, and each distinct block
is assigned an integer id (the ``name`` column). Adjacent ids are then paired and encoded in the same
way, level by level, until a single id represents the whole text. Values are compared directly rather
than by hash, so two documents share an identity only if they are equal. The text is shuffled once;
later levels shuffle only integers, halving the row count each time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postharbor.llm.corpus import ascii_lower, deduplicate_by_id, exclude_ids
from postharbor.operators.skew import join_many_to_one
from postharbor.workspace import stage

BLOCK_BYTES = 2048
# Values with more occurrences than this are salted into multiple runs, sorted by different tasks.
RUN_ROWS = 256
# The run size scales with the corpus so that at most this many blocks are salted, which bounds the broadcast size.
MAX_SPLIT_BLOCKS = 1_000_000
MAX_LEVELS = 32


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    Texts are duplicates if they are identical after ASCII lowercasing, and the largest ``doc_id`` in
    each group is kept. The digest of the lowercased text is not used for matching, but identifies a
    group across job runs. Null texts are treated as empty, and long texts are never truncated.
    Null and duplicate ids are handled by ``deduplicate_by_id``. Other columns are ignored, and empty
    input produces empty output.
    """
    return _group_duplicates(
        deduplicate_by_id(docs.select("doc_id", "text")), block_bytes
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the documents that ``find_exact_duplicates`` marks as kept, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicates = _group_duplicates(docs.select("doc_id", "text"), block_bytes).filter(
        ~F.col("kept")
    )
    return exclude_ids(docs, stage(duplicates.select("doc_id"), "exact-copies"))


def _group_duplicates(docs: DataFrame, block_bytes: int) -> DataFrame:
    identities = stage(_compute_text_identities(docs, block_bytes), "identities")
    groups = identities.groupBy("identity").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    duplicate_groups = stage(groups.filter("group_size > 1"), "copy-groups")
    keep_id = F.coalesce("keep_id", "doc_id")
    return join_many_to_one(identities, duplicate_groups, "identity", "doc_id").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _compute_text_identities(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Compute each text's ``identity`` from its final id and level, since ids are only unique within a level."""
    levels = [_assign_value_ids(_add_split_counts(_blocks(docs, block_bytes)))]
    max_width = levels[0].agg(F.max("width")).first()[0] or 1
    for _ in range((max_width - 1).bit_length()):
        levels.append(
            _assign_value_ids(_pair_adjacent_ids(levels[-1].filter("width > 1")))
        )
    identities_by_level = [
        names.filter("width = 1").select(
            "doc_id", "digest", (F.col("name") * MAX_LEVELS + level).alias("identity")
        )
        for level, names in enumerate(levels)
    ]
    return reduce(DataFrame.union, identities_by_level)


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Split each text into one or more blocks, with position and block count (``width``). Only the first carries the digest."""
    content = docs.select("doc_id", ascii_lower("text").cast("binary").alias("content"))
    starts = F.sequence(
        F.lit(1), F.greatest(F.length("content"), F.lit(1)), F.lit(block_bytes)
    )
    blocks = F.transform(
        starts, lambda start: F.substring("content", start, block_bytes)
    )
    with_blocks = content.withColumns(
        {
            "width": F.size(starts),
            "digest": F.unhex(F.sha2("content", 256)),
            "blocks": blocks,
        }
    )
    # Use an outer explode: for an inner one, Spark infers a filter that lowercases and splits every text again.
    exploded = with_blocks.select(
        "doc_id",
        "width",
        "digest",
        F.posexplode_outer("blocks").alias("position", "value"),
    )
    return exploded.withColumn(
        "digest", F.when(F.col("position") == 0, F.col("digest"))
    )


def _add_split_counts(blocks: DataFrame) -> DataFrame:
    """Add ``splits``, the number of salt buckets for each block. Hashes only affect salting, never block equality."""
    blocks = blocks.withColumn("hash", F.xxhash64("value"))
    hot_keys = stage(
        blocks.groupBy("hash").count().filter(F.col("count") > RUN_ROWS),
        "frequent-blocks",
    )
    rows_per_run = max(
        RUN_ROWS, (hot_keys.agg(F.sum("count")).first()[0] or 0) // MAX_SPLIT_BLOCKS
    )
    split_counts = hot_keys.filter(F.col("count") > rows_per_run).select(
        "hash", F.ceil(F.col("count") / rows_per_run).alias("splits")
    )
    return (
        blocks.join(F.broadcast(split_counts), "hash", "left")
        .fillna({"splits": 1})
        .drop("hash")
    )


def _pair_adjacent_ids(names: DataFrame) -> DataFrame:
    """Pair adjacent ids. A pair is at most as frequent as its rarer id, so the smaller split count is enough."""
    left, right = (
        F.max(F.when(F.col("position") % 2 == parity, F.col("name")))
        for parity in (0, 1)
    )
    return names.groupBy("doc_id", F.shiftright("position", 1).alias("position")).agg(
        F.shiftright(F.max("width") + 1, 1).alias("width"),
        F.min("splits").alias("splits"),
        F.max("digest").alias("digest"),
        F.struct(left.alias("left"), right.alias("right")).alias("value"),
    )


def _assign_value_ids(rows: DataFrame) -> DataFrame:
    """Replace each value with an integer id, such that two rows share an id exactly when their values are equal.

    Rows are numbered in the same task that sorts and writes them, so a retried task cannot reuse
    another task's ids. The runs of a salted value are then reconciled to their minimum id.
    """
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("doc_id", "position"), "splits"))
    numbered = salted.repartition("value", "salt").withColumn(
        "number", F.monotonically_increasing_id()
    )
    sorted_runs = numbered.withColumn(
        "run", F.min("number").over(Window.partitionBy("value", "salt"))
    )
    representative_value = F.when(
        (F.col("splits") > 1) & (F.col("number") == F.col("run")), F.col("value")
    )
    passthrough_cols = rows.drop("value").columns
    runs = stage(
        sorted_runs.select(
            *passthrough_cols, "run", representative_value.alias("value")
        ),
        "names",
    )
    canonical_ids = _reconcile_run_ids(runs.filter(F.col("value").isNotNull()))
    return runs.join(canonical_ids, "run", "left").select(
        *passthrough_cols, F.coalesce("name", "run").alias("name")
    )


def _reconcile_run_ids(representatives: DataFrame) -> DataFrame:
    """Map each ``run`` to the minimum run id for its value, returned as ``name``.

    With partial aggregation, each task shuffles a value once, along with its run ids. ``MAX_SPLIT_BLOCKS``
    bounds the number of runs.
    """
    runs = representatives.groupBy("value").agg(
        F.collect_list("run").alias("runs"), F.min("run").alias("name")
    )
    return runs.select("name", F.explode("runs").alias("run"))
