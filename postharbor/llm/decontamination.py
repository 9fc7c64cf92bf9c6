"""Detect and remove benchmark contamination in training documents, using only DataFrame operations.

Two Bloom-style hash filters over the benchmark's word windows (n-grams) are broadcast, and every word
position is probed in a single scan without shuffling the documents. The first filter, on window
prefixes, rejects nearly all positions. The few candidates that also pass the second filter, on full
windows, are verified by a join on the words themselves. The filters are bitsets with a bounded number
of slots, so a larger benchmark sends more false positives to that join but never exceeds the size bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postharbor.llm.corpus import ascii_lower, deduplicate_by_id, quoted, exclude_ids
from postharbor.workspace import stage

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
# Word delimiters: all non-alphanumeric ASCII characters.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
PREFIX_WORDS = 3
# Long texts are split into overlapping segments to bound the size of the array processed for each word.
SEGMENT_WORDS = 1024
# Maximum number of rows in a hash filter. Each row holds 64 bits.
HASH_SLOTS = 1 << 21


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``items``, ``spans`` and ``contaminated`` for each document.

    A window is ``window_words`` consecutive words of a ``benchmark`` item, or the whole item if it is
    shorter. A word is a hit if it falls within any occurrence of a window, ignoring ASCII case. ``items``
    lists the ``item_id`` values of the matched windows as sorted strings, and ``spans`` lists the ranges of
    consecutive hits as ``start`` and exclusive ``end``. A document is contaminated if it has hits and they
    make up at least ``min_hit_percent`` of its words.

    Null and empty texts have no words, and long texts are never truncated. Items with a null id produce
    hits but are not listed, and duplicate items count once. Null and duplicate document ids are handled
    by ``deduplicate_by_id``. Other columns are ignored, and either input may be empty.
    """
    return _compute_contamination(
        deduplicate_by_id(docs.select("doc_id", "text")),
        benchmark,
        window_words,
        min_hit_percent,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags as contaminated, preserving all columns."""
    docs = deduplicate_by_id(docs)
    contamination = _compute_contamination(
        docs.select("doc_id", "text"), benchmark, window_words, min_hit_percent
    )
    return exclude_ids(
        docs,
        stage(contamination.filter("contaminated").select("doc_id"), "contaminated"),
    )


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every matched word and its trailing separators from each document's ``text``.

    Texts with no hits (including nulls) and all other columns are unchanged.
    """
    docs = deduplicate_by_id(docs)
    contamination = _compute_contamination(
        docs.select("doc_id", "text"), benchmark, window_words, 0
    )
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        contamination.filter("n_hit > 0").select("doc_id", "spans"), "doc_id", "left"
    )
    words = F.regexp_extract_all(
        "row.text", F.lit(f"[^{SEPARATORS}]+[{SEPARATORS}]*"), 0
    )
    rows = rows.withColumn("words", F.when(F.col("spans").isNotNull(), words))
    clean_fragments = F.zip_with(
        F.array_prepend(F.col("spans.end"), 0),
        F.array_append(F.col("spans.start"), F.size("words")),
        lambda start, end: F.array_join(F.slice("words", start + 1, end - start), ""),
    )
    clean_text = F.concat(
        F.regexp_extract("row.text", f"^[{SEPARATORS}]*", 0),
        F.array_join(clean_fragments, ""),
    )
    text = (
        F.when(F.col("spans").isNull(), F.col("row.text"))
        .otherwise(clean_text)
        .alias("text")
    )
    return rows.select(
        *(
            text if name == "text" else F.col(f"row.{quoted(name)}")
            for name in docs.columns
        )
    )


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int, min_hit_percent: int
) -> DataFrame:
    windows = stage(
        _build_benchmark_windows(benchmark, window_words), "benchmark-windows"
    )
    prefix_words = min(
        windows.agg(F.min(F.size("words"))).first()[0] or 1, PREFIX_WORDS
    )
    hits = _find_window_hits(_positions(docs, window_words), windows, prefix_words)
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_hit_percent * F.col("n_words")
    )
    return _merge_hits_per_document(hits).withColumn("contaminated", is_contaminated)


def _words() -> Column:
    return F.regexp_extract_all(
        ascii_lower("text"), F.lit(f"[^{SEPARATORS}]+"), 0
    ).alias("words")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct window with the ids of the benchmark items that contain it."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), _words())
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = F.explode(
        F.transform(starts, lambda start: F.slice("words", start, window_words))
    )
    item_windows = items.select("item", windows.alias("words")).filter(
        F.size("words") > 0
    )
    return item_windows.groupBy("words").agg(F.collect_set("item").alias("items"))


def _positions(docs: DataFrame, window_words: int) -> DataFrame:
    """Explode to one row per word, with ``at`` as its index in the segment's ``words``. A text with no words gets one row."""
    tokenized = docs.select("doc_id", _words()).withColumn("n_words", F.size("words"))
    last_index = F.greatest(F.col("n_words") - 1, F.lit(0))
    segments = tokenized.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), last_index, F.lit(SEGMENT_WORDS)))
    )
    segments = segments.withColumn(
        "words", F.slice("words", F.col("offset") + 1, SEGMENT_WORDS + window_words - 1)
    )
    word_indices = F.sequence(
        F.lit(0), F.least(last_index - F.col("offset"), F.lit(SEGMENT_WORDS - 1))
    )
    return segments.withColumn("at", F.explode(word_indices))


def _find_window_hits(
    positions: DataFrame, windows: DataFrame, prefix_words: int
) -> DataFrame:
    """Find all occurrences of benchmark windows. Each document's first position is always kept to carry its word count."""

    def hash_prefix(index: Column) -> Column:
        return F.xxhash64(*(F.get("words", index + i) for i in range(prefix_words)))

    lengths = F.collect_set(F.size("words")).alias("lengths")
    benchmark_phrases = windows.select(
        F.concat_ws(" ", "words").alias("phrase"), "items"
    )
    start = F.col("offset") + F.col("at")
    prefix_matches = (
        _probe_hash_filter(
            positions,
            hash_prefix(F.col("at")),
            _build_hash_filter(windows, hash_prefix(F.lit(0)), lengths),
        )
        .filter(F.col("held") | (start == 0))
        .withColumn("length", F.explode_outer(F.when(F.col("held"), F.col("lengths"))))
        .withColumn(
            "phrase",
            F.concat_ws(" ", F.slice("words", F.col("at") + 1, F.col("length"))),
        )
    )
    # Avoid skew by giving non-candidate first positions a per-document join key. It never matches: no window starts with a space.
    is_candidate = F.col("held") & F.col("length").isNotNull()
    join_key = F.when(is_candidate, F.col("phrase")).otherwise(
        F.concat(F.lit(" "), "doc_id")
    )
    candidates = (
        _probe_hash_filter(
            prefix_matches,
            F.xxhash64("phrase"),
            _build_hash_filter(benchmark_phrases, F.xxhash64("phrase")),
        )
        .filter(F.col("held") | (start == 0))
        .withColumn("phrase", join_key)
        .join(benchmark_phrases, "phrase", "left")
    )
    is_match = F.col("items").isNotNull() & (
        start + F.col("length") <= F.col("n_words")
    )
    return candidates.filter(is_match | (start == 0)).select(
        "doc_id",
        "n_words",
        F.when(is_match, start).alias("start"),
        F.when(is_match, start + F.col("length")).alias("end"),
        F.when(is_match, F.col("items")).alias("items"),
    )


def _build_hash_filter(
    rows: DataFrame, hash_col: Column, *slot_aggs: Column
) -> DataFrame:
    return (
        rows.withColumn("hash", hash_col)
        .groupBy(_slot().alias("slot"))
        .agg(F.bit_or(_bit_mask()).alias("bits"), *slot_aggs)
    )


def _probe_hash_filter(
    rows: DataFrame, hash_col: Column, hash_filter: DataFrame
) -> DataFrame:
    """Add ``held``, which is true if the filter may contain the row's hash, plus the filter's per-slot aggregates."""
    joined = rows.withColumn("hash", hash_col).join(
        F.broadcast(hash_filter), _slot() == F.col("slot"), "left"
    )
    return joined.withColumn(
        "held", F.zeroifnull("bits").bitwiseAND(_bit_mask()) != 0
    ).drop("hash", "slot", "bits")


def _slot() -> Column:
    return F.shiftright("hash", 6).bitwiseAND(HASH_SLOTS - 1)


def _bit_mask() -> Column:
    return F.expr("shiftleft(1L, int(hash & 63))")


def _merge_hits_per_document(hits: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent hits into spans."""
    preceding_hits = (
        Window.partitionBy("doc_id")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_span_start = F.col("start") > F.coalesce("reached", F.lit(-1))
    merged = (
        hits.withColumn("reached", F.max("end").over(preceding_hits))
        .groupBy("doc_id")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.collect_set("items").alias("items"),
            F.sort_array(F.collect_list(F.when(is_span_start, F.col("start")))).alias(
                "start"
            ),
            F.sort_array(F.collect_list(F.when(is_span_start, F.col("reached")))).alias(
                "ends"
            ),
            F.max("end").alias("last_end"),
        )
        .withColumn("end", F.array_compact(F.array_append("ends", F.col("last_end"))))
        .withColumn("spans", F.arrays_zip("start", "end"))
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    items = F.sort_array(F.array_distinct(F.flatten("items")))
    return merged.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), items.alias("items"), "spans"
    )
