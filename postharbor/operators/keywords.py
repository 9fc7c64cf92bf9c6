"""Reports that evaluate the keyword filter and suggest improvements to the keyword list.

Each post is counted once, using its latest text. Where possible, keywords are matched before
deduplication, so that only the match result is shuffled rather than the text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postharbor.functions.text import (
    normalize_terms,
    contains_any,
    term_array,
    find_matching_terms,
    words,
)
from postharbor.operators.combine import union_by_name
from postharbor.operators.filters import (
    is_excluded,
    filter_ingestible_posts,
    filter_valid_posts,
)
from postharbor.operators.keyed import (
    latest_by_key,
    get_latest_deliveries,
    get_latest_posts,
    top_n_by_key,
)
from postharbor.operators.skew import HotKeys
from postharbor.terms import MUSIC_KEYWORDS

UNKNOWN_LANGUAGE = "und"


def language_or_unknown() -> Column:
    """Return ``lang`` with nulls replaced by the feed's code for an unknown language."""
    return F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang")


def count_keyword_hits(
    deliveries: DataFrame, keywords: Iterable[str] = MUSIC_KEYWORDS
) -> DataFrame:
    """Count matching posts, posts matching no other keyword, whole-word matches and distinct authors per keyword."""
    keywords = normalize_terms(keywords)
    whole_words = F.when(F.size("found") > 0, F.array_intersect("found", words("text")))
    hits = get_latest_posts(
        deliveries.withColumn(
            "found", find_matching_terms("text", keywords)
        ).withColumn("whole_words", whole_words)
    ).select(
        "id",
        "user_id",
        "whole_words",
        F.size("found").alias("keywords"),
        F.explode("found").alias("keyword"),
    )
    all_keywords = deliveries.sparkSession.range(1).select(
        F.explode(term_array(keywords)).alias("keyword")
    )
    return (
        union_by_name(hits, all_keywords)
        .groupBy("keyword")
        .agg(
            F.count("id").alias("hits"),
            F.count_if(F.col("keywords") == 1).alias("sole_hits"),
            F.count_if(F.array_contains("whole_words", F.col("keyword"))).alias(
                "whole_word_hits"
            ),
            F.count_distinct("user_id").alias("authors"),
        )
    )


def find_substring_false_positives(
    deliveries: DataFrame, keywords: Iterable[str] = MUSIC_KEYWORDS
) -> DataFrame:
    """Return words that contain a keyword as a substring and exclude posts a whole-word filter would keep."""
    keywords = normalize_terms(keywords)
    matching_words = F.filter(
        F.array_distinct(words("text")), lambda word: contains_any(word, keywords)
    )
    return (
        get_latest_posts(
            deliveries.withColumn(
                "carriers", F.when(is_excluded(keywords), matching_words)
            )
        )
        .filter(~F.arrays_overlap("carriers", term_array(keywords)))
        .select("id", F.explode("carriers").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("posts"), F.min("id").alias("example_id"))
        .withColumn("keywords", find_matching_terms("word", keywords))
    )


def find_truncated_keywords(
    deliveries: DataFrame, keywords: Iterable[str] = MUSIC_KEYWORDS
) -> DataFrame:
    """Return stored posts that passed the filter because a keyword was truncated from their own or retweeted text."""
    keywords = normalize_terms(keywords)
    stored = latest_by_key(
        filter_ingestible_posts(deliveries, keywords).select(
            "id",
            "seq",
            "retweet_of_id",
            find_matching_terms("full_text", keywords).alias("own"),
        ),
        "id",
        "seq",
    )
    originals = (
        get_latest_deliveries(
            deliveries.withColumn(
                "original",
                find_matching_terms(F.coalesce("full_text", "text"), keywords),
            )
        )
        .filter(F.size("original") > 0)
        .select(F.col("id").alias("retweet_of_id"), "original")
    )
    in_own_text = F.size("own") > 0
    return (
        HotKeys.of(deliveries, "retweet_of_id")
        .join(stored, originals, "retweet_of_id", spread_by="id")
        .filter(in_own_text | F.col("original").isNotNull())
        .select(
            "id",
            "seq",
            F.when(in_own_text, "full_text").otherwise("original").alias("found_in"),
            F.when(in_own_text, F.col("own"))
            .otherwise(F.col("original"))
            .alias("keywords"),
        )
    )


def majority_labels(annotations: DataFrame) -> DataFrame:
    """Return the majority-vote ``label`` per ``id`` from distinct annotations, omitting ties."""
    return (
        annotations.filter(F.col("about_music").isNotNull())
        .distinct()
        .groupBy(F.col("post_id").alias("id"))
        .agg(F.sum(F.when(F.col("about_music"), 1).otherwise(-1)).alias("margin"))
        .filter(F.col("margin") != 0)
        .select("id", (F.col("margin") > 0).alias("label"))
    )


def compute_confusion_matrix(
    labeled_df: DataFrame, group_col: str, prediction_col: str
) -> DataFrame:
    """Compute the confusion matrix, precision and recall of a boolean prediction against ``label``, per group."""
    label = F.col("label")
    prediction = F.col(prediction_col)
    outcomes = {
        "true_pos": label & prediction,
        "false_pos": ~label & prediction,
        "false_neg": label & ~prediction,
        "true_neg": ~label & ~prediction,
    }
    return (
        labeled_df.groupBy(group_col)
        .agg(
            *[F.count_if(condition).alias(name) for name, condition in outcomes.items()]
        )
        .withColumn(
            "precision",
            F.try_divide("true_pos", F.col("true_pos") + F.col("false_pos")),
        )
        .withColumn(
            "recall", F.try_divide("true_pos", F.col("true_pos") + F.col("false_neg"))
        )
    )


def evaluate_filter(
    deliveries: DataFrame,
    annotations: DataFrame,
    keywords: Iterable[str] = MUSIC_KEYWORDS,
) -> DataFrame:
    """Evaluate the keyword filter against manual annotations, per language."""
    posts = get_latest_posts(
        deliveries.withColumn("excluded", is_excluded(keywords))
    ).select("id", language_or_unknown(), "excluded")
    return compute_confusion_matrix(
        posts.join(majority_labels(annotations), "id"), "lang", "excluded"
    )


def suggest_keywords(
    deliveries: DataFrame,
    keywords: Iterable[str] = MUSIC_KEYWORDS,
    count: int = 50,
    min_posts: int = 5,
) -> DataFrame:
    """Return the words most associated with excluded posts that no keyword matches yet, ranked by smoothed lift.

    Retweets are ignored so that a single viral text cannot dominate the results.
    """
    keywords = normalize_terms(keywords)
    posts = get_latest_posts(
        deliveries.filter(F.col("retweet_of_id").isNull()).withColumn(
            "excluded", is_excluded(keywords)
        )
    )
    excluded_count = F.count_if("excluded")
    kept_count = F.count_if(~F.col("excluded"))
    prior = posts.agg((kept_count + 2) / (excluded_count + 2)).scalar()
    # The prior is the same for all words. Ranking without it keeps equal ratios exactly equal.
    ratio = (F.col("in_excluded") + 1) / (F.col("in_kept") + 1)
    order = [ratio.desc(), F.asc("word")]
    return (
        posts.select(
            "excluded", F.explode(F.array_distinct(words("text"))).alias("word")
        )
        .groupBy("word")
        .agg(excluded_count.alias("in_excluded"), kept_count.alias("in_kept"))
        .filter((F.col("in_excluded") >= min_posts) & ~contains_any("word", keywords))
        .orderBy(*order)
        .limit(count)
        .select(
            "word",
            F.row_number().over(Window.orderBy(*order)).alias("rank"),
            "in_excluded",
            "in_kept",
            (ratio * prior).alias("lift"),
        )
    )


def spot_check_sample(
    deliveries: DataFrame, keywords: Iterable[str] = MUSIC_KEYWORDS, size: int = 25
) -> DataFrame:
    """Return a deterministic sample of posts, stratified by language and filter outcome and selected by id hash."""
    stratum_columns = ["lang", "excluded"]
    classified = filter_valid_posts(deliveries).select(
        "id",
        "seq",
        language_or_unknown(),
        is_excluded(keywords).alias("excluded"),
        "text",
    )
    posts = latest_by_key(classified, "id", "seq")
    stratum_sizes = posts.groupBy(*stratum_columns).agg(
        F.count("*").alias("stratum_size")
    )
    sampled = top_n_by_key(
        posts, stratum_columns, [F.sha2(F.col("id").cast("string"), 256)], size
    )
    return sampled.join(stratum_sizes, stratum_columns).select(
        "id", *stratum_columns, "text", "stratum_size"
    )
