"""Filters for the collector and the ingest job. All support both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postharbor.functions.text import contains_any
from postharbor.terms import MUSIC_KEYWORDS, TRACK_PHRASES


def is_post() -> Column:
    """Return whether a parsed row is a valid post, with a non-null ``id`` and ``text``."""
    return F.col("id").isNotNull() & F.col("text").isNotNull()


def is_tracked(phrases: Iterable[str] = TRACK_PHRASES, column: str = "text") -> Column:
    """Return whether the text contains any of the tracked phrases."""
    return contains_any(column, phrases)


def is_excluded(
    keywords: Iterable[str] = MUSIC_KEYWORDS, column: str = "text"
) -> Column:
    """Return whether the text contains any keyword as a substring, such as "band" in "husband"."""
    return contains_any(column, keywords)


def filter_valid_posts(df: DataFrame) -> DataFrame:
    """Filter out notices, keep-alives and malformed messages."""
    return df.filter(is_post())


def track(
    df: DataFrame, phrases: Iterable[str] = TRACK_PHRASES, column: str = "text"
) -> DataFrame:
    """Keep rows that contain a tracked phrase. An empty phrase list matches no rows."""
    return df.filter(F.col(column).isNotNull() & is_tracked(phrases, column))


def exclude_keywords(
    df: DataFrame, keywords: Iterable[str] = MUSIC_KEYWORDS, column: str = "text"
) -> DataFrame:
    """Keep rows whose text is non-null and contains no keyword. An empty keyword list drops only null texts."""
    return df.filter(F.col(column).isNotNull() & ~is_excluded(keywords, column))


def filter_ingestible_posts(
    df: DataFrame, keywords: Iterable[str] = MUSIC_KEYWORDS
) -> DataFrame:
    """Keep the valid posts that pass the ingest job's keyword filter.

    Apply this before deduplicating to the latest version of each post, so that an edit that adds
    a keyword is dropped and the earlier version stays in the store.
    """
    return exclude_keywords(filter_valid_posts(df), keywords)
