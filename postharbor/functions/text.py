"""Literal, case-insensitive term matching and word tokenization."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from postharbor.functions.constants import constant_array

SPACE_AND_CONTROLS = "".join(map(chr, range(0x21)))
WORD_PATTERN = r"[\p{L}\p{N}]+"


def normalize_terms(terms: Iterable[str | None]) -> list[str]:
    """Lowercase, deduplicate and sort the terms, dropping nulls and empty strings."""
    if isinstance(terms, str):
        raise TypeError("terms must be a collection of strings, not one string")
    return sorted({term.lower() for term in terms if term})


def term_array(terms: Iterable[str | None]) -> Column:
    """Return the normalized terms as a constant array."""
    return constant_array(normalize_terms(terms), "array<string>")


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once and pass the result to ``func``.

    Spark does not eliminate common subexpressions within a filter or across lambda calls, so a text
    would otherwise be lowercased again for every term.
    """
    return F.transform(F.array(expr), lambda result: func(result))[0]


def contains_any(text: Column | str, terms: Iterable[str | None]) -> Column:
    """Check whether the text contains any term as a literal substring, even inside a longer word."""
    search_terms = term_array(terms)
    return evaluate_once(
        F.lower(text),
        lambda lowered: F.exists(search_terms, lambda term: lowered.contains(term)),
    )


def find_matching_terms(text: Column | str, terms: Iterable[str | None]) -> Column:
    """Return the distinct terms found in the text, sorted; an empty array for null text."""
    search_terms = term_array(terms)
    return evaluate_once(
        F.lower(text),
        lambda lowered: F.filter(search_terms, lambda term: lowered.contains(term)),
    )


def words(text: Column | str) -> Column:
    """Tokenize the lowercased text into runs of Unicode letters and digits, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def strip_line(line: Column | str) -> Column:
    """Trim spaces, line endings and all other characters up to U+0020 from both ends."""
    return F.btrim(line, F.lit(SPACE_AND_CONTROLS))


def is_digits_only(text: Column) -> Column:
    """Check whether the text consists only of the ASCII digits 0-9."""
    return text.rlike(r"\A[0-9]+\z")
