"""Score document quality with gradient-boosted trees over text statistics.

The features are language-independent: character class ratios, word and line statistics, and
repetition measures. Scoring takes a single pass and needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from postharbor.llm.texts import (
    TextBatch,
    TokenBatch,
    byte_class,
    distinct_pairs,
    owners,
    apply_text_udf,
)
from postharbor.llm.training import labelled_sample
from postharbor.llm.trees import Forest, fit_boosted, sigmoid

PROSE_PUNCTUATION = ".,;:'\"()-?"
CHARACTER_CLASSES = {
    "lower": ascii_lowercase.encode(),
    "upper": ascii_uppercase.encode(),
    "digit": digits.encode(),
    "space": b" \t",
    "line_end": b"\n",
    "full_stop": b".",
    "exclamation": b"!",
    "prose_mark": PROSE_PUNCTUATION.encode(),
    "symbol": bytes(set(punctuation.encode()) - set(PROSE_PUNCTUATION.encode())),
    "not_ascii": bytes(range(0x80, 0x100)),
}
WORD_STATISTICS = (
    "words",
    "word_length",
    "short_words",
    "long_words",
    "words_without_letters",
    "words_in_capitals",
    "distinct_words",
    "commonest_word",
    "repeated_neighbours",
    "distinct_word_pairs",
)
LINE_STATISTICS = ("lines", "words_per_line", "distinct_lines")
STATISTICS = ("bytes", *CHARACTER_CLASSES, *WORD_STATISTICS, *LINE_STATISTICS)

_CHARACTER_CLASS_TABLES = [
    byte_class(members) for members in CHARACTER_CLASSES.values()
]
_NOT_NEWLINE = byte_class(set(range(256)) - set(b"\n"))


@dataclass(frozen=True)
class QualityModel:
    """Gradient-boosted trees over ``STATISTICS``. The model is a few kilobytes and is serialized with each task."""

    forest: Forest

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_rows: int = 20_000,
        max_bytes: int = 256 << 20,
        trees: int = 80,
        depth: int = 4,
        learning_rate: float = 0.15,
    ) -> QualityModel:
        """Train on a ``labelled_sample`` capped at ``max_rows`` and ``max_bytes``, collecting features but not text.

        If there are no labelled documents, every text scores 0.5.
        """
        sample = labelled_sample(docs, labels, label, max_rows, max_bytes)
        statistics = apply_text_udf(
            lambda texts: pa.array(list(compute_text_statistics(texts))),
            "array<double>",
            "text",
        )
        table = (
            sample.select("doc_id", "label", statistics.alias("statistics"))
            .toArrow()
            .sort_by("doc_id")
        )
        features = (
            pc.list_flatten(table["statistics"]).to_numpy().reshape(-1, len(STATISTICS))
        )
        return cls(
            fit_boosted(
                features, table["label"].to_numpy(), trees, depth, learning_rate
            )
        )

    def score(self, text: str | Column = "text") -> Column:
        """Return the probability of label 1, computed from the full text alone.

        Null text is scored as empty. The result is a column expression, so it is independent of other
        columns: duplicate rows get the same score, and an empty DataFrame stays empty.
        """
        forest = self.forest
        return apply_text_udf(
            lambda texts: pa.array(
                sigmoid(forest.predict(compute_text_statistics(texts)))
            ),
            "double",
            text,
        )


def compute_text_statistics(array: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text. Ratios with a zero denominator are 0."""
    texts = TextBatch(array)
    size = np.maximum(texts.sizes, 1)
    char_ratios = [
        np.add.reduceat(texts.mask(table), texts.bounds[:-1], dtype=np.int32) / size
        for table in _CHARACTER_CLASS_TABLES
    ]
    words = texts.words()
    lines = texts.runs(_NOT_NEWLINE)[0]
    n_lines = np.diff(lines.bounds)
    distinct_lines = np.bincount(
        distinct_pairs(owners(lines.bounds), lines.ids)[0], minlength=len(texts)
    )
    line_ratios = [
        np.diff(words.bounds) / np.maximum(n_lines, 1),
        distinct_lines / np.maximum(n_lines, 1),
    ]
    return np.column_stack(
        [
            texts.sizes,
            *char_ratios,
            *_compute_word_statistics(words),
            n_lines,
            *line_ratios,
        ]
    ).astype(float)


def _compute_word_statistics(words: TokenBatch) -> list[np.ndarray]:
    n_words = np.diff(words.bounds)
    text_ids = owners(words.bounds)

    def mean_per_word(
        group_ids: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(group_ids, values, len(n_words)) / np.maximum(n_words, 1)

    length = pc.utf8_length(words.vocabulary).to_numpy()
    is_uncased = pc.equal(
        pc.utf8_upper(words.vocabulary), pc.utf8_lower(words.vocabulary)
    )
    vocab_features = [
        length,
        length <= 3,
        length >= 12,
        is_uncased,
        pc.utf8_is_upper(words.vocabulary),
    ]

    text_word_keys, frequencies = np.unique(
        text_ids << 32 | words.ids, return_counts=True
    )
    max_frequency = np.zeros(len(n_words))
    np.maximum.at(max_frequency, text_word_keys >> 32, frequencies)

    bigram_starts = np.flatnonzero(text_ids[1:] == text_ids[:-1])
    first = words.ids[bigram_starts]
    second = words.ids[bigram_starts + 1]
    bigram_ids = TokenBatch.of(
        pa.array(first.astype(np.int64) << 32 | second), words.bounds
    ).ids
    return [
        n_words,
        *(
            mean_per_word(text_ids, np.asarray(feature)[words.ids])
            for feature in vocab_features
        ),
        mean_per_word(text_word_keys >> 32),
        max_frequency / np.maximum(n_words, 1),
        mean_per_word(text_ids[bigram_starts], first == second),
        mean_per_word(distinct_pairs(text_ids[bigram_starts], bigram_ids)[0]),
    ]
