"""Detect toxic documents and sentences with multiple-instance learning from document-level labels.

A document is a bag of sentences. Each sentence gets a logistic score from the cues it contains, and
the scores are combined by noisy-OR, so a document is toxic if any sentence is. Training maximises the
likelihood of the document labels under this model, which attributes toxicity to individual sentences.
Cues are whole words and word prefixes, so inflected forms also match. Each cue has a second weight that
applies when a different nearby word matches it too: a stem may be harmless alone but toxic when repeated.
Scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_letters, digits, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postharbor.llm.texts import (
    TextBatch,
    lengths_to_offsets,
    byte_class,
    distinct_pairs,
    owners,
    apply_text_udf,
    pieces,
    limit_arrow_batch_size,
)
from postharbor.llm.training import labelled_sample, deduplicate_labels_by_text
from postharbor.llm.trees import sigmoid

DEFAULT_THRESHOLD = 0.5
# Lengths of the word prefixes used as cues. 0 means the whole word.
STEM_LENGTHS = (0, 4, 5, 6, 7, 8)
# Minimum G statistic for a candidate cue; about one in 300 stems reaches it by chance.
MIN_ASSOCIATION = 7.5
# A cue's toxic rate must also close this fraction of the gap between the base rate and 1. Stems that are nearly
# as common in clean documents do not help a noisy-OR model, and they account for most occurrences.
MIN_LIFT = 0.25
# A cue counts as repeated if a different word matches it within this many words.
ECHO_WORDS = 100
# Intercept: the log odds of a sentence before its cue weights are added.
CLEAN_LOGIT = -4.0
ASSESSMENT_TYPE = "struct<score: double, sentences: array<struct<start: long, end: long, score: double>>>"

_WORD_BYTES = byte_class([*(ascii_letters + digits).encode(), *range(0x80, 0x100)])
_TYPOGRAPHIC_MARKS = "¡¿«»‘’‚“”„…–— "
_STOPS = byte_class(b".!?")
_SPACES = byte_class(whitespace.encode())


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model: the cues for each of ``STEM_LENGTHS``, their weights in order, and the leak (baseline hazard).

    Each cue has two adjacent weights: one for its presence, and one added when it is repeated nearby.
    """

    cues: tuple[pa.Array, ...]
    weights: np.ndarray
    leak: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        max_rows: int = 20_000,
        max_bytes: int = 96 << 20,
    ) -> ToxicityModel:
        """Fit the model on a ``labelled_sample`` limited to ``max_rows`` and ``max_bytes``.

        Texts are deduplicated case-insensitively before the limits apply. Cues are counted in Spark, and
        every cue associated with the label is used, with no cap on their number; only their occurrences
        are collected to the driver. If the sample has no toxic example, every text scores 0.
        """
        sample = labelled_sample(
            docs,
            deduplicate_labels_by_text(docs, labels, label_col),
            label_col,
            max_rows,
            max_bytes,
        )
        doc_labels = sample.select("doc_id", "label").toArrow().sort_by("doc_id")
        with limit_arrow_batch_size(docs.sparkSession):
            cues = _select_candidate_cues(
                sample, pc.mean(doc_labels["label"]).as_py() or 0.0
            )
            sentence_groups = _group_sentences_by_features(sample, cues)
        cue_offsets = lengths_to_offsets([len(stems) for stems in cues])
        weights, leak = _fit_noisy_or(sentence_groups, doc_labels, 2 * cue_offsets[-1])
        has_weight = weights.reshape(-1, 2).any(axis=1)
        cues = tuple(
            map(pc.filter, cues, map(pa.array, np.split(has_weight, cue_offsets[1:-1])))
        )
        return cls(cues, weights[np.repeat(has_weight, 2)], leak)

    def assess(
        self, text: str | Column = "text", sentence_threshold: float = DEFAULT_THRESHOLD
    ) -> Column:
        """Return a struct column with the text's overall ``score``, from 0 to 1, and its toxic ``sentences``.

        Sentences scoring at least ``sentence_threshold`` are listed with ``start`` and exclusive ``end``
        offsets in code points. A sentence ends at a line break, or at ``.``, ``!`` or ``?`` followed by
        whitespace. Null and empty texts have no sentences and get the baseline score from the leak. The column
        works on any DataFrame: duplicate rows get the same score, and an empty DataFrame stays empty.
        """
        score_fn = partial(
            _score_texts,
            cues=self.cues,
            weights=self.weights,
            leak=self.leak,
            threshold=sentence_threshold,
        )
        return apply_text_udf(score_fn, ASSESSMENT_TYPE, text)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores below ``threshold``, unchanged. Rows are scored independently."""
    return docs.filter(model.assess()["score"] < threshold)


class _Sentences:
    """The sentences in a batch that contain words, each spanning from its first word to its terminator."""

    def __init__(self, array: pa.Array):
        self.texts = texts = TextBatch(array)
        self.words, word_starts = texts.runs(_WORD_BYTES)
        punct_breaks = (
            np.flatnonzero(texts.mask(_STOPS)[:-1] & texts.mask(_SPACES)[1:]) + 1
        )
        breaks = np.sort(
            np.concatenate(
                [
                    punct_breaks,
                    np.flatnonzero(texts.data == ord("\n")),
                    texts.bounds[1:] - 1,
                ]
            )
        )
        next_break_idx = np.searchsorted(breaks, word_starts)
        is_first_word = np.diff(next_break_idx, prepend=-1) != 0
        self.of_word = np.cumsum(is_first_word) - 1
        self.starts = word_starts[is_first_word]
        self.ends = breaks[next_break_idx[is_first_word]]
        self.text = texts.text_at(self.starts)
        self.folded = pc.utf8_lower(
            pc.utf8_trim(self.words.vocabulary, _TYPOGRAPHIC_MARKS)
        )

    def stems(self) -> Iterator[pa.Array]:
        """Yield the stems of all vocabulary words, one array for each of ``STEM_LENGTHS``."""
        return (
            pc.utf8_slice_codeunits(self.folded, 0, length) if length else self.folded
            for length in STEM_LENGTHS
        )

    def occurrences(self, cues: tuple[pa.Array, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (sentence, feature) index pairs. Cue ``i`` has feature ``2i``, and also ``2i + 1`` if repeated."""
        match_positions = []
        match_cues = []
        cue_offset = 0
        for stems, cue_stems in zip(self.stems(), cues, strict=True):
            local_idx = (
                pc.index_in(stems, cue_stems).fill_null(-1).to_numpy()[self.words.ids]
            )
            match_positions.append(np.flatnonzero(local_idx >= 0))
            match_cues.append(local_idx[match_positions[-1]] + cue_offset)
            cue_offset += len(cue_stems)
        cue_idx, positions = distinct_pairs(
            np.concatenate(match_cues), np.concatenate(match_positions)
        )
        sentence_idx = self.of_word[positions]
        repeated = self._echoed(cue_idx, positions)
        return distinct_pairs(
            np.append(sentence_idx, sentence_idx[repeated]),
            np.append(2 * cue_idx, 2 * cue_idx[repeated] + 1),
        )

    def _echoed(self, cue_idx: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return indices of adjacent matches of a cue in different nearby words. Input is sorted by cue and position."""
        word_ids = self.folded.dictionary_encode().indices.to_numpy()[
            self.words.ids[positions]
        ]
        same_cue_and_text = (np.diff(cue_idx) == 0) & (
            np.diff(self.text[self.of_word[positions]]) == 0
        )
        pair_starts = np.flatnonzero(
            same_cue_and_text
            & (np.diff(positions) <= ECHO_WORDS)
            & (np.diff(word_ids) != 0)
        )
        return np.union1d(pair_starts, pair_starts + 1)

    def feature_lists(self, cues: tuple[pa.Array, ...]) -> pa.Array:
        """Return each text's sorted feature indices per sentence, omitting sentences with no features."""
        sentence_idx, feature_idx = self.occurrences(cues)
        matched_sentences, counts = np.unique(sentence_idx, return_counts=True)
        features = pa.ListArray.from_arrays(
            lengths_to_offsets(counts).astype(np.int32), feature_idx.astype(np.int32)
        )
        return self.texts.lists(self.starts[matched_sentences], features)


def _score_texts(
    array: pa.Array,
    cues: tuple[pa.Array, ...],
    weights: np.ndarray,
    leak: float,
    threshold: float,
) -> pa.Array:
    sentences = _Sentences(array)
    sentence_idx, feature_idx = sentences.occurrences(cues)
    sentence_hazards = _compute_hazards(
        np.bincount(sentence_idx, weights[feature_idx], len(sentences.starts))
    )
    doc_hazards = leak + np.bincount(sentences.text, sentence_hazards, len(array))
    scores = -np.expm1(-sentence_hazards)
    toxic_idx = np.flatnonzero(scores >= threshold)
    starts = sentences.starts[toxic_idx]
    ends = sentences.ends[toxic_idx]
    texts = sentences.texts
    spans = pa.StructArray.from_arrays(
        [texts.code_points(starts), texts.code_points(ends), scores[toxic_idx]],
        ["start", "end", "score"],
    )
    return pa.StructArray.from_arrays(
        [-np.expm1(-doc_hazards), texts.lists(starts, spans)], ["score", "sentences"]
    )


def _compute_hazards(weight_sums: np.ndarray) -> np.ndarray:
    """Convert each sentence's summed cue weights to its hazard, ``-log(1 - score)``, which is additive under noisy-OR.

    The logistic curve is shifted so that a sentence without cues scores 0, and length alone cannot raise a score.
    """
    return np.maximum(
        np.logaddexp(0, CLEAN_LOGIT + weight_sums) - np.logaddexp(0, CLEAN_LOGIT), 0
    )


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each stem's document frequency per chunk, overall and among toxic documents."""
    for batch in batches:
        for chunk in pieces(batch["text"]):
            sentences = _Sentences(batch["text"][chunk])
            labels = batch["label"][chunk].to_numpy()
            words = sentences.words
            for length, stems in zip(STEM_LENGTHS, sentences.stems(), strict=True):
                encoded = stems.dictionary_encode()
                text_idx, stem_idx = distinct_pairs(
                    owners(words.bounds), encoded.indices.to_numpy()[words.ids]
                )
                yield pa.record_batch(
                    {
                        "length": np.full(len(encoded.dictionary), length, np.int32),
                        "stem": encoded.dictionary.cast(pa.string()),
                        "documents": np.bincount(stem_idx),
                        "toxic": np.bincount(stem_idx, labels[text_idx]).astype(
                            np.int64
                        ),
                    }
                )


def _select_candidate_cues(sample: DataFrame, base_rate: float) -> tuple[pa.Array, ...]:
    """Select all stems whose documents are toxic significantly more often than ``base_rate``, using a G-test."""
    counts = sample.mapInArrow(
        _count_stems, "length int, stem string, documents long, toxic long"
    )
    totals = counts.groupBy("length", "stem").agg(
        F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic")
    )

    def g_test_term(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(F.try_divide(observed, expected))
        ).otherwise(0.0)

    n_docs = F.col("documents")
    n_toxic = F.col("toxic")
    g_statistic = g_test_term(n_toxic, n_docs * base_rate) + g_test_term(
        n_docs - n_toxic, n_docs * (1 - base_rate)
    )
    candidates = totals.filter(
        (n_toxic >= n_docs * (base_rate + MIN_LIFT * (1 - base_rate)))
        & (g_statistic >= MIN_ASSOCIATION)
    )
    cues = candidates.select("length", "stem").toArrow().sort_by("stem")
    stems = cues["stem"].cast(pa.large_string())
    return tuple(
        stems.filter(pc.equal(cues["length"], length)).combine_chunks()
        for length in STEM_LENGTHS
    )


def _group_sentences_by_features(
    sample: DataFrame, cues: tuple[pa.Array, ...]
) -> pa.Table:
    """Group sentences by their ``features``, listing the document of each sentence in ``doc_ids``.

    Near-duplicates share most of their sentences, so the cues of a heavily duplicated text are collected only once.
    """
    features = apply_text_udf(
        lambda texts: _Sentences(texts).feature_lists(cues), "array<array<int>>", "text"
    )
    sentences = sample.select(
        "doc_id", F.explode_outer(features).alias("features")
    ).dropna(subset="features")
    grouped = sentences.groupBy("features").agg(
        F.sort_array(F.collect_list("doc_id")).alias("doc_ids")
    )
    return (
        grouped.withColumn("order", F.xxhash64("features")).toArrow().sort_by("order")
    )


def _fit_noisy_or(
    groups: pa.Table,
    doc_labels: pa.Table,
    n_features: int,
    steps: int = 300,
    l1_penalty: float = 0.5,
    learning_rate: float = 0.2,
) -> tuple[np.ndarray, float]:
    """Fit sparse, non-negative cue weights and the leak by projected gradient descent.

    A document's hazard is the leak plus the hazards of its sentences, and its probability of being toxic
    is ``1 - exp(-hazard)``. The leak accounts for toxic labels that no cue explains.
    """
    labels = doc_labels["label"].to_numpy()
    if not labels.any():
        return np.zeros(n_features), 0.0
    features = groups["features"].combine_chunks()
    doc_ids = groups["doc_ids"].combine_chunks()
    feature_idx = features.flatten().to_numpy()
    feature_group_idx = pc.list_parent_indices(features).to_numpy()
    doc_idx = pc.index_in(doc_ids.flatten(), doc_labels["doc_id"]).to_numpy()
    doc_group_idx = pc.list_parent_indices(doc_ids).to_numpy()

    weights = np.zeros(n_features)
    avg_sq_gradient = np.zeros(n_features)
    leak = 0.01
    for _ in range(steps):
        weight_sums = np.bincount(feature_group_idx, weights[feature_idx], len(groups))
        doc_hazards = leak + np.bincount(
            doc_idx, _compute_hazards(weight_sums)[doc_group_idx], len(labels)
        )
        odds_against = np.exp(-doc_hazards) / -np.expm1(-doc_hazards)
        doc_gradient = np.where(labels == 1, -odds_against, 1.0)
        group_gradient = np.bincount(
            doc_group_idx, doc_gradient[doc_idx], len(groups)
        ) * sigmoid(CLEAN_LOGIT + weight_sums)
        gradient = (
            np.bincount(feature_idx, group_gradient[feature_group_idx], n_features)
            + l1_penalty
        )
        avg_sq_gradient = 0.9 * avg_sq_gradient + 0.1 * gradient**2
        weights = np.maximum(
            weights - learning_rate * gradient / (np.sqrt(avg_sq_gradient) + 1.0), 0
        )
        leak = (leak * (odds_against + 1)[labels == 1].sum() + 0.5) / (len(labels) + 1)
    return weights, float(leak)
