"""Score documents with a byte-level context-tree weighting (CTW) model and a unigram baseline.

CTW probabilities depend only on counts, not on the order of observations. The first pass therefore
counts the byte n-grams and words in the corpus, and the tree weights are computed once to assign each
n-gram a code length. The second pass sums the code lengths per document, with the trained model frozen.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postharbor.llm.context_tree import code_lengths
from postharbor.llm.corpus import deduplicate_by_id
from postharbor.llm.texts import END_BYTE, TextBatch, TokenBatch, lengths_to_offsets
from postharbor.llm.token_sums import TokenKind, count_tokens, sum_per_document
from postharbor.workspace import stage

DEFAULT_DEPTH = 4
# A byte and its context must fit in a positive 64-bit integer.
MAX_DEPTH = 6


def score_documents(
    docs: DataFrame, is_training: Column, depth: int = DEFAULT_DEPTH
) -> DataFrame:
    """Return the log10 probability of each ``doc_id`` under two models trained on the ``is_training`` rows.

    The CTW model produces ``score``, ``bits_per_byte`` and ``n_bytes``, using contexts of up to ``depth``
    bytes. Texts are encoded as UTF-8 without truncation, with A-Z lowercased and an end symbol appended.
    A null or empty text consists of the end symbol only. With no training data, each byte costs eight bits.

    The baseline produces ``base_score``, ``n_tokens``, ``n_known`` and ``train_tokens``. Texts are split on
    ASCII whitespace, with A-Z lowercased and an end token appended. Token probabilities use add-one
    smoothing, with one extra vocabulary entry for unknown tokens.

    Null and duplicate ids are handled by ``deduplicate_by_id``. Other columns are used only to evaluate
    ``is_training``. Empty input returns an empty DataFrame.
    """
    if not 1 <= depth <= MAX_DEPTH:
        raise ValueError(f"the depth must lie between 1 and {MAX_DEPTH}")
    docs = deduplicate_by_id(
        docs.select(
            "doc_id", "text", F.coalesce(is_training, F.lit(False)).alias("trains")
        )
    )
    words = TokenKind("words", "string", _words)
    ngrams = TokenKind("sequences", "long", partial(_encode_byte_contexts, depth=depth))
    word_counts, ngram_counts = count_tokens(docs, words, ngrams)

    count = F.col("count")
    n_train = docs.filter("trains").count()
    total, vocab_size = word_counts.agg(F.sum(count), F.count_if(count > 0)).first()
    total = (total or 0) + n_train
    vocab_size = vocab_size + (n_train > 0)
    weights = word_counts.withColumns(
        {"known": (count > 0).cast("int"), "weight": F.log10(count + 1)}
    ).drop("count")
    ngram_code_lengths = stage(code_lengths(ngram_counts, depth), "code-lengths")

    n_tokens = F.col("words") + 1
    return sum_per_document(docs, {words: weights, ngrams: ngram_code_lengths}).select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("known").cast("long") + int(n_train > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (
            F.col("weight")
            + math.log10(n_train + 1)
            - n_tokens * math.log10(total + vocab_size + 1)
        ).alias("base_score"),
        (F.col("bits") * -math.log10(2)).alias("score"),
        (F.col("bits") / F.col("sequences")).alias("bits_per_byte"),
        (F.col("sequences") - 1).alias("n_bytes"),
    )


def _words(array: pa.Array) -> TokenBatch:
    words = TextBatch(array, lower=True).words()
    return TokenBatch(words.vocabulary.cast(pa.string()), words.ids, words.bounds)


def _encode_byte_contexts(array: pa.Array, depth: int) -> TokenBatch:
    """Pack each byte and its context into an int64, with the nearest context byte highest and the target lowest."""
    texts = TextBatch(array, lower=True, padding=depth)
    padded = np.concatenate([np.full(depth, END_BYTE, np.uint8), texts.data])
    packed = np.zeros((len(texts.data), 8), np.uint8)
    packed[:, 0] = texts.data
    for offset in range(depth):
        packed[:, offset + 1] = padded[offset : offset + len(texts.data)]
    is_target = np.ones(len(texts.data), bool)
    is_target[texts.bounds[1:, None] - np.arange(1, depth)] = False
    return TokenBatch.of(
        pa.array(packed.view("<i8")[:, 0][is_target]),
        lengths_to_offsets(texts.sizes + 1),
    )
