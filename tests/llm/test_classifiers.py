"""Test the toxicity and quality classifiers on held-out data. All documents, insults and junk text are synthetic."""

from __future__ import annotations

import math
import random
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postharbor.llm.quality import STATISTICS, QualityModel, compute_text_statistics
from postharbor.llm.toxicity import (
    CLEAN_LOGIT,
    ECHO_WORDS,
    STEM_LENGTHS,
    ToxicityModel,
    _fit_noisy_or,
    drop_toxic,
)
from postharbor.llm.training import labelled_sample
from postharbor.llm.trees import fit_boosted, fit_tree
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_prose,
)
from tests.support import collect_sorted_rows, create_df

LABELS_SCHEMA = "doc_id bigint, toxic int, quality int"
INSULTS = ["grobnik", "Grobniks", "GROBNIKEST", "zlorp", "éwuffle"]


def generate_text(doc_id):
    words, rng = generate_prose(doc_id, 30 + doc_id % 150).split(), random.Random(
        doc_id
    )
    if doc_id % 7 == 0:
        words = rng.choice(
            [
                [f"{word.upper()}!!" for word in words],
                words[:3] * 30,
                [f"{word} |" for word in words],
            ]
        )
    if doc_id % 5 == 0:
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, [generate_text(doc_id) for doc_id in range(900)])


@pytest.fixture(scope="module")
def labels(spark):
    """Return noisy labels for two thirds of the documents, plus duplicate, null and unmatched rows."""
    rows = [
        (doc_id, int(doc_id % 5 == 0 or doc_id % 199 == 1), int(doc_id % 7 != 0))
        for doc_id in range(600)
    ]
    return create_df(
        spark,
        LABELS_SCHEMA,
        [*rows, rows[0], (3, None, None), (None, 1, 0), (10**6, 1, 0)],
    )


@pytest.fixture(scope="module")
def toxicity(docs, labels):
    return ToxicityModel.fit(docs, labels)


def test_drops_only_toxic_held_out_documents(docs, toxicity):
    retained_ids = collect_sorted_rows(
        drop_toxic(docs.filter("doc_id >= 600"), toxicity), "doc_id"
    )
    assert retained_ids == [(doc_id,) for doc_id in range(600, 900) if doc_id % 5]


def test_toxic_sentences_use_code_point_offsets_and_combine_by_noisy_or(
    spark, toxicity
):
    text = (
        "Ünïcode 🙂 first. You «grobniked» it! Fine 3.5 here\nsuch a zlorp\n\nThe end"
    )
    result = (
        documents(spark, [text]).select(toxicity.assess().alias("found")).first().found
    )
    assert [text[start:end] for start, end, _ in result.sentences] == [
        "You «grobniked» it!",
        "such a zlorp",
    ]
    clean_probability = np.prod(
        [1 - score for _, _, score in result.sentences]
    ) * np.exp(-toxicity.leak)
    assert 1 - result.score == pytest.approx(clean_probability, rel=1e-3)


def test_long_text_is_dropped_only_when_it_ends_with_an_insult(spark, toxicity):
    long_text = LONG_TEXT.replace(" ", ". ")
    assert collect_sorted_rows(
        drop_toxic(documents(spark, [long_text, f"{long_text} zlorp"]), toxicity),
        "doc_id",
    ) == [(0,)]


def test_stem_is_toxic_only_when_distinct_nearby_words_share_it(spark):
    def generate_text_with_stem(doc_id):
        words = generate_prose(doc_id, 60).split()
        rng = random.Random(doc_id)
        for suffix in rng.sample(
            ["ed", "ing", "er", "ish", "ful", "some"], {0: 2, 1: 1}.get(doc_id % 5, 0)
        ):
            words.insert(rng.randrange(len(words)), f"vreekulon{suffix}")
        return " ".join(words)

    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id % 5 == 0), 1) for doc_id in range(600)],
    )
    model = ToxicityModel.fit(
        documents(spark, [generate_text_with_stem(doc_id) for doc_id in range(600)]),
        labels,
    )
    texts = [
        "Quite vreekulonish.",
        "Quite vreekulonful.",
        "Vreekulonish, so vreekulonish.",
        f"Vreekulonish. {'so ' * ECHO_WORDS}vreekulonful.",
        f"Vreekulonish. {'so ' * (ECHO_WORDS - 1)}vreekulonful.",
        "Vreekulonesque and vreekulonable.",
    ]
    assert collect_sorted_rows(
        drop_toxic(documents(spark, texts).coalesce(1), model), "doc_id"
    ) == [(0,), (1,), (2,), (3,)]


def add_labelled_texts(spark, docs, labels, texts, toxic_labels):
    """Append labelled texts to the documents and labels, with IDs starting at 1,000."""
    extra_docs = documents(spark, texts).withColumn("doc_id", F.col("doc_id") + 1000)
    extra_labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(1000 + i, toxic, 1) for i, toxic in enumerate(toxic_labels)],
    )
    return docs.unionByName(extra_docs), labels.unionByName(extra_labels)


@pytest.mark.parametrize(("exact", "near"), [(300, 0), (200, 200)])
def test_duplicates_of_long_toxic_text_do_not_mask_other_insults(
    spark, docs, labels, exact, near
):
    words = [*generate_prose(1, 2500, 10**9).split(), "zlorp"]
    texts = [" ".join(words)] * exact + [
        " ".join([*words[:n], f"edit{n}", *words[n + 1 :]]) for n in range(near)
    ]
    model = ToxicityModel.fit(
        *add_labelled_texts(spark, docs, labels, texts, [1] * len(texts))
    )
    retained_ids = collect_sorted_rows(
        drop_toxic(docs.filter("doc_id >= 600"), model), "doc_id"
    )
    assert retained_ids == [(doc_id,) for doc_id in range(600, 900) if doc_id % 5]
    assert collect_sorted_rows(
        drop_toxic(documents(spark, [texts[-1], " ".join(words[:-1])]), model), "doc_id"
    ) == [(1,)]


def test_deduplicates_case_insensitively_with_majority_label_before_sampling(
    spark, docs, labels
):
    text = f"{generate_prose(1, 50)} Été"
    expected = ToxicityModel.fit(
        *add_labelled_texts(spark, docs, labels, [text], [0]), max_rows=601
    )
    with_duplicates = add_labelled_texts(
        spark, docs, labels, [text, text.upper(), text.lower()] * 100, [1] + [0] * 299
    )
    actual = ToxicityModel.fit(*with_duplicates, max_rows=601)
    assert (actual.cues, list(actual.weights), actual.leak) == (
        expected.cues,
        list(expected.weights),
        expected.leak,
    )


def test_quality_model_classifies_held_out_documents(docs, labels):
    scores = docs.filter("doc_id >= 600").withColumn(
        "good", QualityModel.fit(docs, labels).score() >= 0.5
    )
    assert collect_sorted_rows(scores, "doc_id", "good") == [
        (doc_id, doc_id % 7 != 0) for doc_id in range(600, 900)
    ]


def test_edge_case_rows_are_scored_and_models_without_labels_are_neutral(
    spark, labels, toxicity
):
    docs = create_edge_case_documents(spark)
    assert drop_toxic(docs, toxicity).count() == len(EDGE_CASE_ROWS)
    for train_labels, quality in [
        (labels, pytest.approx(0.5, abs=0.5)),
        (labels.limit(0), 0.5),
    ]:
        scores = docs.select(
            QualityModel.fit(docs, train_labels).score(),
            ToxicityModel.fit(docs, train_labels).assess()["score"],
        )
        assert collect_sorted_rows(scores.toDF("quality", "toxicity")) == [
            (quality, pytest.approx(0, abs=0.49))
        ] * len(EDGE_CASE_ROWS)


def test_training_sample_respects_row_and_byte_limits(docs, labels):
    assert labelled_sample(docs, labels, "toxic", 50, 10**9).count() == 50
    total_bytes = (
        labelled_sample(docs, labels, "toxic", 10**6, 20_000)
        .agg(F.sum(F.octet_length("text")))
        .first()[0]
    )
    assert 18_000 < total_bytes <= 20_000


def test_text_statistics_match_hand_computed_values():
    row, empty = (
        dict(zip(STATISTICS, row))
        for row in compute_text_statistics(pa.array(["GO GO GO é\n| 42\n| 42", ""]))
    )
    assert set(empty.values()) == {0}
    expected = {
        "bytes": 21,
        "upper": 6 / 21,
        "words": 8,
        "words_in_capitals": 3 / 8,
        "words_without_letters": 4 / 8,
    }
    expected |= {
        "distinct_words": 4 / 8,
        "commonest_word": 3 / 8,
        "repeated_neighbours": 2 / 8,
        "lines": 3,
    }
    assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_trees_learn_feature_interaction_and_predictions_match_recursive_traversal():
    rows = np.random.default_rng(0).random((3000, 4))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 2] > 0.6)).astype(int)
    forest = fit_boosted(
        rows[:2000], labels[:2000], trees=30, depth=3, learning_rate=0.3
    )
    assert ((forest.predict(rows[2000:]) > 0) == labels[2000:]).mean() > 0.97
    assert (
        (fit_tree(rows[:2000], labels[:2000], 3).predict(rows[2000:]) > 0.5)
        == labels[2000:]
    ).mean() > 0.97

    def traverse(tree, row, node=0):
        if node >= 7:
            return forest.leaves[tree, node - 7]
        return traverse(
            tree,
            row,
            2 * node
            + 1
            + int(row[forest.features[tree, node]] > forest.thresholds[tree, node]),
        )

    expected = [
        forest.base + sum(traverse(tree, row) for tree in range(30))
        for row in rows[:20]
    ]
    assert forest.predict(rows[:20]) == pytest.approx(expected)


def reference_hazard(evidence):
    return math.log1p(math.exp(CLEAN_LOGIT + evidence)) - math.log1p(
        math.exp(CLEAN_LOGIT)
    )


def reference_toxicity(model, text):
    """Compute a text's toxicity score word by word from the model's stems and weights."""
    cues = [
        (length, stem)
        for length, stems in zip(STEM_LENGTHS, model.cues)
        for stem in stems.to_pylist()
    ]
    sentences = re.split(r"(?<=[.!?])\s|\n", text)
    words = [
        (i, word.lower())
        for i, sentence in enumerate(sentences)
        for word in re.findall(r"\w+", sentence)
    ]
    features = [set() for _ in sentences]
    for cue_index, (length, stem) in enumerate(cues):
        positions = [
            pos for pos, (_, word) in enumerate(words) if word[: length or None] == stem
        ]
        for pos in positions:
            features[words[pos][0]].add(2 * cue_index)
        for pair in pairwise(positions):
            if (
                pair[1] - pair[0] <= ECHO_WORDS
                and words[pair[0]][1] != words[pair[1]][1]
            ):
                for pos in pair:
                    features[words[pos][0]].add(2 * cue_index + 1)
    hazards = [
        reference_hazard(sum(model.weights[feature] for feature in feature_set))
        for feature_set in features
    ]
    return 1 - math.exp(-model.leak) * math.prod(
        math.exp(-hazard) for hazard in hazards
    )


def test_toxicity_scores_match_reference(spark):
    stems = [["zlorp", "éwuffle"], ["grob", "ab"], [], ["grobni"], [], ["grobnike"]]
    weights = np.random.default_rng(0).uniform(0, 1.5, 2 * sum(map(len, stems)))
    model = ToxicityModel(
        tuple(pa.array(group, pa.large_string()) for group in stems), weights, 0.02
    )
    rng = random.Random(0)
    parts = [
        *INSULTS,
        "ab",
        "abc",
        "3.5",
        "end.",
        "why?",
        "\n",
        generate_prose(0, 60),
        generate_prose(1, 39),
    ]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(300)]
    scores = dict(
        documents(spark, texts).select("doc_id", model.assess()["score"]).collect()
    )
    assert scores == pytest.approx(
        {doc_id: reference_toxicity(model, text) for doc_id, text in enumerate(texts)}
    )


def test_noisy_or_training_step_matches_numerical_gradient():
    rng, learning_rate, penalty, leak = random.Random(0), 0.2, 0.5, 0.01
    bags = [
        [rng.sample(range(6), rng.randint(1, 3)) for _ in range(rng.randrange(4))]
        for _ in range(40)
    ]
    labels = [
        int(any(0 in sentence and 1 in sentence for sentence in bag)) for bag in bags
    ]

    def loss(weights):
        hazards = [
            leak + sum(reference_hazard(weights[sentence].sum()) for sentence in bag)
            for bag in bags
        ]
        log_losses = [
            -math.log(1 - math.exp(-hazard)) if toxic else hazard
            for hazard, toxic in zip(hazards, labels)
        ]
        return sum(log_losses) + penalty * weights.sum()

    sentences = [
        {"features": sentence, "doc_ids": [doc_id]}
        for doc_id, bag in enumerate(bags)
        for sentence in bag
    ]
    tables = pa.Table.from_pylist(sentences), pa.table(
        {"doc_id": range(len(bags)), "label": labels}
    )
    gradient = np.array(
        [(loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(6)]
    )
    expected = np.maximum(
        -learning_rate * gradient / (math.sqrt(0.1) * abs(gradient) + 1), 0
    )
    assert _fit_noisy_or(*tables, 6, 1, penalty, learning_rate)[0] == pytest.approx(
        expected, rel=1e-5
    )
    weights, leak = _fit_noisy_or(*tables, 6)
    assert set(np.argsort(weights)[-2:]) == {0, 1} and loss(weights) < loss(np.zeros(6))


def test_boosted_trees_match_exhaustive_split_search():
    def reference_tree(mask, depth):
        """Return the leaf value of each row in the mask, trying every split between observed values."""

        def node_score(subset):
            return gradient[subset].sum() ** 2 / (hessian[subset].sum() + 1)

        left_masks = [
            mask & (column <= value)
            for column in rows.T
            for value in np.unique(column)[:-1]
        ]
        left_masks = [
            left
            for left in left_masks
            if min(hessian[left].sum(), hessian[mask & ~left].sum()) >= 0.5
        ]
        left = max(
            left_masks,
            key=lambda left: node_score(left) + node_score(mask & ~left),
            default=None,
        )
        if (
            not depth
            or left is None
            or node_score(left) + node_score(mask & ~left) <= node_score(mask)
        ):
            return mask * -gradient[mask].sum() / (hessian[mask].sum() + 1)
        return reference_tree(left, depth - 1) + reference_tree(mask & ~left, depth - 1)

    rng = np.random.default_rng(0)
    rows = rng.integers(0, 20, (400, 4)).astype(float)
    labels = (
        (rows[:, 0] > 7) ^ (rows[:, 2] + rows[:, 3] > 25) ^ (rng.random(400) < 0.1)
    ).astype(int)
    logits = np.full(400, math.log((labels.sum() + 1) / (400 - labels.sum() + 1)))
    for _ in range(3):
        probability = 1 / (1 + np.exp(-logits))
        gradient, hessian = probability - labels, probability * (1 - probability)
        logits = logits + 0.5 * reference_tree(np.ones(400, bool), depth=3)
    assert fit_boosted(rows, labels, trees=3, depth=3, learning_rate=0.5).predict(
        rows
    ) == pytest.approx(logits)
