"""Tests for the machine learning jobs, evaluated on held-out data. All texts are synthetic."""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from postharbor.models.forecast import backtest
from postharbor.models.music import MusicClassifier, read_quality, train_and_score
from postharbor.models.themes import discover_topics
from postharbor.plans.filtering.queries import music_post_classifier, stored_post_topics
from postharbor.plans.monitoring.queries import volume_forecast
from postharbor.sources.landing import LandingFolder
from postharbor.sources.tables import read_table
from postharbor.storage.documents import DocumentStore
from postharbor.streaming.ingest import Ingest
from tests.support import (
    get_capture_dir,
    land,
    post,
    collect_sorted_rows,
    get_stored_texts,
    create_df,
)


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("music")
    data_dir = get_capture_dir("sf0.1")
    train_and_score(
        read_table(spark, data_dir, "posts"),
        read_table(spark, data_dir, "post_labels"),
        str(model_dir),
    )
    return model_dir


def test_classifier_outperforms_keyword_baseline_on_held_out_posts(spark, trained):
    accuracy = dict(
        collect_sorted_rows(
            read_quality(spark, str(trained)), "filter", "balanced_accuracy"
        )
    )
    assert accuracy["model"] >= 0.85
    assert accuracy["model"] > accuracy["keywords"]


def test_ingest_can_use_saved_classifier_instead_of_keywords(spark, trained, tmp_path):
    land(
        tmp_path / "landing",
        "a.log",
        [post(1, "new album, concert and lyrics"), post(2, "dinner with her husband")],
    )
    music_filter = MusicClassifier.load(str(trained)).drop_music
    ingest = Ingest(
        DocumentStore(spark, str(tmp_path / "store")),
        str(tmp_path / "checkpoint"),
        keywords=(),
        extra_filter=music_filter,
    )
    assert get_stored_texts(
        ingest.run_once(LandingFolder(spark, str(tmp_path / "landing")).stream()).store
    ) == {"2": "dinner with her husband"}


def test_held_out_labels_do_not_leak_and_identical_texts_get_same_score(
    spark, odd_capture, tmp_path
):
    posts_df = read_table(spark, odd_capture, "posts")
    labels_df = read_table(spark, odd_capture, "post_labels")
    flipped_labels_df = labels_df.withColumn(
        "about_music", F.col("about_music") != (F.col("post_id") % 5 == 0)
    )
    scored_df = music_post_classifier(spark, odd_capture)
    rescored_df = train_and_score(posts_df, flipped_labels_df, str(tmp_path))
    assert dict(collect_sorted_rows(rescored_df, "id", "probability")) == pytest.approx(
        dict(collect_sorted_rows(scored_df, "id", "probability")), abs=1e-6
    )
    assert all(
        (split == "test") == (post_id % 5 == 0)
        for post_id, split in collect_sorted_rows(
            scored_df.filter("split != 'unlabelled'"), "id", "split"
        )
    )

    latest_texts_df = (
        posts_df.filter("text is not null")
        .groupBy("id")
        .agg(F.max_by("text", "seq").alias("text"))
    )
    assert (
        scored_df.join(latest_texts_df, "id")
        .select("text", "probability")
        .distinct()
        .count()
        == latest_texts_df.filter("id is not null").select("text").distinct().count()
    )


def arrivals(spark, counts):
    counts_df = create_df(spark, "minute bigint, posts int", list(enumerate(counts)))
    posts_df = counts_df.select(
        "minute", F.explode(F.array_repeat(F.lit(1), "posts")).alias("id")
    )
    return posts_df.select(
        "id",
        F.lit("").alias("text"),
        F.timestamp_seconds(F.col("minute") * 60).alias("received_at"),
    )


def error_relative_to_naive_forecast(forecast_df) -> float:
    rows = sorted(collect_sorted_rows(forecast_df))
    total_abs_error = sum(abs(actual - predicted) for _, actual, predicted in rows[1:])
    return total_abs_error / sum(
        abs(current[1] - previous[1]) for previous, current in zip(rows, rows[1:])
    )


def test_forecast_is_no_worse_than_naive_baseline(spark):
    assert (
        error_relative_to_naive_forecast(
            volume_forecast(spark, get_capture_dir("sf0.1"))
        )
        <= 1.0
    )


def test_forecast_smooths_noise_without_lookahead(spark):
    rng = random.Random(5)
    counts = [0 if minute == 170 else rng.randrange(80, 120) for minute in range(200)]
    forecast_df = backtest(arrivals(spark, counts))
    assert [
        actual for _, actual, _ in sorted(collect_sorted_rows(forecast_df))
    ] == counts[-60:]
    assert error_relative_to_naive_forecast(forecast_df) < 0.9

    late_spike_predictions = sorted(
        collect_sorted_rows(
            backtest(arrivals(spark, counts[:190] + [900] * 10)), "minute", "predicted"
        )
    )
    assert (
        late_spike_predictions[:51]
        == sorted(collect_sorted_rows(forecast_df, "minute", "predicted"))[:51]
    )


@pytest.mark.parametrize(("minutes", "rows"), [(119, 0), (120, 60)])
def test_forecast_requires_two_hours_of_history(spark, minutes, rows):
    assert backtest(arrivals(spark, [1] + [0] * (minutes - 2) + [1])).count() == rows


def test_discover_topics_recovers_synthetic_topics_and_reports_music_share(spark):
    vocabularies = [
        ["album", "concert", "lyrics", "chorus", "encore", "remix"],
        ["goal", "referee", "jersey", "stadium", "hockey", "coach"],
        ["scarf", "velvet", "denim", "perfume", "jacket", "hoodie"],
    ]
    rng = random.Random(2)
    written_at = datetime(2024, 3, 9, tzinfo=UTC)
    texts = [
        f"the {' '.join(rng.sample(vocabularies[i % 3], 4))} @name{i}"
        for i in range(600)
    ]
    documents = [
        (str(post_id), json.dumps({"id": post_id, "text": text}), written_at)
        for post_id, text in enumerate(texts)
    ]
    topics_df = discover_topics(
        create_df(spark, "doc_id string, doc string, written_at timestamp", documents),
        topics=6,
        terms=3,
    )
    rows = collect_sorted_rows(topics_df, "terms", "posts", "music_share")
    assert sum(post_count for _, post_count, _ in rows) == 600
    for vocabulary in vocabularies:
        matching_topics = [
            (post_count, music_share)
            for terms, post_count, music_share in rows
            if set(terms) <= set(vocabulary)
        ]
        assert sum(post_count for post_count, _ in matching_topics) == 200
        assert {music_share for _, music_share in matching_topics} == {
            float("album" in vocabulary)
        }


def test_topics_cover_all_stored_posts_in_edge_case_data(spark, odd_capture):
    assert sum(
        share
        for (share,) in collect_sorted_rows(
            stored_post_topics(spark, odd_capture), "share"
        )
    ) == pytest.approx(1)


def test_discover_topics_handles_rare_words_and_non_english_music_terms(spark):
    texts = [
        f"{word} rare{i}"
        for i, word in enumerate(["música", "Konzert", "песня", "canzone"])
    ]
    documents = [
        (str(post_id), json.dumps({"id": post_id, "text": text}))
        for post_id, text in enumerate(texts)
    ]
    topics_df = discover_topics(
        create_df(spark, "doc_id string, doc string", documents),
        topics=2,
        max_buckets=4,
    )
    assert all(
        topic is not None and share == 1
        for topic, share in collect_sorted_rows(topics_df, "topic", "music_share")
    )
