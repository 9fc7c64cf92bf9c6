"""Discover topics in the stored posts and measure how much music content the filter missed."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postharbor.functions.constants import constant_array
from postharbor.functions.text import contains_any, words
from postharbor.operators.keyed import top_n_by_key
from postharbor.operators.parsing import parse_posts
from postharbor.terms import MUSIC_KEYWORDS, TRACK_PHRASES
from postharbor.workspace import stage

# Words and stems that indicate music content but are not in the keyword filter.
MUSIC_TERMS = {
    "english": (
        "album",
        "chorus",
        "concert",
        "encore",
        "lyrics",
        "playlist",
        "remix",
        "singing",
        "studio",
        "vocals",
    ),
    "french": ("chanson", "chanteu", "musique", "refrain"),
    "german": ("gesang", "konzert", "lieder", "musik", "sänger"),
    "italian": ("canzon",),
    "portuguese": ("canção", "canções", "cantor"),
    "spanish": ("álbum", "canción", "cancion", "cantante", "concierto", "músic"),
    "turkish": ("müzik", "şarkı"),
    "russian": ("альбом", "концерт", "музык", "песн"),
    "arabic": ("أغني", "موسيق"),
    "japanese and chinese": ("音楽", "音乐", "歌", "アルバム"),
    "korean": ("노래", "음악"),
}
STOP_WORD_LANGUAGES = (
    "english",
    "french",
    "german",
    "italian",
    "portuguese",
    "russian",
    "spanish",
    "turkish",
)
MENTIONS_AND_LINKS_PATTERN = r"^RT\b|@\w+|https?://\S+|&\w+;"
BUCKETS_PER_WORD = 8


def discover_topics(
    documents: DataFrame,
    topics: int = 12,
    terms: int = 10,
    seed: int = 7,
    max_buckets: int = 1 << 18,
    max_doc_frequency: float = 0.3,
) -> DataFrame:
    """Fit a latent Dirichlet allocation (LDA) model to the stored posts and return one row per topic.

    Feature hashing bounds the model size without dropping rare words. Each post is assigned to its
    dominant topic; posts with only stop words get a null topic. ``terms`` lists the words with the highest
    document frequency in the topic, ``music_share`` is the fraction of its posts that mention music,
    and ``example_doc_id`` is its most representative post. Texts are deduplicated before training so that a
    viral post does not become a topic. Words in more than ``max_doc_frequency`` of the texts, such as the
    tracked name, are treated as stop words; set it to 1 to disable this.
    """
    texts = stage(_tokenize_distinct_texts(documents), "texts")
    word_counts = stage(
        texts.select(F.explode("words").alias("word")).groupBy("word").count(),
        "word-counts",
    )
    # Safe to collect: the words above this threshold would fit in a few average-length texts.
    is_frequent = F.col("count") > max(max_doc_frequency * texts.count(), 2)
    frequent_words = [row.word for row in word_counts.filter(is_frequent).collect()]
    texts = texts.withColumn(
        "words",
        F.array_except("words", constant_array(frequent_words, "array<string>")),
    )
    if not (vocab_size := word_counts.count() - len(frequent_words)):
        return _summarise_topics(texts.withColumn("mix", F.array(F.lit(0.0))), terms)

    num_buckets = min(BUCKETS_PER_WORD * vocab_size, max_buckets)
    features_df = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_buckets, binary=True
    ).transform(texts)
    lda = LDA(
        k=topics,
        seed=seed,
        maxIter=20,
        subsamplingRate=0.5,
        learningOffset=1.0,
        optimizeDocConcentration=False,
    )
    doc_topics = lda.fit(features_df).transform(features_df)
    return _summarise_topics(
        doc_topics.select(
            *texts.columns, vector_to_array("topicDistribution").alias("mix")
        ),
        terms,
    )


def _tokenize_distinct_texts(documents: DataFrame) -> DataFrame:
    """Return each distinct text's post count and tokens, excluding stop words, mentions and links."""
    music_terms = [
        *MUSIC_KEYWORDS,
        *(term for terms in MUSIC_TERMS.values() for term in terms),
    ]
    stop_words = [
        word
        for language in STOP_WORD_LANGUAGES
        for word in StopWordsRemover.loadDefaultStopWords(language)
    ]
    texts = (
        parse_posts(documents, column="doc")
        .groupBy("text")
        .agg(F.count("*").alias("posts"), F.min("doc_id").alias("doc_id"))
        .select(
            "posts",
            "doc_id",
            contains_any("text", music_terms).alias("music"),
            F.array_distinct(
                words(F.regexp_replace("text", MENTIONS_AND_LINKS_PATTERN, " "))
            ).alias("all_words"),
        )
    )
    stop_words += " ".join(TRACK_PHRASES).split()
    remover = StopWordsRemover(
        inputCol="all_words", outputCol="words", stopWords=stop_words
    )
    return remover.transform(texts).drop("all_words")


def _summarise_topics(texts: DataFrame, terms: int) -> DataFrame:
    max_weight = F.array_max("mix")
    dominant_topic = F.when(
        max_weight > 0, F.array_position("mix", max_weight) - 1
    ).cast("int")
    texts = stage(
        texts.withColumns({"topic": dominant_topic, "strength": max_weight}).drop(
            "mix"
        ),
        "topics",
    )
    word_counts = (
        texts.select("topic", F.explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    top_terms = (
        top_n_by_key(word_counts, "topic", [F.desc("count"), F.asc("word")], terms)
        .groupBy("topic")
        .agg(
            F.array_sort(F.collect_list(F.struct("rank", "word")))["word"].alias(
                "terms"
            )
        )
    )
    return (
        texts.groupBy("topic")
        .agg(
            F.sum("posts").alias("posts"),
            F.sum(F.when(F.col("music"), F.col("posts")).otherwise(0)).alias(
                "music_posts"
            ),
            F.max_by("doc_id", F.struct("strength", "doc_id")).alias("example_doc_id"),
        )
        .join(top_terms, "topic", "left")
        .select(
            "topic",
            "terms",
            "posts",
            (F.col("posts") / F.sum("posts").over(Window.partitionBy())).alias("share"),
            (F.col("music_posts") / F.col("posts")).alias("music_share"),
            "example_doc_id",
        )
    )
