"""A music classifier trained on manual labels to replace the keyword filter."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postharbor.functions.text import WORD_PATTERN, term_array
from postharbor.operators.filters import is_excluded
from postharbor.operators.keyed import get_latest_posts
from postharbor.operators.keywords import compute_confusion_matrix, majority_labels
from postharbor.terms import MUSIC_KEYWORDS
from postharbor.workspace import stage

HOLDOUT_FOLDS = 5
NUM_HASH_FEATURES = 1 << 18


def split_posts(deliveries: DataFrame, annotations: DataFrame) -> DataFrame:
    """Return each post's latest text with its ``label`` and ``split`` (train, test or unlabelled)."""
    split = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(F.col("id") % HOLDOUT_FOLDS == 0, "test")
        .otherwise("train")
    )
    return (
        get_latest_posts(deliveries)
        .select("id", "text")
        .join(majority_labels(annotations), "id", "left")
        .withColumn("split", split)
    )


class MusicClassifier:
    """Logistic regression on binary bag-of-words features. Feature hashing keeps the model size fixed."""

    def __init__(self, model: PipelineModel):
        self._model = model

    @classmethod
    def train(cls, examples: DataFrame, output_dir: str) -> MusicClassifier:
        """Train on ``text`` and boolean ``label``, and save the model to a new directory.

        Class weights are balanced so that recall does not suffer on music, the minority class. The
        keyword list is added as a positive example and the empty string as a negative one, so that
        a model can be trained before any labels exist.
        """
        positive = F.struct(
            F.array_join(term_array(MUSIC_KEYWORDS), " ").alias("text"),
            F.lit(True).alias("label"),
        )
        negative = F.struct(F.lit("").alias("text"), F.lit(False).alias("label"))
        seed_df = examples.sparkSession.range(1, numPartitions=1).select(
            F.inline(F.array(positive, negative))
        )
        train_df = stage(
            examples.select("text", "label").unionByName(seed_df), "examples"
        )
        music_share = train_df.agg(F.avg(F.col("label").cast("double"))).first()[0]
        class_weight = F.when(F.col("label"), 0.5 / music_share).otherwise(
            0.5 / (1 - music_share)
        )
        stages = [
            RegexTokenizer(
                inputCol="text", outputCol="_words", pattern=WORD_PATTERN, gaps=False
            ),
            HashingTF(
                inputCol="_words",
                outputCol="_features",
                numFeatures=NUM_HASH_FEATURES,
                binary=True,
            ),
            # With standardization off, regularization stops rare words from overfitting to label noise.
            LogisticRegression(
                featuresCol="_features",
                weightCol="weight",
                probabilityCol="_chances",
                rawPredictionCol="",
                predictionCol="",
                regParam=0.002,
                standardization=False,
                maxIter=20,
            ),
        ]
        weighted_df = train_df.withColumns(
            {"weight": class_weight, "label": F.col("label").cast("double")}
        )
        Pipeline(stages=stages).fit(weighted_df).save(f"{output_dir}/model")
        # Reload the model to drop its training summary, which would otherwise be serialized into every task.
        return cls.load(output_dir)

    @classmethod
    def load(cls, model_dir: str) -> MusicClassifier:
        """Load a classifier saved by :meth:`train`."""
        return cls(PipelineModel.load(f"{model_dir}/model"))

    def score(self, posts: DataFrame) -> DataFrame:
        """Add ``probability`` and ``about_music`` to a batch or stream with a non-null ``text``."""
        scored = self._model.transform(posts).select(
            *posts.columns, vector_to_array("_chances")[1].alias("probability")
        )
        return scored.withColumn("about_music", F.col("probability") >= 0.5)

    def drop_music(self, posts: DataFrame) -> DataFrame:
        """Filter out posts classified as music. Can be passed as the ingest job's ``extra_filter``."""
        return self.score(posts).filter(~F.col("about_music")).select(*posts.columns)


def evaluate_on_test_split(scored: DataFrame) -> DataFrame:
    """Return test-split metrics for the model and the keyword filter, one row each."""
    prediction_map = F.create_map(
        F.lit("model"), F.col("about_music"), F.lit("keywords"), is_excluded()
    )
    predictions = scored.filter(F.col("split") == "test").select(
        "label", F.explode(prediction_map).alias("filter", "flagged")
    )
    specificity = F.try_divide("true_neg", F.col("true_neg") + F.col("false_pos"))
    return compute_confusion_matrix(predictions, "filter", "flagged").withColumn(
        "balanced_accuracy", (F.col("recall") + specificity) / 2
    )


def train_and_score(
    deliveries: DataFrame, annotations: DataFrame, output_dir: str
) -> DataFrame:
    """Train on the train split, write ``model`` and ``quality`` to a new directory, and score every post."""
    posts = stage(split_posts(deliveries, annotations), "labelled")
    classifier = MusicClassifier.train(
        posts.filter(F.col("split") == "train"), output_dir
    )
    scored = classifier.score(posts)
    evaluate_on_test_split(scored).write.parquet(f"{output_dir}/quality")
    return scored.select("id", "split", "probability", "about_music")


def read_quality(spark: SparkSession, model_dir: str) -> DataFrame:
    """Read the test-split metrics written by :func:`train_and_score`."""
    return spark.read.parquet(f"{model_dir}/quality")
