"""Mix sources to target weights by Poisson resampling, using only DataFrame operations.

A source's sampling rate is the expected number of copies per document needed to reach its target weight.
Each document's copy count is drawn by applying the inverse Poisson CDF at that rate to a hash of its id.
Documents are sampled independently, and task retries produce the same result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postharbor.llm.corpus import deduplicate_by_id
from postharbor.operators.skew import join_many_to_one
from postharbor.workspace import stage

Weights = Mapping[str | None, float] | Column

DEFAULT_TEMPERATURE = 2.0
# Beyond this many standard deviations from the mean, the tail probability is below the resolution of a 52-bit draw.
TAIL_DEVIATIONS = 10
HEX_DIGITS_PER_DRAW = 13


def compute_sampling_rates(
    docs: DataFrame,
    weights: Weights | None = None,
    temperature: float = DEFAULT_TEMPERATURE,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the ``size`` in characters, target ``weight`` and sampling ``rate`` of each ``source``.

    ``weights`` sets each source's share of the output characters, either as a mapping by source name or as
    an expression over ``source`` and ``size``. Weights are normalized to sum to 1 over the sources present,
    and omitted sources get zero. The default weight is ``size ** (1 / temperature)``, which upsamples small
    sources. The expected output size is ``epochs`` times the input size. Null is treated as a separate
    source, and a null or empty text counts as one character.
    """
    named_weights = weights if isinstance(weights, Mapping) else {}
    if (
        temperature <= 0
        or epochs < 0
        or not all(0 <= weight < math.inf for weight in named_weights.values())
    ):
        raise ValueError(
            "the temperature must be positive, and epochs and weights must not be negative"
        )
    char_count = F.sum(F.greatest(F.length("text"), F.lit(1))).alias("size")
    sizes = docs.groupBy("source").agg(char_count)
    raw_weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _resolve_weight_column(weights)
    )
    sizes = stage(sizes.withColumn("wanted", raw_weight), "source-sizes")
    total_size, total_weight = sizes.agg(F.sum("size"), F.sum("wanted")).first()
    weight = F.col("wanted") / (total_weight or 1.0)
    rate = weight * (float(epochs) * (total_size or 0)) / F.col("size")
    return sizes.select("source", "size", weight.alias("weight"), rate.alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    temperature: float = DEFAULT_TEMPERATURE,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample documents at their source's sampling rate and return them in a global random order.

    See ``compute_sampling_rates`` for the target weights. The output has the input columns plus a 1-based
    ``copy`` number and a ``shuffle_key``, which replace any input columns with those names. Rows are sorted
    by ``shuffle_key``, with ties broken by id and then copy. Texts are passed through unchanged, even if
    null, empty or very long. Null and duplicate ids are handled by ``deduplicate_by_id``. Empty input
    returns an empty DataFrame.
    """
    docs = deduplicate_by_id(docs.drop("copy", "shuffle_key"))
    rates = compute_sampling_rates(docs, weights, temperature, epochs).filter(
        "rate > 0"
    )
    cdfs = stage(
        _build_poisson_cdfs(rates.select(_source_join_key(), "rate")), "poisson"
    )
    keyed_docs = docs.select("doc_id", _source_join_key(), F.struct("*").alias("row"))
    draws = join_many_to_one(keyed_docs, cdfs, "key", "doc_id", "inner").withColumn(
        "draw", _uniform_draw(seed)
    )

    count = F.col("least") + F.size(
        F.filter("cumulative", lambda probability: probability <= F.col("draw"))
    )
    copies = draws.select(
        "doc_id",
        "row",
        F.explode(F.slice(F.sequence(F.lit(0), count), 2, count)).alias("copy"),
    )
    shuffle_key = F.xxhash64(F.lit(seed), "doc_id", "copy").alias("shuffle_key")
    return copies.select("row.*", "copy", shuffle_key).orderBy(
        "shuffle_key", "doc_id", "copy"
    )


def _source_join_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("key")


def _resolve_weight_column(weights: Weights) -> Column:
    if isinstance(weights, Column):
        return F.greatest(weights.cast("double"), F.lit(0.0))
    entries = [
        ("" if source is None else f"={source}", float(weight))
        for source, weight in weights.items()
    ]
    weight_map = F.create_map(
        *(F.lit(part) for entry in entries for part in entry)
    ).cast("map<string, double>")
    return F.coalesce(F.try_element_at(weight_map, _source_join_key()), F.lit(0.0))


def _uniform_draw(seed: int) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")))
    return (
        F.conv(F.substring(digest, 1, HEX_DIGITS_PER_DRAW), 16, 10).cast("double")
        / 16.0**HEX_DIGITS_PER_DRAW
    )


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build a truncated Poisson CDF for each source, starting at the count in ``least``.

    Probabilities are computed from ratios of consecutive terms and normalized at the end to avoid underflow.
    """
    margin = TAIL_DEVIATIONS * (F.sqrt("rate") + 2)
    min_count = F.greatest(F.floor(F.col("rate") - margin), F.lit(0)).cast("int")
    counts = rates.withColumn("least", min_count).withColumn(
        "count",
        F.explode(F.sequence("least", F.ceil(F.col("rate") + margin).cast("int"))),
    )
    source_window = Window.partitionBy("key")
    running_window = source_window.orderBy("count")
    log_ratio = F.when(
        F.col("count") > F.col("least"), F.log(F.col("rate") / F.col("count"))
    ).otherwise(0.0)
    masses = counts.withColumn("mass", F.exp(F.sum(log_ratio).over(running_window)))
    cdf = masses.withColumn(
        "cumulative",
        F.sum("mass").over(running_window) / F.sum("mass").over(source_window),
    )
    return cdf.groupBy("key", "least").agg(
        F.sort_array(F.collect_list("cumulative")).alias("cumulative")
    )
