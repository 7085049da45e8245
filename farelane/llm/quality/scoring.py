"""Document quality filtering with two fixed rules and gradient-boosted trees over text statistics."""

import math
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.core.batches import batch_udf, struct_array
from farelane.llm.core.documents import expand_struct
from farelane.llm.quality.boosting import BoostingConfig, Forest, fit_forest
from farelane.llm.quality.statistics import (
    COUNT_DESCRIPTIONS,
    FEATURES,
    count_statistics,
    build_feature_matrix,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_TRAINING_ROWS = 50_000
DEFAULT_BOOSTING = BoostingConfig()

_COUNTS_SCHEMA = ", ".join(f"{name} long" for name in COUNT_DESCRIPTIONS)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a column for each count in ``statistics.COUNT_DESCRIPTIONS``; all are 0 for a null or empty text."""
    return expand_struct(
        docs, batch_udf(_count_statistics_batch, _COUNTS_SCHEMA)("text")
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingConfig = DEFAULT_BOOSTING,
) -> Forest:
    """Train the quality model on ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``max_rows`` labelled documents are sampled by id hash, which bounds both the broadcast labels and
    the statistics collected to the driver. Null labels and ids are ignored, and conflicting labels resolve to
    0. With no labels, the model scores every document 0.5 and rejects nothing at the default threshold.
    """
    deduped_labels_df = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("good"))
    )
    id_hash = F.xxhash64("doc_id")
    sampled_labels_df = deduped_labels_df.filter(
        F.pmod(id_hash, F.lit(max(1, math.ceil(deduped_labels_df.count() / max_rows))))
        == 0
    )
    examples_df = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df.orderBy(id_hash).limit(max_rows)), "doc_id"
    )
    training_table = (
        with_statistics(examples_df)
        .drop("text")
        .distinct()
        .orderBy(id_hash, *COUNT_DESCRIPTIONS)
        .limit(max_rows)
        .toArrow()
    )
    features = build_feature_matrix(
        {name: training_table[name].to_numpy() for name in COUNT_DESCRIPTIONS}
    )
    return fit_forest(
        features,
        training_table["good"].to_numpy(),
        [feature.direction for feature in FEATURES],
        settings,
    )


def score_quality(docs: DataFrame, model: Forest, min_score: float = 0.5) -> DataFrame:
    """Add each document's statistics, ``quality_score``, ``base_failed`` and ``kept``, without a shuffle.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words (including null or empty texts) or
    more than ``MAX_REPEAT_PERCENT`` percent of its words are in repeated trigrams. Texts that pass are kept
    if they score at least ``min_score``.
    """
    scored_df = expand_struct(
        docs,
        batch_udf(
            partial(_score_batch, model), f"{_COUNTS_SCHEMA}, quality_score double"
        )("text"),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    should_keep = ~base_failed & (F.col("quality_score") >= min_score)
    return scored_df.withColumns({"base_failed": base_failed, "kept": should_keep})


def _count_statistics_batch(texts: pa.Array) -> pa.Array:
    return struct_array(**count_statistics(texts))


def _score_batch(model: Forest, texts: pa.Array) -> pa.Array:
    counts = count_statistics(texts)
    return struct_array(
        **counts, quality_score=model.probabilities(build_feature_matrix(counts))
    )
