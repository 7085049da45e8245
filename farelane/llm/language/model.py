"""Per-language character n-gram model, trained on all labelled texts in a corpus."""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.core.batches import SLICE_BYTES, map_partitions, slice_batches
from farelane.llm.core.words import MARGIN, Words

NUM_NGRAM_ORDERS = MARGIN + 1
BUCKET_BITS = 16
MAX_LANGUAGES = 128

# Interpolation weight of the uniform distribution, which gives unseen n-grams a non-zero probability.
_SMOOTHING = 0.01

# Per-character baseline: the midpoint between the log-likelihoods of a random n-gram and an unseen one.
BACKGROUND_LOG_PROB = math.log(math.sqrt(_SMOOTHING) / 2**BUCKET_BITS)

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed n-grams by language and n-gram order. Uses 1 MB per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def word_log_likelihoods(self, words: Words) -> np.ndarray:
        """Return a (languages, words) matrix, averaged over n-gram orders because they cover the same characters."""
        buckets = _ngram_buckets(words.codes)
        word_boundaries = np.column_stack([words.starts, words.ends + 1]).ravel()
        scores = np.empty((len(self.languages), len(words.starts)), np.float32)
        for lang_id, tables in enumerate(self.log_probabilities):
            char_scores = tables[0].take(buckets[0])
            for table, bucket_ids in zip(tables[1:], buckets[1:], strict=True):
                char_scores += table.take(bucket_ids)
            scores[lang_id] = np.add.reduceat(char_scores, word_boundaries)[::2]
        return scores / NUM_NGRAM_ORDERS


def fit_language_model(
    labelled_docs: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row that has a non-null ``lang`` and at least one letter.

    Each task pre-aggregates counts into fixed-size tables, so shuffle and model size do not grow with the texts.
    Raises ``ValueError`` for more than ``max_languages`` labels, to bound the size of the model sent to executors.
    """
    valid_docs = labelled_docs.select("lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").isNotNull()
    )
    labels = (
        labelled_docs.select("lang")
        .dropna()
        .distinct()
        .limit(max_languages + 1)
        .collect()
    )
    if len(labels) > max_languages:
        raise ValueError(
            f"There are more than {max_languages} languages; raise max_languages to learn them all"
        )
    languages = sorted(row["lang"] for row in labels)
    lang_id = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    partial_counts = map_partitions(
        valid_docs.select(lang_id.alias("language"), "text"),
        _count_ngrams,
        "cell int, n long",
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()

    counts = np.zeros((len(languages), NUM_NGRAM_ORDERS, 2**BUCKET_BITS), np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    has_data = counts.any(axis=(1, 2))
    frequencies = counts[has_data] / counts[has_data].sum(axis=2, keepdims=True)
    log_probabilities = np.log(
        (1 - _SMOOTHING) * frequencies + _SMOOTHING / 2**BUCKET_BITS
    )
    return LanguageModel(
        tuple(name for name, keep in zip(languages, has_data, strict=True) if keep),
        log_probabilities,
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros((NUM_NGRAM_ORDERS, 2**BUCKET_BITS), np.int64))
    for batch in slice_batches(batches, SLICE_BYTES):
        for lang_id in pc.unique(batch["language"]):
            words = Words.of(
                batch["text"].filter(pc.equal(batch["language"], lang_id)), digits=False
            )
            for table, buckets in zip(
                counts[lang_id.as_py()], _ngram_buckets(words.codes), strict=True
            ):
                table += np.bincount(buckets, minlength=len(table))
    for lang_id, tables in counts.items():
        tables[:, 0] = 0
        cells = np.flatnonzero(tables)
        yield pa.record_batch(
            {
                "cell": (lang_id * tables.size + cells).astype(np.int32),
                "n": tables.flat[cells],
            }
        )


def _ngram_buckets(code_points: np.ndarray) -> list[np.ndarray]:
    """Return, per order, the hash bucket of the n-gram ending at each character. All-blank n-grams map to bucket 0."""
    hashes, buckets = np.zeros_like(code_points), []
    for _ in range(NUM_NGRAM_ORDERS):
        hashes = (np.roll(hashes, 1) + code_points) * _HASH_MULTIPLIER
        buckets.append((hashes >> (32 - BUCKET_BITS)).astype(np.intp))
    return buckets
