"""Benchmark decontamination: find candidate passages by shared word pairs, then score them by local alignment.

Texts are normalised to lower-cased alphanumeric words, so matching ignores case, spacing and
punctuation. Only passages that could reach the score threshold are shuffled, and the result is
equivalent to aligning every item with every document.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.llm.core.batches import batch_udf, struct_array
from farelane.llm.core.documents import (
    DOC_KEY_COLUMNS,
    document_key,
    join_on_document_key,
    expand_struct,
)
from farelane.llm.core.words import Words
from farelane.llm.decontamination.alignment import MATCH_SCORE, align
from farelane.llm.decontamination.seeds import find_candidate_passages, with_word_hashes
from farelane.operators.joins import join_lookup
from farelane.workspace import pin

_ALIGNMENT_SLICE_BYTES = 2**17


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for deciding whether a passage matches a benchmark item.

    A matching word scores 2, and a substitution, insertion or deletion costs 1. A passage must reach
    ``min_similarity`` times the exact-match score. A score equivalent to ``ample_words`` matching words
    always qualifies, and one equivalent to fewer than ``min_words`` qualifies only if the whole item matches.
    """

    min_item_words: int = 3
    min_similarity: float = 0.5
    min_words: int = 8
    ample_words: int = 13

    def __post_init__(self) -> None:
        if min(self.min_item_words, self.min_words, self.ample_words) < 2:
            raise ValueError("A copy has at least two words")

    def least_score(self, item_word_count: Column) -> Column:
        required_words = F.greatest(
            item_word_count * self.min_similarity, F.lit(self.min_words)
        )
        return MATCH_SCORE * F.least(
            required_words, F.lit(self.ample_words), item_word_count
        )


DEFAULT_RULES = LeakRules()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = DEFAULT_RULES
) -> DataFrame:
    """Report which items of ``benchmark`` (``item_id``, ``text``) appear in each row of ``docs``.

    Returns ``doc_id``, ``contaminated`` and ``leaks``. ``leaks`` has one entry per matched item, most similar
    first, with its ``similarity`` (1 for an exact match), alignment ``score``, ``item_id`` and the character
    span ``[start, end)`` of its best match. Items are deduplicated by text, keeping the smallest id.
    Null or empty texts on either side never match, nor do items with fewer than ``min_item_words`` words.
    """
    joined = docs.select("doc_id", *document_key()).join(
        _find_leaks_by_document(docs, benchmark, rules), list(DOC_KEY_COLUMNS), "left"
    )
    leaks = F.col("leaks")
    return joined.select(
        "doc_id",
        leaks.isNotNull().alias("contaminated"),
        F.coalesce(leaks, F.array()).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = DEFAULT_RULES
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`find_leaks` flags as contaminated."""
    return join_on_document_key(
        docs,
        _find_leaks_by_document(docs, benchmark, rules).select(*DOC_KEY_COLUMNS),
        "left_anti",
    )


def _find_leaks_by_document(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules
) -> DataFrame:
    unique_items = benchmark.groupBy(F.col("text").alias("item_text")).agg(
        F.min("item_id").alias("item_id")
    )
    items = (
        pin(with_word_hashes(unique_items.withColumn("item", F.xxhash64("item_text"))))
        .filter(F.col("item_words") >= rules.min_item_words)
        .withColumn("least_score", rules.least_score(F.col("item_words")))
    )
    candidates = join_lookup(
        find_candidate_passages(docs, items), items.drop("words"), ["item"], "inner"
    )
    align_udf = batch_udf(
        _align_texts, "score long, start long, end long", _ALIGNMENT_SLICE_BYTES
    )
    scored = expand_struct(candidates, align_udf("item_text", "passage"))

    leak = F.struct(
        (F.col("score") / (MATCH_SCORE * F.col("item_words"))).alias("similarity"),
        "score",
        "item_id",
        (F.col("offset") + F.col("start")).alias("start"),
        (F.col("offset") + F.col("end")).alias("end"),
    )
    matches = scored.filter(F.col("score") >= F.col("least_score"))
    best_matches = matches.groupBy(*DOC_KEY_COLUMNS, "item").agg(
        F.max(leak).alias("leak")
    )
    return best_matches.groupBy(*DOC_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list("leak"), asc=False).alias("leaks")
    )


def _align_texts(item_texts: pa.Array, passage_texts: pa.Array) -> pa.Array:
    """Return each pair's alignment score and character span. Every pair shares a seed, so no span is empty."""
    items = Words.of(item_texts, digits=True)
    passages = Words.of(passage_texts, digits=True)
    alignments = align(
        items.hashes(), items.offsets, passages.hashes(), passages.offsets
    )
    return struct_array(
        score=alignments.scores,
        start=passages.starts[passages.offsets[:-1] + alignments.firsts]
        - passages.text_starts,
        end=passages.ends[passages.offsets[:-1] + alignments.stops - 1]
        - passages.text_starts,
    )
