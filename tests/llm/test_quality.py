"""Tests for quality scoring: statistics against a Python reference, monotonic constraints and held-out accuracy."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given as for_all
from hypothesis import strategies as st

from farelane.llm.quality.boosting import BoostingConfig, fit_forest
from farelane.llm.quality.scoring import fit_quality_model, score_quality
from farelane.llm.quality.statistics import count_statistics
from farelane.llm.queries import document_quality
from farelane.sources.files import read_dataset
from tests.llm.corpus import (
    assert_extra_columns_kept,
    documents,
    load_test_rows,
    make_edge_case_documents,
    records,
)
from tests.support import data_folder, make_df

LABEL_SCHEMA = "doc_id long, quality int"


def reference_counts(text):
    text = text or ""
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


@for_all(
    st.lists(
        st.none() | st.text("aé# \n\x0b\x1c\xa0", max_size=40), min_size=1, max_size=4
    )
)
def test_statistics_match_reference(texts):
    texts = [*texts, " ".join(2 * [texts[0] or ""])]
    counts = count_statistics(pa.array(["left out", *texts], pa.string())[1:])
    for index, text in enumerate(texts):
        assert (
            reference_counts(text).items()
            <= {name: values[index] for name, values in counts.items()}.items()
        )


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    labels = np.sin(9 * features).sum(axis=1) + features[:, 0] - features[:, 1] > 0.5
    unconstrained, constrained = (
        fit_forest(features, labels, signs, BoostingConfig(trees=30))
        for signs in ([0, 0, 0], [1, -1, 0])
    )
    assert np.mean((unconstrained.probabilities(features) > 0.5) == labels) > 0.9
    for feature, sign in ((0, 1), (1, -1)):
        for base_row in features[:20]:
            sweep = np.tile(base_row, (50, 1))
            sweep[:, feature] = np.linspace(0, 1, 50)
            assert (sign * np.diff(constrained.probabilities(sweep))).min() >= 0
            assert (sign * np.diff(unconstrained.probabilities(sweep))).min() < 0


def test_vectorised_scores_match_tree_traversal():
    features = np.random.default_rng(1).random((200, 2))
    forest = fit_forest(
        features, features.sum(axis=1) > 1, [1, 0], BoostingConfig(trees=5)
    )
    for row, probability in zip(features, forest.probabilities(features), strict=True):
        margin = forest.bias
        for node in forest.roots:
            while forest.left[node] != node:
                node = (
                    forest.left
                    if row[forest.feature[node]] <= forest.threshold[node]
                    else forest.right
                )[node]
            margin += forest.value[node]
        assert np.isclose(probability, 1 / (1 + np.exp(-margin)))


def test_held_out_accuracy_with_capped_training_sample(spark):
    docs, labels = (
        read_dataset(spark, data_folder("sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.filter("doc_id % 4 > 0"), max_rows=1500)
    held_out = records(
        score_quality(docs.join(labels.filter("doc_id % 4 = 0"), "doc_id"), model).drop(
            "text"
        )
    )
    assert (
        np.mean(
            [
                row["kept"] == row["quality"]
                for row in held_out
                if not row["base_failed"]
            ]
        )
        >= 0.99
    )


def test_handles_edge_cases_and_empty_tables(spark):
    docs = documents(spark, make_edge_case_documents(), "n_words", "kept")
    edge_case_labels = make_df(
        spark,
        [
            (1005, 1),
            (1008, 1),
            (1008, 1),
            (1009, 1),
            (1001, 0),
            (1002, None),
            (None, 0),
        ],
        LABEL_SCHEMA,
    )
    for labels in (edge_case_labels, edge_case_labels.limit(0)):
        model = fit_quality_model(docs, labels)
        rows = records(score_quality(docs, model))
        assert len(rows) == len(make_edge_case_documents())
        assert_extra_columns_kept(rows)
        for row in rows:
            assert reference_counts(row["text"]).items() <= row.items()
            assert row["kept"] == (row["n_words"] >= 50) != row["base_failed"]
    assert records(score_quality(documents(spark, []), model)) == []


def test_query_computes_statistics_and_flags_for_every_document(spark):
    rows = {
        row["doc_id"]: row
        for row in records(document_quality(spark, data_folder("sf0.01")))
    }
    for doc in load_test_rows("documents"):
        counts, row = reference_counts(doc["text"]), rows[doc["doc_id"]]
        assert counts.items() <= row.items()
        assert row["base_failed"] == (
            counts["n_words"] < 50 or 2 * counts["n_repeat_words"] > counts["n_words"]
        )
        assert row["kept"] == (not row["base_failed"] and row["quality_score"] >= 0.5)
