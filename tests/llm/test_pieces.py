"""Tests for segmentation sampling against exhaustive enumeration, and for decoding against SentencePiece."""

import math
from collections import Counter, defaultdict
from itertools import permutations
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from farelane.llm.core.documents import tokenizer_path
from farelane.llm.pieces.sampling import (
    SamplingConfig,
    decode_pieces,
    sample_segmentations,
)
from farelane.llm.pieces.vocabulary import load_vocabulary
from farelane.llm.queries import PIECE_MODEL_FILE, sampled_pieces
from tests.llm.corpus import (
    assert_extra_columns_kept,
    documents,
    load_test_rows,
    make_edge_case_documents,
    records,
)
from tests.support import data_folder, make_df, session_settings


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_path(PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


def all_segmentations(tokenizer, text):
    if not text:
        yield ()
    for size in range(1, len(text) + 1):
        if piece_id := tokenizer.piece_to_id(text[:size]):
            yield from (
                (piece_id, *tail) for tail in all_segmentations(tokenizer, text[size:])
            )


def exact_distribution(tokenizer, model_file, text, alpha):
    log_probabilities = load_vocabulary(Path(model_file).read_bytes()).log_probabilities
    paths = all_segmentations(tokenizer, tokenizer.normalize(text))
    weights = {
        path: math.exp(alpha * log_probabilities[list(path)].sum()) for path in paths
    }
    return {path: weight / sum(weights.values()) for path, weight in weights.items()}


def group_by_document(rows):
    grouped = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["sample"]):
        grouped[row["doc_id"]].append(row)
    return grouped


def test_large_sample_size_returns_every_segmentation_once(spark, library, model_file):
    exact_probs = exact_distribution(library, model_file, "other  1é", 0.3)
    rows = records(
        sample_segmentations(
            documents(spark, [(1, "other  1é")]), model_file, SamplingConfig(500, 0.3)
        )
    )
    assert len(rows) == len(exact_probs) > 20
    assert {
        tuple(row["ids"]): math.exp(row["log_prob"]) for row in rows
    } == pytest.approx(exact_probs)
    assert {row["log_inclusion"] for row in rows} == {0}
    scores = [row["perturbed_score"] for row in group_by_document(rows)[1]]
    assert scores == sorted(scores, reverse=True)


def test_samples_without_replacement_with_unbiased_weights(spark, library, model_file):
    exact_probs = exact_distribution(library, model_file, "the a", 0.2)
    num_trials = 12_000
    docs = spark.range(num_trials).selectExpr("id AS doc_id", "'the a' AS text")
    rows = records(sample_segmentations(docs, model_file, SamplingConfig(3, 0.2)))
    expected_probs = Counter()
    for order in permutations(exact_probs, 3):
        p1, p2, p3 = (exact_probs[path] for path in order)
        for rank, path in enumerate(order):
            expected_probs[rank, path] += p1 * p2 / (1 - p1) * p3 / (1 - p1 - p2)
    observed_counts = Counter((row["sample"], tuple(row["ids"])) for row in rows)
    for key, probability in expected_probs.items():
        assert (
            abs(observed_counts[key] - num_trials * probability)
            < 4.5 * math.sqrt(num_trials * probability) + 1
        )
    estimate = (
        sum(
            math.exp(row["log_prob"] - row["log_inclusion"]) * row["n_pieces"]
            for row in rows
        )
        / num_trials
    )
    assert estimate == pytest.approx(
        sum(len(path) * probability for path, probability in exact_probs.items()),
        rel=0.03,
    )


def test_edge_cases_decode_and_samples_are_independent_of_batch_size(
    spark, library, model_file
):
    docs = documents(spark, [*make_edge_case_documents(), (1, "a▁b")], "ids", "sample")
    rows = records(
        sample_segmentations(docs, model_file).withColumn(
            "decoded", decode_pieces("ids", model_file)
        )
    )
    assert_extra_columns_kept(rows)
    for row in rows:
        assert (
            row["decoded"]
            == library.decode(row["ids"])
            == (row["text"] or "").replace("▁", " ")
        )
        assert row["lossless"] == (row["doc_id"] != 1)
    assert [
        (row["ids"], row["log_prob"]) for row in rows if row["doc_id"] in (1001, 1002)
    ] == [([], 0)] * 2

    def to_sample_set(result):
        return {
            (row["doc_id"], row["sample"], tuple(row["ids"]), row["log_inclusion"])
            for row in result
        }

    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert to_sample_set(
            records(sample_segmentations(docs, model_file))
        ) == to_sample_set(rows)
    assert to_sample_set(
        records(sample_segmentations(docs, model_file, SamplingConfig(seed=1)))
    ) != to_sample_set(rows)
    assert records(sample_segmentations(documents(spark, []), model_file)) == []


def test_decodes_special_and_invalid_ids(spark, library, model_file):
    ids_with_special_tokens = [1, *library.encode("Hi\n😀"), 0, 2]
    sequences = make_df(
        spark,
        [(ids_with_special_tokens,), (None,), ([None, -1, 10**6],)],
        "ids array<int>",
    ).coalesce(1)
    decoded = [
        row[0] for row in sequences.select(decode_pieces("ids", model_file)).collect()
    ]
    assert decoded == [
        library.decode(ids_with_special_tokens),
        None,
        library.decode([0, 0, 0]),
    ]


def test_query_returns_distinct_lossless_samples_for_every_document(spark, library):
    samples = group_by_document(records(sampled_pieces(spark, data_folder("sf0.001"))))
    for doc in load_test_rows("documents", "sf0.001"):
        rows = samples[doc["doc_id"]]
        assert len({tuple(row["ids"]) for row in rows}) == 3
        assert all(
            library.decode(row["ids"]) == doc["text"] and row["lossless"]
            for row in rows
        )
        assert all(-np.inf < row["log_inclusion"] <= 0 for row in rows)
