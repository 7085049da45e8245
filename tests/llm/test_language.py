"""Tests for language identification: mixtures of synthetic languages and held-out accuracy."""

import zlib

import numpy as np
import pytest

from farelane.llm.language.identify import (
    identify_languages,
    filter_identified_documents,
)
from farelane.llm.language.mixture import fit_shares, select_languages
from farelane.llm.language.model import fit_language_model
from farelane.llm.queries import document_languages
from tests.llm.corpus import (
    assert_extra_columns_kept,
    documents,
    load_test_rows,
    make_edge_case_documents,
    generate_text,
    records,
)
from tests.support import data_folder, make_df, physical_plan

LABELLED_SCHEMA = "lang string, text string"
SYLLABLES = {
    "aa": "ba do ki lu me na",
    "bb": "sch ung keit ver ö ch",
    "cc": "жи ла ко ст ов ны",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(seed, 200, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(5)
    ]
    return fit_language_model(
        make_df(
            spark,
            [*rows, (None, "unlabelled"), ("dd", None), ("ee", "123")],
            LABELLED_SCHEMA,
        )
    )


def test_expectation_maximisation_matches_grid_search():
    likelihoods = (
        np.random.default_rng(0).random((2, 300)) ** [[6], [9]] + 1e-4
    ).astype(np.float32)
    grid = np.linspace(0, 1, 1001)
    log_likelihoods = [
        np.log(share * likelihoods[0] + (1 - share) * likelihoods[1]).sum()
        for share in grid
    ]
    shares = fit_shares(likelihoods, np.array([300]), np.ones((2, 1), bool))
    assert shares[0, 0] == pytest.approx(grid[np.argmax(log_likelihoods)], abs=0.005)


def test_language_is_selected_only_if_likelihood_gain_exceeds_penalty():
    likelihoods = np.array([[1] * 95 + [1e-3] * 5, [1e-3] * 95 + [1] * 5], np.float32)
    assert select_languages(likelihoods, np.array([100]), 1)[0][:, 0] == pytest.approx(
        [0.95, 0.05], abs=0.005
    )
    assert select_languages(likelihoods, np.array([100]), 10)[0][:, 0].tolist() == [
        1,
        0,
    ]


def test_language_shares_reflect_full_text(spark, model):
    mixtures = [{"aa": 100}, {"bb": 70, "aa": 30}, {"cc": 5000, "bb": 3000, "aa": 2000}]
    texts = [
        " ".join(
            generate_text(9, count, SYLLABLES[lang])
            for lang, count in reversed(mixture.items())
        )
        for mixture in mixtures
    ]
    for row in records(identify_languages(documents(spark, enumerate(texts)), model)):
        mixture = mixtures[row["doc_id"]]
        assert [component["lang"] for component in row["languages"]] == list(mixture)
        shares = [count / sum(mixture.values()) for count in mixture.values()]
        assert [component["share"] for component in row["languages"]] == pytest.approx(
            shares, abs=0.02
        )
        assert (row["lang_pred"], row["score"]) == (
            next(iter(mixture)),
            pytest.approx(shares[0], abs=0.02),
        )


def test_rejects_scripts_unseen_in_training(spark, model):
    docs = documents(
        spark,
        enumerate(
            [
                generate_text(1, 500, SYLLABLES["cc"]),
                generate_text(1, 500, "αλ φα βη τα"),
                "日本語の文" * 99,
            ]
        ),
    )
    filtered_docs = filter_identified_documents(docs, model)
    assert physical_plan(filtered_docs).count(") ArrowEvalPython") == 1
    assert [row["doc_id"] for row in records(filtered_docs)] == [0]


def test_handles_edge_cases(spark, model):
    assert model.languages == tuple(SYLLABLES)
    docs = documents(spark, [*make_edge_case_documents(), (1, "\u0301")], "score")
    rows = records(identify_languages(docs, model))
    assert len(rows) == docs.count()
    assert_extra_columns_kept(rows)
    for row in rows:
        has_letter = any(character.isalpha() for character in row["text"] or "")
        assert (
            (row["lang_pred"] != "und")
            == (0 < row["score"] <= 1)
            == bool(row["languages"])
            == has_letter
        )
    filtered_rows = records(filter_identified_documents(docs, model))
    assert {row["score"] for row in filtered_rows} == {"score"}
    assert (
        {1005, 1008}
        <= {row["doc_id"] for row in filtered_rows}
        <= {row["doc_id"] for row in rows if row["score"]}
    )


def test_handles_empty_tables_and_rejects_too_many_labels(spark, model):
    assert records(identify_languages(documents(spark, []), model)) == []
    untrained_model = fit_language_model(make_df(spark, [], LABELLED_SCHEMA))
    docs = documents(spark, [(1, "word"), (2, "42")])
    assert {
        row["lang_pred"] for row in records(identify_languages(docs, untrained_model))
    } == {"und"}
    assert [
        row["doc_id"]
        for row in records(filter_identified_documents(docs, untrained_model))
    ] == [1]
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_model(
            make_df(spark, [("aa", "a"), ("bb", "b")], LABELLED_SCHEMA), max_languages=1
        )


def test_held_out_accuracy(spark):
    true_labels = {doc["doc_id"]: doc["lang"] for doc in load_test_rows("documents")}
    rows = records(document_languages(spark, data_folder("sf0.01")))
    held_out = [row for row in rows if row["held_out"]]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert (
        np.mean([row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out])
        >= 0.98
    )
