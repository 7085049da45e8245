"""Test token attribution against character offsets from the Hugging Face tokenizers library."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farelane.llm.core.documents import tokenizer_path
from farelane.llm.queries import BYTE_RANKS_FILE, sentence_token_counts
from farelane.llm.token_counts import (
    AllocationRule,
    count_field_tokens,
    count_section_tokens,
    count_span_tokens,
)
from tests.llm.corpus import (
    assert_extra_columns_kept,
    documents,
    load_test_rows,
    make_edge_case_documents,
    records,
)
from tests.support import data_folder, make_df

TEXT_WITH_SPANS_SCHEMA = (
    "text string, spans array<struct<name string, start int, end int>>"
)


@pytest.fixture(scope="module")
def offsets_of():
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def share(rule, token_span, section):
    char_positions = range(*token_span)
    in_section = [
        section["start"] <= position < section["end"] for position in char_positions
    ]
    return {
        AllocationRule.FIRST: in_section[0],
        AllocationRule.LAST: in_section[-1],
        AllocationRule.MAJORITY: in_section[len(in_section) // 2],
        AllocationRule.PROPORTIONAL: sum(in_section) / len(in_section),
    }[rule]


@pytest.mark.parametrize("rule", AllocationRule)
def test_span_token_counts_match_brute_force(spark, offsets_of, rule):
    spans = [
        ("any", start, end)
        for start in range(-1, 24)
        for end in (*range(0, 30, 3), None)
    ] + [(None, None, 4)]
    texts = ["Information, 日本語 😀  ok", "the  quick\n\nfox's", "", None]
    docs = make_df(
        spark,
        [*((text, spans) for text in texts), ("no spans", None)],
        TEXT_WITH_SPANS_SCHEMA,
    ).coalesce(1)
    for row in records(
        count_span_tokens(docs, F.col("spans"), tokenizer_path(BYTE_RANKS_FILE), rule)
    ):
        tokens = offsets_of(row["text"])
        assert (row["n_tokens"], len(row["sections"])) == (
            len(tokens),
            len(row["spans"] or []),
        )
        for section in row["sections"]:
            assert section["n_tokens"] == pytest.approx(
                sum(share(rule, token, section) for token in tokens), abs=1e-6
            )
            assert section["n_crossing"] == sum(
                0 < share(AllocationRule.PROPORTIONAL, token, section) < 1
                for token in tokens
            )


def test_field_tokens_are_counted_in_concatenated_text(spark):
    fields_df = make_df(
        spark,
        [("inform", "ation please"), (None, "hello")],
        "prompt string, text string",
    )
    rows = records(
        count_field_tokens(
            fields_df, ["prompt", "text"], tokenizer_path(BYTE_RANKS_FILE), separator=""
        )
    )
    counts = {
        row["text"]: [
            (section["name"], section["n_tokens"], section["n_crossing"])
            for section in row["sections"]
        ]
        for row in rows
    }
    assert counts == {
        "information please": [("prompt", 1, 1), ("text", 1, 1)],
        "hello": [("prompt", 0, 0), ("text", 1, 0)],
    }


def test_section_token_counts_handle_edge_cases(spark, offsets_of):
    sentences = ["One 1.5 two. ", "Three?!\n\n", "four\n", "five"]
    edge_cases = [
        *make_edge_case_documents(),
        (1, "".join(sentences)),
        (2, " " * 1_100_000 + "a"),
        (3, "\n" * 1025 + "a" + " " * 512 + "b"),
    ]
    rows = records(
        count_section_tokens(
            documents(spark, edge_cases, "sections"), tokenizer_path(BYTE_RANKS_FILE)
        )
    )
    assert len(rows) == len(edge_cases)
    assert_extra_columns_kept(rows)
    for row in rows:
        assert (
            row["n_tokens"]
            == len(offsets_of(row["text"]))
            == sum(section["n_tokens"] for section in row["sections"])
        )
        if row["doc_id"] == 1:
            assert [
                row["text"][section["start"] : section["end"]]
                for section in row["sections"]
            ] == sentences
    assert (
        records(
            count_section_tokens(documents(spark, []), tokenizer_path(BYTE_RANKS_FILE))
        )
        == []
    )


def test_sentence_token_counts_sum_to_document_total(spark, offsets_of):
    rows_by_id = {
        row["doc_id"]: row
        for row in records(sentence_token_counts(spark, data_folder("sf0.001")))
    }
    for doc in load_test_rows("documents", "sf0.001"):
        row = rows_by_id[doc["doc_id"]]
        assert (
            len(offsets_of(doc["text"]))
            == row["n_tokens"]
            == sum(section["n_tokens"] for section in row["sections"])
        )
