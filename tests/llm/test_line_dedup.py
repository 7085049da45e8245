"""Tests for line deduplication against a Python reference, with keys that span range partitions and batches."""

import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from farelane.llm.line_dedup import (
    LineDedupRules,
    decode_bitmap,
    drop_common_lines,
    encode_bitmap,
    build_keep_bitmaps,
)
from farelane.llm.queries import line_dedup
from farelane.llm.sql import WITHOUT_COMMON_LINES_SQL
from tests.llm.corpus import (
    assert_extra_columns_kept,
    documents,
    make_edge_case_documents,
    records,
)
from tests.support import assert_matches_sql, data_folder, session_settings

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "23",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
}


def reference_deduplicate_lines(texts, rules):
    occurrences_by_line = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for position, line in enumerate(text.split("\n")):
            occurrences_by_line[line.encode().strip().lower().decode()].append(
                (doc_id, position)
            )
    dropped = {
        occurrence
        for key, occurrences in occurrences_by_line.items()
        if len(key) >= rules.min_chars
        and len({doc_id for doc_id, _ in occurrences}) >= rules.min_documents
        for occurrence in occurrences[rules.keep_first :]
    }
    return [
        "\n".join(
            line
            for position, line in enumerate(text.split("\n"))
            if (doc_id, position) not in dropped
        )
        for doc_id, text in enumerate(texts)
    ]


@given(st.lists(st.tuples(st.booleans(), st.integers(1, 300)), min_size=1))
def test_bitmap_encoding_round_trips(runs):
    flags = [flag for flag, length in runs for _ in range(length)]
    bitmap = encode_bitmap(
        len(flags), [position for position, is_kept in enumerate(flags) if not is_kept]
    )
    assert list(decode_bitmap(bitmap)) == flags
    assert len(bitmap) <= 2 * len(runs) + 2


@pytest.mark.parametrize(
    "rules",
    [
        LineDedupRules(),
        LineDedupRules(9, 2, keep_first=True),
        LineDedupRules(1, keep_first=True),
    ],
)
def test_matches_reference(spark, rules):
    rng = random.Random(0)
    lines = (
        [f"line {number}" for number in range(40)]
        + 8 * ["Menu", " menu\r"]
        + ["", " ", "É", "é", "é"]
    )
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 20))) for _ in range(60)]
    with session_settings(spark, MANY_PARTITIONS_CONF):
        rows = sorted(
            records(drop_common_lines(documents(spark, enumerate(texts)), rules)),
            key=lambda row: row["doc_id"],
        )
    assert [row["text"] for row in rows] == reference_deduplicate_lines(texts, rules)


def test_handles_edge_cases(spark):
    repeated_within_doc = [(1, "only here")] * 3 + [(2, "again\n" * 20_000)]
    repeated_across_docs = [
        (3, "footer"),
        (3, "own\nFooter"),
        (None, "footer\nown too"),
    ]
    docs = documents(
        spark,
        make_edge_case_documents() + repeated_within_doc + repeated_across_docs,
        "n_lines",
    )
    rows = records(drop_common_lines(docs, LineDedupRules(min_documents=3)))
    expected = [
        *make_edge_case_documents(),
        *repeated_within_doc,
        (3, ""),
        (3, "own"),
        (None, "own too"),
    ]
    assert sorted(str((row["doc_id"], row["text"])) for row in rows) == sorted(
        map(str, expected)
    )
    assert {
        (row["n_lines"], row["n_dropped"])
        for row in rows
        if row["doc_id"] in (1001, 1002)
    } == {(1, 0)}
    assert_extra_columns_kept(rows)
    assert records(build_keep_bitmaps(documents(spark, []))) == []


def test_query_matches_reference_sql(spark):
    assert_matches_sql(
        line_dedup(spark, data_folder("sf0.01")),
        WITHOUT_COMMON_LINES_SQL,
        data_folder("sf0.01"),
    )
