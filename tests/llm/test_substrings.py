"""Tests for suffix sorting and substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import strategies as st

from farelane.llm.queries import substring_dedup
from farelane.llm.substrings.cluster_sort import ClusterSorter
from farelane.llm.substrings.dedup import drop_repeated_substrings
from farelane.llm.substrings.difference_cover import (
    TaskSorter,
    find_repeated_prefixes,
    sort_records,
)
from tests.llm.corpus import (
    assert_extra_columns_kept,
    documents,
    load_test_rows,
    make_edge_case_documents,
    generate_text,
    records,
)
from tests.support import data_folder, session_settings


class RankingSorter(TaskSorter):
    """Sorter that returns the merged ranks from the final step instead of the duplicate flags derived from them."""

    repeats = TaskSorter.ranks


def reference_remove_substrings(texts, length):
    """Yield the remaining bytes and removed ranges of each text. ``texts`` must be in corpus order."""
    seen = set()
    for text in texts:
        content = (text or "").encode()
        removed_mask = np.zeros(len(content), bool)
        for start in range(len(content) - length + 1):
            if content[start : start + length] in seen:
                removed_mask[start : start + length] = True
            seen.add(content[start : start + length])
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(content)), removed_mask.tolist().__getitem__
            )
            if is_removed
        ]
        yield np.frombuffer(content, np.uint8)[~removed_mask].tobytes(), [
            {"start": run[0], "end": run[-1] + 1} for run in runs
        ]


@for_all(
    st.lists(
        st.tuples(*3 * [st.sampled_from([0, 1, 2**20, 2**40 + 1, 2**62, 2**62 + 1])])
    )
)
def test_record_sort_is_stable_for_any_bit_width(rows):
    order, is_group_start = sort_records(np.array(rows, np.int64).reshape(-1, 3).T)
    assert order.tolist() == sorted(range(len(rows)), key=rows.__getitem__)
    assert is_group_start.sum() == len(set(rows))


@for_all(
    st.lists(
        st.tuples(st.text("\0ab", min_size=1, max_size=7), st.integers(1, 40)),
        min_size=1,
    ),
    st.integers(5, 110),
)
def test_difference_cover_sorts_suffixes_by_prefix(repeated_patterns, length):
    content = "".join(pattern * count for pattern, count in repeated_patterns).encode()
    text = np.frombuffer(content, np.uint8)
    candidate_mask = np.arange(len(content)) % 7 > 0
    windows = [
        content[start : start + length]
        for start in range(len(content) - length + 1)
        if candidate_mask[start]
    ]
    sorted_windows = sorted(windows)
    assert find_repeated_prefixes(
        RankingSorter(), text, candidate_mask, length
    ).tolist() == list(map(sorted_windows.index, windows))
    expected = [
        windows.index(window) < position for position, window in enumerate(windows)
    ]
    assert (
        find_repeated_prefixes(TaskSorter(), text, candidate_mask, length).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("length", "task_bytes"), [(100, 2**18), (100, 2000), (20, 800)]
)
def test_matches_reference_with_local_and_distributed_sort(
    spark, monkeypatch, length, task_bytes
):
    cluster_sort_calls = []
    original_repeats = ClusterSorter.repeats
    monkeypatch.setattr(
        ClusterSorter,
        "repeats",
        lambda *args: cluster_sort_calls.append(args) or original_repeats(*args),
    )
    rng = random.Random(0)
    passage = generate_text(0, 150) + "é"
    texts = [
        passage[: length - 1] + "#",
        passage[:length] + "#",
        "ab" * 300,
        generate_text(1, 30) * 3,
    ]
    for seed in range(2, 90):
        offset = rng.randrange(len(passage))
        edited = f"{passage[:offset]}{seed}{passage[offset + rng.randrange(3) :]}"
        texts.append(
            rng.choice(
                [
                    edited,
                    edited,
                    texts[-1],
                    f"{generate_text(seed, 9)}{passage[offset:]}{generate_text(-seed, 9)}",
                ]
            )
        )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}
    ):
        result = drop_repeated_substrings(
            documents(spark, enumerate(texts)), length, task_bytes
        )
        rows = sorted(records(result), key=lambda row: row["doc_id"])
    assert [(row["kept_bytes"], row["removed"]) for row in rows] == list(
        reference_remove_substrings(texts, length)
    )
    assert bool(cluster_sort_calls) == (task_bytes < 2**18)


def test_handles_edge_cases(spark):
    text = generate_text(1, 40)
    input_rows = [
        *make_edge_case_documents(),
        (1, f"{text}é"),
        (2, f"{text}è"),
        (2, f"{text}è"),
        (None, text),
    ]
    rows = records(
        drop_repeated_substrings(documents(spark, input_rows, "removed", "n_bytes"))
    )
    changed_texts = {1006: "x", 2: "\ufffd"}
    expected = [
        (doc_id, changed_texts.get(doc_id, original))
        for doc_id, original in input_rows[:-1]
    ] + [(None, "")]
    assert sorted(str((row["doc_id"], row["text"])) for row in rows) == sorted(
        map(str, expected)
    )
    assert sum(row["n_bytes"] for row in rows) == sum(
        len((original or "").encode()) for _, original in input_rows
    )
    assert_extra_columns_kept(rows)
    assert records(drop_repeated_substrings(documents(spark, []))) == []


def test_query_matches_reference(spark):
    docs = sorted(load_test_rows("documents"), key=lambda doc: doc["doc_id"])
    expected = [
        (
            doc["doc_id"],
            num_bytes := len(doc["text"].encode()),
            num_bytes - len(kept_bytes),
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc, (kept_bytes, removed_spans) in zip(
            docs,
            reference_remove_substrings([doc["text"] for doc in docs], 100),
            strict=True,
        )
    ]
    assert (
        sorted(map(tuple, substring_dedup(spark, data_folder("sf0.01")).collect()))
        == expected
    )
