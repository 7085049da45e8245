"""Tests for word tokenization, batching, and distributing the library to the executors."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given
from hypothesis import strategies as st

from farelane.llm.core.arrays import group_segments_by_size
from farelane.llm.core.batches import (
    flatten_bytes,
    distribute_library,
    slice_batches,
    decode_strings,
)
from farelane.llm.core.words import Words


@given(
    st.lists(
        st.none() | st.text("aB1é .-\n日本😀", max_size=12), min_size=1, max_size=5
    )
)
def test_words_match_regex_and_hashes_ignore_case_and_context(texts):
    words = Words.of(pa.array(texts, pa.string()), digits=True)
    expected = [list(regex.finditer(r"[日本]|[aB1é]+", text or "")) for text in texts]
    assert np.diff(words.offsets).tolist() == [
        len(text_matches) for text_matches in expected
    ]
    text_starts = np.repeat(words.text_starts, np.diff(words.offsets))
    matches = [match for text_matches in expected for match in text_matches]
    assert list(
        zip(words.starts - text_starts, words.ends - text_starts, strict=True)
    ) == [match.span() for match in matches]
    expected_hashes = [
        Words.of(pa.array([match.group().upper()]), digits=True).hashes()[0]
        for match in matches
    ]
    assert words.hashes().tolist() == expected_hashes


def test_groups_stay_within_size_limit_unless_one_segment_exceeds_it():
    assert group_segments_by_size(np.array([3, 0, 2, 9, 1, 4, 1]), 5) == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]


def test_slice_size_includes_nested_strings_and_numbers():
    turns = [
        [{"text": "skip"}],
        [{"text": "a" * 40}] * 2,
        None,
        [None, {"text": None}],
        [{"text": "b" * 500}],
        [],
        [],
    ]
    batch = pa.record_batch(
        {"turns": turns, "ids": [[], [], [], None, [], [7] * 20, [7] * 20]}
    )[1:]
    assert [
        batch_slice.num_rows for batch_slice in slice_batches(iter([batch]), 100)
    ] == [3, 1, 1, 1]


def test_flattens_and_decodes_slice_with_nulls_and_invalid_utf8():
    # The last value is deliberately invalid UTF-8.
    texts = pa.array([b"skip", b"ab", None, b"c\xff"]).view(pa.string())[1:]
    content, offsets = flatten_bytes(texts)
    assert (content.tobytes(), offsets.tolist()) == (b"abc\xff", [0, 2, 2, 4])
    assert decode_strings(texts) == ["ab", "", "c\ufffd"]


def test_library_is_distributed_once_via_checkpoint_dir(spark):
    distribute_library(spark)
    distribute_library(spark)
    (archive,) = spark.sparkContext.listFiles
    assert spark.conf.get("spark.checkpoint.dir") in archive
