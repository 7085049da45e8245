"""Test the Simple-8b codec and compare token files with the output of the tokenizers library."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farelane.llm.core.documents import tokenizer_path
from farelane.llm.queries import WORD_TOKENIZER_FILE, packed_token_files
from farelane.llm.token_files import encoder, simple8b
from farelane.llm.token_files.dataset import (
    read_manifest,
    read_token_files,
    write_token_files,
)
from farelane.llm.token_files.shard import ShardReader, open_shard, write_shard
from tests.llm.corpus import (
    documents,
    load_test_rows,
    make_edge_case_documents,
    generate_text,
    records,
)
from tests.support import data_folder

FRAGMENTS = [*"aAΣ's1.! \n\x1c\xa0\u0301", " Ja", "a, ", "a. ", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def word_encoder(tokenizer):
    return encoder.TextEncoder(tokenizer.to_str())


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@for_all(st.lists(st.tuples(st.integers(0, 32), st.integers(0, 700)), max_size=8))
def test_simple8b_decodes_from_any_block_offset(runs):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [[], *(rng.integers(0, 2**bits, count) for bits, count in runs)]
    ).astype(np.uint32)
    packed = simple8b.encode(ids)
    for block, (word_offset, escape_offset) in enumerate(
        zip(packed.word_offsets, packed.escape_offsets, strict=True)
    ):
        decoded = simple8b.decode(
            packed.words[word_offset:], packed.escapes[escape_offset:]
        )
        np.testing.assert_array_equal(decoded, ids[block * simple8b.BLOCK_IDS :])


def test_simple8b_packs_max_ids_per_word():
    packed = simple8b.encode(
        np.array(
            [0] * 60 + [2, 2**32 - 1, 4094, 0, 1] + [40_000] * 240 + [6], np.uint32
        )
    )
    assert packed.words.tolist() == [
        2 << 60 | 2**60 - 1,
        0xB_002_001_FFF_000_003,
        0,
        15 << 60 | 7,
    ]
    assert packed.escapes.tolist() == [2**32 - 1] + [40_000] * 240


@for_all(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_cached_word_encoding_matches_reference(tokenizer, word_encoder, texts):
    assert word_encoder.by_word
    ids, offsets = word_encoder.encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_handles_full_cache_and_significant_whitespace(monkeypatch, name):
    monkeypatch.setattr(encoder, "CACHED_WORDS", 10)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    text = f"{generate_text(1, 900)}\n\n  indented"
    text_encoder = encoder.TextEncoder(tokenizer.to_str())
    for _ in range(2):
        assert text_encoder.encode(pa.array([text, None]))[
            0
        ].tolist() == reference_token_ids(tokenizer, text)


def test_shard_reader_supports_random_access_and_rejects_truncated_file(tmp_path):
    ids = np.random.default_rng(0).integers(0, 70_000, 5000).astype(np.uint32)
    path = tmp_path / "one.s8b"
    for _ in range(2):
        write_shard(path.as_uri(), pa.array([7, None]), np.array([1000, 4000]), ids)
    assert list(tmp_path.iterdir()) == [path]
    with open_shard(path.as_uri()) as file:
        reader = ShardReader(file)
        assert reader.doc_ids.to_pylist() == [7, None]
        for start, stop in ((0, 5000), (1023, 1025), (2048, 3072), (4999, 5000)):
            np.testing.assert_array_equal(reader.tokens(start, stop), ids[start:stop])
    path.write_bytes(path.read_bytes()[:-4])
    with open_shard(path.as_uri()) as file, pytest.raises(
        ValueError, match="does not match"
    ):
        ShardReader(file)


def test_edge_case_documents_round_trip_in_order(spark, workspace, tokenizer):
    rows = make_edge_case_documents() + [
        (doc_id, generate_text(doc_id, 30)) for doc_id in range(40)
    ]
    output_dir = workspace.path("token ids")
    write_token_files(
        documents(spark, rows, "start"),
        output_dir,
        tokenizer_path(WORD_TOKENIZER_FILE),
        2,
        shard_tokens=300,
    )
    stored_rows = sorted(
        records(read_token_files(spark, output_dir)), key=lambda row: row["start"]
    )
    assert read_manifest(spark, output_dir).count() > 10
    assert [row["doc_id"] for row in stored_rows] == sorted(
        (doc_id for doc_id, _ in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row["start"] for row in stored_rows] == list(
        accumulate((row["n_tokens"] for row in stored_rows[:-1]), initial=0)
    )
    actual = [
        (row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist())
        for row in stored_rows
    ]
    assert sorted(actual, key=str) == sorted(
        ((doc_id, [*reference_token_ids(tokenizer, text), 2]) for doc_id, text in rows),
        key=str,
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, rows), output_dir, tokenizer_path(WORD_TOKENIZER_FILE), 2
        )


def test_empty_corpus_round_trips(spark, workspace):
    write_token_files(
        documents(spark, []),
        workspace.path("ids"),
        tokenizer_path(WORD_TOKENIZER_FILE),
        2,
    )
    assert records(read_token_files(spark, workspace.path("ids"))) == []


def test_packed_token_files_query_matches_reference(spark, tokenizer):
    expected, start = [], 0
    for doc in sorted(
        load_test_rows("documents", "sf0.001"), key=lambda doc: doc["doc_id"]
    ):
        ids = np.array([*reference_token_ids(tokenizer, doc["text"]), 2], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, packed_token_files(spark, data_folder("sf0.001")).collect()))
        == expected
    )
