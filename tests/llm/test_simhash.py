"""Tests for SimHash: guaranteed recall of the fuzzy keys, and connected components against an all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from farelane.llm.queries import simhash_groups
from farelane.llm.simhash.components import connected_components
from farelane.llm.simhash.dedup import drop_near_duplicates, find_near_duplicate_groups
from farelane.llm.simhash.golay import fuzzy_keys, nearby_codewords
from farelane.llm.simhash.links import link_fingerprints
from tests.llm.corpus import (
    assert_extra_columns_kept,
    documents,
    load_test_rows,
    make_edge_case_documents,
    generate_text,
    records,
)
from tests.support import data_folder, make_df, session_settings


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match.group().lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def brute_force_components(fingerprints, max_distance=3):
    """Map each key of ``fingerprints`` to the smallest key in its connected component by comparing all pairs."""
    components = {key: {key} for key in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            (fingerprints[left] ^ fingerprints[right]) % 2**64
        ).bit_count() <= max_distance:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {key: min(component) for key, component in components.items()}


def test_each_word_has_one_or_six_nearby_codewords():
    indices, positions = nearby_codewords(np.arange(2**11))
    assert sorted(np.bincount(positions)) == [1] * (1 + 23 + 253) + [6] * 1771
    assert indices.max() < 4096


@pytest.mark.parametrize(
    "fingerprint", [0, -1, 0x1234_5678_9ABC_DEF0, -0x7E57_AB1E_0DD5_EED5]
)
def test_fingerprints_within_hamming_distance_three_share_a_key(fingerprint):
    bits = [1 << bit for bit in range(64)]
    flip_masks = np.array(
        [
            sum(flipped_bits)
            for distance in range(4)
            for flipped_bits in combinations(bits, distance)
        ],
        np.uint64,
    )
    keys, positions = fuzzy_keys(flip_masks.view(np.int64) ^ fingerprint)
    assert len(set(positions[np.isin(keys, keys[positions == 0])])) == len(flip_masks)


@pytest.mark.parametrize("max_distance", [1, 3])
def test_splitting_hot_key_into_blocks_preserves_components(spark, max_distance):
    rng = random.Random(max_distance)
    bits = [*range(8), *range(32, 40)]
    fingerprints = {
        -(2**62) ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 8)))
        for _ in range(150)
    }
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        edges = link_fingerprints(
            make_df(spark, [(value,) for value in fingerprints], "fingerprint long"),
            max_distance,
            16,
        )
    expected = brute_force_components(
        {value: value for value in fingerprints}, max_distance
    )
    assert dict(connected_components(edges).collect()) == {
        key: root for key, root in expected.items() if key != root
    }


def test_long_shuffled_chain_forms_one_component(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = make_df(
        spark,
        [sorted(chain[start : start + 2])[::-1] for start in range(99)],
        "node long, parent long",
    )
    assert sorted(map(tuple, connected_components(edges).collect())) == [
        (node, 0) for node in range(1, 100)
    ]


def test_handles_edge_cases(spark):
    text = generate_text(1, 3000)
    rows = [
        *make_edge_case_documents(),
        (5, text),
        (4, text.upper()),
        (6, f"{text} more"),
        (7, "two words"),
        (None, text),
    ]
    docs = documents(spark, rows, "fingerprint", "root")
    groups = records(find_near_duplicate_groups(docs))
    fingerprints = sorted(f"{row['doc_id']} {row['fingerprint']}" for row in groups)
    assert fingerprints == sorted(
        f"{doc_id} {reference_fingerprint(text):016x}" for doc_id, text in rows
    )
    components = {row["doc_id"]: row["component_id"] for row in groups}
    assert [components[doc_id] for doc_id in (4, 5, 6, 7, 1002, 1003)] == [
        4,
        4,
        4,
        7,
        1001,
        1001,
    ]
    assert {row["component_id"] for row in groups if row["doc_id"] is None} == {
        4,
        1001,
        None,
    }

    deduplicated_rows = records(drop_near_duplicates(docs))
    expected_ids = [
        -(2**62),
        4,
        7,
        1001,
        1004,
        1005,
        1006,
        1007,
        1008,
        1009,
        1009,
        None,
    ]
    assert (
        sorted(
            (row["doc_id"] for row in deduplicated_rows),
            key=lambda doc_id: (doc_id is None, doc_id),
        )
        == expected_ids
    )
    assert_extra_columns_kept(deduplicated_rows)


def test_handles_empty_table_and_rejects_unsupported_distance(spark):
    assert records(find_near_duplicate_groups(documents(spark, []))) == []
    with pytest.raises(ValueError, match="from 0 to 3 bits"):
        link_fingerprints(make_df(spark, [], "fingerprint long"), 4)


def test_query_matches_all_pairs_comparison(spark):
    fingerprints = {
        doc["doc_id"]: reference_fingerprint(doc["text"])
        for doc in load_test_rows("documents")
    }
    expected = {
        doc_id: (f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in brute_force_components(fingerprints).items()
    }
    rows = records(simhash_groups(spark, data_folder("sf0.01")))
    assert {
        row["doc_id"]: (row["fingerprint"], row["component_id"]) for row in rows
    } == expected
