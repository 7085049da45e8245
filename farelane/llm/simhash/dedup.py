"""SimHash near-deduplication. After one pass over the texts, only 64-bit fingerprints are shuffled."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.core.batches import batch_udf, byte_strings
from farelane.llm.core.documents import (
    DOC_KEY_COLUMNS,
    document_key,
    materialize,
    join_on_document_key,
)
from farelane.llm.simhash.components import connected_components
from farelane.llm.simhash.golay import MAX_DISTANCE
from farelane.llm.simhash.links import link_fingerprints
from farelane.operators.joins import join_salted

SHINGLE_WORDS = 3
HASH_SEED = 42

_SHINGLES_PER_STEP = 2**15


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint``, ``component_id``, ``component_rows`` and ``is_first`` for each row.

    Documents share an edge if their fingerprints (see :func:`simhash`) differ in at most ``max_distance``
    bits. Each connected component is identified by its smallest ``doc_id``, or null if all its ids are null.
    Null, empty and blank texts have fingerprint zero and are matched like any other text.
    """
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    assignments = _assign_components(docs, shingle_words, max_distance)
    return assignments.select(
        "doc_id", hex_fingerprint, "component_id", "component_rows", "is_first"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per connected component, choosing the smallest document key."""
    first_doc_keys = (
        _assign_components(docs, shingle_words, max_distance)
        .filter("is_first")
        .select(*DOC_KEY_COLUMNS)
    )
    return join_on_document_key(docs, first_doc_keys, "left_semi", once=True)


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash fingerprint of UTF-8 text as a signed 64-bit integer.

    The text is lowercased (A to Z only) and split on ASCII whitespace. Each shingle's words are joined with
    single spaces and hashed with XXH64. A fingerprint bit is set if it is set in more than half of the hashes,
    counting every occurrence. A text with fewer than ``shingle_words`` words is treated as one shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    n_shingles = len(words) - shingle_size + 1 if words else 0
    shingles = map(
        b" ".join, zip(*(words[shift:] for shift in range(shingle_size)), strict=False)
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, n_shingles, _SHINGLES_PER_STEP):
        hash_chunk = np.fromiter(
            hashes, "<u8", min(_SHINGLES_PER_STEP, n_shingles - offset)
        )
        bit_counts += (
            np.unpackbits(hash_chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Assign each row to a connected component. Exact duplicates share a fingerprint, so they form a single node."""
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")
    fingerprint = batch_udf(partial(_compute_fingerprints, shingle_words), "long")(
        "text"
    ).alias("fingerprint")
    doc_fingerprints = materialize(docs.select("doc_id", *document_key(), fingerprint))
    edges = link_fingerprints(
        materialize(doc_fingerprints.select("fingerprint").distinct()), max_distance
    )
    parents = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_parents = join_salted(
        doc_fingerprints, parents, ["fingerprint"], "left", ["fingerprint"]
    )
    with_roots = materialize(
        with_parents.withColumn("root", F.coalesce("parent", "fingerprint"))
    )

    components = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id"),
        F.count("*").alias("component_rows"),
        F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first"),
    )
    assignments = join_salted(with_roots, components, ["root"], "inner", ["root"])
    return assignments.withColumn(
        "is_first", F.struct(*DOC_KEY_COLUMNS) == F.col("first")
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [simhash(text, shingle_words) for text in byte_strings(texts)], pa.int64()
    )
