"""Subword regularisation: sample distinct segmentations of each text, with weights for unbiased estimates."""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.llm.core.arrays import lengths_to_offsets, offsets_to_segment_ids
from farelane.llm.core.batches import (
    batch_udf,
    list_array,
    decode_strings,
    struct_array,
)
from farelane.llm.core.documents import explode_records
from farelane.llm.pieces.lattice import Lattice
from farelane.llm.pieces.search import GumbelSearch, log_inclusion
from farelane.llm.pieces.vocabulary import load_vocabulary

_SCHEMA = (
    "array<struct<sample long, ids array<int>, n_pieces long, log_prob double,"
    " perturbed_score double, log_inclusion double, lossless boolean>>"
)
_SLICE_BYTES = 2**20


@dataclass(frozen=True)
class SamplingConfig:
    """Segmentation sampling parameters. A larger ``alpha`` favours likely segmentations; 0 samples uniformly."""

    samples: int = 3
    alpha: float = 0.5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.samples < 1 or self.alpha < 0:
            raise ValueError("Draw at least one sample, with an alpha of at least 0")


DEFAULT_SAMPLING = SamplingConfig()


def sample_segmentations(
    docs: DataFrame, model_file: str, sampling: SamplingConfig = DEFAULT_SAMPLING
) -> DataFrame:
    """Sample segmentations of each row's full ``text`` without replacement and return one row per sample.

    Adds ``sample`` (zero-based, in sampling order), the piece ``ids``, ``n_pieces``, the segmentation's
    ``log_prob`` and ``perturbed_score``, and ``log_inclusion``, its log inclusion probability. Weighting
    samples by ``exp(log_prob - log_inclusion)`` gives unbiased estimates of expectations. ``lossless``
    indicates whether the ids decode to the original text, which holds unless normalization changes it.

    Sampling is deterministic given the seed, ``doc_id`` and text, so reruns, task retries and duplicate rows
    produce the same results. A null id is treated like any other key. If a text has fewer segmentations than
    requested, all are returned. A null or empty text yields one empty segmentation. No shuffle is required.
    """
    sample_udf = batch_udf(
        partial(_sample_batch, Path(model_file).read_bytes(), sampling),
        _SCHEMA,
        _SLICE_BYTES,
    )
    return explode_records(
        docs,
        sample_udf(
            "text",
            F.xxhash64(F.lit(sampling.seed).cast("long"), F.col("doc_id").cast("long")),
        ),
    )


def decode_pieces(ids: Column | str, model_file: str) -> Column:
    """Decode arrays of piece ids to text. Null arrays stay null; invalid ids decode to the model's unknown token."""
    return batch_udf(partial(_decode_batch, Path(model_file).read_bytes()), "string")(
        ids
    )


def _decode_batch(model: bytes, ids: pa.Array) -> pa.Array:
    return load_vocabulary(model).decode(ids)


def _sample_batch(
    model: bytes, sampling: SamplingConfig, texts: pa.Array, seeds: pa.Array
) -> pa.Array:
    vocabulary = load_vocabulary(model)
    normalized_texts = [vocabulary.normalize(text) for text in decode_strings(texts)]
    lattice = Lattice(vocabulary, normalized_texts, sampling.alpha)
    rngs = [Random(seed % 2**64) for seed in seeds.to_pylist()]
    rollouts = [
        lattice.dive(noise)
        for noise in _generate_noise(rngs, normalized_texts, sampling.samples)
    ]
    search_results = [
        GumbelSearch(lattice, vocabulary.sizes, rng).top(
            [rollout[start:end] for rollout in rollouts]
        )
        for rng, (start, end) in zip(
            rngs, pairwise(lattice.text_offsets.tolist()), strict=True
        )
    ]

    samples = [sample for text_samples, _ in search_results for sample in text_samples]
    sample_offsets = lengths_to_offsets(
        [len(text_samples) for text_samples, _ in search_results]
    )
    piece_offsets = lengths_to_offsets([len(sample.edges) for sample in samples])
    row_ids = offsets_to_segment_ids(sample_offsets)
    ids = list_array(
        np.concatenate([lattice.piece[sample.edges] for sample in samples]),
        piece_offsets,
    )
    records = struct_array(
        sample=np.arange(len(samples)) - sample_offsets[row_ids],
        ids=ids,
        n_pieces=np.diff(piece_offsets),
        log_prob=np.array([sample.log_prob for sample in samples]),
        perturbed_score=np.array([sample.perturbed for sample in samples]),
        log_inclusion=np.array(
            [
                log_inclusion(sample.log_prob, threshold)
                for text_samples, threshold in search_results
                for sample in text_samples
            ]
        ),
        lossless=pc.equal(vocabulary.decode(ids), texts.fill_null("").take(row_ids)),
    )
    return list_array(records, sample_offsets)


def _generate_noise(
    rngs: list[Random], normalized_texts: list[bytes], n_samples: int
) -> np.ndarray:
    """Generate a random 32-bit integer per sample and byte, using a separate generator for each text."""
    noise_blocks = []
    for rng, text in zip(rngs, normalized_texts, strict=True):
        count = n_samples * len(text)
        noise = (
            np.random.SFC64(rng.getrandbits(64))
            .random_raw((count + 1) // 2)
            .view(np.uint32)
        )
        noise_blocks.append(noise[:count].reshape(n_samples, -1))
    return np.concatenate(noise_blocks, axis=1)
