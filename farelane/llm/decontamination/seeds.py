"""Candidate filtering with word-pair seeds, which bound the alignment score to prune without false negatives.

An alignment is a sequence of matched words. Two consecutive matches ``step`` words apart (the larger of the distances
in the item and the text) add ``MATCH_SCORE + GAP_SCORE * (step - 1)`` to the score. Pairs up to three words apart are
seeds. Any wider pair loses at least 0.25 points per word of text, so a text's seeds give an upper bound on its score.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.core.arrays import (
    group_segments_by_size,
    changes,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from farelane.llm.core.batches import batch_udf, list_array, map_batches, decode_strings
from farelane.llm.core.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    document_key,
    materialize,
)
from farelane.llm.core.words import Words
from farelane.llm.decontamination.alignment import GAP_SCORE, MATCH_SCORE

WORDS_PER_INDEX = 2**19

_MAX_STEP = 3
_QUARTERS = 4
_WEIGHT_BITS = 4
_HITS_PER_CHUNK = 2**18


@dataclass(frozen=True)
class SeedIndex:
    """Seed index over benchmark items, with one entry per distinct (item, seed) pair storing its minimum step."""

    items: np.ndarray
    least_scores: np.ndarray
    reaches: np.ndarray
    """Maximum number of words a match of each item can span before insertions drop it below the score threshold."""
    seeds: pa.Array
    entry_offsets: np.ndarray
    entry_seeds: np.ndarray
    entry_steps: np.ndarray

    @classmethod
    def of(cls, items: pa.Table) -> "SeedIndex":
        """Build an index from a table of ``item``, ``words`` (word hashes) and ``least_score`` (score threshold)."""
        word_hashes = items["words"].combine_chunks()
        min_scores = items["least_score"].to_numpy()
        offsets = lengths_to_offsets(word_hashes.value_lengths().to_numpy())
        pair_hashes, starts, steps = _hash_word_pairs(
            word_hashes.flatten().to_numpy().view(np.uint64), offsets
        )
        seeds, seed_indices = np.unique(pair_hashes, return_inverse=True)
        item_indices = offsets_to_segment_ids(offsets)[starts]
        order = np.lexsort((steps, seed_indices, item_indices))
        entries = order[changes(item_indices[order], seed_indices[order])]
        return cls(
            items=items["item"].to_numpy(),
            least_scores=min_scores,
            reaches=(
                np.diff(offsets)
                + (MATCH_SCORE * np.diff(offsets) - min_scores) // -GAP_SCORE
            ).astype(np.int64),
            seeds=pa.array(seeds),
            entry_offsets=lengths_to_offsets(
                np.bincount(item_indices[entries], minlength=len(items))
            ),
            entry_seeds=seed_indices[entries],
            entry_steps=steps[entries],
        )

    def possible_starts(
        self, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the item indices and start word indices of candidate matches, sorted by item and then start."""
        pair_hashes, starts, steps = _hash_word_pairs(word_hashes, offsets)
        seed_indices = pc.index_in(pair_hashes, self.seeds).fill_null(-1).to_numpy()
        hits = np.flatnonzero(seed_indices >= 0)
        hits = hits[np.argsort(seed_indices[hits])]
        starts = starts[hits]
        steps = steps[hits]
        text_ids = offsets_to_segment_ids(offsets)
        hit_offsets = lengths_to_offsets(
            np.bincount(seed_indices[hits], minlength=len(self.seeds))
        )
        hits_per_entry = np.diff(hit_offsets)[self.entry_seeds]
        hits_per_item = np.diff(lengths_to_offsets(hits_per_entry)[self.entry_offsets])

        candidates = [np.empty((2, 0), np.int64)]
        for chunk_start, chunk_stop in group_segments_by_size(
            hits_per_item, _HITS_PER_CHUNK
        ):
            entries = slice(
                self.entry_offsets[chunk_start], self.entry_offsets[chunk_stop]
            )
            hit_indices = concat_ranges(
                hit_offsets[self.entry_seeds[entries]], hits_per_entry[entries]
            )
            max_steps = np.maximum(
                steps[hit_indices],
                np.repeat(self.entry_steps[entries], hits_per_entry[entries]),
            )
            weights = (
                _QUARTERS * (MATCH_SCORE + GAP_SCORE * (max_steps - 1))
                + steps[hit_indices]
            )
            item_indices = np.repeat(
                np.arange(chunk_start, chunk_stop),
                hits_per_item[chunk_start:chunk_stop],
            )
            candidates.append(
                self._promising(item_indices, starts[hit_indices], weights, text_ids)
            )
        return tuple(np.concatenate(candidates, axis=1))

    def _promising(
        self,
        items: np.ndarray,
        starts: np.ndarray,
        weights: np.ndarray,
        text_ids: np.ndarray,
    ) -> np.ndarray:
        """Return the item and start word indices of seed hits that begin a span that could reach the threshold.

        Each word in a span incurs a 0.25-point penalty, which the seed ``weights`` offset for the words they cover.
        Only the highest-weight seed at each word counts, and ``boundary_penalty`` confines spans to one item and text.
        """
        word_bits = len(text_ids).bit_length()
        packed = np.sort((items << word_bits | starts) << _WEIGHT_BITS | weights)
        packed = packed[run_offsets(packed >> _WEIGHT_BITS)[1:] - 1]
        hit_keys = packed >> _WEIGHT_BITS
        weights = packed & (2**_WEIGHT_BITS - 1)
        items = hit_keys >> word_bits
        starts = hit_keys & (2**word_bits - 1)
        cum_weights = lengths_to_offsets(weights)
        boundary_penalty = cum_weights[-1] + len(text_ids)
        costs = starts + boundary_penalty * np.cumsum(changes(items, text_ids[starts]))
        suffix_max = np.maximum.accumulate((cum_weights[1:] - costs - 1)[::-1])[::-1]
        is_candidate = suffix_max - (cum_weights[:-1] - costs) >= _QUARTERS * (
            self.least_scores[items] - MATCH_SCORE
        )
        return np.stack([items[is_candidate], starts[is_candidate]])


def with_word_hashes(items: DataFrame) -> DataFrame:
    """Add ``words`` (word hashes) and ``item_words`` (word count) columns computed from ``item_text``."""
    hashed = items.withColumn(
        "words", batch_udf(_hash_words, "array<long>")("item_text")
    )
    return hashed.withColumn("item_words", F.size("words"))


def find_candidate_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Return each ``passage`` that could reach the ``least_score`` of an ``item``, with its character ``offset``.

    Items are indexed in shards of about ``WORDS_PER_INDEX`` words, so a larger benchmark needs more passes over
    ``docs`` rather than more memory. A very long item does not increase the passage length for short items.
    """
    num_shards = math.ceil(
        (items.agg(F.sum("item_words")).first()[0] or 1) / WORDS_PER_INDEX
    )
    keyed_docs = docs.select(*document_key(), "text")
    schema = f"{DOC_KEY_SCHEMA}, item long, offset long, passage string"
    passage_dfs = []
    for shard in range(num_shards):
        shard_items = items.filter(F.pmod("item", F.lit(num_shards)) == shard).select(
            "item", "words", "least_score"
        )
        extract = partial(_extract_passages, SeedIndex.of(shard_items.toArrow()))
        passage_dfs.append(
            materialize(map_batches(keyed_docs, extract, schema).distinct())
        )
    return reduce(DataFrame.unionByName, passage_dfs)


def _hash_words(texts: pa.Array) -> pa.Array:
    words = Words.of(texts, digits=True)
    return list_array(words.hashes().view(np.int64), words.offsets)


def _hash_word_pairs(
    word_hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, start index and step of every word pair at most ``_MAX_STEP`` apart within a text."""
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(word_hashes))
    steps = np.arange(1, _MAX_STEP + 1, dtype=np.int8)
    left_hashes = mix64(word_hashes)
    starts = [np.flatnonzero(remaining > step) for step in steps]
    hashes = [
        (left_hashes[:-step] + word_hashes[step:])[indices]
        for step, indices in zip(steps, starts, strict=True)
    ]
    return (
        np.concatenate(hashes),
        np.concatenate(starts),
        np.repeat(steps, [len(indices) for indices in starts]),
    )


def _extract_passages(index: SeedIndex, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Extract one passage per bucket of candidate starts. Bucketing by the item's maximum span bounds its length."""
    words = Words.of(batch["text"], digits=True)
    item_indices, positions = index.possible_starts(words.hashes(), words.offsets)
    text_ids = words.texts_of(positions)
    max_spans = index.reaches[item_indices]
    bucket_offsets = run_offsets(
        item_indices, text_ids, (positions - words.offsets[text_ids]) // max_spans
    )
    first_hits = bucket_offsets[:-1]
    last_hits = bucket_offsets[1:] - 1
    rows = text_ids[first_hits]
    first = positions[first_hits]
    stop = np.minimum(
        positions[last_hits] + max_spans[last_hits], words.offsets[rows + 1]
    )
    starts = words.starts[first] - words.text_starts[rows]
    ends = words.ends[stop - 1] - words.text_starts[rows]
    texts = decode_strings(batch["text"])
    passages = [
        texts[row][start:end]
        for row, start, end in zip(rows, starts, ends, strict=True)
    ]
    return pa.record_batch(
        {name: batch[name].take(rows) for name in DOC_KEY_COLUMNS}
        | {
            "item": index.items[item_indices[first_hits]],
            "offset": starts,
            "passage": pa.array(passages, pa.string()),
        }
    )
