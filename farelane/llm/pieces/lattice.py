"""Segmentation lattice construction and random path sampling for a batch of texts.

A word boundary falls between two bytes that are never adjacent in any piece, such as a letter followed
by a space or comma, so the lattice is built once per distinct word. Words are further split into segments
at positions that no piece spans. Segments are independent, so NumPy can vectorize across the whole batch.
"""

from itertools import pairwise

import numpy as np
import pyarrow.compute as pc

from farelane.llm.core.arrays import lengths_to_offsets, concat_ranges, run_offsets
from farelane.llm.core.batches import binary_array, flatten_bytes
from farelane.llm.pieces.vocabulary import Vocabulary

NO_EDGE = -1
SEGMENT_END = -1

_SPACE = ord(" ")
_DRAW_RANGE = 2**32


class Lattice:
    """A segmentation lattice whose nodes are byte positions in the distinct words and whose edges are pieces.

    Each node has ``degree[node]`` outgoing edges, stored contiguously from ``first_edge[node]``, longest
    first. ``log_step`` is the log-probability of an edge conditional on reaching its ``source``. A path's
    probability is proportional to the product of its piece probabilities raised to the power ``alpha``.
    """

    def __init__(self, vocabulary: Vocabulary, texts: list[bytes], alpha: float):
        self.text_offsets = lengths_to_offsets([len(text) for text in texts])
        text_bytes = np.frombuffer(b"".join(texts), np.uint8)
        word_offsets = _word_offsets(vocabulary, text_bytes, self.text_offsets)
        words = pc.dictionary_encode(binary_array(text_bytes, word_offsets))
        word_bytes, node_offsets = flatten_bytes(words.dictionary)

        matches = _find_pieces(vocabulary, word_bytes, node_offsets)
        segment_offsets = _segment_offsets(matches, len(word_bytes))
        distances = _distance_to_segment_end(segment_offsets)
        nodes = np.argsort(
            distances.astype(np.min_scalar_type(distances.max(initial=0))),
            kind="stable",
        )
        edge_offsets = self._lay_out_edges(matches, nodes, distances)
        self._weigh_edges(
            alpha * vocabulary.log_probabilities[self.piece],
            nodes,
            edge_offsets,
            distances[nodes],
        )

        first_segments = np.searchsorted(segment_offsets, node_offsets)
        word_ids = words.indices.to_numpy()
        segment_counts = np.diff(first_segments)[word_ids]
        self._start_nodes = segment_offsets[
            concat_ranges(first_segments[word_ids], segment_counts)
        ]
        self._start_positions = self._start_nodes + np.repeat(
            word_offsets[:-1] - node_offsets[word_ids], segment_counts
        )

    def dive(self, noise: np.ndarray) -> np.ndarray:
        """Sample one path per text from 32 random bits per byte. Return the edge taken at each byte, or ``NO_EDGE``."""
        sampled_edges = np.full(len(noise), NO_EDGE, np.int32)
        nodes = self._start_nodes
        positions = self._start_positions
        while len(nodes):
            edges = self.first_edge.take(nodes)
            draws = noise[positions]
            to_advance = np.flatnonzero(draws > self._last_draw[edges])
            while len(to_advance):
                edges[to_advance] = next_edges = edges[to_advance] + 1
                to_advance = to_advance[draws[to_advance] > self._last_draw[next_edges]]
            sampled_edges[positions] = edges
            targets = self.target[edges]
            active = np.flatnonzero(targets != SEGMENT_END)
            positions = (positions + targets - nodes)[active]
            nodes = targets[active]
        return sampled_edges

    def _lay_out_edges(
        self,
        matches: list[tuple[int, np.ndarray, np.ndarray]],
        nodes: np.ndarray,
        distances: np.ndarray,
    ) -> np.ndarray:
        """Store the edges in the order of ``nodes`` and return their offsets."""
        self.degree = np.bincount(
            np.concatenate([starts for _, starts, _ in matches]), minlength=len(nodes)
        )
        edge_offsets = lengths_to_offsets(self.degree[nodes])
        self.first_edge = np.empty(len(nodes), np.int64)
        self.first_edge[nodes] = edge_offsets[1:]
        self.source = np.repeat(nodes.astype(np.int32), self.degree[nodes])
        self.piece, self.target = np.empty((2, edge_offsets[-1]), np.int32)
        for length, starts, piece_ids in matches:
            self.first_edge[starts] = edges = self.first_edge[starts] - 1
            self.piece[edges] = piece_ids
            self.target[edges] = np.where(
                distances[starts] > length, starts + length, SEGMENT_END
            )
        return edge_offsets

    def _weigh_edges(
        self,
        log_weights: np.ndarray,
        nodes: np.ndarray,
        edge_offsets: np.ndarray,
        distances: np.ndarray,
    ) -> None:
        """Compute edge log-probabilities and sampling thresholds with a backward pass from each segment's end."""
        backward_scores = np.zeros(len(nodes) + 1)
        for start, stop in pairwise(run_offsets(distances).tolist()):
            edges = slice(edge_offsets[start], edge_offsets[stop])
            log_weights[edges] += backward_scores.take(self.target[edges])
            backward_scores[nodes[start:stop]] = np.logaddexp.reduceat(
                log_weights[edges], edge_offsets[start:stop] - edges.start
            )
        self.log_step = np.minimum(log_weights - backward_scores.take(self.source), 0)

        # Integer sums are exact, so a text's samples do not depend on the other texts in the batch.
        cumulative_weights = lengths_to_offsets(
            (np.exp(self.log_step) * _DRAW_RANGE).astype(np.int64)
        )
        node_cdf = cumulative_weights[1:] - np.repeat(
            cumulative_weights[edge_offsets[:-1]], np.diff(edge_offsets)
        )
        self._last_draw = np.minimum(node_cdf, _DRAW_RANGE - 1).astype(np.uint32)
        self._last_draw[edge_offsets[1:] - 1] = _DRAW_RANGE - 1


def _word_offsets(
    vocabulary: Vocabulary, text_bytes: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_boundary[1:-1] = vocabulary.never_adjacent.take(
        text_bytes[:-1].astype(np.uint16) << 8 | text_bytes[1:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _distance_to_segment_end(offsets: np.ndarray) -> np.ndarray:
    """Return the distance from each position to the end of its segment."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def _find_pieces(
    vocabulary: Vocabulary, word_bytes: np.ndarray, offsets: np.ndarray
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Return piece matches as (length, starts, ids), shortest first, using byte fallback where no piece starts."""
    matches = [
        (length, *match)
        for length, match in enumerate(
            vocabulary.trie.matches(word_bytes, _distance_to_segment_end(offsets)), 1
        )
    ]
    needs_fallback = np.ones(len(word_bytes), bool)
    for _, starts, _ in matches:
        needs_fallback[starts] = False
    return [
        (
            1,
            np.flatnonzero(needs_fallback),
            vocabulary.byte_ids[word_bytes[needs_fallback]],
        ),
        *matches,
    ]


def _segment_offsets(
    matches: list[tuple[int, np.ndarray, np.ndarray]], size: int
) -> np.ndarray:
    """Return the segment boundaries, which are the positions that no piece spans."""
    match_ends = np.zeros(size + 1, np.int64)
    for length, starts, _ in matches:
        match_ends[1:][starts] = starts + length
    return np.flatnonzero(np.maximum.accumulate(match_ends) <= np.arange(size + 1))
