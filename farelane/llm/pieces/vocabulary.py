"""Array-backed SentencePiece vocabulary with piece bytes, log-probabilities and a lookup trie."""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from farelane.llm.core.arrays import lengths_to_offsets
from farelane.llm.core.batches import binary_array, flatten_bytes, decode_strings

SPACE_MARK = "▁"

_ALPHABET_SIZE = 256


class PieceTrie:
    """A double-array trie. A state's child for a given byte is stored in slot ``base[state] + byte``."""

    def __init__(self, ids: Mapping[bytes, int]):
        transitions = defaultdict(set)
        for surface in ids:
            for prefix_length, byte in enumerate(surface):
                transitions[surface[:prefix_length]].add(byte)
        slot_count = 2 * _ALPHABET_SIZE + sum(
            max(next_bytes) - min(next_bytes) + 1 for next_bytes in transitions.values()
        )
        self._base, self._parent, self._piece = (
            np.full(slot_count, fill_value) for fill_value in (0, -1, -1)
        )
        slots, next_free_slot = {b"": 0}, _ALPHABET_SIZE
        for prefix, next_bytes in sorted(transitions.items()):
            self._base[slots[prefix]] = base = next_free_slot - min(next_bytes)
            next_free_slot = base + max(next_bytes) + 1
            for byte in next_bytes:
                slots[prefix + bytes([byte])] = base + byte
                self._parent[base + byte] = slots[prefix]
        self._piece[[slots[surface] for surface in ids]] = list(ids.values())

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (start positions, piece ids) for matches of length 1, 2, ..., up to ``max_lengths`` at each position."""
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        length = 0
        while len(starts):
            slots = self._base[states] + data[length:][starts]
            matched = np.flatnonzero(self._parent[slots] == states)
            starts = starts[matched]
            states = slots[matched]
            length = length + 1
            piece_ids = self._piece[states]
            terminal = np.flatnonzero(piece_ids >= 0)
            yield starts[terminal], piece_ids[terminal]
            active = np.flatnonzero(max_lengths[starts] > length)
            starts, states = starts[active], states[active]


class Vocabulary:
    """A SentencePiece vocabulary. Requires byte fallback so that every text can be segmented."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        self.byte_ids = np.array(
            [
                self._model.piece_to_id(f"<0x{byte:02X}>")
                for byte in range(_ALPHABET_SIZE)
            ]
        )
        if not all(map(self._model.is_byte, self.byte_ids.tolist())):
            raise ValueError("The SentencePiece model needs byte fallback")
        surfaces = [self._surface(piece_id) for piece_id in range(len(self._model))]
        special_checks = (
            self._model.is_byte,
            self._model.is_control,
            self._model.is_unknown,
            self._model.is_unused,
        )
        ordinary_ids = [
            piece_id
            for piece_id in range(len(surfaces))
            if not any(check(piece_id) for check in special_checks)
        ]
        self.trie = PieceTrie(
            {surfaces[piece_id]: piece_id for piece_id in ordinary_ids}
        )
        self.never_adjacent = np.ones(_ALPHABET_SIZE**2, bool)
        self.never_adjacent[
            [
                a * _ALPHABET_SIZE + b
                for piece_id in ordinary_ids
                for a, b in pairwise(surfaces[piece_id])
            ]
        ] = False
        self.sizes = np.array([len(surface) for surface in surfaces])
        self.log_probabilities = self._log_probabilities(ordinary_ids)
        self._surfaces = pa.array(surfaces, pa.binary())
        self._ordinary = set(ordinary_ids)
        self._prefix = self.normalize("a").decode().removesuffix("a")

    def normalize(self, text: str) -> bytes:
        """Return the normalized ``text`` as UTF-8 bytes, replacing the model's whitespace markers with spaces."""
        return self._model.normalize(text).replace(SPACE_MARK, " ").encode()

    def decode(self, sequences: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Null lists stay null; null or out-of-range ids map to the unknown token."""
        ids = sequences.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self.sizes)), ids, self._model.unk_id()
        )
        text_bytes, piece_offsets = flatten_bytes(self._surfaces.take(valid_ids))
        text_offsets = piece_offsets[
            lengths_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
        ]
        first_piece_indices = (
            np.searchsorted(piece_offsets, text_offsets[:-1], "right") - 1
        )
        texts = [
            (
                text.removeprefix(self._prefix)
                if text and valid_ids[first_index] in self._ordinary
                else text
            )
            for text, first_index in zip(
                decode_strings(binary_array(text_bytes, text_offsets)),
                first_piece_indices,
                strict=True,
            )
        ]
        return pa.array(
            texts, pa.string(), mask=sequences.is_null().to_numpy(zero_copy_only=False)
        )

    def _surface(self, piece_id: int) -> bytes:
        if self._model.is_byte(piece_id):
            return bytes.fromhex(self._model.id_to_piece(piece_id)[3:-1])
        if self._model.is_control(piece_id) or self._model.is_unknown(piece_id):
            return self._model.decode([piece_id]).encode()
        return self._model.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode()

    def _log_probabilities(self, ordinary_ids: list[int]) -> np.ndarray:
        """Return piece log-probabilities: unigram scores, or Zipf's law estimates for BPE, which stores integer ranks."""
        scores = np.array(
            [self._model.get_score(piece_id) for piece_id in ordinary_ids]
        )
        if np.array_equal(scores, np.round(scores)):
            weights = 1 / np.arange(1, len(ordinary_ids) + 1)
            scores = np.log(weights / weights.sum())
        log_probabilities = np.full(len(self.sizes), scores.min())
        log_probabilities[ordinary_ids] = scores
        return log_probabilities


@lru_cache(maxsize=1)
def load_vocabulary(model: bytes) -> Vocabulary:
    """Load the vocabulary from a serialized model. Each worker caches it across tasks."""
    return Vocabulary(model)
