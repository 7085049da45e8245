"""The ``.s8b`` shard file format. All integers are little-endian, and all except the escapes are 64-bit.

magic            the eight bytes ``S8BIDS01``
header           document count, non-null document id count, block count, bytes per escape
document ids     the non-null ids; documents with a null id come last
token offsets    index of each document's first token, plus the end offset
word offsets     index of each block's first word, plus the end offset
escape offsets   index of each block's first escape, plus the end offset
words            the Simple-8b words
escapes          token ids too large to be packed into the words
"""

import re
import uuid

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from farelane.llm.core.arrays import lengths_to_offsets
from farelane.llm.token_files import simple8b

MAGIC = b"S8BIDS01"


def write_shard(
    uri: str, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
) -> None:
    """Write to a temporary file and then rename it, so that a failed or retried task leaves no partial shard."""
    packed = simple8b.encode(token_ids)
    non_null_ids = doc_ids.drop_null().to_numpy()
    escapes = packed.escapes.astype(
        "<u2" if packed.escapes.max(initial=0) < 2**16 else "<u4"
    )
    header = [
        len(doc_ids),
        len(non_null_ids),
        len(packed.word_offsets) - 1,
        escapes.itemsize,
    ]
    index = np.concatenate(
        [
            header,
            non_null_ids,
            lengths_to_offsets(lengths),
            packed.word_offsets,
            packed.escape_offsets,
        ]
    )

    file_system, path = _resolve_filesystem(uri)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path) as stream:
        for section in (
            MAGIC,
            index.astype("<i8"),
            packed.words.astype("<u8", copy=False),
            escapes,
        ):
            stream.write(section)
    file_system.move(temp_path, path)


def open_shard(uri: str) -> pa.NativeFile:
    """Open a shard for :class:`ShardReader`."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


class ShardReader:
    """Loads the index of an open shard and reads blocks on demand."""

    def __init__(self, file: pa.NativeFile):
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError("This is not a shard of token ids")
        self._file = file
        n_docs, n_doc_ids, n_blocks, self._escape_bytes = self._next_numbers(4).tolist()
        self.doc_ids = pa.concat_arrays(
            [
                pa.array(self._next_numbers(n_doc_ids)),
                pa.nulls(n_docs - n_doc_ids, "int64"),
            ]
        )
        self.token_offsets = self._next_numbers(n_docs + 1)
        self._word_offsets, self._escape_offsets = self._next_numbers(
            n_blocks + 1
        ), self._next_numbers(n_blocks + 1)
        self._words_at = file.tell()
        self._escapes_at = self._words_at + 8 * self._word_offsets[-1]
        if (
            file.size()
            != self._escapes_at + self._escape_bytes * self._escape_offsets[-1]
        ):
            raise ValueError("The shard's size does not match its index")

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)`` of this shard."""
        block_range = [start // simple8b.BLOCK_IDS, -(-stop // simple8b.BLOCK_IDS)]
        words = self._section(self._words_at, 8, *self._word_offsets[block_range])
        escapes = self._section(
            self._escapes_at, self._escape_bytes, *self._escape_offsets[block_range]
        )
        return simple8b.decode(words, escapes)[start % simple8b.BLOCK_IDS :][
            : stop - start
        ]

    def _next_numbers(self, count: int) -> np.ndarray:
        return np.frombuffer(self._file.read(8 * count), "<i8", count)

    def _section(
        self, base_offset: int, width: int, start: int, stop: int
    ) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(width * (stop - start), base_offset + width * start),
            f"<u{width}",
        )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for ``uri``, mapping Hadoop's s3a and s3n schemes to s3."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
