"""Words of many texts as numbers, so that they can be counted in arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text that a task turns into numbers at a time.
SLICE_BYTES = 16 << 20


def byte_table(blanks: bytes, breaks: bytes = b"") -> bytes:
    """Table for ``bytes.translate``: A-Z to lower case, ``blanks`` to spaces, ``breaks`` to line feeds."""
    table = bytearray(range(256))
    table[65:91] = range(97, 123)
    for chars, becomes in ((blanks, 0x20), (breaks, 0x0A)):
        for c in chars:
            table[c] = becomes
    return bytes(table)


def text_slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Batches with a binary column text, cut into parts of about ``size`` bytes of text."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
        bounds = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(ends)]
        for a, b in zip(bounds, bounds[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def word_ids(texts: list[bytes], table: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Different words (binary), the number of each word in order, and the line it stands in.

    Texts are translated by ``table`` first, which must leave no blanks but
    spaces and line feeds.  Each text starts a new line.
    """
    joined = b"\n".join([t.translate(table) for t in texts])
    data = np.frombuffer(joined, np.uint8)
    feeds = np.flatnonzero(data == 0x0A)
    letter = (data != 0x0A) & (data != 0x20)
    edges = np.flatnonzero(np.diff(letter, prepend=False, append=False))
    starts = edges[::2]
    offsets = np.concatenate(([0], np.cumsum(edges[1::2] - starts))).astype(np.int32)
    # words lie side by side in one buffer; as Python objects they would take many times the text
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[letter])]).dictionary_encode()
    return words.dictionary, words.indices.to_numpy().astype(np.int64), np.searchsorted(feeds, starts)
