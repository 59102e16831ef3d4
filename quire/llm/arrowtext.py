"""Whole-column text scanning for Arrow batches: words, lines and character counts.

Texts are read where Arrow keeps them, as one UTF-8 buffer with offsets, and scanned with
NumPy over all documents of a block at once. No text is cut: a block always holds whole
documents, and at least one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
SEGMENT_BYTES = 1 << 18

# An odd multiplier and its inverse modulo 2**64.
_RATIO = 0x9E3779B97F4A7C15
_INVERSE = pow(_RATIO, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def byte_table(members: bytes) -> np.ndarray:
    """A 256-entry table that is True for the given bytes."""
    table = np.zeros(256, bool)
    table[np.frombuffer(members, np.uint8)] = True
    return table


#: Word bytes are everything but the space and the control characters tab to carriage return.
WORD = ~byte_table(b" \t\n\v\f\r")
SYMBOL = byte_table(b"#*$%&|<>")
NOT_NEWLINE = ~byte_table(b"\n")
#: Letters and digits; every non-ASCII byte counts as part of a letter.
ALPHANUMERIC = byte_table(bytes(b for b in range(256) if b >= 128 or chr(b).isalnum()))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SAME = np.arange(256, dtype=np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambler of 64-bit values, so that nearby inputs give unrelated outputs."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SEGMENT_BYTES), base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if len(known) <= 4 * SEGMENT_BYTES:
            _powers[base] = known
    return known[:n]


@dataclass
class Spans:
    """Runs of member bytes in document order: byte range, 64-bit content hash, document row."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    doc: np.ndarray


@dataclass
class Texts:
    """The UTF-8 bytes of several documents, one after the other; ``offsets`` has one more entry."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @classmethod
    def of(cls, texts: list[bytes]) -> Texts:
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        return cls(np.frombuffer(b"".join(texts), np.uint8), np.concatenate(([0], np.cumsum(sizes))))

    def count(self, table: np.ndarray) -> np.ndarray:
        """Bytes of each document that the table marks."""
        marked = np.concatenate(([0], np.cumsum(table[self.data], dtype=np.int64)))
        return marked[self.offsets[1:]] - marked[self.offsets[:-1]]

    def spans(self, member: np.ndarray = WORD, fold: np.ndarray = SAME) -> Spans:
        """Maximal runs of member bytes within a document, hashed after folding each byte."""
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = member[self.data]
        change = inside[1:] != inside[:-1]
        cuts = self.offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(self.data))]
        joined = np.unique(cuts[inside[cuts] & inside[cuts + 1]])
        edges = np.flatnonzero(change)
        start, end = edges[::2], edges[1::2]
        if len(joined):  # a run that goes on into the next document ends at the border
            start = np.sort(np.concatenate((start, joined)))
            end = np.sort(np.concatenate((end, joined)))
        doc = np.searchsorted(self.offsets, start, side="right") - 1
        return Spans(start, end, self._hash(start, end, fold), doc)

    def _hash(self, start: np.ndarray, end: np.ndarray, fold: np.ndarray) -> np.ndarray:
        out = np.empty(len(start), np.uint64)
        first = 0
        while first < len(start):
            base = start[first]
            last = max(first + 1, int(np.searchsorted(end, base + SEGMENT_BYTES, side="right")))
            piece = fold[self.data[base : end[last - 1]]].astype(np.uint64)
            piece += np.uint64(1)
            piece *= _power(_RATIO, len(piece))
            total = np.concatenate((np.zeros(1, np.uint64), np.add.accumulate(piece)))
            a, b = start[first:last] - base, end[first:last] - base
            back = _power(_INVERSE, len(piece))
            out[first:last] = (total[b] - total[a]) * back[a]
            first = last
        return mix(out)


def windows(spans: Spans, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and hash of each run of n words within one document."""
    count = len(spans.hash) - n + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    code = np.zeros(count, np.uint64)
    for i in range(n):
        code = code * np.uint64(_RATIO) + spans.hash[i : i + count]
    whole = np.flatnonzero(spans.doc[:count] == spans.doc[n - 1 :])
    return whole, mix(code[whole])


def blocks(batch: pa.RecordBatch, column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Slices of a batch with about ``limit`` bytes of text each; a null text has no bytes."""
    texts = batch.column(column)
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1)
        own = ends[first : last + 1]
        yield batch.slice(first, last - first), Texts(raw[own[0] : own[-1]], own - own[0])
        first = last


def with_columns(batch: pa.RecordBatch, keep: list[str], new: dict[str, pa.Array]) -> pa.RecordBatch:
    """The kept columns of a batch followed by new ones."""
    return pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + list(new.values()), keep + list(new))
