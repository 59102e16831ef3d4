"""Packing documents into training sequences by the sum-of-squares rule.

Documents arrive one after the other. Whole windows are cut off a long one; what is left goes to
the fill level where it makes the sum of the squared counts of partially filled windows smallest.
Keeping those counts even keeps a partner ready for every size. The counts stand in one array by
level, so a placement costs the window length, whatever the number of documents.

Each partition packs on its own, so nothing is shuffled. At its end, and whenever very many
windows are open, the open windows are joined and cut at the window length, which leaves at
most one partly filled sequence for each partition. Read the documents from stored files: then
a task that is repeated after the loss of an executor sees the same rows and numbers its
sequences alike.

Defined cases: a null text counts as empty and still brings its end token; repeated rows are
packed as often as they occur.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from quire.llm.byte_bpe import Encoder

WINDOW = 1024
MOST_OPEN = 8192
PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Packer:
    """Places documents into windows and reports finished windows as lists of pieces."""

    def __init__(self, window: int = WINDOW, most_open: int = MOST_OPEN):
        self.window, self.most_open, self.n_open = window, most_open, 0
        self.open: list[list[list[tuple]]] = [[] for _ in range(window + 1)]
        # Windows at each level as the start of a move (empty levels can't be) and as its end.
        self.source = np.full(window + 1, -np.inf)
        self.source[0] = 0.5  # a new window is always there
        self.target = np.zeros(window + 1)
        self.target[window] = -0.5  # a full window leaves the counts

    def _count(self, level: int) -> None:
        n = len(self.open[level])
        self.source[level], self.target[level] = n or -np.inf, n

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[list[tuple]]:
        """Pieces are (doc_id, start, ids, tokens of the document)."""
        n, whole = len(ids), len(ids) // self.window * self.window
        for start in range(0, whole, self.window):
            yield [(doc_id, start, ids[start : start + self.window], n)]
        size = n - whole
        if size:
            piece = (doc_id, whole, ids[whole:].copy(), n)
            # The squares' sum changes by twice (target - source) and a constant.
            level = int(np.argmin(self.target[size:] - self.source[: self.window + 1 - size]))
            pieces = self.open[level].pop() if level else []
            pieces.append(piece)
            if level:
                self._count(level)
            else:
                self.n_open += 1
            if level + size == self.window:
                self.n_open -= 1
                yield pieces
            else:
                self.open[level + size].append(pieces)
                self._count(level + size)
            if self.n_open > self.most_open:
                yield from self.close(last=False)

    def close(self, last: bool = True) -> Iterator[list[tuple]]:
        """Joins the open windows, fullest first, and cuts them at the window length."""
        waiting, room = [], self.window
        for level in range(self.window - 1, 0, -1):
            for pieces in self.open[level]:
                for doc_id, start, ids, n in pieces:
                    while len(ids) >= room:
                        waiting.append((doc_id, start, ids[:room], n))
                        yield waiting
                        start, ids, waiting, room = start + room, ids[room:], [], self.window
                    if len(ids):
                        waiting.append((doc_id, start, ids, n))
                        room -= len(ids)
            self.open[level] = []
            self._count(level)
        self.n_open = 0
        if waiting and last:
            yield waiting
        elif waiting:
            self.open[self.window - room].append(waiting)
            self._count(self.window - room)
            self.n_open = 1


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = 0) -> DataFrame:
    """A row for each piece of a document in a sequence.

    ``start`` counts the document's ids before the piece, ``offset`` those before it in its
    sequence, ``ids_crc32`` is a checksum of its ids as little-endian 32-bit numbers. ``tokenizer``
    is the path of a byte-level BPE file, the same on every executor.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = Encoder(tokenizer), Packer(window)
        end = np.array([end_id], "<u4").tobytes()
        first = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        done = 0

        def finish(windows: Iterator[list[tuple]]) -> None:
            nonlocal done
            for pieces in windows:
                offset = 0
                for doc_id, start, ids, n in pieces:
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids), n, first + done, offset))
                    offset += len(ids)
                done += 1

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                finish(packer.add(doc_id, np.frombuffer(encoder.encode(text.as_py() or "") + end, "<u4")))
                if len(rows) >= 10_000:
                    yield _pieces(rows)
                    rows.clear()
        finish(packer.close())
        if rows:
            yield _pieces(rows)

    return docs.select("doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    names = [f.split()[0] for f in PIECE_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names)
