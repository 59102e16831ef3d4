"""Token counts of whole texts, with huge documents encoded in overlapping chunks.

A huge document is encoded chunk by chunk. Neighbouring chunks overlap, and their token offsets
tell where both encodings have a token that begins right after white space. The vocabulary's
tokens never reach across white space, so what stands before and after such a place is encoded
alike in any chunk; there the chunks are spliced. Where an overlap has no such place it is
widened, in the end to the whole text.

For the same reason the words of ordinary documents, between white space, can be counted each on
its own, and words seen before needn't be encoded again.

Defined cases: a null text counts as empty; an empty text has no tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

CHUNK, OVERLAP = 65_536, 256
MOST_WORDS = 500_000
SPACE = " \n\t\r"
_ONE_SPACE = str.maketrans(dict.fromkeys(SPACE, " "))


class Counter:
    """Counts tokens as the library does for a vocabulary that drops white space."""

    def __init__(self, path: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk, overlap
        self.known: dict[str, int] = {"": 0}

    def count(self, text: str) -> int:
        return self.count_huge(text) if len(text) > self.chunk else self.count_words(text)

    def count_words(self, text: str) -> int:
        words = text.translate(_ONE_SPACE).split(" ") if not text.isascii() else text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        new = set(words).difference(self.known)
        if new:
            if len(self.known) + len(new) > MOST_WORDS:
                self.known = {"": 0}
                new = set(words) - {""}
            own = list(new)
            begins = np.cumsum([0, *(len(w) + 1 for w in own)])
            tokens = self.starts(" ".join(own), 0, int(begins[-1]))
            counts = np.bincount(np.searchsorted(begins, tokens, side="right") - 1, minlength=len(own))
            self.known.update(zip(own, counts.tolist(), strict=False))
        return sum(map(self.known.__getitem__, words))

    def starts(self, text: str, begin: int, end: int) -> np.ndarray:
        """Where the tokens of text[begin:end] begin in the text."""
        own = self.tokenizer.encode(text[begin:end], add_special_tokens=False)
        return np.fromiter((a for a, _ in own.offsets), np.int64, len(own)) + begin

    def count_huge(self, text: str) -> int:
        total, cut, begin, end = 0, 0, 0, min(self.chunk, len(text))
        own = self.starts(text, begin, end)
        while end < len(text):
            overlap = self.overlap
            while (after := end - overlap) > cut:
                next_end = min(after + max(self.chunk, 2 * overlap), len(text))
                other = self.starts(text, after, next_end)
                place = self.common_start(text, own, other, after, end)
                if place is not None:
                    total += int(((own >= cut) & (own < place)).sum())
                    cut, begin, end, own = place, after, next_end, other
                    break
                overlap *= 2
            else:  # no place in the whole chunk: a longer one
                end = min(begin + 2 * (end - begin), len(text))
                own = self.starts(text, begin, end)
        return total + int((own >= cut).sum())

    @staticmethod
    def common_start(text: str, own: np.ndarray, other: np.ndarray, after: int, end: int) -> int | None:
        """The first place within both chunks where both have a token right after white space."""
        both = np.intersect1d(own[(own > after) & (own < end)], other[other < end])
        return next((int(p) for p in both if text[p - 1] in SPACE), None)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit of every document.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file, the same on every executor, whose
    vocabulary splits at white space and drops it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        counter = Counter(tokenizer)
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column("text")]
            tokens = np.fromiter(map(counter.count, texts), np.int64, len(texts))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
                "n_tokens": pa.array(tokens), "over_limit": pa.array(tokens > limit),
            })

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
