"""Token ids of a byte-level BPE vocabulary stored as a ``tokenizers`` JSON file.

The vocabulary is loaded into ``tiktoken``, which encodes several times faster and gives the
same ids for such files; tests compare both libraries. Words repeat, so the ids of each are kept:
the vocabulary's split pattern always parts a text before a single space between two other
characters, and what lies between two such places has the same ids wherever it stands.
"""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken

#: The split pattern of byte-level BPE vocabularies of this kind.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_char() -> dict[str, int]:
    """In such files printable bytes stand for themselves, the others for characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def load(path: str) -> tiktoken.Encoding:
    with open(path, encoding="utf-8") as file:
        told = json.load(file)
    special = {t["content"]: t["id"] for t in told["added_tokens"]}
    back = _byte_of_char()
    ranks = {bytes(back[c] for c in word): i for word, i in told["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Encodes whole texts to ids; keeps the ids of at most ``most_words`` words between calls."""

    borders = re.compile(r"(?<=\S) (?=\S)")

    def __init__(self, path: str, most_words: int = 300_000):
        self.encoding = load(path)
        self.special = set(self.encoding.special_tokens_set)
        self.most_words = most_words
        self.known: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special=self.special), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as little-endian 32-bit numbers."""
        first, *words = self.borders.split(text)
        new = set(words).difference(self.known)
        if new:
            if len(self.known) + len(new) > self.most_words:
                self.known, new = {}, set(words)
            self.known.update((w, self._encode(" " + w)) for w in new)
        return self._encode(first) + b"".join(map(self.known.__getitem__, words))
