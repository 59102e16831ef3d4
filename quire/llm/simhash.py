"""SimHash near-duplicates, found by meeting in the middle.

A document's fingerprint has one bit for each of 64 votes of its word shingles. Two fingerprints
that differ in at most ``bits`` bits have a value between them that differs from either in at
most half as many. So each distinct fingerprint emits all its variants within that half radius,
the variants are shuffled, and fingerprints meet under equal variants.

The full ball of radius 2 has 2,081 variants of a 64-bit value. Three views, each without
one third of the bits, need 132 in all: one of the thirds holds at least a third of the
differing bits, and in the view without it two close fingerprints differ in so few bits that a
radius of 1 is half. Fingerprints that meet in a view are compared in full.

Groups are never expanded into all their pairs: where many near copies meet under one variant,
the search in the middle goes on over the bits that the view leaves out, and each full meeting
point links its members to the smallest one.

Defined cases: a null text counts as empty; a text without words has fingerprint zero and is
linked like any other; ``component_id`` is the smallest doc_id reachable, null if none has one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.arrowtext import LOWER, blocks, with_columns
from quire.llm.components import connected_components
from quire.llm.staging import staged
from quire.llm.xxh64 import hash_ranges

SEED = 42
FEW = 32
#: Meeting points held at once for a crowded variant.
SLICE = 1 << 22


def fingerprint_texts(texts: list[str | None], words: int) -> np.ndarray:
    """Bit i is set if it is set in more than half of the XXH64 hashes of a text's shingles."""
    own = [(t or "").encode().translate(LOWER.tobytes()).split() for t in texts]
    n_words = np.fromiter(map(len, own), np.int64, len(own))
    flat = [w for words_of_one in own for w in words_of_one]
    joined = b" ".join(flat)
    sizes = np.fromiter(map(len, flat), np.int64, len(flat)) + 1
    starts = np.cumsum(sizes) - sizes
    ends = starts + sizes - 1
    # A text has a shingle for each word but the last few, and one at least if it has words.
    n_shingles = np.where(n_words > 0, np.maximum(1, n_words - words + 1), 0)
    doc = np.repeat(np.arange(len(own)), n_shingles)
    begins = np.cumsum(n_shingles) - n_shingles
    first = (np.cumsum(n_words) - n_words)[doc] + np.arange(len(doc)) - begins[doc]
    last = first + np.minimum(words, n_words)[doc] - 1
    codes = hash_ranges(joined, starts[first], ends[last], SEED)
    # Votes are added as bytes, eight to a word, over at most 255 shingles at a time.
    votes = np.unpackbits(codes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").view(np.uint64)
    out = np.zeros(len(own), np.uint64)
    for i in np.flatnonzero(n_shingles):
        rows = votes[begins[i] : begins[i] + n_shingles[i]]
        parts = np.add.reduceat(rows, np.arange(0, len(rows), 255), axis=0).view(np.uint8)
        out[i] = np.packbits(2 * parts.sum(axis=0, dtype=np.int64) > len(rows), bitorder="little").view("<u8")[0]
    return out


def fingerprints(docs: DataFrame, keep: list[str], words: int = 4) -> DataFrame:
    """The kept columns with ``code``, the fingerprint as a signed 64-bit number."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _ in blocks(batch):
                codes = fingerprint_texts(part.column("text").to_pylist(), words)
                yield with_columns(part, keep, {"code": pa.array(codes.view(np.int64))})

    source = docs.select(*keep, "text")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name in keep]
    return source.mapInArrow(scan, ", ".join([*fields, "code long"]))


# --- Meeting in the middle ------------------------------------------------------------


def _views(bits: int) -> list[tuple[int, list[int]]]:
    """(mask of the bits left out, variants' flips) of each view, for a distance of at most ``bits``."""
    if bits not in (0, 2, 4):
        raise ValueError("bits must be 0, 2 or 4, so that half of it is whole")
    thirds = [range(0, 21), range(21, 42), range(42, 64)]
    near = bits - -(-bits // 3)  # the most bits that still differ in the best view
    out = []
    for left_out in thirds:
        flips = [0, *(1 << i for i in range(64) if i not in left_out)] if near else [0]
        out.append((sum(1 << i for i in left_out), flips))
    return out


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def close_pairs(codes: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) between distinct ``code`` values that join all pairs within ``bits`` bits.

    Each link is within the distance; pairs of a large group may be joined through others.
    """
    views = _views(bits)
    steps = F.array(*[F.struct(F.lit(v).cast("byte").alias("view"), F.lit(_signed(~mask & (1 << 64) - 1)).alias("kept"), F.lit(_signed(flip)).alias("flip"))
                      for v, (mask, flips) in enumerate(views) for flip in flips])
    # Few bytes become many rows here, so they are spread over all tasks first.
    spread = codes.select("code").repartition(int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    variants = (spread.select("code", F.explode(steps).alias("s"))
                .select("s.view", F.col("code").bitwiseAND(F.col("s.kept")).bitwiseXOR(F.col("s.flip")).alias("variant"), "code"))
    masks = np.array([m for m, _ in views], np.uint64)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.uint64)  # rows of the last variant seen, which may go on
        for batch in batches:
            new = np.stack([batch.column(c).to_numpy().astype(np.int64).view(np.uint64) for c in ("view", "variant", "code")])
            rows = np.concatenate((held, new), axis=1)
            if not rows.shape[1]:
                continue
            edge = int(np.flatnonzero((rows[:2] != rows[:2, -1:]).any(axis=0))[-1:].sum()) + 1 if (rows[:2] != rows[:2, -1:]).any() else 0
            yield from _links(rows[:, :edge], masks, bits)
            held = rows[:, edge:]
        yield from _links(held, masks, bits)

    dealt = variants.repartition("view", "variant").sortWithinPartitions("view", "variant")
    return dealt.mapInArrow(meet, "a long, b long").distinct()


def _links(rows: np.ndarray, masks: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal (view, variant)."""
    if rows.shape[1] < 2:
        return
    begins = np.flatnonzero(np.concatenate(([True], (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))))
    sizes = np.diff(np.append(begins, rows.shape[1]))
    code, found = rows[2], []
    few = np.repeat(np.where(sizes <= FEW, begins + sizes, 0), sizes)  # end of each row's run
    at = np.arange(len(code))
    for step in range(1, FEW):
        at = at[at + step < few[at]]
        if not len(at):
            break
        a, b = code[at], code[at + step]
        near = np.bitwise_count(a ^ b) <= bits
        found.append((a[near], b[near]))
    for i in np.flatnonzero(sizes > FEW):
        own = slice(begins[i], begins[i] + sizes[i])
        found += _crowded(code[own], rows[1, begins[i]], masks[int(rows[0, begins[i]])], bits)
    if found:
        a, b = (np.concatenate([f[k] for f in found]) for k in (0, 1))
        both = _distinct(np.maximum(a, b), np.minimum(a, b))
        yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in both], ["a", "b"])


def _crowded(code: np.ndarray, variant: np.uint64, mask: np.uint64, bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links of many codes under one variant, through full meeting points.

    A code that differs from the variant in e bits of the view spends the rest of the half
    radius on the bits left out. Codes with one meeting point are within ``bits`` of each other.
    """
    half = bits // 2
    spent = np.bitwise_count((code ^ variant) & ~mask)
    ones = [np.uint64(1 << i) for i in range(64) if int(mask) >> i & 1]
    flips = {0: [np.uint64(0)], 1: [np.uint64(0), *ones]}
    flips[2] = flips[1] + [a | b for i, a in enumerate(ones) for b in ones[:i]]
    slices = np.uint64(max(1, len(code) * len(flips[half]) // SLICE))
    out = []
    for s in range(int(slices)):
        points, owners = [], []
        for e in range(half + 1):
            own = code[spent == e]
            for flip in flips[half - e]:
                point = (own & mask) ^ flip
                mine = point % slices == s
                points.append(point[mine])
                owners.append(own[mine])
        point, owner = np.concatenate(points), np.concatenate(owners)
        order = np.lexsort((owner, point))
        point, owner = point[order], owner[order]
        if not len(point):
            continue
        begins = np.flatnonzero(np.concatenate(([True], point[1:] != point[:-1])))
        root = np.repeat(owner[begins], np.diff(np.append(begins, len(point))))
        linked = root != owner
        out.append(_distinct(owner[linked], root[linked]))
    return out


def _distinct(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return a[new], b[new]


def near_duplicates(docs: DataFrame, keep: list[str], words: int = 4, bits: int = 4) -> DataFrame:
    """The kept columns of every document with ``code`` and ``root``, one value for each group.

    Documents are in one group if a chain of fingerprints, each within ``bits`` bits of the next,
    leads from one to the other.
    """
    own = staged(fingerprints(docs, keep, words), "simhash")
    roots = connected_components(close_pairs(own.select("code").distinct(), bits))
    return own.join(roots.withColumnRenamed("node", "code"), "code", "left").withColumn("root", F.coalesce("root", "code"))


def group_documents(docs: DataFrame, words: int = 4, bits: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every document."""
    own = near_duplicates(docs, ["doc_id"], words, bits)
    first = own.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return own.join(first, "root").select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, words: int = 4, bits: int = 4) -> DataFrame:
    """The documents with one kept of each group: the smallest doc_id, null ids last.

    Rows are told apart by doc_id and text, so repeated rows count as one.
    """
    document = F.struct(*[docs[c] for c in docs.columns])
    named = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("_row"), document.alias("_document"))
    own = near_duplicates(named.select("doc_id", "text", "_row"), ["doc_id", "_row"], words, bits)
    kept = own.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")).select("first._row")
    return named.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select("_document.*")
