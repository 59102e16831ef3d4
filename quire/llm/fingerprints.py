"""Document fingerprints from closed syncmers.

A 16-byte window of a text is kept as an anchor when the smallest of its nine 8-byte inner
substrings (by hash) is the first or the last. That depends on nothing outside the window,
so a passage carries the same anchors wherever it stands, and shared anchors of two texts
keep their order, also where words were added or dropped between them. The fingerprint holds the ``ANCHORS`` smallest anchor hashes of the
whole text with their byte positions.

Defined cases: a null text counts as empty; an empty text has the empty fingerprint, which is
like another empty one and unlike any other; a text shorter than a window is one anchor.
Equal texts have equal fingerprints.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.arrowtext import BLOCK_BYTES, mix

WINDOW, INNER, ANCHORS = 16, 8, 32
FAR = np.int64(1) << 32


def anchors(texts: list[bytes]) -> list[np.ndarray]:
    """Per text its smallest anchors: an array of (32-bit hash << 32 | byte position), ascending."""
    data = b"".join(texts)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    starts = np.concatenate(([0], ends[:-1])).astype(np.int64)
    at, code = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    if len(data) >= WINDOW:
        lanes = np.ndarray(len(data) - INNER + 1, "<u8", data, strides=(1,)).astype(np.uint64)
        order = mix(lanes)
        span = WINDOW - INNER
        low = np.minimum(order[:-1], order[1:])  # of 2, then 4, then 8 neighbours
        low = np.minimum(low[:-2], low[2:])
        low = np.minimum(low[:-4], low[4:])
        low = np.minimum(low[:-1], order[span:])  # of all nine
        at = np.flatnonzero((order[:-span] == low) | (order[span:] == low))
        code = mix(order[at] * np.uint64(3) + order[at + span]) >> np.uint64(32)
    first, last = np.searchsorted(at, starts), np.searchsorted(at, np.maximum(ends - WINDOW, starts - 1), side="right")
    out = []
    for i, text in enumerate(texts):
        if 0 < len(text) < WINDOW:
            own = np.array([int.from_bytes(hashlib.blake2b(text, digest_size=4).digest())], np.uint64) << np.uint64(32)
        else:
            own = (code[first[i] : last[i]] << np.uint64(32)) | (at[first[i] : last[i]] - starts[i]).astype(np.uint64)
            if len(own) > 4 * ANCHORS:  # repeated anchors keep their first position
                near = np.partition(own, 4 * ANCHORS)[: 4 * ANCHORS]
                few = _first_of_each(near)
                own = few if len(few) >= ANCHORS else _first_of_each(own)
            else:
                own = _first_of_each(own)
        out.append(own[:ANCHORS])
    return out


def _first_of_each(own: np.ndarray) -> np.ndarray:
    own = np.sort(own)
    codes = own >> np.uint64(32)
    return own[np.concatenate(([True], codes[1:] != codes[:-1]))] if len(own) else own


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share (0 to 1) of anchors that two fingerprints have in common in the same order.

    Where a fingerprint is full, only hashes up to the lower of the two largest are compared,
    as the other text's larger ones may have been left out.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    ha, hb = (a >> np.uint64(32)).astype(np.int64), (b >> np.uint64(32)).astype(np.int64)
    most = min(ha[-1] if len(a) == ANCHORS else FAR, hb[-1] if len(b) == ANCHORS else FAR)
    na, nb = np.searchsorted(ha, most, side="right"), np.searchsorted(hb, most, side="right")
    _, i, j = np.intersect1d(ha[:na], hb[:nb], assume_unique=True, return_indices=True)
    if not len(i):
        return 0.0
    low = np.uint64(0xFFFFFFFF)
    there = (b[j] & low)[np.argsort(a[i] & low)].tolist()
    ends: list[int] = []  # the lowest last position of an increasing run of each length
    for at in there:
        k = bisect_left(ends, at)
        ends[k : k + 1] = [at]
    return 2.0 * len(ends) / float(na + nb)


def as_text(own: np.ndarray) -> str:
    """Sixteen hexadecimal digits for each anchor: hash, then position."""
    return own.astype(">u8").tobytes().hex()


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """The documents with a column ``fingerprint``; a column of that name is replaced."""
    kept = docs.drop("fingerprint")

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        raw = [(t or "").encode() for t in texts]
        return pd.Series([as_text(x) for group in _groups(raw) for x in anchors(group)], dtype=object)

    return kept.withColumn("fingerprint", of("text"))


def _groups(raw: list[bytes]) -> Iterator[list[bytes]]:
    group, size = [], 0
    for text in raw:
        group.append(text)
        size += len(text)
        if size >= BLOCK_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


# --- Following documents -------------------------------------------------------------


def in_id_order(docs: DataFrame, ranges: int) -> DataFrame:
    """(doc_id, text) dealt into ranges of ascending doc_id, each sorted and closed by a copy of
    the row that follows it (``closing`` is true); the last range is followed by the first row.

    One shuffle of the texts. Range borders are quantiles of doc_id, so they hold for ids of any
    spacing. Null ids come first; rows of one id follow each other by text.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cuts = rows.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 10_000)).first()[0] if ranges > 1 else None
    cuts = sorted(set(cuts or []))
    at = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c < F.col("doc_id"))) if cuts else F.lit(0)
    dealt = rows.withColumn("part", F.when(F.col("doc_id").isNull(), 0).otherwise(at).cast("int"))
    used = [r[0] for r in dealt.select("part").distinct().collect()]  # at most one for each range
    if not used:
        return dealt.withColumn("closing", F.lit(False))
    used.sort()
    before = {p: used[i - 1] for i, p in enumerate(used)}
    lead = dealt.groupBy("part").agg(F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id", "text")).alias("head"))
    back = F.create_map(*[F.lit(x) for p in before.items() for x in p])
    heads = lead.select("head.doc_id", "head.text", back[F.col("part")].alias("part"), F.lit(True).alias("closing"))
    both = dealt.withColumn("closing", F.lit(False)).unionByName(heads)
    return both.repartition(ranges, "part").sortWithinPartitions("part", "closing", F.asc_nulls_first("doc_id"), "text")


def compare_with_edits(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, and how alike they are.

    In the edited text the second half (rounded down, in characters) is replaced by as many first
    characters of the following document by doc_id, or all it has. This shows on any corpus how
    far fingerprints follow a half-changed text (``near_edited``) and stay apart for unrelated
    neighbours (``near_next``).
    """
    ranges = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # a document that waits for the one after it
        rows: list[tuple] = []
        size = 0
        for batch in batches:
            for doc_id, text, closing in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "closing")), strict=True):
                if held is not None:
                    rows.append((*held, text))
                    size += len(text)
                held = None if closing else (doc_id, text)
                if size >= BLOCK_BYTES:
                    yield _compared(rows)
                    rows, size = [], 0
        if rows:
            yield _compared(rows)

    return in_id_order(docs, ranges).select("doc_id", "text", "closing").mapInArrow(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )


def _compared(rows: list[tuple[int, str, str]]) -> pa.RecordBatch:
    edited = []
    for _, text, following in rows:
        half = len(text) // 2
        edited.append((text[: len(text) - half] + following[:half]).encode())
    own = anchors([text.encode() for _, text, _ in rows])
    changed = anchors(edited)
    # The following text is the next row's own text, but for the last row and at borders.
    after = own[1:] + anchors([rows[-1][2].encode()])
    for i in range(len(rows) - 1):
        if rows[i][2] is not rows[i + 1][1]:
            after[i] = anchors([rows[i][2].encode()])[0]
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array([r[0] for r in rows], pa.int64()),
        "n_chars": pa.array([len(r[1]) for r in rows], pa.int64()),
        "edited_sha256": [hashlib.sha256(e).hexdigest() for e in edited],
        "fingerprint": [as_text(x) for x in own],
        "edited_fingerprint": [as_text(x) for x in changed],
        "near_edited": [likeness(a, b) for a, b in zip(own, changed, strict=True)],
        "near_next": [likeness(a, b) for a, b in zip(own, after, strict=True)],
    })
