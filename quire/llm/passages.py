"""Passages that documents share, word for word or with edits, by collinear chaining.

Some of each document's runs of five words are seeds. Each seed links the documents that have it
to the first of them, so a passage in a thousand documents gives a thousand links, not a million
pairs. Where neighbouring seeds have different first documents, as frequent phrases do, stretches
of them link the documents too, so that those with the whole passage meet. The matches of two documents are chained: each match follows the best chain that ends
shortly before it in both texts, with a cost for the words skipped. Chains are then
aligned word by word, also beyond their ends, and the stretches that agree are the passages.

Defined cases: null and empty texts have no passages; a repeat within one document is none;
rows with the same doc_id and text count as one document; of several documents with a passage
the first in hash order has it as its own, and the others point to it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.arrowtext import LOWER, WORD, Spans, Texts, blocks, mix, windows
from quire.llm.staging import staged

SEED_WORDS, SEED_WINDOW = 5, 12
#: Words between two matches of a chain, words aligned beyond its ends, and added or dropped at once there.
MOST_GAP, MARGIN, MOST_SHIFT = 64, 64, 4
GAP_COST = 0.05
LEAST_SEEDS, LEAST_WORDS, LEAST_ALIKE = 2, 50, 0.8
#: The seeds that all copies of a passage of ``LEAST_WORDS`` words choose span at least as many words.
LEAST_SPAN = LEAST_WORDS - 2 * (SEED_WINDOW - 1)
NO_RUN = (float("-inf"), -1)
ANY_WORD = r"[^\x20\x09-\x0D]"


def choose_seeds(words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of runs with the smallest hash of any ``SEED_WINDOW`` neighbours.

    Every passage with as many runs has one, and the same ones in each document.
    """
    first, code = windows(words, SEED_WORDS)
    if not len(code):
        return first, code
    # Documents are set apart by gaps, so that no window sees two of them.
    doc = words.doc[first]
    place = np.arange(len(code)) + SEED_WINDOW * (1 + np.cumsum(np.concatenate(([0], doc[1:] != doc[:-1]))))
    line = np.full(place[-1] + SEED_WINDOW + 1, np.iinfo(np.uint64).max)
    line[place] = code
    low = np.lib.stride_tricks.sliding_window_view(line, SEED_WINDOW).min(axis=1)
    high = np.lib.stride_tricks.sliding_window_view(low, SEED_WINDOW).max(axis=1)
    chosen = high[place - SEED_WINDOW + 1] == code
    return first[chosen], code[chosen]


def _scan_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in blocks(batch):
            words = texts.spans(WORD, LOWER)
            first, code = choose_seeds(words)
            doc = words.doc[first]
            begins = np.searchsorted(words.doc, np.arange(len(texts)))
            yield pa.RecordBatch.from_pydict({
                "row": part.column("row").take(pa.array(doc)), "seed": pa.array(code.view(np.int64)), "at": pa.array((first - begins[doc]).astype(np.int32)),
            })


def join_seeds(row: np.ndarray, at: np.ndarray, source: np.ndarray, source_at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(index of the first seed, words, hash) of stretches of neighbouring seeds of a row.

    Seeds are told by their first document and place, and ordered by row and place. From each one
    a stretch goes on until it spans ``LEAST_SPAN`` words. It is left out where both its ends stand
    in one document, as far apart: that one has the stretch, at most with edits, and is linked.
    """
    step = np.diff(at)
    joined = (row[1:] == row[:-1]) & (step <= SEED_WINDOW)
    own = mix(mix(source.astype(np.uint64)) + source_at.astype(np.uint64))
    first, code = np.arange(len(at)), own
    out = [(first[:0], at[:0], own[:0])]
    for more in range(1, LEAST_SPAN):
        on = first + more < len(at)
        first, code = first[on], code[on]
        on = joined[first + more - 1]
        first, code = first[on], code[on]
        if not len(first):
            break
        last = first + more
        code = mix(code * np.uint64(3) + own[last] + step[last - 1].astype(np.uint64))
        far = at[last] - at[first]
        done = far + SEED_WORDS >= LEAST_SPAN
        new = done & ((source[last] != source[first]) | (source_at[last] - source_at[first] != far))
        out.append((first[new], far[new] + SEED_WORDS, code[new]))
        first, code = first[~done], code[~done]
    return tuple(np.concatenate(c) for c in zip(*out, strict=True))


def _scan_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of the seeds of each row, which arrive sorted; a row may span batches."""
    held = np.zeros((4, 0), np.int64)
    for batch in batches:
        rows = np.concatenate((held, np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("row", "at", "source", "source_at")])), axis=1)
        if not rows.shape[1]:
            continue
        others = np.flatnonzero(rows[0] != rows[0, -1])
        edge = int(others[-1]) + 1 if len(others) else 0
        yield from _stretches(rows[:, :edge])
        held = rows[:, edge:]
    yield from _stretches(held)


def _stretches(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
    if not rows.shape[1]:
        return
    row, at, source, source_at = _without_repeats(rows)
    first, size, code = join_seeds(row, at, source, source_at)
    yield pa.RecordBatch.from_pydict({
        "row": pa.array(row[first]), "seed": pa.array(code.view(np.int64)), "at": pa.array(at[first].astype(np.int32)), "size": pa.array(size.astype(np.int32)),
    })


def _without_repeats(rows: np.ndarray) -> np.ndarray:
    """Sorted columns, each once."""
    return rows[:, np.concatenate(([True], (rows[:, 1:] != rows[:, :-1]).any(axis=0)))]


def _scan_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two bytes of each word's hash: enough to compare words at a given place."""
    for batch in batches:
        for part, texts in blocks(batch):
            words = texts.spans(WORD, LOWER)
            short = (words.hash >> np.uint64(48)).astype("<u2")
            cuts = np.searchsorted(words.doc, np.arange(len(texts) + 1))
            yield pa.RecordBatch.from_pydict({
                "row": part.column("row"), "doc_id": part.column("doc_id"),
                "words": pa.array([short[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
            })


# --- Chaining -------------------------------------------------------------------------


class BestRun:
    """A Fenwick tree that gives the highest (value, run) between two places, and forgets runs again."""

    def __init__(self, size: int):
        self.own = [NO_RUN] * (size + 1)
        self.tree = [NO_RUN] * (size + 1)

    def put(self, place: int, value: tuple[float, int]) -> None:
        at = place + 1
        self.own[at] = value
        while at < len(self.tree):
            best, part = self.own[at], 1
            while part < at & -at:
                best, part = max(best, self.tree[at - part]), 2 * part
            self.tree[at] = best
            at += at & -at

    def best(self, first: int, end: int) -> tuple[float, int]:
        """The best of the places from ``first`` up to ``end``, without the latter."""
        best = NO_RUN
        while end > first:
            if end - (end & -end) >= first:
                best, end = max(best, self.tree[end]), end - (end & -end)
            else:
                best, end = max(best, self.own[end]), end - 1
        return best


def chain(runs: np.ndarray) -> list[list[int]]:
    """Chains of runs (first word here, there, length, seeds), ordered by first word, best first.

    A run may follow one that ends at most ``MOST_GAP`` words before it in both texts. The tree holds
    the runs within that reach here, by where they end there, so a better one farther back never
    hides them. A run's value has its place added, which makes the cost of a gap the same for all.
    """
    n = len(runs)
    x, y, size, seeds = (runs[:, k].tolist() for k in range(4))
    score, before = [0.0] * n, [-1] * n
    by_end = sorted(range(n), key=lambda i: x[i] + size[i])
    order = sorted(range(n), key=lambda i: y[i] + size[i])
    ends = [y[i] + size[i] for i in order]
    place = {i: k for k, i in enumerate(order)}
    tree, new, old = BestRun(n), 0, 0
    for i in range(n):
        while new < n and x[by_end[new]] + size[by_end[new]] <= x[i]:
            j = by_end[new]
            tree.put(place[j], (score[j] + GAP_COST * (x[j] + y[j] + 2 * size[j]), j))
            new += 1
        while old < new and x[by_end[old]] + size[by_end[old]] < x[i] - MOST_GAP:
            tree.put(place[by_end[old]], NO_RUN)
            old += 1
        value, j = tree.best(bisect_left(ends, y[i] - MOST_GAP), bisect_right(ends, y[i]))
        gain = value - GAP_COST * (x[i] + y[i])
        if gain > 0:
            before[i] = j
        score[i] = seeds[i] + max(gain, 0)
    used, out = [False] * n, []
    for i in sorted(range(n), key=lambda i: (-score[i], i)):
        own = []
        while i >= 0 and not used[i]:
            used[i] = True
            own.append(i)
            i = before[i]
        if own:
            out.append(own[::-1])
    return out


def _chain_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of the matches of each (row, source), which arrive sorted; a pair may span batches."""
    held = np.zeros((5, 0), np.int64)
    for batch in batches:
        rows = np.concatenate((held, np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("row", "source", "at", "source_at", "size")])), axis=1)
        if not rows.shape[1]:
            continue
        others = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(axis=0))
        edge = int(others[-1]) + 1 if len(others) else 0
        yield from _chains(rows[:, :edge])
        held = rows[:, edge:]
    yield from _chains(held)


def _chains(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
    if not rows.shape[1]:
        return
    row, source, at, other, words = _without_repeats(rows)
    new_pair = np.ones(len(at), bool)
    new_pair[1:] = (row[1:] != row[:-1]) | (source[1:] != source[:-1])
    new_run = new_pair.copy()
    new_run[1:] |= (at[1:] - at[:-1] != other[1:] - other[:-1]) | (at[1:] - at[:-1] > MOST_GAP)
    begins = np.flatnonzero(new_run)
    seeds = np.diff(np.append(begins, len(at)))
    runs = np.stack((at[begins], other[begins], np.maximum.reduceat(at + words, begins) - at[begins], seeds), axis=1)
    pairs = np.flatnonzero(new_pair[begins])
    out: list[tuple] = []
    for a, b in zip(pairs.tolist(), np.append(pairs[1:], len(begins)).tolist(), strict=True):
        own = runs[a:b]
        for links in chain(own) if b - a > 1 else [[0]]:
            found = own[links]
            if found[:, 3].sum() >= LEAST_SEEDS or found[:, 2].max() >= LEAST_SPAN:
                out.append((row[begins[a]], source[begins[a]], found[:, 0].tolist(), (found[:, 1] - found[:, 0]).tolist(), found[:, 2].tolist()))
    if out:
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], ["row", "source", "at", "shift", "size"])


# --- Alignment ------------------------------------------------------------------------


def align(own: np.ndarray, other: np.ndarray, at: list[int], shift: list[int], size: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Passages (first word, words, first word there, words there, equal words) along a chain.

    Each run of the chain is followed on its own shift; between two runs the shift changes where
    most words agree. Beyond the chain's ends small changes of the shift are tried, as a few more
    words may follow an added or dropped one. Positions are those in ``own`` and ``other``.
    """
    if min(shift) == max(shift):  # word for word equal as far as both texts go
        begin, end = max(0, -shift[0]), min(len(own), len(other) - shift[0])
        if (own[begin:end] == other[begin + shift[0] : end + shift[0]]).all():
            return [(begin, end - begin, begin + shift[0], end - begin, end - begin)] if end - begin >= LEAST_WORDS else []
    n, more = len(own), len(other) - len(own)
    ahead = _go_on(own[::-1], other[::-1], n - at[0], more - shift[0])[::-1]
    runs = [(n - x - k, more - by, k) for x, by, k in ahead]
    runs += [*zip(at, shift, size, strict=True), *_go_on(own, other, at[-1] + size[-1], shift[-1])]
    at, shift, size = (list(r) for r in zip(*runs, strict=True))
    begin = max(0, -shift[0])
    x, y = [], []
    for k, by in enumerate(shift):
        if k + 1 < len(shift):
            a, b = at[k] + size[k], at[k + 1]
            gap = np.arange(a, b + 1)
            left = np.concatenate(([0], np.cumsum(_equal(own, other, gap[:-1], by))))
            right = np.concatenate(([0], np.cumsum(_equal(own, other, gap[:-1], shift[k + 1]))))
            fits = gap + max(0, by - shift[k + 1]) <= b  # no word there is used twice
            end = int(gap[np.argmax(np.where(fits, left - right, -len(gap) - 1))])
        else:
            end = min(len(own), len(other) - by)
        x.append(np.arange(begin, end))
        y.append(x[-1] + by)
        begin = end + max(0, by - shift[k + 1]) if k + 1 < len(shift) else end
    x, y = np.concatenate(x), np.concatenate(y)
    same = own[x] == other[y]
    if np.count_nonzero(same) < LEAST_WORDS * LEAST_ALIKE:
        return []
    score = np.concatenate(([0], np.cumsum(np.where(same, 1, -2))))
    found, parts = [], [(0, len(x))]
    while parts:
        a, b = parts.pop()
        if b - a < LEAST_WORDS * LEAST_ALIKE:
            continue
        own_score = score[a : b + 1]
        rise = own_score - np.minimum.accumulate(own_score)
        last = int(np.argmax(rise))
        first = int(np.flatnonzero(own_score[: last + 1] == own_score[: last + 1].min())[-1])
        if last <= first:
            continue
        i, j = a + first, a + last
        n, m, equal = int(x[j - 1] - x[i]) + 1, int(y[j - 1] - y[i]) + 1, int(same[i:j].sum())
        if n >= LEAST_WORDS and equal >= LEAST_ALIKE * max(n, m):
            found.append((int(x[i]), n, int(y[i]), m, equal))
        parts += [(a, i), (j, b)]
    return sorted(found)


#: For each shift around the current one, the places of the words it compares.
SHIFTED = np.arange(2 * MOST_SHIFT + 1)[:, None] + np.arange(MARGIN)


def _go_on(own: np.ndarray, other: np.ndarray, end: int, shift: int) -> list[tuple[int, int, int]]:
    """Further runs (first word, shift, words) after ``end``, each on a shift that makes more words equal."""
    out = []
    while True:
        here = own[end : end + MARGIN]
        n, begin = len(here), end + shift - MOST_SHIFT
        there = np.full(n + 2 * MOST_SHIFT, -1, np.int32)  # no word where the other text ends
        inside = other[max(begin, 0) : max(begin + len(there), 0)]
        there[max(-begin, 0) : max(-begin, 0) + len(inside)] = inside
        equal = (there[SHIFTED[:, :n]] == here).view(np.int8)
        now = equal[MOST_SHIFT]
        if n - np.count_nonzero(now) < SEED_WORDS - 1:  # no other shift can make enough more words equal
            return out
        gain = np.cumsum((equal - now)[:, ::-1], axis=1, dtype=np.int32)[:, ::-1]
        _, first, by = max((SEED_WORDS - 1, 0, 0), *zip(gain.max(axis=1).tolist(), gain.argmax(axis=1).tolist(), range(-MOST_SHIFT, MOST_SHIFT + 1)))
        if not by:
            return out
        same = np.flatnonzero(equal[MOST_SHIFT + by, first:])
        shift += by
        out.append((end + first + int(same[0]), shift, int(same[-1] - same[0]) + 1))
        end = out[-1][0] + out[-1][2]


def _equal(own: np.ndarray, other: np.ndarray, x: np.ndarray, by: int) -> np.ndarray:
    y = x + by
    inside = (y >= 0) & (y < len(other)) & (x < len(own))
    out = np.zeros(len(x), np.int64)
    out[inside] = own[x[inside]] == other[y[inside]]
    return out


def _align_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["row", "doc_id", "source_id", "begin", "source_begin", "at", "shift", "size", "words", "source_words"]
    for batch in batches:
        out = []
        for row, doc_id, source_id, begin, there, at, shift, size, words, others in zip(*(batch.column(c).to_pylist() for c in names), strict=True):
            own, other = np.frombuffer(words, "<u2"), np.frombuffer(others, "<u2")
            move = begin - there
            for x, n, y, m, equal in align(own, other, [a - begin for a in at], [s + move for s in shift], size):
                out.append((row, doc_id, begin + x, n, source_id, there + y, m, equal / max(n, m)))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) if k != 1 and k != 4 else pa.array(c, pa.int64()) for k, c in enumerate(zip(*out, strict=True))],
                                             ["row", "doc_id", "start_word", "n_words", "source_doc_id", "source_start_word", "source_n_words", "alike"])


def _with_first(seeds: DataFrame) -> DataFrame:
    """The seeds that several rows have, with the first row and place of each."""
    first = (seeds.groupBy("seed").agg(F.min(F.struct("row", "at")).alias("first"), F.max("row").alias("last"))
             .where("first.row != last").select("seed", F.col("first.row").alias("source"), F.col("first.at").alias("source_at")))
    return seeds.join(first, "seed")


def find_passages(docs: DataFrame) -> DataFrame:
    """A row for each passage of a document that an earlier one (in hash order) has too.

    Columns: ``row`` (hash of doc_id and text), ``doc_id``, ``start_word`` and ``n_words``, the same
    of the source, and ``alike``, the share of equal words.
    """
    named = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id", "text").alias("row"))
    seeds = named.select("row", "text").mapInArrow(_scan_seeds, "row long, seed long, at int")
    held = staged(_with_first(seeds).drop("seed"), "shared-seeds")  # read for the matches and for the stretches
    stretches = held.select("row", "at", "source", "source_at").repartition("row").sortWithinPartitions("row", "at").mapInArrow(_scan_stretches, "row long, seed long, at int, size int")
    columns = ["row", "source", "at", "source_at", "size"]
    matches = held.withColumn("size", F.lit(SEED_WORDS)).select(columns).unionByName(_with_first(stretches).select(columns)).where("row != source")
    chains = (matches.repartition("row", "source").sortWithinPartitions("row", "source", "at", "source_at")
              .mapInArrow(_chain_matches, "row long, source long, at array<int>, shift array<int>, size array<int>"))
    words = named.mapInArrow(_scan_words, "row long, doc_id long, words binary")

    last, zero = F.element_at("at", -1) + F.element_at("size", -1), F.lit(0)
    ranged = (chains.withColumn("begin", F.greatest(F.col("at")[0] - MARGIN, zero)).withColumn("end", last + MARGIN)
              .withColumn("source_begin", F.greatest(F.col("at")[0] + F.col("shift")[0] - MARGIN, zero))
              .withColumn("source_end", last + F.element_at("shift", -1) + MARGIN))
    part = lambda a, b: F.substring("words", 2 * F.col(a) + 1, 2 * (F.col(b) - F.col(a)))  # a slice of two-byte hashes
    own = ranged.join(words, "row").withColumn("own", part("begin", "end")).drop("words")
    there = words.select(F.col("row").alias("source"), F.col("doc_id").alias("source_id"), "words")
    both = own.join(there, "source").withColumn("source_words", part("source_begin", "source_end")).drop("words").withColumnRenamed("own", "words")
    return both.select("row", "doc_id", "source_id", "begin", "source_begin", "at", "shift", "size", "words", "source_words").mapInArrow(
        _align_chains, "row long, doc_id long, start_word long, n_words long, source_doc_id long, source_start_word long, source_n_words long, alike double",
    ).distinct()


def cut_words(text: str, spans: list[int]) -> str:
    """The text without the given runs of words, each told as first word * 2**32 + words."""
    raw = text.encode()
    words = Texts.of([raw]).spans(WORD)
    keep, at = [], 0
    for span in sorted(spans):
        first, n = span >> 32, span & 0xFFFFFFFF
        begin, end = int(words.start[first]), int(words.end[first + n - 1])
        keep.append(raw[at : max(at, begin)])
        at = max(at, end)
    return b"".join([*keep, raw[at:]]).decode()


def without_passages(docs: DataFrame) -> DataFrame:
    """The documents without passages that another document keeps; those left without a word go."""
    span = F.shiftleft(F.col("start_word"), 32) + F.col("n_words")
    cuts = find_passages(docs).groupBy(F.col("row").alias("_row")).agg(F.collect_set(span).alias("_cuts"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else cut_words(t, [int(x) for x in s]) for t, s in zip(texts, spans, strict=True)], dtype=object)

    document = F.struct(*[docs[c] for c in docs.columns])
    named = docs.select(F.xxhash64("doc_id", "text").alias("_row"), F.col("text").alias("_text"), document.alias("_document"))
    left = named.join(cuts, "_row", "left").withColumn("_left", cut(F.when(F.col("_cuts").isNotNull(), F.col("_text")), "_cuts"))
    kept = left.where(F.col("_cuts").isNull() | F.col("_left").rlike(ANY_WORD)).withColumn("_left", F.coalesce("_left", "_text"))
    return kept.select(*[F.col("_left").alias(c) if c == "text" else F.col("_document")[c].alias(c) for c in docs.columns])
