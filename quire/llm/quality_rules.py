"""Quality rules learned as a decision list over document statistics.

Sequential covering: rules that describe low-quality documents are grown one threshold at a
time on two thirds of the labelled rows, pruned on the other third, and kept while they are
right more often than not; the rows a rule covers are then set aside. The result is an ordered
list of conjunctions, rendered as one conditional Spark expression that a person can read and
that runs inside the query plan.

Defined cases: a null text has no words; statistics of an empty text are zero; without labels
the list is empty and only the base rule decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.arrowtext import NOT_NEWLINE, SYMBOL, WORD, Texts, blocks, byte_table, mix, windows, with_columns

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Bytes that begin a character and belong to a word.
WORD_CHAR = WORD & ~byte_table(bytes(range(0x80, 0xC0)))
REPEAT_WINDOW = 5

#: What the learned thresholds look at, as expressions over the counts.
FEATURES = {
    "n_words": "n_words",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "n_dup_lines": "n_dup_lines",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
}
BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


def count_block(texts: Texts) -> dict[str, np.ndarray]:
    """The counts of each document of a block."""
    words, n = texts.spans(WORD), len(texts)
    out = {"n_words": np.bincount(words.doc, minlength=n), "word_chars": texts.count(WORD_CHAR), "n_symbols": texts.count(SYMBOL)}
    lines = texts.spans(NOT_NEWLINE)
    seen = np.concatenate(([0], np.cumsum(WORD[texts.data], dtype=np.int64)))
    worded = seen[lines.end] > seen[lines.start]
    doc = lines.doc[worded]
    _, once = np.unique(mix(lines.hash[worded] + doc.astype(np.uint64)), return_index=True)
    out["n_dup_lines"] = np.bincount(doc, minlength=n) - np.bincount(doc[once], minlength=n)
    first, code = windows(words, REPEAT_WINDOW)
    code = mix(code + words.doc[first].astype(np.uint64))
    order = np.argsort(code)
    same = code[order[1:]] == code[order[:-1]]
    again = np.zeros(len(code), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    cover = np.zeros(len(words.doc) + 1, np.int64)
    np.add.at(cover, first[again], 1)
    np.add.at(cover, first[again] + REPEAT_WINDOW, -1)
    covered = np.cumsum(cover)[:-1] > 0
    out["n_repeat_words"] = np.bincount(words.doc[covered], minlength=n)
    return out


def with_counts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The kept columns with the counts of each whole text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in blocks(batch):
                found = count_block(texts)
                yield with_columns(part, keep, {c: pa.array(found[c], pa.int64()) for c in COUNTS})

    source = docs.select(*keep, "text")
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in source.select(*keep).schema] + [f"{c} long" for c in COUNTS])
    return source.mapInArrow(count, schema)


@dataclass(frozen=True)
class Test:
    """One threshold: the feature is at least, or at most, a value."""

    feature: str
    least: bool
    value: float

    def holds(self, x: dict[str, np.ndarray]) -> np.ndarray:
        return x[self.feature] >= self.value if self.least else x[self.feature] <= self.value

    def sql(self) -> str:
        return f"{FEATURES[self.feature]} {'>=' if self.least else '<='} {self.value!r}D"


@dataclass(frozen=True)
class Rule:
    """Low quality if all tests hold; ``precision`` is the share that was, on the pruning rows."""

    tests: tuple[Test, ...]
    precision: float

    def holds(self, x: dict[str, np.ndarray]) -> np.ndarray:
        return np.logical_and.reduce([t.holds(x) for t in self.tests])

    def sql(self) -> str:
        return " AND ".join(f"({t.sql()})" for t in self.tests)


def learn_rules(x: dict[str, np.ndarray], low: np.ndarray, most_rules: int = 12, most_tests: int = 4,
                least_precision: float = 0.6, least_rows: int = 5, cuts: int = 64) -> list[Rule]:
    """Ordered rules for low-quality rows by sequential covering; deterministic for given rows."""
    x = {k: np.asarray(v, float) for k, v in x.items()}
    prune_set = np.arange(len(low)) % 3 == 2
    left = np.ones(len(low), bool)
    rules: list[Rule] = []
    while len(rules) < most_rules and (low & left).any():
        grow, check = left & ~prune_set, left & prune_set
        tests = _grow(x, low, grow, most_tests, cuts)
        best: Rule | None = None
        for n in range(1, len(tests) + 1):  # a shorter rule wins ties
            on = check & Rule(tuple(tests[:n]), 0).holds(x)
            hit, n_on = int((on & low).sum()), int(on.sum())
            score = (hit + 1) / (n_on + 2)
            if hit >= least_rows and (best is None or score > best.precision + 1e-9):
                best = Rule(tuple(tests[:n]), score)
        if best is None or best.precision < least_precision:
            break
        rules.append(best)
        left &= ~best.holds(x)
    return rules


def _grow(x: dict[str, np.ndarray], low: np.ndarray, rows: np.ndarray, most_tests: int, cuts: int) -> list[Test]:
    """Adds the threshold with the highest information gain until only low-quality rows are left."""
    tests: list[Test] = []
    while len(tests) < most_tests and (low & rows).any() and not low[rows].all():
        p0, n0 = int((low & rows).sum()), int(rows.sum())
        best, gain = None, 1e-9
        for name, values in x.items():
            own, bad = values[rows], low[rows]
            for value in np.unique(np.quantile(own[bad], np.linspace(0, 1, cuts), method="nearest")):
                for least in (True, False):
                    on = own >= value if least else own <= value
                    p, n = int((on & bad).sum()), int(on.sum())
                    now = p * (np.log2(p / n) - np.log2(p0 / n0)) if p else 0.0
                    if n < n0 and now > gain:
                        best, gain = Test(name, least, float(value)), now
        if best is None:
            break
        tests.append(best)
        rows = rows & best.holds(x)
    return tests


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` labelled documents, those with the smallest hashes of doc_id.

    An id with several labels takes the smallest one, so repeated rows don't matter.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy("doc_id")
              .agg(F.min(label).alias("own_label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit_rules(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> list[Rule]:
    """Learns from at most ``most`` labelled documents (label ``quality``: 1 good, 0 low).

    Rows that the base rule already rejects are left out, as the list is read after it.
    """
    counted = with_counts(labelled_sample(docs, labels, "quality", most), ["doc_id", "own_label"])
    rows = (counted.where(f"NOT ({BASE_FAILED})").select("own_label", *[F.expr(e).cast("double").alias(k) for k, e in FEATURES.items()],
                                                         F.xxhash64("doc_id").alias("at"))).toPandas()
    rows = rows.sort_values(["at", *FEATURES, "own_label"], kind="stable")
    return learn_rules({k: rows[k].to_numpy() for k in FEATURES}, rows["own_label"].to_numpy() == 0)


def verdict(rules: list[Rule]) -> tuple[Column, Column]:
    """(number of the first rule that applies, 0 for the base rule and null for none; kept)."""
    which = F.when(F.expr(BASE_FAILED), F.lit(0))
    for i, rule in enumerate(rules, 1):
        which = which.when(F.expr(rule.sql()), F.lit(i))
    return which, which.isNull()


def judge_documents(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> DataFrame:
    """Counts of every document, whether the base rule fails it, the learned rule that applies, if any, and the verdict."""
    which, kept = verdict(fit_rules(docs, labels, most))
    return (with_counts(docs, ["doc_id"]).withColumn("base_failed", F.expr(BASE_FAILED))
            .withColumn("rule", which).withColumn("kept", kept))
