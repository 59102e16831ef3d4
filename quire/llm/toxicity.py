"""Toxicity categories predicted by a classifier chain of linear models.

The categories are predicted one after the other. Each is a logistic regression over the
presence of telling words and over the probabilities of the categories before it. For training,
those earlier probabilities come from models that did not see the row (out-of-fold), so the
later model learns how far to trust them.

The models are fitted on the driver from a bounded sample of labelled documents; the words are
chosen on the executors. Prediction reads every whole text once.

Defined cases: a null text has no words and gets the base rate; without labels of both kinds a
category has probability 0 and is never assigned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.arrowtext import ALPHANUMERIC, LOWER, SYMBOL, Texts, blocks, mix, with_columns

FOLDS = 5


@dataclass
class Chain:
    """Word hashes (ascending), and per category its weights: words, symbol share, earlier categories, intercept."""

    categories: list[str]
    words: np.ndarray
    weights: list[np.ndarray]
    thresholds: list[float]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probabilities, a column for each category, from the features of documents."""
        found = np.zeros((len(x), 0))
        for w in self.weights:
            found = np.column_stack((found, _probability(_inputs(x, found), w)))
        return found


def _distinct(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(document row, word hash) of each distinct word of each document."""
    words = texts.spans(ALPHANUMERIC, LOWER)
    _, once = np.unique(mix(words.hash + words.doc.astype(np.uint64)), return_index=True)
    return words.doc[once], words.hash[once]


def features(texts: Texts, words: np.ndarray) -> np.ndarray:
    """1 where a document (row) has a word (column), and in the last column its symbols per word, 1 at most."""
    own = texts.spans(ALPHANUMERIC, LOWER)
    out = np.zeros((len(texts), len(words) + 1), np.float32)
    if len(words):
        at = np.minimum(np.searchsorted(words, own.hash), len(words) - 1)
        hit = words[at] == own.hash
        out[own.doc[hit], at[hit]] = 1
    out[:, -1] = np.minimum(1, texts.count(SYMBOL) / np.maximum(1, np.bincount(own.doc, minlength=len(texts))))
    return out


def _inputs(x: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    sure = np.clip(earlier, 1e-4, 1 - 1e-4)
    return np.column_stack((x, np.log(sure / (1 - sure)), np.ones(len(x))))


def _probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 3.0, steps: int = 12) -> np.ndarray:
    """Logistic regression with a ridge penalty (not on the intercept), by Newton steps."""
    w = np.zeros(x.shape[1])
    if not len(y) or y.all() or not y.any():
        w[-1] = 30.0 if len(y) and y.all() else -30.0
        return w
    rate = y.mean()
    w[-1] = np.log(rate / (1 - rate))
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = _probability(x, w)
        move = np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + np.diag(penalty), x.T @ (y - p) - penalty * w)
        w += move
        if np.abs(move).max() < 1e-6:
            break
    return w


def _threshold(p: np.ndarray, y: np.ndarray) -> float:
    """The probability from which assigning the category gives the best F1."""
    order = np.argsort(-p, kind="stable")
    hits = np.cumsum(y[order])
    f1 = 2 * hits / (np.arange(1, len(y) + 1) + max(1, y.sum()))
    last = np.append(p[order][1:] < p[order][:-1], True)  # equal probabilities stay together
    best = int(np.argmax(np.where(last, f1, -1)))
    after = p[order][best + 1] if best + 1 < len(p) else 0.0
    return float((p[order][best] + after) / 2)


def fit_chain(categories: list[str], words: np.ndarray, x: np.ndarray, y: np.ndarray) -> Chain:
    """Trains the chain; ``y`` has a boolean column for each category, rows are dealt to folds in order."""
    fold = np.arange(len(x)) % FOLDS
    apart = np.zeros((len(x), 0))
    weights, thresholds = [], []
    for k in range(len(categories)):
        inputs, own = _inputs(x, apart), y[:, k]
        p = np.zeros(len(x))
        for f in range(FOLDS):
            p[fold == f] = _probability(inputs[fold == f], _fit(inputs[fold != f], own[fold != f]))
        weights.append(_fit(inputs, own))
        thresholds.append(_threshold(p, own) if own.any() and not own.all() else 1.0)
        apart = np.column_stack((apart, p))
    return Chain(categories, words, weights, thresholds)


def telling_words(sample: DataFrame, categories: list[str], most: int, least_docs: int = 4) -> np.ndarray:
    """Hashes of the words whose presence departs most from chance in any category.

    Counted on the executors: one row for each word of the sample, then the ``most`` strongest.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in blocks(batch):
                doc, word = _distinct(texts)
                flags = {c: part.column(c).take(pa.array(doc)) for c in categories}
                yield pa.RecordBatch.from_pydict({"word": pa.array(word.view(np.int64)), **flags})

    rates = sample.agg(*[F.coalesce(F.avg(F.col(c).cast("int")), F.lit(0.0)).alias(c) for c in categories]).first()
    found = sample.select("text", *categories).mapInArrow(split, "word long, " + ", ".join(f"`{c}` boolean" for c in categories))
    counts = found.groupBy("word").agg(F.count("*").alias("n"), *[F.sum(F.col(c).cast("int")).alias(c) for c in categories])
    strength = [F.abs(F.col(c) - F.col("n") * rates[c]) / F.sqrt(F.col("n") * F.lit(max(rates[c] * (1 - rates[c]), 1e-9))) for c in categories]
    top = counts.where(F.col("n") >= least_docs).orderBy(F.greatest(*strength, F.lit(0.0)).desc(), "word").limit(most).select("word").collect()
    return np.sort(np.array([r[0] for r in top], np.int64).view(np.uint64))


def fit_toxicity(docs: DataFrame, labels: DataFrame, categories: dict[str, str], most_rows: int = 20_000, most_words: int = 256) -> Chain:
    """Fits the chain on at most ``most_rows`` labelled documents (those with the smallest hashes of doc_id).

    ``categories`` names each category, in chain order, with its SQL condition on ``labels``.
    Rows where a condition is null are not used; of repeated ids the first label row in sort order counts.
    """
    names = list(categories)
    flags = labels.select("doc_id", *[F.expr(e).alias(c) for c, e in categories.items()]).dropna()
    chosen = (flags.groupBy("doc_id").agg(F.min(F.struct(*names)).alias("own")).select("doc_id", "own.*")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    words = telling_words(sample, names, most_words)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in blocks(batch):
                rows = [row.tobytes() for row in features(texts, words)]
                yield with_columns(part, ["doc_id", *names], {"features": pa.array(rows, pa.binary())})

    rows = sample.select("doc_id", *names, "text").mapInArrow(read, "doc_id long, " + ", ".join(f"`{c}` boolean" for c in names) + ", features binary")
    own = rows.orderBy(F.xxhash64("doc_id"), "doc_id", "features").toPandas()
    x = np.frombuffer(b"".join(own["features"]), np.float32).reshape(len(own), len(words) + 1).astype(float)
    return fit_chain(names, words, x, own[names].to_numpy(bool).reshape(len(own), len(names)))


def predict_toxicity(docs: DataFrame, chain: Chain, keep: list[str], text: str = "text") -> DataFrame:
    """The kept columns with ``p_<category>`` and ``<category>`` (assigned or not) for each category."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in blocks(batch, text):
                p = chain.predict(features(texts, chain.words))
                new = {f"p_{c}": pa.array(p[:, k]) for k, c in enumerate(chain.categories)}
                new |= {c: pa.array(p[:, k] >= chain.thresholds[k]) for k, c in enumerate(chain.categories)}
                yield with_columns(part, keep, new)

    clash = {n for c in chain.categories for n in (c, f"p_{c}")} & set(keep)
    if clash:
        raise ValueError(f"kept columns have the names of new ones: {sorted(clash)}")
    source = docs.select(*dict.fromkeys([*keep, text]))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema]
    fields += [f"`p_{c}` double" for c in chain.categories] + [f"`{c}` boolean" for c in chain.categories]
    return source.mapInArrow(predict, ", ".join(fields))


def without_category(docs: DataFrame, chain: Chain, category: str) -> DataFrame:
    """The documents, with their own columns, that aren't assigned the category."""
    own = [f"_{i}" for i in range(len(docs.columns))]  # so that no name clashes with a new column
    found = predict_toxicity(docs.toDF(*own), chain, own, text=own[docs.columns.index("text")])
    return found.where(~F.col(category)).select(*own).toDF(*docs.columns)
