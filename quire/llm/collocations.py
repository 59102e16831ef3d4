"""Phrases whose words keep company, found by best-first growth under a score bound.

A phrase's score is the lowest over its cuts of 1000 * a * n / (l * r): a, l and r count the phrase
and the two parts, n all words of its language. A part occurs at least as often as the phrase,
so no phrase that begins or ends with a word of frequency f scores above 1000 * n / f, however
it grows on. Growth therefore starts at the rarest words, whose bound is best, and takes in more
frequent ones until the last score that makes the list lies above the bound of all that was left
out. The first round opens words of up to sqrt(n) occurrences: two of these are expected to meet once at most.
A second one, if needed, knows from the scores found how far it has to go.

A round reads the texts twice. The first pass counts neighbouring words by a hash, the second
counts phrases of which all neighbours are frequent, as text. Between passes only bitmaps of a
fixed size are sent to the tasks. A false hit in one costs a phrase that is counted for nothing;
none is lost, and all counts are exact.

Defined cases: a null text is empty, a null language is ``und``; a language without a frequent
phrase has no rows; repeated documents count each time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.arrowtext import LOWER, Texts, blocks, byte_table, mix
from quire.llm.staging import staged

SEPARATOR = byte_table(b".,;:!?\n\v\f\r")
IN_WORD = ~(SEPARATOR | byte_table(b" \t"))
#: Bytes of a text with its separators made spaces and A-Z in lower case.
PLAIN = np.where(SEPARATOR, 32, LOWER).astype(np.uint8).tobytes()
#: Each filter has so many bits, 8 MB, whatever the size of the corpus.
BITS = 1 << 26
CHUNK = 1 << 15
#: Distinct entries that a task counts before it hands them on.
HELD = 1 << 18
UNLIMITED = 1 << 62


@cache
def _salt(lang: str) -> int:
    return int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little")


def _word_codes(langs: list[str], texts: Texts) -> tuple:
    """The words of several texts and a hash of each one and its text's language."""
    words = texts.spans(IN_WORD, LOWER)
    salts = np.fromiter(map(_salt, langs), np.uint64, len(langs))
    return words, mix(words.hash ^ salts[words.doc])


# --- Filters ------------------------------------------------------------------------------


def _bitmap(codes: DataFrame) -> Broadcast:
    """A bitmap of the ``code`` values, which every task can ask."""
    at = F.col("code").bitwiseAND(BITS - 1)
    chunks = (codes.groupBy(F.shiftright(at, 15).alias("chunk"))
              .agg(F.bitmap_construct_agg(at.bitwiseAND(CHUNK - 1)).alias("bits")))
    out = np.zeros(BITS // 8, np.uint8)
    for chunk, bits in chunks.collect():  # at most BITS / CHUNK rows
        out[chunk * CHUNK // 8 : (chunk + 1) * CHUNK // 8] = np.frombuffer(bits, np.uint8)
    return codes.sparkSession.sparkContext.broadcast(out)


def _held(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    at = codes & np.uint64(BITS - 1)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


# --- Counting -----------------------------------------------------------------------------


def _rows(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
    for lang, own in counts.items():
        phrases = pa.array(list(own), pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(own), pa.string()), phrases, pa.array(own.values(), pa.int64())], ["lang", "phrase", "a"])


def _count(batches: Iterator[pa.RecordBatch], phrases) -> Iterator[pa.RecordBatch]:
    """Adds up what ``phrases(langs, texts)`` finds, as pairs of a language and a list of phrases."""
    counts, held = {}, 0
    for batch in batches:
        for part, texts in blocks(batch):
            for lang, found in phrases(part.column("lang").to_pylist(), texts):
                own = counts.setdefault(lang, Counter())
                held -= len(own)
                own.update(found)
                held += len(own)
            if held > HELD:
                yield from _rows(counts)
                counts, held = {}, 0
    yield from _rows(counts)


def _words(langs: list[str], texts: Texts) -> Iterator[tuple[str, list[bytes]]]:
    data, ends = texts.data.tobytes().translate(PLAIN), texts.offsets
    for i, lang in enumerate(langs):
        yield lang, data[ends[i] : ends[i + 1]].split()


def word_counts(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Words (lang, phrase, a, code) found ``least`` times or more, and all words (n) of each language."""
    counted = texts.mapInArrow(lambda batches: _count(batches, _words), "lang string, phrase string, a long")
    words = staged(counted.groupBy("lang", "phrase").agg(F.sum("a").alias("a")), "words")

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, codes = _word_codes(batch.column("lang").to_pylist(), Texts.of([w.encode() for w in batch.column("phrase").to_pylist()]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes.view(np.int64))], [*batch.schema.names, "code"])

    frequent = words.where(F.col("a") >= least).mapInArrow(coded, "lang string, phrase string, a long, code long")
    return staged(frequent, "frequent-words"), staged(words.groupBy("lang").agg(F.sum("a").alias("n")), "languages")


def _neighbours(langs: list[str], texts: Texts, frequent: np.ndarray, open_words: np.ndarray) -> tuple:
    """Words, which of them are open, which have a frequent right neighbour in their piece, and the hashes of these pairs."""
    words, codes = _word_codes(langs, texts)
    pieces = np.cumsum(SEPARATOR[texts.data])[words.start] if len(codes) else codes
    known, opened = _held(frequent, codes), _held(open_words, codes)
    near = known[1:] & known[:-1] & (pieces[1:] == pieces[:-1]) & (words.doc[1:] == words.doc[:-1])
    return words, opened, near, mix(codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:])


def frequent_pairs(texts: DataFrame, frequent: Broadcast, open_words: Broadcast, least: int) -> DataFrame:
    """``code`` of neighbouring words, one of them open at least, that meet ``least`` times or more."""

    def emit(codes: list[np.ndarray]) -> pa.RecordBatch:
        code, a = np.unique(np.concatenate(codes), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(a)], ["code", "a"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part, own in blocks(batch):
                _, opened, near, pairs = _neighbours(part.column("lang").to_pylist(), own, frequent.value, open_words.value)
                held.append(pairs[near & (opened[1:] | opened[:-1])])
                size += len(held[-1])
                if size > 4 * HELD:
                    yield emit(held)
                    held, size = [], 0
        if size:
            yield emit(held)

    return texts.mapInArrow(scan, "code long, a long").groupBy("code").agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def phrase_counts(texts: DataFrame, frequent: Broadcast, open_words: Broadcast, pairs: Broadcast, least: int, most_words: int) -> DataFrame:
    """Phrases (lang, phrase, a) with an open word at one end, found ``least`` times or more."""

    def find(langs: list[str], texts: Texts) -> Iterator[tuple[str, list[bytes]]]:
        words, opened, near, codes = _neighbours(langs, texts, frequent.value, open_words.value)
        # Neighbours that are both too frequent to be open weren't counted and may stand inside a phrase.
        near &= _held(pairs.value, codes) | ~(opened[1:] | opened[:-1])
        data = texts.data.tobytes().translate(PLAIN)
        at = np.flatnonzero(near)
        for more in range(1, most_words):
            whole = at[opened[at] | opened[at + more]]
            cuts = np.searchsorted(words.doc[whole], np.arange(len(langs) + 1))
            spans = list(zip(words.start[whole].tolist(), words.end[whole + more].tolist()))
            for doc in np.flatnonzero(np.diff(cuts)):
                yield langs[doc], [b" ".join(data[a:b].split()) for a, b in spans[cuts[doc] : cuts[doc + 1]]]
            at = at[at + more < len(near)]
            at = at[near[at + more]]

    counted = texts.mapInArrow(lambda batches: _count(batches, find), "lang string, phrase string, a long")
    return counted.groupBy("lang", "phrase").agg(F.sum("a").alias("a")).where(F.col("a") >= least)


# --- Scores -------------------------------------------------------------------------------


def best_phrases(phrases: DataFrame, words: DataFrame, limits: DataFrame, top: int) -> DataFrame:
    """The ``top`` phrases of each language that don't always stand inside one longer phrase.

    Both ends of a phrase are open, so its parts and the phrases one word longer are all counted.
    ``limits`` has lang, n and the frequency ``most`` up to which words are open.
    """
    known = phrases.unionByName(words.select("lang", "phrase", "a"))
    split = phrases.withColumn("w", F.split("phrase", " ")).withColumn("k", F.size("w"))
    part = lambda start, length: F.array_join(F.slice("w", start, length), " ")
    inner = (split.where("k > 2").select("lang", F.explode(F.array(part(F.lit(1), F.col("k") - 1), part(F.lit(2), F.col("k") - 1))).alias("phrase"), F.col("a").alias("longer"))
             .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    free = split.join(inner, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a").drop("longer")
    cuts = free.select("lang", "phrase", "a", "w", "k", F.explode(F.sequence(F.lit(1), F.col("k") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("k") - F.col("cut")).alias("right"),
                       (F.col("k") == F.col("cut") + 1).alias("last"))
    count_of = lambda side, n: known.select("lang", F.col("phrase").alias(side), F.col("a").alias(n))
    scored = cuts.join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"]).join(limits, "lang")
    scored = scored.withColumn("score", F.expr("CAST(1000 * CAST(a AS DECIMAL(17, 0)) * CAST(n AS DECIMAL(16, 0)) AS DECIMAL(38, 0)) div (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))"))
    # The first and the last word are parts of the first and the last cut.
    both_open = ((F.col("cut") > 1) | (F.col("l") <= F.col("most"))) & (~F.col("last") | (F.col("r") <= F.col("most")))
    lowest = (scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("low"), F.every(both_open).alias("open"))
              .where("open").select("lang", "phrase", "a", "low.l", "low.r", "n", "low.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return lowest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, most_words: int = 5) -> DataFrame:
    """The best ``top`` phrases of 2 to ``most_words`` words, found ``least`` times or more, of each language.

    Columns: lang, rank, phrase, a, l, r, n, score. Phrases that only occur inside one longer
    phrase are left out; equal scores go by a, then by the phrase's bytes.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words, languages = word_counts(texts, least)
    frequent = _bitmap(words.select("code"))
    limits = languages.withColumn("most", F.greatest(F.floor(F.sqrt("n")), F.lit(least)).cast("long"))
    settled = []
    while True:
        opened = words.join(limits, "lang").where("a <= most")
        open_words = _bitmap(opened.select("code"))
        pairs = _bitmap(frequent_pairs(texts, frequent, open_words, least).select("code"))
        phrases = staged(phrase_counts(texts, frequent, open_words, pairs, least, most_words), "phrases")
        best = staged(best_phrases(phrases, words, limits, top), "best-phrases")
        for sent in (open_words, pairs):
            sent.unpersist()
        last = best.groupBy("lang").agg(F.count("*").alias("found"), F.min("score").alias("lowest"))
        # Scores only rise as more phrases join in, so the lowest one now says how far to go at most.
        bound = F.expr(f"IF(found >= {top}, CAST(1000 * CAST(n AS DECIMAL(20, 0)) AS DECIMAL(38, 0)) div greatest(lowest, 1), {UNLIMITED})")
        needed = F.when(F.coalesce("lowest", F.lit(0)) < 1, F.lit(UNLIMITED)).otherwise(bound)
        checked = staged(limits.join(last, "lang", "left").withColumn("needed", needed), "limits")
        settled.append(best.join(checked.where("needed <= most").select("lang"), "lang", "left_semi"))
        limits = checked.where("needed > most").select("lang", "n", F.col("needed").alias("most"))
        if limits.isEmpty():
            break
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
