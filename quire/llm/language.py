"""Language identification by compression.

Each language has a raw-content zstandard dictionary of sample text. A text is compressed with
each dictionary in turn, and the language whose dictionary makes it smallest wins. The score is
the winner's margin over the runner-up; a narrow margin marks the guess as unreliable.

Long texts are compressed whole, piece by piece, so that the dictionary and not the text's own
beginning predicts each piece.

Defined cases: a text that is null or has no letter is ``und`` with score 0; with one learned
language its score is 1; without any, every text is ``und``; of equally small results the
language with more learning documents wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.arrowtext import ALPHANUMERIC, LOWER

UNKNOWN = "und"
PIECE_BYTES = 4096
SHORT_BYTES = 256
#: Lower case, and one space for everything that is no letter; non-ASCII bytes stay.
_FOLD = bytes(int(LOWER[b]) if ALPHANUMERIC[b] and not 48 <= b < 58 else 32 for b in range(256))
_SPACES = re.compile(rb"  +")


def folded(text: str) -> bytes:
    return _SPACES.sub(b" ", text.encode().translate(_FOLD)).strip()


def language_samples(docs: DataFrame, dictionary_bytes: int = 64_000, docs_each: int = 256) -> dict[str, bytes]:
    """Sample text for each language of ``docs`` (lang, doc_id, text), at most ``dictionary_bytes`` each.

    The sample is bounded: of each language the ``docs_each`` documents with the smallest hashes,
    an equal share of each. Rows are thinned by hash before they are ranked, so a language with
    most of the rows costs no more than another.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text", F.xxhash64("doc_id", "text").alias("at"))
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, min(1.0, 4.0 * docs_each / n))])
    thin = known.where(F.pmod("at", F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    ranked = thin.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("at", "text"))).where(F.col("rank") <= docs_each)
    each = max(1, dictionary_bytes // docs_each)
    middle = F.substring("text", F.greatest(F.lit(1), (F.length("text") - 2 * each) / 2).cast("int"), F.lit(4 * each))
    pieces: dict[str, list[bytes]] = {}
    for r in ranked.select("lang", "rank", middle.alias("text")).orderBy("lang", "rank").collect():
        pieces.setdefault(r["lang"], []).append(folded(r["text"]))
    out = {}
    for lang, own in pieces.items():
        fair = max(each, dictionary_bytes // len(own))
        out[lang] = b" ".join(p[:fair] for p in own if p)[:dictionary_bytes]
    return dict(sorted(out.items(), key=lambda own: (-counts[own[0]], own[0])))


def _settings(strategy: int) -> zstandard.ZstdCompressionParameters:
    return zstandard.ZstdCompressionParameters(
        window_log=17, chain_log=14, hash_log=14, search_log=3, min_match=4, target_length=16, strategy=strategy,
        write_content_size=1, write_checksum=0, write_dict_id=0,
    )


class Compressors:
    """Prepared zstandard compressors for each language: a fast one, and for short texts a thorough one."""

    def __init__(self, samples: dict[str, bytes]):
        self.langs = list(samples)
        self.fast = [self._prepared(s, zstandard.STRATEGY_GREEDY) for s in samples.values()]
        self.thorough = [self._prepared(s, zstandard.STRATEGY_BTLAZY2) for s in samples.values()]

    @staticmethod
    def _prepared(sample: bytes, strategy: int) -> zstandard.ZstdCompressor:
        settings = _settings(strategy)
        known = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=known, compression_params=settings)

    def sizes(self, text: bytes) -> list[int]:
        pieces = [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]
        return [sum(len(c.compress(p)) for p in pieces) for c in (self.thorough if len(text) < SHORT_BYTES else self.fast)]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.langs or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        if len(self.langs) == 1:
            return self.langs[0], 1.0
        sizes = self.sizes(b" " + folded(text) + b" ")
        order = np.argsort(sizes, kind="stable")
        best, second = sizes[order[0]], sizes[order[1]]
        return self.langs[order[0]], (second - best) / max(second, 1)


def predict_language(docs: DataFrame, samples: dict[str, bytes], least_margin: float = 0.02) -> DataFrame:
    """doc_id with ``lang_pred``, ``score`` (0 to 1) and ``reliable``: the margin is at least ``least_margin``."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Compressors(samples)
        for batch in batches:
            found = [own.predict(t.as_py()) for t in batch.column("text")]
            score = np.array([s for _, s in found], float)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "lang_pred": pa.array([x for x, _ in found], pa.string()),
                "score": pa.array(score), "reliable": pa.array(score >= least_margin),
            })

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double, reliable boolean")


def held_out():
    """True for the quarter of documents that no sample is taken from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learns from three quarters of the labelled documents and predicts the language of all."""
    samples = language_samples(docs.where(~held_out()))
    return predict_language(docs, samples).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "reliable")
