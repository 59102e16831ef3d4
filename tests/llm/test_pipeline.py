"""The whole way from documents to packed sequences. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quire.llm import packing, passages, simhash, token_counts

draw = random.Random(12)
WORDS = [f"word{i}" for i in range(5000)]


def _text(n: int) -> str:
    return " ".join(draw.choices(WORDS, k=n))


def _tokenizer(name: str) -> tuple[str, Tokenizer]:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, name)
    return path, Tokenizer.from_file(path)


def _ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def _check_pieces(pieces, ids: dict[int, list[int]]) -> None:
    """Every id of every document lies in one piece, and sequences have neither gaps nor too many ids."""
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p.doc_id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    assert documents.keys() == ids.keys()
    for doc, own in documents.items():
        at = 0
        for p in sorted(own, key=lambda p: p.start):
            part = np.array(ids[doc][p.start : p.start + p.length], "<u4")
            assert (p.start, p.ids_crc32, p.doc_tokens) == (at, zlib.crc32(part.tobytes()), len(ids[doc]))
            at += p.length
        assert at == len(ids[doc])
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024


def test_documents_become_sequences(spark, tmp_path):
    path, library = _tokenizer("byte_bpe_50k.json")
    texts = {i: _text(draw.randint(60, 200)) + (" vileword awfulword you vileword" * 3 if i % 4 == 0 else "") for i in range(240)}
    passage = _text(80)
    texts |= {301: texts[1], 303: texts[3] + " more", 305: f"{_text(70)} {passage} {_text(70)}", 306: f"{_text(70)} {passage} {_text(70)}", 307: ""}
    spark.createDataFrame([(i, t, "en", "one", "x") for i, t in texts.items()], "doc_id long, text string, lang string, source string, _row string") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(240)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    sizes = {p.doc_id: p.doc_tokens for p in pieces}
    clean = {i for i in range(240) if i % 4} | {305, 306}
    assert sizes.keys() - {307} == clean, "toxic documents and copies go, all others stay"
    whole = {i: [*_ids(library, texts[i]), 0] for i in clean}
    assert {i for i in clean if sizes[i] != len(whole[i])} in ({305}, {306}), "one of two documents loses the passage that they share"
    intact = {i: ids for i, ids in whole.items() if sizes[i] == len(ids)}
    assert sum(p.length for p in pieces) == sum(sizes.values())
    assert all(p.ids_crc32 == zlib.crc32(np.array(intact[p.doc_id][p.start : p.start + p.length], "<u4").tobytes()) for p in pieces if p.doc_id in intact)


@pytest.fixture(scope="module")
def odd_texts():
    return {**{i: _text(draw.choice([1, 9, 200, 1500])) for i in range(90)}, 90: None, 91: "", 92: " \n", 93: "é中🎉 <|endoftext|> " * 600}


def test_pieces_and_counts_equal_the_tokenizer_library(spark, odd_texts):
    docs = spark.createDataFrame(list(odd_texts.items()), "doc_id long, text string").repartition(2)
    path, library = _tokenizer("byte_bpe_50k.json")
    _check_pieces(packing.pack_documents(docs, path).collect(), {i: [*_ids(library, t), 0] for i, t in odd_texts.items()})
    path, library = _tokenizer("word_bpe_49k.json")
    counts = {i: len(_ids(library, t)) for i, t in odd_texts.items()}
    assert {tuple(r) for r in token_counts.count_tokens(docs, path).collect()} == {(i, len((t or "").encode()), counts[i], counts[i] > 2048) for i, t in odd_texts.items()}
    assert any(n > 2048 for n in counts.values())


def test_groups_of_a_table(spark):
    base = _text(400)
    texts = {1: _text(90), 2: base, 3: base + " end", 4: None, 5: " ", 6: base.upper(), 7: _text(90)}
    found = {r.doc_id: r for r in simhash.group_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    codes = {i: int(r.fingerprint, 16) for i, r in found.items()}
    assert codes == dict(zip(texts, simhash.fingerprint_texts(list(texts.values()), 4).tolist(), strict=True))
    assert {i: r.component_id for i, r in found.items()} == {1: 1, 2: 2, 3: 2, 4: 4, 5: 4, 6: 2, 7: 7}


def test_stages_keep_columns_of_any_name(spark):
    rows = [(i, _text(80), f"r{i}", [i], f"l{i}", f"d{i}", i) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row string, _cuts array<int>, _left string, _document string, root long")
    for stage in (simhash.one_of_each, passages.without_passages):
        kept = stage(docs)
        assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == rows
