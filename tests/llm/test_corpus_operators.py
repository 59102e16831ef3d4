"""Operators on whole tables against brute force, with null, empty and repeated rows and
columns whose names clash. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.llm import fingerprints, html_text, language, mixing, packing, passages, simhash, token_counts, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, size int, code int, toxic string"
draw = random.Random(6)
VOCABULARY = [f"word{i}" for i in range(4000)]


def _text(n: int) -> str:
    return " ".join(draw.choices(VOCABULARY, k=n))


@pytest.fixture(scope="module")
def rows():
    out = [(i, _text(draw.randint(1, 300)), None, f"s{i % 5}", 1, 2, "x") for i in range(60)]
    out += [(100, None, None, None, None, None, None), (101, "", "en", "s1", 1, 1, "x"), (None, _text(30), None, "s2", 1, 1, "x")]
    return out + [out[5], out[5], (200, out[7][1], "en", "s9", 1, 1, "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_simhash_groups_equal_brute_force(spark):
    codes, pick = set(), np.random.default_rng(5)
    for size in (1, 2, 3, 45, 120):
        base = int(pick.integers(0, 2**63))
        codes |= {base ^ sum({1 << int(b) for b in pick.integers(0, 64, pick.integers(0, 6))}) for _ in range(size)}
    every = np.array(sorted(codes), np.uint64)
    group = {c: c for c in codes}
    for c in codes:
        for near in every[np.bitwise_count(every ^ np.uint64(c)) <= 4].tolist():
            old, new = group[near], group[c]
            group = {k: new if v == old else v for k, v in group.items()} if old != new else group
    table = spark.createDataFrame([(int(np.uint64(c).astype(np.int64)),) for c in codes], "code long")
    roots = {r.node: r.root for r in simhash.connected_components(simhash.close_pairs(table, 4)).collect()}
    found, wanted = defaultdict(set), defaultdict(set)
    for c in codes:
        signed = int(np.uint64(c).astype(np.int64))
        found[roots.get(signed, signed)].add(c)
        wanted[group[c]].add(c)
    assert set(map(frozenset, found.values())) == set(map(frozenset, wanted.values()))


def test_one_document_of_each_group_stays(docs, rows):
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    found = [(r.doc_id, r.text) for r in kept.collect()]
    assert len(found) == len({r[1] or "" for r in rows}) and 200 not in [i for i, _ in found]


def test_edited_texts_take_the_following_document(spark, docs, rows):
    order = sorted(((r[0], r[1] or "") for r in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    wanted = []
    for i, (doc_id, text) in enumerate(order):
        half = len(text) // 2
        wanted.append((doc_id, hashlib.sha256((text[: len(text) - half] + order[(i + 1) % len(order)][1][:half]).encode()).hexdigest()))
    for ranges in (1, 4):
        found = fingerprints.compare_with_edits(docs, ranges).select("doc_id", "edited_sha256").collect()
        assert sorted(map(str, map(tuple, found))) == sorted(map(str, wanted))


def test_fuzzy_passages_are_found_and_cut(spark):
    shared = _text(90).split(" ")
    edited = [*shared[:40], "new", *shared[41:70], *shared[71:]]
    texts = [f"{_text(50)} {' '.join(shared)} {_text(9)}", f"{' '.join(edited)} {_text(80)}", _text(200), " ".join(shared), None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("row", F.lit(1))
    found = passages.find_passages(table).collect()
    assert {i for r in found for i in (r.doc_id, r.source_doc_id)} == {0, 1, 3}
    assert all(r.n_words >= 85 and r.alike > 0.9 for r in found)
    left = {r.doc_id: r.text for r in passages.without_passages(table).collect()}
    assert left[2] == texts[2] and {4, 5} <= set(left)
    assert sum(f" {shared[5]} {shared[6]} {shared[7]} " in f" {t} " for t in left.values()) == 1


def test_passages_meet_though_their_parts_stand_in_earlier_documents(spark):
    texts = []
    for _ in range(6):
        words = _text(60).split(" ")
        parts = [f"{_text(20)} {' '.join(p)} {_text(20)}" for p in (words[:30], words[30:])]
        texts.append([*parts, *(f"{_text(20)} {' '.join(words)} {_text(20)}" for _ in range(2))])
    # Of many possible ids, each takes the one that puts the parts first and the whole passages last.
    named = spark.createDataFrame([(g, k, t) for g, group in enumerate(texts) for k, t in enumerate(group)], "g int, k int, text string")
    ids = named.crossJoin(spark.range(60).withColumnRenamed("id", "n")).withColumn("doc_id", (F.col("g") * 4 + F.col("k")) * 60 + F.col("n"))
    order = F.xxhash64("doc_id", "text")
    chosen = ids.groupBy("g", "k", "text").agg(F.when(F.col("k") < 2, F.min_by("doc_id", order)).otherwise(F.max_by("doc_id", order)).alias("doc_id"))
    table = spark.createDataFrame(chosen.collect(), chosen.schema)
    group = {r.doc_id: (r.g, r.k) for r in table.collect()}
    found = {(group[r.doc_id][0], frozenset((group[r.doc_id][1], group[r.source_doc_id][1]))) for r in passages.find_passages(table).where("n_words >= 58").collect()}
    assert found == {(g, frozenset((2, 3))) for g in range(6)}


def test_sources_are_cut_at_their_budget(docs, rows):
    found = mixing.mix_sources(docs, ["doc_id", "source"]).collect()
    assert len(found) == len(rows)
    taken, target = defaultdict(int), {}
    for r in found:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r["size"]
    assert all(taken[s] == int(t) for s, t in target.items())
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(docs.repartition(2), ["doc_id", "source"]).collect()))
    mixed = mixing.mixed_documents(docs)
    words = mixed.select(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0]
    assert mixed.columns == docs.columns and words == sum(taken.values())


def test_targets_share_what_capped_sources_leave():
    assert [float(t) for t in mixing.targets([10, 100, 100], [5, 2, 1])] == [30.0, 120.0, 60.0]
    assert mixing.targets([], []) == [] and mixing.targets([0, 0], [5, 2]) == [0, 0]


def test_any_number_of_sources_is_mixed(spark):
    sizes = [(i * i) % 97 * 3 for i in range(50)]
    few = spark.createDataFrame([(i, f"s{i:02}", "w " * n) for i, n in enumerate(sizes)], "doc_id long, source string, text string")
    found = {r.doc_id: (r.target, r.taken) for r in mixing.mix_sources(few, ["doc_id"]).collect()}
    wanted = mixing.targets(sizes, [(5, 2, 1)[i % 3] for i in range(50)])
    assert found == {i: (float(t), int(t)) for i, t in enumerate(wanted)}
    many = spark.range(100_001).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("source"), F.lit("a b c d e f g h").alias("text"))
    n, target = mixing.mix_sources(many, ["doc_id"]).agg(F.count("*"), F.sum("target")).first()
    assert n == 100_001 and target == pytest.approx(8 * n)


def test_toxicity_chain_on_held_out_texts(spark):
    marked = [(i, _text(40) + (" Vileword!" if i % 4 == 0 else ""), int(i % 4 == 0), int(i % 8 != 0)) for i in range(400)]
    table = spark.createDataFrame(marked, "doc_id long, text string, toxic int, quality int")
    chain = toxicity.fit_toxicity(table.select("doc_id", "text"), table.where("doc_id < 300").drop("text"), {"toxic": "toxic = 1", "both": "toxic = 1 AND quality = 0"})
    new = table.where("doc_id >= 300").select("doc_id", "text", F.lit("own").alias("toxic"))
    kept = toxicity.without_category(new, chain, "toxic")
    assert kept.columns == new.columns and {r.doc_id for r in kept.collect()} == {i for i in range(300, 400) if i % 4}
    none = toxicity.fit_toxicity(table, table.where("false"), {"toxic": "toxic = 1"})
    assert toxicity.without_category(new, none, "toxic").count() == 100


def test_empty_tables(spark, docs):
    empty = docs.where("false")
    tokenizers = os.environ.get("TOKENIZER_DIR", "")
    results = [
        simhash.group_documents(empty), simhash.one_of_each(empty), passages.find_passages(empty), passages.without_passages(empty),
        mixing.mix_sources(empty, ["doc_id"]), mixing.mixed_documents(empty), fingerprints.compare_with_edits(empty, 3),
        language.identify_languages(empty), html_text.extract_text(empty.withColumnRenamed("text", "html"), ["doc_id"]),
        packing.pack_documents(empty, f"{tokenizers}/byte_bpe_50k.json"), token_counts.count_tokens(empty, f"{tokenizers}/word_bpe_49k.json"),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_language_held_out_accuracy(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = language.identify_languages(table).join(table.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95


def test_best_chain_within_the_gap_equals_brute_force():
    for size in (1, 2, 9, 60):
        runs = np.array(sorted((draw.randint(0, 300), draw.randint(0, 300), draw.randint(5, 40), draw.randint(1, 5)) for _ in range(size)))
        best = []
        for x, y, _, seeds in runs.tolist():
            gaps = [(value, x - a - n, y - b - n) for value, (a, b, n, _) in zip(best, runs.tolist())]
            best.append(seeds + max([0, *(v - passages.GAP_COST * (g + h) for v, g, h in gaps if 0 <= g <= passages.MOST_GAP and 0 <= h <= passages.MOST_GAP)]))
        first = runs[passages.chain(runs)[0]]
        skipped = (first[1:, :2] - first[:-1, :2] - first[:-1, 2:3]).sum()
        assert first[:, 3].sum() - passages.GAP_COST * skipped == pytest.approx(max(best))
