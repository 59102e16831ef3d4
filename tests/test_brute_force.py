"""Answer decoding and answer reports checked against plain Python over the same inputs
(the parsed records and the codebook), on the smallest sample landing folder."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from quire.plans import definitions, responses
from quire.sources.tables import Tables


def _version_no(v):
    return int(v[1:]) if v and v[:1] == "v" and v[1:].isdigit() else None


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    codebook = [r.asDict() for r in definitions.build_codebook(spark, folder).collect()]
    melted = [r.asDict() for r in responses.Responses(Tables(spark, folder)).melted.collect()]
    return folder, codebook, melted


def _latest(codebook):
    top = {}
    for r in codebook:
        n = _version_no(r["version"])
        if n is not None and n > top.get(r["surveyid"], -1):
            top[r["surveyid"]] = n
    return [r for r in codebook if _version_no(r["version"]) == top.get(r["surveyid"])]


def _decode(melted, latest):
    coded = defaultdict(set)
    named = defaultdict(set)
    for r in latest:
        if r["values_value"] is not None:
            coded[(r["surveyid"], r["label"], r["values_value"], r["version"])].add(
                (r["label"], r["qlabel"], r["qtitle"], r["values_title"], r["values_value"]))
        if r["label"] is not None:
            named[(r["surveyid"], r["label"].strip(" ").lower())].add((r["label"], r["qlabel"], r["qtitle"]))
    out = set()
    for a in melted:
        base = (a["surveyid"], a["path"], a["record"], a["session"], a["createdUid"], a["r_version"], a["variable"],
                a["value"])
        if a["variable"] is None:
            out.add(base + ("none",) + (None,) * 5 + (None,))
            continue
        hits = coded.get((a["surveyid"], a["variable"], a["value"], a["r_version"]))
        if hits:
            for h in hits:
                out.add(base + ("decoded",) + h + (h[3],))
            continue
        described = named.get((a["surveyid"], a["variable"].strip(" ").lower()))
        if described:
            for h in described:
                out.add(base + ("described",) + h + (None, None, a["value"]))
        else:
            out.add(base + ("unknown",) + (None,) * 5 + (a["value"],))
    return out


def test_decode_answers_equals_plain_python(spark, sample):
    folder, codebook, melted = sample
    expected = _decode(melted, _latest(codebook))
    got = [tuple(r) for r in responses.decode_answers(spark, folder).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected
    outcomes = Counter(r[8] for r in got)
    assert outcomes["decoded"] > 0 and outcomes["described"] > 0 and outcomes["unknown"] > 0


def test_option_frequencies_equal_plain_python(spark, sample):
    folder, codebook, melted = sample
    decoded = [r for r in _decode(melted, _latest(codebook)) if r[8] == "decoded"]
    uids, answers = defaultdict(set), Counter()
    for r in decoded:
        key = (r[0], r[9], r[14])
        answers[key] += 1
        if r[4] is not None:
            uids[key].add(r[4])
    expected = {k: (len(uids[k]), n) for k, n in answers.items()}
    got = {(r.surveyid, r.label, r.Coalesced_Value): (r.n_respondents, r.n_answers)
           for r in responses.option_frequencies(spark, folder).collect()}
    assert got == expected


def test_unknown_variables_equal_plain_python(spark, sample):
    folder, codebook, melted = sample
    known = {(r["surveyid"], r["label"].strip(" ").lower()) for r in codebook if r["label"] is not None}
    n, uids = Counter(), defaultdict(set)
    for a in melted:
        if a["variable"] is not None and (a["surveyid"], a["variable"].strip(" ").lower()) not in known:
            n[(a["surveyid"], a["variable"])] += 1
            if a["createdUid"] is not None:
                uids[(a["surveyid"], a["variable"])].add(a["createdUid"])
    expected = {k: (c, len(uids[k])) for k, c in n.items()}
    got = {(r.surveyid, r.variable): (r.n_answers, r.n_respondents)
           for r in responses.unknown_variables(spark, folder).collect()}
    assert got == expected


def test_word_count_equals_plain_python(spark, sample):
    import re
    folder, _codebook, _melted = sample
    texts = responses.open_end_answers(spark, folder).collect()
    expected = Counter()
    for t in texts:
        for w in re.split(r"[^A-Za-z0-9_]+", t.value):
            if w:
                expected[(t.surveyid, w)] += 1
    got = {(r.surveyid, r.word): r.n for r in responses.word_count(spark, folder).collect()}
    assert got == dict(expected)


def test_melt_law_and_partition_independence(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    recs = responses.read_responses(spark, folder).collect()
    expected = sum(max(1, sum(v is not None for v in r.answers.values())) for r in recs)
    assert responses.melt_responses(spark, folder).count() == expected
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = Counter(tuple(r) for r in responses.option_frequencies(spark, folder).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = Counter(tuple(r) for r in responses.option_frequencies(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
