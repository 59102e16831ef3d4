"""Answers are many times as many as respondents, so jobs leave them in the tasks that read them."""

from __future__ import annotations

import contextlib
import glob
import io
import re

import pytest
from pyspark.sql import functions as F

from golden import T0
from quire.operators import responses as R
from quire.operators.consolidate import RECORD_COLUMNS, current_records
from quire.operators.decode import decode
from quire.operators.interviews import closed_answers
from quire.operators.restate import changed_answers
from quire.operators.wording import nearest_labels
from quire.plans import catalogue, responses
from quire.schemas import FACT_COLUMNS, RESPONSE_LINES_SCHEMA
from quire.sources.responses import line_texts, parse_record, respondent_records
from quire.sources.sinks import read_fact_avro, write_fact_avro
from quire.sources.tables import Tables


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture()
def no_small_tables(spark):
    """Tables as they are at size: none is small enough for Spark to broadcast it by itself."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def fact_rows(spark, n_tasks: int):
    rows = spark.range(0, 30, 1, n_tasks)
    return rows.select(*[F.lit("s1").alias(c) if c == "surveyid" else F.col("id").cast("string").alias(c) for c in FACT_COLUMNS])


def test_equal_answers_of_respondents_alike_count_once(spark):
    people = spark.createDataFrame([("a", {"q1": "1", "q2": "2"}), ("a", {"q2": "2", "q3": None}), ("b", {"q1": "1"}), (None, {}), (None, {})],
                                   "uid string, answers map<string,string>")
    for by in [(), ("uid",)]:
        found = sorted(map(tuple, R.distinct_answers(people, "uid", by=by).collect()), key=str)
        assert found == sorted([("a", "q1", "1"), ("a", "q2", "2"), ("b", "q1", "1"), (None, None, None)], key=str)


def test_respondents_stay_where_they_are(spark, no_small_tables):
    people = spark.createDataFrame([("a", {"q1": "1"}), ("a", {"q1": "1"}), ("b", {"q1": "1"})], "uid string, answers map<string,string>")
    answers = R.distinct_answers(people, "uid")
    assert answers.count() == 2
    assert "SortMergeJoin" not in plan(answers)


def test_only_answers_that_differ_are_compared(spark, monkeypatch):
    taken = []
    monkeypatch.setattr(R, "melt", lambda people, *keep, melt=R.melt: taken.append(people.count()) or melt(people, *keep))
    people = spark.createDataFrame([*[("a", {"q1": "1"})] * 3, ("b", {"q1": "1"}), ("b", {"q1": "2"})], "uid string, answers map<string,string>")
    assert sorted(map(tuple, R.distinct_answers(people, "uid").collect())) == [("a", "q1", "1"), ("b", "q1", "1"), ("b", "q1", "2")]
    assert sorted(taken) == [1, 2]


def test_versions_come_to_the_respondents(spark, no_small_tables):
    people = spark.createDataFrame([("s", "v1"), ("s", "v3"), ("t", "v1")], "surveyid string, r_version string")
    resolved = R.resolve_versions(people, spark.createDataFrame([("s", "v2"), ("s", "v3")], "surveyid string, version string"))
    assert sorted((r.surveyid, r.r_version, r.dm_version) for r in resolved.collect()) == [("s", "v1", "v2"), ("s", "v3", "v3"), ("t", "v1", None)]
    assert "SortMergeJoin" not in plan(resolved)


def test_only_answers_that_read_differently_are_counted(spark, no_small_tables):
    answers = spark.createDataFrame([("s", "v2", "q", "1"), ("s", "v2", "q", "1"), ("s", "v2", "text", "typed"), ("s", "v1", "q", "1")],
                                    "surveyid string, r_version string, variable string, value string")
    codebook = spark.createDataFrame([("s", "v2", "q", "1", "Yes")], "surveyid string, version string, label string, values_value string, values_title string")
    affected = spark.createDataFrame([("s", "v2", 2, "v1", 1)], "surveyid string, new string, new_version int, old string, old_version int")
    changed = changed_answers(answers, codebook, affected)
    assert [(r.r_version, r.value, r.old_texts, r.new_texts, r.n_answers) for r in changed.collect()] == [("v2", "1", ["1"], ["Yes"], 2)]
    # The answers are joined before anything is shuffled.
    above_answers, *joined = plan(changed).split("BroadcastHashJoin")
    assert joined and above_answers.count("HashAggregate") + above_answers.count("SortAggregate") >= 2


def test_codebooks_come_to_the_answers(spark, no_small_tables):
    answers = spark.createDataFrame([("s", "q", "1")], "surveyid string, variable string, value string")
    codebook = spark.createDataFrame([("s", "v1", "q", "1", "Yes")], "surveyid string, version string, label string, values_value string, values_title string")
    decoded = decode(answers, codebook, {"text": F.col("values_title")}, {}, None, describe_by_version=False)
    assert [r.text for r in decoded.collect()] == ["Yes"]
    assert "SortMergeJoin" not in plan(decoded)


def test_closed_answers_stay_in_their_interview(spark, no_small_tables):
    interviews = spark.createDataFrame([("s", "v1", 1, "u", {"q": "1", "box": "x", "empty": "", "text": "1", "none": None}), ("s", "v2", 2, "w", {"q": "1"})],
                                       "surveyid string, version string, line_id long, uuid string, answers map<string,string>")
    codebook = spark.createDataFrame([("s", "v1", "q", "1", "radio"), ("s", "v1", "q", "2", "radio"), ("s", "v1", "box", None, "checkbox"),
                                      ("s", "v1", "empty", None, "checkbox"), ("s", "v1", "none", None, "checkbox")],
                                     "surveyid string, version string, label string, values_value string, type string")
    closed = closed_answers(interviews, codebook)
    assert {r.line_id: [tuple(a) for a in r.closed] for r in closed.collect()} == {1: [("box", "x"), ("q", "1")], 2: []}
    assert "Generate" not in plan(closed) and "SortMergeJoin" not in plan(closed)


SURVEY = '<survey version="1" remerged="x"><radio label="Q1"><title>Age</title><row label="r1" value="1">Young</row></radio></survey>'


@pytest.fixture()
def one_survey(landing):
    landing.docs([(1, "/landing/surveys/s1/surveyxml/s1_v1.xml", SURVEY, T0)])
    landing.names([("s1", "Travel")])
    landing.mapping([("Travel", "Q1", "AGE", None, None)])
    landing.lines({"/landing/surveys/s1/data/a.json": ['{"uuid":"u1","date":"02/07/2023 04:50","Q1":"1"}', '{"uuid":"u2","date":"02/07/2023 04:50","Q1":"1"}']})
    return landing.folder


def test_meta_labels_come_to_the_answers(spark, one_survey, no_small_tables):
    counted = catalogue.meta_label_answers(spark, one_survey)
    assert [tuple(r) for r in counted.collect()] == [("AGE", "s1", 2, 2)]
    assert re.search(r"\w+Join", plan(counted.select("*")))[0] == "BroadcastHashJoin"


def test_only_respondents_that_come_again_are_compared(spark, landing, one_survey):
    # Made-up respondents: u2 comes in two files, u3 gives an answer twice, u4's line is repeated, and one has no id.
    landing.lines({"/landing/surveys/s1/data/a.json": ['{"uuid":"u1","Q1":"1"}', '{"uuid":"u2","Q1":"1"}', '{"uuid":"u3","Q1":"1","Q1":"1"}',
                                                       '{"uuid":"u4","Q1":"1"}', '{"uuid":"u4","Q1":"1"}', '{"Q1":"1"}'],
                   "/landing/surveys/s1/data/b.json": ['{"uuid":"u2","Q1":"1"}']})
    resp = responses.Responses(Tables(spark, one_survey))
    decoded = responses.decoded_answers(resp.respondents, resp.latest_codebook, coded_only=True)
    assert {r.createdUid: r.again for r in decoded.collect()} == {"u1_s1": False, "u2_s1": True, "u3_s1": True, "u4_s1": False, None: False}
    assert [r.n_respondents for r in responses.option_counts(decoded).collect()] == [4]


def test_survey_names_come_to_the_respondents(spark, one_survey, no_small_tables, monkeypatch):
    plans = []
    monkeypatch.setattr(R, "distinct_answers", lambda people, *keep, by=(), take=R.distinct_answers: plans.append(plan(people)) or take(people, *keep, by=by))
    fact = catalogue.prefix_codebook_columns(spark, one_survey)
    assert {(r.survey_name, r.datamap_label) for r in fact.collect()} == {("Travel", "Q1")}
    assert "SortMergeJoin" not in plans[0]


def test_titles_that_meet_are_not_sorted(spark):
    titles = spark.createDataFrame([(["how", "old"],), (["name"],)], "words array<string>")
    labelled = spark.createDataFrame([(["old"], "B"), (["how"], "A"), (["old", "young"], "A")], "words array<string>, meta_label string")
    nearest = nearest_labels(titles, labelled)
    steps = re.findall(r"\w+Aggregate|\w+Join", plan(nearest))
    assert [tuple(r) for r in nearest.collect()] == [(["how", "old"], "A", 0.5)]
    assert steps[steps.index(next(s for s in steps if s.endswith("Join"))) - 1] == "HashAggregate"


def test_records_of_different_respondents_stay_where_they_are(spark, no_small_tables):
    texts = line_texts(spark.createDataFrame(
        [(i, "/landing/surveys/s1/data/a.json", i, f'{{"uuid":"{uuid}","Q1":"{i}"}}', T0) for i, uuid in enumerate(["a", "b", "a", "", ""])], RESPONSE_LINES_SCHEMA))
    current = current_records(respondent_records(texts).select(*RECORD_COLUMNS))
    assert sorted((r.line_id, r.n_lines) for r in current.collect()) == [(1, 1), (2, 2), (3, 1), (4, 1)]
    assert "Union" in plan(current) and "SortMergeJoin" not in plan(current)


def test_fact_is_stored_small(spark, tmp_path):
    write_fact_avro(fact_rows(spark, 2), str(tmp_path / "fact"))
    files = glob.glob(f"{tmp_path}/fact/p_survey=s1/*.avro")
    assert files and all(b"zstandard" in open(f, "rb").read(4000) for f in files)
    assert read_fact_avro(spark, str(tmp_path / "fact")).count() == 30


def test_numbers_keep_their_text(spark):
    texts = ['{"a":12.50,"b":7}', '{"a" : -0}', '{"a":1e5}', '{"a":12345678901234567890}', '{"a":7,"b":"x"}']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_record("t").alias("m")).collect()
    assert [r.m for r in rows] == [{"a": "12.50", "b": "7"}, {"a": "-0"}, {"a": "1e5"}, {"a": "12345678901234567890"}, {"a": "7", "b": "x"}]
