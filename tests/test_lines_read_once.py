"""Jobs that need both the records and the bad lines read and parse every response line once."""

from __future__ import annotations

import pytest

from golden import T0
from quire.plans.responses import build_response_fact
from quire.sources import responses as lines

SURVEY = '<survey version="1" remerged="x"><radio label="Q1"><title>Age</title><row label="r1" value="1">Young</row></radio></survey>'
A, B = "/landing/surveys/s1/data/a.json", "/landing/surveys/s1/data/b.json"


@pytest.fixture()
def parses(monkeypatch):
    """One entry for each time that a job has lines parsed."""
    found = []
    monkeypatch.setattr(lines, "_record_objects", lambda text, parse=lines._record_objects: found.append(text) or parse(text))
    return found


@pytest.fixture()
def survey(landing):
    landing.docs([(1, "/landing/surveys/s1/surveyxml/s1_v1.xml", SURVEY, T0)])
    landing.names([("s1", "Travel")])
    return landing


def test_fact_and_quarantine_come_from_one_pass(spark, survey, tmp_path, parses):
    # Made-up respondents: u1's line is repeated, u2 comes with two answers, one has no id, one no answer, and a line is cut off.
    survey.lines({A: ["[", '{"uuid":"u1","Q1":"1"},', '{"uuid":"u1","Q1":"1"},', '{"uuid":"u2","Q1":"1"},', '{"uuid":"u2","Q1":"7"}', "]"],
                  B: ['{"Q1":"1"}', '{"uuid":"u3","Q1":null}', '{"uuid":"u4","Q', ""]})
    fact = build_response_fact(spark, survey.folder, str(tmp_path))
    found = sorted(((r.uuid, r.variable, r.Coalesced_Value, r.survey_name) for r in fact.collect()), key=str)
    assert found == sorted([("u1", "Q1", "Young", "Travel"), ("u2", "Q1", "Young", "Travel"), ("u2", "Q1", "7", "Travel"),
                            (None, "Q1", "Young", "Travel"), ("u3", None, None, "Travel")], key=str)
    bad = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert [(r.path, r.line_no, r.surveyid, r.line, r.n_bad_in_file) for r in bad] == [(B, 3, "s1", '{"uuid":"u4","Q', 1)]
    assert len(parses) == 1


def test_no_lines_give_an_empty_fact(spark, survey, tmp_path):
    survey.lines({})
    assert build_response_fact(spark, survey.folder, str(tmp_path)).count() == 0
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 0
