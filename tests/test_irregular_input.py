"""Irregular definitions, response lines and versions: each is handled on its own terms and
never at the cost of its neighbours. All documents and answers are made up for the tests."""

from __future__ import annotations

import glob

from golden import T0

from quire.plans import catalogue, definitions, publish, responses
from quire.sources.definitions import parse_document


def _path(version: int) -> str:
    return f"/landing/surveys/s1/surveyxml/s1_v{version}.xml"


def _survey(version: int, body: str) -> str:
    return f'<survey version="{version}" remerged="20240105_09:30">{body}</survey>'


QUESTION = '<radio label="Q1"><title>Own a bike?</title><row label="r1" value="7  7">Yes</row><row label="r2">No</row></radio>'
UNLABELLED = '<text><title>Anything else?</title></text>'


def test_deep_nesting_and_doctype_in_a_comment_are_accepted():
    deep = parse_document(_survey(1, "<block>" * 5000 + QUESTION + "</block>" * 5000))
    assert deep["status"] == "ok" and [q["label"] for q in deep["questions"]] == ["Q1"]
    assert parse_document("<!-- <!DOCTYPE x> -->" + _survey(1, QUESTION))["status"] == "ok"


def test_a_doctype_is_rejected_before_entities_are_expanded():
    found = parse_document('<!DOCTYPE survey [<!ENTITY a "b">]>' + _survey(1, "&a;"))
    assert found == {"status": "malformed", "reason": "document has a DOCTYPE"}


def test_lines_that_are_not_json_are_bad(spark, landing):
    lines = ["{'uuid':'a','Q1':'12'}", '{"uuid": NaN}', '{"uuid": "b", "Q1": -Infinity}', '{"uuid": "c", "Q1": 12.50}']
    landing.lines({"/landing/surveys/s1/data/a.json": lines})
    assert sorted(r.line_no for r in responses.bad_response_lines(spark, landing.folder).collect()) == [1, 2, 3]
    good = responses.melt_responses(spark, landing.folder).where("variable = 'Q1'").collect()
    assert [r.value for r in good] == ["12.50"]


def test_a_newest_version_without_variables_has_an_empty_catalogue(spark, landing):
    landing.names([("s1", "Travel")])
    hidden = QUESTION.replace("<radio ", '<radio where="notdp" ')
    landing.docs([(2, _path(2), _survey(2, QUESTION), T0), (10, _path(10), _survey(10, hidden), T0)])
    assert [r.version for r in definitions.latest_versions(spark, landing.folder).collect()] == ["v10"]
    assert catalogue.build_latest_catalogue(spark, landing.folder).count() == 0


def test_codes_and_padded_fields_are_exported_as_written(spark, landing, tmp_path):
    landing.names([("s1", "Travel")])
    padded = QUESTION.replace('label="r2"', 'label="r2" alt="  No  "')
    landing.docs([(1, _path(1), _survey(1, padded), T0)])
    codes = {r.values_value for r in definitions.flatten_radio_rows(spark, landing.folder).collect()}
    assert codes == {"7  7", "2"}
    rows = publish.write_codebook_delimited(spark, landing.folder, str(tmp_path / "csv")).collect()
    assert "  No  " in {r.altRowTitle for r in rows}
