"""Reading, melting and decoding response files."""

from __future__ import annotations

from golden import T0
from golden import DEFINITION_V2, DOC_PATH, RESPONSE_PATH, RESPONSES

from quire.plans import responses


def _golden(landing):
    landing.docs([(1, DOC_PATH, DEFINITION_V2, T0)])
    landing.names([("s1", "Travel")])
    landing.lines({RESPONSE_PATH: RESPONSES})
    return landing.folder


def test_decode_golden_case(spark, landing):
    folder = _golden(landing)
    got = sorted((r.createdUid, r.r_version, r.variable, r.value, r.label, r.Coalesced_Value, r.outcome)
                 for r in responses.decode_answers(spark, folder).collect())
    assert got == sorted([
        ("u1_s1", "v2", "Q1", "9", "Q1", "No", "decoded"),
        ("u1_s1", "v2", "Q2r1", "2", "Q2r1", "Good", "decoded"),
        ("u1_s1", "v2", "Q11", "Too far", "Q11", "Too far", "described"),
        ("u2_s1", "v1", "Q1", "1", "Q1", "1", "described"),
        ("u2_s1", "v1", "q7r1", "1", "Q7r1", "1", "described"),
        ("u2_s1", "v1", "ZZ", "x", None, "x", "unknown"),
        ("u3_s1", "v1", None, None, None, None, "none"),
    ])


def test_decode_by_respondent_version(spark, landing):
    folder = _golden(landing)
    rows = responses.decode_answers_respondent_version(spark, folder).where("variable = 'Q1'").collect()
    got = {(r.createdUid, r.outcome, r.Coalesced_Value) for r in rows}
    assert ("u2_s1", "decoded", "Yes") in got


def test_fact_columns_and_dates(spark, landing):
    folder = _golden(landing)
    fact = responses.build_response_fact(spark, folder)
    assert len(fact.columns) == 43
    rows = fact.collect()
    assert len(rows) == 7
    u1 = [r for r in rows if r.uuid == "u1" and r.variable == "Q1"][0]
    assert (u1.date, u1.dm_version, u1.dm_remerged, u1.survey_name, u1.values_title) == (
        "06/01/2024 14:28", "v2", "20240105_09:30", "Travel", "No")
    assert u1.title == "Own a bike?"


def test_melt_keeps_one_row_for_empty_respondent(spark, landing):
    folder = _golden(landing)
    m = responses.melt_responses(spark, folder).collect()
    per_line = {}
    for r in m:
        per_line.setdefault(r.line_no, []).append(r.variable)
    assert per_line[4] == [None]
    assert sorted(per_line[2]) == ["Q1", "Q11", "Q2r1"]


def test_bare_numbers_keep_their_text_and_bad_lines_are_quarantined(spark, landing):
    landing.lines({"/landing/surveys/s2/data/a.json": [
        '{"uuid":"n1","Q1":12.50,"Q2":-3e2,"Q3":"a, 7 \\"q\\" 8","Q4":true}',
        '{"uuid":"n2","Q1":"x"',
        "",
        '  ,{"uuid":"n3","Q1":"01"}  ',
    ], "/landing/surveys/s2/data/processed/old.json": ['{"uuid":"gone"}']})
    recs = {r.uuid: dict(r.answers) for r in responses.read_responses(spark, landing.folder).collect()}
    assert recs == {"n1": {"Q1": "12.50", "Q2": "-3e2", "Q3": 'a, 7 "q" 8', "Q4": "true"}, "n3": {"Q1": "01"}}
    bad = responses.bad_response_lines(spark, landing.folder).collect()
    assert [(b.line_no, b.n_bad_in_file) for b in bad] == [(2, 1)]


def test_marker_versions_examples(spark, landing):
    lines = [
        '{"uuid":"a","markers":"20161207_11:31_v40,x"}',
        '{"uuid":"b","markers":"a_v3"}',
        '{"uuid":"c","markers":"qualified,a_v30"}',
        '{"uuid":"d","markers":""}',
        '{"uuid":"e"}',
    ]
    landing.lines({"/landing/surveys/s3/data/m.json": lines})
    got = {r.line_no: (r.r_version, r.r_remerged, r.r_version_floor)
           for r in responses.marker_versions(spark, landing.folder).collect()}
    assert got == {1: ("v40", "20161207_11:31_v40", "v40"), 2: ("v3", "a_v3", "v26"),
                   3: ("v1", "v26", "v26"), 4: ("v1", "v26", "v26"), 5: ("v1", "v26", "v26")}


def test_reformat_dates(spark, landing):
    lines = [
        '{"uuid":"a","date":"12/07/2016 14:28","start_date":"1/7/2024 4:8"}',
        '{"uuid":"b","date":"31/12/2024 25:10"}',
        '{"uuid":"c","date":"02/30/2024 10:00:59"}',
        '{"uuid":"d","date":"01/02/2024 10:00:59"}',
        '{"uuid":"e","date":""}',
    ]
    landing.lines({"/landing/surveys/s3/data/d.json": lines})
    got = {r.line_no: (r.date_dmy, r.start_dmy, r.date_swapped)
           for r in responses.reformat_dates(spark, landing.folder).collect()}
    assert got[1] == ("07/12/2016 14:28", "07/01/2024 04:08", "07/12/2016")
    assert got[2][0] is None
    assert got[3][0] is None
    assert got[4][0] == "02/01/2024 10:00"
    assert got[5] == (None, None, "")


def test_resolve_version_examples(spark, landing):
    docs = []
    for i, v in enumerate((26, 27, 41)):
        docs.append((i, f"/landing/surveys/s1/surveyxml/s1_v{v}.xml", DEFINITION_V2.replace('version="2"', f'version="{v}"'), T0))
    landing.docs(docs)
    lines = [f'{{"uuid":"u{v}","markers":"x_v{v}"}}' for v in (22, 26, 27, 30, 55)]
    landing.lines({RESPONSE_PATH: lines})
    got = {r.r_version: r.dm_version for r in responses.resolve_version(spark, landing.folder).collect()}
    assert got == {"v22": "v26", "v26": "v26", "v27": "v27", "v30": None, "v55": None}


def test_trailing_text_or_second_object_makes_a_line_bad(spark, landing):
    landing.lines({"/landing/surveys/s2/data/t.json": [
        '{"uuid":"a"} trailing', '{"uuid":"b"}{"uuid":"c"}', '{"uuid":"d"}]', '{"uuid":"e"},{"uuid":"f"}',
        '{"uuid":"g"}']})
    good = [r.uuid for r in responses.read_responses(spark, landing.folder).collect()]
    bad = sorted(r.line_no for r in responses.bad_response_lines(spark, landing.folder).collect())
    assert good == ["g"]
    assert bad == [1, 2, 3, 4]
