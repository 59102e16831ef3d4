"""Flattening questionnaire definitions into codebook records."""

from __future__ import annotations

from golden import T0
from golden import CODEBOOK_V2, DEFINITION_V2, DOC_PATH, NAME, SURVEY

from quire.plans import catalogue, definitions


def _golden(landing):
    landing.docs([(1, DOC_PATH, DEFINITION_V2, T0)])
    landing.names([(" S1 ", " Travel "), ("s1", "Voyage")])
    return landing.folder


def test_codebook_golden_case(spark, landing):
    folder = _golden(landing)
    cb = definitions.build_codebook(spark, folder)
    rows = cb.collect()
    got = sorted((r.type, r.qlabel, r.label, r.row, r.col, r.title, r.values_value, r.values_title,
                  r.values_label) for r in rows)
    assert got == sorted(CODEBOOK_V2)
    assert {r.version for r in rows} == {"v2"}
    assert {r.surveyname for r in rows} == {NAME}
    assert {r.surveyid for r in rows} == {SURVEY}
    assert {r.remerged for r in rows} == {"20240105_09:30"}


def test_latest_catalogue_collapses_options(spark, landing):
    folder = _golden(landing)
    cat = catalogue.build_latest_catalogue(spark, folder).collect()
    assert len(cat) == 16
    assert len({r.label for r in cat}) == 16


def test_axis_items_positions_after_exclusion(spark, landing):
    folder = _golden(landing)
    items = definitions.extract_axis_items(spark, folder).where("qlabel = 'Q-1'").orderBy("position").collect()
    assert [(i.label, i.position, i.code, i.text) for i in items] == [
        ("r1", 1, "1", "Yes"), ("r2", 2, "9", "No"), ("r3", 3, "3", "Other")]


def test_drop_excluded_lists_notdp_items(spark, landing):
    folder = _golden(landing)
    rows = definitions.drop_excluded(spark, folder).collect()
    assert [(r.qlabel, r.axis, r.label, r.where) for r in rows] == [("Q-1", "row", "r0", "notdp")]


def test_expand_loops(spark, landing):
    folder = _golden(landing)
    rows = sorted(definitions.expand_loops(spark, folder).collect(), key=lambda r: r.iteration)
    assert [(r.iteration, r.qlabel, r.qtitle, list(r.rows)) for r in rows] == [
        ("a", "L_a", "Seen Alpha", ["r1"]), ("b", "L_b", "Seen Beta", ["r1", "r2"])]


def test_clean_text_strips_markup(spark, landing):
    folder = _golden(landing)
    got = {r.qlabel: r.qtitle for r in definitions.clean_text(spark, folder).collect()}
    assert got["Q-1"] == "Own a bike?"
    assert got["Q11"] == "Why not?"


def test_malformed_and_doctype_documents_are_rejected(spark, landing):
    bad = '<survey version="3"><radio label="Q1"><title>Cut'
    doctype = '<!DOCTYPE survey [<!ENTITY x "boom">]><survey version="4"><radio label="Q1"><title>&x;</title></radio></survey>'
    landing.docs([(1, DOC_PATH, DEFINITION_V2, T0), (2, "/landing/surveys/s1/surveyxml/s1_v3.xml", bad, T0),
                  (3, "/landing/surveys/s1/surveyxml/s1_v4.xml", doctype, T0)])
    rejects = {r.doc_id for r in definitions.definition_rejects(spark, landing.folder).collect()}
    assert rejects == {2, 3}
    versions = {r.version for r in definitions.extract_questions(spark, landing.folder).collect()}
    assert versions == {"v2"}


def test_later_copy_of_a_version_is_ignored(spark, landing):
    import datetime as dt
    later = DEFINITION_V2.replace("<title>Rate</title>", "<title>Other text</title>")
    landing.docs([(5, DOC_PATH, later, T0 + dt.timedelta(days=1)), (9, DOC_PATH, DEFINITION_V2, T0),
                  (7, "/landing/surveys/s1/surveyxml/processed/s1_v2.xml", later, T0 - dt.timedelta(days=1))])
    q = definitions.extract_questions(spark, landing.folder)
    assert {r.doc_id for r in q.collect()} == {9}
