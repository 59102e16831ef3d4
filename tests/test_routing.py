"""Routing checks on a small survey made up for the test, with counts worked out by hand."""

from __future__ import annotations

import json

from golden import T0

from quire.plans import interviews


def test_broken_conditions_are_counted(spark, landing):
    area = lambda label, cond: f'<textarea label="{label}" cond="{cond}"><title>{label}</title></textarea>'
    radio = '<radio label="A"><title>A</title><row label="r1">Yes</row><row label="r2">No</row></radio>'
    box = '<checkbox label="U"><title>U</title><row label="r1">Work</row><row label="r2">Fun</row></checkbox>'
    conditions = {"T1": "A.r1", "T2": "not A.r1 and U.r2 or 0", "T3": "0", "T4": "1", "T5": "A.r9", "T6": "A.r1 and (U.r1)", "T7": "U.r1 or not U.r2"}
    questions = radio + box + "".join(area(q, c) for q, c in conditions.items())
    landing.docs([(1, "/landing/surveys/s1/surveyxml/s1_v1.xml", f'<survey version="1" remerged="x">{questions}</survey>', T0)])
    landing.names([("s1", "Travel")])
    lines = [{"uuid": "a", "status": "3", "A": "1", "T1": "t", "T3": "t", "T4": "t", "T7": "t"},
             {"uuid": "b", "status": "3", "a ": "2", "Ur2": "1", "T1": "t", "T4": "", "T5": "t"},
             {"uuid": "c", "status": "1", "A": "1", "Ur1": "1", "t2 ": "t"},
             {"uuid": "d", "status": "3"}]
    landing.lines({"/landing/surveys/s1/data/a.json": [json.dumps({"markers": "x_v1", **one}) for one in lines]})
    got = {r.qlabel: tuple(r)[2:] for r in interviews.check_routing(spark, landing.folder).collect()}
    counts = {"T1": (True, 1, 0), "T2": (True, 1, 1), "T3": (True, 1, 0), "T4": (True, 0, 2), "T5": (False, None, None), "T6": (False, None, None), "T7": (True, 0, 1)}
    assert {q: got[q] for q in conditions} == {q: (q, conditions[q], *counts[q]) for q in conditions}
