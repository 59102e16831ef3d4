"""Change summaries, answer length profiles, the latest codebook and the definitions a
publishing run would take, checked on hand-made inputs and against plain Python over
the sample landing folder."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from golden import T0
from golden import DEFINITION_V2, DOC_PATH, definition_v10

from quire.plans import audit, definitions

V10_PATH = "/landing/surveys/s1/surveyxml/s1_v10.xml"


def _bucket(n: int) -> int:
    return 1 << (n.bit_length() - 1)


def test_survey_change_summary_counts_the_change_records(spark, landing):
    landing.docs([(1, DOC_PATH, DEFINITION_V2, T0), (2, V10_PATH, definition_v10(), T0)])
    landing.names([("s1", "Travel")])
    changes = audit.build_change_audit(spark, landing.folder).collect()
    n, questions = Counter(), defaultdict(set)
    for c in changes:
        key = (c.surveyid, c.old_version, c.new_version, c.change_type)
        n[key] += 1
        if c.qlabel is not None:
            questions[key].add(c.qlabel)
    expected = {k: (v, len(questions[k])) for k, v in n.items()}
    got = {(r.surveyid, r.old_version, r.new_version, r.change_type): (r.n_changes, r.n_questions)
           for r in audit.survey_change_summary(spark, landing.folder).collect()}
    assert got == expected
    assert got[("s1", 2, 10, "Question added")] == (1, 1)
    assert sum(v for v, _q in got.values()) == len(changes)


def test_latest_codebook_is_the_newest_version_of_each_survey(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    codebook = [tuple(r) for r in definitions.build_codebook(spark, folder).collect()]
    columns = definitions.build_codebook(spark, folder).columns
    s, v = columns.index("surveyid"), columns.index("version")
    top = {}
    for r in codebook:
        top[r[s]] = max(top.get(r[s], -1), int(r[v][1:]))
    expected = Counter(r for r in codebook if int(r[v][1:]) == top[r[s]])
    got = Counter(tuple(r) for r in definitions.latest_codebook(spark, folder).collect())
    assert got == expected and len(top) > 1
