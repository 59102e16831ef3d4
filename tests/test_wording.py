"""Suggested labels against a comparison of all titles; the questions are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from fractions import Fraction

from golden import T0

from quire.operators.wording import suggest_labels
from quire.plans import catalogue


def _suggested(rows):
    """The suggestions by their definition, every question with every other."""
    titles, labels = defaultdict(set), defaultdict(set)
    for survey, question, title, label in rows:
        if question is not None:
            titles[survey, question].add(frozenset(re.findall(r"[^\W_]+", (title or "").lower())))
            labels[survey, question] |= {label} - {None}
    for key, own in titles.items():
        if not labels[key]:
            found = [(-Fraction(len(a & b), len(a | b)), min(labels[other])) for other in titles if labels[other] for a in own for b in titles[other] if a & b]
            less, label = min(found, default=(None, None))
            yield (*key, label, None if less is None else float(-less))


def test_suggestions_equal_a_comparison_of_all_titles(spark):
    draw = random.Random(9)
    words = [f"w{i}" for i in range(25)] + ["the", "The", "THE", "Straße", "почему", "42"] * 6
    title = lambda: draw.choice([" ", ", ", "-"]).join(draw.choices(words, k=draw.randint(1, 9))) + draw.choice(["", "?", " ..."])
    rows = [(f"s{i % 7}", f"Q{i % 90}", title(), draw.choice([None, None, "AGE", "GENDER", "COLOUR"])) for i in range(400)]
    rows = [r if int(r[1][1:]) % 3 == 0 else (*r[:3], None) for r in rows]
    rows += [("s1", "none", None, None), ("s1", "blank", " ?", None), ("s1", None, "w1", "AGE"), ("s1", "odd", "unheard of", None), ("s2", "untitled", None, "AGE")]
    table = spark.createDataFrame([*rows, *rows[:20]], "surveyid string, qlabel string, qtitle string, meta_label string")
    expected = sorted(_suggested(rows))
    assert sorted(map(tuple, suggest_labels(table).collect())) == expected and len(expected) > 200
    assert suggest_labels(table.where("meta_label IS NULL")).where("likeness IS NOT NULL OR meta_label IS NOT NULL").count() == 0


def test_labels_are_suggested_across_surveys(spark, landing):
    area = lambda label, title: f'<textarea label="{label}"><title>{title}</title></textarea>'
    survey = lambda *questions: f'<survey version="1" remerged="x">{"".join(questions)}</survey>'
    path = "/landing/surveys/{0}/surveyxml/{0}_v1.xml".format
    landing.docs([(1, path("s1"), survey(area("A", "How old are you?"), area("B", "Your name")), T0), (2, path("s2"), survey(area("X", "You are: how OLD?"), area("Y", "Colour")), T0)])
    landing.names([("s1", "Travel"), ("s2", "Food")])
    landing.mapping([("Travel", "A", "AGE", None, None), ("Travel", "A", "AGE", None, None)])
    got = sorted(map(tuple, catalogue.suggest_meta_labels(spark, landing.folder).collect()))
    assert got == [("s1", "B", None, None), ("s2", "X", "AGE", 1.0), ("s2", "Y", None, None)]
