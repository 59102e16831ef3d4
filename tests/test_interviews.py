"""Jobs on whole interviews against plain Python; surveys and respondents are made up for the tests."""

from __future__ import annotations

import json
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from golden import T0

from quire.plans import interviews

OPTIONS = "".join(f'<row label="r{i}">Option {i}</row>' for i in range(1, 4))
QUESTIONS = "".join(f'<radio label="{q}"><title>{q}</title>{OPTIONS}</radio>' for q in ("A", "B", "C", "D"))
BOX = '<checkbox label="U"><title>Uses</title><row label="r1">Work</row></checkbox><textarea label="T"><title>Why</title></textarea>'
CLOSED = {"A", "B", "C", "D"}


def _interview(draw: random.Random, i: int) -> dict:
    a = draw.choice("123")
    answers = {"A": a, "B": {"1": "3", "2": "1", "3": "2"}[a], "C": draw.choice("1239"), "D": "1", "Ur1": draw.choice(["0", "1", ""]), "T": "free text"}
    kept = {q: v for q, v in answers.items() if draw.random() < 0.8}
    details = {"ipAddress": draw.choice(["10.0.0.1", "10.0.0.2", "10.0.1.7", "none", f"10.{i}.1.1"]), "vbrowser": draw.choice("xxxy"),
               "vos": draw.choice(["linux", "linux", "other", None]), "source": draw.choice(["web", "web", "mail"]), "vmobiledevice": draw.choice("00001")}
    return {"markers": f"x_v{draw.choice([1, 1, 1, 2])}", "uuid": draw.choice([f"u{i}", None]), **details, **kept}


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    return [_interview(draw, i) for i in range(150)] + [{"markers": "x_v1", "uuid": "lone", "vbrowser": "z"}, {"markers": "x_v7", "uuid": "later", "A": "1", "B": "1"}]


@pytest.fixture()
def folder(landing, rows):
    landing.docs([(v, f"/landing/surveys/s1/surveyxml/s1_v{v}.xml", f'<survey version="{v}" remerged="x">{QUESTIONS}{BOX}</survey>', T0) for v in (1, 2)])
    landing.names([("s1", "Travel")])
    old = {**rows[0], "uuid": "lone", "A": "1"}
    landing.lines({"/landing/surveys/s1/data/a.json": [json.dumps(r) for r in [old, *rows]]})
    return landing.folder


def _known(rows):
    """(version, closed answers, row) of the interviews that have a codebook."""
    for row in rows:
        if row["markers"] != "x_v7":
            closed = {k: v for k, v in row.items() if (k in CLOSED and v in "123") or (k == "Ur1" and v)}
            yield row["markers"][2:], closed, row


def _cramers_v(pairs):
    n, cells = len(pairs), Counter(pairs)
    a, b = Counter(x for x, _ in pairs), Counter(y for _, y in pairs)
    if min(len(a), len(b)) == 1:
        return None
    chi = sum((cells[x, y] - a[x] * b[y] / n) ** 2 / (a[x] * b[y] / n) for x in a for y in b)
    return math.sqrt(chi / n / (min(len(a), len(b)) - 1))


def test_associations_equal_the_textbook_formula(spark, folder, rows):
    both = defaultdict(list)
    for version, closed, _ in _known(rows):
        for a, b in combinations(sorted(closed), 2):
            both[version, a, b].append((closed[a], closed[b]))
    got = {(r.version, r.label_a, r.label_b): (r.n_respondents, r.cramers_v) for r in interviews.question_associations(spark, folder).collect()}
    assert got.keys() == both.keys() and {k[1] for k in got} >= {"A", "B", "C", "D"}
    for key, pairs in both.items():
        assert got[key] == (len(pairs), pytest.approx(_cramers_v(pairs), abs=1e-6)), key
    assert got["v1", "A", "B"][1] == pytest.approx(1) and got["v1", "A", "D"][1] is None


def _published(rows, k):
    left = []
    for version, closed, row in _known(rows):
        address = row.get("ipAddress", "")
        details = [address.rpartition(".")[0] or None, *(row.get(c) for c in ("vbrowser", "vos", "source", "vmobiledevice"))]
        left.append((version, details, tuple(sorted(closed.items()))))
    for lost in range(6):
        left = [(v, [None] * lost + d[lost:], c) for v, d, c in left]
        sizes = Counter((v, tuple(d)) for v, d, _ in left)
        yield from ((v, *d, c) for v, d, c in left if sizes[v, tuple(d)] >= k)
        left = [one for one in left if sizes[one[0], tuple(one[1])] < k]


@pytest.mark.parametrize("k", [1, 5, 40])
def test_published_details_are_shared_by_enough(spark, folder, rows, k):
    got = interviews.anonymise_responses(spark, folder, k)
    assert got.columns == ["surveyid", "version", "network", "vbrowser", "vos", "source", "vmobiledevice", "answers"]
    found = Counter((*r[1:7], tuple(sorted(r.answers.items()))) for r in got.collect())
    assert found == Counter(_published(rows, k))
    shared = Counter()
    for row, n in found.items():
        shared[row[:6]] += n
    assert min(shared.values()) >= k
