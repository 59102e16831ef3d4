"""Two versions of one questionnaire that differ once for every type of change (made up for the test)."""

from __future__ import annotations

import pytest

from golden import T0
from quire.operators import audit as A
from quire.plans import definitions
from quire.schemas import CHANGE_TYPES


def _version(n: int, body: str) -> str:
    return f'<survey version="{n}">{body}</survey>'


def _question(tag: str, label: str, title: str, items: str = "", **more: str) -> str:
    return f'<{tag} label="{label}"' + "".join(f' {k}="{v}"' for k, v in more.items()) + f"><title>{title}</title>{items}</{tag}>"


def _items(tag: str, *items: tuple) -> str:
    return "".join(f'<{tag} label="{label}"' + "".join(f' {k}="{v}"' for k, v in more.items()) + f">{text}</{tag}>" for label, text, more in items)


OLD = _version(1, "".join([
    _question("text", "GONE", "Gone"), _question("number", "TYPE", "Type"), _question("textarea", "TEXT", "Was"),
    _question("text", "HIDE", "Hide"), _question("text", "BACK", "Back", cond="0"),
    _question("checkbox", "ROWS", "Rows", _items("row", ("r1", "One", {}), ("r2", "Two", {}), ("r3", "Three", {"cond": "0"}), ("r4", "Four", {}))),
    _question("checkbox", "COLS", "Cols", _items("row", ("r", "Row", {})) + _items(
        "col", ("c1", "One", {}), ("c2", "Two", {}), ("c3", "Three", {"where": "execute"}), ("c4", "Four", {}))),
    _question("radio", "OPTS", "Opts", _items(
        "row", ("o1", "One", {"value": "1"}), ("o2", "Two", {"value": "2"}), ("o3", "Three", {"value": "3", "cond": "0"}), ("o4", "Four", {"value": "4"})))]))
NEW = _version(2, "".join([
    _question("checkbox", "NEW", "New", _items("row", ("r1", "Any", {}))), _question("textarea", "TYPE", "Type"), _question("textarea", "TEXT", "Is"),
    _question("text", "HIDE", "Hide", cond="0"), _question("text", "BACK", "Back"),
    _question("checkbox", "ROWS", "Rows", _items("row", ("r1", "Uno", {}), ("r3", "Three", {}), ("r4", "Four", {"cond": "0"}), ("r5", "Five", {}))),
    _question("checkbox", "COLS", "Cols", _items("row", ("r", "Row", {})) + _items(
        "col", ("c1", "Uno", {}), ("c3", "Three", {}), ("c4", "Four", {"where": "execute"}), ("c5", "Five", {}))),
    _question("radio", "OPTS", "Opts", _items(
        "row", ("o1", "One", {"value": "9"}), ("o3", "Three", {"value": "3"}), ("o4", "Four", {"value": "4", "cond": "0"}), ("o5", "Five", {"value": "5"})))]))

CHANGES = {
    "question_added": ("NEW", None, "New"),
    "question_deleted": ("GONE", None, "Gone"),
    "question_type_changed": ("TYPE", None, "Question Type - from <number> to <textarea>"),
    "question_text_changed": ("TEXT", None, "Title - from <Was> to <Is>"),
    "question_hidden": ("HIDE", None, "Hide"),
    "question_reinstated": ("BACK", None, "Back"),
    "row_added": ("ROWS", "r5", "Five"),
    "row_deleted": ("ROWS", "r2", "Two"),
    "row_hidden": ("ROWS", "r4", "Four"),
    "row_reinstated": ("ROWS", "r3", "Three"),
    "row_text_changed": ("ROWS", "r1", "Row Title - from <One> to <Uno>"),
    "column_added": ("COLS", "c5", "Five"),
    "column_deleted": ("COLS", "c2", "Two"),
    "column_hidden": ("COLS", "c4", "Four"),
    "column_reinstated": ("COLS", "c3", "Three"),
    "column_text_changed": ("COLS", "c1", "Column Title - from <One> to <Uno>"),
    "option_added": ("OPTS", "o5", "Old Value : <null>  New Value : <5> "),
    "option_deleted": ("OPTS", "o2", "Old Value : <2>  New Value : <null> "),
    "option_recoded": ("OPTS", "o1", "Old Value : <1>  New Value : <9> "),
    "option_hidden": ("OPTS", "o4", "Four"),
    "option_reinstated": ("OPTS", "o3", "Three"),
}


@pytest.fixture()
def versions(landing):
    landing.docs([(n, f"/landing/surveys/s1/surveyxml/s1_v{n}.xml", xml, T0) for n, xml in ((1, OLD), (2, NEW))])
    landing.names([("s1", "Travel")])
    return landing


def _found(changes) -> list[tuple]:
    return sorted(((r.change_type, r.qlabel, r.item, r.detail) for r in changes.collect()), key=str)


def test_every_change_is_found_once_and_nothing_else(spark, versions, monkeypatch):
    codebook = definitions.build_codebook(spark, versions.folder)
    expected = {change: (CHANGE_TYPES[change], *row) for change, row in CHANGES.items()}
    assert len(expected) == len(CHANGE_TYPES)
    assert _found(A.change_records(codebook)) == sorted(expected.values(), key=str)
    joined, join = [], A._joined
    monkeypatch.setattr(A, "_joined", lambda old, new, keys, aggs: (joined.append(keys[-1]), join(old, new, keys, aggs))[1])
    for change, row in expected.items():
        joined.clear()
        assert _found(A.change_records(codebook, only=change)) == [row]
        assert len(joined) == 1 + (not change.startswith("question") and change.endswith(("_added", "_deleted")))
