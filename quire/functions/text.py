"""Text cleaning and the composition of variable names and titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAG = r"<[^>]*>"
CONTROL = r"[\x00-\x1F]"
EDGE_CONTROL_OR_SPACE = r"^[\x00-\x20]+|[\x00-\x20]+$"
EDGE_WHITESPACE = r"^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_empty(c) -> Column:
    """NULL for an empty string, the value otherwise."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def clean_text(c) -> Column:
    """Publishable text: drops ``<...>`` markup, deletes characters below U+0020 (so a lone
    newline joins two words), turns runs of two or more spaces into one, trims spaces.
    Other characters, U+00A0 included, are kept; an empty result is NULL. Idempotent."""
    c = _col(c)
    s = F.regexp_replace(c, TAG, "")
    s = F.regexp_replace(s, CONTROL, "")
    s = F.regexp_replace(s, " {2,}", " ")
    s = F.btrim(s, F.lit(" "))
    return null_if_empty(s)


def strip_tags_and_controls(c) -> Column:
    """Markup and control characters removed, spacing untouched; empty is NULL."""
    c = _col(c)
    s = F.regexp_replace(F.regexp_replace(c, TAG, ""), CONTROL, "")
    return null_if_empty(s)


def collapse_and_trim(c) -> Column:
    """Whitespace runs of two or more become one space and the ends are trimmed of
    characters up to U+0020; used for condition attributes. Empty is NULL."""
    c = _col(c)
    s = F.regexp_replace(c, r"\s{2,}", " ")
    s = F.regexp_replace(s, EDGE_CONTROL_OR_SPACE, "")
    return null_if_empty(s)


def trim_whitespace(c) -> Column:
    """Leading and trailing white space (spaces, tabs, line breaks) removed."""
    return F.regexp_replace(_col(c), EDGE_WHITESPACE, "")


def collapse_whitespace(c) -> Column:
    """Trimmed, with every white-space run turned into one space."""
    return F.regexp_replace(trim_whitespace(c), r"\s+", " ")


def compose_label(*parts) -> Column:
    """Variable name: the question, row and column labels joined with hyphens removed."""
    return F.translate(F.concat_ws("", *[_col(p) for p in parts]), "-", "")


def compose_title(col_title, row_title, question_title) -> Column:
    """``column - row - question``; an empty or ``-`` column or row title is skipped."""
    def part(c):
        c = _col(c)
        return F.when(c.isNotNull() & (c != "") & (c != "-"), c)
    return F.concat_ws(" - ", part(col_title), part(row_title), F.coalesce(_col(question_title), F.lit("")))
