"""Whether a question, row, column or option is hidden from respondents.

An item is hidden when its ``where`` attribute names one of the reporting-only places
below or its display condition contains a ``0``. NULL attributes never hide.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words of a ``where`` attribute that keep an item out of the respondent's view.
HIDING_WHERE_WORDS = ["execute", "report", "none", "data", "summary"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _where_hides(where: Column) -> Column:
    test = F.lit(False)
    for word in HIDING_WHERE_WORDS:
        test = test | F.coalesce(where.contains(word), F.lit(False))
    return test


def hidden(where, cond) -> Column:
    """Lenient rule: a hiding word in ``where`` or any ``0`` in ``cond``."""
    where, cond = _col(where), _col(cond)
    return _where_hides(where) | F.coalesce(cond.contains("0"), F.lit(False))


def hidden_strict(where, cond) -> Column:
    """Strict rule: a hiding word in ``where``, or ``cond`` equal to ``0`` or containing
    ``and 0`` followed by a space, a quote or the end."""
    where, cond = _col(where), _col(cond)
    zero = (cond == "0") | cond.rlike(r"and 0([ \"']|$)")
    return _where_hides(where) | F.coalesce(zero, F.lit(False))
