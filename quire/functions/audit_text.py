"""Detail texts of change records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def change_message(field: str, old: Column, new: Column) -> Column:
    """``<field> - from <old> to <new>`` with literal angle brackets; NULL prints empty."""
    return F.format_string(f"{field} - from <%s> to <%s>", F.coalesce(old, F.lit("")), F.coalesce(new, F.lit("")))


def option_message(old: Column, new: Column) -> Column:
    """``Old Value : <old>  New Value : <new> `` (two spaces before New, one trailing);
    a missing code prints ``null``."""
    return F.format_string("Old Value : <%s>  New Value : <%s> ", F.coalesce(old, F.lit("null")),
                           F.coalesce(new, F.lit("null")))
