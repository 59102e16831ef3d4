"""Respondent date text: month-first ``M/d/yyyy H:m`` in, day-first forms out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parts(c):
    c = _col(c)
    return [F.regexp_extract(c, PREFIX, i) for i in range(1, 6)]


def _valid_date(c) -> Column:
    month, day, year, hour, minute = _parts(c)
    text = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    ok = (month != "") & (hour.try_cast("int") <= 23) & (minute.try_cast("int") <= 59)
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def response_day(c) -> Column:
    """The calendar day of the date text, NULL when it has no valid date and time."""
    return _valid_date(c)


def response_time(c) -> Column:
    """The date and time as a UTC timestamp, NULL when invalid."""
    month, day, year, hour, minute = _parts(c)
    d = _valid_date(c)
    return F.when(d.isNotNull(), F.make_timestamp(year.try_cast("int"), month.try_cast("int"), day.try_cast("int"),
                                                   hour.try_cast("int"), minute.try_cast("int"), F.lit(0),
                                                   F.lit("UTC")))


def reformat_datetime(c) -> Column:
    """``dd/MM/yyyy HH:mm`` of the leading ``M/d/yyyy H:m`` part; NULL when invalid."""
    _month, _day, _year, hour, minute = _parts(c)
    d = _valid_date(c)
    return F.when(d.isNotNull(), F.concat(F.date_format(d, "dd/MM/yyyy"), F.lit(" "),
                                          F.lpad(hour, 2, "0"), F.lit(":"), F.lpad(minute, 2, "0")))


def swap_day_month(c) -> Column:
    """Month and day swapped by position around the last ``/``, time dropped.

    With p the 0-based position of the last ``/``: characters p-2..p, then p-5..p-4, a ``/``,
    then p+1..9. Empty when the text is NULL, empty, has no ``/`` or is too short."""
    c = _col(c)
    p = F.length(c) - F.locate("/", F.reverse(c))  # 0-based position of the last '/'
    ok = c.isNotNull() & (F.locate("/", c) > 0) & (p >= 5) & (F.length(c) >= 10) & (p + 1 <= 10)
    swapped = F.concat(F.substring(c, p - 1, 3), F.substring(c, p - 4, 2), F.lit("/"),
                       F.substring(c, p + 2, 9 - p))
    return F.when(ok, swapped).otherwise(F.lit(""))
