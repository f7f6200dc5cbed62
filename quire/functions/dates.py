"""Partial dates as written by genealogists, and calendar ages between dates.

A partial date is day-month-year, month-year or year. It stands for the
first day of its period; the precision says which form it had.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January to December.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)
MONTH_ABBREVIATIONS = tuple(name[:3] for name in MONTH_NAMES)

_MONTH = "|".join(MONTH_NAMES + MONTH_ABBREVIATIONS)
# The whole text: optional "d Month " or "Month " before a four-digit year,
# single spaces, capitalised English month names in full or three letters.
PARTIAL_DATE_PATTERN = rf"^(?:(?:(\d{{1,2}}) )?({_MONTH}) )?(\d{{4}})$"

DAYS_PER_YEAR = 365.25


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_partial_date(text: Column | str) -> Column:
    """``struct<parsed: date, precision: string>`` for a partial date text.

    Missing day or month becomes 1. Text in any other form, an impossible
    day (31 April, 29 February in a common year) or null gives nulls.
    """
    t = _col(text)
    tokens = F.split(t, " ")
    n = F.size(tokens)
    month = F.when(n == 1, F.lit(1)).otherwise(
        F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]),
                         F.substring(F.element_at(tokens, -2), 1, 3)))
    day = F.when(n == 3, F.element_at(tokens, 1)).otherwise(F.lit("1"))
    iso = F.concat_ws("-", F.element_at(tokens, -1), month.cast("string"), day)
    # Strict parsing rejects impossible days such as 31 April.
    parsed = F.when(t.rlike(PARTIAL_DATE_PATTERN), F.try_to_date(iso, "yyyy-M-d"))
    precision = F.when(parsed.isNotNull(),
                       F.element_at(F.array(F.lit("year"), F.lit("month"), F.lit("day")), n))
    return F.struct(parsed.alias("parsed"), precision.alias("precision"))


def parse_date(text: Column | str) -> Column:
    """The date a partial date text stands for, or null."""
    t = _col(text)
    tokens = F.split(t, " ")
    n = F.size(tokens)
    month = F.when(n == 1, F.lit(1)).otherwise(
        F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]),
                         F.substring(F.element_at(tokens, -2), 1, 3)))
    day = F.when(n == 3, F.element_at(tokens, 1)).otherwise(F.lit("1"))
    iso = F.concat_ws("-", F.element_at(tokens, -1), month.cast("string"), day)
    return F.when(t.rlike(PARTIAL_DATE_PATTERN), F.try_to_date(iso, "yyyy-M-d"))


def calendar_months(a: Column | str, b: Column | str) -> Column:
    """Whole calendar months from date ``a`` to date ``b``, signed.

    A month counts once its day of month is reached; going backwards a
    month counts once the day of month is passed.
    """
    a, b = _col(a), _col(b)
    m = (F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)
    short = (b >= a) & (F.dayofmonth(b) < F.dayofmonth(a))
    over = (b < a) & (F.dayofmonth(b) > F.dayofmonth(a))
    return m - F.when(short, 1).otherwise(0) + F.when(over, 1).otherwise(0)


def calendar_age(a: Column | str, b: Column | str) -> Column:
    """Age in years from ``a`` to ``b``: whole months / 12 + remaining days / 365.25.

    The remaining days count from ``a`` plus the whole months (day clipped
    to the month end) to ``b``. Null when either date is null.
    """
    a, b = _col(a), _col(b)
    m = calendar_months(a, b)
    days = F.datediff(b, F.add_months(a, m))
    return m / F.lit(12.0) + days / F.lit(DAYS_PER_YEAR)


def calendar_period(a: Column | str, b: Column | str) -> Column:
    """``struct<years, months, days>`` from ``a`` to ``b``; parts share the sign.

    Adding the years, then the months, then the days to ``a`` gives ``b``.
    """
    a, b = _col(a), _col(b)
    m = calendar_months(a, b)
    years = ((m - m % 12) / 12).cast("int")
    months = (m - years * 12).cast("int")
    days = F.datediff(b, F.add_months(a, m)).cast("int")
    return F.when(a.isNotNull() & b.isNotNull(),
                  F.struct(years.alias("years"), months.alias("months"), days.alias("days")))
