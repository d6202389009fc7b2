"""Calendar parts of a sale date.

Names come from ``date_format`` with full-text patterns (``MMMM``, ``EEEE``);
``dayname``/``monthname`` would abbreviate. The week is the ISO week while the
year stays the calendar year, so 2023-01-01 is year 2023, week 52.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(d: Column) -> dict[str, Column]:
    """year, month, month_name, quarter, day_of_week (Monday 0), day_name,
    week_of_year (ISO) and is_weekend (0/1; 0 for a NULL date)."""
    weekday = F.weekday(d)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "quarter": F.quarter(d),
        "day_of_week": weekday,
        "day_name": F.date_format(d, "EEEE"),
        "week_of_year": F.weekofyear(d),
        "is_weekend": F.coalesce(weekday.isin(5, 6), F.lit(False)).cast("int"),
    }


def month_start(d: Column) -> Column:
    """First day of the month of ``d``."""
    return F.trunc(d, "month")


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier``'s month to ``later``'s month."""
    return ((F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))).cast("int")


def completed_years(start: Column, end: Column) -> Column:
    """Whole years from ``start`` to ``end``: 2020-02-29 to 2021-02-28 is 0."""
    before_anniversary = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start))
    )
    return (F.year(end) - F.year(start) - F.when(before_anniversary, 1).otherwise(0)).cast("int")


def padded_day_name(d: Column, width: int = 9) -> Column:
    """English day name right-padded with spaces to ``width`` characters."""
    return F.rpad(F.date_format(d, "EEEE"), width, " ")


def sunday_day_number(d: Column) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return (F.dayofweek(d) - 1).cast("int")
