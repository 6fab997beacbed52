"""Calendar key expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    datediff,
    dayofmonth,
    last_day,
    trunc,
    weekday,
    when,
)

OPENING_DAYS = 4
CLOSING_DAYS = 3


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before ``date_col``."""
    return trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month, which is much cheaper to group by than :func:`month_key`."""
    return trunc(date_col, "month")


def month_key(date_col: Column | str) -> Column:
    """Return the month as a ``yyyy-MM`` string."""
    return date_format(date_col, "yyyy-MM")


def is_business_day(date_col: Column | str) -> Column:
    """Return true for Monday to Friday. Holidays are not taken into account."""
    return weekday(date_col) < 5


def month_phase(date_col: Column | str) -> Column:
    """Classify a date as ``opening``, ``middle`` or ``closing`` within its month.

    Collections cluster at the start of a month and payments at the end.
    """
    return (
        when(dayofmonth(date_col) <= OPENING_DAYS, "opening")
        .when(datediff(last_day(date_col), date_col) < CLOSING_DAYS, "closing")
        .otherwise("middle")
    )
