"""Calendar-month arithmetic on DATE values.

Months are floored before they are compared, so 31 January and
1 February are one month apart. Everything works on ``DateType``:
``date_trunc`` would turn a timestamp without time zone into a zoned one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a timestamp or date."""
    return F.trunc(F.to_date(ts), "month")


def month_number(d: Column | str) -> Column:
    """A month as one integer, ``year * 12 + month``."""
    d = F.col(d) if isinstance(d, str) else d
    return F.year(d) * 12 + F.month(d)


def cohort_index(month: Column | str, cohort: Column | str) -> Column:
    """Calendar months from the cohort month to ``month``, starting at 1."""
    return (month_number(month) - month_number(cohort) + 1).cast("bigint")


def month_label(d: Column | str) -> Column:
    """English three-letter month and four-digit year, such as ``Dec 2021``."""
    return F.date_format(d, "MMM yyyy")
