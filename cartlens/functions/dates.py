"""Calendar helpers shared by the monthly and cohort analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_of(date: Column) -> Column:
    """First day of the calendar month of ``date`` (DATE; NULL stays NULL).

    ``trunc`` keeps the DATE type; ``date_trunc`` would return a timestamp in the
    session time zone.
    """
    return F.trunc(date, "month")


def months_between_months(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (both first days)."""
    return (
        (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
    ).cast("int")
