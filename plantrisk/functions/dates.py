"""Date handling on text columns.

Dates arrive as text (``yyyy-MM-dd HH:mm:ss`` when clean, sometimes ``MM/dd/yyyy`` or without a
time). Published outputs cut them to the first ten characters and never parse them; analytics that
need calendar arithmetic parse only values whose first ten characters are a real ISO date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def day(c: Column | str) -> Column:
    """First ten characters of the text, NULL staying NULL. No parsing: '03/14/2011' stays."""
    return F.substring(F.col(c) if isinstance(c, str) else c, 1, 10)


def hhmm(c: Column | str) -> Column:
    """Positional time: characters 1-2 followed by 4-5, so '14:30' gives '1430' and '9:30' gives
    '9:0'. Malformed times are not repaired."""
    c = F.col(c) if isinstance(c, str) else c
    return F.concat(F.substring(c, 1, 2), F.substring(c, 4, 2))


def iso_date(c: Column | str) -> Column:
    """The first ten characters as a DATE when they form a real calendar day written yyyy-MM-dd,
    else NULL (wrong layout, impossible month or day, or NULL)."""
    d = day(c)
    return F.when(d.rlike(ISO_DAY_PATTERN), F.try_to_date(d, "yyyy-MM-dd"))


def is_iso_day(c: Column | str) -> Column:
    """True when the first ten characters are a real yyyy-MM-dd day; False otherwise, NULL included."""
    return F.coalesce(iso_date(c).isNotNull(), F.lit(False))


def plus_years(d: Column, years: int) -> Column:
    """Calendar years added to a DATE; 29 February lands on 28 February in a common year."""
    return F.add_months(d, 12 * years)
