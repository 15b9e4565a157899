"""Cleaning expressions: unit keys, reporting months, missing readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of a name: tab, line feed, vertical tab, form
# feed, carriage return, U+001C to U+001F, space, U+0085, no-break space, U+1680,
# U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A reporting month must be written exactly as yyyy-MM-dd.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strip_outer_ws(c: Column) -> Column:
    return F.btrim(c, F.lit(WHITESPACE))


def normalised_key(c: Column) -> Column:
    """Name with outer white space removed and letters upper-cased; null stays null."""
    return F.upper(strip_outer_ws(c))


def unit_key(c: Column) -> Column:
    """Unit key of a reporting unit name; a null name gives ''."""
    return F.coalesce(normalised_key(c), F.lit(""))


def report_month(c: Column) -> Column:
    """First day of the month of an exact, valid ``yyyy-MM-dd`` text; otherwise null."""
    return F.when(c.rlike(_ISO_DATE), F.trunc(c.try_cast("date"), "month")).cast("date")


def days_in_month(month: Column) -> Column:
    return F.dayofmonth(F.last_day(month)).cast("long")


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def month_text(month: Column) -> Column:
    """Reporting month as ``yyyy-MM`` text."""
    return F.date_format(month, "yyyy-MM")


def epoch_micros_of_date(d: Column) -> Column:
    """Microseconds since the epoch of a date's first instant in UTC, independent of the session time zone."""
    return F.unix_date(d).cast("long") * F.lit(86_400_000_000)


def whole_days_between(later_ts: Column, earlier_micros: Column) -> Column:
    """Whole days, rounded down, from an instant (epoch microseconds) to a timestamp."""
    return F.floor((F.unix_micros(later_ts) - earlier_micros) / F.lit(86_400_000_000)).cast("long")
