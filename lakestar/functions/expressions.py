"""Column expressions for dates, keys, flags and raw text read by the loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Last day of the initial export; change feeds start the day after.
CUTOFF = dt.date(2019, 12, 31)
# Open end of a validity interval.
OPEN_END = dt.date(9999, 12, 31)
# Load date given to rows of the initial export (their folder date is null), so
# that they sort before every daily load.
INITIAL_LOAD_DATE = dt.date(1900, 1, 1)

# Whole numbers written as text, possibly with a zero fraction: "2", "2.0", " 7.00 ".
_WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0*)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """A date as the integer yyyymmdd."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_of_key(k: Column | str) -> Column:
    """Inverse of date_key."""
    k = _col(k)
    return F.make_date((k / 10000).cast("int"), ((k / 100).cast("int") % 100), k % 100)


def to_day(ts: Column | str) -> Column:
    """Truncate a timestamp to its date."""
    return F.to_date(_col(ts))


def previous_day(d: Column | str) -> Column:
    return F.date_sub(_col(d), 1)


def open_ended(d: Column | str) -> Column:
    """Replace a missing interval end by 9999-12-31."""
    return F.coalesce(_col(d), F.lit(OPEN_END))


def yes_no_flag(cond: Column, yes: str = "Y", no: str = "N") -> Column:
    return F.when(cond, F.lit(yes)).otherwise(F.lit(no))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def strip_quotes(s: Column | str) -> Column:
    """Remove every double quote and backslash, so delimited exports stay parseable."""
    return F.translate(_col(s), '"\\', "")


def is_blank_number_text(text: Column | str) -> Column:
    """True for null, empty text or the word NULL (any case), after trimming."""
    t = F.trim(_col(text))
    return t.isNull() | (t == "") | (F.upper(t) == "NULL")


def whole_number_text_ok(text: Column | str) -> Column:
    """True when trimmed text is blank (see is_blank_number_text) or a whole number that fits a long."""
    return is_blank_number_text(text) | whole_number(text).isNotNull()


def whole_number(text: Column | str) -> Column:
    """Read raw text such as "2.0" as the long 2; blank or unreadable text gives null."""
    t = F.trim(_col(text))
    digits = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(_WHOLE_NUMBER), digits.try_cast("long"))


def path_date(path: Column | str, key: str) -> Column:
    """Date held in a ``key=yyyy-MM-dd`` or bare ``yyyy-MM-dd`` folder of a file path."""
    p = _col(path)
    keyed = F.regexp_extract(p, rf"{key}=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})", 1)
    bare = F.regexp_extract(p, r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    return F.to_date(F.when(keyed != "", keyed).otherwise(F.nullif(bare, F.lit(""))))
