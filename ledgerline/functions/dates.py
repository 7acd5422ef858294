"""Date parsing and month keys for text dates as the feeds deliver them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_date(text, fmt: str) -> Column:
    """Parse text with one pattern; null when it does not fit."""
    return F.try_to_date(_col(text), fmt)


def iso_date(text) -> Column:
    """Text that is exactly yyyy-MM-dd (a real calendar day) as a date, else null.

    A shape check plus Spark's own string-to-date cast: the same result as
    parsing with the pattern, without a formatter per row.
    """
    t = _col(text)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), t.try_cast("date"))


def feed_date(text) -> Column:
    """First ten characters read as yyyy-MM-dd (drops ' 00:00:00' and offsets)."""
    return iso_date(F.substring(_col(text), 1, 10))


def listing_date(text) -> Column:
    """A constituents 'date first added': yyyy-MM-dd or MMM d, yyyy, a trailing ' (...)' note ignored."""
    core = F.regexp_replace(_col(text), r" \(.*\)$", "")
    return F.coalesce(try_date(core, "yyyy-MM-dd"), try_date(core, "MMM d, yyyy"))


def review_date_text(author_info) -> Column:
    """The date part of a review's author line: the text before the first ' - '."""
    return F.split_part(_col(author_info), F.lit(" - "), F.lit(1))


def review_date(date_text) -> Column:
    """A review date: time of day dropped, 'Sept' read as Sep, then one of three patterns."""
    t = F.regexp_replace(_col(date_text), r"\s+\d{1,2}:\d{2}(:\d{2})?$", "")
    t = F.regexp_replace(t, r"\bSept\b", "Sep")
    return F.coalesce(try_date(t, "d MMM yyyy"), try_date(t, "MMM d, yyyy"),
                      try_date(t, "yyyy-MM-dd"))


def statement_date(text) -> Column:
    """A statement period end: exactly yyyy-MM-dd."""
    return iso_date(text)


def month_key(date) -> Column:
    """yyyy-MM of a date."""
    return F.date_format(_col(date), "yyyy-MM")


def dated_within(text: str, start: dt.date, end: dt.date) -> Column:
    """Whether a feed's date text lies in [start, end).

    The same window on the raw text reaches the Parquet scan; the date then decides.
    """
    day = feed_date(text)
    on_text = (F.col(text) >= start.isoformat()) & (F.col(text) < end.isoformat())
    return on_text & (day >= F.lit(start)) & (day < F.lit(end))
