"""Text cleaning for review fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_chars(text, chars: str = "-=") -> Column:
    """Delete every occurrence of the given characters, inside words too; no trimming."""
    return F.translate(_col(text), chars, "")


def author_part(author_info) -> Column:
    """The author of '<date> - <author> - ...': the second ' - ' part, null without one."""
    parts = F.split(_col(author_info), " - ", -1)
    return F.when(F.size(parts) >= 2, F.get(parts, 1))


def is_blank(c) -> Column:
    """True for null or empty text."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def terms(text) -> Column:
    """Lower-cased words: cut at every character that is not a Unicode letter or digit."""
    return F.filter(F.split(F.lower(_col(text)), r"[^\p{L}\p{Nd}]+", -1), lambda t: F.length(t) > 0)
