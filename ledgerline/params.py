"""Default run parameters shared by the jobs.

Every job takes these as keyword arguments; the defaults describe the
standard daily run over one sector.
"""

from __future__ import annotations

import datetime as _dt

# Sector the daily run extracts, compared exactly (case and spaces count).
SECTOR = "Financials"
# First trade date the price extract keeps.
PRICE_START = _dt.date(2021, 1, 1)
# End of the price window unless a run date is passed: every landed bar counts.
PRICE_END = _dt.date(9999, 12, 31)
# Day that reports about one day or about ages look back from when a caller does not pass
# one.  Pass the real run date in production; this default keeps example runs reproducible.
DEFAULT_AS_OF = _dt.date(2022, 6, 17)
# Month calendar: first month and number of months.
CALENDAR_START = "2012-01"
CALENDAR_MONTHS = 400


def to_date(value) -> _dt.date:
    """Accept a date, datetime or ISO text and return a date."""
    if value is None:
        raise ValueError("a date is required")
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])
