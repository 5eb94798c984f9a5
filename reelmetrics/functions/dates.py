"""Run dates and load timestamps."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_RUN_DATE = re.compile(r"\d{4}-\d{2}-\d{2}")


def validate_run_date(run_date: str) -> str:
    """Return `run_date` if it is a real calendar date written strictly as YYYY-MM-DD.

    Called before the date reaches any path, so text such as '../x' is refused.
    """
    if not isinstance(run_date, str) or not _RUN_DATE.fullmatch(run_date):
        raise ValueError(f"run date must be YYYY-MM-DD, got {run_date!r}")
    dt.date.fromisoformat(run_date)
    return run_date


def timestamp_literal(ts: dt.datetime | str) -> Column:
    """A TimestampType literal for a UTC wall-clock time (naive = UTC, aware = converted)."""
    if isinstance(ts, dt.datetime):
        if ts.tzinfo is not None:
            ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
        ts = ts.isoformat(sep=" ")
    return F.to_timestamp(F.lit(ts))


def day_after(run_date: str) -> str:
    """Midnight UTC at the end of a run date, as 'YYYY-MM-DD 00:00:00' text."""
    nxt = dt.date.fromisoformat(run_date) + dt.timedelta(days=1)
    return f"{nxt.isoformat()} 00:00:00"


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def iso_text(ts: Column) -> Column:
    """ISO-8601 text without zone, to the microsecond."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
