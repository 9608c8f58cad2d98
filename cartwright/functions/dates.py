"""Date parsing and calendar helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwright.config import DATE_LAYOUTS

_MICROS_PER_DAY = 86_400_000_000


def parse_date(col: Column | str, layouts: Sequence[tuple[str, str]] = DATE_LAYOUTS) -> Column:
    """Parse text into a date using the first layout whose shape guard matches.

    The guard checks the whole, untrimmed string; the parse rejects impossible days
    such as 2023-02-30. Anything else, including '' and NULL, gives NULL. Uses
    ``try_to_date`` so that ANSI mode never raises on bad input.
    """
    c = F.col(col) if isinstance(col, str) else col
    out = None
    for pattern, guard in layouts:
        parsed = F.try_to_date(c, pattern)
        out = F.when(c.rlike(guard), parsed) if out is None else out.when(c.rlike(guard), parsed)
    return out.otherwise(F.lit(None).cast("date"))


def utc_date(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone is."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def week_start(day: Column | str) -> Column:
    """The Monday on or before a date."""
    c = F.col(day) if isinstance(day, str) else day
    # dayofweek: Sunday = 1 ... Saturday = 7, so Monday gives 0 days back.
    return F.date_sub(c, ((F.dayofweek(c) + F.lit(5)) % F.lit(7)).cast("int"))
