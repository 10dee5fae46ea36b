"""Calendar months of instants, independent of the session time zone.

``month_start(ts, tz)`` is the instant of local midnight on the first day of
the month that holds ``ts`` in zone ``tz``. It only shifts instants by zone
offsets and does date arithmetic, so the session time zone never matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_date(ts: Column | str, tz: str = "UTC") -> Column:
    """The calendar date of an instant in zone ``tz``."""
    shifted = F.unix_micros(F.from_utc_timestamp(_col(ts), tz))
    days = F.floor(shifted / F.lit(_DAY_US)).cast("int")
    return F.date_from_unix_date(days)


def month_start(ts: Column | str, tz: str = "UTC") -> Column:
    """Start of the calendar month of ``ts`` in ``tz``, as that local midnight's instant."""
    first = F.trunc(local_date(ts, tz), "month")
    local_midnight = F.timestamp_micros(F.unix_date(first).cast("long") * F.lit(_DAY_US))
    return F.to_utc_timestamp(local_midnight, tz)


def year_of(d: Column | str) -> Column:
    return F.year(_col(d))
