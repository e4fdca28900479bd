"""Calendar parts of timestamps that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, as a DATE, whatever the
    session's time zone: whole days since the epoch in UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / SECONDS_PER_DAY).cast("int"))
