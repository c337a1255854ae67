"""Calendar days that do not follow the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_date(time: Column | str) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    seconds = F.unix_seconds(F.col(time) if isinstance(time, str) else time)
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))
