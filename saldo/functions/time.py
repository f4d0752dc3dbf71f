"""Zone-free time literals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_timestamp(value: dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal with exactly this wall-clock time.

    Built from ISO text, so neither the session's nor the Python process's
    time zone can shift it.
    """
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
