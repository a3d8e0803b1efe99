"""Time buckets for ``timestamp_ntz`` columns that hold UTC wall-clock times.

``date_trunc`` converts through the session time zone, which can shift
times inside a daylight-saving gap.  Building the bucket from its fields keeps
the result independent of the session zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_literal(moment: datetime) -> Column:
    """``moment`` as a UTC wall-clock time; a plain literal would shift with the session zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def hour_of(ts: Column | str) -> Column:
    """The start of the UTC hour that holds ``ts``."""
    t = _col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def day_of(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.to_date(_col(ts))
