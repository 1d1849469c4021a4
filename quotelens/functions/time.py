"""Time expressions that do not depend on the session time zone.

Spark's ``to_date`` and ``date_trunc`` on a timestamp use the session time
zone.  Days and months of capture are defined in UTC, so they are derived
from microseconds since the epoch instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelens.functions.text import as_column

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(as_column(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts: str | Column) -> Column:
    """The first day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_wall_clock(ts: str | Column) -> Column:
    """The timestamp as UTC wall-clock time, without a time zone (``timestamp_ntz``)."""
    micros = F.unix_micros(as_column(ts))
    day = F.floor(micros / F.lit(_MICROS_PER_DAY))
    within_day = micros - day * F.lit(_MICROS_PER_DAY)
    date = F.date_from_unix_date(day.cast("int"))
    hours = F.floor(within_day / F.lit(3_600_000_000)).cast("int")
    minutes = F.floor((within_day % F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int")
    seconds = ((within_day % F.lit(60_000_000)) / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.make_timestamp_ntz(
        F.year(date), F.month(date), F.dayofmonth(date), hours, minutes, seconds
    )
