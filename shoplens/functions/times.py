"""UTC days, whatever the session's time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def utc_day(instant: dt.datetime) -> dt.date:
    """The UTC day of an instant; one without a zone is taken as UTC."""
    return (instant.astimezone(dt.timezone.utc) if instant.tzinfo else instant).date()


def utc_date(instant: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / DAY_MICROS).cast("int"))
