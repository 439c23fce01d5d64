"""Calendar parts of epoch-second posting times.

Parts are computed from the wall-clock seconds of the instant in the chosen
zone (UTC by default) with plain integer and date arithmetic, so the result
does not depend on the session time zone and stays inside code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _local_seconds(epoch_seconds: Column, zone: str) -> Column:
    if zone.upper() in ("UTC", "Z", "GMT", "+00:00"):
        return epoch_seconds
    shifted = F.from_utc_timestamp(F.timestamp_seconds(epoch_seconds), zone)
    return F.unix_seconds(shifted)


def calendar_parts(time: str | Column = "time", zone: str = "UTC") -> dict[str, Column]:
    """Columns ``date, year, month, day, hour, weekday`` (Monday = 1) of epoch seconds."""
    c = F.col(time) if isinstance(time, str) else time
    local = _local_seconds(c.cast("long"), zone)
    # Days outside the DATE range give null parts instead of failing the job.
    date = F.date_from_unix_date(F.floor(local / SECONDS_PER_DAY).try_cast("int"))
    return {
        "date": date,
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "hour": F.when(date.isNotNull(), (F.pmod(local, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")),
        "weekday": F.weekday(date) + 1,
    }


def with_calendar(df: DataFrame, time: str = "time", zone: str = "UTC",
                  parts: tuple[str, ...] = ("year", "month", "day", "hour")) -> DataFrame:
    """Add the requested calendar parts of ``time``."""
    cols = calendar_parts(time, zone)
    return df.withColumns({name: cols[name] for name in parts})
