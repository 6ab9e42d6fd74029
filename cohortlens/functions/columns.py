"""Column expressions shared by every layer.

All time columns are timestamps without time zone.  The helpers below stay in
that type and never pass through a zoned timestamp, so results do not depend
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing space characters (tabs and line breaks stay)."""
    return F.trim(col(c))


def clean_text(c: str | Column) -> Column:
    """Strip spaces, then turn an empty result into NULL."""
    return F.nullif(strip_spaces(c), F.lit(""))


def clean_lower(c: str | Column) -> Column:
    return F.lower(clean_text(c))


def clean_upper(c: str | Column) -> Column:
    return F.upper(clean_text(c))


def month_start(ts: str | Column) -> Column:
    """First day of the month of a timestamp, at 00:00, without time zone."""
    return F.trunc(col(ts).cast("date"), "month").cast("timestamp_ntz")


def day_diff(start: str | Column, end: str | Column) -> Column:
    """Calendar-date difference end - start: 23:59 to 00:01 the next day is 1."""
    return F.datediff(col(end).cast("date"), col(start).cast("date")).cast("long")


def month_index(ts: str | Column) -> Column:
    """Months since year 0, so two month starts differ by whole calendar months."""
    c = col(ts)
    return F.year(c).cast("long") * 12 + F.month(c).cast("long")


def months_between_starts(start: str | Column, end: str | Column) -> Column:
    return month_index(end) - month_index(start)


def add_months_ntz(ts: str | Column, n: str | Column) -> Column:
    """Month start shifted by n whole months, staying a timestamp without zone."""
    return F.add_months(col(ts).cast("date"), col(n).cast("int")).cast("timestamp_ntz")


def add_days(ts: str | Column, days: int) -> Column:
    """Add exactly `days` days, keeping the time of day."""
    return col(ts) + F.make_dt_interval(F.lit(days))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double; NULL when den is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def money(c: str | Column, precision: int = 38) -> Column:
    return col(c).cast(f"decimal({precision},2)")


def zero_money(precision: int = 38) -> Column:
    return F.lit(0).cast(f"decimal({precision},2)")


SECONDS_PER_DAY = 86400


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a timestamp without time zone."""
    c = col(ts)
    days = F.datediff(c.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return days * SECONDS_PER_DAY + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def event_time(ts: str | Column) -> Column:
    """The same wall-clock instant as a zoned timestamp at UTC, for watermarks
    (which need that type); independent of the session time zone."""
    return F.timestamp_seconds(epoch_seconds(ts))
