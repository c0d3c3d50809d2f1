"""Event-date parsing of report time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salvo.functions.text import clean

# Accepted layouts of a report start time. Each has a length of its own.
EVENT_TIME_FORMATS = ("yyyy-MM-dd HH:mm", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")

# Shape check before parsing: four-digit year, two-digit month/day, optional time.
EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?$"


def event_date_text(col: Column | str) -> Column:
    """'yyyy-MM-dd' of a valid report time, else ''.

    Impossible dates (``2024-02-30``), other layouts (``02.03.2024``) and
    placeholder words give ''. Parsing is per row and does not depend on the
    layout of other rows. A text is only parsed in the layout of its length.
    """
    text = clean(col)
    fits = [F.when(F.length(text) == len(fmt), F.try_to_timestamp(text, F.lit(fmt))) for fmt in EVENT_TIME_FORMATS]
    day = F.date_format(F.coalesce(*fits), "yyyy-MM-dd")
    return F.when(text.rlike(EVENT_TIME_SHAPE), F.coalesce(day, F.lit(""))).otherwise(F.lit(""))


def report_time(col: Column | str) -> Column:
    """The wall-clock time of a report time text (a date alone is midnight), null when unreadable."""
    text = clean(col)
    return F.when(text.rlike(EVENT_TIME_SHAPE), text.try_cast("timestamp_ntz"))


def to_event_date(col: Column | str) -> Column:
    """Silver event_date text ('' = undated) to a DATE, null when blank."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(F.nullif(c, F.lit("")), "yyyy-MM-dd")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))
