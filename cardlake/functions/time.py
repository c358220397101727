"""Time expressions: marker parsing, flooring, day strings and run times.

All timestamps are zone-less (``timestamp_ntz``) and mean UTC.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker text: date, a space or 'T', time, and an optional fraction of up to
# six digits.
MARKER_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
MARKER_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
_MARKER_RE = re.compile(MARKER_PATTERN)


def parse_marker(text: Column) -> Column:
    """Parse marker text to ``timestamp_ntz``; blank or unreadable gives NULL."""
    trimmed = F.trim(text)
    normal = F.regexp_replace(trimmed, "T", " ")
    parsed = F.try_to_timestamp(normal, F.lit(MARKER_FORMAT)).cast("timestamp_ntz")
    return F.when(trimmed.rlike(MARKER_PATTERN), parsed)


def parse_marker_text(text: str | None) -> dt.datetime | None:
    """Driver-side twin of :func:`parse_marker` for a single stored value."""
    if text is None:
        return None
    s = text.strip(" ")
    if not _MARKER_RE.match(s):
        return None
    s = s.replace("T", " ")
    base, _, frac = s.partition(".")
    try:
        value = dt.datetime.strptime(base, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    if frac:
        value = value.replace(microsecond=int(frac.ljust(6, "0")))
    return value


def floor_second(ts: Column) -> Column:
    """Floor a ``timestamp_ntz`` to the whole second."""
    return F.date_trunc("second", ts).cast("timestamp_ntz")


def floor_second_value(value: dt.datetime | None) -> dt.datetime | None:
    return None if value is None else value.replace(microsecond=0)


def floor_day_value(value: dt.datetime | None) -> dt.datetime | None:
    return None if value is None else value.replace(hour=0, minute=0, second=0, microsecond=0)


def day_string(ts: Column) -> Column:
    """Calendar day of a timestamp as ``yyyy-MM-dd`` text (a partition key)."""
    return F.to_date(ts).cast("string")


def marker_text(ts: Column) -> Column:
    """Render a marker as ``yyyy-MM-dd HH:mm:ss.ffffff`` (six digits always)."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def ts_literal(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal; folds to a constant and pushes down."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def as_datetime(value: dt.datetime | str) -> dt.datetime:
    return dt.datetime.fromisoformat(value) if isinstance(value, str) else value


def utc_now() -> dt.datetime:
    """Current UTC time as a zone-less value."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
