"""Time expressions: strict parsing, calendar shifts, peak hours and calendar keys.

All functions return ``Column`` expressions evaluated in the JVM, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wall-clock text accepted as a trip time: date, 'T', time, optional 1-6 digit fraction.
WALLCLOCK_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
# ISO-8601 UTC instant text: the same shape followed by 'Z'.
UTC_INSTANT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z"
# Integer epoch milliseconds.
EPOCH_MILLIS_TEXT = r"^-?[0-9]{1,18}\z"
# Largest epoch milliseconds whose value in microseconds fits in a signed 64-bit integer.
MAX_EPOCH_MILLIS = (2**63 - 1) // 1000

# Peak periods as [start hour, end hour) pairs: morning and evening.
PEAK_HOURS = ((7, 9), (17, 19))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wallclock(text) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.f{1,6}]`` into ``timestamp_ntz``; null otherwise.

    The shape is checked first, then the cast rejects impossible calendar times
    (30 February, hour 24). Null, empty, space-separated or zoned text is null.
    """
    text = _col(text)
    return F.when(text.rlike(WALLCLOCK_TEXT), text.try_cast("timestamp_ntz"))


def wallclock_ok(text) -> Column:
    """True when ``parse_wallclock`` succeeds, false otherwise (null text included)."""
    return F.coalesce(parse_wallclock(text).isNotNull(), F.lit(False))


def parse_event_instant(text) -> Column:
    """Parse an event-time attribute into an instant (``timestamp``).

    Accepts ISO-8601 UTC text with optional 1-6 digit fraction and trailing ``Z``,
    or integer epoch milliseconds. Anything else is null.
    """
    text = _col(text)
    millis = text.try_cast("bigint")
    # Milliseconds whose microseconds overflow 64 bits name no representable time.
    representable = millis.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS)
    return F.when(text.rlike(UTC_INSTANT_TEXT), text.try_cast("timestamp")).when(
        text.rlike(EPOCH_MILLIS_TEXT) & representable, F.timestamp_millis(millis)
    )


def utc_wallclock(instant) -> Column:
    """Render an instant as UTC wall-clock ``timestamp_ntz`` (session zone is UTC)."""
    return _col(instant).cast("timestamp_ntz")


def shift_years(ts, years: int) -> Column:
    """Move a timestamp forward by whole calendar years, keeping the time of day.

    29 February becomes 28 February when the target year is not a leap year.
    (``add_months`` would drop the time of day.)
    """
    return _col(ts) + F.make_ym_interval(F.lit(years), F.lit(0))


def in_peak_hours(ts) -> Column:
    """Time of day in [07:00, 09:00) or [17:00, 19:00), on any day of the week."""
    hour = F.hour(_col(ts))
    cond = None
    for lo, hi in PEAK_HOURS:
        part = (hour >= lo) & (hour < hi)
        cond = part if cond is None else (cond | part)
    return cond


def day_label(ts) -> Column:
    return F.date_format(_col(ts), "yyyy-MM-dd")


def hour_label(ts) -> Column:
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH")


def month_label(ts) -> Column:
    return F.date_format(_col(ts), "yyyy-MM")


def epoch_seconds(ts) -> Column:
    """Fractional Unix seconds of a wall-clock time read as UTC."""
    return F.unix_micros(_col(ts).cast("timestamp")) / F.lit(1_000_000.0)


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in fractional seconds, for wall-clock or instant columns."""
    return (F.unix_micros(_col(later).cast("timestamp")) - F.unix_micros(_col(earlier).cast("timestamp"))) / F.lit(
        1_000_000.0
    )


def replay_bounds(as_of: _dt.date, days: int = 7) -> tuple[_dt.datetime, _dt.datetime]:
    """Exclusive midnight bounds of the replay week ending before ``as_of``."""
    hi = _dt.datetime.combine(as_of, _dt.time())
    return hi - _dt.timedelta(days=days), hi


def _minus_years(day: _dt.date, years: int) -> _dt.date:
    try:
        return day.replace(year=day.year - years)
    except ValueError:  # 29 February in a common year
        return day.replace(year=day.year - years, day=28)


def replay_text_range(as_of: _dt.date, years: int, days: int = 7) -> tuple[str, str]:
    """A range on the raw ``starttime`` text that contains every replay-week match.

    The exact predicate is on ``start + years``, which Parquet cannot use. This
    range is on the stored text, so it is pushed to the scan. Bounds are shifted
    back by ``years`` and padded by a day on each side, because the year shift
    clamps 29 February and the plain inverse would lose rows.
    """
    lo, hi = replay_bounds(as_of, days)
    lo_text = (_minus_years(lo.date(), years) - _dt.timedelta(days=1)).isoformat()
    hi_text = (_minus_years(hi.date(), years) + _dt.timedelta(days=1)).isoformat()
    return lo_text, hi_text


def epoch_window(ts, seconds: int, offset_seconds: int = 0) -> Column:
    """Tumbling window of ``seconds`` as ``struct<start, end>``.

    Windows are aligned to 1970-01-01T00:00 plus ``offset_seconds`` (epoch
    alignment by default, so 2-hour windows split 07:00-09:00 at 08:00; an
    offset of 3600 s aligns them to odd hours). Half-open: a time on a boundary
    belongs to the window that begins there. Rows with a null time are dropped.
    """
    if offset_seconds:
        return F.window(_col(ts), f"{int(seconds)} seconds", startTime=f"{int(offset_seconds)} seconds")
    return F.window(_col(ts), f"{int(seconds)} seconds")


def ntz_literal(value: _dt.datetime) -> Column:
    """A wall-clock literal as ``timestamp_ntz``, independent of any time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
