"""Scalar rules of the reports as Column expressions (all JVM-side built-ins)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

MICROS_PER_DAY = 86_400_000_000

# Money is summed as a decimal so the total does not depend on partition order.
MONEY = "decimal(38,6)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def user_key(user_id: str | Column) -> Column:
    """The decimal text of a numeric user id, the key experiment assignments use."""
    return col(user_id).cast("string")


def tier_matches(label: str, tier: str | Column) -> Column:
    """True when the selected country-group label is LIKE ``%tier%``.

    The label is the text and the tier the pattern, so ``T1, T2`` admits ``T1``,
    ``T2`` and an empty tier; a NULL tier gives NULL and fails a filter.
    """
    return F.like(F.lit(label), F.concat(F.lit("%"), col(tier), F.lit("%")))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def event_date(ts: str | Column = "event_time") -> Column:
    """The UTC calendar date of an event time."""
    return utc_date(ts)


def utc_midnight(day: dt.date) -> Column:
    """Timestamp literal for 00:00 UTC of ``day``. Comparing a timestamp column to it
    reaches the Parquet scan as a pushed filter."""
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def on_or_after_date(ts: str | Column, day: dt.date) -> Column:
    """``utc_date(ts) >= day``, written as a timestamp bound so it can be pushed down."""
    return col(ts) >= utc_midnight(day)


def within_dates(ts: str | Column, first: dt.date, last: dt.date) -> Column:
    """``first <= utc_date(ts) <= last`` as timestamp bounds."""
    return (col(ts) >= utc_midnight(first)) & (col(ts) < utc_midnight(last + dt.timedelta(days=1)))


def retention_day(ts: str | Column, registered: str | Column = "registration_date") -> Column:
    """Calendar days from the registration date to the UTC date of ``ts``; may be negative."""
    return F.datediff(utc_date(ts), col(registered))


def max_retention_day(as_of: dt.date, registered: str | Column = "registration_date") -> Column:
    """Last fully observed retention day: ``as_of - registration_date - 1``."""
    return F.datediff(F.lit(as_of), col(registered)) - F.lit(1)


def lookback_start(as_of: dt.date, days_back: int) -> dt.date:
    return as_of - dt.timedelta(days=days_back)


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """Signed, fractional seconds from ``start`` to ``end``."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(1_000_000.0)


def to_hours(seconds: str | Column) -> Column:
    return col(seconds) / F.lit(3600.0)


def round_half_even(x: str | Column, digits: int) -> Column:
    """Scale, round half to even, unscale -- the same arithmetic as NumPy's ``round``.
    Adding 0.0 turns a negative zero into zero."""
    scale = float(10 ** digits)
    return F.rint(col(x) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def arm_difference(test: str | Column, control: str | Column, digits: int) -> Column:
    """Test minus control on already rounded values, rounded again."""
    return round_half_even(col(test) - col(control), digits)


def nan_to_null(x: str | Column) -> Column:
    """NaN becomes NULL so sums and medians skip it."""
    return F.nanvl(col(x), F.lit(None).cast("double"))


def money(x: str | Column) -> Column:
    return col(x).cast(MONEY)


def digits_key(text: str | Column, max_digits: int = 19) -> Column:
    """True when ``text`` is 1 to ``max_digits`` ASCII digits, nothing else."""
    return col(text).rlike(rf"^[0-9]{{1,{max_digits}}}\z")
