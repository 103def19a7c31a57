"""Column expressions shared by the reports and jobs.

Everything here builds a Catalyst expression, so it runs inside whole-stage
codegen next to the scan; no Python runs per row.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from typing import Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TimeLike = Union[str, dt.datetime, dt.date]


def col_or_lit(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def ratio(n, d, places: int) -> Column:
    """n / d rounded half away from zero to ``places`` decimals, as a double.

    Computed on integers so that a value lying exactly half way (1.005) rounds
    the same on every engine, which floating point rounding does not promise:
    ``sign(n*d) * ((|n| * 2 * 10^p + |d|) div (2 * |d|)) / 10^p``.
    Null when d is 0 or null.
    """
    n, d = col_or_lit(n).cast("decimal(24,0)"), col_or_lit(d).cast("decimal(24,0)")
    p = 10 ** places
    doubled = F.abs(n) * F.lit(Decimal(2 * p)) + F.abs(d)
    divisor = F.abs(d) * F.lit(Decimal(2))
    whole = ((doubled - doubled % divisor) / divisor).cast("double")
    rounded = whole * F.signum(n) * F.signum(d) / F.lit(float(p))
    return F.when(d != 0, rounded.cast("double"))


def pct(n, d, places: int = 2) -> Column:
    """Percentage 100 * n / d rounded half away from zero, null when d is 0 or null."""
    return ratio(col_or_lit(n).cast("decimal(20,0)") * F.lit(Decimal(100)), d, places)


def pct_text(n, d) -> Column:
    """Percentage with two decimals and a trailing '%', null when d is 0 or null."""
    p = pct(n, d)
    return F.when(p.isNotNull(), F.format_string("%.2f%%", p))


def share_tenths_text(n, d) -> Column:
    """100 * n / d rounded half away from zero to one decimal, as text like '98.0%'."""
    n, d = col_or_lit(n).cast("long"), col_or_lit(d).cast("long")
    tenths = F.floor((n * 2000 + d) / (d * 2)).cast("long")
    return F.when(
        d > 0, F.concat((tenths / 10).cast("long").cast("string"), F.lit("."), (tenths % 10).cast("string"), F.lit("%"))
    )


def ts_lit(value: TimeLike) -> Column:
    """A timestamp literal; strings are read as UTC wall-clock time."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return F.lit(value.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
    if isinstance(value, dt.date):
        return F.lit(value.isoformat()).cast("timestamp")
    return F.lit(str(value)).cast("timestamp")


def date_lit(value: TimeLike) -> Column:
    if isinstance(value, dt.datetime):
        return F.lit(value.date())
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.to_date(F.lit(str(value)[:10]))


def day_start(as_of: TimeLike) -> Column:
    """00:00 UTC of as_of's date, as a timestamp."""
    return date_lit(to_datetime(as_of).date()).cast("timestamp")


def to_datetime(value: TimeLike) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
    text = str(value).replace("T", " ").rstrip("Z")
    parsed = dt.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def to_date(value: TimeLike) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.timezone.utc).date()
    if isinstance(value, dt.date):
        return value
    return to_datetime(value).date()


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic clamped to the month end (Mar 31 - 1 month = Feb 28/29)."""
    y, m = divmod(day.month - 1 + months, 12)
    year, month = day.year + y, m + 1
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    last = (nxt - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last))


def ci_ai(c: Column) -> Column:
    """The column under a case- and accent-insensitive collation."""
    return F.collate(c, "UNICODE_CI_AI")


def ci_contains(c: Column, term: str) -> Column:
    """True when ``c`` contains ``term`` ignoring case and accents; null never matches."""
    return F.coalesce(F.contains(ci_ai(c), F.lit(term)), F.lit(False))


def blank(c: Column) -> Column:
    """Null, empty, or only white space."""
    return c.isNull() | ~c.rlike(r"[^\p{IsWhite_Space}]")


def unique_text_key(c: Column) -> Column:
    """Equality key for unique text: trailing spaces dropped, case and accents ignored."""
    return ci_ai(F.rtrim(c))


def whole_number(text: Column) -> Column:
    """Text trimmed of spaces read as a whole number (bigint), else null."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("long"))


def setting_int(settings: DataFrame, key: str) -> DataFrame:
    """One row (at most) with column ``value``: the setting read as a whole number.

    Only settings of type 'integer' give a value; the result is bounded by the
    unique ``setting_key``, so it can be broadcast safely.
    """
    return settings.where((F.col("setting_key") == key) & (F.col("setting_type") == "integer")).select(
        whole_number(F.col("setting_value")).alias("value")
    ).where(F.col("value").isNotNull())


def spread_key(reference: str, own: str = "id") -> Column:
    """``reference`` as the key of an outer join; where it is null, a number made from the row's ``own`` identifier.

    Equal null keys would all meet in one task. Such a number may hit a real key, so the
    caller must ignore what is joined to rows without a reference.
    """
    return F.coalesce(F.col(reference), F.xxhash64(own))


def utc_text(c: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Timestamp as text in UTC (the library pins the session time zone to UTC)."""
    return F.date_format(c, fmt)


def iso_text(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
