"""Time scopes on ``created_at``.

* DAYS(start, end): whole calendar days, both ends included
  (``start 00:00 <= created_at < end + 1 day``); used by the dashboard.
* BOUNDS(start, end): literal ``start <= created_at <= end``, each optional;
  used by the library statistics and CSV export.
* LAST(as_of, days | hours): ``created_at >= as_of - interval``, no upper bound;
  used by the statistics export and extracts.

Every scope compares the bare column with literals so the predicate reaches the
Parquet reader, and adds the matching ``event_date`` test when the table is
partitioned by it, so whole date folders are pruned.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DateLike = dt.date | dt.datetime | str | None


def to_datetime(value: DateLike) -> dt.datetime | None:
    """Parse a date, a datetime or ISO text into a naive datetime (a bare date is its midnight)."""
    if value is None or value == "":
        return None
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip().replace("T", " ")
    if len(text) == 10:
        return dt.datetime.strptime(text, "%Y-%m-%d")
    return dt.datetime.fromisoformat(text).replace(tzinfo=None)


def to_date(value: DateLike) -> dt.date | None:
    moment = to_datetime(value)
    return None if moment is None else moment.date()


def ts_lit(moment: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal (zone-independent)."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _with_partition(df: DataFrame, pred: Column, low: dt.date | None, high: dt.date | None) -> Column:
    if "event_date" in df.columns:
        if low is not None:
            pred = pred & (F.col("event_date") >= F.lit(low))
        if high is not None:
            pred = pred & (F.col("event_date") <= F.lit(high))
    return pred


def days_scope(df: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """DAYS: whole calendar days from ``start`` to ``end``, both included."""
    start_d, end_d = to_date(start), to_date(end)
    low = dt.datetime.combine(start_d, dt.time())
    high = dt.datetime.combine(end_d + dt.timedelta(days=1), dt.time())
    pred = (F.col("created_at") >= ts_lit(low)) & (F.col("created_at") < ts_lit(high))
    return df.filter(_with_partition(df, pred, start_d, end_d))


def bounds_scope(df: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """BOUNDS: literal ``start <= created_at <= end``, each side optional."""
    low, high = to_datetime(start), to_datetime(end)
    pred = F.lit(True)
    if low is not None:
        pred = pred & (F.col("created_at") >= ts_lit(low))
    if high is not None:
        pred = pred & (F.col("created_at") <= ts_lit(high))
    return df.filter(
        _with_partition(df, pred, low.date() if low else None, high.date() if high else None)
    )


def last_scope(df: DataFrame, as_of: DateLike, days: float = 0, hours: float = 0) -> DataFrame:
    """LAST: ``created_at >= as_of - (days + hours)``, no upper bound."""
    cut = to_datetime(as_of) - dt.timedelta(days=days, hours=hours)
    pred = F.col("created_at") >= ts_lit(cut)
    return df.filter(_with_partition(df, pred, cut.date(), None))


def platform_filter(df: DataFrame, platform: str | None) -> DataFrame:
    """Exact platform equality; empty or None means all platforms."""
    if platform:
        return df.filter(F.col("platform") == F.lit(platform))
    return df


@dataclass(frozen=True)
class DashboardRange:
    """The dashboard's date range: ``end`` defaults to as_of's date, ``start`` to 29 days before."""

    start: dt.date
    end: dt.date

    @classmethod
    def resolve(cls, start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> "DashboardRange":
        end_d = to_date(end) or to_date(as_of) or dt.date.today()
        start_d = to_date(start) or end_d - dt.timedelta(days=29)
        return cls(start_d, end_d)


def dashboard_scope(
    df: DataFrame,
    start: DateLike = None,
    end: DateLike = None,
    platform: str | None = None,
    as_of: DateLike = None,
) -> DataFrame:
    """The dashboard filter: DAYS over the resolved range, then the optional platform."""
    rng = DashboardRange.resolve(start, end, as_of)
    return platform_filter(days_scope(df, rng.start, rng.end), platform)
