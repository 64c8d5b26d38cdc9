"""Report scope: which accounts and which local dates a report covers.

A scope filters on the raw UTC timestamp with half-open bounds computed on
the driver from the local dates, so the predicate reaches the Parquet scan;
the local date itself is derived only for the rows that survive.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlens.functions.columns import local_date


@dataclass(frozen=True)
class Scope:
    """Accounts (``None`` = every account) and an inclusive local date range."""

    accounts: tuple[str, ...] | None
    start: date
    end: date
    tz: str = "UTC"

    def __post_init__(self):
        if self.accounts is not None and not isinstance(self.accounts, tuple):
            object.__setattr__(self, "accounts", tuple(self.accounts))

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def with_range(self, start: date, end: date) -> "Scope":
        return Scope(self.accounts, start, end, self.tz)

    def previous(self, mode: str = "legacy") -> tuple[date, date] | None:
        """The comparison period.

        ``legacy``: the N-1 days before start (none for a one-day range).
        ``equal``: the N days before start.
        ``calendar``: the previous month when the range is one whole calendar
        month, otherwise as ``equal``.
        """
        n = self.days
        if mode == "legacy":
            if n == 1:
                return None
            return self.start - timedelta(days=n - 1), self.start - timedelta(days=1)
        if mode == "calendar" and self.start.day == 1 and (self.end + timedelta(days=1)).day == 1 \
                and self.start.replace(day=1) == self.end.replace(day=1):
            prev_end = self.start - timedelta(days=1)
            return prev_end.replace(day=1), prev_end
        return self.start - timedelta(days=n), self.start - timedelta(days=1)

    def utc_offset_hours(self) -> float:
        """UTC offset of the zone at local midnight of the start date, in hours."""
        off = datetime.combine(self.start, time(0), ZoneInfo(self.tz)).utcoffset()
        return off.total_seconds() / 3600.0


def utc_instant(d: date, tz: str) -> datetime:
    """The instant of local midnight of ``d`` in ``tz`` (zone-aware, so it
    converts the same whatever the machine's zone)."""
    local = datetime.combine(d, time(0), ZoneInfo(tz))
    return local.astimezone(timezone.utc)


def account_filter(column: str | Column, accounts) -> Column:
    c = F.col(column) if isinstance(column, str) else column
    if accounts is None:
        return F.lit(True)
    if len(accounts) == 0:
        return F.lit(False)
    return c.isin(list(accounts))


def local_range_filter(ts: str, tz: str, start: date, end: date) -> Column:
    """Rows whose local date of ``ts`` lies in [start, end], as UTC bounds."""
    lo = utc_instant(start, tz)
    hi = utc_instant(end + timedelta(days=1), tz)
    return (F.col(ts) >= F.lit(lo)) & (F.col(ts) < F.lit(hi))


def restrict(df: DataFrame, scope: Scope, account_col: str, ts_col: str,
             start: date | None = None, end: date | None = None) -> DataFrame:
    """Keep the scope's accounts with local ``ts_col`` date in [start, end]."""
    start = start or scope.start
    end = end or scope.end
    return df.filter(account_filter(account_col, scope.accounts)
                     & local_range_filter(ts_col, scope.tz, start, end))


def period_bounds(scope: Scope, mode: str = "legacy") -> list[tuple[str, date, date]]:
    out = [("current", scope.start, scope.end)]
    prev = scope.previous(mode)
    if prev is not None:
        out.append(("previous", prev[0], prev[1]))
    return out


def restrict_periods(df: DataFrame, scope: Scope, account_col: str, ts_col: str,
                     mode: str = "legacy") -> DataFrame:
    """Rows of either period (one scan for both)."""
    cond = None
    for _, s, e in period_bounds(scope, mode):
        c = local_range_filter(ts_col, scope.tz, s, e)
        cond = c if cond is None else cond | c
    return df.filter(account_filter(account_col, scope.accounts) & cond)


def period_label(day: Column, scope: Scope, mode: str = "legacy") -> Column:
    """'current' / 'previous' label of a local date (null outside both)."""
    out = None
    for name, s, e in period_bounds(scope, mode):
        cond = (day >= F.lit(s)) & (day <= F.lit(e))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def with_local_day(df: DataFrame, ts_col: str, tz: str, name: str = "day") -> DataFrame:
    return df.withColumn(name, local_date(ts_col, tz))
