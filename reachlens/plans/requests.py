"""Standing request parameters for the scheduled report runs.

The jobs registered for batch runs use these: every account, January 2024 to
March 2025 as the current period (the whole span the stored tables cover),
and New York local dates.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from reachlens.operators.scope import Scope

START = date(2024, 1, 1)
END = date(2025, 3, 31)
TZ = "America/New_York"
# Listening jobs use a clock of their own: the moment the run looks back from.
AS_OF = datetime(2025, 3, 31, 12, 0, 0, tzinfo=timezone.utc)


def standard_scope(accounts=None, tz: str = TZ) -> Scope:
    return Scope(accounts, START, END, tz)


def comparison_scope() -> Scope:
    """A range in UTC that covers the stored tables together with the period before it."""
    return Scope(None, date(2024, 7, 1), END, "UTC")


def bind_sql(sql: str) -> str:
    """Fill the standing request into reference SQL.

    Placeholders: $START, $END, $END_NEXT (day after end), $PREV_START,
    $PREV_END (legacy previous period), $DAYS, $WEEKS (days and started
    weeks in the range), $TZ and $HOUR_SHIFT (rounded UTC offset at start
    plus 8, for the fans-online display hour).
    """
    scope = standard_scope()
    prev = scope.previous("legacy")
    offset = scope.utc_offset_hours()
    shift = (int(offset + 0.5) if offset >= 0 else -int(-offset + 0.5)) + 8
    values = {
        "$PREV_START": prev[0].isoformat(), "$PREV_END": prev[1].isoformat(),
        "$START": START.isoformat(), "$END_NEXT": (END + timedelta(days=1)).isoformat(),
        "$END": END.isoformat(), "$DAYS": str(scope.days), "$WEEKS": str(-(-scope.days // 7)),
        "$TZ": TZ, "$HOUR_SHIFT": str(shift),
    }
    for key in sorted(values, key=len, reverse=True):
        sql = sql.replace(key, values[key])
    return sql


# Competitor drill-downs: the media type and the hashtag a standing run opens.
COMPETITOR_MEDIA_TYPE = "video"
COMPETITOR_TAG = "fauxno"
