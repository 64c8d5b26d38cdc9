"""Null-safe arithmetic, local dates and platform metric definitions.

Everything here returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def z(c: str | Column) -> Column:
    """A counter with null read as 0."""
    return F.coalesce(col(c), F.lit(0))


def total(cols: Iterable[str | Column]) -> Column:
    """Null-safe sum of several counters."""
    out = None
    for c in cols:
        out = z(c) if out is None else out + z(c)
    return out if out is not None else F.lit(0)


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, 0 when the denominator is 0 or missing."""
    return F.coalesce(F.try_divide(col(num).cast("double"), col(den).cast("double")), F.lit(0.0))


def local_date(ts: str | Column, tz: str) -> Column:
    """Calendar date of a UTC instant in the time zone ``tz``."""
    if tz.upper() == "UTC":
        return F.to_date(col(ts))
    return F.to_date(F.from_utc_timestamp(col(ts), tz))


def blank(c: str | Column) -> Column:
    """True for null or empty (after trimming) strings."""
    return F.coalesce(F.trim(col(c)) == F.lit(""), F.lit(True))


def non_empty_array(c: str | Column) -> Column:
    return F.coalesce(F.size(col(c)) > 0, F.lit(False))


def pct_change(current: Column, previous: Column, on_zero: str = "hundred") -> Column:
    """100 * (current - previous) / |previous|.

    ``on_zero`` says what a zero previous value gives: ``hundred`` gives 100
    when current is non-zero (and 0 when both are 0); ``zero`` always gives 0.
    """
    change = F.lit(100.0) * (current - previous) / F.abs(previous)
    if on_zero == "hundred":
        return (F.when(previous != 0, change)
                .when(current != 0, F.lit(100.0))
                .otherwise(F.lit(0.0)))
    return F.when(previous != 0, F.lit(100.0) * (current - previous) / previous).otherwise(F.lit(0.0))


# Facebook post metrics.
FB_REACTIONS = ["like", "love", "haha", "wow", "sad", "angry"]


def fb_reactions() -> Column:
    return total(FB_REACTIONS)


def fb_interactions() -> Column:
    """Reactions, comments and shares."""
    return total(FB_REACTIONS + ["comments", "shares"])


def fb_engagement() -> Column:
    """Reactions, comments, shares and clicks."""
    return total(FB_REACTIONS + ["comments", "shares", "post_clicks"])


# Instagram post metrics.
def ig_engagement() -> Column:
    return total(["like_count", "comments_count", "saved"])


def ig_is_story() -> Column:
    return F.coalesce((F.upper(F.col("entity_type")) == "STORY")
                      | (F.upper(F.col("media_type")) == "STORY"), F.lit(False))


def ig_is_reel() -> Column:
    return F.coalesce((F.upper(F.col("entity_type")) == "REELS")
                      | (F.upper(F.col("media_type")) == "REELS"), F.lit(False))


# Public competitor posts: six reactions, comments and shares.
def competitor_engagement() -> Column:
    return total(FB_REACTIONS + ["comments", "shares"])


WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def iso_weekday(d: str | Column) -> Column:
    """Monday = 1 .. Sunday = 7."""
    return F.weekday(col(d)) + F.lit(1)
