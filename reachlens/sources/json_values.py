"""Reading single values of platform payloads, which mix numbers and texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_of(value: Column) -> Column:
    """A counter sent as a number or as text; missing and unreadable ones are 0."""
    text = value.cast("string")
    return F.coalesce(text.try_cast("bigint"), text.try_cast("double").try_cast("bigint"), F.lit(0))


def date_of(parts: Column) -> Column:
    """A date sent as ``{year, month, day}``, null if it is no date."""
    return F.try_make_timestamp(parts["year"], parts["month"], parts["day"], F.lit(0), F.lit(0), F.lit(0)).cast("date")
