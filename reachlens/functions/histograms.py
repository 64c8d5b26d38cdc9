"""Packed audience histograms.

Platforms deliver breakdowns as arrays of ``key$count`` or ``key:count``
strings (split at the last separator), sometimes as JSON objects
``{"key": .., "value": ..}``. These helpers turn such an array into an
``array<struct<key string, count bigint>>`` with bad entries dropped, so a
report can ``inline`` it and sum by key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^-?[0-9]+$"


def _split_pattern(separators: str) -> str:
    cls = "".join("\\" + s if s in "$^\\[]-" else s for s in separators)
    return f"^(.*)[{cls}]([^{cls}]*)$"


def parse_entries(arr: Column, separators: str = "$:", json_objects: bool = False,
                  key_pattern: str | None = None) -> Column:
    """Valid ``(key, count)`` entries of a packed histogram array.

    An entry is kept when its count is an integer and, if given, its key
    matches ``key_pattern``. Repeated keys are left for the caller to sum.
    """
    pattern = _split_pattern(separators)

    def parse(e: Column) -> Column:
        key = F.regexp_extract(e, pattern, 1)
        cnt = F.regexp_extract(e, pattern, 2)
        if json_objects:
            obj = F.from_json(e, "key string, value string")
            is_obj = F.startswith(F.ltrim(e), F.lit("{"))
            key = F.when(is_obj, obj.getField("key")).otherwise(key)
            cnt = F.when(is_obj, obj.getField("value")).otherwise(cnt)
        cnt = F.trim(cnt)
        ok = F.regexp_like(cnt, F.lit(_INTEGER)) & key.isNotNull()
        if key_pattern is not None:
            ok = ok & F.regexp_like(key, F.lit(key_pattern))
        value = F.when(ok, cnt.try_cast("bigint"))
        return F.struct(key.alias("key"), value.alias("count"))

    parsed = F.transform(F.coalesce(arr, F.array().cast("array<string>")), parse)
    return F.filter(parsed, lambda s: s.getField("count").isNotNull())

