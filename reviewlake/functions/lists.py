"""Lists stored as text, such as `['Food', "Men's Clothing"]`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlake.functions.columns import tstrip

# One quoted item: single- or double-quoted, no escapes; a comma inside quotes is kept.
ITEM = r"""(?:'[^']*'|"[^"]*")"""
# A whole list: brackets around zero or more items separated by commas.
LIST = r"^\[\s*(?:" + ITEM + r"\s*(?:,\s*" + ITEM + r"\s*)*)?\]$"


def list_items(c: Column) -> Column:
    """The items of a text list, quotes removed, case and inner spaces kept.

    Null, empty or malformed text gives an empty array.
    """
    s = tstrip(c)
    quoted = F.regexp_extract_all(s, F.lit(ITEM), F.lit(0))
    items = F.transform(quoted, lambda q: q.substr(F.lit(2), F.length(q) - 2))
    return F.when(s.rlike(LIST), items).otherwise(F.array().cast("array<string>"))
