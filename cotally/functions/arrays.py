"""Array expressions for short per-record lists (tags of one image and similar)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def array_bag(values: Column | str) -> Column:
    """Distinct values of an array with their counts, sorted by value.

    Returns ``array<struct<term, c>>``.  The count is found by scanning the
    array once per distinct value, so this suits short lists such as the tags
    of one file; long per-line term lists are bagged by an aggregate instead.
    """
    v = _col(values)
    distinct = F.sort_array(F.array_distinct(v))
    return F.transform(
        distinct,
        lambda t: F.struct(
            t.alias("term"), F.size(F.filter(v, lambda x: x == t)).cast("long").alias("c")
        ),
    )
