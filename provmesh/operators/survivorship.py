"""Deterministic survivorship: the first non-NULL value of a column in observation order.

``first(c, ignorenulls=True)`` depends on how rows reach the aggregate, so it differs from
run to run. Here each attribute keeps the value whose observation order is smallest among
the rows where it is not NULL. ``min_by`` is an ordinary partial/final aggregate, so a hot
group (e.g. every row with a NULL key) is reduced on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_non_null(value: Column, order: Column) -> Column:
    """The value at the smallest ``order`` among rows where ``value`` is not NULL.

    ``''`` counts as a value. Rows with equal order must carry equal values (they are
    copies of one record), so the result does not depend on partitioning.
    """
    return F.min_by(value, F.when(value.isNotNull(), order))


def first_non_null_with(value: Column, extra: Column, order: Column) -> Column:
    """Like :func:`first_non_null` but returns ``struct(value, extra)`` of the winning row."""
    return F.min_by(F.struct(value.alias("value"), extra.alias("extra")),
                    F.when(value.isNotNull(), order))


def last_non_null(value: Column, order: Column) -> Column:
    """The value at the greatest ``order`` among rows where ``value`` is not NULL."""
    return F.max_by(value, F.when(value.isNotNull(), order))
