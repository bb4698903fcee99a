"""Grouping and pivoting operators for count tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_count(df: DataFrame, keys: Sequence[str], counted: str, name: str = "n") -> DataFrame:
    """Count non-null ``counted`` per key; rows with a NULL key are left out."""
    return (df.dropna(subset=list(keys)).groupBy(*keys)
            .agg(F.count(F.col(counted)).alias(name)))


def pivot_counts(df: DataFrame, index: str, column: str, values: Sequence, names: Sequence[str],
                 counted: str, fill: int | None = None) -> DataFrame:
    """One row per ``index`` with one count column per known ``column`` value.

    Written as conditional counts over one aggregate, so the pivot costs a
    single shuffle with map-side combining. A cell is NULL when its pair does
    not occur, or ``fill`` when given. Rows whose ``column`` is NULL or
    outside ``values`` still make their index appear.
    """
    base = df.where(F.col(index).isNotNull() & F.col(column).isNotNull())
    aggs = []
    for v, n in zip(values, names):
        hit = F.col(column) == F.lit(v)
        count = F.count(F.when(hit, F.col(counted)))
        seen = F.max(hit.cast("int"))
        cell = count if fill is not None else F.when(seen == 1, count)
        aggs.append(cell.alias(n))
    return base.groupBy(index).agg(*aggs)


def left_join_counts(left: DataFrame, counts: DataFrame, left_key: Column, right_key: str,
                     count_columns: Sequence[str]) -> DataFrame:
    """Left-join count columns onto ``left``; missing counts become 0."""
    joined = left.join(counts, left_key == counts[right_key], "left").drop(counts[right_key])
    return joined.fillna(0, subset=list(count_columns))
