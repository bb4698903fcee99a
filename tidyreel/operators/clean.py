"""Generic table-cleaning operators: dedup, sparse columns, domains, fills.

Null handling is spelled out in each operator because the natural Spark
spelling often treats NULL differently from what a cleaning rule means.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedupe_keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per key, the row with the smallest ``order`` tuple.

    NULL keys form one group, as in a GROUP BY. The aggregate runs partially
    before the shuffle, so even a key holding a large share of the rows
    sends at most one row per input partition across the network. The
    result does not depend on the input partitioning as long as ``order`` is
    unique (ties fall to equal rows).
    """
    others = [c for c in df.columns if c not in keys]
    payload = ", ".join(f"`{c}`" for c in others)
    ordering = ", ".join(f"`{c}`" for c in order)
    first = df.groupBy(*keys).agg(F.expr(f"min_by(struct({payload}), struct({ordering}))").alias("_first"))
    return first.select(*keys, "_first.*")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key, the row count and the order columns of the first row."""
    ordering = F.struct(*[F.col(c) for c in order])
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min(ordering).alias("_first"))
    return agg.select(*keys, "n", *[F.col("_first")[c].alias(c) for c in order])


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Long table ``column_name, rows, null_count`` from one aggregate."""
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]
    wide = df.agg(*aggs)
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
                                for i, c in enumerate(columns)]))
    return wide.select(F.col("_rows").cast("bigint").alias("rows"), stack.alias("s")).select(
        F.col("s.column_name").alias("column_name"), "rows",
        F.col("s.null_count").cast("bigint").alias("null_count"))


def sparse_report(null_table: DataFrame, ratio: float) -> DataFrame:
    """Add ``kept``: a column survives only when nulls < ratio x rows."""
    return null_table.withColumn("kept", F.col("null_count") < F.lit(ratio) * F.col("rows"))


def drop_sparse_columns(df: DataFrame, ratio: float, keep: Sequence[str] = ()) -> DataFrame:
    """Drop columns whose null share is at least ``ratio``, except ``keep``.

    When every column is protected no job runs; otherwise one aggregate
    returns one number per candidate column to the driver.
    """
    candidates = [c for c in df.columns if c not in set(keep)]
    if not candidates:
        return df
    report = sparse_report(null_counts(df, candidates), ratio).collect()
    dropped = [r["column_name"] for r in report if not r["kept"]]
    return df.drop(*dropped)


def domain_violations(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Rows whose value is outside ``allowed``, NULL included."""
    return df.where(~F.coalesce(F.col(column).isin(list(allowed)), F.lit(False)))


def differs(a: Column, b: Column) -> Column:
    """True unless both sides are non-null and equal (NULL counts as different)."""
    return F.coalesce(a != b, F.lit(True))


def fill_zero_from(primary: Column, fallback: Column) -> Column:
    """The fallback where the primary is 0 (even a NULL fallback); NULL stays NULL."""
    return F.when(primary == 0, fallback).otherwise(primary)


def keep_unless(df: DataFrame, cond: Column) -> DataFrame:
    """Drop rows where ``cond`` is true; rows where it is NULL survive."""
    return df.where(~F.coalesce(cond, F.lit(False)))
