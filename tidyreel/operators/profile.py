"""Profiling operators. Each is one aggregate over the table, however many
columns it reports on, and returns a long-form DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyreel.operators import quantiles


def _stack(pairs: Sequence[tuple[str, Column]], name: str = "column_name") -> Column:
    """Explode ``(label, struct)`` pairs into rows."""
    return F.explode(F.array(*[F.struct(F.lit(label).alias(name), value.alias("v")) for label, value in pairs]))


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``column_name, null_count, non_null_count`` per column, one scan."""
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(F.col(f"`{c}`")).alias(f"_c{i}") for i, c in enumerate(columns)]
    wide = df.agg(*aggs)
    rows = wide.select("_rows", _stack([(c, F.col(f"_c{i}")) for i, c in enumerate(columns)]).alias("s"))
    return rows.select(F.col("s.column_name").alias("column_name"),
                       (F.col("_rows") - F.col("s.v")).cast("bigint").alias("null_count"),
                       F.col("s.v").cast("bigint").alias("non_null_count"))


def value_counts(df: DataFrame, columns: Sequence[str], include_nulls: bool = False) -> DataFrame:
    """``column_name, value, n`` for each column's distinct values, one shuffle.

    Values are compared as text, so lists should be given as JSON text.
    NULL values are left out unless ``include_nulls``.
    """
    cells = df.select(_stack([(c, F.col(f"`{c}`").cast("string")) for c in columns]).alias("s"))
    cells = cells.select(F.col("s.column_name").alias("column_name"), F.col("s.v").alias("value"))
    if not include_nulls:
        cells = cells.where(F.col("value").isNotNull())
    return cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def constant_columns(df: DataFrame) -> DataFrame:
    """Columns holding one value in every row, NULL counting as a value.

    A column is constant when it is all NULL, or has no NULL and its minimum
    equals its maximum. Lists compare as whole values; maps are compared by
    their JSON text. An empty table has no constant column.
    """
    spark = df.sparkSession
    cols = df.columns

    def comparable(c: str) -> Column:
        dtype = df.schema[c].dataType.typeName()
        col = F.col(f"`{c}`")
        return F.to_json(col) if dtype in ("map", "variant") else col

    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count(comparable(c)).alias(f"_n{i}"),
                 F.min(comparable(c)).alias(f"_lo{i}"),
                 F.max(comparable(c)).alias(f"_hi{i}")]
    row = df.agg(*aggs).collect()[0]
    found = []
    for i, c in enumerate(cols):
        rows, n = row["_rows"], row[f"_n{i}"]
        if rows == 0:
            continue
        if n == 0 or (n == rows and row[f"_lo{i}"] == row[f"_hi{i}"]):
            found.append((c,))
    return spark.createDataFrame(found, "column_name string")


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column.

    The moments, extremes and quantile sketches come from one aggregate; the
    exact quartiles are then settled by
    :func:`tidyreel.operators.quantiles.column_quantiles` without gathering
    a column into one task. Only one row per column reaches the driver.
    """
    spark: SparkSession = df.sparkSession
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(f"`{c}`").cast("double")
        aggs += [F.count(x).alias(f"count{i}"), F.avg(x).alias(f"mean{i}"),
                 F.stddev_samp(x).alias(f"std{i}"), F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}")]
    probs = [0.25, 0.5, 0.75]
    q, row = quantiles.column_quantiles(df, columns, probs, extra_aggs=aggs)
    out = []
    for i, c in enumerate(columns):
        n = row[f"count{i}"]
        out.append((c, n, row[f"mean{i}"], row[f"std{i}"] if n >= 2 else None, row[f"min{i}"],
                    q.get((c, 0.25)), q.get((c, 0.5)), q.get((c, 0.75)), row[f"max{i}"]))
    return spark.createDataFrame(out, "column_name string, count bigint, mean double, std double, min double, "
                                      "p25 double, p50 double, p75 double, max double")


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width bin counts from the observed min to max, last bin closed.

    One aggregate fetches the two bounds; a second counts rows per bin.
    Empty bins are reported with 0. When min = max the bounds are widened
    by 0.5 on each side.
    """
    spark: SparkSession = df.sparkSession
    x = F.col(f"`{column}`").cast("double")
    values = df.select(x.alias("x")).where(F.col("x").isNotNull())
    lo, hi = values.agg(F.min("x"), F.max("x")).collect()[0]
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, n bigint")
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = values.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    frame = frame.select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                         F.when(F.col("bin") == bins, F.lit(hi))
                         .otherwise(F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"))
    # ``counts`` has at most ``bins`` rows, so broadcasting it is bounded.
    return (frame.join(F.broadcast(counts), "bin", "left")
            .select("bin", "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def pair_density(df: DataFrame, measures: Mapping[str, tuple[Column, Column, float]]) -> DataFrame:
    """2-D bin counts per measure: ``measure, wiki_bin, catalog_bin, n``.

    ``measures`` maps a name to ``(x, y, width)``; a value's bin is
    ``floor(value / width) * width``. Pairs with a NULL side are left out.
    """
    pairs = []
    for name, (x, y, width) in measures.items():
        bx = F.floor(x / F.lit(width)) * F.lit(width)
        by = F.floor(y / F.lit(width)) * F.lit(width)
        pairs.append((name, F.struct(bx.cast("double").alias("x"), by.cast("double").alias("y"))))
    cells = df.select(_stack(pairs, "measure").alias("s")).select(
        F.col("s.measure").alias("measure"), F.col("s.v.x").alias("wiki_bin"), F.col("s.v.y").alias("catalog_bin"))
    cells = cells.where(F.col("wiki_bin").isNotNull() & F.col("catalog_bin").isNotNull())
    return cells.groupBy("measure", "wiki_bin", "catalog_bin").agg(F.count(F.lit(1)).alias("n"))
