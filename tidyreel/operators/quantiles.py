"""Exact interpolated quantiles without holding all values in one task.

Spark's exact ``percentile`` keeps a counter per distinct value and merges
them in a single task; for a high-cardinality column that task holds the
whole column. Here the work is cut down first and then spread:

1. a mergeable approximate-quantile sketch brackets each wanted rank between
   two values;
2. one aggregate counts how many values lie below and inside each bracket;
3. the values inside the brackets, a small share of the rows, are counted per
   distinct value and range-partitioned, and the wanted ranks are read from
   the few partitions that hold them.

The quantile is the linear interpolation between the values at ranks
floor(p(n-1)) and ceil(p(n-1)), 0-based, as in the exact ``percentile``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyreel.session import shared_dir


def values_at_ranks(rows: DataFrame, key: str, value: str, ranks: Mapping) -> dict:
    """``{(key, rank): value}`` for the 0-based ranks wanted of each key's sorted values.

    Equal values are counted before the shuffle. Per range partition and key
    one total reaches the driver; only partitions holding a wanted rank are
    read again.
    """
    shared_dir(rows.sparkSession)
    counts = rows.groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    ranged = counts.repartitionByRange(key, value).checkpoint().withColumn("_pid", F.spark_partition_id())
    blocks = ranged.groupBy(key, "_pid").agg(F.sum("_c").alias("total")).orderBy(key, "_pid").collect()
    wanted, start = [], {}
    for b in blocks:
        first = start.get(b[key], 0)
        start[b[key]] = first + b["total"]
        wanted += [(b[key], b["_pid"], rank, rank - first) for rank in ranks.get(b[key], ())
                   if first <= rank < first + b["total"]]
    if not wanted:
        return {}
    window = Window.partitionBy("_pid", key).orderBy(value)
    placed = (ranged.where(F.col("_pid").isin(sorted({pid for _, pid, _, _ in wanted})))
              .withColumn("_end", F.sum("_c").over(window)))
    hits = F.array(*[F.when((F.col(key) == k) & (F.col("_pid") == pid) & (F.col("_end") > offset)
                            & (F.col("_end") - F.col("_c") <= offset), F.lit(rank)) for k, pid, rank, offset in wanted])
    found = placed.select(key, value, F.explode(F.array_compact(hits)).alias("rank")).collect()
    return {(r[key], r["rank"]): r[value] for r in found}


def column_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     accuracy: int = 1000, extra_aggs: Sequence = ()) -> tuple:
    """Exact quantiles of several numeric columns, plus extra aggregates of the same scan.

    Returns ``({(column, p): quantile}, extra_row)``; NULLs are ignored and a
    column without values has no entry. ``accuracy`` sets the size of the
    sketches and with it the width of the brackets, never the result.
    """
    eps = 2.0 / accuracy
    cuts = sorted({min(1.0, max(0.0, p + d)) for p in probs for d in (-eps, eps)})
    xs = {c: F.col(f"`{c}`").cast("double") for c in columns}
    first = df.agg(*extra_aggs, *[F.count(x).alias(f"_n{i}") for i, x in enumerate(xs.values())],
                   *[F.percentile_approx(x, cuts, accuracy).alias(f"_q{i}") for i, x in enumerate(xs.values())]
                   ).collect()[0]
    brackets = []
    for i, c in enumerate(columns):
        bounds = dict(zip(cuts, first[f"_q{i}"] or []))
        brackets += [(c, p, p * (first[f"_n{i}"] - 1), bounds[max(0.0, p - eps)], bounds[min(1.0, p + eps)])
                     for p in probs if bounds]
    if not brackets:
        return {}, first
    below = [F.count_if(xs[c] < lo).alias(f"below{i}") for i, (c, _, _, lo, _) in enumerate(brackets)]
    inside = [F.count_if(xs[c].between(lo, hi)).alias(f"inside{i}") for i, (c, _, _, lo, hi) in enumerate(brackets)]
    counts = df.agg(*below, *inside).collect()[0]
    members, ranks, skipped = [], {}, {}
    for i, (c, _, place, lo, hi) in enumerate(brackets):
        before = counts[f"below{i}"]
        holds = before <= math.floor(place) and math.ceil(place) < before + counts[f"inside{i}"]
        # A bracket that misses its rank gives way to the whole column.
        chosen = xs[c].between(lo, hi) if holds else xs[c].isNotNull()
        skipped[i] = before if holds else 0
        members.append(F.when(chosen, F.struct(F.lit(i).alias("bracket"), xs[c].alias("x"))))
        ranks[i] = {math.floor(place) - skipped[i], math.ceil(place) - skipped[i]}
    rows = df.select(F.explode(F.array_compact(F.array(*members))).alias("m")).select("m.*")
    at = values_at_ranks(rows, "bracket", "x", ranks)
    result = {}
    for i, (c, p, place, _, _) in enumerate(brackets):
        low, high = (at[(i, f(place) - skipped[i])] for f in (math.floor, math.ceil))
        result[(c, p)] = low + (place - math.floor(place)) * (high - low)
    return result, first


def group_quantiles(df: DataFrame, key: str, value: str, probs: Mapping[str, float]) -> DataFrame:
    """Exact quantiles of ``value`` per group, one column per entry ``{name: p}``.

    Equal values are counted before the shuffle and placed by a running sum,
    which spills, so no group has to fit in memory. Groups without values
    have no row.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    placed = counts.select(key, value, "_c", F.sum("_c").over(Window.partitionBy(key).orderBy(value)).alias("_end"),
                           F.sum("_c").over(Window.partitionBy(key)).alias("_rows"))
    aggs = []
    for name, p in probs.items():
        place = (F.col("_rows") - 1) * F.lit(float(p))
        low, high = (F.max(F.when((F.col("_end") > rank) & (F.col("_end") - F.col("_c") <= rank), F.col(value)))
                     for rank in (F.floor(place), F.ceil(place)))
        share = F.max(place - F.floor(place))
        aggs.append(F.when(share == 0, low).otherwise((1 - share) * low + share * high).alias(name))
    return placed.groupBy(key).agg(*aggs)
