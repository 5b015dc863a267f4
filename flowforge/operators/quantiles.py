"""Exact quantiles of many columns at once, without gathering or sorting a column.

A quantile lies between two neighbours in sort order. Each of these ranks is searched for by narrowing: the rows
between the known bounds are counted in equal slices, and the slice that holds the rank gives the next bounds.
Every pass is one aggregation over all columns, with a bounded number of counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICES = 4096


def finite(column: str) -> Column:
    """The column as double; null where it is NaN or infinite."""
    value = F.col(column).cast("double")
    return F.when(F.abs(value) < F.lit(math.inf), value)


def _slice(value: Column, low: float, high: float, slices: int) -> Column:
    """Number of the equal slice of low .. high that a value lies in; low and high never share one."""
    if math.isinf(high - low):
        value, low, high = value / 2, low / 2, high / 2
    share = (value - F.lit(low)) / F.lit(high - low)
    return F.least(F.floor(share * slices), F.lit(slices - 1)).cast("int")


def ranked_values(df: DataFrame, columns: Sequence[str], ranks: dict[str, set[int]], bounds: dict[str, tuple[float, float]],
                  slices: int = SLICES) -> dict[tuple[str, int], float]:
    """The value at each wanted 0-based rank of each column; bounds are the columns' lowest and highest values."""
    found: dict[tuple[str, int], float] = {}
    # (column, rank) -> bounds of the rows that may hold it, and its rank among them
    opened = {(c, r): (*bounds[c], r) for c in columns for r in ranks[c]}
    while opened:
        for key, (low, high, _) in list(opened.items()):
            if low == high:
                found[key] = low
                del opened[key]
        spans = sorted({(c, low, high) for (c, _), (low, high, _) in opened.items()})
        if not spans:
            break
        entries = [F.when(finite(c).between(F.lit(low), F.lit(high)),
                          F.struct(F.lit(i).alias("span"), _slice(finite(c), low, high, slices).alias("slice"),
                                   finite(c).alias("value")))
                   for i, (c, low, high) in enumerate(spans)]
        counted = (df.select(F.explode(F.array_compact(F.array(*entries))).alias("_e")).groupBy("_e.span", "_e.slice")
                   .agg(F.count(F.lit(1)).alias("rows"), F.min("_e.value").alias("low"), F.max("_e.value").alias("high")))
        by_span: dict[int, list] = {}
        for row in sorted(counted.collect(), key=lambda r: (r["span"], r["slice"])):
            by_span.setdefault(row["span"], []).append(row)
        for (column, wanted), (low, high, rank) in opened.items():
            for row in by_span[spans.index((column, low, high))]:
                if rank < row["rows"]:
                    opened[column, wanted] = (row["low"], row["high"], rank)
                    break
                rank -= row["rows"]
    return found


def exact_quantiles(df: DataFrame, columns: Sequence[str], shares: Sequence[float],
                    slices: int = SLICES) -> dict[str, list[float | None]]:
    """Quantiles of each column, interpolated at share * (rows - 1).

    Null, NaN and infinite values are left out; a column without any other value has null quantiles. df is read
    once for the bounds and once for each narrowing, two to four times for common data.
    """
    columns = list(columns)
    if not columns:
        return {}
    stats = df.agg(*[f(finite(c)).alias(f"{name}{i}") for i, c in enumerate(columns)
                     for name, f in (("rows", F.count), ("low", F.min), ("high", F.max))]).first()
    places = {c: [share * (stats[f"rows{i}"] - 1) for share in shares] for i, c in enumerate(columns) if stats[f"rows{i}"]}
    bounds = {c: (stats[f"low{i}"], stats[f"high{i}"]) for i, c in enumerate(columns)}
    ranks = {c: {r for at in found for r in (math.floor(at), math.ceil(at))} for c, found in places.items()}
    values = ranked_values(df, list(places), ranks, bounds, slices)

    def between(column: str, at: float) -> float:
        low, high = values[column, math.floor(at)], values[column, math.ceil(at)]
        part = at - math.floor(at)
        return low if low == high else (1 - part) * low + part * high

    return {c: [between(c, at) for at in places[c]] if c in places else [None] * len(shares) for c in columns}
