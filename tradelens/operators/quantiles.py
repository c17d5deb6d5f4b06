"""Exact interpolated quantiles without gathering a group's values in one place.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer. Here the exact value at a rank is found in two passes:

1. ``percentile_approx`` brackets each target rank between two values whose
   ranks are guaranteed (rank error at most ``n / accuracy``) to lie below and
   above it;
2. one more pass counts the values under the lower bracket and collects the
   values inside the brackets (about ``4 n / accuracy`` of them, grouped by
   value), from which the exact values at the needed ranks are read.

If a bracket turns out too narrow, it is widened and the pass repeated, so
the result is always exact. Quantiles use linear interpolation at position
``p * (n - 1)`` of the sorted values, as ``percentile`` does.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators.windows import running_total

DEFAULT_ACCURACY = 100_000
MAX_ACCURACY = 10_000_000


def _interpolate(values: dict[int, float], n: int, p: float) -> float:
    pos = p * (n - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return values[lo] + (values[hi] - values[lo]) * (pos - lo)


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float],
                    accuracy: int | None = None) -> list[float | None]:
    """Exact interpolated quantiles of the non-NULL values of ``col``.

    Without ``accuracy``, it grows with the number of values (at least
    ``DEFAULT_ACCURACY``), so the band brought back stays near 40,000 values
    however large the input. Three passes over ``df`` in the common case
    (count, brackets, selection); materialize ``df`` first when it is expensive
    to recompute.
    """
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    n = values.count()
    if n == 0:
        return [None for _ in probs]
    if accuracy is None:
        accuracy = int(min(MAX_ACCURACY, max(DEFAULT_ACCURACY, n // 10_000)))
    margin = 2.0 / accuracy
    while True:
        centers = [min(1.0, max(0.0, p)) for p in probs]
        lo_p = [max(0.0, c - margin) for c in centers]
        hi_p = [min(1.0, c + margin) for c in centers]
        if margin >= 1.0:
            lows, highs = [-math.inf] * len(probs), [math.inf] * len(probs)
        else:
            bounds = values.select(F.percentile_approx("v", lo_p + hi_p, accuracy).alias("b")).first()["b"]
            lows = [-math.inf if p == 0.0 else b for p, b in zip(lo_p, bounds[: len(probs)])]
            highs = [math.inf if p == 1.0 else b for p, b in zip(hi_p, bounds[len(probs):])]
        # Each probability needs the values at the floor and ceiling of its position.
        ranks, r_lows, r_highs = [], [], []
        for p, lo, hi in zip(probs, lows, highs):
            pos = p * (n - 1)
            for r in {math.floor(pos), math.ceil(pos)}:
                ranks.append(r)
                r_lows.append(lo)
                r_highs.append(hi)
        found = _select_ranks(values, ranks, r_lows, r_highs)
        if found is not None:
            return [_interpolate(found, n, p) for p in probs]
        if margin >= 1.0:
            raise RuntimeError("quantile brackets failed to cover their ranks")
        margin = min(1.0, margin * 8)


def _select_ranks(values: DataFrame, ranks: list[int], lows: list[float], highs: list[float]) -> dict | None:
    """Values at ``ranks`` (0-based, ascending), or None if a bracket misses its rank.

    One pass: values inside any bracket keep their own group, all others share
    one NULL group; per group it counts rows and, for each bracket, rows below
    it. Only the bracketed values and one extra row come back.
    """
    v = F.col("v")
    in_band = F.lit(False)
    for lo, hi in zip(lows, highs):
        in_band = in_band | ((v >= lo) & (v <= hi))
    groups = (values.groupBy(F.when(in_band, v).alias("bv"))
              .agg(F.count(F.lit(1)).alias("count"),
                   *[F.count(F.when(v < lo, F.lit(1))).alias(f"below{i}") for i, lo in enumerate(lows)])
              .collect())
    band = sorted((r for r in groups if r["bv"] is not None), key=lambda r: r["bv"])
    found: dict[int, float] = {}
    for i, (rank, lo, hi) in enumerate(zip(ranks, lows, highs)):
        seen = sum(r[f"below{i}"] for r in groups)
        if seen > rank:
            return None
        for row in band:
            if row["bv"] < lo or row["bv"] > hi:
                continue
            if seen <= rank < seen + row["count"]:
                found[rank] = row["bv"]
                break
            seen += row["count"]
        if rank not in found:
            return None
    return found


def exact_group_quantiles(df: DataFrame, keys: Sequence[str], col: str, probs: dict[str, float]) -> DataFrame:
    """Exact interpolated quantiles of ``col`` for every group of ``keys``, NULL keys grouping together.

    Returns the keys, ``n`` (non-NULL values) and one column per entry of
    ``probs``. Equal values are counted first; a distributed running total over
    the sorted counts then gives every value its ranks, so a group of any size
    spreads over many tasks.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(*keys, F.col(col).cast("double").alias("v")).agg(
        F.count(F.lit(1)).alias("copies"))
    ranked = running_total(counts, "copies", [F.col(k).asc_nulls_first() for k in keys] + [F.col("v")], "upto")
    groups = ranked.groupBy(*[F.col(k).alias(f"__{k}") for k in keys]).agg(
        F.min(F.col("upto") - F.col("copies")).alias("start"), F.sum("copies").alias("n"))
    placed = ranked.join(groups, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    below = F.col("upto") - F.col("copies") - F.col("start")

    def at(rank):
        return F.max(F.when((below <= rank) & (rank < below + F.col("copies")), F.col("v")))

    positions = {name: F.lit(p) * (F.col("n") - 1) for name, p in probs.items()}
    found = placed.groupBy(*keys, "n").agg(*[
        F.struct(at(F.floor(pos)).alias("low"), at(F.ceil(pos)).alias("high")).alias(name)
        for name, pos in positions.items()])
    return found.select(*keys, "n", *[
        (F.col(f"{name}.low") + (F.col(f"{name}.high") - F.col(f"{name}.low")) * (pos - F.floor(pos))).alias(name)
        for name, pos in positions.items()])
