"""Optimal one-dimensional k-means: the exact minimum-within-sum-of-squares partition.

In one dimension the optimal k groups are contiguous ranges of the sorted values, and equal
values always share a group. The plan:

1. Spark reduces each column to distinct ``(column, value, weight)`` rows;
2. a column with many distinct values is cut into ranges, of which only the count, sum and sum
   of squares are gathered. The best partition at range edges tells which ranges can still hold
   a boundary of the optimum: only those are cut again, all others are merged for good;
3. once few enough values are left in such ranges, they are listed one by one, and a dynamic
   program over them and the merged ranges gives the exact optimum. Layer j of
   ``D[j][i] = min_l D[j−1][l−1] + cost(l, i)`` is solved by divide and conquer over the
   monotone optimal split, vectorised level by level with NumPy;
4. only the k − 1 group upper bounds per column come back, and a row's group is the number
   of bounds strictly below its value: a column expression, no join.

Which ranges stay open: in an optimal partition a boundary lies midway between two group
centres. Moving a boundary to an edge of its range, which is w wide and holds n rows, therefore
costs at most 2·(span of the column)·w·n. A range both of whose edges cost more than the best
partition at edges by more than that, summed over all boundaries, can't hold one.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollpulse.operators.quantiles import to_long
from pollpulse.session import cut_lineage


def optimal_partition(values: np.ndarray, weights: np.ndarray, k_max: int):
    """Exact optimal 1-D k-means on sorted distinct ``values`` with ``weights``.

    Returns ``(wcss, starts)``: ``wcss[k-1]`` is the optimal total for k groups (k = 1..k_max,
    0 once k reaches the number of values) and ``starts[k-1]`` the index of the first value of
    each of the k' = min(k, m) groups.
    """
    x = np.asarray(values, dtype=float)
    w = np.asarray(weights, dtype=float)
    if not len(x):
        return [0.0] * k_max, [[] for _ in range(k_max)]
    xc = x - np.average(x, weights=w)
    return partition_of_ranges(w, w * xc, w * xc * xc, k_max)


def partition_of_ranges(n: np.ndarray, total: np.ndarray, squares: np.ndarray, k_max: int):
    """``optimal_partition`` over ranges of values that stay whole, given their sums."""
    D, B = _costs(n, total, squares, k_max)
    K, m = D.shape
    wcss, starts = [], []
    for k in range(1, k_max + 1):
        kk = min(k, K)
        wcss.append(float(D[kk - 1, m - 1]) if k <= m else 0.0)
        s = []
        i = m - 1
        for j in range(kk - 1, -1, -1):
            l = int(B[j, i]) if j > 0 else 0
            s.append(l)
            i = l - 1
        starts.append(sorted(s))
    return wcss, starts


def _costs(n: np.ndarray, total: np.ndarray, squares: np.ndarray, k_max: int) -> tuple[np.ndarray, np.ndarray]:
    """Least cost of ranges 0..i in exactly j + 1 groups, and where the last of them starts."""
    m = len(n)
    cw, c1, c2 = (np.concatenate([[0.0], np.cumsum(part)]) for part in (n, total, squares))

    def cost(lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        ww = cw[hi + 1] - cw[lo]
        s = c1[hi + 1] - c1[lo]
        return np.maximum(c2[hi + 1] - c2[lo] - s * s / ww, 0.0)

    K = min(k_max, m)
    D = np.full((K, m), np.inf)
    B = np.zeros((K, m), dtype=np.int64)
    D[0] = cost(np.zeros(m, dtype=np.int64), np.arange(m))
    for j in range(1, K):
        lo_i = np.array([j]); hi_i = np.array([m - 1])
        lo_o = np.array([j]); hi_o = np.array([m - 1])
        prev = D[j - 1]
        while lo_i.size:
            mid = (lo_i + hi_i) // 2
            a = lo_o
            b = np.minimum(hi_o, mid)
            lens = b - a + 1
            total = int(lens.sum())
            seg_start = np.cumsum(lens) - lens
            seg_id = np.repeat(np.arange(mid.size), lens)
            cand = a[seg_id] + (np.arange(total) - seg_start[seg_id])
            val = prev[cand - 1] + cost(cand, mid[seg_id])
            mins = np.minimum.reduceat(val, seg_start)
            hit = np.flatnonzero(val == mins[seg_id])
            first = hit[np.unique(seg_id[hit], return_index=True)[1]]
            best = cand[first]
            D[j, mid] = mins
            B[j, mid] = best
            left = mid - 1 >= lo_i
            right = mid + 1 <= hi_i
            lo_i, hi_i, lo_o, hi_o = (
                np.concatenate([lo_i[left], mid[right] + 1]),
                np.concatenate([mid[left] - 1, hi_i[right]]),
                np.concatenate([lo_o[left], best[right]]),
                np.concatenate([best[left], hi_o[right]]),
            )
    return D, B


#: Distinct values of a column that are listed one by one; they fit in one task's arrays.
LISTED = 50_000
#: Ranges of a column's first cut, and the fewest parts an open range is cut into later.
FIRST_CUT, NEXT_CUT = 4096, 16


class Cuts(NamedTuple):
    """Upper ends of a column's ranges, and whether a boundary may lie inside each."""

    tops: np.ndarray
    opened: np.ndarray


def _live_edges(part: pd.DataFrame, opened: np.ndarray, ks: Sequence[int]) -> np.ndarray:
    """Whether an optimal partition may have a boundary at, or in a range next to, each edge."""
    sums = [part[c].to_numpy(dtype=float) for c in ("n", "total", "squares")]
    before = np.minimum.accumulate(_costs(*sums, max(ks))[0])  # in at most j + 1 groups
    after = np.minimum.accumulate(_costs(*(s[::-1] for s in sums), max(ks))[0])[:, ::-1]
    before = np.pad(before, ((0, 0), (1, 0)))
    after = np.pad(after, ((0, 0), (0, 1)))
    span = part["high"].iloc[-1] - part["low"].iloc[0]
    moves = np.sort(np.where(opened, (part["high"] - part["low"]) * part["n"], 0.0))[::-1]
    last = len(before) - 1
    live = np.zeros(len(part) + 1, dtype=bool)
    for k in ks:
        limit = before[min(k - 1, last), -1] + 2 * span * moves[:k - 1].sum() + 1e-12 * before[0, -1]
        for m in range(1, k):
            live |= before[min(m - 1, last)] + after[min(k - m - 1, last)] <= limit
    return live


def _cut_again(part: pd.DataFrame, cuts: Cuts, ks: Sequence[int]) -> tuple[Cuts, int]:
    """Merges ranges without a boundary, cuts the others, and counts the values left in those."""
    part = part.sort_values("top")
    low, high, top = (part[c].to_numpy() for c in ("low", "high", "top"))
    opened = cuts.opened[np.searchsorted(cuts.tops, top)] & (high > low)
    live = _live_edges(part, opened, ks)
    opened &= live[:-1] & live[1:]
    left = int(part["values"].to_numpy()[opened].sum())
    moves = np.where(opened, (high - low) * part["n"].to_numpy(), 0.0)
    cut = np.flatnonzero(opened & (moves >= moves.max() / NEXT_CUT))
    parts = max(NEXT_CUT, FIRST_CUT // max(len(cut), 1))
    inner = np.linspace(low[cut], high[cut], parts + 1)[1:-1].ravel()
    kept = live[1:].copy()
    kept[-1] = True
    tops = np.concatenate([top[kept], inner])
    tops, first = np.unique(tops, return_index=True)
    return Cuts(tops, np.concatenate([opened[kept], np.ones(len(inner), dtype=bool)])[first]), left


def _sums(counted: DataFrame, cuts: dict[str, Cuts], listed: bool) -> DataFrame:
    """Sums of every range; with ``listed``, each value of an open range is a range of its own."""

    @F.pandas_udf("double")
    def top_of(feature: pd.Series, value: pd.Series) -> pd.Series:
        out = value.to_numpy(dtype=float, copy=True)
        for name in feature.unique():
            if name in cuts:
                rows = np.flatnonzero(feature == name)
                at = np.searchsorted(cuts[name].tops, out[rows])
                out[rows] = np.where(cuts[name].opened[at] & listed, out[rows], cuts[name].tops[at])
        return pd.Series(out)

    centred = F.col("value") - F.col("centre")
    return counted.groupBy("feature", (top_of("feature", "value") if cuts else F.col("value")).alias("top")).agg(
        F.sum("w").alias("n"), F.sum(F.col("w") * centred).alias("total"),
        F.sum(F.col("w") * centred * centred).alias("squares"),
        F.min("value").alias("low"), F.max("value").alias("high"), F.count("*").alias("values"))


def _solver(ks: Sequence[int]):
    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("top")
        high = part["high"].to_numpy()
        wcss, starts = partition_of_ranges(*(part[c].to_numpy(dtype=float) for c in ("n", "total", "squares")), max(ks))
        return pd.DataFrame({"feature": part["feature"].iloc[0], "k": ks, "wcss": [wcss[k - 1] for k in ks],
                             "bounds": [[float(high[s - 1]) for s in starts[k - 1][1:]] for k in ks]})

    return run


def fit_partitions(df: DataFrame, columns: Sequence[str], ks: Sequence[int], listed: int = LISTED) -> DataFrame:
    """Optimal partitions of each column for each k: ``feature, k, wcss, bounds``.

    ``bounds`` holds the largest value of every group but the last. A task sees at most about
    ``listed`` values of a column one by one, and the sums of ranges for all others.
    """
    ks = sorted({int(k) for k in ks})
    counted = cut_lineage(to_long(df, columns).groupBy("feature", "value").agg(F.count("*").alias("w")))
    spans = counted.groupBy("feature").agg(
        F.count("*").alias("values"), F.min("value").alias("low"), F.max("value").alias("high"),
        (F.sum(F.col("value") * F.col("w")) / F.sum("w")).alias("centre")).collect()
    centres = [F.when(F.col("feature") == s["feature"], F.lit(s["centre"])) for s in spans]
    counted = counted.withColumn("centre", F.coalesce(*centres, F.lit(0.0)))
    cuts = {s["feature"]: Cuts(np.linspace(s["low"], s["high"], FIRST_CUT + 1)[1:], np.ones(FIRST_CUT, dtype=bool))
            for s in spans if s["values"] > listed}
    wide = set(cuts)
    while wide:
        sums = _sums(counted.filter(F.col("feature").isin(*wide)), cuts, False).toPandas()
        for name, part in sums.groupby("feature"):
            cuts[name], left = _cut_again(part, cuts[name], ks)
            if left <= listed:
                wide.discard(name)
    return _sums(counted, cuts, True).groupBy("feature").applyInPandas(
        _solver(ks), "feature string, k int, wcss double, bounds array<double>")


def fitted_bounds(df: DataFrame, columns: Sequence[str], ks: Sequence[int]) -> dict[tuple[str, int], list[float]]:
    """``{(column, k): bounds}`` — at most k − 1 numbers per column and k reach the driver."""
    return {(r["feature"], r["k"]): list(r["bounds"]) for r in fit_partitions(df, columns, ks).collect()}


def group_of(value: Column, bounds: Sequence[float]) -> Column:
    """Group index 0..k−1: the number of group upper bounds strictly below the value."""
    g = F.lit(0)
    for b in bounds:
        g = g + F.when(value > F.lit(float(b)), 1).otherwise(0)
    return g.cast("int")
