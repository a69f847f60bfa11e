"""Exact quantiles at scale, and quantile-edge scoring.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group in one buffer,
so a global quantile of a continuous column ends in a single task. Here exact quantiles are
computed from ranks instead:

1. the column(s) are reduced to distinct ``(key, value, weight)`` rows (map-side combine);
2. the distinct values are cut into ``buckets`` ranges by Spark's range partitioner
   (sampled bounds, a binary search per row), and range totals give each range's rank
   offset (a tiny table);
3. a window partitioned by ``(key, bucket)`` gives every distinct value its rank range, so
   no window partition holds more than about ``1/buckets`` of the distinct values;
4. the order statistics at positions ``floor`` and ``ceil`` of ``p·(n − 1)`` are picked by a
   join against a tiny broadcast target table and interpolated linearly.

The result has one row per key and probability; only those few numbers reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollpulse.session import cut_lineage


def to_long(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = (),
            name: str = "feature") -> DataFrame:
    """Unpivot numeric columns into ``(*keys, feature, value)`` rows, nulls dropped."""
    stacked = df.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias("value")) for c in columns
    ])))
    return stacked.filter(F.col("value").isNotNull() & ~F.isnan("value"))


# Up to this many distinct (key, value) pairs, exact quantiles use Spark's weighted
# ``percentile`` aggregate directly; above it, the rank-range plan below, which interpolates by
# the same formula, so both give the same numbers to the last bit.
SMALL_DISTINCT = 1_000_000


def range_buckets(rows: int, per_bucket: int = 2_000_000, low: int = 64) -> int:
    """Number of value ranges so that one range holds about ``per_bucket`` rows."""
    return max(low, rows // per_bucket)


def cumulative_ranks(long: DataFrame, keys: Sequence[str] = ("feature",), buckets: int | None = None,
                     counted: bool = False) -> DataFrame:
    """Distinct values per key with their rank range among all values of that key.

    Returns ``(*keys, value, w, lo_rank, hi_rank, n)``: the ``w`` copies of ``value`` occupy
    0-based positions ``lo_rank .. hi_rank − 1`` of the key's sorted ``n`` values. Without
    ``buckets`` the number of value ranges grows with the number of distinct values.
    ``counted`` means ``long`` already holds distinct values with their count ``w``.
    """
    keys = list(keys)
    vc = long if counted else long.groupBy(*keys, "value").agg(F.count("*").alias("w"))
    if buckets is None:
        buckets = range_buckets(vc.count())
    # Spark's range partitioner (sampled bounds, binary search per row) cuts the sorted
    # (key, value) order into ``buckets`` ranges; the range number is kept as a column and
    # checkpointed so every later step sees the same ranges.
    bucketed = cut_lineage(vc.repartitionByRange(buckets, *keys, "value").select(
        *keys, "value", "w", F.spark_partition_id().alias("bucket")))
    totals = bucketed.groupBy(*keys, "bucket").agg(F.sum("w").alias("bucket_n"))
    wk = Window.partitionBy(*keys).orderBy("bucket")
    offsets = totals.select(
        *keys, "bucket",
        (F.sum("bucket_n").over(wk) - F.col("bucket_n")).alias("offset"),
        F.sum("bucket_n").over(Window.partitionBy(*keys)).alias("n"),
    )
    wb = Window.partitionBy(*keys, "bucket").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return bucketed.join(F.broadcast(offsets), keys + ["bucket"]).select(
        *keys, "value", "w", "n",
        (F.col("offset") + F.sum("w").over(wb) - F.col("w")).alias("lo_rank"),
        (F.col("offset") + F.sum("w").over(wb)).alias("hi_rank"),
    )


def exact_quantiles_long(long: DataFrame, probs: Sequence[float], keys: Sequence[str] = ("feature",),
                         buckets: int | None = None) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per key.

    ``long`` has the key columns and a double ``value``. Returns ``(*keys, p, value)``;
    quantile p sits at position ``p·(n − 1)`` of the sorted values.
    """
    keys = list(keys)
    vc = cut_lineage(long.groupBy(*keys, "value").agg(F.count("*").alias("w")))
    distinct_values = vc.count()
    if distinct_values <= SMALL_DISTINCT:
        # Few distinct values: one weighted exact percentile per key, whose buffer holds at
        # most ``SMALL_DISTINCT`` (value, count) pairs.
        got = vc.groupBy(*keys).agg(
            F.percentile("value", [float(p) for p in probs], F.col("w")).alias("_q"))
        return got.select(*keys, F.posexplode("_q").alias("_i", "value")).select(
            *keys, F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("p"),
            "value")
    ranked = cumulative_ranks(vc, keys, buckets, counted=True)
    sizes = ranked.select(*keys, "n").distinct()
    targets = sizes.select(
        *keys, "n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"),
    ).select(
        *keys, "p",
        (F.col("p") * (F.col("n") - 1)).alias("pos"),
    ).select(
        *keys, "p", "pos",
        F.explode(F.array(F.floor("pos"), F.ceil("pos"))).alias("k"),
    )
    t = targets.alias("t")
    r = ranked.alias("r")
    cond = [F.col(f"t.{k}") == F.col(f"r.{k}") for k in keys] + [
        F.col("t.k") >= F.col("r.lo_rank"), F.col("t.k") < F.col("r.hi_rank")]
    picked = r.join(F.broadcast(t), cond).select(
        *[F.col(f"t.{k}").alias(k) for k in keys], F.col("t.p").alias("p"),
        F.col("t.pos").alias("pos"), F.col("t.k").alias("k"), F.col("r.value").alias("v"),
    )
    return picked.groupBy(*keys, "p").agg(
        F.min("pos").alias("pos"),
        F.min_by("v", "k").alias("v_lo"),
        F.max_by("v", "k").alias("v_hi"),
    ).select(
        *keys, "p",
        F.when(F.col("v_lo") == F.col("v_hi"), F.col("v_lo")).otherwise(
            (F.ceil("pos") - F.col("pos")) * F.col("v_lo") + (F.col("pos") - F.floor("pos")) * F.col("v_hi")
        ).alias("value"),
    )


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                    buckets: int | None = None) -> dict[str, list[float]]:
    """Exact quantiles of several columns, returned as ``{column: [q(p) for p in probs]}``.

    Only ``len(columns) × len(probs)`` numbers are collected. A column with no values maps
    to ``None``.
    """
    rows = exact_quantiles_long(to_long(df, columns), probs, buckets=buckets).collect()
    got = {(r["feature"], round(r["p"], 12)): r["value"] for r in rows}
    out = {}
    for c in columns:
        vals = [got.get((c, round(float(p), 12))) for p in probs]
        out[c] = None if any(v is None for v in vals) else vals
    return out


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     relative_error: float = 0.001) -> dict[str, list[float]]:
    """Quantiles whose rank error is at most ``relative_error · n`` (Greenwald-Khanna sketch)."""
    got = df.approxQuantile(list(columns), [float(p) for p in probs], relative_error)
    return {c: (v if v else None) for c, v in zip(columns, got)}


def quantile_edges(q: int) -> list[float]:
    return [i / q for i in range(q + 1)]


def edge_score(value: Column, edges: Sequence[float] | None) -> Column:
    """1 plus the number of inner edges strictly below the value (bins closed on the right).

    If any two edges are equal (minimum and maximum included), every row scores 1.
    """
    if edges is None or len(set(edges)) < len(edges):
        return F.lit(1).cast("int")
    inner = edges[1:-1]
    score = F.lit(1)
    for e in inner:
        score = score + F.when(value > F.lit(float(e)), 1).otherwise(0)
    return score.cast("int")
