"""Feature transforms: logs, shifts, scaling, Box-Cox, Yeo-Johnson and PCA.

Every fit returns a handful of numbers per column: means and deviations, exact quartiles and
covariance entries come from distributed aggregates, and so do the likelihoods of the grids of λ
that fit Box-Cox and Yeo-Johnson. Every transform is then a column expression with those numbers as literals, so it fuses into the scan's whole-stage code
generation. Rows never leave the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollpulse.operators.quantiles import exact_quantiles, to_long
from pollpulse.operators.profiling import covariance_matrix
from pollpulse.session import cut_lineage

LAMBDA_RANGE = (-10.0, 10.0)


def log_transform(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """ln(1 + x) of each column."""
    return df.withColumns({c: F.log1p(F.col(c).cast("double")) for c in columns})


def sqrt_transform(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({c: F.sqrt(F.col(c).cast("double")) for c in columns})


def column_minima(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    row = df.agg(*[F.min(c).alias(c) for c in columns]).first()
    return {c: (None if row[c] is None else float(row[c])) for c in columns}


def shift_to_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Subtract each column's minimum, so the smallest value becomes 0."""
    mins = column_minima(df, columns)
    return df.withColumns({
        c: F.col(c).cast("double") - F.lit(mins[c] if mins[c] is not None else 0.0) for c in columns
    })


def fit_standard(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column (divisor 1 when 0)."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    out = {}
    for c in columns:
        m = row[f"m_{c}"] or 0.0
        s = row[f"s_{c}"]
        out[c] = (float(m), 1.0 if not s else float(s))
    return out


def standard_scale(df: DataFrame, columns: Sequence[str],
                   stats: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """(x − mean) / population std; a constant column becomes 0."""
    stats = stats or fit_standard(df, columns)
    return df.withColumns({
        c: (F.col(c).cast("double") - F.lit(stats[c][0])) / F.lit(stats[c][1]) for c in columns
    })


def fit_robust(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Exact median and interquartile range of each column (divisor 1 when the IQR is 0)."""
    q = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    out = {}
    for c in columns:
        if q[c] is None:
            out[c] = (0.0, 1.0)
            continue
        q1, med, q3 = q[c]
        iqr = q3 - q1
        out[c] = (float(med), 1.0 if iqr == 0 else float(iqr))
    return out


def robust_scale(df: DataFrame, columns: Sequence[str],
                 stats: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """(x − median) / IQR with exact quartiles; divisor 1 when the IQR is 0."""
    stats = stats or fit_robust(df, columns)
    return df.withColumns({
        c: (F.col(c).cast("double") - F.lit(stats[c][0])) / F.lit(stats[c][1]) for c in columns
    })


# --- Box-Cox and Yeo-Johnson -----------------------------------------------------------------

def box_cox_expr(y: Column, lam: float) -> Column:
    if lam == 0.0:
        return F.log(y)
    return (F.pow(y, F.lit(lam)) - 1.0) / F.lit(lam)


def yeo_johnson_expr(y: Column, lam: float) -> Column:
    pos = F.log1p(y) if lam == 0.0 else (F.pow(y + 1.0, F.lit(lam)) - 1.0) / F.lit(lam)
    neg = (-F.log1p(-y)) if lam == 2.0 else -(F.pow(1.0 - y, F.lit(2.0 - lam)) - 1.0) / F.lit(2.0 - lam)
    return F.when(y >= 0, pos).otherwise(neg)


def _bent(x: Column, lam: Column) -> Column:
    """(e^(λx) − 1) / λ, which is x at λ = 0."""
    return F.when(lam == 0, x).otherwise(F.expm1(lam * x) / lam)


def _yeo_johnson_of_log(x: Column, lam: Column) -> Column:
    """The Yeo-Johnson transform of y, for x = sign(y)·ln(1 + |y|)."""
    return F.when(x >= 0, _bent(x, lam)).otherwise(-_bent(-x, 2 - lam))


def _maximise(df: DataFrame, columns: Sequence[str], kind: str) -> dict[str, tuple[float, float] | None]:
    """Maximum-likelihood λ in [−10, 10] and the likelihood reached, per column; None if constant.

    Each pass is one aggregate that scores a grid of λ for all columns: 401 values over the whole
    range, then twice 101 between the neighbours of the best one. The top of the parabola through the
    last three points gives λ. Values are taken relative to their mean logarithm, so that sums of
    squares keep their precision.
    """
    spark = df.sparkSession
    log = F.log("value") if kind == "box_cox" else F.signum("value") * F.log1p(F.abs("value"))
    values = cut_lineage(to_long(df, columns).groupBy("feature", "value").agg(F.count("*").alias("w")).select(
        "feature", log.alias("x"), "w"))
    stats = {r["feature"]: r for r in values.groupBy("feature").agg(
        F.sum("w").alias("n"), F.sum(F.col("w") * F.col("x")).alias("total"),
        F.min("x").alias("low"), F.max("x").alias("high")).collect() if r["low"] < r["high"]}

    def likelihoods(grids: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        points = [(c, i, float(lam), stats[c]["total"] / stats[c]["n"]) for c, g in grids.items() for i, lam in enumerate(g)]
        grid = spark.createDataFrame(points, "feature string, i int, lam double, mid double")
        x, lam, mid = F.col("x"), F.col("lam"), F.col("mid")
        t = (_bent(x - mid, lam) if kind == "box_cox"
             else _yeo_johnson_of_log(x, lam) - _yeo_johnson_of_log(mid, lam))
        sums = values.join(F.broadcast(grid), "feature").select("feature", "i", "w", t.alias("t")).groupBy(
            "feature", "i").agg(F.sum(F.col("w") * F.col("t")).alias("s1"), F.sum(F.col("w") * F.col("t") * F.col("t")).alias("s2"))
        found = {c: np.full(len(g), -np.inf) for c, g in grids.items()}
        for r in sums.collect():
            c, i, n = r["feature"], r["i"], stats[r["feature"]]["n"]
            variance = r["s2"] / n - (r["s1"] / n) ** 2
            if math.isfinite(variance) and variance > 0:
                scale = 2 * grids[c][i] * stats[c]["total"] / n if kind == "box_cox" else 0.0
                found[c][i] = (grids[c][i] - 1) * stats[c]["total"] - n / 2 * (math.log(variance) + scale)
        return found

    grids = {c: np.linspace(*LAMBDA_RANGE, 401) for c in stats}
    for narrower in (101, 101, None) if grids else ():
        scores = likelihoods(grids)
        best = {c: int(np.argmax(s)) for c, s in scores.items()}
        if narrower:
            grids = {c: np.linspace(g[max(best[c] - 1, 0)], g[min(best[c] + 1, len(g) - 1)], narrower)
                     for c, g in grids.items()}
    fits: dict[str, tuple[float, float] | None] = dict.fromkeys(columns)
    for c, g in grids.items():
        i, s = best[c], scores[c]
        fits[c] = float(g[i]), float(s[i])
        if 0 < i < len(g) - 1 and (bend := s[i - 1] - 2 * s[i] + s[i + 1]) < 0:
            shift = (s[i - 1] - s[i + 1]) / (2 * bend)
            fits[c] = float(g[i] + shift * (g[1] - g[0])), float(s[i] - bend * shift * shift / 2)
    return fits


def box_cox_shifts(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Shift that makes a column positive: |min| + 1 when the minimum is ≤ 0, else 0."""
    mins = column_minima(df, columns)
    return {c: (abs(mins[c]) + 1.0 if mins[c] is not None and mins[c] <= 0 else 0.0) for c in columns}


def fit_box_cox(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float | None, float | None]]:
    """Per column: shift, maximum-likelihood λ and the likelihood reached (None if constant)."""
    shifts = box_cox_shifts(df, columns)
    shifted = df.select(*[(F.col(c).cast("double") + F.lit(shifts[c])).alias(c) for c in columns])
    fits = _maximise(shifted, columns, "box_cox")
    return {c: (shifts[c], *(fits[c] if fits[c] else (None, None))) for c in columns}


def box_cox(df: DataFrame, columns: Sequence[str],
            fits: dict[str, tuple[float, float | None, float | None]] | None = None) -> DataFrame:
    """Box-Cox transform with fitted λ; a constant column is left as it is."""
    fits = fits or fit_box_cox(df, columns)
    exprs = {}
    for c in columns:
        shift, lam, _ = fits[c]
        if lam is None:
            continue
        exprs[c] = box_cox_expr(F.col(c).cast("double") + F.lit(shift), lam)
    return df.withColumns(exprs) if exprs else df


def fit_yeo_johnson(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float] | None]:
    return _maximise(df.select(*[F.col(c).cast("double").alias(c) for c in columns]),
                     columns, "yeo_johnson")


def yeo_johnson(df: DataFrame, columns: Sequence[str],
                fits: dict[str, tuple[float, float] | None] | None = None) -> DataFrame:
    fits = fits or fit_yeo_johnson(df, columns)
    exprs = {c: yeo_johnson_expr(F.col(c).cast("double"), fits[c][0]) for c in columns if fits[c]}
    return df.withColumns(exprs) if exprs else df


# --- PCA ---------------------------------------------------------------------------------------

def fit_pca(df: DataFrame, columns: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Means, eigenvalues (falling) and unit eigenvectors (columns) of the covariance matrix.

    One distributed aggregate gives the d×d covariance; the eigen-decomposition of that
    small matrix runs on the driver. Each component is signed so its largest-magnitude
    coefficient is positive.
    """
    means, cov, _ = covariance_matrix(df, columns)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals, kind="stable")
    vals, vecs = np.clip(vals[order], 0.0, None), vecs[:, order]
    for k in range(vecs.shape[1]):
        j = int(np.argmax(np.abs(vecs[:, k])))
        if vecs[j, k] < 0:
            vecs[:, k] = -vecs[:, k]
    return means, vals, vecs


def pca_project(df: DataFrame, columns: Sequence[str], k: int,
                fit: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None,
                prefix: str = "pc") -> DataFrame:
    """Add ``pc1..pck``: the centred row's dot products with the first k components."""
    means, _, vecs = fit if fit is not None else fit_pca(df, columns)
    exprs = {}
    for comp in range(k):
        e = None
        for i, c in enumerate(columns):
            term = (F.col(c).cast("double") - F.lit(float(means[i]))) * F.lit(float(vecs[i, comp]))
            e = term if e is None else e + term
        exprs[f"{prefix}{comp + 1}"] = e
    return df.withColumns(exprs)
