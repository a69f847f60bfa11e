"""Data-quality and distribution profiles.

Each profile is one (or a few) distributed aggregates whose result has one row per column
or per column pair; wide inputs are unpivoted into long ``(feature, value)`` rows so a
single shuffle serves every column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollpulse.operators.quantiles import exact_quantiles_long, to_long
from pollpulse.session import cut_lineage


def null_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column of one table: row count, null count and Spark type (one aggregate)."""
    aggs = [F.count("*").alias("n_rows")] + [
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"n_{i}") for i, c in enumerate(df.columns)
    ]
    one = df.agg(*aggs)
    return one.select(
        F.lit(table).alias("table_name"),
        F.inline(F.array(*[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("n_rows").cast("bigint").alias("n_rows"),
                F.col(f"n_{i}").cast("bigint").alias("n_nulls"),
            )
            for i, f in enumerate(df.schema.fields)
        ])),
    )


def duplicate_count(df: DataFrame, table: str, surrogate: str = "id") -> DataFrame:
    """Rows repeating an earlier row, over all columns and with the surrogate id left out.

    Nulls compare equal and text compares byte for byte.
    """
    full = df.groupBy(*df.columns).agg(F.count("*").alias("c")).agg(
        F.sum("c").alias("n_rows"), F.count("*").alias("groups"))
    rest = [c for c in df.columns if c != surrogate]
    no_id = df.groupBy(*rest).agg(F.count("*").alias("c")).agg(F.count("*").alias("groups_no_id"))
    return full.withColumn("_one", F.lit(1)).join(no_id.withColumn("_one", F.lit(1)), "_one").select(
        F.lit(table).alias("table_name"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        (F.coalesce(F.col("n_rows"), F.lit(0)) - F.col("groups")).cast("bigint").alias("dup_rows"),
        (F.coalesce(F.col("n_rows"), F.lit(0)) - F.col("groups_no_id")).cast("bigint")
        .alias("dup_rows_ignoring_id"),
    )


def value_counts(df: DataFrame, column: str, out: str = "n") -> DataFrame:
    """Frequency of every value (null included), most frequent first."""
    return df.groupBy(column).agg(F.count("*").alias(out)).orderBy(
        F.col(out).desc(), F.col(column).asc_nulls_last())


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of each column."""
    long = to_long(df, columns)
    stats = long.groupBy("feature").agg(
        F.count("*").cast("bigint").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_quantiles_long(long, [0.25, 0.5, 0.75]).groupBy("feature").agg(*[
        F.max(F.when(F.col("p") == p, F.col("value"))).alias(name)
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))
    ])
    return stats.join(q, "feature", "left").select(
        "feature", "count", "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min", "q25", "q50", "q75", "max",
    )


def skewness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Population skewness g1 and the bias-corrected G1 of each column."""
    long = to_long(df, columns)
    s = long.groupBy("feature").agg(
        F.count("*").alias("n"), F.var_pop("value").alias("m2"), F.skewness("value").alias("g1"))
    pop = F.when(F.col("m2") > 0, F.col("g1"))
    return s.select(
        "feature",
        pop.alias("skew_pop"),
        F.when(F.col("n") >= 3, pop * F.sqrt(F.col("n") * (F.col("n") - 1)) / (F.col("n") - 2))
        .alias("skew_adj"),
    )


def correlation_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns in long form (one aggregate).

    Null when either column has zero variance; exactly 1 on the diagonal otherwise.
    """
    cols = list(columns)
    aggs = [F.var_pop(c).alias(f"v_{i}") for i, c in enumerate(cols)]
    pairs = [(i, j) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    aggs += [F.corr(cols[i], cols[j]).alias(f"c_{i}_{j}") for i, j in pairs]
    one = df.agg(*aggs)
    structs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            ok = (F.col(f"v_{i}") > 0) & (F.col(f"v_{j}") > 0)
            if i == j:
                val = F.when(ok, F.lit(1.0))
            else:
                lo, hi = min(i, j), max(i, j)
                val = F.when(ok, F.col(f"c_{lo}_{hi}"))
            structs.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                                    val.cast("double").alias("corr")))
    return one.select(F.inline(F.array(*structs)))


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width bins from each column's minimum to maximum, empty bins included.

    Bin b covers [lo + (b−1)w, lo + b·w); the last bin also holds the maximum; a constant
    column puts every row in bin 1.
    """
    long = to_long(df, columns)
    rng = long.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    binned = long.join(F.broadcast(rng), "feature").select(
        "feature",
        F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
            F.least(F.floor((F.col("value") - F.col("lo")) * bins / (F.col("hi") - F.col("lo"))) + 1, F.lit(bins))
        ).cast("int").alias("bin"),
    ).groupBy("feature", "bin").agg(F.count("*").alias("n"))
    grid = rng.select("feature", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(binned, ["feature", "bin"], "left").select(
        "feature", F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("lo") + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def box_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact quartiles, whiskers at the last values within 1.5 IQR, and outlier counts."""
    long = to_long(df, columns)
    q = exact_quantiles_long(long, [0.25, 0.5, 0.75]).groupBy("feature").agg(*[
        F.max(F.when(F.col("p") == p, F.col("value"))).alias(name)
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))
    ])
    iqr = F.col("q3") - F.col("q1")
    fences = q.select("feature", "q1", "median", "q3",
                      (F.col("q1") - 1.5 * iqr).alias("lo_f"), (F.col("q3") + 1.5 * iqr).alias("hi_f"))
    whiskers = long.join(F.broadcast(fences), "feature").groupBy("feature").agg(
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(F.col("value") >= F.col("lo_f"), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("hi_f"), F.col("value"))).alias("upper_whisker"),
    )
    counted = long.join(F.broadcast(whiskers), "feature").groupBy("feature").agg(
        F.count_if((F.col("value") < F.col("lower_whisker")) | (F.col("value") > F.col("upper_whisker")))
        .cast("bigint").alias("n_outliers"))
    return whiskers.join(counted, "feature").select(
        "feature", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers")


def covariance_matrix(df: DataFrame, columns: Sequence[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """Means, population covariance matrix and row count from one distributed aggregate.

    The d×d matrix (d = number of columns) is the only thing collected.
    """
    cols = list(columns)
    d = len(cols)
    aggs = [F.count("*").alias("n")] + [F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)]
    aggs += [F.covar_pop(cols[i], cols[j]).alias(f"c_{i}_{j}") for i in range(d) for j in range(i, d)]
    row = df.agg(*aggs).first()
    n = int(row["n"])
    means = np.array([row[f"m_{i}"] or 0.0 for i in range(d)], dtype=float)
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            v = row[f"c_{i}_{j}"]
            cov[i, j] = cov[j, i] = 0.0 if v is None else float(v)
    return means, cov, n


def vif(df: DataFrame, columns: Sequence[str]) -> list[tuple[str, float | None]]:
    """Variance inflation factor 1 / (1 - R²) of each column against the others, with an intercept.

    R² comes from the correlations with the pseudo-inverse of the others' matrix, so columns
    that others determine exactly, and constant ones, give null without touching the rest.
    """
    cols = list(columns)
    _, cov, _ = covariance_matrix(df, cols)
    sd = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    out: dict[str, float | None] = {c: None for c in cols}
    keep = np.flatnonzero(sd > 0)
    corr = cov[np.ix_(keep, keep)] / np.outer(sd[keep], sd[keep])
    for pos, i in enumerate(keep):
        rest = np.delete(np.arange(len(keep)), pos)
        own = corr[pos, rest]
        unexplained = 1.0 - float(own @ np.linalg.pinv(corr[np.ix_(rest, rest)], rcond=1e-12, hermitian=True) @ own)
        out[cols[i]] = 1.0 / unexplained if unexplained > 1e-10 else None
    return [(c, out[c]) for c in cols]


def shapiro_wilk(df: DataFrame, columns: Sequence[str], chunk: int = 4096) -> list[tuple]:
    """Shapiro-Wilk W (Royston 1992 coefficients) of each column over all rows, ties kept.

    W needs Σ a_i x_(i) over the sorted values. Every a_i but the two outermost on each side
    is m_i / √φ with m_i = Φ⁻¹((i − 3/8)/(n + 1/4)), so the sum is built from per-value rank
    ranges (distributed cumulative counts): each distinct value contributes x · Σ m_i over its
    ranks, evaluated in chunks of at most ``chunk`` ranks spread over tasks, so a value held
    by a third of all rows is still split across the cluster. The outermost coefficients are
    corrected with the four extreme order statistics. Returns ``(feature, n, W, p_value)``.
    """
    from pollpulse.functions.stats import normal_ppf_py, shapiro_wilk_pvalue, with_normal_ppf
    from pollpulse.operators.quantiles import cumulative_ranks

    cols = list(columns)
    long = to_long(df, cols)
    ranks = cut_lineage(cumulative_ranks(long))
    chunks = ranks.select(
        "feature", "value", "lo_rank", "hi_rank", "n",
        F.explode(F.sequence(F.lit(0), F.ceil((F.col("hi_rank") - F.col("lo_rank")) / chunk).cast("int") - 1))
        .alias("c"),
    ).select(
        "feature", "value", "n",
        (F.col("lo_rank") + F.col("c") * chunk + 1).alias("start"),
        F.least(F.col("hi_rank"), F.col("lo_rank") + (F.col("c") + 1) * chunk).alias("end"),
    ).repartition(df.sparkSession.sparkContext.defaultParallelism)
    per_rank = chunks.select(
        "feature", "value", "n", F.explode(F.sequence("start", "end")).alias("i"),
    ).withColumn("_p", (F.col("i") - 0.375) / (F.col("n") + 0.25))
    scored = with_normal_ppf(per_rank, "_p", "m")
    sums = scored.groupBy("feature").agg(
        F.sum(F.col("value") * F.col("m")).alias("A"), F.sum(F.col("m") * F.col("m")).alias("M"))
    moments = long.groupBy("feature").agg(F.count("*").alias("n"), F.var_pop("value").alias("v"))
    stats = {r["feature"]: r for r in moments.join(sums, "feature").collect()}
    out = []
    for c in cols:
        r = stats.get(c)
        if r is None or r["n"] < 3 or not r["v"] or r["v"] <= 0:
            out.append((c, int(r["n"]) if r else 0, None, None))
            continue
        n = int(r["n"])
        targets = [1, 2, n - 1, n] if n > 5 else [1, n]
        ext = ranks.filter(F.col("feature") == c).filter(" OR ".join(
            f"(lo_rank < {t} AND hi_rank >= {t})" for t in targets)).select("value", "lo_rank", "hi_rank").collect()
        x = {t: next(e["value"] for e in ext if e["lo_rank"] < t <= e["hi_rank"]) for t in targets}
        ss = r["v"] * n
        if n == 3:
            num = math.sqrt(0.5) * (x[n] - x[1])
        else:
            u = 1.0 / math.sqrt(n)
            big_m = r["M"]
            m = {i: normal_ppf_py((i - 0.375) / (n + 0.25)) for i in targets}
            an = m[n] / math.sqrt(big_m) + 0.221157 * u - 0.147981 * u ** 2 - 2.071190 * u ** 3 \
                + 4.434685 * u ** 4 - 2.706056 * u ** 5
            if n > 5:
                an1 = m[n - 1] / math.sqrt(big_m) + 0.042981 * u - 0.293762 * u ** 2 - 1.752461 * u ** 3 \
                    + 5.682633 * u ** 4 - 3.582633 * u ** 5
                phi = (big_m - 2 * m[n] ** 2 - 2 * m[n - 1] ** 2) / (1 - 2 * an ** 2 - 2 * an1 ** 2)
                a = {1: -an, 2: -an1, n - 1: an1, n: an}
            else:
                phi = (big_m - 2 * m[n] ** 2) / (1 - 2 * an ** 2)
                a = {1: -an, n: an}
            rest = r["A"] - sum(m[i] * x[i] for i in targets)
            num = rest / math.sqrt(phi) + sum(a[i] * x[i] for i in targets)
        w = min(1.0, num * num / ss)
        out.append((c, n, w, shapiro_wilk_pvalue(w, n)))
    return out


def predicate_share(df: DataFrame, predicates: dict[str, "F.Column"]) -> DataFrame:
    """Rows meeting each named condition, out of all rows, with the percentage (one aggregate)."""
    names = list(predicates)
    one = df.agg(F.count("*").alias("n_rows"),
                 *[F.count_if(predicates[n]).alias(f"c_{i}") for i, n in enumerate(names)])
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("predicate"), F.col(f"c_{i}").cast("bigint").alias("n_true"),
                 F.col("n_rows").cast("bigint").alias("n_rows"),
                 (F.col(f"c_{i}") * 100.0 / F.col("n_rows")).alias("pct"))
        for i, n in enumerate(names)])))


def grouped_histogram(df: DataFrame, column: str, by: str, bins: int = 30) -> DataFrame:
    """Equal-width bins of one column shared by every group of ``by`` (empty bins included)."""
    st = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    lo, hi = st["lo"], st["hi"]
    if lo is None:
        return df.sparkSession.createDataFrame([], f"{by} {dict(df.dtypes)[by]}, bin int, lower double, "
                                               "upper double, n bigint")
    width = (hi - lo) / bins
    bin_expr = F.lit(1) if hi == lo else F.least(
        F.floor((F.col(column) - F.lit(lo)) * bins / F.lit(hi - lo)) + 1, F.lit(bins))
    binned = df.filter(F.col(column).isNotNull()).select(by, bin_expr.cast("int").alias("bin")).groupBy(
        by, "bin").agg(F.count("*").alias("n"))
    grid = df.select(by).distinct().select(by, F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(binned, [by, "bin"], "left").select(
        by, "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def density_curve(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an equally spaced grid, Scott's bandwidth s·n^(−1/5).

    The column is reduced to distinct values with counts, then the density at every grid
    point is one aggregate with one sum per point (no join, no pairs). No rows when the
    bandwidth is 0.
    """
    spark = df.sparkSession
    st = df.agg(F.count(column).alias("n"), F.stddev_samp(column).alias("s"),
                F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    n, s = st["n"], st["s"]
    if not n or s is None or s == 0:
        return spark.createDataFrame([], "point int, x double, density double")
    h = s * n ** (-0.2)
    lo, hi = st["lo"] - 3 * h, st["hi"] + 3 * h
    grid = [lo + (hi - lo) * i / (points - 1) for i in range(points)]
    vc = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("w"))
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    sums = vc.agg(*[
        F.sum(F.col("w") * F.exp(-0.5 * F.pow((F.lit(x) - F.col(column)) / h, 2))).alias(f"d{i}")
        for i, x in enumerate(grid)])
    return sums.select(F.inline(F.array(*[
        F.struct(F.lit(i).cast("int").alias("point"), F.lit(x).alias("x"),
                 (F.col(f"d{i}") * norm).alias("density"))
        for i, x in enumerate(grid)])))
