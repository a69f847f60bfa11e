"""Numeric edge cases of scaling, skewness, quantile scores, rounding and CVs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pollpulse.functions.scalars import round_half_even
from pollpulse.operators import kmeans1d as K1
from pollpulse.operators import profiling as P
from pollpulse.operators import quantiles as Q
from pollpulse.operators import transforms as T
from pollpulse.plans.segmentation import cluster_cv


def _col(spark, values, name="x"):
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], f"user_id long, {name} double")


def test_skewness_population_and_corrected(spark):
    r = P.skewness(_col(spark, [1, 2, 3, 10]), ["x"]).first()
    assert r["skew_pop"] == pytest.approx(1.0182, abs=1e-4)
    assert r["skew_adj"] == pytest.approx(1.7636, abs=1e-4)


def test_standard_and_robust_scaling(spark):
    df = _col(spark, [1, 2, 3, 10])
    std = [r["x"] for r in T.standard_scale(df, ["x"]).orderBy("user_id").collect()]
    assert std == pytest.approx([-0.8485, -0.5657, -0.2828, 1.6971], abs=1e-4)
    rob = [r["x"] for r in T.robust_scale(df, ["x"]).orderBy("user_id").collect()]
    assert rob == pytest.approx([-0.5, -0.1667, 0.1667, 2.5], abs=1e-4)


def test_robust_scaling_zero_iqr_leaves_values(spark):
    df = _col(spark, [0, 0, 0, 0, 5])
    assert [r["x"] for r in T.robust_scale(df, ["x"]).orderBy("user_id").collect()] == [0, 0, 0, 0, 5]


def test_quantile_scores_keep_ties_together(spark):
    df = _col(spark, [1, 2, 2, 2, 3, 4, 5, 6])
    edges = Q.exact_quantiles(df, ["x"], Q.quantile_edges(3))["x"]
    got = [r["s"] for r in df.select("user_id", Q.edge_score(F.col("x"), edges).alias("s"))
           .orderBy("user_id").collect()]
    assert got == [1, 1, 1, 1, 2, 3, 3, 3]


def test_equal_edges_score_one(spark):
    df = _col(spark, [0, 0, 0, 0, 5])
    edges = Q.exact_quantiles(df, ["x"], Q.quantile_edges(3))["x"]
    assert {r[0] for r in df.select(Q.edge_score(F.col("x"), edges)).collect()} == {1}


@pytest.mark.parametrize("small_distinct", [0, 1_000_000], ids=["rank_ranges", "weighted_percentile"])
def test_exact_quantiles_match_numpy(spark, monkeypatch, small_distinct):
    monkeypatch.setattr(Q, "SMALL_DISTINCT", small_distinct)
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.integers(0, 20, 500), np.zeros(300), rng.normal(size=200)])
    df = _col(spark, values)
    probs = [0, 0.1, 0.25, 1 / 3, 0.5, 0.9, 1]
    got = Q.exact_quantiles(df, ["x"], probs, buckets=7)["x"]
    assert got == pytest.approx(np.quantile(values, probs), abs=1e-12)


def test_round_half_even(spark):
    assert spark.range(1).select(round_half_even(F.lit(3.125), 2)).first()[0] == 3.12


def test_min_cluster_cv_raw_and_safe(spark):
    # Made-up scaled features: P splits into {-3, -1} and {2, 4}.
    rows = [(i, float(i), float(i), p) for i, p in enumerate([-3.0, -1.0, 2.0, 4.0])]
    df = spark.createDataFrame(rows, "user_id long, T double, F double, P double")
    raw = {r["feature"]: r["min_cv"] for r in cluster_cv(df, safe=False).collect()}
    safe = {r["feature"]: r["min_cv"] for r in cluster_cv(df, safe=True).collect()}
    assert raw["P"] == pytest.approx(-0.7071, abs=1e-4)
    assert safe["P"] == pytest.approx(0.4714, abs=1e-4)


def _brute(x, w, k):
    import itertools
    m = len(x)
    best = np.inf
    for cuts in itertools.combinations(range(1, m), min(k, m) - 1):
        bounds = [0, *cuts, m]
        tot = 0.0
        for a, b in zip(bounds, bounds[1:]):
            xs = np.repeat(x[a:b], w[a:b].astype(int))
            tot += ((xs - xs.mean()) ** 2).sum()
        best = min(best, tot)
    return best


def test_optimal_partition_matches_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(60):
        m = int(rng.integers(1, 9))
        x = np.sort(rng.choice(40, m, replace=False)).astype(float)
        w = rng.integers(1, 4, m).astype(float)
        wcss, _ = K1.optimal_partition(x, w, 4)
        for k in range(1, 5):
            assert wcss[k - 1] == pytest.approx(_brute(x, w, k), abs=1e-7)


def test_partition_in_spark_keeps_equal_values_together(spark):
    df = _col(spark, [1, 1, 1, 2, 9, 9, 10, 30])
    fits = {r["k"]: r for r in K1.fit_partitions(df, ["x"], [1, 3]).collect()}
    assert fits[1]["wcss"] == pytest.approx(np.var([1, 1, 1, 2, 9, 9, 10, 30]) * 8)
    groups = [r[0] for r in df.orderBy("user_id").select(K1.group_of(F.col("x"), fits[3]["bounds"])).collect()]
    assert groups == [0, 0, 0, 0, 1, 1, 1, 2]


@pytest.mark.parametrize("draw", ["normal", "lognormal", "lumps"])
def test_partition_over_ranges_is_the_exact_one(spark, draw):
    rng = np.random.default_rng(5)
    values = {
        "normal": rng.normal(size=20_000),
        "lognormal": rng.lognormal(0, 3, 20_000),
        "lumps": np.concatenate([rng.integers(0, 50, 10_000), 1e4 + rng.random(10_000)]),
    }[draw]
    x, w = np.unique(values, return_counts=True)
    wcss, starts = K1.optimal_partition(x, w, 7)
    fits = K1.fit_partitions(_col(spark, values), ["x"], range(1, 8), listed=500).collect()
    assert len(fits) == 7
    for r in fits:
        # cumulated squares round relative to the total
        assert r["wcss"] == pytest.approx(wcss[r["k"] - 1], rel=1e-9, abs=1e-13 * wcss[0])
        assert r["bounds"] == [x[s - 1] for s in starts[r["k"] - 1][1:]]


def test_partition_of_an_empty_table(spark):
    assert K1.fit_partitions(_col(spark, [1]).limit(0), ["x"], [2]).count() == 0


def test_box_cox_lambda_maximises_likelihood(spark):
    rng = np.random.default_rng(1)
    values = np.exp(rng.normal(size=400))
    shift, lam, ll = T.fit_box_cox(spark.createDataFrame([(float(v),) for v in values], "x double"), ["x"])["x"]
    assert shift == 0
    for other in (lam - 0.01, lam + 0.01):
        y = values
        t = np.log(y) if other == 0 else (y ** other - 1) / other
        other_ll = (other - 1) * np.log(y).sum() - len(y) / 2 * np.log(t.var())
        assert other_ll <= ll + 1e-9
    assert abs(lam) < 0.3


def test_yeo_johnson_lambda_maximises_likelihood(spark):
    rng = np.random.default_rng(2)
    values = np.sinh(rng.normal(size=400)) * 3 + 1
    df = spark.createDataFrame([(float(v), 5.0) for v in values], "x double, same double")
    fits = T.fit_yeo_johnson(df, ["x", "same"])
    assert fits["same"] is None

    def likelihood(lam):
        t = np.array([((v + 1) ** lam - 1) / lam if v >= 0 else -((1 - v) ** (2 - lam) - 1) / (2 - lam) for v in values])
        return (lam - 1) * np.sum(np.sign(values) * np.log1p(np.abs(values))) - len(values) / 2 * np.log(t.var())

    lam, reached = fits["x"]
    assert abs(likelihood(lam) - reached) < 1e-6
    grid = np.linspace(-3.005, 4.995, 801)
    assert max(map(likelihood, grid)) <= reached + 1e-9
    assert max(likelihood(lam - 1e-4), likelihood(lam + 1e-4)) < reached


def _shapiro_direct(x):
    """W from the full coefficient vector, computed directly in NumPy."""
    import math

    from pollpulse.functions.stats import normal_ppf_py
    x = np.sort(np.asarray(x, float))
    n = len(x)
    m = np.array([normal_ppf_py((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    big_m = (m * m).sum()
    u = 1 / math.sqrt(n)
    c = m / math.sqrt(big_m)
    an = c[-1] + 0.221157 * u - 0.147981 * u ** 2 - 2.071190 * u ** 3 + 4.434685 * u ** 4 - 2.706056 * u ** 5
    an1 = c[-2] + 0.042981 * u - 0.293762 * u ** 2 - 1.752461 * u ** 3 + 5.682633 * u ** 4 - 3.582633 * u ** 5
    phi = (big_m - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an ** 2 - 2 * an1 ** 2)
    a = m / math.sqrt(phi)
    a[-1], a[-2], a[0], a[1] = an, an1, -an, -an1
    return (a * x).sum() ** 2 / ((x - x.mean()) ** 2).sum()


def test_shapiro_wilk_with_heavy_ties(spark):
    rng = np.random.default_rng(4)
    values = np.concatenate([np.zeros(200), np.round(rng.exponential(size=150), 1)])
    df = _col(spark, values)
    _, n, w, p = P.shapiro_wilk(df, ["x"], chunk=17)[0]
    assert n == len(values)
    assert w == pytest.approx(_shapiro_direct(values), abs=1e-10)
    assert 0.0 <= p <= 1.0


def test_kolmogorov_distance_against_numpy(spark):
    from pollpulse.functions.stats import normal_cdf, normal_cdf_py
    from pollpulse.operators.quantiles import cumulative_ranks, to_long
    rng = np.random.default_rng(5)
    values = np.round(rng.normal(0.3, 1.2, 500), 1)
    df = _col(spark, values)
    ranks = cumulative_ranks(to_long(df, ["x"]))
    phi = normal_cdf(F.col("value"))
    got = ranks.agg(F.max(F.greatest(F.col("hi_rank") / F.col("n") - phi,
                                     phi - F.col("lo_rank") / F.col("n")))).first()[0]
    xs = np.sort(values)
    cdf = np.array([normal_cdf_py(v) for v in xs])
    n = len(xs)
    upper = np.searchsorted(xs, xs, side="right") / n
    lower = np.searchsorted(xs, xs, side="left") / n
    assert got == pytest.approx(max((upper - cdf).max(), (cdf - lower).max()), abs=1e-12)


def test_quantiles_are_the_same_bits_by_either_plan(spark, monkeypatch):
    rows = spark.range(500).select((F.pmod(F.xxhash64("id"), F.lit(997)) / 7.3).alias("x"))
    probs = [i / 7 for i in range(8)]
    direct = Q.exact_quantiles(rows, ["x"], probs)
    monkeypatch.setattr(Q, "SMALL_DISTINCT", 0)
    assert Q.exact_quantiles(rows, ["x"], probs) == direct


def test_value_ranges_grow_with_the_rows():
    assert Q.range_buckets(10) == 64
    assert Q.range_buckets(20_000_000_000) == 10_000


def test_grouped_histogram_puts_edges_in_the_upper_bin(spark):
    df = spark.createDataFrame([(float(x), x % 2) for x in range(47)], "value double, side int")
    both = P.grouped_histogram(df, "value", "side").groupBy("bin").agg(F.sum("n").alias("n"))
    whole = P.histogram(df, ["value"]).select("bin", "n")
    assert {tuple(r) for r in both.collect()} == {tuple(r) for r in whole.collect()}
