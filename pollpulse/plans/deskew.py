"""De-skewing, scaling, collinearity, normality and PCA of the eight behaviour features.

The behaviour table is built once per job and checkpointed; every statistic is a distributed
aggregate and every transform a column expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollpulse.functions.stats import kolmogorov_pvalue, normal_cdf
from pollpulse.operators import profiling as P
from pollpulse.operators import transforms as T
from pollpulse.operators.features import BEHAVIOUR_COLUMNS
from pollpulse.operators.quantiles import cumulative_ranks, to_long
from pollpulse.plans.features import compute_behaviour_features
from pollpulse.session import checkpoint_dir, cut_lineage

FEATURES = list(BEHAVIOUR_COLUMNS)
# Features the kept de-skewing chain sends through Box-Cox after the log.
BOX_COX_FEATURES = ("total_votes_count", "block_count", "report_count")


def behaviour(spark: SparkSession, source_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    return cut_lineage(compute_behaviour_features(spark, source_dir))


def shift_and_log(df: DataFrame) -> DataFrame:
    """Steps 1 and 2: pending_chat minus its minimum, then ln(1 + x) of every feature."""
    return T.log_transform(T.shift_to_zero(df, ["pending_chat"]), FEATURES)


def deskew(df: DataFrame) -> DataFrame:
    """The kept chain: shift pending_chat, log every feature, Box-Cox three counts."""
    logged = cut_lineage(shift_and_log(df))
    return T.box_cox(logged, BOX_COX_FEATURES).select("user_id", *FEATURES)


def deskewed(spark: SparkSession, source_dir: str) -> DataFrame:
    return cut_lineage(deskew(behaviour(spark, source_dir)))


def _pop_skew(df: DataFrame, col: str) -> F.Column:
    return F.when(F.var_pop(col) > 0, F.skewness(col))


# --- jobs ----------------------------------------------------------------------------------------

def deskewed_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight behaviour features after the kept de-skewing chain."""
    return deskewed(spark, source_dir)


def box_cox_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maximum-likelihood Box-Cox shift, λ and likelihood of every feature after shift and log."""
    logged = cut_lineage(shift_and_log(behaviour(spark, source_dir)))
    fits = T.fit_box_cox(logged, FEATURES)
    rows = [(c, float(fits[c][0]), fits[c][1], fits[c][2]) for c in FEATURES]
    return spark.createDataFrame(rows, "feature string, shift double, lambda double, log_likelihood double")


def yeo_johnson_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maximum-likelihood Yeo-Johnson λ of every raw feature and the skewness left after it."""
    raw = behaviour(spark, source_dir)
    fits = T.fit_yeo_johnson(raw, FEATURES)
    transformed = T.yeo_johnson(raw, FEATURES, fits)
    skew = transformed.agg(*[_pop_skew(transformed, c).alias(c) for c in FEATURES]).first()
    rows = [(c, fits[c][0] if fits[c] else None, skew[c] if fits[c] else None) for c in FEATURES]
    return spark.createDataFrame(rows, "feature string, lambda double, skew_after double")


def transform_skew_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Skewness of each feature raw and under log, square root, Box-Cox and Yeo-Johnson."""
    raw = behaviour(spark, source_dir)
    shifted = cut_lineage(T.shift_to_zero(raw, ["pending_chat"]))
    variants = {
        "raw": raw,
        "log": T.log_transform(shifted, FEATURES),
        "sqrt": T.sqrt_transform(shifted, FEATURES),
        "box_cox": T.box_cox(shifted, FEATURES),
        "yeo_johnson": T.yeo_johnson(raw, FEATURES),
    }
    rows = []
    for name, df in variants.items():
        got = df.agg(*[_pop_skew(df, c).alias(c) for c in FEATURES]).first()
        rows += [(c, name, got[c]) for c in FEATURES]
    return spark.createDataFrame(rows, "feature string, transform string, skewness double")


def standard_scaled_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """De-skewed features standardised to mean 0 and population std 1."""
    d = deskewed(spark, source_dir)
    return T.standard_scale(d, FEATURES)


def feature_vif(spark: SparkSession, source_dir: str) -> DataFrame:
    """Variance inflation factors of the raw and the de-skewed behaviour features."""
    raw = behaviour(spark, source_dir)
    rows = [("raw", c, v) for c, v in P.vif(raw, FEATURES)]
    rows += [("deskewed", c, v) for c, v in P.vif(deskew(raw), FEATURES)]
    return spark.createDataFrame(rows, "stage string, feature string, vif double")


def pca_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users projected on the first two principal components of the de-skewed features."""
    d = deskewed(spark, source_dir)
    return T.pca_project(d, FEATURES, 2).select("user_id", "pc1", "pc2")


def pca_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explained-variance ratio and running sum of every component (scree table)."""
    _, vals, _ = T.fit_pca(deskewed(spark, source_dir), FEATURES)
    total = float(vals.sum())
    rows = []
    run = 0.0
    for i, v in enumerate(vals):
        ratio = float(v / total) if total > 0 else None
        run = run + ratio if ratio is not None else None
        rows.append((i + 1, ratio, run if ratio is not None else None))
    return spark.createDataFrame(rows, "component int, ratio double, cumulative double")


def pca_loadings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coefficients of the first two components of the standardised features."""
    scaled = T.standard_scale(deskewed(spark, source_dir), FEATURES)
    _, _, vecs = T.fit_pca(scaled, FEATURES)
    rows = [(k + 1, c, float(vecs[i, k])) for k in range(2) for i, c in enumerate(FEATURES)]
    return spark.createDataFrame(rows, "component int, feature string, loading double")


def ks_normal_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kolmogorov-Smirnov distance of each de-skewed feature from N(0, 1), not standardised.

    The empirical distribution is evaluated at every distinct value from distributed
    cumulative counts; the distance is one aggregate of
    ``max(F_n(v) − Φ(v), Φ(v) − F_n(v⁻))``.
    """
    d = deskewed(spark, source_dir)
    ranks = cumulative_ranks(to_long(d, FEATURES))
    phi = normal_cdf(F.col("value"))
    stat = ranks.groupBy("feature").agg(
        F.first("n").alias("n"),
        F.max(F.greatest(F.col("hi_rank") / F.col("n") - phi, phi - F.col("lo_rank") / F.col("n")))
        .alias("statistic"),
    ).collect()
    rows = [(r["feature"], int(r["n"]), float(r["statistic"]),
             kolmogorov_pvalue(float(r["statistic"]), int(r["n"]))) for r in stat]
    return spark.createDataFrame(rows, "feature string, n bigint, statistic double, p_value double")


def shapiro_wilk_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shapiro-Wilk W and Royston p-value of each de-skewed feature over all users."""
    rows = P.shapiro_wilk(deskewed(spark, source_dir), FEATURES)
    return spark.createDataFrame(rows, "feature string, n bigint, W double, p_value double")
