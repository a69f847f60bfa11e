"""PTF segmentation: scaled features, quantile scores, CV weights, scores and grades.

PTF scores users on Points bought (``point_sum``), Total days used (``total_using_days``)
and Friend requests sent (``request_count``). The feature table is computed once per job
and checkpointed; each fit (quartiles, means, optimal 1-D partitions) is a distributed
aggregate returning a few numbers, and each score is a column expression.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollpulse.functions.scalars import round_half_even
from pollpulse.operators import kmeans1d as K1
from pollpulse.operators import profiling as P
from pollpulse.operators import quantiles as Q
from pollpulse.operators import transforms as T
from pollpulse.operators.features import PTF_COLUMNS
from pollpulse.plans.features import PTF_FEATURES_CTES, compute_ptf_features
from pollpulse.session import checkpoint_dir, cut_lineage, default_output_root
from pollpulse.sources.sinks import publish_table, read_published

# Groups per scaled feature when measuring within-group variation (T, F, P).
CV_GROUPS = {"T": 4, "F": 4, "P": 2}
SCALED = ("T", "F", "P")
SCORE_QS = (3, 5)


def _features(spark: SparkSession, source_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    return cut_lineage(compute_ptf_features(spark, source_dir))


def robust_scaled(ptf: DataFrame) -> DataFrame:
    """ln(1 + x), then (x − median) / IQR of every PTF feature."""
    logged = T.log_transform(ptf, PTF_COLUMNS)
    return T.robust_scale(logged, PTF_COLUMNS).select("user_id", *PTF_COLUMNS)


def ptf_scaled(ptf: DataFrame) -> DataFrame:
    """T and F standardised, P robust-scaled, all on ln(1 + x)."""
    logged = T.log_transform(ptf, PTF_COLUMNS)
    std = T.fit_standard(logged, ["total_using_days", "request_count"])
    rob = T.fit_robust(logged, ["point_sum"])
    return logged.select(
        "user_id",
        ((F.col("total_using_days") - std["total_using_days"][0]) / std["total_using_days"][1]).alias("T"),
        ((F.col("request_count") - std["request_count"][0]) / std["request_count"][1]).alias("F"),
        ((F.col("point_sum") - rob["point_sum"][0]) / rob["point_sum"][1]).alias("P"),
    )


def scores_for(df: DataFrame, qs=SCORE_QS, approx: bool = False) -> DataFrame:
    """Quantile scores 1..q of the three robust-scaled features for each q, long by q."""
    probs = sorted({p for q in qs for p in Q.quantile_edges(q)})
    fitted = (Q.approx_quantiles(df, PTF_COLUMNS, probs, 0.001) if approx
              else Q.exact_quantiles(df, PTF_COLUMNS, probs))
    parts = []
    for q in qs:
        edges = {c: v and [v[probs.index(p)] for p in Q.quantile_edges(q)] for c, v in fitted.items()}
        parts.append(df.select(
            "user_id", F.lit(q).cast("int").alias("q"),
            Q.edge_score(F.col("total_using_days"), edges["total_using_days"]).alias("score_t"),
            Q.edge_score(F.col("point_sum"), edges["point_sum"]).alias("score_p"),
            Q.edge_score(F.col("request_count"), edges["request_count"]).alias("score_f"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_points(scores: DataFrame) -> DataFrame:
    return scores.withColumn(
        "points", (F.col("score_t") + F.col("score_p") + F.col("score_f")).cast("int"))


def cluster_cv(scaled: DataFrame, safe: bool = True) -> DataFrame:
    """Minimum within-group coefficient of variation of T, F and P.

    Groups are the optimal 1-D partitions (k = 4, 4, 2). ``safe``: std / |mean| skipping
    zero means, single-row groups and non-finite values; otherwise std / (mean + 1e-6)
    skipping zero means and single-row groups (negative means give negative CVs).
    """
    bounds = K1.fitted_bounds(scaled, SCALED, sorted(set(CV_GROUPS.values())))
    long = Q.to_long(scaled, SCALED)
    grp = None
    for c, k in CV_GROUPS.items():
        g = K1.group_of(F.col("value"), bounds[(c, k)])
        grp = F.when(F.col("feature") == c, g) if grp is None else grp.when(F.col("feature") == c, g)
    stats = long.withColumn("grp", grp).groupBy("feature", "grp").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"), F.count("*").alias("n"))
    if safe:
        cv = F.try_divide(F.col("std"), F.abs(F.col("mean")))
        ok = (F.col("mean") != 0) & (F.col("n") > 1) & F.col("std").isNotNull()
        cv = F.when(ok & ~F.isnan(cv) & (F.abs(cv) != F.lit(math.inf)), cv)
    else:
        cv = F.when((F.col("mean") != 0) & F.col("std").isNotNull() & (F.col("n") > 1),
                    F.col("std") / (F.col("mean") + F.lit(1e-6)))
    per = stats.groupBy("feature").agg(F.min(cv).alias("min_cv"))
    ks = F.create_map(*[x for c, k in CV_GROUPS.items() for x in (F.lit(c), F.lit(k))])
    return per.select("feature", ks[F.col("feature")].cast("int").alias("k"), "min_cv")


def cv_weight_table(cvs: DataFrame) -> DataFrame:
    """Weights from the CVs under three schemes: 'cv', 'sqrt' (final choice) and 'log_inverse'."""
    present = cvs.filter(F.col("min_cv").isNotNull())
    raw = present.select(
        "feature",
        F.inline(F.array(
            F.struct(F.lit("cv").alias("scheme"), F.col("min_cv").alias("raw")),
            F.struct(F.lit("sqrt").alias("scheme"), F.sqrt("min_cv").alias("raw")),
            F.struct(F.lit("log_inverse").alias("scheme"),
                     F.try_divide(F.lit(1.0), F.log1p("min_cv")).alias("raw")),
        )),
    )
    w = Window.partitionBy("scheme")
    bad = (F.col("raw").isNull() | F.isnan("raw") | (F.abs("raw") == F.lit(math.inf)))
    return raw.select(
        "scheme", "feature", "raw",
        F.max(F.when(bad, 1).otherwise(0)).over(w).alias("any_bad"),
        F.sum("raw").over(w).alias("total"),
    ).select(
        "scheme", "feature",
        F.when((F.col("any_bad") == 0) & (F.col("total") != 0),
               F.col("raw") / F.col("total")).alias("weight"),
    )


def _weights(table: DataFrame, scheme: str) -> dict[str, float]:
    rows = table.filter(F.col("scheme") == scheme).collect()
    return {r["feature"]: r["weight"] for r in rows if r["weight"] is not None}


def weighted_score(scaled: DataFrame, weights: dict[str, float], name: str) -> DataFrame:
    expr = F.lit(0.0)
    for c in SCALED:
        if c in weights:
            expr = expr + F.lit(float(weights[c])) * F.col(c)
    return scaled.withColumn(name, expr)


def segment_by_score(df: DataFrame, score: str, k: int, out: str) -> DataFrame:
    bounds = K1.fitted_bounds(df, [score], [k])[(score, k)]
    return df.withColumn(out, K1.group_of(F.col(score), bounds))


class PtfRun:
    """One PTF segmentation over a stored feature table, sharing fits between outputs."""

    def __init__(self, features: DataFrame):
        self.features = features
        self.scaled = cut_lineage(ptf_scaled(self.features))

    def min_cv(self, safe: bool = True) -> DataFrame:
        return cluster_cv(self.scaled, safe=safe)

    def weights(self) -> DataFrame:
        return cv_weight_table(self.min_cv(True))

    def segmentation(self) -> DataFrame:
        w = _weights(self.weights(), "sqrt")
        scored = cut_lineage(weighted_score(self.scaled, w, "PTF_SCORE"))
        seg = segment_by_score(scored, "PTF_SCORE", 4, "PTF_cluster_k4")
        return self.features.join(seg.select("user_id", "PTF_SCORE", "PTF_cluster_k4"), "user_id").select(
            "user_id", *PTF_COLUMNS, "PTF_SCORE", "PTF_cluster_k4")


def segment_profile_of(seg: DataFrame, scaled: DataFrame) -> DataFrame:
    j = seg.select("user_id", "PTF_SCORE", "PTF_cluster_k4").join(scaled, "user_id")
    return j.groupBy("PTF_cluster_k4").agg(
        round_half_even(F.avg("PTF_SCORE"), 4).alias("mean_score"),
        round_half_even(F.avg("T"), 4).alias("mean_t"),
        round_half_even(F.avg("F"), 4).alias("mean_f"),
        round_half_even(F.avg("P"), 4).alias("mean_p"),
        F.count("*").cast("bigint").alias("n_users"),
    )


# --- jobs --------------------------------------------------------------------------------

def robust_scaled_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """ln(1 + x) then robust scaling of the three PTF features."""
    return robust_scaled(_features(spark, source_dir))


def ptf_scaled_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """T, F standardised and P robust-scaled, as the final PTF score uses them."""
    return ptf_scaled(_features(spark, source_dir))


def quantile_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantile scores 1..q (q = 3, 5) of the robust-scaled PTF features."""
    return scores_for(cut_lineage(robust_scaled(_features(spark, source_dir))))


def approx_quantile_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantile scores with approximate edges (rank error ≤ 0.001·n) for very large inputs."""
    return scores_for(cut_lineage(robust_scaled(_features(spark, source_dir))), approx=True)


def ptf_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of the three quantile scores per user and q."""
    return with_points(quantile_scores(spark, source_dir)).select("user_id", "q", "points")


def payer_ptf_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantile scores and points refitted on users whose scaled point_sum is above 0."""
    payers = cut_lineage(robust_scaled(_features(spark, source_dir)).filter(F.col("point_sum") > 0))
    return with_points(scores_for(payers))


def min_cluster_cv_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw minimum within-group CV of T, F and P (may be negative)."""
    return PtfRun(_features(spark, source_dir)).min_cv(safe=False)


def min_cluster_cv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Safe minimum within-group CV of T, F and P."""
    return PtfRun(_features(spark, source_dir)).min_cv(safe=True)


def cv_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature weights from the safe CVs under three schemes."""
    return PtfRun(_features(spark, source_dir)).weights()


def ptf_segmentation(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Final PTF segmentation: score users by sqrt-CV weights, cut into four ordered segments.

    Publishes the feature table, the segmented users and the segment profile.
    """
    root = out_dir or default_output_root(spark, source_dir, "segments")
    run = PtfRun(_features(spark, source_dir))
    publish_table(run.features, root, "ptf_features")
    publish_table(run.segmentation(), root, "ptf_segments")
    seg = read_published(spark, root, "ptf_segments")
    publish_table(segment_profile_of(seg, run.scaled), root, "ptf_segment_profile")
    return seg


def segment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean score and scaled features per final PTF segment, with segment sizes."""
    run = PtfRun(_features(spark, source_dir))
    return segment_profile_of(cut_lineage(run.segmentation()), run.scaled)


def grade_by_quantiles(scores: DataFrame, column: str, grades: int = 6) -> DataFrame:
    """``scores`` with an int column ``grade``: ``grades`` less the inner quantile edges below the score.

    Edges may coincide where many rows share a score; a grade may then hold more or fewer rows,
    or none. Scores within a relative 1e-9 of an edge count as equal to it.
    """
    edges = Q.exact_quantiles(scores, [column], Q.quantile_edges(grades))[column] or []
    below = sum((F.when(F.col(column) > e + 1e-9 * max(1.0, abs(e)), 1).otherwise(0) for e in edges[1:-1]), F.lit(0))
    return scores.withColumn("grade", (F.lit(grades) - below).cast("int"))


def quantile_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six quantile grades of the final PTF score, grade 1 the highest sixth."""
    seg = cut_lineage(PtfRun(_features(spark, source_dir)).segmentation())
    return grade_by_quantiles(seg, "PTF_SCORE").select("user_id", "grade")


def raw_cv_kmeans_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """First PTF attempt: raw-CV weighted score, graded by optimal 1-D partitions (k = 6, 4)."""
    run = PtfRun(_features(spark, source_dir))
    rows = run.min_cv(safe=False).collect()
    cvs = {r["feature"]: r["min_cv"] for r in rows if r["min_cv"] is not None}
    total = sum(cvs.values())
    weights = {c: v / total for c, v in cvs.items()} if total else {}
    scored = cut_lineage(weighted_score(run.scaled, weights, "score_raw"))
    bounds = K1.fitted_bounds(scored, ["score_raw"], [6, 4])
    return scored.select(
        "user_id", "score_raw",
        K1.group_of(F.col("score_raw"), bounds[("score_raw", 6)]).alias("grade_k6"),
        K1.group_of(F.col("score_raw"), bounds[("score_raw", 4)]).alias("grade_k4"),
    )


def elbow_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Optimal within-group sum of squares for k = 1..10 of T, F, P and the PTF score."""
    run = PtfRun(_features(spark, source_dir))
    seg = run.segmentation().select("user_id", "PTF_SCORE")
    wide = run.scaled.join(seg, "user_id")
    fits = K1.fit_partitions(wide, [*SCALED, "PTF_SCORE"], list(range(1, 11)))
    return fits.select(F.col("feature").alias("column_name"), F.col("k").cast("int"), "wcss")


def feature_density(spark: SparkSession, source_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of the final PTF score on a 200-point grid (Scott's bandwidth)."""
    seg = cut_lineage(PtfRun(_features(spark, source_dir)).segmentation())
    return P.density_curve(seg, "PTF_SCORE", points)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables registered as views under their names).

_LOGGED = PTF_FEATURES_CTES + """,
lg AS (
  SELECT user_id, ln(1 + total_using_days) AS d, ln(1 + point_sum) AS p, ln(1 + request_count) AS r
  FROM ptf
)
"""

ROBUST_CTES = _LOGGED + """,
rq AS (
  SELECT quantile_cont(d, 0.5) AS md, quantile_cont(d, 0.75) - quantile_cont(d, 0.25) AS id,
         quantile_cont(p, 0.5) AS mp, quantile_cont(p, 0.75) - quantile_cont(p, 0.25) AS ip,
         quantile_cont(r, 0.5) AS mr, quantile_cont(r, 0.75) - quantile_cont(r, 0.25) AS ir
  FROM lg
),
rs AS (
  SELECT user_id,
         (d - md) / CASE WHEN id = 0 THEN 1 ELSE id END AS total_using_days,
         (p - mp) / CASE WHEN ip = 0 THEN 1 ELSE ip END AS point_sum,
         (r - mr) / CASE WHEN ir = 0 THEN 1 ELSE ir END AS request_count
  FROM lg, rq
)
"""

ROBUST_SCALED_FEATURES_SQL = "WITH" + ROBUST_CTES + "SELECT * FROM rs"

PTF_SCALED_FEATURES_SQL = "WITH" + _LOGGED + """,
st AS (
  SELECT avg(d) AS md, stddev_pop(d) AS sd, avg(r) AS mr, stddev_pop(r) AS sr,
         quantile_cont(p, 0.5) AS mp, quantile_cont(p, 0.75) - quantile_cont(p, 0.25) AS ip
  FROM lg
)
SELECT user_id,
       (d - md) / CASE WHEN sd = 0 OR sd IS NULL THEN 1 ELSE sd END AS T,
       (r - mr) / CASE WHEN sr = 0 OR sr IS NULL THEN 1 ELSE sr END AS F,
       (p - mp) / CASE WHEN ip = 0 THEN 1 ELSE ip END AS P
FROM lg, st
"""


def _score_sql(src: str, q: int) -> str:
    probs = ", ".join(repr(i / q) for i in range(q + 1))
    def one(col: str) -> str:
        return (f"CASE WHEN len(list_distinct(e_{col})) < {q + 1} THEN 1 ELSE 1 + "
                + " + ".join(f"CASE WHEN {col} > e_{col}[{i + 1}] THEN 1 ELSE 0 END" for i in range(1, q))
                + " END")
    return (
        f"SELECT user_id, {q} AS q, ({one('total_using_days')})::INTEGER AS score_t, "
        f"({one('point_sum')})::INTEGER AS score_p, ({one('request_count')})::INTEGER AS score_f "
        f"FROM {src}, (SELECT quantile_cont(total_using_days, [{probs}]) AS e_total_using_days, "
        f"quantile_cont(point_sum, [{probs}]) AS e_point_sum, "
        f"quantile_cont(request_count, [{probs}]) AS e_request_count FROM {src})"
    )


QUANTILE_SCORES_SQL = "WITH" + ROBUST_CTES + "\n" + "\nUNION ALL\n".join(
    _score_sql("rs", q) for q in SCORE_QS)

PTF_POINTS_SQL = "WITH" + ROBUST_CTES + ", sc AS (\n" + "\nUNION ALL\n".join(
    _score_sql("rs", q) for q in SCORE_QS) + """
)
SELECT user_id, q, (score_t + score_p + score_f)::INTEGER AS points FROM sc
"""

PAYER_PTF_POINTS_SQL = "WITH" + ROBUST_CTES + ", payers AS (SELECT * FROM rs WHERE point_sum > 0), sc AS (\n" + \
    "\nUNION ALL\n".join(_score_sql("payers", q) for q in SCORE_QS) + """
)
SELECT user_id, q, score_t, score_p, score_f, (score_t + score_p + score_f)::INTEGER AS points FROM sc
"""
