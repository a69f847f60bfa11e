"""Multi-dimensional segmentations: k-means, Gaussian mixtures, PCA clusters and PPF.

PPF segments users on the de-skewed Pending votes, Purchases and Friend counts, weighted by
fixed importances. Cluster ids are renumbered by a stated centroid order so that reruns
give the same labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollpulse.operators import clustering as C
from pollpulse.operators import sampling as SM
from pollpulse.operators import transforms as T
from pollpulse.operators.features import PTF_COLUMNS
from pollpulse.plans import deskew as D
from pollpulse.plans import segmentation as SG
from pollpulse.plans.features import behaviour_features, ptf_features
from pollpulse.session import cut_lineage, default_output_root
from pollpulse.sources.sinks import publish_table, read_published

# Importance weights of the PPF features: pending votes, purchases, friends.
PPF_WEIGHTS = {"pending_votes_count": 0.655, "purchase_count": 0.21, "friend_count": 0.133}
PPF_COLUMNS = ("pending_votes_w", "purchase_w", "friend_w")
SCORE_COLUMNS = ("score_t", "score_p", "score_f")
# Clusters per quantile-score resolution: six for three bins, four for five.
SCORE_SEGMENTS = {3: 6, 5: 4}
GMM_SAMPLE_SIZES = (10_000, 20_000, 30_000, 40_000, 100_000)


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _robust(spark: SparkSession, source_dir: str) -> DataFrame:
    return cut_lineage(SG.robust_scaled(SG._features(spark, source_dir)))


def kmeans_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four k-means segments on the robust-scaled PTF features, numbered by centroid sum."""
    rs = _robust(spark, source_dir)
    return C.kmeans_labels(rs, PTF_COLUMNS, 4, "segment").select("user_id", "segment")


def _payer_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    payers = SG.robust_scaled(SG._features(spark, source_dir)).filter(F.col("point_sum") > 0)
    return cut_lineage(SG.scores_for(cut_lineage(payers)))


def score_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """k-means of payers' quantile-score vectors: k = 6 for q = 3, k = 4 for q = 5."""
    scores = _payer_scores(spark, source_dir)
    parts = []
    for q, k in SCORE_SEGMENTS.items():
        sub = scores.filter(F.col("q") == q)
        parts.append(C.kmeans_labels(sub, SCORE_COLUMNS, k, "segment").select("user_id", "q", "segment"))
    return _union(parts)


def silhouette_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silhouette over all payers of k-means on their quantile-score vectors, k = 2..6.

    Score vectors take at most q³ distinct values, so the exact silhouette runs on the
    weighted distinct vectors.
    """
    scores = _payer_scores(spark, source_dir)
    rows = []
    for q in SCORE_SEGMENTS:
        sub = scores.filter(F.col("q") == q)
        for k in range(2, 7):
            labelled = C.kmeans_labels(sub, SCORE_COLUMNS, k, "segment")
            s, n = C.silhouette(labelled, SCORE_COLUMNS, "segment")
            rows.append((q, k, s, n))
    return spark.createDataFrame(rows, "q int, k int, silhouette double, n_points bigint")


def gmm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four full-covariance Gaussian-mixture segments of the robust-scaled PTF features."""
    rs = _robust(spark, source_dir)
    return C.gmm_labels(rs, PTF_COLUMNS, 4, "segment").select("user_id", "segment")


def gmm_silhouette_by_sample_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silhouette of the Gaussian-mixture segments on seeded samples of growing size."""
    labelled = cut_lineage(C.gmm_labels(_robust(spark, source_dir), PTF_COLUMNS, 4, "segment"))
    rows = []
    for n in GMM_SAMPLE_SIZES:
        s, got = C.sampled_silhouette(labelled, PTF_COLUMNS, "segment", n=n)
        rows.append((n, got, s))
    return spark.createDataFrame(rows, "sample_size int, n_points bigint, silhouette double")


def sample_users(spark: SparkSession, source_dir: str, n: int = 10000, seed: int = 42) -> DataFrame:
    """Exactly n distinct PTF users without replacement, by seeded MD5 key."""
    return SM.sample_users(SG._features(spark, source_dir), n=n, seed=seed)


def bootstrap_users(spark: SparkSession, source_dir: str, n: int = 10000, seed: int = 42) -> DataFrame:
    """Exactly n PTF users drawn with replacement, reproducibly."""
    return SM.bootstrap_draws(spark, SG._features(spark, source_dir), n=n, seed=seed)


def silhouette_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silhouette of the final PTF segments on (T, F, P) over the 10,000-user sample."""
    run = SG.PtfRun(SG._features(spark, source_dir))
    seg = run.segmentation().select("user_id", "PTF_cluster_k4")
    points = run.scaled.join(seg, "user_id")
    s, n = C.sampled_silhouette(points, SG.SCALED, "PTF_cluster_k4", n=10000, seed=42)
    return spark.createDataFrame([(s, n)], "silhouette double, n_points bigint")


def pca_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return project(D.deskewed(spark, source_dir))


def project(d: DataFrame) -> DataFrame:
    """Users on the first two principal components of the de-skewed features."""
    return cut_lineage(T.pca_project(d, D.FEATURES, 2).select("user_id", "pc1", "pc2"))


def pca_segments(pcs: DataFrame, ks: tuple[int, ...] = (3, 4)) -> DataFrame:
    """``segment_k<k>`` of each user for every k, fitted on one shared table of distinct vectors."""
    axes = ["pc1", "pc2"]
    vectors = cut_lineage(C.distinct_vectors(pcs, axes))
    for k in ks:
        pcs = C.kmeans_labels(pcs, axes, k, f"segment_k{k}", order=C.by_first, vectors=vectors)
    return pcs.select("user_id", *[f"segment_k{k}" for k in ks])


def pca_kmeans_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """k-means with k = 3 and 4 on the first two principal components, numbered by pc1."""
    return pca_segments(pca_components(spark, source_dir))


def ppf_weighted(deskewed: DataFrame) -> DataFrame:
    return deskewed.select(
        "user_id",
        (F.lit(PPF_WEIGHTS["pending_votes_count"]) * F.col("pending_votes_count")).alias("pending_votes_w"),
        (F.lit(PPF_WEIGHTS["purchase_count"]) * F.col("purchase_count")).alias("purchase_w"),
        (F.lit(PPF_WEIGHTS["friend_count"]) * F.col("friend_count")).alias("friend_w"),
    )


def ppf_weighted_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """De-skewed pending votes, purchases and friends times 0.655, 0.21 and 0.133."""
    return ppf_weighted(D.deskewed(spark, source_dir))


def ppf_clusters(w: DataFrame, n_init: int) -> tuple[DataFrame, dict]:
    """``w`` with ``cluster_k3`` and ``cluster_k4``, and the fit of each k."""
    vectors = cut_lineage(C.distinct_vectors(w, PPF_COLUMNS))
    fits = {k: C.kmeans_fit(w, PPF_COLUMNS, k, n_init=n_init, vectors=vectors) for k in (3, 4)}
    labelled = w
    for k, (centers, _) in fits.items():
        labelled = labelled.withColumn(f"cluster_k{k}", C.nearest(PPF_COLUMNS, C.order_centers(centers, C.by_sum)))
    return cut_lineage(labelled), fits


def ppf_segmentation(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                     n_init: int = 10, sample: int = 50_000) -> DataFrame:
    """Final PPF segmentation: best-of-10 k-means with k = 3 and 4 on the weighted features.

    Also publishes the elbow table (k = 1..10) and the silhouette of each clustering on a
    seeded sample, next to the segmented users.
    """
    root = out_dir or default_output_root(spark, source_dir, "segments")
    w = cut_lineage(ppf_weighted(D.deskewed(spark, source_dir)))
    labelled, fits = ppf_clusters(w, n_init)
    curve = [(k, fits[k][1]) if k in fits else (k, v) for k, v in
             C.elbow(w, PPF_COLUMNS, [k for k in range(1, 11) if k not in fits])] + \
        [(k, fits[k][1]) for k in fits]
    publish_table(spark.createDataFrame(sorted(curve), "k int, wcss double"), root, "ppf_elbow")
    sil = [(k, *C.sampled_silhouette(labelled, PPF_COLUMNS, f"cluster_k{k}", n=sample)) for k in (3, 4)]
    publish_table(spark.createDataFrame(sil, "k int, silhouette double, n_points bigint"), root, "ppf_silhouette")
    publish_table(labelled.select("user_id", "cluster_k3", "cluster_k4"), root, "ppf_segments")
    return read_published(spark, root, "ppf_segments")


def refresh_user_segments(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                          n_init: int = 10) -> DataFrame:
    """Publish both user feature tables, and from these alone the segments of every user in either.

    Columns of a segmentation are null for users missing from its feature table. A run that stops
    leaves complete tables only; the next one replaces all three.
    """
    root = out_dir or default_output_root(spark, source_dir, "user_segments")
    ptf = ptf_features(spark, source_dir, root)
    deskewed = cut_lineage(D.deskew(behaviour_features(spark, source_dir, root)))
    scores = SG.PtfRun(ptf).segmentation().select("user_id", "PTF_SCORE", "PTF_cluster_k4")
    by_behaviour = pca_segments(project(deskewed)).select(
        "user_id", F.col("segment_k3").alias("behaviour_k3"), F.col("segment_k4").alias("behaviour_k4"))
    by_ppf = ppf_clusters(cut_lineage(ppf_weighted(deskewed)), n_init)[0].select(
        "user_id", F.col("cluster_k3").alias("ppf_k3"), F.col("cluster_k4").alias("ppf_k4"))
    publish_table(scores.join(by_behaviour.join(by_ppf, "user_id"), "user_id", "full"), root, "user_segments")
    return read_published(spark, root, "user_segments")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables registered as views under their names).

SAMPLE_USERS_SQL = "WITH" + SG.PTF_FEATURES_CTES + """
SELECT user_id, md5('42:' || CAST(user_id AS VARCHAR)) AS sample_key
FROM ptf ORDER BY sample_key, user_id LIMIT 10000
"""

BOOTSTRAP_USERS_SQL = "WITH" + SG.PTF_FEATURES_CTES + """,
numbered AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS idx FROM ptf),
total AS (SELECT count(*) AS n FROM ptf),
draws AS (
  SELECT range AS draw,
         ('0x' || substr(md5('42:' || CAST(range AS VARCHAR)), 1, 16))::UBIGINT AS h
  FROM range(10000)
)
SELECT d.draw::BIGINT AS draw, u.user_id
FROM draws d, total t JOIN numbered u ON u.idx = d.h % t.n
"""
