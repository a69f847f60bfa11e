"""Multi-dimensional clustering: k-means, Gaussian mixtures, silhouettes and elbow curves.

Users with equal feature vectors always share a cluster, so every fit first reduces the
input to distinct vectors with a weight (a map-side-combined aggregate). MLlib then fits
on the weighted distinct vectors, and a few Lloyd steps written as DataFrame aggregates
drive the result to an exact k-means fixed point (every vector nearest to its own
cluster's mean). Cluster ids are renumbered by a stated order of the centroids, so labels
are stable across runs. Only centroids (k × d numbers) reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollpulse.operators.sampling import sample_users
from pollpulse.session import cut_lineage

# Largest number of points whose exact silhouette is computed against a broadcast copy.
SILHOUETTE_MAX_POINTS = 200_000


# Distinct vectors in one partition of a fit, and the least number of partitions.
VECTORS_PER_PARTITION = 250_000
MIN_FIT_PARTITIONS = 16


def distinct_vectors(df: DataFrame, cols: Sequence[str], weight: str = "w") -> DataFrame:
    """Distinct feature vectors with their multiplicity, in a fixed layout.

    The vectors are hash-partitioned on their rounded values (their last bits can differ between
    runs), into a number of partitions that follows
    from their count, and sorted within each, so a seeded fit sees the same rows in the same order
    whatever the upstream partitioning was, and reruns reach the same clustering.
    """
    vectors = cut_lineage(df.groupBy(*cols).agg(F.count("*").cast("double").alias(weight)))
    partitions = max(MIN_FIT_PARTITIONS, vectors.count() // VECTORS_PER_PARTITION)
    return vectors.repartition(partitions, *[F.round(c, 6) for c in cols]).sortWithinPartitions(*cols)


def nearest(cols: Sequence[str], centers: np.ndarray) -> Column:
    """Index of the nearest centre (squared Euclidean; ties go to the lowest index)."""
    dists = []
    for c in centers:
        d = None
        for j, col in enumerate(cols):
            term = F.pow(F.col(col).cast("double") - F.lit(float(c[j])), 2)
            d = term if d is None else d + term
        dists.append(d)
    arr = F.array(*dists)
    return (F.array_position(arr, F.array_min(arr)) - 1).cast("int")


def _weighted_means(vc: DataFrame, cols: Sequence[str], centers: np.ndarray, weight: str):
    aggs = [F.sum(weight).alias("_n")] + [F.sum(F.col(weight) * F.col(c)).alias(f"_s{j}")
                                          for j, c in enumerate(cols)]
    rows = vc.withColumn("_c", nearest(cols, centers)).groupBy("_c").agg(*aggs).collect()
    k = len(centers)
    sums = np.zeros((k, len(cols)))
    counts = np.zeros(k)
    for r in rows:
        counts[r["_c"]] = r["_n"]
        sums[r["_c"]] = [r[f"_s{j}"] for j in range(len(cols))]
    return counts, sums


def _farthest(vc: DataFrame, cols: Sequence[str], centers: np.ndarray) -> np.ndarray:
    """The distinct vector farthest from its nearest centre (to re-seed an empty cluster)."""
    d = F.array_min(F.array(*[
        sum((F.pow(F.col(col) - F.lit(float(c[j])), 2) for j, col in enumerate(cols)), F.lit(0.0))
        for c in centers]))
    row = vc.select(*cols, d.alias("_d")).orderBy(F.col("_d").desc(), *cols).first()
    return np.array([row[c] for c in cols], dtype=float)


def lloyd_fixed_point(vc: DataFrame, cols: Sequence[str], centers: np.ndarray,
                      weight: str = "w", max_iter: int = 10_000) -> np.ndarray:
    """Lloyd steps until the centres are the means of their nearest points.

    An emptied cluster is re-seeded at the vector farthest from its centre, so with at least
    k distinct vectors every cluster stays non-empty. Fails, rather than return centres that are
    no fixed point, after ``max_iter`` steps.
    """
    centers = np.array(centers, dtype=float)
    for _ in range(max_iter):
        counts, sums = _weighted_means(vc, cols, centers, weight)
        empty = np.flatnonzero(counts == 0)
        new = centers.copy()
        full = counts > 0
        new[full] = sums[full] / counts[full][:, None]
        if empty.size:
            for e in empty:
                new[e] = _farthest(vc, cols, np.delete(new, empty, axis=0))
            centers = new
            continue
        scale = max(1.0, float(np.abs(new).max()))
        if np.max(np.abs(new - centers)) <= 1e-12 * scale:
            return new
        centers = new
    raise RuntimeError(f"k-means reached no fixed point in {max_iter} steps")


def kmeans_fit(df: DataFrame, cols: Sequence[str], k: int, seed: int = 42, n_init: int = 1,
               max_iter: int = 300, vectors: DataFrame | None = None) -> tuple[np.ndarray, float]:
    """Best-of-``n_init`` k-means (k-means|| starts) on weighted distinct vectors.

    Returns the fixed-point centres and their within-cluster sum of squares. With fewer
    distinct vectors than k, every distinct vector is its own centre.
    """
    vc = vectors if vectors is not None else cut_lineage(distinct_vectors(df, cols))
    n_distinct = vc.count()
    if n_distinct <= k:
        pts = np.array([[r[c] for c in cols] for r in vc.collect()], dtype=float)
        return pts, 0.0
    data = VectorAssembler(inputCols=list(cols), outputCol="_features").transform(vc)

    def start(s: int) -> tuple[np.ndarray, float]:
        model = KMeans(k=k, seed=seed + s, maxIter=max_iter, tol=1e-9, weightCol="w",
                       featuresCol="_features", initMode="k-means||").fit(data)
        return np.array(model.clusterCenters(), dtype=float), model.summary.trainingCost

    # Independent starts run as concurrent Spark jobs; the lowest cost wins (ties: first).
    with ThreadPoolExecutor(max_workers=min(n_init, 4)) as pool:
        fits = list(pool.map(start, range(n_init)))
    best = min(enumerate(fits), key=lambda x: (x[1][1], x[0]))[1]
    centers = best[0]
    if len(centers) < k:
        extra = [_farthest(vc, cols, centers) for _ in range(k - len(centers))]
        centers = np.vstack([centers, extra])
    centers = lloyd_fixed_point(vc, cols, centers)
    return centers, wcss(vc, cols, centers)


def wcss(vc: DataFrame, cols: Sequence[str], centers: np.ndarray, weight: str = "w") -> float:
    """Weighted within-cluster sum of squared distances to the nearest centre."""
    d = F.array_min(F.array(*[
        sum((F.pow(F.col(col) - F.lit(float(c[j])), 2) for j, col in enumerate(cols)), F.lit(0.0))
        for c in centers]))
    return float(vc.agg(F.sum(F.col(weight) * d)).first()[0] or 0.0)


def order_centers(centers: np.ndarray, key: Callable[[np.ndarray], tuple]) -> np.ndarray:
    """Centres sorted by ``key`` so cluster ids follow a stated order (e.g. centroid sum)."""
    idx = sorted(range(len(centers)), key=lambda i: key(centers[i]))
    return centers[idx]


def by_sum(c: np.ndarray) -> tuple:
    return (float(np.sum(c)), *map(float, c))


def by_first(c: np.ndarray) -> tuple:
    return tuple(map(float, c))


def kmeans_labels(df: DataFrame, cols: Sequence[str], k: int, out: str, seed: int = 42,
                  n_init: int = 1, order: Callable[[np.ndarray], tuple] = by_sum,
                  vectors: DataFrame | None = None) -> DataFrame:
    centers, _ = kmeans_fit(df, cols, k, seed=seed, n_init=n_init, vectors=vectors)
    return df.withColumn(out, nearest(cols, order_centers(centers, order)))


def elbow(df: DataFrame, cols: Sequence[str], ks: Sequence[int] = range(1, 11), seed: int = 42,
          n_init: int = 1) -> list[tuple[int, float]]:
    """Within-cluster sum of squares per k; k = 1 is the total sum of squares."""
    vc = cut_lineage(distinct_vectors(df, cols))

    def one(k: int) -> tuple[int, float]:
        if k == 1:
            tot = df.agg(*[F.var_pop(c) for c in cols], F.count("*")).first()
            n = tot[len(cols)]
            return 1, float(sum((tot[i] or 0.0) for i in range(len(cols))) * n)
        return k, kmeans_fit(df, cols, k, seed=seed, n_init=n_init, vectors=vc)[1]

    with ThreadPoolExecutor(max_workers=4) as pool:
        return list(pool.map(one, ks))


def log_densities(x: np.ndarray, weights: np.ndarray, means: np.ndarray, covariances: np.ndarray) -> np.ndarray:
    """Log of each component's weighted Gaussian density at the rows of ``x``."""
    out = np.empty((len(x), len(means)))
    for i, (mean, covariance) in enumerate(zip(means, covariances)):
        factor = np.linalg.cholesky(covariance)
        z = np.linalg.solve(factor, (x - mean).T)
        out[:, i] = np.log(weights[i]) - np.log(np.diag(factor)).sum() - 0.5 * (z * z).sum(axis=0)
    return out - 0.5 * x.shape[1] * np.log(2 * np.pi)


def _weighted_sums(vc: DataFrame, cols: Sequence[str], share: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Per component the weight, sum and sum of products of the vectors, and the log likelihood.

    ``share`` gives the shares of the components in each vector, and its log likelihood. Each partition
    sends one row of sums to the driver.
    """
    cols = list(cols)
    d = len(cols)

    def summed(batches):
        total = None
        for pdf in batches:
            x, w = pdf[cols].to_numpy(dtype=float), pdf["w"].to_numpy(dtype=float)
            shares, likelihood = share(x)
            held = shares * w[:, None]
            parts = np.concatenate([held.sum(axis=0), (held.T @ x).ravel(),
                                    np.einsum("nk,ni,nj->kij", held, x, x, optimize=True).ravel(), [w @ likelihood]])
            total = parts if total is None else total + parts
        if total is not None:
            yield pd.DataFrame({"sums": [total]})

    total = np.sum([r["sums"] for r in vc.mapInPandas(summed, "sums array<double>").collect()], axis=0)
    k = (len(total) - 1) // (1 + d + d * d)
    return total[:k], total[k:k + k * d].reshape(k, d), total[k + k * d:-1].reshape(k, d, d), float(total[-1])


def mixture_fit(vc: DataFrame, cols: Sequence[str], k: int, seed: int = 42, tol: float = 1e-3,
                max_iter: int = 100, ridge: float = 1e-6) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights, means and covariances of a full-covariance Gaussian mixture of weighted vectors.

    Expectation maximisation starts from k-means clusters, so that clearly separate groups are never
    merged by an unlucky start, and ends when the mean log likelihood rises by less than ``tol``.
    ``ridge`` is added to the variances, which keeps components of equal vectors possible.
    """
    centers, _ = kmeans_fit(vc, cols, k, seed=seed, n_init=4, vectors=vc)

    def nearest_only(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distance = ((x[:, None, :] - centers) ** 2).sum(axis=2)
        return np.eye(len(centers))[distance.argmin(axis=1)], np.zeros(len(x))

    def by_density(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        logs = log_densities(x, *model)
        top = logs.max(axis=1, keepdims=True)
        shares = np.exp(logs - top)
        total = shares.sum(axis=1, keepdims=True)
        return shares / total, (top + np.log(total))[:, 0]

    share, before = nearest_only, -np.inf
    for _ in range(max_iter + 1):
        held, sums, products, likelihood = _weighted_sums(vc, cols, share)
        if share is by_density:
            if likelihood / held.sum() - before < tol:
                break
            before = likelihood / held.sum()
        held = np.maximum(held, 1e-12)
        means = sums / held[:, None]
        covariances = products / held[:, None, None] - means[:, :, None] * means[:, None, :] + ridge * np.eye(len(cols))
        model, share = (held / held.sum(), means, covariances), by_density
    return model


def likeliest(cols: Sequence[str], weights: np.ndarray, means: np.ndarray, covariances: np.ndarray) -> Column:
    """Index of the mixture component with the highest density (ties go to the lowest index)."""
    logs = []
    for weight, mean, covariance in zip(weights, means, covariances):
        inverse = np.linalg.inv(np.linalg.cholesky(covariance))
        log = F.lit(float(np.log(weight) + np.log(np.diag(inverse)).sum()))
        for i in range(len(cols)):
            z = sum((F.lit(float(inverse[i, j])) * (F.col(cols[j]) - F.lit(float(mean[j]))) for j in range(i + 1)), F.lit(0.0))
            log = log - 0.5 * z * z
        logs.append(log)
    array = F.array(*logs)
    return (F.array_position(array, F.array_max(array)) - 1).cast("int")


def gmm_labels(df: DataFrame, cols: Sequence[str], k: int, out: str, seed: int = 42,
               tol: float = 1e-3, max_iter: int = 100) -> DataFrame:
    """Full-covariance Gaussian mixture fitted on weighted distinct vectors; hard labels.

    Components are renumbered by ascending mean sum.
    """
    weights, means, covariances = mixture_fit(cut_lineage(distinct_vectors(df, cols)), cols, k, seed, tol, max_iter)
    order = sorted(range(len(means)), key=lambda i: by_sum(means[i]))
    return df.withColumn(out, likeliest(cols, weights[order], means[order], covariances[order]))


# --- silhouette --------------------------------------------------------------------------------

def _silhouette_batches(points: np.ndarray, labels: np.ndarray, weights: np.ndarray, cols):
    chunk = max(1, 4_000_000 // max(1, len(points)))
    uniq = np.unique(labels)
    onehot = (labels[:, None] == uniq[None, :]).astype(float) * weights[:, None]
    sizes = onehot.sum(axis=0)

    def run(batches):
        for pdf in batches:
            x = pdf[list(cols)].to_numpy(dtype=float)
            lab = pdf["_label"].to_numpy()
            s_out = np.zeros(len(pdf))
            for start in range(0, len(pdf), chunk):
                xb = x[start:start + chunk]
                d2 = np.zeros((len(xb), len(points)))
                for j in range(points.shape[1]):
                    diff = xb[:, j][:, None] - points[:, j][None, :]
                    d2 += diff * diff
                d = np.sqrt(d2)
                sums = d @ onehot
                own = np.searchsorted(uniq, lab[start:start + chunk])
                rows = np.arange(len(xb))
                n_own = sizes[own] - 1.0
                a = np.where(n_own > 0, sums[rows, own] / np.where(n_own > 0, n_own, 1.0), 0.0)
                mean_other = sums / sizes[None, :]
                mean_other[rows, own] = np.inf
                b = mean_other.min(axis=1)
                denom = np.maximum(a, b)
                s = np.where((n_own > 0) & (denom > 0), (b - a) / np.where(denom > 0, denom, 1.0), 0.0)
                s_out[start:start + chunk] = s
            yield pd.DataFrame({"_w": pdf["_w"].to_numpy(dtype=float), "_s": s_out})

    return run


def silhouette(df: DataFrame, cols: Sequence[str], label: str) -> tuple[float | None, int]:
    """Exact mean silhouette with plain Euclidean distance; returns (silhouette, points).

    Points are reduced to distinct (vector, label) pairs with weights; that set, bounded
    by ``SILHOUETTE_MAX_POINTS`` (callers pass a sample), is broadcast and every partition
    scores its own points against it in NumPy blocks: per point only the sums of distances
    to each label are kept, never the pairs.
    """
    vc = df.groupBy(*cols, F.col(label).alias("_label")).agg(F.count("*").cast("double").alias("_w"))
    local = vc.toPandas() if vc.count() <= SILHOUETTE_MAX_POINTS else None
    if local is None:
        raise ValueError(f"more than {SILHOUETTE_MAX_POINTS} distinct points: pass a sample")
    n = int(local["_w"].sum())
    if local["_label"].nunique() < 2:
        return None, n
    pts = local[list(cols)].to_numpy(dtype=float)
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast((pts, local["_label"].to_numpy(), local["_w"].to_numpy(dtype=float)))
    cols = list(cols)

    def scored(batches):
        p, l, w = bc.value
        yield from _silhouette_batches(p, l, w, cols)(batches)

    s = vc.mapInPandas(scored, "_w double, _s double")
    row = s.agg((F.sum(F.col("_w") * F.col("_s")) / F.sum("_w")).alias("s")).first()
    return (None if row["s"] is None else float(row["s"])), n


def sampled_silhouette(df: DataFrame, cols: Sequence[str], label: str, n: int = 10000,
                       seed: int = 42, key: str = "user_id") -> tuple[float | None, int]:
    """Silhouette over the seeded ``n``-user sample (all users when fewer)."""
    sample = sample_users(df.select(key), n=n, seed=seed, key=key).select(key)
    return silhouette(df.join(sample, key), cols, label)
