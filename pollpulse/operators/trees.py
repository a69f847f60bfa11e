"""Histogram tree learners written as Spark jobs, and the segment classifiers built on them.

Features are cut into at most ``max_bins`` quantile bins (an approximate-quantile sketch per
feature). A tree then grows by passes over the training rows: each pass is one aggregate
``groupBy(tree, node, feature, bin)`` summing the rows' statistics (weighted class counts
for Gini trees), and its result — nodes × features × bins numbers, independent of the row
count — is all the driver needs to choose the splits of every open node. New node ids are then
assigned by a column expression. The trees of a forest grow in the same passes, level by level.
Gradient boosting and deep forests have passes of their own, in ``boosting`` and ``forest``.

The deep library-default tree uses MLlib directly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollpulse.session import checkpoint_dir, cut_lineage

TREE_KEY = 1 << 32


# --- binning ---------------------------------------------------------------------------------

@dataclass
class Binning:
    features: list[str]
    edges: list[list[float]]

    @property
    def n_bins(self) -> int:
        return max(len(e) for e in self.edges) + 1

    def bin_columns(self) -> list[Column]:
        """``b_j`` = number of edges strictly below the value, so ``b_j ≤ b`` ⇔ ``x ≤ edges[b]``."""
        out = []
        for j, (c, edges) in enumerate(zip(self.features, self.edges)):
            b = F.lit(0)
            for e in edges:
                b = b + F.when(F.col(c) > F.lit(float(e)), 1).otherwise(0)
            out.append(b.cast("int").alias(f"b_{j}"))
        return out


def fit_binning(df: DataFrame, features: Sequence[str], max_bins: int = 32) -> Binning:
    probs = [i / max_bins for i in range(1, max_bins)]
    qs = df.approxQuantile(list(features), probs, 0.001)
    maxima = df.agg(*[F.max(c).alias(c) for c in features]).first()
    edges = []
    for c, q in zip(features, qs):
        mx = maxima[c]
        es = sorted({float(v) for v in q if v is not None and (mx is None or v < mx)})
        edges.append(es)
    return Binning(list(features), edges)


# --- tree structure ----------------------------------------------------------------------------

def routing(splits: dict[int, tuple[int, float]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Heap-numbered ``splits`` (feature, cut) as arrays: node numbers in rising order, then each
    node's feature (−1: leaf), cut, and the places of its children (a leaf's: its own)."""
    nodes = sorted({1}.union(*[(2 * n, 2 * n + 1) for n in splits]))
    place = {n: i for i, n in enumerate(nodes)}
    feature = np.array([splits[n][0] if n in splits else -1 for n in nodes])
    cut = np.array([splits[n][1] if n in splits else 0 for n in nodes])
    child = np.array([[place[2 * n], place[2 * n + 1]] if n in splits else [i, i] for i, n in enumerate(nodes)])
    return np.array(nodes), feature, cut, child


def route(x: np.ndarray, paths: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """Place of the leaf that each row of ``x`` reaches (left: at most the cut)."""
    _, feature, cut, child = paths
    at = np.zeros(len(x), dtype=np.int64)
    rows = np.arange(len(x) if feature[0] >= 0 else 0)
    while len(rows):
        node = at[rows]
        node = child[node, (~(x[rows, feature[node]] <= cut[node])).astype(np.int64)]
        at[rows] = node
        rows = rows[feature[node] >= 0]
    return at


@dataclass
class FlatTree:
    """A finished tree as arrays: the ``paths`` that ``route`` follows and each node's values."""
    paths: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    values: np.ndarray

    @classmethod
    def of(cls, nodes: np.ndarray, feature: np.ndarray, cut: np.ndarray, edges: Sequence[Sequence[float]],
           values: np.ndarray) -> FlatTree:
        """The tree of heap-numbered ``nodes`` in any order, with cuts given as bins."""
        order = np.argsort(nodes)
        nodes, feature, cut = nodes[order], feature[order], cut[order]
        threshold = np.array([edges[j][b] if j >= 0 else 0.0 for j, b in zip(feature, cut)])
        left = np.where(feature >= 0, np.searchsorted(nodes, 2 * nodes), np.arange(len(nodes)))
        return cls((nodes, feature, threshold, np.stack([left, left + (feature >= 0)], 1)), values[order])

    def flat(self) -> FlatTree:
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.values[route(x, self.paths)]


@dataclass
class Tree:
    """Heap-numbered nodes: root 1, children 2n and 2n + 1 (left: ``x ≤ threshold``)."""
    splits: dict[int, tuple[int, int, float, float]] = field(default_factory=dict)  # node: (j, bin, thr, gain)
    leaves: dict[int, np.ndarray] = field(default_factory=dict)

    def expr(self, features: Sequence[str], out: Callable[[np.ndarray], Column], node: int = 1) -> Column:
        if node in self.leaves:
            return out(self.leaves[node])
        j, _, thr, _ = self.splits[node]
        return F.when(F.col(features[j]) <= F.lit(thr), self.expr(features, out, 2 * node)).otherwise(
            self.expr(features, out, 2 * node + 1))

    def flat(self) -> FlatTree:
        paths = routing({n: (j, thr) for n, (j, _, thr, _) in self.splits.items()})
        width = len(next(iter(self.leaves.values())))
        return FlatTree(paths, np.array([self.leaves.get(n, np.zeros(width)) for n in paths[0]]))

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Leaf values for the rows of ``x`` (n × d) as an (n × width) array."""
        return self.flat().predict(x)

    def gains_by_feature(self, d: int) -> tuple[np.ndarray, np.ndarray]:
        total = np.zeros(d)
        count = np.zeros(d)
        for j, _, _, g in self.splits.values():
            total[j] += g
            count[j] += 1
        return total, count


# --- growth ------------------------------------------------------------------------------------

@dataclass
class GrowSpec:
    max_depth: int | None = 2
    min_leaf: float = 1.0
    min_split: float = 2.0
    min_child_hess: float = 0.0
    min_gain: float = 1e-12
    feature_subset: Callable[[int, int], Sequence[int]] | None = None


def _histograms(data: DataFrame, open_nodes: dict[int, set[int]], d: int, n_bins: int,
                stats: Sequence[str]) -> dict[tuple[int, int], np.ndarray]:
    cond = None
    for t, nodes in open_nodes.items():
        if not nodes:
            continue
        c = (F.col("tree") == t) & F.col("node").isin([int(n) for n in nodes])
        cond = c if cond is None else cond | c
    if cond is None:
        return {}
    exploded = data.filter(cond).select(
        "tree", "node", F.posexplode(F.array(*[F.col(f"b_{j}") for j in range(d)])).alias("j", "bin"),
        *stats)
    rows = exploded.groupBy("tree", "node", "j", "bin").agg(
        *[F.sum(s).alias(s) for s in stats]).collect()
    out: dict[tuple[int, int], np.ndarray] = {}
    for r in rows:
        key = (int(r["tree"]), int(r["node"]))
        h = out.get(key)
        if h is None:
            h = out[key] = np.zeros((d, n_bins, len(stats)))
        h[r["j"], r["bin"]] = [r[s] for s in stats]
    return out


def best_split(hist: np.ndarray, score: Callable[[np.ndarray], np.ndarray], spec: GrowSpec,
                count_idx: int, hess_idx: int | None, allowed: Sequence[int]):
    total = hist[0].sum(axis=0)
    if total[count_idx] < spec.min_split:
        return None, total
    best = None
    parent = float(score(total[None, :])[0])
    for j in allowed:
        cum = np.cumsum(hist[j], axis=0)[:-1]
        if len(cum) == 0:
            continue
        right = total[None, :] - cum
        ok = (cum[:, count_idx] >= spec.min_leaf) & (right[:, count_idx] >= spec.min_leaf)
        if hess_idx is not None:
            ok &= (cum[:, hess_idx] >= spec.min_child_hess) & (right[:, hess_idx] >= spec.min_child_hess)
        if not ok.any():
            continue
        gains = score(cum) + score(right) - parent
        gains = np.where(ok, gains, -np.inf)
        b = int(np.argmax(gains))
        g = float(gains[b])
        if g > spec.min_gain and (best is None or g > best[2]):
            best = (j, b, g, cum[b], right[b])
    return best, total


def _new_nodes(splits: dict[tuple[int, int], tuple[int, int]]) -> Column:
    keys = [t * TREE_KEY + n for (t, n) in splits]
    feats = [j for (j, _) in splits.values()]
    bins = [b for (_, b) in splits.values()]
    key = F.col("tree").cast("bigint") * F.lit(TREE_KEY) + F.col("node")
    fmap = F.map_from_arrays(F.array(*[F.lit(k) for k in keys]), F.array(*[F.lit(v) for v in feats]))
    bmap = F.map_from_arrays(F.array(*[F.lit(k) for k in keys]), F.array(*[F.lit(v) for v in bins]))
    j = F.try_element_at(fmap, key)
    b = F.try_element_at(bmap, key)
    binval = F.element_at(F.array(*[F.col(c) for c in bin_names(max(feats) + 1)]), j + 1)
    return F.when(j.isNull(), F.col("node")).otherwise(
        F.col("node") * 2 + F.when(binval > b, 1).otherwise(0))


def bin_names(d: int) -> list[str]:
    return [f"b_{j}" for j in range(d)]


def grow_trees(data: DataFrame, binning: Binning, trees: Sequence[int], stats: Sequence[str],
               score: Callable[[np.ndarray], np.ndarray], leaf: Callable[[np.ndarray], np.ndarray],
               spec: GrowSpec, count_stat: str = "cnt", hess_stat: str | None = None) -> dict[int, Tree]:
    """Grow one tree per ``tree`` value of ``data`` (rows: tree, node, b_j..., stats).

    Every open node is split in the same pass.
    """
    d = len(binning.features)
    nb = binning.n_bins
    ci = list(stats).index(count_stat)
    hi = list(stats).index(hess_stat) if hess_stat else None
    result = {t: Tree() for t in trees}
    depth = {t: {1: 0} for t in trees}
    data = data.withColumn("node", F.lit(1).cast("bigint")).persist()
    pending: dict[int, set[int]] = {t: {1} for t in trees}
    candidates: dict[tuple[int, int], tuple] = {}
    totals: dict[tuple[int, int], np.ndarray] = {}
    frames = [data]
    while True:
        hists = _histograms(data, pending, d, nb, stats)
        for (t, n) in [(t, n) for t, ns in pending.items() for n in ns]:
            h = hists.get((t, n))
            if h is None:
                continue
            allowed = list(spec.feature_subset(t, n)) if spec.feature_subset else range(d)
            too_deep = spec.max_depth is not None and depth[t][n] >= spec.max_depth
            best, total = (None, h[0].sum(axis=0)) if too_deep else best_split(h, score, spec, ci, hi, allowed)
            totals[(t, n)] = total
            if best is not None:
                candidates[(t, n)] = best
        pending = {t: set() for t in trees}
        chosen: dict[tuple[int, int], tuple[int, int]] = {}
        for t in trees:
            open_ = [(n, candidates[(t, n)]) for (tt, n) in candidates if tt == t]
            for n, (j, b, g, left, right) in open_:
                thr = binning.edges[j][b]
                result[t].splits[n] = (j, b, thr, g)
                chosen[(t, n)] = (j, b)
                for child, stats_ in ((2 * n, left), (2 * n + 1, right)):
                    depth[t][child] = depth[t][n] + 1
                    totals[(t, child)] = stats_
                    at_limit = spec.max_depth is not None and depth[t][child] >= spec.max_depth
                    too_small = stats_[ci] < max(spec.min_split, 2 * spec.min_leaf)
                    if not (at_limit or too_small):
                        pending[t].add(child)
                del candidates[(t, n)]
        if not chosen or not any(pending.values()):
            break
        data = data.withColumn("node", _new_nodes(chosen)).persist()
        frames.append(data)
    for f in frames:
        f.unpersist()
    for t in trees:
        for (tt, n), total in totals.items():
            if tt == t and n not in result[t].splits:
                result[t].leaves[n] = leaf(total)
    return result


# --- statistics ----------------------------------------------------------------------------------

def gini_score(n_classes: int) -> Callable[[np.ndarray], np.ndarray]:
    """−W·gini of weighted class counts (stats[:, :K]); gains are impurity decreases."""
    def score(s: np.ndarray) -> np.ndarray:
        w = s[:, :n_classes]
        tot = w.sum(axis=1)
        with np.errstate(invalid="ignore", divide="ignore"):
            g = np.where(tot > 0, (w * w).sum(axis=1) / np.where(tot > 0, tot, 1.0) - tot, 0.0)
        return g
    return score


def class_leaf(n_classes: int) -> Callable[[np.ndarray], np.ndarray]:
    return lambda s: np.asarray(s[:n_classes], dtype=float)


def _soft(g: np.ndarray, alpha: float) -> np.ndarray:
    return np.sign(g) * np.maximum(np.abs(g) - alpha, 0.0)


def boost_score(l1: float, l2: float) -> Callable[[np.ndarray], np.ndarray]:
    def score(s: np.ndarray) -> np.ndarray:
        g, h = s[:, 0], s[:, 1]
        return 0.5 * _soft(g, l1) ** 2 / (h + l2)
    return score


def boost_leaf(l1: float, l2: float, rate: float) -> Callable[[np.ndarray], np.ndarray]:
    return lambda s: np.array([-rate * float(_soft(np.array([s[0]]), l1)[0]) / (s[1] + l2)])


# --- models ----------------------------------------------------------------------------------------

@dataclass
class TreeModel:
    """An ensemble of histogram trees: class scores are summed over (tree, weight) pairs."""
    features: list[str]
    classes: list[int]
    kind: str  # 'vote' (class-count leaves) | 'samme' | 'boost'
    members: list[tuple[Tree | FlatTree, float, int]]  # (tree, weight, class index for 'boost')
    importances: dict[str, float]

    def scores(self, x: np.ndarray) -> np.ndarray:
        k = len(self.classes)
        out = np.zeros((len(x), k))
        for tree, w, c in self.members:
            v = tree.predict(x)
            if self.kind == "boost":
                out[:, c] += v[:, 0]
            elif self.kind == "samme":
                out[np.arange(len(x)), np.argmax(v, axis=1)] += w
            else:
                tot = v.sum(axis=1, keepdims=True)
                out += w * np.where(tot > 0, v / np.where(tot > 0, tot, 1.0), 0.0)
        return out

    def predict(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Predicted class per row, computed in Arrow batches.

        The model (a few trees of bounded size) travels inside the task closure.
        """
        m = replace(self, members=[(tree.flat(), w, c) for tree, w, c in self.members])
        cols = list(keep)
        feats = list(self.features)

        def run(batches):
            for pdf in batches:
                x = pdf[feats].to_numpy(dtype=float)
                pred = np.asarray(m.classes)[np.argmax(m.scores(x), axis=1)] if len(x) else []
                out = pdf[cols].copy()
                out["prediction"] = np.asarray(pred, dtype=np.int32)
                yield out

        schema = ", ".join([f"`{c}` {t}" for c, t in df.select(*cols).dtypes] + ["prediction int"])
        return df.select(*cols, *[c for c in feats if c not in cols]).mapInPandas(run, schema)


def normalise(v: np.ndarray, features: Sequence[str]) -> dict[str, float | None]:
    s = float(np.sum(v))
    if s <= 0:
        return {f: None for f in features}
    return {f: float(x / s) for f, x in zip(features, v)}


def gini_forest(train: DataFrame, features: Sequence[str], label: str, spec: GrowSpec, n_trees: int = 1,
                bootstrap: bool = False, seed: int = 42, max_features: int | None = None,
                key: str = "user_id", max_bins: int = 32) -> TreeModel:
    """Gini trees grown together: one tree, or a forest with bootstrap rows and per-node
    feature subsets. Bootstrap weights come from a seeded hash of the row key and tree, and
    feature subsets from a seeded generator per (tree, node), so reruns give the same forest
    whatever the partitioning."""
    checkpoint_dir(train.sparkSession)
    features = list(features)
    d = len(features)
    classes = sorted(r[0] for r in train.select(label).distinct().collect())
    k = len(classes)
    binning = fit_binning(train, features, max_bins)
    idx = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(i))])
    trees = list(range(n_trees))
    exploded = train.select(
        *binning.bin_columns(), idx[F.col(label)].alias("_y"), F.col(key).alias("_key"),
        F.explode(F.array(*[F.lit(t) for t in trees])).alias("tree"))
    if bootstrap:
        u = F.pmod(F.xxhash64(F.col("_key"), F.col("tree"), F.lit(seed)), F.lit(1000003)) / 1000003.0
        # Poisson(1) draw by its inverse distribution function: a bootstrap weight per row and tree.
        cdf = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(12)])
        wexpr = F.lit(len(cdf))
        for i in reversed(range(len(cdf))):
            wexpr = F.when(u < F.lit(float(cdf[i])), F.lit(i)).otherwise(wexpr)
        exploded = exploded.withColumn("_w", wexpr.cast("double"))
    else:
        exploded = exploded.withColumn("_w", F.lit(1.0))
    stats = [f"w{c}" for c in range(k)] + ["cnt"]
    # Rows with equal bins share every node of a tree, so only their sums are kept.
    data = cut_lineage(exploded.filter(F.col("_w") > 0).groupBy("tree", *bin_names(d)).agg(*[
        F.sum(F.when(F.col("_y") == c, F.col("_w")).otherwise(0.0)).alias(f"w{c}") for c in range(k)],
        F.sum("_w").alias("cnt")))
    if max_features is not None and max_features < d:
        def subset(t: int, n: int, m=max_features) -> list[int]:
            rng = np.random.default_rng([seed, t, n])
            return sorted(rng.choice(d, size=m, replace=False).tolist())
        spec = GrowSpec(**{**spec.__dict__, "feature_subset": subset})
    grown = grow_trees(data, binning, trees, stats, gini_score(k), class_leaf(k), spec)
    imp = np.zeros(d)
    for t in trees:
        g, _ = grown[t].gains_by_feature(d)
        if g.sum() > 0:
            imp += g / g.sum()
    members = [(grown[t], 1.0, 0) for t in trees]
    return TreeModel(features, classes, "vote", members, normalise(imp, features))


def _step(data: DataFrame, round_no: int, cached: list[DataFrame], every: int = 5) -> DataFrame:
    """Keep an iteration's frame: cached in memory, and every few rounds checkpointed, at which
    point the earlier cached frames are released."""
    if round_no % every == every - 1:
        out = cut_lineage(data)
        _release(cached)
        return out
    out = data.persist()
    cached.append(out)
    return out


def _release(cached: list[DataFrame]) -> None:
    for f in cached:
        f.unpersist()
    cached.clear()


def adaboost(train: DataFrame, features: Sequence[str], label: str, rounds: int = 50, rate: float = 1.0,
             max_bins: int = 32) -> TreeModel:
    """Multiclass AdaBoost (SAMME, Zhu et al. 2009) over Gini stumps.

    Each round is one histogram pass: it gives the stump and the class weights of its two
    leaves, hence the weighted error, and the new total weight follows from the error, so
    the re-weighting (a column expression, normalised by that total) needs no extra pass.
    Weights are checkpointed every few rounds to keep lineage short.
    """
    checkpoint_dir(train.sparkSession)
    features = list(features)
    d = len(features)
    classes = sorted(r[0] for r in train.select(label).distinct().collect())
    k = len(classes)
    binning = fit_binning(train, features, max_bins)
    idx = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(i))])
    n = train.count()
    # Rows with equal bins and label always have equal weights; ``_w`` is their total.
    data = cut_lineage(train.select(*binning.bin_columns(), idx[F.col(label)].alias("_y")).groupBy(
        *bin_names(d), "_y").agg(F.count("*").cast("double").alias("_n")).withColumn("_w", F.col("_n") / n))
    members = []
    cached: list[DataFrame] = []
    imp = np.zeros(d)
    spec = GrowSpec(max_depth=1, min_leaf=1, min_split=2)
    stats = [f"w{c}" for c in range(k)] + ["cnt"]
    for r in range(rounds):
        rows = data.select(F.lit(0).alias("tree"), *bin_names(d), *[
            F.when(F.col("_y") == c, F.col("_w")).otherwise(0.0).alias(f"w{c}") for c in range(k)],
            F.col("_n").alias("cnt"))
        stump = grow_trees(rows, binning, [0], stats, gini_score(k), class_leaf(k), spec)[0]
        by_bin = Tree({node: (j, b, b, g) for node, (j, b, _, g) in stump.splits.items()}, stump.leaves)
        pred = by_bin.expr(bin_names(d), lambda v: F.lit(int(np.argmax(v))))
        leaves = list(stump.leaves.values())
        weight = sum(float(v.sum()) for v in leaves)
        err = sum(float(v.sum() - v.max()) for v in leaves) / weight if weight > 0 else 0.0
        if err <= 0:
            members.append((stump, 1.0, 0))
            g, _ = stump.gains_by_feature(d)
            imp += g / g.sum() if g.sum() > 0 else 0
            break
        if err >= 1.0 - 1.0 / k:
            if not members:
                members.append((stump, 1.0, 0))
            break
        alpha = rate * (math.log((1.0 - err) / err) + math.log(k - 1.0))
        members.append((stump, alpha, 0))
        g, _ = stump.gains_by_feature(d)
        if g.sum() > 0:
            imp += alpha * g / g.sum()
        total = (1.0 - err) + err * math.exp(alpha)
        data = data.withColumn("_w", F.when(pred != F.col("_y"), F.col("_w") * (math.exp(alpha) / total))
                               .otherwise(F.col("_w") / total))
        data = _step(data, r, cached)
    _release(cached)
    return TreeModel(features, classes, "samme", members, normalise(imp, features))


# --- MLlib wrapper for the library-default deep tree -----------------------------------------------------

@dataclass
class MLlibModel:
    features: list[str]
    model: object
    importances: dict[str, float]

    def predict(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        assembled = VectorAssembler(inputCols=self.features, outputCol="_features").transform(df)
        return self.model.transform(assembled).select(
            *keep, F.col("prediction").cast("int").alias("prediction"))


def mllib_tree(train: DataFrame, features: Sequence[str], label: str, max_depth: int = 30, seed: int = 42,
               max_bins: int = 32) -> MLlibModel:
    """MLlib Gini decision tree."""
    features = list(features)
    data = VectorAssembler(inputCols=features, outputCol="_features").transform(
        train.withColumn("_label", F.col(label).cast("double")))
    model = DecisionTreeClassifier(featuresCol="_features", labelCol="_label", maxDepth=max_depth,
                                   maxBins=max_bins, impurity="gini", seed=seed).fit(data)
    imp = model.featureImportances.toArray()
    return MLlibModel(features, model, normalise(np.asarray(imp), features))
