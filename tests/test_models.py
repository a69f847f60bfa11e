"""Clustering and classifier laws on planted, well-separated groups."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pollpulse.operators import boosting, forest
from pollpulse.operators import clustering as C
from pollpulse.operators import evaluation as EV
from pollpulse.operators import sampling as SM
from pollpulse.operators import trees as TR
from pollpulse.operators.boosting import boosted_trees
from pollpulse.operators.smote import smote

FEATS = ["a", "b", "noise", "sparse"]


@pytest.fixture(scope="module")
def planted(spark):
    """Three separated groups of unequal size, a noise column and an 85%-zero column."""
    rng = np.random.default_rng(7)
    sizes = [300, 150, 60]
    centres = [(0.0, 0.0), (6.0, 1.0), (2.0, 7.0)]
    rows = []
    uid = 0
    for label, (n, (ca, cb)) in enumerate(zip(sizes, centres)):
        for _ in range(n):
            sparse = 0.0 if rng.random() < 0.85 else float(rng.exponential(3))
            rows.append((uid, label, float(rng.normal(ca, 0.5)), float(rng.normal(cb, 0.5)),
                         float(rng.normal()), sparse))
            uid += 1
    return spark.createDataFrame(rows, "user_id long, label int, a double, b double, noise double, sparse double")


def test_kmeans_recovers_planted_groups(planted):
    got = C.kmeans_labels(planted, ["a", "b"], 3, "seg", order=C.by_first)
    pairs = {(r["label"], r["seg"]) for r in got.select("label", "seg").distinct().collect()}
    assert len(pairs) == 3 and len({p[1] for p in pairs}) == 3


def test_kmeans_is_a_fixed_point(planted):
    centers, _ = C.kmeans_fit(planted, ["a", "b"], 3)
    got = planted.withColumn("seg", C.nearest(["a", "b"], centers))
    means = {r["seg"]: (r["ma"], r["mb"]) for r in
             got.groupBy("seg").agg(F.avg("a").alias("ma"), F.avg("b").alias("mb")).collect()}
    for i, c in enumerate(centers):
        assert means[i] == pytest.approx(tuple(c), abs=1e-9)


def test_kmeans_with_fewer_distinct_vectors_than_k(spark):
    df = spark.createDataFrame([(i, float(i % 2)) for i in range(10)], "user_id long, x double")
    got = C.kmeans_labels(df, ["x"], 4, "seg")
    assert got.select("seg").distinct().count() == 2


def test_silhouette_uses_plain_distance(spark):
    df = spark.createDataFrame([(0, 0.0, 0), (1, 1.0, 0), (2, 4.0, 1), (3, 6.0, 1)],
                               "user_id long, x double, label int")
    s, n = C.silhouette(df, ["x"], "label")
    assert n == 4 and s == pytest.approx(0.6537, abs=1e-4)


def test_silhouette_lone_point_scores_zero(spark):
    df = spark.createDataFrame([(0, 0.0, 0), (1, 5.0, 1), (2, 5.5, 1)], "user_id long, x double, label int")
    s, _ = C.silhouette(df, ["x"], "label")
    a, b = 0.5, 5.0
    b2 = 5.5
    expected = (0.0 + (b - a) / b + (b2 - a) / b2) / 3
    assert s == pytest.approx(expected)


@pytest.mark.parametrize("seed", range(42, 52))
def test_gaussian_mixture_separates_groups(planted, seed):
    got = C.gmm_labels(planted, ["a", "b"], 3, "seg", seed=seed)
    purity = got.groupBy("seg").agg(F.countDistinct("label").alias("n")).agg(F.max("n")).first()[0]
    assert purity == 1


def test_sample_and_bootstrap_laws(spark, planted):
    s = SM.sample_users(planted, n=100)
    assert s.count() == 100 and s.select("user_id").distinct().count() == 100
    again = SM.sample_users(planted.repartition(7), n=100)
    assert sorted(r[0] for r in s.collect()) == sorted(r[0] for r in again.collect())
    b = SM.bootstrap_draws(spark, planted, n=1000)
    assert b.count() == 1000 and b.select("draw").distinct().count() == 1000


def test_global_rank_matches_sort(spark):
    rng = np.random.default_rng(2)
    vals = rng.permutation(5000)
    df = spark.createDataFrame([(int(v), int(v) % 3) for v in vals], "k long, g int")
    got = SM.global_rank(df, "k", ["g"], out="r", buckets=8).collect()
    for r in got:
        assert r["r"] == r["k"] // 3


def test_split_and_folds_are_stratified(planted):
    split = SM.stratified_split(planted, "label")
    sizes = {r["label"]: r["count"] for r in planted.groupBy("label").count().collect()}
    tests = {r["label"]: r["count"] for r in split.filter("split = 'test'").groupBy("label").count().collect()}
    for label, n in sizes.items():
        assert abs(tests[label] - 0.2 * n) < 1
    folds = SM.assign_folds(split.filter("split = 'train'"), "label")
    counts = folds.groupBy("label", "fold").count().groupBy("label").agg(
        (F.max("count") - F.min("count")).alias("spread")).collect()
    assert all(r["spread"] <= 1 for r in counts)


def _laws(model, train, test, max_distinct=None):
    pairs = model.predict(test, keep=["user_id", "label"]).collect()
    train_labels = {r[0] for r in train.select("label").distinct().collect()}
    assert {r["prediction"] for r in pairs} <= train_labels
    acc = np.mean([r["prediction"] == r["label"] for r in pairs])
    majority = max(np.bincount([r["label"] for r in pairs])) / len(pairs)
    assert acc >= majority
    if max_distinct:
        assert len({r["prediction"] for r in pairs}) <= max_distinct
    return acc


@pytest.fixture(scope="module")
def split_planted(planted):
    s = SM.stratified_split(planted, "label").join(planted.drop("label"), "user_id")
    return s.filter("split = 'train'"), s.filter("split = 'test'")


SHALLOW = TR.GrowSpec(max_depth=2, min_leaf=10, min_split=30)


def test_shallow_tree_and_forest(split_planted):
    train, test = split_planted
    tree = TR.gini_forest(train, FEATS, "label", SHALLOW)
    assert _laws(tree, train, test, max_distinct=4) > 0.9
    forest = TR.gini_forest(train, FEATS, "label", SHALLOW, n_trees=5, bootstrap=True, max_features=2)
    assert _laws(forest, train, test) > 0.8
    imp = tree.importances
    assert imp["noise"] == 0 and sum(imp.values()) == pytest.approx(1.0)


def test_mllib_default_tree(split_planted):
    train, test = split_planted
    assert _laws(TR.mllib_tree(train, FEATS, "label"), train, test) > 0.9


@pytest.mark.parametrize("cells", [forest.CELLS_PER_BRANCH, 40])
def test_deep_forest_learns(split_planted, monkeypatch, cells):
    """Also when nodes of more than 40 cells are split in passes and only their branches by single tasks."""
    monkeypatch.setattr(forest, "CELLS_PER_BRANCH", cells)
    train, test = split_planted
    model = forest.random_forest(train, FEATS, "label", n_trees=20)
    assert _laws(model, train, test) > 0.95
    assert model.importances["a"] + model.importances["b"] > 0.8 and sum(model.importances.values()) == pytest.approx(1.0)
    for tree, _, _ in model.members:
        nodes, feature, _, child = tree.paths
        inner = feature >= 0
        assert (nodes[child[inner]] == 2 * nodes[inner][:, None] + [0, 1]).all()
        assert np.allclose(tree.values[inner], tree.values[child[inner]].sum(axis=1))  # no row is lost or counted twice


def test_adaboost_learns(split_planted):
    train, test = split_planted
    assert _laws(TR.adaboost(train, FEATS, "label", rounds=5, rate=1.0), train, test) > 0.8


@pytest.mark.parametrize("max_leaves", [None, 4])
def test_boosting_learns(split_planted, max_leaves):
    train, test = split_planted
    model = boosted_trees(train, FEATS, "label", rounds=12, rate=0.3, max_depth=2, l1=0.1, l2=1.0,
                          max_leaves=max_leaves, min_leaf=5 if max_leaves else 1)
    assert _laws(model, train, test) > 0.9


def test_boosting_spreads_cells_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(boosting, "CELLS_PER_TASK", 100)
    cells = spark.range(1000, numPartitions=1).selectExpr("int(id % 32) b_0", "int(id / 32) b_1", "int(id % 3) _y", "1L _n")
    blocks = boosting._blocks(cells, 2, 3)
    assert blocks.getNumPartitions() == 10
    assert max(blocks.mapPartitions(lambda part: [sum(len(b.label) for b in part)]).collect()) <= 200
    blocks.unpersist()


def _row_boosting(x, y, edges, rounds, rate, leaves, min_leaf, l2=1.0):
    """Class scores of boosting that works on plain rows and splits one best leaf at a time."""
    k = y.max() + 1
    scores = np.zeros((len(y), k))
    for _ in range(rounds):
        p = np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)
        for c in range(k):
            g, h = p[:, c] - (y == c), p[:, c] * (1 - p[:, c])
            value = lambda m: g[m].sum() ** 2 / (h[m].sum() + l2) / 2

            def best(m):
                found = (1e-12, None)
                for j, cuts in enumerate(edges):
                    for e in cuts:
                        left, right = m & (x[:, j] <= e), m & (x[:, j] > e)
                        if min(left.sum(), right.sum()) >= min_leaf:
                            gain = value(left) + value(right) - value(m)
                            if gain > found[0] + 1e-12:
                                found = (gain, (left, right))
                return found

            parts = [(np.ones(len(y), bool), best(np.ones(len(y), bool)))]
            while len(parts) < leaves and any(b[1] for _, b in parts):
                i = max((i for i, (_, b) in enumerate(parts) if b[1]), key=lambda i: parts[i][1][0])
                parts += [(m, best(m)) for m in parts.pop(i)[1][1]]
            for m, _ in parts:
                scores[m, c] -= rate * g[m].sum() / (h[m].sum() + l2)
    return scores


def test_boosting_equals_boosting_of_plain_rows(split_planted):
    train, _ = split_planted
    rows = train.toPandas()
    x, y = rows[FEATS].to_numpy(dtype=float), rows["label"].to_numpy()
    edges = TR.fit_binning(train, FEATS, 8).edges
    model = boosted_trees(train, FEATS, "label", rounds=12, rate=0.3, max_depth=None, max_leaves=5, min_leaf=5,
                          min_child_hess=0.0, max_bins=8)
    assert np.allclose(model.scores(x), _row_boosting(x, y, edges, 12, 0.3, 5, 5), atol=1e-6)


def test_classification_report(spark):
    pairs = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (2, 1)], "label int, prediction int")
    rep = {r["class_name"]: r for r in EV.classification_report(spark, pairs).collect()}
    assert rep["2"]["precision"] == 0 and rep["2"]["f1"] == 0
    assert rep["accuracy"]["precision"] == pytest.approx(0.5)
    assert rep["1"]["precision"] == pytest.approx(1 / 3)


def test_smote_balances_classes_inside_bounding_boxes(split_planted):
    train, _ = split_planted
    out = smote(train, FEATS, "label", k=5)
    counts = {r["label"]: r["count"] for r in out.groupBy("label").count().collect()}
    assert len(set(counts.values())) == 1
    boxes = train.groupBy("label").agg(*[F.min(c).alias(f"lo_{c}") for c in FEATS],
                                       *[F.max(c).alias(f"hi_{c}") for c in FEATS])
    synth = out.filter("synthetic").join(boxes, "label")
    outside = synth.filter(" OR ".join(f"({c} < lo_{c} - 1e-9 OR {c} > hi_{c} + 1e-9)" for c in FEATS))
    assert outside.count() == 0
    assert out.filter("synthetic AND user_id IS NOT NULL").count() == 0


def test_kmeans_fails_rather_than_stop_short_of_a_fixed_point(spark):
    vectors = spark.createDataFrame([(float(x * x), 1.0) for x in range(12)], "x double, w double")
    with pytest.raises(RuntimeError):
        C.lloyd_fixed_point(vectors, ["x"], np.array([[0.0], [1.0]]), max_iter=1)
    low, high = sorted(C.lloyd_fixed_point(vectors, ["x"], np.array([[0.0], [1.0]]))[:, 0])
    values = np.array([float(x * x) for x in range(12)])
    near_low = np.abs(values - low) <= np.abs(values - high)
    assert (values[near_low].mean(), values[~near_low].mean()) == pytest.approx((low, high))


def test_mixture_labels_every_row_of_repeated_vectors(spark):
    rows = spark.range(400).select(F.col("id").alias("user_id"), F.when(F.col("id") < 300, F.pmod("id", F.lit(3)))
                                   .otherwise(100 + F.pmod("id", F.lit(5))).cast("double").alias("x"))
    out = C.gmm_labels(rows, ["x"], 2, "segment").toPandas()
    assert list(out.columns) == ["user_id", "x", "segment"] and len(out) == 400
    assert (out["segment"] == (out["x"] >= 100)).all()
