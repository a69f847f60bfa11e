"""Segment explanation: classifiers that learn the PCA-based behaviour segments.

The labelled table (eight de-skewed features plus the k = 3 PCA segment) is built once per
job and checkpointed. Users are split 80/20 per segment and the training users get five
stratified folds, all by seeded MD5 keys. All models are histogram tree learners, except
the library-default deep tree, which uses MLlib.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollpulse.operators import evaluation as EV
from pollpulse.operators import sampling as SM
from pollpulse.operators import trees as TR
from pollpulse.operators.boosting import boosted_trees
from pollpulse.operators.forest import random_forest
from pollpulse.operators.smote import smote
from pollpulse.plans import clusters as CL
from pollpulse.plans import deskew as D
from pollpulse.plans import segmentation as SG
from pollpulse.session import cut_lineage, default_output_root
from pollpulse.sources.sinks import publish_table

FEATURES = D.FEATURES
MODELS = ("decision_tree", "random_forest", "adaboost", "boosted_trees", "leafwise_boosted")
PRESETS = ("default", "shallow")

# Independent model fits submitted to Spark at the same time.
PARALLEL_FITS = 5

# Shallow tree limits: depth at most 2, leaves of at least 10 rows, splits of nodes of 30+.
SHALLOW = TR.GrowSpec(max_depth=2, min_leaf=10, min_split=30)


def labelled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users with their eight de-skewed features and their k = 3 PCA segment as ``label``."""
    d = D.deskewed(spark, source_dir)
    pcs = cut_lineage(D.T.pca_project(d, FEATURES, 2).select("user_id", "pc1", "pc2"))
    seg = CL.pca_segments(pcs, (3,)).select("user_id", F.col("segment_k3").alias("label"))
    return cut_lineage(d.join(seg, "user_id"))


def split_users(data: DataFrame) -> DataFrame:
    return cut_lineage(SM.stratified_split(data, "label").join(data.drop("label"), "user_id"))


def fit(name: str, preset: str, train: DataFrame):
    """Fit one classifier preset on rows with FEATURES, ``label`` and ``user_id``."""
    if name == "decision_tree":
        if preset == "default":
            return TR.mllib_tree(train, FEATURES, "label", max_depth=30, max_bins=4096)
        return TR.gini_forest(train, FEATURES, "label", SHALLOW, n_trees=1)
    if name == "random_forest":
        if preset == "default":
            return random_forest(train, FEATURES, "label", n_trees=100, max_depth=30,
                                 max_features=int(np.floor(np.sqrt(len(FEATURES)))))
        return TR.gini_forest(train, FEATURES, "label", SHALLOW, n_trees=10, bootstrap=True,
                              max_features=int(np.floor(np.sqrt(len(FEATURES)))))
    if name == "adaboost":
        rounds, rate = (50, 1.0) if preset == "default" else (10, 0.1)
        return TR.adaboost(train, FEATURES, "label", rounds=rounds, rate=rate)
    if name == "boosted_trees":
        if preset == "default":
            return boosted_trees(train, FEATURES, "label", rounds=100, rate=0.3, max_depth=6, l2=1.0)
        return boosted_trees(train, FEATURES, "label", rounds=10, rate=0.1, max_depth=2, l1=0.1, l2=1.0)
    if name == "leafwise_boosted":
        if preset == "default":
            return boosted_trees(train, FEATURES, "label", rounds=100, rate=0.1, max_depth=None,
                                 max_leaves=31, min_leaf=20, min_child_hess=1e-3, importance="total_gain")
        return boosted_trees(train, FEATURES, "label", rounds=10, rate=0.1, max_depth=2, l1=0.1, l2=1.0,
                             max_leaves=31, min_leaf=20, min_child_hess=1e-3, importance="total_gain")
    raise ValueError(name)


def _segments(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    data = split_users(labelled(spark, source_dir))
    train = data.filter(F.col("split") == "train")
    test = data.filter(F.col("split") == "test")
    def run(preset: str) -> DataFrame:
        model = fit(name, preset, train)
        pred = model.predict(test, keep=["user_id", "label"])
        return cut_lineage(pred.select(F.lit(preset).alias("preset"), "user_id",
                                       F.col("label").cast("int"), F.col("prediction").cast("int")))

    parts = _in_parallel([lambda p=p: run(p) for p in PRESETS])
    return parts[0].unionByName(parts[1])


def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """80/20 split of labelled users per segment by seeded key order."""
    return SM.stratified_split(labelled(spark, source_dir), "label")


def fold_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five stratified folds of the training users."""
    data = split_users(labelled(spark, source_dir))
    return SM.assign_folds(data.filter(F.col("split") == "train"), "label")


def decision_tree_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gini decision tree (default and shallow) predicting held-out users' segments."""
    return _segments(spark, source_dir, "decision_tree")


def random_forest_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Random forest (default and shallow) predicting held-out users' segments."""
    return _segments(spark, source_dir, "random_forest")


def adaboost_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """SAMME AdaBoost over stumps (default and shallow) predicting held-out segments."""
    return _segments(spark, source_dir, "adaboost")


def boosted_trees_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Level-wise softmax gradient boosting (default and shallow)."""
    return _segments(spark, source_dir, "boosted_trees")


def leafwise_boosted_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best-leaf-first softmax gradient boosting (default and shallow)."""
    return _segments(spark, source_dir, "leafwise_boosted")


def _in_parallel(tasks, workers: int = PARALLEL_FITS):
    """Run independent fits as concurrent Spark jobs (each fit is many small jobs, so
    overlapping them keeps the cluster busy); results keep the order of ``tasks``."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(lambda task: task(), tasks))


def _fold_scores(name: str, train_folds: DataFrame, fold: int) -> dict[str, float]:
    tr = train_folds.filter(F.col("fold") != fold)
    te = train_folds.filter(F.col("fold") == fold)
    model = fit(name, "shallow", tr)
    return EV.weighted_scores(model.predict(te, keep=["user_id", "label"]))


def _cv(train_folds: DataFrame, models=MODELS) -> list[tuple[str, str, float, float]]:
    tasks = [(name, fold) for name in models for fold in range(5)]
    scores = _in_parallel([lambda n=n, f=f: _fold_scores(n, train_folds, f) for n, f in tasks])
    rows = []
    for name in models:
        got = [s for (n, _), s in zip(tasks, scores) if n == name]
        f1s = [g["f1_weighted"] for g in got]
        recalls = [g["recall_weighted"] for g in got]
        rows.append((name, "f1_weighted", float(np.mean(f1s)), float(np.std(f1s))))
        rows.append((name, "recall_weighted", float(np.mean(recalls)), float(np.std(recalls))))
    return rows


def _train_folds(data: DataFrame) -> DataFrame:
    train = data.filter(F.col("split") == "train")
    folds = SM.assign_folds(train, "label").select("user_id", "fold")
    return cut_lineage(train.join(folds, "user_id"))


def cross_validated_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five-fold weighted F1 and weighted recall (mean, population std) of each shallow model."""
    data = split_users(labelled(spark, source_dir))
    rows = _cv(_train_folds(data))
    return spark.createDataFrame(rows, "model string, metric string, mean_score double, std_score double")


def _comparison(spark: SparkSession, data: DataFrame):
    cv = [r for r in _cv(_train_folds(data)) if r[1] == "f1_weighted"]
    ranked = sorted(cv, key=lambda r: (-r[2], r[0]))
    best = ranked[0][0]
    train = data.filter(F.col("split") == "train")
    test = data.filter(F.col("split") == "test")
    model = fit(best, "shallow", train)
    pairs = cut_lineage(model.predict(test, keep=["user_id", "label"]))
    scores = EV.weighted_scores(pairs)
    rows = [(name, i + 1, f1, i == 0, scores["accuracy"] if i == 0 else None,
             scores["f1_weighted"] if i == 0 else None) for i, (name, _, f1, _) in enumerate(ranked)]
    table = spark.createDataFrame(
        rows, "model string, rank int, cv_f1 double, is_best boolean, test_accuracy double, "
              "test_f1_weighted double")
    return table, best, model, pairs


def model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Models ranked by cross-validated F1; the best refitted and scored on the test users."""
    return _comparison(spark, split_users(labelled(spark, source_dir)))[0]


def _importance_rows(name: str, importances: dict[str, float | None]):
    vals = [(f, importances.get(f)) for f in FEATURES]
    if any(v is None for _, v in vals):
        return [(name, f, None, i + 1) for i, (f, _) in enumerate(sorted(vals))]
    order = sorted(vals, key=lambda x: (-x[1], x[0]))
    return [(name, f, float(v), i + 1) for i, (f, v) in enumerate(order)]


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised importances of the five shallow models, ranked per model."""
    data = split_users(labelled(spark, source_dir))
    train = data.filter(F.col("split") == "train")
    models = _in_parallel([lambda n=n: fit(n, "shallow", train) for n in MODELS])
    rows = []
    for name, model in zip(MODELS, models):
        rows += _importance_rows(name, model.importances)
    return spark.createDataFrame(rows, "model string, feature string, importance double, rank int")


def segment_explanation(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """End to end: PCA segments, shallow classifiers, comparison, and what drives the segments.

    Publishes the labelled feature table and the best model's classification report.
    """
    root = out_dir or default_output_root(spark, source_dir, "explanation")
    data = split_users(labelled(spark, source_dir))
    publish_table(data, root, "labelled_users")
    _, best, model, pairs = _comparison(spark, data)
    publish_table(EV.classification_report(spark, pairs), root, "best_model_report")
    rows = _importance_rows(best, model.importances)
    return spark.createDataFrame(rows, "model string, feature string, importance double, rank int")


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report of the default random forest on the held-out users."""
    pairs = random_forest_segments(spark, source_dir).filter(F.col("preset") == "default")
    return EV.classification_report(spark, pairs)


def smote_oversample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training users plus synthetic users so that every segment is as large as the largest."""
    data = split_users(labelled(spark, source_dir))
    return smote(data.filter(F.col("split") == "train"), FEATURES, "label")


def rf_importance_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Robust-scaled PTF features weighted by forest importances learned from k-means segments."""
    rs = CL._robust(spark, source_dir)
    seg = cut_lineage(CL.C.kmeans_labels(rs, list(SG.PTF_COLUMNS), 4, "segment"))
    model = random_forest(seg, SG.PTF_COLUMNS, "segment", n_trees=100, max_depth=30)
    w = model.importances
    expr = sum((F.lit(float(w.get(c) or 0.0)) * F.col(c) for c in SG.PTF_COLUMNS), F.lit(0.0))
    return seg.select("user_id", expr.alias("score"))
