"""Laws of the segmentation jobs on the smallest tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from pollpulse.plans import clusters, deskew, explain, features, segmentation
from pollpulse.plans.features import compute_ptf_features
from pollpulse.session import cut_lineage


@pytest.fixture(scope="module")
def run(spark):
    return segmentation.PtfRun(cut_lineage(compute_ptf_features(spark, data_dir("sf0.001"))))


def test_ptf_segments_are_contiguous_score_ranges(run):
    seg = run.segmentation()
    ranges = seg.groupBy("PTF_cluster_k4").agg(F.min("PTF_SCORE").alias("lo"), F.max("PTF_SCORE").alias("hi")) \
        .orderBy("PTF_cluster_k4").collect()
    for a, b in zip(ranges, ranges[1:]):
        assert a["hi"] < b["lo"]
    assert seg.count() == run.features.count()


def test_elbow_never_increases(spark):
    rows = segmentation.elbow_curve(spark, data_dir("sf0.001")).collect()
    by_col = {}
    for r in rows:
        by_col.setdefault(r["column_name"], {})[r["k"]] = r["wcss"]
    for curve in by_col.values():
        values = [curve[k] for k in range(1, 11)]
        assert all(b <= a + 1e-9 for a, b in zip(values, values[1:]))


def test_cv_weights_sum_to_one(spark):
    rows = segmentation.cv_weights(spark, data_dir("sf0.001")).collect()
    by_scheme = {}
    for r in rows:
        by_scheme.setdefault(r["scheme"], []).append(r["weight"])
    for weights in by_scheme.values():
        if all(w is not None for w in weights):
            assert sum(weights) == pytest.approx(1.0)


def test_segment_profile_sizes_add_up(spark, run):
    prof = segmentation.segment_profile_of(run.segmentation(), run.scaled)
    assert prof.agg(F.sum("n_users")).first()[0] == run.features.count()


def test_pca_variance_ratios(spark):
    rows = deskew.pca_variance(spark, data_dir("sf0.001")).orderBy("component").collect()
    ratios = [r["ratio"] for r in rows]
    assert all(b <= a + 1e-12 for a, b in zip(ratios, ratios[1:]))
    assert rows[-1]["cumulative"] == pytest.approx(1.0)


def test_pca_loadings_are_unit_vectors(spark):
    rows = deskew.pca_loadings(spark, data_dir("sf0.001")).collect()
    for comp in (1, 2):
        assert sum(r["loading"] ** 2 for r in rows if r["component"] == comp) == pytest.approx(1.0)


def test_standard_scaled_columns(spark):
    df = deskew.standard_scaled_features(spark, data_dir("sf0.001"))
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in deskew.FEATURES],
                   *[F.var_pop(c).alias(f"v_{c}") for c in deskew.FEATURES]).first()
    for c in deskew.FEATURES:
        assert abs(stats[f"m_{c}"]) < 1e-9
        assert stats[f"v_{c}"] == pytest.approx(1.0) or stats[f"v_{c}"] == pytest.approx(0.0)


def test_ppf_weights(spark):
    d = deskew.deskewed(spark, data_dir("sf0.001"))
    w = clusters.ppf_weighted(d).join(d, "user_id").first()
    assert w["pending_votes_w"] == pytest.approx(0.655 * w["pending_votes_count"])
    assert w["friend_w"] == pytest.approx(0.133 * w["friend_count"])


def test_top_voters_order(spark):
    rows = features.top_voters(spark, data_dir("sf0.001")).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r["total_votes_count"], r["user_id"]) for r in rows]
    assert keys == sorted(keys)


def test_fold_assignment_covers_training_users(spark):
    data = explain.split_users(explain.labelled(spark, data_dir("sf0.001")))
    train = data.filter("split = 'train'")
    folds = explain.SM.assign_folds(train, "label")
    assert folds.count() == train.count()
    assert folds.select("user_id").distinct().count() == train.count()
