"""Churn scores, CSV exports, named marts and the joint segmentation job."""

from __future__ import annotations

from datetime import date

import pandas as pd

from conftest import assert_same, data_dir
from pollpulse.operators.activity import day_n_retention
from pollpulse.plans import clusters, engagement, reports, segmentation
from pollpulse.plans.features import BEHAVIOUR_FEATURES_SQL, PTF_FEATURES_SQL
from pollpulse.plans.marts import HEART_SALES_SQL, mart_activity_days
from pollpulse.sources.raw import MART_SOURCES, read_csv_table, read_raw
from pollpulse.sources.sinks import read_published


def write_csv(df, path):
    df.select([df[c].cast("string").alias(c) for c in df.columns]).write.csv(
        path, header=True, escape='"', nullValue="", emptyValue='""',
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def test_churned_users_score_higher_and_the_future_does_not_matter(spark):
    days = mart_activity_days(spark, data_dir("sf0.01")).distinct().cache()
    scores = engagement.churn_scores(days).toPandas()
    higher = pairs = 0.0
    for _, month in scores.groupby("snapshot_date"):
        gone, kept = month[month["churned"]], month[~month["churned"]]
        ranks = month["churn_score"].rank()
        higher += ranks[gone.index].sum() - len(gone) * (len(gone) + 1) / 2
        pairs += len(gone) * len(kept)
    assert higher / pairs > 0.7
    assert scores["churn_score"].between(0, 1).all()
    # Activity after a snapshot is replaced by one late day, so that the same snapshots remain.
    changed = days.filter("day < '2023-10-01'").union(spark.sql("SELECT 1L, DATE'2024-05-11'"))
    other = engagement.churn_scores(changed).toPandas()
    early = [s[s["snapshot_date"] <= pd.Timestamp("2023-10-01").date()].set_index(["snapshot_date", "user_id"])["churn_score"].sort_index()
             for s in (scores, other)]
    pd.testing.assert_series_equal(*early)


def test_churn_scores_without_activity(spark):
    assert engagement.churn_scores(spark.createDataFrame([], "user_id bigint, day date")).count() == 0


def test_retention_of_young_cohorts_is_open(spark):
    days = spark.createDataFrame(
        [(1, date(2023, 5, 1)), (1, date(2023, 5, 8)), (2, date(2023, 5, 5)), (3, date(2023, 6, 9)), (3, date(2023, 6, 10))],
        "user_id bigint, day date")
    rows = sorted(tuple(r) for r in day_n_retention(days).collect())
    assert rows == [("2023-05", 2, 0.0, 50.0, 0.0), ("2023-06", 1, 100.0, None, None)]


def test_csv_keeps_texts_as_they_are(spark, scratch_dir):
    # Texts made up for the test.
    texts = [' a "b",\\"c\n\r\nd\r ', "", None, "한글 😀 \\", '"', "\\", " heart.200", " "]
    df = spark.createDataFrame(list(enumerate(texts)), "id bigint, reason string").selectExpr(
        "id", "id AS user_id", "id AS block_user_id", "reason", "timestamp_ntz'2023-05-01 01:02:03.123456' AS created_at")
    write_csv(df, f"{scratch_dir}/blocks.csv")
    assert sorted(read_csv_table(spark, f"{scratch_dir}/blocks.csv", "accounts_blockrecord").collect()) == sorted(df.collect())


def test_marts_from_csv_equal_those_of_typed_tables(spark, scratch_dir):
    src = data_dir("odd")
    for name in MART_SOURCES:
        write_csv(read_raw(spark, src, name), f"{scratch_dir}/{name}.csv")
    assert_same(reports.marts_from_csv(spark, scratch_dir, f"{scratch_dir}/marts"), reports.MARTS_FROM_CSV_SQL, src)


def test_marts_are_replaced_under_their_names(spark, scratch_dir):
    for scale in ("odd", "sf0.001"):
        reports.monthly_kpi_report(spark, data_dir(scale), f"{scratch_dir}/{scale}", database="named_marts")
        assert_same(spark.sql("SELECT * FROM named_marts.daily_heart_metrics"), HEART_SALES_SQL, data_dir(scale))


def test_user_segments_come_from_published_features(spark, scratch_dir):
    src = data_dir("sf0.001")
    first = clusters.refresh_user_segments(spark, src, scratch_dir, n_init=2).toPandas().set_index("user_id").sort_index()
    ptf, behaviour = (read_published(spark, scratch_dir, t) for t in ("ptf_features", "behaviour_features"))
    assert_same(ptf, PTF_FEATURES_SQL, src)
    assert_same(behaviour, BEHAVIOUR_FEATURES_SQL, src)
    in_ptf, in_behaviour = ({r[0] for r in t.select("user_id").collect()} for t in (ptf, behaviour))
    assert set(first.index) == in_ptf | in_behaviour and first.index.is_unique
    for column in first.columns:
        users = in_ptf if column.startswith("PTF") else in_behaviour
        assert set(first.index[first[column].notna()]) == users, column
    alone = segmentation.ptf_segmentation(spark, src, f"{scratch_dir}/ptf").toPandas().set_index("user_id").sort_index()
    pd.testing.assert_series_equal(first["PTF_SCORE"].dropna(), alone["PTF_SCORE"])
    assert (first["PTF_cluster_k4"].dropna() == alone["PTF_cluster_k4"]).all()
    again = clusters.refresh_user_segments(spark, src, scratch_dir, n_init=2).toPandas().set_index("user_id").sort_index()
    pd.testing.assert_frame_equal(first, again)
