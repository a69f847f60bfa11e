"""Every query with a reference SQL statement agrees with DuckDB on the same tables."""

from __future__ import annotations

import pytest

from conftest import assert_same, data_dir, run_job
from pollpulse.plans import (
    clusters, engagement, features, incremental, ingest, marts, profiling, reports, segmentation,
)
from pollpulse.streaming import activity as streams

CASES = [
    (marts.activity_log, marts.ACTIVITY_LOG_SQL),
    (marts.user_days, marts.USER_DAYS_SQL),
    (marts.active_users_refresh, marts.ACTIVE_USERS_SQL),
    (marts.user_cohorts, marts.USER_COHORTS_SQL),
    (marts.cohort_counts, marts.COHORT_COUNTS_SQL),
    (marts.retention_refresh, marts.RETENTION_CHART_SQL),
    (marts.heart_sales_refresh, marts.HEART_SALES_SQL),
    (marts.refresh_all_marts, marts.REFRESH_ALL_MARTS_SQL),
    (marts.active_users, marts.ACTIVE_USERS_SQL),
    (marts.heart_sales, marts.HEART_SALES_SQL),
    (marts.retention_day_n, marts.RETENTION_DAY_N_SQL),
    (ingest.ingest_raw_dump, ingest.INGEST_RAW_DUMP_SQL),
    (ingest.clean_sources, ingest.CLEAN_SOURCES_SQL),
    (features.early_user_exclusion, features.EARLY_USER_EXCLUSION_SQL),
    (features.single_event_users, features.SINGLE_EVENT_USERS_SQL),
    (features.purchase_totals, features.PURCHASE_TOTALS_SQL),
    (features.vote_totals, features.VOTE_TOTALS_SQL),
    (features.ptf_features, features.PTF_FEATURES_SQL),
    (features.behaviour_features, features.BEHAVIOUR_FEATURES_SQL),
    (features.top_voters, features.TOP_VOTERS_SQL),
    (features.zero_share_profile, features.ZERO_SHARE_PROFILE_SQL),
    (features.friend_request_funnel, features.FRIEND_REQUEST_FUNNEL_SQL),
    (features.question_popularity, features.QUESTION_POPULARITY_SQL),
    (engagement.vote_reciprocity, engagement.VOTE_RECIPROCITY_SQL),
    (engagement.cohort_ltv, engagement.COHORT_LTV_SQL),
    (engagement.activation_drivers, engagement.ACTIVATION_DRIVERS_SQL),
    (reports.monthly_kpi_report, reports.MONTHLY_KPI_REPORT_SQL),
    (profiling.null_profile, profiling.NULL_PROFILE_SQL),
    (profiling.duplicate_count, profiling.DUPLICATE_COUNT_SQL),
    (profiling.product_value_counts, profiling.PRODUCT_VALUE_COUNTS_SQL),
    (profiling.describe_features, profiling.DESCRIBE_FEATURES_SQL),
    (profiling.feature_skewness, profiling.FEATURE_SKEWNESS_SQL),
    (profiling.feature_correlation, profiling.FEATURE_CORRELATION_SQL),
    (profiling.feature_histogram, profiling.FEATURE_HISTOGRAM_SQL),
    (profiling.box_plot_stats, profiling.BOX_PLOT_STATS_SQL),
    (segmentation.robust_scaled_features, segmentation.ROBUST_SCALED_FEATURES_SQL),
    (segmentation.ptf_scaled_features, segmentation.PTF_SCALED_FEATURES_SQL),
    (segmentation.quantile_scores, segmentation.QUANTILE_SCORES_SQL),
    (segmentation.ptf_points, segmentation.PTF_POINTS_SQL),
    (segmentation.payer_ptf_points, segmentation.PAYER_PTF_POINTS_SQL),
    (clusters.sample_users, clusters.SAMPLE_USERS_SQL),
    (clusters.bootstrap_users, clusters.BOOTSTRAP_USERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scratch_dir, job, sql, scale):
    src = data_dir(scale)
    assert_same(run_job(job, spark, src, scratch_dir), sql, src)


@pytest.mark.parametrize("job,sql", [
    (streams.streaming_heart_sales, streams.STREAMING_HEART_SALES_SQL),
    (streams.streaming_active_users, streams.STREAMING_ACTIVE_USERS_SQL),
    (streams.streaming_cohort_counts, streams.STREAMING_COHORT_COUNTS_SQL),
    (incremental.incremental_mart_merge, incremental.INCREMENTAL_MART_MERGE_SQL),
    (incremental.incremental_feature_upsert, incremental.INCREMENTAL_FEATURE_UPSERT_SQL),
], ids=["streaming_heart_sales", "streaming_active_users", "streaming_cohort_counts",
        "incremental_mart_merge", "incremental_feature_upsert"])
def test_continuous_jobs_match_full_refresh(spark, scratch_dir, job, sql):
    src = data_dir("sf0.001")
    assert_same(job(spark, src, scratch_dir), sql, src)
