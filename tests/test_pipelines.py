"""Publication, cleaning, streaming restarts, incremental runs and approximate counts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from pollpulse.operators import activity as A
from pollpulse.operators.cleaning import clean_source
from pollpulse.plans import features, incremental, ingest, marts
from pollpulse.sources.raw import MART_SOURCES, SEGMENTATION_SOURCES, read_raw
from pollpulse.sources.sinks import current_version, publish_table, read_published
from pollpulse.streaming import activity as streams


def _rows(df):
    return rows_of(df.toPandas())


def test_publish_round_trip_and_replace(spark, scratch_dir):
    df = spark.range(5).withColumn("v", F.col("id") * 2)
    publish_table(df, scratch_dir, "t")
    first = current_version(spark, scratch_dir, "t")
    assert _rows(read_published(spark, scratch_dir, "t")) == _rows(df)
    publish_table(df.filter("id > 2"), scratch_dir, "t")
    assert current_version(spark, scratch_dir, "t") != first
    assert read_published(spark, scratch_dir, "t").count() == 2


def test_refresh_rerun_gives_identical_marts(spark, scratch_dir):
    src = data_dir("sf0.001")
    marts.refresh_all_marts(spark, src, scratch_dir)
    before = {t: _rows(read_published(spark, scratch_dir, t)) for t in marts.MART_TABLES}
    marts.refresh_all_marts(spark, src, scratch_dir)
    after = {t: _rows(read_published(spark, scratch_dir, t)) for t in marts.MART_TABLES}
    assert before == after


@pytest.mark.parametrize("table", ["accounts_friendrequest", "accounts_paymenthistory", "accounts_user",
                                   "accounts_attendance"])
def test_cleaning_is_idempotent(spark, table):
    raw = read_raw(spark, data_dir("odd"), table)
    once = clean_source(raw, table)
    if table == "accounts_attendance":
        again = once.select("user_id", F.col("created_at").cast("date").cast("string").alias("d")).select(
            F.monotonically_increasing_id().alias("id"), "user_id",
            F.concat(F.lit("['"), "d", F.lit("']")).alias("attendance_date_list"))
    else:
        back = {"accounts_friendrequest": {"user_id": "send_user_id"},
                "accounts_user": {"user_id": "id"}}.get(table)
        again = once.withColumnsRenamed(back) if back else once
        if "id" not in again.columns:
            again = again.withColumn("id", F.monotonically_increasing_id())
    twice = clean_source(again, table)
    cols = sorted(once.columns)
    assert _rows(twice.select(*cols)) == _rows(once.select(*cols))


def test_ingest_accounts_for_every_row(spark, scratch_dir):
    got = ingest.ingest_raw_dump(spark, data_dir("odd"), scratch_dir).collect()
    for r in got:
        assert r["rows_written"] + r["rows_quarantined"] == r["rows_read"]
    typed = read_published(spark, scratch_dir, "accounts_attendance")
    assert dict(typed.dtypes)["attendance_date_list"] == "array<date>"


def test_ingest_quarantines_bad_lists(spark, scratch_dir):
    # Made-up list cells: two malformed, one with an impossible date.
    rows = [(1, 10, "['2023-05-01', None]"), (2, 11, "[2023-05-01]"), (3, 12, "['2023-02-30']"),
            (4, 13, "[]"), (5, 14, "['2023-05-01'")]
    src = os.path.join(scratch_dir, "dump")
    spark.createDataFrame(rows, "id long, user_id long, attendance_date_list string").write.parquet(
        os.path.join(src, "accounts_attendance.parquet"))
    from pollpulse.sources import ingest as I
    flagged = I.flag_rows(read_raw(spark, src, "accounts_attendance"), "accounts_attendance")
    bad = {r["id"] for r in flagged.filter(F.col("_reason").isNotNull()).collect()}
    assert bad == {2, 3, 5}


def _split_into_files(spark, src, dst, table, parts):
    """Copy one table into ``parts`` files by id range (arrival order) under ``dst``."""
    t = pq.read_table(os.path.join(src, f"{table}.parquet"))
    ids = sorted(t.column("id").to_pylist())
    folder = os.path.join(dst, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    cuts = [ids[int(len(ids) * i / parts)] for i in range(parts)] + [ids[-1] + 1]
    import pyarrow.compute as pc
    files = []
    for i in range(parts):
        mask = pc.and_(pc.greater_equal(t.column("id"), cuts[i]), pc.less(t.column("id"), cuts[i + 1]))
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        files.append((path, t.filter(mask)))
    return files


def test_streaming_sales_survive_restarts(spark, scratch_dir):
    src = data_dir("sf0.001")
    landing = os.path.join(scratch_dir, "landing")
    files = _split_into_files(spark, src, landing, "accounts_paymenthistory", 4)
    out = os.path.join(scratch_dir, "out")
    for path, table in files[:2]:
        pq.write_table(table, path)
    streams.streaming_heart_sales(spark, landing, out, max_files_per_trigger=1)
    for path, table in files[2:]:
        pq.write_table(table, path)
    streams.streaming_heart_sales(spark, landing, out, max_files_per_trigger=1)
    again = streams.streaming_heart_sales(spark, landing, out, max_files_per_trigger=1)
    want = A.daily_heart_metrics(read_raw(spark, src, "accounts_paymenthistory"))
    assert _rows(again) == _rows(want)


def test_streaming_cohorts_with_late_rows(spark, scratch_dir):
    src = data_dir("sf0.001")
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "out")
    staged = {t: _split_into_files(spark, src, landing, t, 2) for t in MART_SOURCES}
    for files in staged.values():
        pq.write_table(files[0][1], files[0][0])
    streams.streaming_cohort_counts(spark, landing, out)
    for files in staged.values():
        pq.write_table(files[1][1], files[1][0])
    got = streams.streaming_cohort_counts(spark, landing, out)
    want = _rows(marts.cohort_counts(spark, src))
    assert _rows(got) == want
    # a batch delivered again, as after a stop between its two publications, changes nothing
    moves = spark.createDataFrame([("2023-05", 0, 5)], "cohort_month string, days_since_first_act int, change bigint")
    last = read_published(spark, out, "cohort_totals").agg(F.max("batch")).first()[0]
    streams._merge_cohorts(spark, moves, last, out)
    assert _rows(read_published(spark, out, "cohort_counts")) == want


def test_incremental_merge_in_steps_equals_full_refresh(spark, scratch_dir):
    src = data_dir("sf0.001")
    max_id = read_raw(spark, src, "accounts_userquestionrecord").agg(F.max("id")).first()[0]
    incremental.incremental_mart_merge(spark, src, scratch_dir, upto_id=max_id // 3)
    incremental.incremental_mart_merge(spark, src, scratch_dir, upto_id=2 * max_id // 3)
    got = incremental.incremental_mart_merge(spark, src, scratch_dir)
    assert _rows(got) == _rows(marts.active_users(spark, src))
    rerun = incremental.incremental_mart_merge(spark, src, scratch_dir)
    assert _rows(rerun) == _rows(got)


def test_incremental_features_in_steps_equal_full_table(spark, scratch_dir):
    src = data_dir("sf0.001")
    max_id = max(read_raw(spark, src, t).agg(F.max("id")).first()[0] for t in SEGMENTATION_SOURCES)
    incremental.incremental_feature_upsert(spark, src, scratch_dir, upto_id=max_id // 2)
    got = incremental.incremental_feature_upsert(spark, src, scratch_dir)
    assert _rows(got) == _rows(features.compute_ptf_features(spark, src))


def test_approximate_active_users_within_five_percent(spark):
    src = data_dir("sf0.01")
    exact = {(r["grain"], r["period_start"]): r["active_users"] for r in marts.active_users(spark, src).collect()}
    approx = {(r["grain"], r["period_start"]): r["active_users_est"]
              for r in marts.approx_active_users(spark, src).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_streaming_active_users_in_two_phases(spark, scratch_dir):
    src = data_dir("sf0.001")
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "out")
    staged = {t: _split_into_files(spark, src, landing, t, 3) for t in MART_SOURCES}
    for files in staged.values():
        for path, table in files[:2]:
            pq.write_table(table, path)
    streams.streaming_active_users(spark, landing, out, max_files_per_trigger=1)
    for files in staged.values():
        pq.write_table(files[2][1], files[2][0])
    got = streams.streaming_active_users(spark, landing, out, max_files_per_trigger=1)
    assert _rows(got) == _rows(marts.active_users(spark, src))
    again = streams.streaming_active_users(spark, landing, out)
    assert _rows(again) == _rows(got)


def test_incremental_features_rerun_is_idempotent(spark, scratch_dir):
    src = data_dir("sf0.001")
    first = _rows(incremental.incremental_feature_upsert(spark, src, scratch_dir))
    second = _rows(incremental.incremental_feature_upsert(spark, src, scratch_dir))
    assert first == second


def test_feature_upsert_without_new_rows(spark, scratch_dir):
    src = data_dir("sf0.001")
    assert incremental.incremental_feature_upsert(spark, src, scratch_dir, upto_id=-1).count() == 0
    got = incremental.incremental_feature_upsert(spark, src, scratch_dir)
    assert _rows(got) == _rows(features.ptf_features(spark, src))
