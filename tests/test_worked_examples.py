"""Small hand-built inputs whose results follow from the definitions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pollpulse.operators import activity as A
from pollpulse.operators import features as FE


def _log(spark):
    # Activity of four made-up users in 2023 (user 4 starts before the May cutoff).
    rows = [
        (1, "2023-05-01 09:00:00"), (1, "2023-05-01 21:00:00"), (1, "2023-05-02 00:00:00"),
        (1, "2023-05-04 00:00:00"), (1, "2023-05-08 00:00:00"),
        (2, "2023-05-07 23:59:59"), (2, "2023-05-15 00:00:00"), (2, "2023-11-03 00:00:00"),
        (3, "2023-05-31 00:00:00"), (3, "2023-11-28 00:00:00"),
        (4, "2023-04-30 00:00:00"), (4, "2023-05-01 00:00:00"),
    ]
    return spark.createDataFrame(rows, "user_id long, t string").select(
        "user_id", F.col("t").cast("timestamp_ntz").alias("created_at"))


def test_active_users_per_grain(spark):
    active = {(r["grain"], str(r["period_start"])): r["active_users"]
              for r in A.active_users(A.to_user_days(_log(spark))).collect()}
    assert active[("day", "2023-05-01")] == 2
    assert sum(v for (g, _), v in active.items() if g == "day") == 11
    assert active[("week", "2023-05-01")] == 3
    for week in ("2023-04-24", "2023-05-08", "2023-05-15", "2023-05-29", "2023-10-30", "2023-11-27"):
        assert active[("week", week)] == 1
    assert active[("month", "2023-04-01")] == 1
    assert active[("month", "2023-05-01")] == 4
    assert active[("month", "2023-11-01")] == 2


def test_retention_chart(spark):
    chart = {r["cohort_month"]: r.asDict() for r in
             A.retention_chart(A.cohort_counts(A.to_user_days(_log(spark)))).collect()}
    april, may = chart["2023-04"], chart["2023-05"]
    assert april["volume"] == 1 and april["3days"] == 100.0 and april["7days"] is None
    assert may["volume"] == 3
    assert (may["3days"], may["7days"], may["14days"], may["30days"], may["90days"], may["180days"]) == (
        33.33, 33.33, 33.33, None, None, 33.33)


def test_usage_days_after_cutoff(spark):
    log = _log(spark).withColumn("source", F.lit("x"))
    empty_pay = spark.createDataFrame([], "id long, user_id long, productId string, created_at timestamp_ntz")
    empty_req = spark.createDataFrame([], "id long, send_user_id long, created_at timestamp_ntz")
    got = {r["user_id"]: r["total_using_days"] for r in FE.ptf_features(log, empty_pay, empty_req).collect()}
    assert got == {1: 4, 2: 3, 3: 2}


def _payments(spark):
    # Made-up purchases: a re-sent row (ids 1, 2) and one off-list product.
    rows = [
        (1, 1, "heart.777", "2023-05-01 10:00:00"), (2, 1, "heart.777", "2023-05-01 10:00:00"),
        (3, 2, "heart.200", "2023-05-01 11:00:00"), (4, 2, "heart.4000", "2023-05-02 09:00:00"),
        (5, 3, "heart.1000", "2023-05-02 10:00:00"), (6, 3, "heart.50", "2023-05-02 11:00:00"),
    ]
    return spark.createDataFrame(rows, "id long, user_id long, productId string, t string").select(
        "id", "user_id", "productId", F.col("t").cast("timestamp_ntz").alias("created_at"))


def test_daily_heart_metrics_keeps_resent_rows(spark):
    got = {str(r["date"]): tuple(r)[1:] for r in A.daily_heart_metrics(_payments(spark)).collect()}
    assert got == {"2023-05-01": (1754, 2, 1, 0, 0), "2023-05-02": (5000, 0, 0, 1, 1)}


def test_purchase_totals_dedupe_and_count_any_product(spark):
    got = {r["user_id"]: (r["point_sum"], r["purchase_count"])
           for r in FE.purchase_totals(_payments(spark)).collect()}
    assert got == {1: (777, 1), 2: (4200, 2), 3: (1050, 2)}


def test_product_case_and_spaces_collapse_for_totals(spark):
    # Made-up dirty product ids that share the number 777 at one instant.
    rows = [(1, 9, "heart.777", dt.datetime(2023, 6, 1)), (2, 9, "HEART.777", dt.datetime(2023, 6, 1))]
    df = spark.createDataFrame(rows, "id long, user_id long, productId string, created_at timestamp_ntz")
    assert FE.purchase_totals(df).collect()[0]["purchase_count"] == 1
    assert A.daily_heart_metrics(df).collect()[0]["heart_777"] == 1
