"""Building blocks: list parsing, periods, buckets, shares, histograms, densities and CSV I/O."""

from __future__ import annotations

import math
import numpy as np
import pytest
from pyspark.sql import functions as F

from pollpulse.functions import scalars as S
from pollpulse.operators import activity as A
from pollpulse.operators import cleaning as CL
from pollpulse.operators import features as FE
from pollpulse.operators import profiling as P
from pollpulse.sources.raw import read_csv_table
from pollpulse.sources.sinks import write_mart_csv


def test_list_parsing_and_lengths(spark):
    rows = [("[1, 2, 2]",), ("[]",), (None,), ("['2023-05-01', None]",)]
    df = spark.createDataFrame(rows, "t string")
    got = df.select(S.parse_list("t").alias("a"), S.list_length(S.parse_list("t")).alias("n")).collect()
    assert got[0]["a"] == [1, 2, 2] and got[0]["n"] == 3
    assert got[1]["a"] == [] and got[1]["n"] == 0
    assert got[2]["a"] is None and got[2]["n"] == 0
    dates = df.select(S.parse_list("t", "date").alias("d")).collect()[3]["d"]
    assert str(dates[0]) == "2023-05-01" and dates[1] is None


def test_periods_and_buckets(spark):
    df = spark.createDataFrame([("2023-05-07",), ("2023-05-08",)], "d string").select(
        F.col("d").cast("date").alias("d"))
    got = df.select(S.week_start("d").cast("string"), S.month_label("d")).collect()
    assert [tuple(r) for r in got] == [("2023-05-01", "2023-05"), ("2023-05-08", "2023-05")]
    offs = spark.createDataFrame([(d,) for d in (0, 1, 3, 4, 7, 8, 14, 15, 30, 31, 90, 91, 180, 181)], "o int")
    buckets = [r[0] for r in offs.select(S.ceil_bucket("o")).collect()]
    assert buckets == [0, 3, 3, 7, 7, 14, 14, 30, 30, 90, 90, 180, 180, None]


def test_product_numbers(spark):
    df = spark.createDataFrame([("heart.2000.promo",), ("HEART.777",), ("gift",), (None,)], "p string")
    assert [r[0] for r in df.select(S.extract_int("p")).collect()] == [2000, 777, None, None]


def test_predicate_share(spark):
    df = spark.range(10)
    got = {r["predicate"]: (r["n_true"], r["pct"]) for r in
           P.predicate_share(df, {"even": F.col("id") % 2 == 0, "big": F.col("id") > 7}).collect()}
    assert got == {"even": (5, 50.0), "big": (2, 20.0)}


def test_grouped_histogram_shares_edges(spark):
    df = spark.createDataFrame([(0, 0.0), (0, 10.0), (1, 5.0), (1, 5.0)], "g int, x double")
    got = P.grouped_histogram(df, "x", "g", bins=2).collect()
    cells = {(r["g"], r["bin"]): r["n"] for r in got}
    assert cells == {(0, 1): 1, (0, 2): 1, (1, 1): 0, (1, 2): 2}


def test_density_matches_direct_sum(spark):
    rng = np.random.default_rng(9)
    values = np.round(rng.normal(size=300), 2)
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = P.density_curve(df, "x", points=20).orderBy("point").collect()
    n, s = len(values), values.std(ddof=1)
    h = s * n ** -0.2
    for r in got[::5]:
        want = np.exp(-0.5 * ((r["x"] - values) / h) ** 2).sum() / (n * h * math.sqrt(2 * math.pi))
        assert r["density"] == pytest.approx(want, rel=1e-9)


def test_csv_round_trip_with_list_cells(spark, scratch_dir):
    # Made-up user rows, one with a quoted list cell containing commas.
    rows = [(1, "F", 2, "2023-05-01 10:00:00", "[1, 2]", "[]", 0, -1, 3, 10)]
    df = spark.createDataFrame(rows, "id long, gender string, grade long, created_at string, "
                               "friend_id_list string, block_user_id_list string, report_count long, "
                               "pending_chat long, pending_votes long, point long")
    path = write_mart_csv(df, scratch_dir, "users_csv")
    back = read_csv_table(spark, path, "accounts_user").first()
    assert back["friend_id_list"] == "[1, 2]" and back["pending_chat"] == -1
    assert str(back["created_at"]) == "2023-05-01 10:00:00"


def test_sort_and_head(spark):
    df = spark.createDataFrame([(3,), (None,), (1,), (2,)], "x int")
    assert [r[0] for r in CL.sort_rows(df, ["x"]).collect()] == [1, 2, 3, None]
    assert [r[0] for r in CL.head_tail(df, ["x"], n=2, tail=True).collect()] == [3, 2]


def test_command_line_lists_jobs():
    from pollpulse.__main__ import jobs
    found = jobs()
    for name in ("refresh_all_marts", "ptf_segmentation", "streaming_heart_sales", "shapiro_wilk_test"):
        assert name in found
    assert "activity_stream" not in found


def test_columns_are_selected_by_type_and_name_part(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0, "x")], "user_id long, votes double, `votes.sqrt` double, gender string")
    assert FE.select_matching(df, numeric=True, exclude=["sqrt"]).columns == ["user_id", "votes"]
    assert FE.select_matching(df, exclude=["votes"]).columns == ["user_id", "gender"]
    assert FE.select_matching(df).collect() == df.collect()


def test_length_of_list_text_equals_that_of_the_list(spark):
    texts = [None, "", "[]", "[ ]", " [] ", "[1]", "[1, 2,3]", "[1, None, x]", "[,]", "[1,]", "1, 2", "[[1], 2]", "['2023-05-01', None]"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for row in df.select("t", S.list_length(S.parse_list("t")), S.list_text_length("t")).collect():
        assert row[1] == row[2], row


def test_activity_log_compares_few_rows_in_a_task(spark, monkeypatch):
    monkeypatch.setattr(A, "ROWS_PER_TASK", 100)
    votes = spark.range(3000, numPartitions=1).selectExpr(
        "id", "id % 500 user_id", "id % 1000 question_id", "timestamp_ntz'2023-05-01 10:00:00' + make_dt_interval(id % 500) created_at")
    log = A.activity_log({"polls_questionreport": votes})
    sizes = [r["count"] for r in log.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 500 and max(sizes) < 100
    assert {r["n_rows"] for r in log.collect()} == {2}
