"""Long lists, collinear columns, values on bin edges, tied grades, and streams that are fed twice."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pandas as pd
import pytest

from pollpulse.functions.scalars import is_valid_list
from pollpulse.operators.profiling import histogram, vif
from pollpulse.plans.segmentation import grade_by_quantiles
from pollpulse.streaming import activity


def test_long_lists_are_checked_element_by_element(spark):
    long = "[" + ", ".join(map(str, range(100_000))) + "]"
    rows = [(long, True), (long[:-1] + ", x]", False), ("[]", True), ("[ ]", True), ("[1, None]", True), ("[1,]", False),
            ("1, 2", False), ("[1 2]", False), ("[", False), ("", False), (None, True)]
    got = spark.createDataFrame(rows, "text string, want boolean").select("want", is_valid_list("text", "int").alias("got")).collect()
    assert [r["got"] for r in got] == [r["want"] for r in got]
    dates = [("['2023-05-01', None]", True), ("['2023-02-30']", False), ("[2023-05-01]", False), ("[]", True)]
    got = spark.createDataFrame(dates, "text string, want boolean").select("want", is_valid_list("text", "date").alias("got")).collect()
    assert [r["got"] for r in got] == [r["want"] for r in got]


def test_vif_of_a_collinear_pair_leaves_the_others(spark):
    rows = [(float(i), 2.0 * i, float(i * i % 17), float(i * 7 % 11), 5.0) for i in range(60)]
    got = dict(vif(spark.createDataFrame(rows, "a double, b double, c double, d double, e double"), list("abcde")))
    assert got["a"] is None and got["b"] is None and got["e"] is None
    assert 1 <= got["c"] < 2 and 1 <= got["d"] < 2


def test_values_on_a_bin_edge_go_up(spark):
    rows = histogram(spark.createDataFrame([(float(v),) for v in (0, 23, 46)], "x double"), ["x"], 30).filter("n > 0").collect()
    assert sorted(r["bin"] for r in rows) == [1, 16, 30]


def test_tied_scores_share_a_grade(spark):
    scores = spark.createDataFrame([(float(s),) for s in (0, 0, 0, 1, 2, 3, 4)], "s double")
    assert [r["grade"] for r in grade_by_quantiles(scores, "s").orderBy("s").collect()] == [6, 6, 6, 4, 3, 2, 1]


def purchases(spark, folder, rows):
    """Made-up purchases as a new file of the payment table."""
    schema = "id bigint, user_id bigint, productId string, phone_type string, created_at timestamp_ntz"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/accounts_paymenthistory.parquet")


def test_sales_count_each_purchase_once(spark, scratch_dir):
    source, out, day = f"{scratch_dir}/in", f"{scratch_dir}/out", dt.datetime(2023, 6, 1, 9)
    purchases(spark, source, [(1, 5, "heart.50", "ios", day)])  # no listed product yet
    assert activity.streaming_heart_sales(spark, source, out).count() == 0
    rows = [(2, 5, "heart.777", "ios", day), (3, 6, "heart.200", None, day)]
    for _ in range(2):  # the same purchases arrive again in a new file
        purchases(spark, source, rows)
        assert [r["daily_revenue"] for r in activity.streaming_heart_sales(spark, source, out).collect()] == [977]


def test_cohorts_survive_a_stop_before_the_last_table(spark, scratch_dir, monkeypatch):
    cells = [activity.cohort_cells([(day - dt.date(1970, 1, 1)).days for day in days]) for days in (
        [dt.date(2023, 6, 3)], [dt.date(2023, 6, 4)], [dt.date(2023, 5, 2), dt.date(2023, 6, 3)])]
    moves = "cohort_month string, days_since_first_act int, change bigint"
    first = spark.createDataFrame([(*cell, 1) for user in cells[:2] for cell in user], moves)
    late = spark.createDataFrame([(*cell, 1) for cell in cells[2] - cells[0]] + [(*cell, -1) for cell in cells[0] - cells[2]], moves)
    activity._merge_cohorts(spark, first, 0, scratch_dir)
    publish = activity.publish_table

    def stop(df, root, name):
        if name == "retention_chart":
            raise RuntimeError("stopped")
        return publish(df, root, name)

    monkeypatch.setattr(activity, "publish_table", stop)
    with pytest.raises(RuntimeError):
        activity._merge_cohorts(spark, late, 1, scratch_dir)
    monkeypatch.setattr(activity, "publish_table", publish)
    activity._merge_cohorts(spark, late, 1, scratch_dir)
    counts = activity.read_published(spark, scratch_dir, "cohort_counts").filter("days_since_first_act = 0").collect()
    assert sorted((r["cohort_month"][-2:], r["n_customers"]) for r in counts) == [("05", 1), ("06", 1)]


class _Entry:
    """State of one key between two calls."""
    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_users_that_share_a_state_entry_keep_their_own_cohorts():
    entry, total = _Entry(), Counter()
    for rows in ([(1, 19500), (2, 19500), (2, 19502), (1, 19500)], [(2, 19440), (3, 19500)], [(2, 19440)]):
        for moves in activity._move_users((0,), iter([pd.DataFrame(rows, columns=["user_id", "day"])]), entry):
            for month, bucket, change in moves.itertuples(index=False):
                total[month, bucket] += change
    expected = Counter(cell for days in ([19500], [19440, 19500, 19502], [19500]) for cell in activity.cohort_cells(days))
    assert +total == expected
