"""Jobs around the published marts: the monthly report and the refresh from CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollpulse.functions.scalars import month_label, month_start
from pollpulse.operators.activity import HEART_PRODUCTS
from pollpulse.plans.marts import MART_TABLES, publish_marts, refresh_all_marts
from pollpulse.plans.marts import ACTIVE_USERS_SQL, HEART_SALES_SQL, RETENTION_CHART_SQL
from pollpulse.session import default_output_root
from pollpulse.sources.raw import MART_SOURCES, read_csv_table
from pollpulse.sources.sinks import name_published, read_mart_csv, write_mart_csv

DATABASE = "pollpulse"


def kpi_report(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """One row per month: use, new users, retention and heart sales, from the named marts alone."""
    daily = spark.table(f"{database}.dau").groupBy(month_start("date").alias("month")).agg(
        F.avg("DAU").alias("avg_daily_users"))
    sales = spark.table(f"{database}.daily_heart_metrics").groupBy(month_start("date").alias("month")).agg(
        F.sum("daily_revenue").alias("hearts"),
        F.sum(sum((F.col(p.replace(".", "_")) for p in HEART_PRODUCTS), F.lit(0))).alias("purchases"))
    cohorts = spark.table(f"{database}.retention_chart").select(
        F.col("cohort_month"), F.col("volume").alias("new_users"), F.col("30days").alias("retained_30days"))
    months = spark.table(f"{database}.mau").select("month", F.col("MAU").alias("active_users"))
    rows = months.join(daily, "month", "left").join(sales, "month", "left").join(
        cohorts, month_label("month") == F.col("cohort_month"), "left").fillna(0, ["new_users", "hearts", "purchases"])
    return rows.select(
        "month", "active_users", "avg_daily_users",
        (F.col("avg_daily_users") / F.col("active_users")).alias("stickiness"),
        "new_users", "retained_30days", "hearts", "purchases",
        (F.col("hearts") / F.col("active_users")).alias("hearts_per_user"))


def monthly_kpi_report(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                       database: str = DATABASE) -> DataFrame:
    """Refresh the marts, publish them as tables of ``database``, and report on each month."""
    root = out_dir or default_output_root(spark, source_dir, "marts")
    refresh_all_marts(spark, source_dir, root)
    for name in MART_TABLES:
        name_published(spark, root, name, database)
    return kpi_report(spark, database)


def marts_from_csv(spark: SparkSession, export_dir: str, out_dir: str) -> DataFrame:
    """Compute the five marts from CSV exports, write them as CSV and return what the files hold.

    ``export_dir`` holds one headered CSV file or folder per raw table. The result is long:
    ``mart, period, metric, value``, with the period as written in the mart.
    """
    tables = {t: read_csv_table(spark, f"{export_dir.rstrip('/')}/{t}.csv", t) for t in MART_SOURCES}
    publish_marts(tables, out_dir, publish=write_mart_csv)
    out = None
    for name in MART_TABLES:
        mart = read_mart_csv(spark, out_dir, name)
        period, *metrics = mart.columns
        rows = mart.select(F.lit(name).alias("mart"), F.col(period).alias("period"), F.inline(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])))
        out = rows if out is None else out.unionByName(rows)
    return out


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables registered as views under their names).

_MART_CTES = f"""
WITH au AS ({ACTIVE_USERS_SQL}), hs AS ({HEART_SALES_SQL}), rc AS ({RETENTION_CHART_SQL})
"""

MONTHLY_KPI_REPORT_SQL = _MART_CTES + """,
d AS (SELECT date_trunc('month', period_start) AS month, avg(active_users) AS avg_daily_users
      FROM au WHERE grain = 'day' GROUP BY 1),
s AS (SELECT date_trunc('month', date) AS month, sum(daily_revenue) AS hearts,
             sum(heart_777 + heart_200 + heart_4000 + heart_1000) AS purchases FROM hs GROUP BY 1)
SELECT au.period_start AS month, active_users, avg_daily_users, avg_daily_users / active_users AS stickiness,
       coalesce(rc.volume, 0)::BIGINT AS new_users, rc."30days" AS retained_30days,
       coalesce(hearts, 0)::BIGINT AS hearts, coalesce(purchases, 0)::BIGINT AS purchases,
       coalesce(hearts, 0) / active_users AS hearts_per_user
FROM au LEFT JOIN d ON d.month = au.period_start LEFT JOIN s ON s.month = au.period_start
LEFT JOIN rc ON rc.cohort_month = strftime(au.period_start, '%Y-%m')
WHERE grain = 'month'
"""

MARTS_FROM_CSV_SQL = _MART_CTES + """
SELECT CASE grain WHEN 'day' THEN 'dau' WHEN 'week' THEN 'wau' ELSE 'mau' END AS mart,
       strftime(period_start, '%Y-%m-%d') AS period,
       CASE grain WHEN 'day' THEN 'DAU' WHEN 'week' THEN 'WAU' ELSE 'MAU' END AS metric, active_users::DOUBLE AS value
FROM au
UNION ALL
""" + "\nUNION ALL\n".join(
    [f"SELECT 'daily_heart_metrics', strftime(date, '%Y-%m-%d'), '{m}', {m}::DOUBLE FROM hs"
     for m in ("daily_revenue", "heart_777", "heart_200", "heart_4000", "heart_1000")]
    + [f"""SELECT 'retention_chart', cohort_month, '{m}', "{m}"::DOUBLE FROM rc"""
       for m in ("volume", "3days", "7days", "14days", "30days", "90days", "180days")])
