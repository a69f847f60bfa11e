"""Dashboard mart jobs: activity log, user-days, active users, retention and heart sales.

Each job reads the raw dump under ``source_dir`` and returns a DataFrame; the refresh jobs
also publish their marts under ``out_dir`` (by default a folder of the session's warehouse
keyed by the input), replacing each table whole with an atomic pointer swap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollpulse.operators import activity as A
from pollpulse.session import cut_lineage, default_output_root
from pollpulse.sources.raw import MART_SOURCES, read_raw
from pollpulse.sources.sinks import publish_table, read_published

MART_TABLES = ("dau", "wau", "mau", "daily_heart_metrics", "retention_chart")


def _sources(spark: SparkSession, source_dir: str, names=MART_SOURCES) -> dict[str, DataFrame]:
    return {t: read_raw(spark, source_dir, t) for t in names}


def _out(spark: SparkSession, source_dir: str, out_dir: str | None) -> str:
    return out_dir or default_output_root(spark, source_dir, "marts")


def mart_activity_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """``(user_id, day)`` of every cleaned activity row (not yet distinct).

    De-duplication of the sources is skipped: distinct counts don't need it.
    """
    log = A.stack_activity(_sources(spark, source_dir), dedupe_rows=False)
    return log.select("user_id", F.to_date("created_at").alias("day"))


def mart_user_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct user-days of the nine sources."""
    return mart_activity_days(spark, source_dir).distinct()


def activity_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stack the nine cleaned activity sources: ``source, user_id, created_at, n_rows``."""
    return A.activity_log(_sources(spark, source_dir))


def user_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct ``(user_id, day)`` pairs of the activity log."""
    return mart_user_days(spark, source_dir)


def user_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each active user's first day and 'yyyy-MM' cohort."""
    return A.user_cohorts(mart_user_days(spark, source_dir))


def cohort_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users per cohort month and days-since-first-activity bucket."""
    return A.cohort_counts(mart_user_days(spark, source_dir))


def retention_day_n(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-N retention per monthly cohort: share of users active exactly 1, 7 and 30 days
    after their first day, next to the disjoint-range retention chart."""
    return A.day_n_retention(mart_user_days(spark, source_dir))


def active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct active users per day, week and month in long form (no tables written).

    Activity rows go straight to the per-period distinct (one shuffle with map-side
    de-duplication, then a tiny count), skipping a separate user-day pass.
    """
    return A.active_users(mart_activity_days(spark, source_dir))


def _publish_active(active: DataFrame, root: str, publish: Callable[..., str] = publish_table) -> None:
    for grain, name in (("day", "dau"), ("week", "wau"), ("month", "mau")):
        publish(A.grain_mart(active, grain), root, name)


def _published_active(spark: SparkSession, root: str) -> DataFrame:
    parts = [
        read_published(spark, root, name).select(
            F.lit(grain).alias("grain"),
            F.col(key).alias("period_start"),
            F.col(value).cast("bigint").alias("active_users"),
        )
        for grain, name, key, value in (
            ("day", "dau", "date", "DAU"),
            ("week", "wau", "week", "WAU"),
            ("month", "mau", "month", "MAU"),
        )
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def active_users_refresh(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily job: recompute DAU, WAU and MAU from all history and replace the three marts.

    The active-user counts are computed once, checkpointed (a small table), and each grain
    is published from it. Returns the published marts in long form.
    """
    root = _out(spark, source_dir, out_dir)
    active = cut_lineage(A.active_users(mart_activity_days(spark, source_dir)))
    _publish_active(active, root)
    return _published_active(spark, root)


def heart_sales_refresh(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily job: per-day heart sales of the four products, replacing ``daily_heart_metrics``."""
    root = _out(spark, source_dir, out_dir)
    payments = read_raw(spark, source_dir, "accounts_paymenthistory")
    publish_table(A.daily_heart_metrics(payments), root, "daily_heart_metrics")
    return read_published(spark, root, "daily_heart_metrics")


def heart_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-day heart sales without publishing."""
    return A.daily_heart_metrics(read_raw(spark, source_dir, "accounts_paymenthistory"))


def retention_refresh(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily job: monthly cohorts and their activity shares, replacing ``retention_chart``."""
    root = _out(spark, source_dir, out_dir)
    chart = A.retention_chart(A.cohort_counts(mart_user_days(spark, source_dir)))
    publish_table(chart, root, "retention_chart")
    return read_published(spark, root, "retention_chart")


def publish_marts(tables: dict[str, DataFrame], root: str, publish: Callable[..., str] = publish_table) -> None:
    """Compute the five marts of the nine raw ``tables`` and write each with ``publish``."""
    spark = tables["accounts_user"].sparkSession
    log = A.stack_activity(tables, dedupe_rows=False)
    publish_table(A.to_user_days(log), root, "user_days")
    shared = read_published(spark, root, "user_days")
    _publish_active(cut_lineage(A.active_users(shared)), root, publish)
    publish(A.daily_heart_metrics(tables["accounts_paymenthistory"]), root, "daily_heart_metrics")
    publish(A.retention_chart(A.cohort_counts(shared)), root, "retention_chart")


def refresh_all_marts(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recompute and publish all five marts from the raw tables in one job.

    The cleaned user-day table is built once and written as a table of its own, so the
    active-user and retention marts read it instead of re-cleaning nine sources (and an
    executor lost later does not send the job back to the raw scans). Every mart is
    written as a complete new version before its pointer moves, so a stopped run leaves the
    previous tables intact and a rerun publishes identical ones. Returns ``mart, row_count``.
    """
    root = _out(spark, source_dir, out_dir)
    publish_marts(_sources(spark, source_dir), root)
    counts = [
        read_published(spark, root, name).agg(F.count("*").alias("row_count"))
        .select(F.lit(name).alias("mart"), "row_count")
        for name in MART_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables registered as views under their names).

# The nine sources cleaned as the marts clean them, stacked into one activity log.
ACTIVITY_LOG_CTES = r"""
att AS (
  SELECT user_id,
         CAST(TRY_CAST(trim(replace(replace(e, '''', ''), '"', '')) AS DATE) AS TIMESTAMP) AS created_at
  FROM (SELECT user_id,
               unnest(string_split(regexp_replace(trim(attendance_date_list), '^\[|\]$', '', 'g'), ',')) AS e
        FROM accounts_attendance)
),
fr AS (
  SELECT DISTINCT send_user_id AS user_id, receive_user_id, status, created_at, updated_at
  FROM accounts_friendrequest
),
clean AS (
  SELECT 'accounts_attendance' AS source, user_id, created_at FROM att
  UNION ALL SELECT 'accounts_blockrecord', user_id, created_at FROM accounts_blockrecord
  UNION ALL SELECT 'accounts_friendrequest', user_id, created_at FROM fr
    WHERE user_id IS NOT NULL AND receive_user_id IS NOT NULL AND status IS NOT NULL
      AND created_at IS NOT NULL AND updated_at IS NOT NULL
  UNION ALL SELECT 'accounts_paymenthistory', user_id, created_at
    FROM (SELECT DISTINCT * EXCLUDE (id) FROM accounts_paymenthistory)
  UNION ALL SELECT 'accounts_pointhistory', user_id, created_at
    FROM (SELECT DISTINCT * EXCLUDE (id) FROM accounts_pointhistory)
  UNION ALL SELECT 'accounts_timelinereport', user_id, created_at
    FROM (SELECT DISTINCT * EXCLUDE (id) FROM accounts_timelinereport)
  UNION ALL SELECT 'accounts_user', id, created_at FROM accounts_user WHERE gender IS NOT NULL
  UNION ALL SELECT 'accounts_userquestionrecord', user_id, created_at
    FROM (SELECT DISTINCT * EXCLUDE (id) FROM accounts_userquestionrecord)
  UNION ALL SELECT 'polls_questionreport', user_id, created_at
    FROM (SELECT DISTINCT * EXCLUDE (id) FROM polls_questionreport)
),
log AS (SELECT * FROM clean WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
ud AS (SELECT DISTINCT user_id, CAST(created_at AS DATE) AS day FROM log)
"""

ACTIVITY_LOG_SQL = "WITH" + ACTIVITY_LOG_CTES + """
SELECT source, user_id, created_at, count(*)::BIGINT AS n_rows FROM log GROUP BY ALL
"""

USER_DAYS_SQL = "WITH" + ACTIVITY_LOG_CTES + "SELECT user_id, day FROM ud"

ACTIVE_USERS_SQL = "WITH" + ACTIVITY_LOG_CTES + """
SELECT 'day' AS grain, day AS period_start, count(*)::BIGINT AS active_users FROM ud GROUP BY day
UNION ALL
SELECT 'week', CAST(date_trunc('week', day) AS DATE), count(DISTINCT user_id)::BIGINT FROM ud GROUP BY 2
UNION ALL
SELECT 'month', CAST(date_trunc('month', day) AS DATE), count(DISTINCT user_id)::BIGINT FROM ud GROUP BY 2
"""

_COHORT_CTES = ACTIVITY_LOG_CTES + """,
fd AS (SELECT user_id, min(day) AS first_day FROM ud GROUP BY user_id),
off AS (
  SELECT ud.user_id, strftime(fd.first_day, '%Y-%m') AS cohort_month,
         datediff('day', fd.first_day, ud.day) AS d
  FROM ud JOIN fd USING (user_id)
),
bk AS (
  SELECT DISTINCT cohort_month, user_id,
         CASE WHEN d <= 0 THEN 0 WHEN d <= 3 THEN 3 WHEN d <= 7 THEN 7 WHEN d <= 14 THEN 14
              WHEN d <= 30 THEN 30 WHEN d <= 90 THEN 90 WHEN d <= 180 THEN 180 END AS b
  FROM off
),
cc AS (
  SELECT cohort_month, CAST(b AS INTEGER) AS days_since_first_act, count(*)::BIGINT AS n_customers
  FROM bk WHERE b IS NOT NULL GROUP BY ALL
)
"""

USER_COHORTS_SQL = "WITH" + ACTIVITY_LOG_CTES + """
SELECT user_id, min(day) AS first_day, strftime(min(day), '%Y-%m') AS cohort_month
FROM ud GROUP BY user_id
"""

COHORT_COUNTS_SQL = "WITH" + _COHORT_CTES + "SELECT * FROM cc"

RETENTION_CHART_SQL = "WITH" + _COHORT_CTES + """,
w AS (
  SELECT cohort_month,
         max(CASE WHEN days_since_first_act = 0 THEN n_customers END) AS volume,
         max(CASE WHEN days_since_first_act = 3 THEN n_customers END) AS n3,
         max(CASE WHEN days_since_first_act = 7 THEN n_customers END) AS n7,
         max(CASE WHEN days_since_first_act = 14 THEN n_customers END) AS n14,
         max(CASE WHEN days_since_first_act = 30 THEN n_customers END) AS n30,
         max(CASE WHEN days_since_first_act = 90 THEN n_customers END) AS n90,
         max(CASE WHEN days_since_first_act = 180 THEN n_customers END) AS n180
  FROM cc GROUP BY cohort_month
)
SELECT cohort_month, volume::BIGINT AS volume,
       round_even(100.0 * n3 / volume, 2) AS "3days",
       round_even(100.0 * n7 / volume, 2) AS "7days",
       round_even(100.0 * n14 / volume, 2) AS "14days",
       round_even(100.0 * n30 / volume, 2) AS "30days",
       round_even(100.0 * n90 / volume, 2) AS "90days",
       round_even(100.0 * n180 / volume, 2) AS "180days"
FROM w
"""

RETENTION_DAY_N_SQL = "WITH" + ACTIVITY_LOG_CTES + """,
fd AS (SELECT user_id, min(day) AS first_day FROM ud GROUP BY user_id),
pu AS (
  SELECT strftime(fd.first_day, '%Y-%m') AS cohort_month, ud.user_id,
         max(CASE WHEN datediff('day', fd.first_day, ud.day) = 1 THEN 1 ELSE 0 END) AS d1,
         max(CASE WHEN datediff('day', fd.first_day, ud.day) = 7 THEN 1 ELSE 0 END) AS d7,
         max(CASE WHEN datediff('day', fd.first_day, ud.day) = 30 THEN 1 ELSE 0 END) AS d30,
         (SELECT max(day) FROM ud) - min(fd.first_day) AS age
  FROM ud JOIN fd USING (user_id) GROUP BY cohort_month, ud.user_id
)
SELECT cohort_month, count(*)::BIGINT AS volume,
       round_even(100.0 * sum(d1) FILTER (age >= 1) / count(*) FILTER (age >= 1), 2) AS day1,
       round_even(100.0 * sum(d7) FILTER (age >= 7) / count(*) FILTER (age >= 7), 2) AS day7,
       round_even(100.0 * sum(d30) FILTER (age >= 30) / count(*) FILTER (age >= 30), 2) AS day30
FROM pu GROUP BY cohort_month
"""

HEART_SALES_SQL = r"""
SELECT CAST(created_at AS DATE) AS date,
       sum(CAST(regexp_extract(productId, 'heart\.(\d+)', 1) AS BIGINT))::BIGINT AS daily_revenue,
       count_if(productId = 'heart.777')::BIGINT AS heart_777,
       count_if(productId = 'heart.200')::BIGINT AS heart_200,
       count_if(productId = 'heart.4000')::BIGINT AS heart_4000,
       count_if(productId = 'heart.1000')::BIGINT AS heart_1000
FROM accounts_paymenthistory
WHERE user_id IS NOT NULL AND productId IS NOT NULL AND created_at IS NOT NULL
  AND productId IN ('heart.777', 'heart.200', 'heart.4000', 'heart.1000')
GROUP BY 1
"""

REFRESH_ALL_MARTS_SQL = "WITH" + _COHORT_CTES + r""",
au AS (
  SELECT 'day' AS grain, day AS p FROM ud GROUP BY day
  UNION ALL SELECT 'week', CAST(date_trunc('week', day) AS DATE) FROM ud GROUP BY 2
  UNION ALL SELECT 'month', CAST(date_trunc('month', day) AS DATE) FROM ud GROUP BY 2
),
hs AS (
  SELECT DISTINCT CAST(created_at AS DATE) AS date FROM accounts_paymenthistory
  WHERE user_id IS NOT NULL AND productId IS NOT NULL AND created_at IS NOT NULL
    AND productId IN ('heart.777', 'heart.200', 'heart.4000', 'heart.1000')
)
SELECT 'dau' AS mart, count(*)::BIGINT AS row_count FROM au WHERE grain = 'day'
UNION ALL SELECT 'wau', count(*)::BIGINT FROM au WHERE grain = 'week'
UNION ALL SELECT 'mau', count(*)::BIGINT FROM au WHERE grain = 'month'
UNION ALL SELECT 'daily_heart_metrics', count(*)::BIGINT FROM hs
UNION ALL SELECT 'retention_chart', count(DISTINCT cohort_month)::BIGINT FROM cc
"""


def approx_active_users(spark: SparkSession, source_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct active users per day, week and month (HLL sketches).

    Skips the exact user-day shuffle: every cleaned log row is expanded to its three periods
    and folded into a per-period DataSketches HLL sketch on the map side, so only sketches
    cross the network. Small periods stay in the sketch's exact list mode; large ones have a
    relative standard error of about 1.04 / √(2^lg_k) (0.8% at the default). Sketches of
    days could also be stored and unioned into any longer period.
    """
    log = A.stack_activity(_sources(spark, source_dir), dedupe_rows=False)
    day = F.to_date("created_at")
    periods = F.array(
        F.struct(F.lit("day").alias("grain"), day.alias("period_start")),
        F.struct(F.lit("week").alias("grain"), F.date_trunc("week", day).cast("date").alias("period_start")),
        F.struct(F.lit("month").alias("grain"), F.trunc(day, "month").alias("period_start")),
    )
    return log.select("user_id", F.inline(periods)).groupBy("grain", "period_start").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("active_users_est"))
