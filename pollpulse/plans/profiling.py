"""Data-quality jobs over the raw dump and distribution profiles of the behaviour features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollpulse.operators import profiling as P
from pollpulse.operators.features import BEHAVIOUR_COLUMNS, select_matching
from pollpulse.plans.features import BEHAVIOUR_CTES, compute_behaviour_features
from pollpulse.sources.raw import RAW_TABLES, read_raw


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw table and column: rows, nulls and Spark type, as stored."""
    return _union([P.null_profile(spark.read.parquet(f"{source_dir}/{t}.parquet"), t)
                   for t in RAW_TABLES])


def duplicate_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw table: rows repeating an earlier row, with and without the id column."""
    return _union([P.duplicate_count(spark.read.parquet(f"{source_dir}/{t}.parquet"), t)
                   for t in RAW_TABLES])


def product_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency of every product id exactly as stored, most frequent first."""
    return P.value_counts(read_raw(spark, source_dir, "accounts_paymenthistory"), "productId")


def describe_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary statistics of each behaviour feature with exact quartiles."""
    features = select_matching(compute_behaviour_features(spark, source_dir), numeric=True, exclude=["user_id"])
    return P.describe(features, features.columns)


def feature_skewness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population and bias-corrected skewness of each behaviour feature."""
    features = select_matching(compute_behaviour_features(spark, source_dir), numeric=True, exclude=["user_id"])
    return P.skewness(features, features.columns)


def feature_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of behaviour features."""
    return P.correlation_long(compute_behaviour_features(spark, source_dir), BEHAVIOUR_COLUMNS)


def feature_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Thirty equal-width bins of each behaviour feature."""
    return P.histogram(compute_behaviour_features(spark, source_dir), BEHAVIOUR_COLUMNS, 30)


def box_plot_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot numbers of each behaviour feature."""
    return P.box_stats(compute_behaviour_features(spark, source_dir), BEHAVIOUR_COLUMNS)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables registered as views under their names).

RAW_COLUMNS = {
    "accounts_user": ["id", "gender", "grade", "created_at", "friend_id_list", "block_user_id_list",
                      "report_count", "pending_chat", "pending_votes", "point"],
    "accounts_attendance": ["id", "user_id", "attendance_date_list"],
    "accounts_blockrecord": ["id", "user_id", "block_user_id", "reason", "created_at"],
    "accounts_friendrequest": ["id", "send_user_id", "receive_user_id", "status", "created_at",
                               "updated_at"],
    "accounts_paymenthistory": ["id", "user_id", "productId", "phone_type", "created_at"],
    "accounts_pointhistory": ["id", "user_id", "delta_point", "created_at"],
    "accounts_timelinereport": ["id", "user_id", "reported_user_id", "reason", "created_at"],
    "accounts_userquestionrecord": ["id", "user_id", "question_id", "chosen_user_id", "opened_times",
                                    "has_read", "created_at"],
    "polls_questionreport": ["id", "user_id", "question_id", "reason", "created_at"],
    "polls_questionset": ["id", "user_id", "question_piece_id_list", "status", "created_at"],
    "polls_usercandidate": ["id", "question_piece_id", "user_id", "created_at"],
}

RAW_TYPES = {
    "id": "bigint", "user_id": "bigint", "gender": "string", "grade": "bigint",
    "created_at": "timestamp_ntz", "friend_id_list": "string", "block_user_id_list": "string",
    "report_count": "bigint", "pending_chat": "bigint", "pending_votes": "bigint", "point": "bigint",
    "attendance_date_list": "string", "block_user_id": "bigint", "reason": "string",
    "send_user_id": "bigint", "receive_user_id": "bigint", "status": "string",
    "updated_at": "timestamp_ntz", "productId": "string", "phone_type": "string",
    "delta_point": "bigint", "reported_user_id": "bigint", "question_id": "bigint",
    "chosen_user_id": "bigint", "opened_times": "bigint", "has_read": "boolean",
    "question_piece_id_list": "string", "question_piece_id": "bigint",
}

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{RAW_TYPES[c]}' AS data_type, "
    f"count(*)::BIGINT AS n_rows, count_if(\"{c}\" IS NULL)::BIGINT AS n_nulls FROM {t}"
    for t, cols in RAW_COLUMNS.items() for c in cols
)

DUPLICATE_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS n_rows, "
    f"((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT AS dup_rows, "
    f"((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (id) FROM {t})))::BIGINT "
    f"AS dup_rows_ignoring_id"
    for t in RAW_COLUMNS
)

PRODUCT_VALUE_COUNTS_SQL = """
SELECT productId, count(*)::BIGINT AS n FROM accounts_paymenthistory GROUP BY productId
"""

_B = BEHAVIOUR_COLUMNS

DESCRIBE_FEATURES_SQL = "WITH" + BEHAVIOUR_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, count({c})::BIGINT AS count, avg({c}) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, min({c})::DOUBLE AS min, "
    f"quantile_cont({c}, 0.25)::DOUBLE AS q25, quantile_cont({c}, 0.5)::DOUBLE AS q50, "
    f"quantile_cont({c}, 0.75)::DOUBLE AS q75, max({c})::DOUBLE AS max FROM bf"
    for c in _B
)

FEATURE_SKEWNESS_SQL = "WITH" + BEHAVIOUR_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, "
    f"CASE WHEN var_pop({c}) > 0 THEN avg(power({c} - m, 3)) / power(var_pop({c}), 1.5) END AS skew_pop, "
    f"CASE WHEN var_pop({c}) > 0 AND count(*) >= 3 THEN avg(power({c} - m, 3)) / power(var_pop({c}), 1.5) "
    f"* sqrt(count(*) * (count(*) - 1.0)) / (count(*) - 2.0) END AS skew_adj "
    f"FROM bf, (SELECT avg({c}) AS m FROM bf)"
    for c in _B
)

FEATURE_CORRELATION_SQL = "WITH" + BEHAVIOUR_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
    f"CASE WHEN var_pop({a}) > 0 AND var_pop({b}) > 0 THEN "
    + ("1.0" if a == b else f"corr({a}, {b})") + " END::DOUBLE AS corr FROM bf"
    for a in _B for b in _B
)

FEATURE_HISTOGRAM_SQL = "WITH" + BEHAVIOUR_CTES + ",\n" + "long AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {c}::DOUBLE AS value FROM bf" for c in _B
) + """
),
rng AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM long GROUP BY feature),
binned AS (
  SELECT l.feature,
         CASE WHEN r.hi = r.lo THEN 1
              ELSE least(floor((l.value - r.lo) / ((r.hi - r.lo) / 30)) + 1, 30) END::INTEGER AS bin
  FROM long l JOIN rng r USING (feature)
),
cnt AS (SELECT feature, bin, count(*) AS n FROM binned GROUP BY ALL),
grid AS (SELECT feature, lo, hi, unnest(range(1, 31))::INTEGER AS bin FROM rng)
SELECT g.feature, g.bin, g.lo + (g.bin - 1) * ((g.hi - g.lo) / 30) AS lower,
       g.lo + g.bin * ((g.hi - g.lo) / 30) AS upper, coalesce(c.n, 0)::BIGINT AS n
FROM grid g LEFT JOIN cnt c USING (feature, bin)
"""

BOX_PLOT_STATS_SQL = "WITH" + BEHAVIOUR_CTES + ",\n" + "long AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {c}::DOUBLE AS value FROM bf" for c in _B
) + """
),
q AS (
  SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3 FROM long GROUP BY feature
),
w AS (
  SELECT q.feature, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
         min(CASE WHEN value >= q1 - 1.5 * (q3 - q1) THEN value END) AS lower_whisker,
         max(CASE WHEN value <= q3 + 1.5 * (q3 - q1) THEN value END) AS upper_whisker
  FROM long JOIN q USING (feature) GROUP BY q.feature
)
SELECT w.feature, w.q1, w.median, w.q3, w.lower_whisker, w.upper_whisker,
       count_if(l.value < w.lower_whisker OR l.value > w.upper_whisker)::BIGINT AS n_outliers
FROM w JOIN long l USING (feature)
GROUP BY ALL
"""
