"""Per-user feature jobs: the segmentation log studies, the PTF and behaviour feature tables.

Jobs take the raw dump folder; the feature-table jobs also publish their table under
``out_dir`` (default: a folder of the session's warehouse keyed by the input) so that the
segmentation jobs can reuse it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollpulse.operators import features as FE
from pollpulse.operators.quantiles import exact_quantiles_long
from pollpulse.session import default_output_root
from pollpulse.sources.raw import SEGMENTATION_SOURCES, read_raw
from pollpulse.sources.sinks import publish_table, read_published

BEHAVIOUR_SOURCES = (
    "accounts_user",
    "accounts_paymenthistory",
    "accounts_friendrequest",
    "accounts_userquestionrecord",
    "polls_questionset",
)


def segmentation_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return FE.segmentation_log({t: read_raw(spark, source_dir, t) for t in SEGMENTATION_SOURCES})


def early_user_exclusion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users of the segmentation log split by the cutoff: removed flag, rows, first instant."""
    return FE.early_user_split(segmentation_log(spark, source_dir))


def single_event_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many users left exactly one row in the segmentation log, and their share."""
    return FE.single_event_users(segmentation_log(spark, source_dir))


def purchase_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per paying user: hearts bought and number of purchases (any numbered product)."""
    return FE.purchase_totals(read_raw(spark, source_dir, "accounts_paymenthistory"))


def vote_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Votes cast and question pieces joined per user after the per-table cutoff."""
    return FE.vote_totals(read_raw(spark, source_dir, "accounts_userquestionrecord"),
                          read_raw(spark, source_dir, "polls_questionset"))


def compute_ptf_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The PTF feature table, computed (not published)."""
    return FE.ptf_features(
        segmentation_log(spark, source_dir),
        read_raw(spark, source_dir, "accounts_paymenthistory"),
        read_raw(spark, source_dir, "accounts_friendrequest"),
    )


def compute_behaviour_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight-feature behaviour table, computed (not published)."""
    t = {name: read_raw(spark, source_dir, name) for name in BEHAVIOUR_SOURCES}
    return FE.behaviour_features(
        t["accounts_user"], t["accounts_paymenthistory"], t["accounts_friendrequest"],
        t["accounts_userquestionrecord"], t["polls_questionset"],
    )


def ptf_features(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and publish the per-user PTF feature table; returns the published table."""
    root = out_dir or default_output_root(spark, source_dir, "features")
    publish_table(compute_ptf_features(spark, source_dir), root, "ptf_features")
    return read_published(spark, root, "ptf_features")


def behaviour_features(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and publish the eight-feature behaviour table; returns the published table."""
    root = out_dir or default_output_root(spark, source_dir, "features")
    publish_table(compute_behaviour_features(spark, source_dir), root, "behaviour_features")
    return read_published(spark, root, "behaviour_features")


def friend_request_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of sending: requests (re-sent rows kept once), accepted, rejected and still
    pending, and the exact median hours from sending to acceptance.

    The median is computed per month with the distributed exact-quantile plan, so a month
    with a very large number of accepted requests is never gathered into one buffer.
    """
    requests = read_raw(spark, source_dir, "accounts_friendrequest").drop("id").dropDuplicates()
    monthly = requests.withColumn("month", F.trunc(F.to_date("created_at"), "month"))
    counts = monthly.filter(F.col("month").isNotNull()).groupBy("month").agg(
        F.count("*").cast("bigint").alias("requests"),
        F.count_if(F.col("status") == "A").cast("bigint").alias("accepted"),
        F.count_if(F.col("status") == "R").cast("bigint").alias("rejected"),
        F.count_if(F.col("status") == "P").cast("bigint").alias("pending"),
    )
    hours = monthly.filter((F.col("status") == "A") & F.col("updated_at").isNotNull()
                           & F.col("month").isNotNull()).select(
        "month",
        (F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("updated_at")) / 3.6e9).alias("value"))
    medians = exact_quantiles_long(hours, [0.5], keys=["month"]).select(
        "month", F.col("value").alias("median_hours_to_accept"))
    return counts.join(medians, "month", "left")


def question_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per catalogue question: votes (re-sent rows kept once), distinct voters, reports and
    reports per vote, to find questions that drive or hurt engagement.

    Question ids are very skewed; every count is a map-side-combined aggregate and the
    distinct voters come from distinct (question, voter) pairs, so a hot question is never
    gathered into one buffer.
    """
    votes = read_raw(spark, source_dir, "accounts_userquestionrecord").drop("id").dropDuplicates()
    reports = read_raw(spark, source_dir, "polls_questionreport").drop("id").dropDuplicates()
    per_vote = votes.filter(F.col("question_id").isNotNull()).groupBy("question_id").agg(
        F.count("*").alias("votes"))
    voters = votes.filter(F.col("question_id").isNotNull() & F.col("user_id").isNotNull()).select(
        "question_id", "user_id").distinct().groupBy("question_id").agg(F.count("*").alias("voters"))
    per_report = reports.filter(F.col("question_id").isNotNull()).groupBy("question_id").agg(
        F.count("*").alias("reports"))
    merged = FE.merge_user_parts([per_vote, voters, per_report], ["votes", "voters", "reports"],
                                 key="question_id")
    return merged.select(
        "question_id", "votes", "voters", "reports",
        F.when(F.col("votes") > 0, F.col("reports") / F.col("votes")).alias("report_rate"))


def top_voters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten users with the highest vote totals in the behaviour table."""
    return FE.top_by(compute_behaviour_features(spark, source_dir), "total_votes_count", 10)


def zero_share_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of users with a non-zero value of each behaviour feature."""
    return FE.zero_share(compute_behaviour_features(spark, source_dir), FE.BEHAVIOUR_COLUMNS)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables registered as views under their names).

# The eight-source segmentation log, without de-duplication.
SEGMENTATION_LOG_CTES = r"""
nb_att AS (
  SELECT user_id,
         CAST(TRY_CAST(trim(replace(replace(e, '''', ''), '"', '')) AS DATE) AS TIMESTAMP) AS created_at
  FROM (SELECT user_id,
               unnest(string_split(regexp_replace(trim(attendance_date_list), '^\[|\]$', '', 'g'), ',')) AS e
        FROM accounts_attendance)
),
nlog AS (
  SELECT * FROM (
    SELECT 'accounts_attendance' AS source, user_id, created_at FROM nb_att
    UNION ALL SELECT 'accounts_blockrecord', user_id, created_at FROM accounts_blockrecord
    UNION ALL SELECT 'accounts_friendrequest', send_user_id, created_at FROM accounts_friendrequest
    UNION ALL SELECT 'accounts_paymenthistory', user_id, created_at FROM accounts_paymenthistory
    UNION ALL SELECT 'accounts_pointhistory', user_id, created_at FROM accounts_pointhistory
    UNION ALL SELECT 'accounts_timelinereport', user_id, created_at FROM accounts_timelinereport
    UNION ALL SELECT 'accounts_userquestionrecord', user_id, created_at FROM accounts_userquestionrecord
    UNION ALL SELECT 'accounts_user', id, created_at FROM accounts_user WHERE gender IS NOT NULL
  ) WHERE user_id IS NOT NULL AND created_at IS NOT NULL
)
"""

# Payments with the product replaced by its first digit run, then de-duplicated.
PAYMENT_CTES = r"""
pay_num AS (
  SELECT * EXCLUDE (id, productId),
         TRY_CAST(NULLIF(regexp_extract(productId, '(\d+)', 1), '') AS BIGINT) AS productId
  FROM accounts_paymenthistory
),
pay AS (SELECT DISTINCT * FROM pay_num WHERE productId IS NOT NULL),
pt AS (
  SELECT user_id, sum(productId)::BIGINT AS point_sum, count(*)::BIGINT AS purchase_count
  FROM pay WHERE user_id IS NOT NULL GROUP BY user_id
),
req AS (
  SELECT send_user_id AS user_id, count(*)::BIGINT AS request_count
  FROM (SELECT DISTINCT * EXCLUDE (id) FROM accounts_friendrequest)
  WHERE send_user_id IS NOT NULL GROUP BY 1
)
"""

EARLY_USER_EXCLUSION_SQL = "WITH" + SEGMENTATION_LOG_CTES + """
SELECT user_id, min(created_at) < TIMESTAMP '2023-05-01' AS removed,
       count(*)::BIGINT AS n_rows, min(created_at) AS first_at
FROM nlog GROUP BY user_id
"""

SINGLE_EVENT_USERS_SQL = "WITH" + SEGMENTATION_LOG_CTES + """,
pu AS (SELECT user_id, count(*) AS n FROM nlog GROUP BY user_id)
SELECT count_if(n = 1)::BIGINT AS single_users, count(*)::BIGINT AS total_users,
       100.0 * count_if(n = 1) / count(*) AS single_pct
FROM pu
"""

PURCHASE_TOTALS_SQL = "WITH" + PAYMENT_CTES + "SELECT * FROM pt"

PTF_FEATURES_CTES = SEGMENTATION_LOG_CTES + "," + PAYMENT_CTES + """,
pu AS (
  SELECT user_id, min(created_at) AS first_at,
         count(DISTINCT CAST(created_at AS DATE))::BIGINT AS total_using_days
  FROM nlog GROUP BY user_id
),
ptf AS (
  SELECT pu.user_id, pu.total_using_days,
         coalesce(pt.point_sum, 0)::BIGINT AS point_sum,
         coalesce(req.request_count, 0)::BIGINT AS request_count
  FROM pu LEFT JOIN pt USING (user_id) LEFT JOIN req USING (user_id)
  WHERE pu.first_at >= TIMESTAMP '2023-05-01'
)
"""

PTF_FEATURES_SQL = "WITH" + PTF_FEATURES_CTES + "SELECT * FROM ptf"

# Votes and question pieces per user, each table cut at the cutoff on its own.
VOTE_CTES = r"""
uqr AS (
  SELECT * FROM accounts_userquestionrecord t
  WHERE NOT EXISTS (SELECT 1 FROM accounts_userquestionrecord e
                    WHERE e.user_id = t.user_id AND e.created_at < TIMESTAMP '2023-05-01')
),
qs AS (
  SELECT * FROM polls_questionset t
  WHERE NOT EXISTS (SELECT 1 FROM polls_questionset e
                    WHERE e.user_id = t.user_id AND e.created_at < TIMESTAMP '2023-05-01')
),
ct AS (SELECT user_id, count(*)::BIGINT AS create_times FROM uqr GROUP BY user_id),
jt AS (
  SELECT user_id,
         sum(CASE WHEN question_piece_id_list IS NULL THEN 0
                  WHEN trim(regexp_replace(trim(question_piece_id_list), '^\[|\]$', '', 'g')) = '' THEN 0
                  ELSE len(string_split(regexp_replace(trim(question_piece_id_list), '^\[|\]$', '', 'g'), ','))
             END)::BIGINT AS join_times
  FROM qs GROUP BY user_id
),
vt AS (
  SELECT coalesce(ct.user_id, jt.user_id) AS user_id,
         coalesce(create_times, 0)::BIGINT AS create_times,
         coalesce(join_times, 0)::BIGINT AS join_times,
         (coalesce(create_times, 0) + coalesce(join_times, 0))::BIGINT AS total_votes_count,
         coalesce(create_times, 0) + coalesce(join_times, 0) <= 4000 AS within_cap
  FROM ct FULL OUTER JOIN jt ON ct.user_id = jt.user_id
)
"""

VOTE_TOTALS_SQL = "WITH" + VOTE_CTES + "SELECT * FROM vt"


def _list_len_sql(col: str) -> str:
    inner = f"regexp_replace(trim({col}), '^\\[|\\]$', '', 'g')"
    return (f"CASE WHEN {col} IS NULL THEN 0 WHEN trim({inner}) = '' THEN 0 "
            f"ELSE len(string_split({inner}, ',')) END")


BEHAVIOUR_CTES = VOTE_CTES + "," + r"""
bu AS (
  SELECT * FROM accounts_user t
  WHERE gender IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM accounts_user e
    WHERE e.gender IS NOT NULL AND e.id = t.id AND e.created_at < TIMESTAMP '2023-05-01')
),
prof AS (
  SELECT id AS user_id,
         (""" + _list_len_sql("friend_id_list") + r""")::BIGINT AS friend_count,
         (""" + _list_len_sql("block_user_id_list") + r""")::BIGINT AS block_count,
         report_count, pending_chat, pending_votes AS pending_votes_count
  FROM bu
),
bpay_raw AS (
  SELECT * FROM accounts_paymenthistory t
  WHERE NOT EXISTS (SELECT 1 FROM accounts_paymenthistory e
                    WHERE e.user_id = t.user_id AND e.created_at < TIMESTAMP '2023-05-01')
),
bpay AS (
  SELECT DISTINCT * FROM (
    SELECT * EXCLUDE (id, productId),
           TRY_CAST(NULLIF(regexp_extract(productId, '(\d+)', 1), '') AS BIGINT) AS productId
    FROM bpay_raw) WHERE productId IS NOT NULL
),
hearts AS (
  SELECT user_id, sum(productId)::BIGINT AS purchase_count FROM bpay
  WHERE user_id IS NOT NULL GROUP BY user_id
),
breq_raw AS (
  SELECT * FROM accounts_friendrequest t
  WHERE NOT EXISTS (SELECT 1 FROM accounts_friendrequest e
                    WHERE e.send_user_id = t.send_user_id AND e.created_at < TIMESTAMP '2023-05-01')
),
breq AS (
  SELECT send_user_id AS user_id, count(*)::BIGINT AS friend_request_count
  FROM (SELECT DISTINCT * EXCLUDE (id) FROM breq_raw) WHERE send_user_id IS NOT NULL GROUP BY 1
),
votes AS (
  SELECT user_id, CASE WHEN within_cap THEN total_votes_count ELSE 0 END AS total_votes_count FROM vt
),
ids AS (
  SELECT user_id FROM votes UNION SELECT user_id FROM hearts
  UNION SELECT user_id FROM prof UNION SELECT user_id FROM breq
),
bf AS (
  SELECT ids.user_id,
         coalesce(votes.total_votes_count, 0)::BIGINT AS total_votes_count,
         coalesce(hearts.purchase_count, 0)::BIGINT AS purchase_count,
         coalesce(prof.friend_count, 0)::BIGINT AS friend_count,
         coalesce(prof.pending_votes_count, 0)::BIGINT AS pending_votes_count,
         coalesce(breq.friend_request_count, 0)::BIGINT AS friend_request_count,
         coalesce(prof.block_count, 0)::BIGINT AS block_count,
         coalesce(prof.report_count, 0)::BIGINT AS report_count,
         coalesce(prof.pending_chat, 0)::BIGINT AS pending_chat
  FROM ids LEFT JOIN votes USING (user_id) LEFT JOIN hearts USING (user_id)
  LEFT JOIN prof USING (user_id) LEFT JOIN breq USING (user_id)
)
"""

BEHAVIOUR_FEATURES_SQL = "WITH" + BEHAVIOUR_CTES + "SELECT * FROM bf"

TOP_VOTERS_SQL = "WITH" + BEHAVIOUR_CTES + """
SELECT CAST(row_number() OVER (ORDER BY total_votes_count DESC, user_id) AS INTEGER) AS rank,
       user_id, total_votes_count
FROM bf ORDER BY total_votes_count DESC, user_id LIMIT 10
"""

BEHAVIOUR_NAMES = ("total_votes_count", "purchase_count", "friend_count", "pending_votes_count",
                   "friend_request_count", "block_count", "report_count", "pending_chat")

ZERO_SHARE_PROFILE_SQL = "WITH" + BEHAVIOUR_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, count(*)::BIGINT AS n_rows, count_if({c} <> 0)::BIGINT AS n_nonzero, "
    f"100.0 * count_if({c} <> 0) / count(*) AS pct_nonzero FROM bf"
    for c in BEHAVIOUR_NAMES
)

FRIEND_REQUEST_FUNNEL_SQL = """
WITH r AS (SELECT DISTINCT * EXCLUDE (id) FROM accounts_friendrequest),
m AS (SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS month FROM r WHERE created_at IS NOT NULL)
SELECT month, count(*)::BIGINT AS requests,
       count_if(status = 'A')::BIGINT AS accepted,
       count_if(status = 'R')::BIGINT AS rejected,
       count_if(status = 'P')::BIGINT AS pending,
       quantile_cont(CASE WHEN status = 'A' AND updated_at IS NOT NULL
                          THEN (epoch_us(updated_at) - epoch_us(created_at)) / 3.6e9 END, 0.5)
         AS median_hours_to_accept
FROM m GROUP BY month
"""

QUESTION_POPULARITY_SQL = """
WITH v AS (SELECT DISTINCT * EXCLUDE (id) FROM accounts_userquestionrecord WHERE question_id IS NOT NULL),
r AS (SELECT DISTINCT * EXCLUDE (id) FROM polls_questionreport WHERE question_id IS NOT NULL),
pv AS (SELECT question_id, count(*) AS votes, count(DISTINCT user_id) AS voters FROM v GROUP BY 1),
pr AS (SELECT question_id, count(*) AS reports FROM r GROUP BY 1)
SELECT coalesce(pv.question_id, pr.question_id) AS question_id,
       coalesce(votes, 0)::BIGINT AS votes, coalesce(voters, 0)::BIGINT AS voters,
       coalesce(reports, 0)::BIGINT AS reports,
       CASE WHEN coalesce(votes, 0) > 0 THEN coalesce(reports, 0) / votes END AS report_rate
FROM pv FULL OUTER JOIN pr ON pv.question_id = pr.question_id
"""
