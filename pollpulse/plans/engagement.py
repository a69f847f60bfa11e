"""Studies of engagement over time: who stays, who leaves, what cohorts spend, who votes back.

All start from the activity log of the dashboard marts or from the votes. A user's history is
reduced to calendar days before any per-user step, so its size is bounded by the calendar and not
by how often the user acted.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollpulse.functions import scalars as S
from pollpulse.operators import activity as A
from pollpulse.operators.features import payments_with_hearts
from pollpulse.plans.marts import ACTIVITY_LOG_CTES, mart_activity_days
from pollpulse.plans.features import PAYMENT_CTES
from pollpulse.session import cut_lineage
from pollpulse.sources.raw import MART_SOURCES, read_raw

RETURN_WITHIN = 30 * S.MICROS_PER_DAY
# Days of absence that count as churn; also the days of recent activity that make a user eligible.
CHURN_DAYS = 30
FIRST_SNAPSHOT = date(2023, 6, 1)
# Earlier users whose outcome weighs as much as the rate of the wider group.
PRIOR_USERS = 20


# --- votes given back --------------------------------------------------------------------------

def reciprocity(records: DataFrame) -> DataFrame:
    """Per month: votes, votes whose time to be returned is over, those returned, and their share.

    ``records`` holds distinct votes. A vote is returned by the next later vote in the opposite
    direction of the same two users, if that comes within 30 days. It is looked up per pair and
    block of 30 days; each vote is copied to the block before its own, where it can only answer. So
    even two users with a large share of all votes are spread over the calendar.
    """
    latest = records.agg(F.max(S.micros_of("created_at"))).first()[0] or 0
    votes = records.filter(F.col("chosen_user_id") != F.col("user_id")).select(
        F.least("user_id", "chosen_user_id").alias("a"),
        F.greatest("user_id", "chosen_user_id").alias("b"),
        (F.col("user_id") < F.col("chosen_user_id")).alias("forward"),
        S.micros_of("created_at").alias("at"),
        S.month_start("created_at").alias("month"),
    )
    own_block = F.floor(F.col("at") / RETURN_WITHIN)
    placed = votes.select("*", F.inline(F.array(
        F.struct(own_block.alias("block"), F.lit(True).alias("asks")),
        F.struct((own_block - 1).alias("block"), F.lit(False).alias("asks")))))
    later = Window.partitionBy("a", "b", "block").orderBy(F.col("at").desc()).rangeBetween(
        Window.unboundedPreceding, -1)
    answer = F.when(F.col("forward"), F.min(F.when(~F.col("forward"), F.col("at"))).over(later)).otherwise(
        F.min(F.when(F.col("forward"), F.col("at"))).over(later))
    closed = F.col("at") + RETURN_WITHIN <= latest
    returned = F.coalesce(F.col("answer") - F.col("at") <= RETURN_WITHIN, F.lit(False))
    return placed.withColumn("answer", answer).filter("asks").groupBy("month").agg(
        F.count("*").alias("votes"),
        F.count_if(closed).alias("closed_votes"),
        F.count_if(closed & returned).alias("returned_votes"),
    ).withColumn("returned_share", F.try_divide("returned_votes", "closed_votes"))


def vote_reciprocity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of votes per month whose chosen user votes back for the voter within 30 days."""
    return reciprocity(read_raw(spark, source_dir, "accounts_userquestionrecord").drop("id").dropDuplicates())


# --- spending of cohorts -----------------------------------------------------------------------

def _month_index(day: str | Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def cohort_spending(activity_days: DataFrame, payments: DataFrame) -> DataFrame:
    """Hearts bought per cohort and month since its first, with the running total per cohort user.

    ``activity_days`` holds ``user_id, day`` (repeats allowed), ``payments`` raw purchases, of which
    re-sent ones count once. Months without purchases are present up to the last active day's.
    """
    users = cut_lineage(activity_days.groupBy("user_id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")))
    last_month = users.agg(F.max(_month_index("last_day"))).first()[0] or 0
    cohort = [S.month_label("first_day").alias("cohort_month"), _month_index("first_day").alias("start")]
    grid = users.select(*cohort).groupBy("cohort_month", "start").agg(F.count("*").alias("cohort_users")).select(
        "cohort_month", "cohort_users", F.explode(F.sequence(F.lit(0), last_month - F.col("start"))).alias("month_number"))
    monthly = payments_with_hearts(payments).filter(F.col("created_at").isNotNull()).groupBy(
        "user_id", _month_index("created_at").alias("bought")).agg(F.sum("productId").alias("hearts"))
    spent = monthly.join(users.select("user_id", *cohort), "user_id").groupBy(
        "cohort_month", (F.col("bought") - F.col("start")).alias("month_number")).agg(
        F.count("*").alias("payers"), F.sum("hearts").alias("hearts"))
    rows = grid.join(spent, ["cohort_month", "month_number"], "left").fillna(0, ["payers", "hearts"])
    so_far = Window.partitionBy("cohort_month").orderBy("month_number")
    return rows.select(
        "cohort_month", "month_number", "cohort_users", "payers", "hearts",
        (F.col("hearts") / F.col("cohort_users")).alias("hearts_per_user"),
    ).withColumn("ltv", F.sum("hearts_per_user").over(so_far))


def cohort_ltv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hearts bought per cohort user by months since first activity, to compare cohorts."""
    return cohort_spending(mart_activity_days(spark, source_dir), read_raw(spark, source_dir, "accounts_paymenthistory"))


# --- what the first week tells -----------------------------------------------------------------

def first_week_lift(log: DataFrame, sources=MART_SOURCES) -> DataFrame:
    """Per source: users who left a row in it in their first week or didn't, and how many stayed.

    ``log`` holds ``source, user_id, created_at``. Staying means activity 15 to 30 days after the
    first day; only users whose first day lies 30 days or more before the last day count. The
    sources of a user's day are kept as the bits of one number.
    """
    bits = {name: 1 << i for i, name in enumerate(sources)}
    bit = F.create_map(*[F.lit(x) for pair in bits.items() for x in pair])[F.col("source")]
    days = log.groupBy("user_id", S.day_of("created_at").alias("day")).agg(F.bit_or(bit).alias("did"))
    offset = S.day_diff("day", "first_day")
    users = cut_lineage(A.with_first_day(days).groupBy("user_id", "first_day").agg(
        F.max("day").alias("last_day"),
        F.bit_or(F.when(offset <= 6, F.col("did"))).alias("did"),
        F.max(offset.between(15, 30)).alias("retained")))
    last_day = users.agg(F.max("last_day")).first()[0]
    known = users.filter(S.day_diff(F.lit(last_day).cast("date"), "first_day") >= 30)
    did = {name: F.col("did").bitwiseAND(b) != 0 for name, b in bits.items()}
    totals = known.agg(
        F.count("*").alias("n"), F.count_if("retained").alias("kept"),
        *[F.count_if(d).alias(f"n_{name}") for name, d in did.items()],
        *[F.count_if(d & F.col("retained")).alias(f"kept_{name}") for name, d in did.items()])
    rows = totals.select(F.inline(F.array(*[F.struct(
        F.lit(name).alias("source"),
        F.col(f"n_{name}").alias("users_did"),
        (F.col("n") - F.col(f"n_{name}")).alias("users_not"),
        F.try_divide(f"kept_{name}", f"n_{name}").alias("retained_did"),
        F.try_divide(F.col("kept") - F.col(f"kept_{name}"), F.col("n") - F.col(f"n_{name}")).alias("retained_not"),
    ) for name in sources])))
    return rows.withColumn("lift", F.try_divide("retained_did", "retained_not"))


def activation_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention of users who did each kind of action in their first week, against the others."""
    return first_week_lift(A.stack_activity({t: read_raw(spark, source_dir, t) for t in MART_SOURCES}))


# --- who will stay away ------------------------------------------------------------------------

def _month_starts(first: date, last: date) -> list[date]:
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [date(m // 12, m % 12 + 1, 1) for m in months]


def churn_scores(activity_days: DataFrame, first_snapshot: date = FIRST_SNAPSHOT) -> DataFrame:
    """Per month start and recently active user: whether they stay away for 30 days, and a score.

    Users are put in groups by their active days in the last 30, the days since the latest one and
    their earlier active days. A group's score is the share of its users at earlier month starts who
    churned, counting only outcomes known before the snapshot; small groups lean on the share among
    users with as many recent days, and that on the share of all. The table of groups has a few
    hundred rows per month, whatever the number of users.
    """
    schema = "snapshot_date date, user_id bigint, churned boolean, churn_score double"
    users = cut_lineage(activity_days.groupBy("user_id").agg(
        F.sort_array(F.collect_set(F.unix_date("day"))).alias("days")))
    ends = users.agg(F.min(F.date_from_unix_date(F.col("days")[0])),
                     F.max(F.date_from_unix_date(F.element_at("days", -1)))).first()
    if ends[0] is None:
        return users.sparkSession.createDataFrame([], schema)
    epoch = date(1970, 1, 1)
    starts = [(d - epoch).days for d in _month_starts(*ends) if (ends[1] - d).days >= CHURN_DAYS - 1]
    at = F.col("at")
    seen = users.select("user_id", "days", F.explode(F.array(*[F.lit(s) for s in starts]).cast("array<int>")).alias("at")).select(
        "user_id", "at", F.filter("days", lambda d: d < at).alias("before"),
        (~F.exists("days", lambda d: (d >= at) & (d < at + CHURN_DAYS))).alias("churned"))
    recent = F.size(F.filter("before", lambda d: d >= at - CHURN_DAYS))
    grouped = seen.withColumn("recent", recent).filter("recent > 0").select(
        "user_id", "at", "churned", F.least("recent", F.lit(15)).alias("recent"),
        F.floor(F.log2(at - F.element_at("before", -1))).alias("gap"),
        F.floor(F.log2(F.size("before") - F.col("recent") + 1)).alias("earlier"))
    group = ["recent", "gap", "earlier"]
    counts = grouped.groupBy("at", *group).agg(F.count("*").alias("n"), F.count_if("churned").alias("gone"))

    def known(column: str, *keys: str) -> Column:
        past = Window.partitionBy(*keys).orderBy("at").rangeBetween(Window.unboundedPreceding, -CHURN_DAYS)
        return F.coalesce(F.sum(column).over(past), F.lit(0))

    rate = (known("gone") + 1) / (known("n") + 2)
    for keys in (["recent"], group):
        rate = (known("gone", *keys) + PRIOR_USERS * rate) / (known("n", *keys) + PRIOR_USERS)
    scores = counts.select("at", *group, rate.alias("churn_score"))
    return grouped.filter(at >= (first_snapshot - epoch).days).join(F.broadcast(scores), ["at", *group]).select(
        F.date_from_unix_date("at").alias("snapshot_date"), "user_id", "churned", "churn_score")


def churn_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score at each month start how likely recently active users are to stay away for 30 days."""
    return churn_scores(mart_activity_days(spark, source_dir))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables registered as views under their names).

VOTE_RECIPROCITY_SQL = """
WITH rec AS (SELECT DISTINCT * EXCLUDE (id) FROM accounts_userquestionrecord),
v AS (SELECT * FROM rec WHERE chosen_user_id <> user_id),
m AS (
  SELECT CAST(date_trunc('month', created_at) AS DATE) AS month,
         created_at + INTERVAL 720 HOUR <= (SELECT max(created_at) FROM rec) AS closed,
         EXISTS (SELECT 1 FROM v r WHERE r.user_id = v.chosen_user_id AND r.chosen_user_id = v.user_id
                 AND r.created_at > v.created_at AND r.created_at <= v.created_at + INTERVAL 720 HOUR) AS returned
  FROM v
)
SELECT month, count(*)::BIGINT AS votes, count_if(closed)::BIGINT AS closed_votes,
       count_if(closed AND returned)::BIGINT AS returned_votes,
       count_if(closed AND returned) / nullif(count_if(closed), 0) AS returned_share
FROM m GROUP BY month
"""

COHORT_LTV_SQL = "WITH" + ACTIVITY_LOG_CTES + "," + PAYMENT_CTES + """,
fd AS (SELECT user_id, min(day) AS first_day FROM ud GROUP BY user_id),
co AS (SELECT date_trunc('month', first_day) AS m, count(*) AS cohort_users FROM fd GROUP BY 1),
grid AS (
  SELECT m, cohort_users, unnest(range(0, datediff('month', m, (SELECT max(day) FROM ud)) + 1)) AS month_number FROM co
),
sp AS (
  SELECT date_trunc('month', first_day) AS m, datediff('month', first_day, created_at) AS month_number,
         count(DISTINCT user_id) AS payers, sum(productId) AS hearts
  FROM pay JOIN fd USING (user_id) WHERE created_at IS NOT NULL GROUP BY 1, 2
)
SELECT strftime(m, '%Y-%m') AS cohort_month, month_number::INTEGER AS month_number, cohort_users::BIGINT AS cohort_users,
       coalesce(payers, 0)::BIGINT AS payers, coalesce(hearts, 0)::BIGINT AS hearts,
       coalesce(hearts, 0) / cohort_users AS hearts_per_user,
       sum(coalesce(hearts, 0) / cohort_users) OVER (PARTITION BY m ORDER BY month_number) AS ltv
FROM grid LEFT JOIN sp USING (m, month_number)
"""

ACTIVATION_DRIVERS_SQL = "WITH" + ACTIVITY_LOG_CTES + """,
fd AS (
  SELECT user_id, min(day) AS first_day FROM ud GROUP BY user_id
  HAVING min(day) <= (SELECT max(day) FROM ud) - 30
),
us AS (
  SELECT user_id, bool_or(day - first_day BETWEEN 15 AND 30) AS retained FROM ud JOIN fd USING (user_id) GROUP BY user_id
),
did AS (
  SELECT DISTINCT source, user_id FROM log JOIN fd USING (user_id) WHERE CAST(created_at AS DATE) - first_day <= 6
),
src AS (SELECT unnest([""" + ", ".join(f"'{t}'" for t in MART_SOURCES) + """]) AS source),
g AS (
  SELECT src.source, did.user_id IS NOT NULL AS done, us.retained
  FROM src CROSS JOIN us LEFT JOIN did ON did.source = src.source AND did.user_id = us.user_id
),
c AS (
  SELECT source, count_if(done) AS d, count_if(NOT done) AS n, count_if(done AND retained) AS rd,
         count_if(NOT done AND retained) AS rn
  FROM src LEFT JOIN g USING (source) GROUP BY source
)
SELECT source, d::BIGINT AS users_did, n::BIGINT AS users_not, rd / nullif(d, 0) AS retained_did,
       rn / nullif(n, 0) AS retained_not, (rd / nullif(d, 0)) / nullif(rn / nullif(n, 0), 0) AS lift
FROM c
"""
