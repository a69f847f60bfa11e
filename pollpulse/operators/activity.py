"""Activity-log operators: the log itself, user-days, active-user counts, cohorts and sales.

Everything here is a DataFrame-to-DataFrame function. The plan shape at scale:

* the nine sources are scanned with only the columns their cleaning needs, unioned, and
  reduced at once to distinct ``(user_id, day)`` pairs (map-side partial aggregation makes
  even a user holding a third of all rows cost one row per day and partition);
* active users per day, week and month come from one more distinct over
  ``(user_id, grain, period)`` and a tiny count;
* cohorts use one window partitioned by ``user_id`` over the user-days; a user's user-days
  are bounded by the calendar, so no partition grows with that user's raw row count.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollpulse.functions import scalars as S
from pollpulse.operators.cleaning import activity_rows, clean_source

# The four heart products of the sales mart, in the mart's column order.
HEART_PRODUCTS = ("heart.777", "heart.200", "heart.4000", "heart.1000")

GRAINS = ("day", "week", "month")

# Rows of a source that one task compares for the activity log.
ROWS_PER_TASK = 500_000


def stack_activity(tables: Mapping[str, DataFrame], dedupe_rows: bool = False) -> DataFrame:
    """UNION ALL of every source's cleaned ``(source, user_id, created_at)`` rows."""
    parts = [
        activity_rows(df, name, dedupe_rows=dedupe_rows).withColumn("source", F.lit(name))
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source", "user_id", "created_at")


def activity_log(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per ``(source, user_id, created_at)`` with the source's cleaned row count.

    Rows are dealt by user and time over as many tasks as their number needs before any are compared.
    Both removing repeats and counting then happen in one task of bounded size, while aggregating
    as the files are read would hold all distinct rows of a file split.
    """
    parts = []
    for name, df in tables.items():
        if name == "accounts_attendance":  # each listed date becomes a row
            rows = df.agg(F.sum(S.list_text_length("attendance_date_list"))).first()[0] or 0
            dealt = clean_source(df, name).repartition(math.ceil(rows / ROWS_PER_TASK) or 1, "user_id", "created_at")
        else:
            user = {"accounts_friendrequest": "send_user_id", "accounts_user": "id"}.get(name, "user_id")
            known = df.filter(F.col(user).isNotNull() & F.col("created_at").isNotNull())
            dealt = clean_source(known.repartition(math.ceil(df.count() / ROWS_PER_TASK) or 1, user, "created_at"), name)
        parts.append(dealt.filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull()).groupBy(
            F.lit(name).alias("source"), "user_id", "created_at").agg(F.count("*").alias("n_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def to_user_days(log: DataFrame) -> DataFrame:
    """Distinct ``(user_id, day)`` pairs; ``day`` is the calendar date as written."""
    return log.select("user_id", S.day_of("created_at").alias("day")).distinct()


def active_users(user_days: DataFrame) -> DataFrame:
    """Distinct active users per day, Monday week and month, in long form.

    Each ``(user_id, day)`` row (repeats allowed) is expanded to its three periods and
    reduced by one distinct; periods without activity are absent.
    """
    periods = F.array(
        F.struct(F.lit("day").alias("grain"), F.col("day").alias("period_start")),
        F.struct(F.lit("week").alias("grain"), S.week_start("day").alias("period_start")),
        F.struct(F.lit("month").alias("grain"), S.month_start("day").alias("period_start")),
    )
    expanded = user_days.select("user_id", F.inline(periods))
    return (
        expanded.distinct()
        .groupBy("grain", "period_start")
        .agg(F.count("*").alias("active_users"))
    )


def grain_mart(active: DataFrame, grain: str) -> DataFrame:
    """The dashboard shape of one grain: ``date, DAU``, ``week, WAU`` or ``month, MAU``."""
    names = {"day": ("date", "DAU"), "week": ("week", "WAU"), "month": ("month", "MAU")}
    key, value = names[grain]
    return active.filter(F.col("grain") == grain).select(
        F.col("period_start").alias(key), F.col("active_users").alias(value)
    )


def with_first_day(user_days: DataFrame) -> DataFrame:
    """Attach each user's first active day by a window over that user's days."""
    w = Window.partitionBy("user_id")
    return user_days.withColumn("first_day", F.min("day").over(w))


def user_cohorts(user_days: DataFrame) -> DataFrame:
    """First active day and its 'yyyy-MM' cohort label per user."""
    return user_days.groupBy("user_id").agg(F.min("day").alias("first_day")).select(
        "user_id", "first_day", S.month_label("first_day").alias("cohort_month")
    )


def cohort_counts(user_days: DataFrame, edges: Sequence[int] = S.RETENTION_EDGES) -> DataFrame:
    """Distinct users per cohort month and days-since-first-activity bucket.

    Buckets are the disjoint ranges ending at each edge; offsets above the last edge drop out.
    """
    bucketed = with_first_day(user_days).select(
        "user_id",
        S.month_label("first_day").alias("cohort_month"),
        S.ceil_bucket(S.day_diff("day", "first_day"), edges).alias("days_since_first_act"),
    ).filter(F.col("days_since_first_act").isNotNull())
    return (
        bucketed.distinct()
        .groupBy("cohort_month", "days_since_first_act")
        .agg(F.count("*").alias("n_customers"))
    )


def retention_chart(counts: DataFrame, edges: Sequence[int] = S.RETENTION_EDGES) -> DataFrame:
    """Cohort size and the percentage of the cohort active in each later bucket.

    Percentages are rounded to 2 places with ties to even; a bucket no cohort user reached is
    null, and every bucket column exists whatever the data.
    """
    first, *later = sorted(edges)
    aggs = [F.max(F.when(F.col("days_since_first_act") == first, F.col("n_customers"))).alias("volume")]
    aggs += [
        F.max(F.when(F.col("days_since_first_act") == e, F.col("n_customers"))).alias(f"n{e}")
        for e in later
    ]
    wide = counts.groupBy("cohort_month").agg(*aggs)
    return wide.select(
        "cohort_month",
        F.col("volume").cast("bigint").alias("volume"),
        *[
            S.round_half_even(F.col(f"n{e}") * 100.0 / F.col("volume"), 2).alias(f"{e}days")
            for e in later
        ],
    )


def daily_heart_metrics(payments: DataFrame, products: Sequence[str] = HEART_PRODUCTS) -> DataFrame:
    """Per day: hearts sold (the number in the product id) and purchases of each product.

    Rows with a null user, product or time are dropped and only exact product ids count;
    re-sent purchases are not de-duplicated. One aggregate, no join.
    """
    kept = payments.filter(
        F.col("user_id").isNotNull() & F.col("productId").isNotNull()
        & F.col("created_at").isNotNull() & F.col("productId").isin(list(products))
    ).select(
        S.day_of("created_at").alias("date"),
        "productId",
        S.extract_int("productId", r"heart\.(\d+)").alias("hearts"),
    )
    aggs = [F.sum("hearts").cast("bigint").alias("daily_revenue")]
    aggs += [
        F.count_if(F.col("productId") == p).cast("bigint").alias(p.replace(".", "_"))
        for p in products
    ]
    return kept.groupBy("date").agg(*aggs)


def day_n_retention(user_days: DataFrame, days: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Per cohort month: size, and the percentage of the cohort active exactly N days after
    its first day, for each N (rounded to 2 places, ties to even; 0 when nobody was).

    Users whose day N lies after the last day of all activity don't count in that percentage; it is
    null where that holds for the whole cohort.
    """
    per_user = with_first_day(user_days).groupBy("user_id", "first_day").agg(
        F.max("day").alias("last_day"),
        *[F.max(F.when(S.day_diff("day", "first_day") == n, 1).otherwise(0)).alias(f"d{n}") for n in days])
    per_first_day = per_user.groupBy("first_day").agg(
        F.count("*").alias("users"), F.max("last_day").alias("last_day"), *[F.sum(f"d{n}").alias(f"d{n}") for n in days])
    # One row per calendar day, so a window over all of them stays small.
    dated = per_first_day.withColumn("last_day", F.max("last_day").over(Window.partitionBy()))
    known = {n: S.day_diff("last_day", "first_day") >= n for n in days}
    return dated.groupBy(S.month_label("first_day").alias("cohort_month")).agg(
        F.sum("users").alias("volume"),
        *[S.round_half_even(F.try_divide(F.sum(F.when(known[n], F.col(f"d{n}"))) * 100.0,
                                         F.sum(F.when(known[n], F.col("users")))), 2).alias(f"day{n}") for n in days])
