"""Per-user feature operators: the segmentation log, PTF features and behaviour features.

All features are per-user aggregates joined on ``user_id``. Each part is reduced to one row
per user before any join, so joins are between user-keyed tables of similar size and a
user with a third of all rows costs no more than any other user after the map-side
partial aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from pollpulse.functions import scalars as S

# Users with any activity before this instant are left out of the segmentation studies.
CUTOFF = "2023-05-01 00:00:00"

# Users whose vote total exceeds this are treated as outliers (their total becomes 0).
VOTE_CAP = 4000

BEHAVIOUR_COLUMNS = (
    "total_votes_count",
    "purchase_count",
    "friend_count",
    "pending_votes_count",
    "friend_request_count",
    "block_count",
    "report_count",
    "pending_chat",
)

PTF_COLUMNS = ("total_using_days", "point_sum", "request_count")


def select_matching(df: DataFrame, numeric: bool = False, exclude: Sequence[str] = ()) -> DataFrame:
    """Columns of ``df``, only numeric ones if asked for, without those whose name holds a part in ``exclude``."""
    return df.select(*[F.col(f"`{f.name}`") for f in df.schema.fields
                       if (isinstance(f.dataType, NumericType) or not numeric) and not any(part in f.name for part in exclude)])


def merge_user_parts(parts: Sequence[DataFrame], columns: Sequence[str], require: str | None = None,
                     key: str = "user_id") -> DataFrame:
    """Outer-join keyed tables (at most one row per key each) by union and one aggregate.

    Equivalent to chained full outer joins on ``key`` followed by filling missing values
    with 0, but with a single shuffle on ``key`` instead of one per join. With ``require``,
    only keys present in the part that carries that column are kept (a left join onto that
    part).
    """
    cols = list(columns)
    tagged = []
    for part in parts:
        tagged.append(part.select(key, *[
            (F.col(c) if c in part.columns else F.lit(None)).cast("bigint").alias(c) for c in cols]))
    stacked = tagged[0]
    for t in tagged[1:]:
        stacked = stacked.unionByName(t)
    merged = stacked.groupBy(key).agg(*[F.max(c).alias(c) for c in cols])
    if require is not None:
        merged = merged.filter(F.col(require).isNotNull())
    return merged.na.fill(0, subset=cols)


def segmentation_log(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(source, user_id, created_at)`` rows of the eight segmentation sources, no de-duplication.

    Attendance dates become midnight rows (None elements and empty lists give none),
    friend requests count for their sender, sign-ups count for users with a gender; rows
    with a null user or time are dropped.
    """
    parts = []
    for name, df in tables.items():
        if name == "accounts_attendance":
            rows = df.select(
                "user_id",
                F.explode(S.parse_list("attendance_date_list", "date")).alias("day"),
            ).select("user_id", F.col("day").cast("timestamp_ntz").alias("created_at"))
        elif name == "accounts_friendrequest":
            rows = df.select(F.col("send_user_id").alias("user_id"), "created_at")
        elif name == "accounts_user":
            rows = df.filter(F.col("gender").isNotNull()).select(
                F.col("id").alias("user_id"), "created_at")
        else:
            rows = df.select("user_id", "created_at")
        parts.append(rows.withColumn("source", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())


def early_user_split(log: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Per user: whether any row precedes the cutoff (removed), row count and first instant."""
    return log.groupBy("user_id").agg(
        F.count("*").alias("n_rows"), F.min("created_at").alias("first_at")
    ).select(
        "user_id",
        (F.col("first_at") < F.lit(cutoff).cast("timestamp_ntz")).alias("removed"),
        "n_rows",
        "first_at",
    )


def single_event_users(log: DataFrame) -> DataFrame:
    """Users with exactly one log row, all users, and the share in percent."""
    per_user = log.groupBy("user_id").agg(F.count("*").alias("n"))
    return per_user.agg(
        F.count_if(F.col("n") == 1).cast("bigint").alias("single_users"),
        F.count("*").cast("bigint").alias("total_users"),
    ).select(
        "single_users", "total_users",
        (F.col("single_users") * 100.0 / F.col("total_users")).alias("single_pct"),
    )


def payments_with_hearts(payments: DataFrame) -> DataFrame:
    """Payments with ``productId`` replaced by its first digit run as a number, de-duplicated.

    Rows whose product has no digits are dropped; then ``id`` is dropped and rows equal in
    every other column are kept once (so 'HEART.777' and 'heart.777' at the same instant
    are the same purchase).
    """
    numbered = payments.withColumn("productId", S.extract_int("productId", r"(\d+)", 1))
    return numbered.filter(F.col("productId").isNotNull()).drop("id").dropDuplicates()


def purchase_totals(payments: DataFrame) -> DataFrame:
    """Per paying user: hearts bought (``point_sum``) and number of purchases."""
    return payments_with_hearts(payments).filter(F.col("user_id").isNotNull()).groupBy(
        "user_id"
    ).agg(
        F.sum("productId").cast("bigint").alias("point_sum"),
        F.count("*").cast("bigint").alias("purchase_count"),
    )


def request_counts(requests: DataFrame) -> DataFrame:
    """Friend requests sent per user after de-duplication, whatever their status."""
    return requests.drop("id").dropDuplicates().filter(F.col("send_user_id").isNotNull()).groupBy(
        F.col("send_user_id").alias("user_id")
    ).agg(F.count("*").cast("bigint").alias("request_count"))


def ptf_features(log: DataFrame, payments: DataFrame, requests: DataFrame,
                 cutoff: str = CUTOFF) -> DataFrame:
    """Days used, hearts bought and requests sent per user who joined after the cutoff.

    A user is kept only if none of their log rows precedes the cutoff (a left anti-join with
    the early users). Missing features are 0.
    """
    per_user = log.groupBy("user_id").agg(
        F.min("created_at").alias("first_at"),
        F.count_distinct(S.day_of("created_at")).cast("bigint").alias("total_using_days"),
    ).filter(F.col("first_at") >= F.lit(cutoff).cast("timestamp_ntz")).drop("first_at")
    points = purchase_totals(payments).select("user_id", "point_sum")
    merged = merge_user_parts([per_user, points, request_counts(requests)], PTF_COLUMNS,
                              require="total_using_days")
    return merged.select("user_id", *PTF_COLUMNS)


def early_free_totals(df: DataFrame, user_col: str, aggs: Sequence, cutoff: str = CUTOFF,
                      time_col: str = "created_at") -> DataFrame:
    """Per-user aggregates of a table, keeping only users with no row before the cutoff.

    One aggregate gives each user's totals and first instant; users whose first instant
    precedes the cutoff are filtered out afterwards. Partial aggregation makes this
    insensitive to a user holding a large share of the rows (no join of raw rows).
    """
    per_user = df.groupBy(F.col(user_col).alias("user_id")).agg(
        F.min(time_col).alias("_first"), *aggs)
    return per_user.filter(
        F.col("_first").isNull() | (F.col("_first") >= F.lit(cutoff).cast("timestamp_ntz"))
    ).drop("_first")


def vote_totals(records: DataFrame, question_sets: DataFrame, cap: int = VOTE_CAP,
                cutoff: str = CUTOFF) -> DataFrame:
    """Votes cast plus question pieces joined per user, after the per-table cutoff.

    Lists are only counted, never parsed.
    """
    create = early_free_totals(records, "user_id", [F.count("*").cast("bigint").alias("create_times")],
                               cutoff)
    join = early_free_totals(question_sets, "user_id", [
        F.sum(S.list_text_length("question_piece_id_list")).cast("bigint").alias("join_times")],
        cutoff)
    both = merge_user_parts([create, join], ["create_times", "join_times"])
    total = F.col("create_times") + F.col("join_times")
    return both.select(
        "user_id", "create_times", "join_times",
        total.alias("total_votes_count"), (total <= cap).alias("within_cap"),
    )


def profile_features(users: DataFrame) -> DataFrame:
    """Friend and block list lengths and the profile counters of each user row."""
    return users.select(
        F.col("id").alias("user_id"),
        S.list_text_length("friend_id_list").alias("friend_count"),
        S.list_text_length("block_user_id_list").alias("block_count"),
        F.col("report_count").cast("bigint").alias("report_count"),
        F.col("pending_chat").cast("bigint").alias("pending_chat"),
        F.col("pending_votes").cast("bigint").alias("pending_votes_count"),
    )


def behaviour_features(users: DataFrame, payments: DataFrame, requests: DataFrame,
                       records: DataFrame, question_sets: DataFrame,
                       cap: int = VOTE_CAP, cutoff: str = CUTOFF) -> DataFrame:
    """The eight behaviour features per user, each table cut at the cutoff on its own.

    Parts: profile (users with a gender who signed up after the cutoff), hearts bought,
    requests sent, and votes (0 above the cap). One row per user in any part; a missing
    feature is 0. ``purchase_count`` here is the sum of hearts bought.
    """
    profile = profile_features(users.filter(
        F.col("gender").isNotNull()
        & (F.col("created_at").isNull() | (F.col("created_at") >= F.lit(cutoff).cast("timestamp_ntz")))))
    pay_users = early_free_totals(payments, "user_id", [], cutoff).filter(F.col("user_id").isNotNull())
    hearts = purchase_totals(payments).join(pay_users, "user_id", "left_semi").select(
        "user_id", F.col("point_sum").alias("purchase_count"))
    req_users = early_free_totals(requests, "send_user_id", [], cutoff)
    req = request_counts(requests).join(req_users, "user_id", "left_semi").select(
        "user_id", F.col("request_count").alias("friend_request_count"))
    votes = vote_totals(records, question_sets, cap=cap, cutoff=cutoff).select(
        "user_id",
        F.when(F.col("within_cap"), F.col("total_votes_count")).otherwise(F.lit(0))
        .cast("bigint").alias("total_votes_count"),
    )
    out = merge_user_parts([votes, hearts, profile, req], BEHAVIOUR_COLUMNS)
    return out.select("user_id", *BEHAVIOUR_COLUMNS)


def top_by(df: DataFrame, column: str, n: int = 10) -> DataFrame:
    """The ``n`` rows with the highest ``column`` (ties by ascending user_id), ranked 1..n.

    Each partition keeps its own top ``n`` before one small merge, so nothing large moves.
    """
    top = df.orderBy(F.col(column).desc(), F.col("user_id").asc()).limit(n)
    w = Window.orderBy(F.col(column).desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", column)


def zero_share(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows, non-zero rows and the non-zero percentage of each column (one aggregate)."""
    aggs = [F.count("*").alias("n_rows")] + [
        F.count_if(F.col(c) != 0).alias(f"nz_{c}") for c in columns
    ]
    one = df.agg(*aggs)
    stacked = one.select(
        "n_rows",
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(f"nz_{c}").alias("n_nonzero"))
            for c in columns
        ])),
    )
    return stacked.select(
        "feature", F.col("n_rows").cast("bigint"), F.col("n_nonzero").cast("bigint"),
        (F.col("n_nonzero") * 100.0 / F.col("n_rows")).alias("pct_nonzero"),
    )
