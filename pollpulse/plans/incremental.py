"""Incremental batch refreshes driven by per-source id watermarks.

Each run reads only raw rows whose id is above the highest id already processed for that
source (late rows carry new ids, so they are included), stores their contribution in
append-only state partitions, recomputes just the periods or users they touch from that
state, publishes the result as a new complete version, and only then advances the
watermarks. A run stopped part way leaves the old watermarks: the rerun reads the same rows
again, and because state is read back with ``distinct`` a repeated append changes nothing,
so the published tables come out the same.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollpulse.functions import scalars as S
from pollpulse.operators import activity as A
from pollpulse.operators import features as FE
from pollpulse.operators.cleaning import activity_rows
from pollpulse.plans import features as _features
from pollpulse.plans import marts as _marts
from pollpulse.session import cut_lineage, default_output_root
from pollpulse.sources.raw import MART_SOURCES, SEGMENTATION_SOURCES, read_raw
from pollpulse.sources.sinks import current_version, publish_table, read_published

WATERMARK_SCHEMA = "source string, max_id bigint"


def _published_or_empty(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    if current_version(spark, root, name) is None:
        return spark.createDataFrame([], schema)
    return read_published(spark, root, name)


def read_watermarks(spark: SparkSession, root: str) -> dict[str, int]:
    """Highest processed id per source (one small row per source)."""
    return {r["source"]: r["max_id"] for r in
            _published_or_empty(spark, root, "watermarks", WATERMARK_SCHEMA).collect()}


def _new_rows(spark: SparkSession, source_dir: str, table: str, marks: dict[str, int],
              upto_id: int | None) -> DataFrame:
    df = read_raw(spark, source_dir, table)
    if table in marks and marks[table] is not None:
        df = df.filter(F.col("id") > F.lit(marks[table]))
    if upto_id is not None:
        df = df.filter(F.col("id") <= F.lit(upto_id))
    return df


def _advance(spark: SparkSession, root: str, news: dict[str, DataFrame], marks: dict[str, int]) -> None:
    parts = [df.agg(F.max("id").alias("m")).select(F.lit(t).alias("source"), "m") for t, df in news.items()]
    got = parts[0]
    for p in parts[1:]:
        got = got.unionByName(p)
    seen = {r["source"]: r["m"] for r in got.collect()}
    rows = [(t, max(x for x in (marks.get(t), seen.get(t)) if x is not None)
             if (marks.get(t) is not None or seen.get(t) is not None) else None)
            for t in news]
    publish_table(spark.createDataFrame(rows, WATERMARK_SCHEMA), root, "watermarks")


def incremental_mart_merge(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                           upto_id: int | None = None) -> DataFrame:
    """Merge raw rows newer than the stored watermarks into the active-user marts.

    ``upto_id`` limits a run to ids up to that value (to replay arrival in steps).
    Returns the marts in long form: ``grain, period_start, active_users``.
    """
    root = out_dir or default_output_root(spark, source_dir, "incremental_marts")
    run = uuid.uuid4().hex[:12]
    marks = read_watermarks(spark, root)
    news = {t: _new_rows(spark, source_dir, t, marks, upto_id) for t in MART_SOURCES}
    days = None
    for t, df in news.items():
        rows = activity_rows(df, t, dedupe_rows=False).select("user_id", S.day_of("created_at").alias("day"))
        days = rows if days is None else days.unionByName(rows)
    fresh_days = days.distinct().withColumn("month", S.month_start("day")).withColumn("run", F.lit(run))
    fresh_days.write.mode("append").partitionBy("month", "run").parquet(f"{root}/state/user_days")
    store = f"{root}/state/user_days"
    batch = spark.read.schema("user_id bigint, day date, month date, run string").parquet(store).filter(F.col("run") == run)
    touched = cut_lineage(A.active_users(batch.select(F.lit(0).alias("user_id"), "day")).select(
        "grain", "period_start"))
    months = [r["m"] for r in touched.select(F.explode(F.array(
        S.month_start("period_start"), S.month_start(F.date_add("period_start", 6)))).alias("m"))
        .distinct().collect()]
    relevant = spark.read.schema("user_id bigint, day date, month date, run string").parquet(store).filter(F.col("month").isin(months)).select("user_id", "day")
    fresh = A.active_users(relevant).join(F.broadcast(touched), ["grain", "period_start"], "left_semi")
    current = _published_or_empty(spark, root, "active_users", "grain string, period_start date, active_users bigint")
    merged = current.join(F.broadcast(touched), ["grain", "period_start"], "left_anti").unionByName(fresh)
    publish_table(merged, root, "active_users")
    active = read_published(spark, root, "active_users")
    for grain, name in (("day", "dau"), ("week", "wau"), ("month", "mau")):
        publish_table(A.grain_mart(active, grain), root, name)
    _advance(spark, root, news, marks)
    return read_published(spark, root, "active_users")


#: State of the feature upsert. The schemas are declared, since a first run may find no rows.
FEATURE_STATE = {
    "user_days": "user_id bigint, day date, run string",
    "payments": "user_id bigint, productId bigint, phone_type string, created_at timestamp_ntz, run string",
    "requests": "send_user_id bigint, receive_user_id bigint, status string, created_at timestamp_ntz, "
                "updated_at timestamp_ntz, run string",
}
FEATURE_SCHEMA = "user_id bigint, total_using_days bigint, point_sum bigint, request_count bigint"


def incremental_feature_upsert(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                               upto_id: int | None = None) -> DataFrame:
    """Upsert the PTF feature rows of every user touched by raw rows newer than the watermarks.

    State: the segmentation log's user-days, and the de-duplicated payments and friend
    requests. Touched users are recomputed from their whole state: kept users are inserted or
    updated, users with a day before the cutoff are deleted.
    """
    root = out_dir or default_output_root(spark, source_dir, "incremental_features")
    run = uuid.uuid4().hex[:12]
    marks = read_watermarks(spark, root)
    news = {t: _new_rows(spark, source_dir, t, marks, upto_id) for t in SEGMENTATION_SOURCES}
    log = FE.segmentation_log(news)
    log.select("user_id", S.day_of("created_at").alias("day")).distinct().withColumn(
        "run", F.lit(run)).write.mode("append").partitionBy("run").parquet(f"{root}/state/user_days")
    FE.payments_with_hearts(news["accounts_paymenthistory"]).filter(F.col("user_id").isNotNull()).withColumn(
        "run", F.lit(run)).write.mode("append").partitionBy("run").parquet(f"{root}/state/payments")
    news["accounts_friendrequest"].drop("id").dropDuplicates().withColumn(
        "run", F.lit(run)).write.mode("append").partitionBy("run").parquet(f"{root}/state/requests")

    def state(name: str) -> DataFrame:
        return spark.read.schema(FEATURE_STATE[name]).parquet(f"{root}/state/{name}")

    days = state("user_days")
    touched = cut_lineage(days.filter(F.col("run") == run).select("user_id").unionByName(
        state("payments").filter(F.col("run") == run).select("user_id")).unionByName(
        state("requests").filter(F.col("run") == run).select(F.col("send_user_id").alias("user_id"))
    ).distinct())
    cutoff = F.lit(FE.CUTOFF).cast("timestamp_ntz").cast("date")
    per_user = days.drop("run").distinct().join(touched, "user_id", "left_semi").groupBy("user_id").agg(
        F.min("day").alias("first_day"), F.count("*").cast("bigint").alias("total_using_days"))
    kept = per_user.filter(F.col("first_day") >= cutoff).drop("first_day")
    pays = state("payments").drop("run").distinct().join(touched, "user_id", "left_semi").groupBy(
        "user_id").agg(F.sum("productId").cast("bigint").alias("point_sum"))
    reqs = state("requests").drop("run").distinct().join(
        touched, F.col("send_user_id") == F.col("user_id"), "left_semi").groupBy(
        F.col("send_user_id").alias("user_id")).agg(F.count("*").cast("bigint").alias("request_count"))
    fresh = kept.join(pays, "user_id", "left").join(reqs, "user_id", "left").na.fill(
        0, subset=["point_sum", "request_count"]).select("user_id", *FE.PTF_COLUMNS)
    current = _published_or_empty(spark, root, "ptf_features", FEATURE_SCHEMA)
    merged = current.join(touched, "user_id", "left_anti").unionByName(fresh)
    publish_table(merged, root, "ptf_features")
    _advance(spark, root, news, marks)
    return read_published(spark, root, "ptf_features")


# ---------------------------------------------------------------------------------------
# Reference SQL: after runs covering the whole input, each table equals its full refresh.


INCREMENTAL_MART_MERGE_SQL = _marts.ACTIVE_USERS_SQL
INCREMENTAL_FEATURE_UPSERT_SQL = _features.PTF_FEATURES_SQL
