"""Streaming marts: active users, heart sales and cohort counts kept current from streams.

Each raw source is read as an append-only file stream (new files land in its folder).
Late rows are never dropped: no watermark discards them; instead every micro-batch is merged
into stored state and only the periods it touches are recomputed.

Exactly-once: every micro-batch appends its contribution to state partitions named by its
batch id. A batch replayed after a restart reads the same input offsets and appends the same
rows again, and the state is always read back de-duplicated (distinct user-days, one partial
per batch and day), so nothing is counted twice and nothing is ever overwritten or deleted.
Marts are then recomputed for the touched periods from the state and published as a new
complete version (an atomic pointer swap). Cohorts keep each user's days in the stream's own
keyed state instead, and add up the moves of users between cohorts.
Progress lives in the stream checkpoint, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Sequence
from datetime import date, timedelta

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pollpulse.functions import scalars as S
from pollpulse.operators import activity as A
from pollpulse.operators.cleaning import activity_rows
from pollpulse.plans import marts as _marts
from pollpulse.session import cut_lineage, default_output_root
from pollpulse.sources.raw import MART_SOURCES, declared_schema
from pollpulse.sources.sinks import current_version, publish_table, read_published


def stream_path(source_dir: str, table: str) -> str:
    """Landing location of a source: the file or folder ``{table}.parquet`` and any siblings
    whose names extend it (new files appended by the exporter)."""
    return f"{source_dir.rstrip('/')}/{table}.parquet*"


def read_source_stream(spark: SparkSession, source_dir: str, table: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(declared_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(source_dir, table))


def activity_stream(spark: SparkSession, source_dir: str, tables=MART_SOURCES,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Cleaned ``(user_id, day)`` rows of all activity sources as one stream.

    The null filters of the cleaning recipes apply; de-duplication is left out because the
    consumers count distinct users.
    """
    parts = []
    for t in tables:
        rows = activity_rows(read_source_stream(spark, source_dir, t, max_files_per_trigger), t,
                             dedupe_rows=False)
        parts.append(rows.select("user_id", S.day_of("created_at").alias("day")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _append_user_days(batch: DataFrame, batch_id: int, state: str) -> DataFrame:
    """Append a batch's distinct user-days under (month, batch) partitions.

    A batch replayed after a restart appends the same pairs again; every reader counts
    distinct users, so the repeat changes nothing.
    """
    rows = batch.distinct().withColumn("month", S.month_start("day")).withColumn(
        "batch", F.lit(batch_id))
    rows.write.mode("append").partitionBy("month", "batch").parquet(f"{state}/user_days")
    return rows


#: User-days kept between batches. The schema is declared, since a first batch may be empty.
USER_DAYS_SCHEMA = "user_id bigint, day date, month date, batch bigint"


def _user_days(spark: SparkSession, state: str) -> DataFrame:
    return spark.read.schema(USER_DAYS_SCHEMA).parquet(f"{state}/user_days")


def _published_or_empty(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    if current_version(spark, root, name) is None:
        return spark.createDataFrame([], schema)
    return read_published(spark, root, name)


ACTIVE_SCHEMA = "grain string, period_start date, active_users bigint"


def _merge_active(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    state = f"{root}/state"
    rows = cut_lineage(_append_user_days(batch, batch_id, state).select("day").distinct())
    touched = A.active_users(rows.select(F.lit(0).alias("user_id"), "day")).select("grain", "period_start")
    # Months whose user-days can contribute to a touched period (a week may span two months).
    months = touched.select(F.explode(F.array(
        S.month_start("period_start"), S.month_start(F.date_add("period_start", 6)))).alias("month")).distinct()
    month_list = [r["month"] for r in months.collect()]
    all_days = _user_days(spark, state).filter(F.col("month").isin(month_list))
    fresh = A.active_users(all_days.select("user_id", "day")).join(
        F.broadcast(touched), ["grain", "period_start"], "left_semi")
    current = _published_or_empty(spark, root, "active_users", ACTIVE_SCHEMA)
    merged = current.join(F.broadcast(touched), ["grain", "period_start"], "left_anti").unionByName(fresh)
    publish_table(merged, root, "active_users")
    active = read_published(spark, root, "active_users")
    for grain, name in (("day", "dau"), ("week", "wau"), ("month", "mau")):
        publish_table(A.grain_mart(active, grain), root, name)


def streaming_active_users(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep DAU, WAU and MAU current from the nine activity streams; returns the marts long.

    Runs until all available input is processed (``availableNow``); calling it again after
    new files land, or after a stop, continues from the checkpoint.
    """
    root = out_dir or default_output_root(spark, source_dir, "streaming_active_users")
    stream = activity_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)
    query = (stream.writeStream.trigger(availableNow=True)
             .option("checkpointLocation", f"{root}/_checkpoint")
             .foreachBatch(lambda df, i: _merge_active(spark, df, i, root))
             .start())
    query.awaitTermination()
    return _published_or_empty(spark, root, "active_users", ACTIVE_SCHEMA)


SALES_SCHEMA = ("date date, daily_revenue bigint, heart_777 bigint, heart_200 bigint, "
                "heart_4000 bigint, heart_1000 bigint")


PURCHASES_SCHEMA = "id bigint, user_id bigint, productId string, created_at timestamp_ntz, day date, batch bigint"


def _merge_sales(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    state = f"{root}/state/purchases"
    kept = batch.filter("created_at is not null").select(
        "id", "user_id", "productId", "created_at", S.day_of("created_at").alias("day"), F.lit(batch_id).alias("batch"))
    kept.write.mode("append").partitionBy("day", "batch").parquet(state)
    stored = spark.read.schema(PURCHASES_SCHEMA).parquet(state)
    days = [r["day"] for r in stored.filter(F.col("batch") == batch_id).select("day").distinct().collect()]
    # A replayed batch or a file delivered again repeats ids; each counts once.
    fresh = A.daily_heart_metrics(stored.filter(F.col("day").isin(days)).dropDuplicates(["id"]))
    current = _published_or_empty(spark, root, "daily_heart_metrics", SALES_SCHEMA)
    merged = current.filter(~F.col("date").isin(days)).unionByName(fresh)
    publish_table(merged, root, "daily_heart_metrics")


def streaming_heart_sales(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the daily heart sales mart current from the payment stream.

    Each micro-batch's purchases are stored by day with their ids, so that every purchase counts
    once however often it arrives; the days a batch touches are summed anew and upserted.
    """
    root = out_dir or default_output_root(spark, source_dir, "streaming_heart_sales")
    stream = read_source_stream(spark, source_dir, "accounts_paymenthistory", max_files_per_trigger)
    query = (stream.writeStream.trigger(availableNow=True)
             .option("checkpointLocation", f"{root}/_checkpoint")
             .foreachBatch(lambda df, i: _merge_sales(spark, df, i, root))
             .start())
    query.awaitTermination()
    return _published_or_empty(spark, root, "daily_heart_metrics", SALES_SCHEMA)


COUNTS_SCHEMA = "cohort_month string, days_since_first_act int, n_customers bigint"


#: Counts with the number of the micro-batch that changed them last.
TOTALS_SCHEMA = f"{COUNTS_SCHEMA}, batch bigint"
# Users whose ids differ only in this many last bits share an entry of the state.
USER_BITS = 6
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def cohort_cells(days: Collection[int], edges: Sequence[int] = S.RETENTION_EDGES) -> set[tuple[str, int]]:
    """The (cohort month, bucket) pairs that a user active on ``days`` (days since 1970) counts in."""
    if not days:
        return set()
    first = min(days)
    cohort = (date(1970, 1, 1) + timedelta(first)).strftime("%Y-%m")
    return {(cohort, edges[at]) for day in days if (at := bisect_left(edges, day - first)) < len(edges)}


def _distinct_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row of a batch once, so that a user with very many rows sends few to the next stage."""
    for batch in batches:
        yield from pa.Table.from_batches([batch]).group_by(batch.schema.names).aggregate([]).to_batches()


def _move_users(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add new days of a few users to the days kept, and yield how many of them each cell gains or loses."""
    known: defaultdict[int, set[int]] = defaultdict(set)
    if state.exists:
        for user, day in zip(*state.get):
            known[user].add(day)
    fresh: defaultdict[int, set[int]] = defaultdict(set)
    for frame in frames:
        for user, day in zip(frame["user_id"].tolist(), frame["day"].tolist()):
            if day not in known[user]:
                fresh[user].add(day)
    if fresh:
        moves: Counter[tuple[str, int]] = Counter()
        for user, days in fresh.items():
            before, after = cohort_cells(known[user]), cohort_cells(known[user] | days)
            moves.update(after - before)
            moves.subtract(before - after)
            known[user] |= days
        pairs = [(user, day) for user in sorted(known) for day in sorted(known[user])]
        state.update(tuple(map(list, zip(*pairs))))
        yield pd.DataFrame([(*cell, change) for cell, change in moves.items() if change],
                           columns=["cohort_month", "days_since_first_act", "change"])


def _merge_cohorts(spark: SparkSession, moves: DataFrame, batch_id: int, root: str) -> None:
    """Add the moves of a micro-batch to the counts, unless an earlier attempt has done so.

    The counts carry the batch's number and are published as one version, so a batch that is
    delivered again after a stop finds its own number and only renews the tables made from them.
    """
    totals = _published_or_empty(spark, root, "cohort_totals", TOTALS_SCHEMA)
    if totals.filter(F.col("batch") >= batch_id).isEmpty():
        changes = moves.groupBy("cohort_month", "days_since_first_act").agg(F.sum("change").alias("n_customers"))
        merged = totals.drop("batch").unionByName(changes).groupBy("cohort_month", "days_since_first_act").agg(
            F.sum("n_customers").alias("n_customers"))
        publish_table(merged.filter("n_customers > 0").withColumn("batch", F.lit(batch_id).cast("bigint")), root, "cohort_totals")
    counts = read_published(spark, root, "cohort_totals").drop("batch")
    publish_table(counts, root, "cohort_counts")
    publish_table(A.retention_chart(counts), root, "retention_chart")


def streaming_cohort_counts(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain cohort-by-bucket counts (and the retention chart) from the activity streams.

    The days of users are keyed state of the stream, an entry for every 64 consecutive ids, as a call for
    each user would take most of the time: a micro-batch reads and writes only entries it has rows of. A late row can move a user's first day; the user then leaves the cells of
    the old cohort for those of the new one. State is kept in RocksDB unless the session names
    another store, so that it may exceed the executors' memory.
    """
    root = out_dir or default_output_root(spark, source_dir, "streaming_cohort_counts")
    stream = activity_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)
    days = stream.select(F.shiftright("user_id", USER_BITS).alias("entry"), "user_id", F.unix_date("day").alias("day"))
    moves = days.mapInArrow(_distinct_rows, days.schema).groupBy("entry").applyInPandasWithState(
        _move_users, "cohort_month string, days_since_first_act int, change bigint", "users array<bigint>, days array<int>",
        "update", GroupStateTimeout.NoTimeout)
    setting = "spark.sql.streaming.stateStore.providerClass"
    own = spark.conf.get(setting, None)
    if own is None or own.endswith("HDFSBackedStateStoreProvider"):  # the default
        spark.conf.set(setting, ROCKSDB)
    try:  # a query keeps the settings it started with
        query = (moves.writeStream.outputMode("update").trigger(availableNow=True)
                 .option("checkpointLocation", f"{root}/_checkpoint")
                 .foreachBatch(lambda df, i: _merge_cohorts(spark, df, i, root))
                 .start())
    finally:
        spark.conf.unset(setting) if own is None else spark.conf.set(setting, own)
    query.awaitTermination()
    return _published_or_empty(spark, root, "cohort_counts", COUNTS_SCHEMA)


# ---------------------------------------------------------------------------------------
# Reference SQL: once all input is read, each streaming mart equals its batch mart.


STREAMING_ACTIVE_USERS_SQL = _marts.ACTIVE_USERS_SQL
STREAMING_HEART_SALES_SQL = _marts.HEART_SALES_SQL
STREAMING_COHORT_COUNTS_SQL = _marts.COHORT_COUNTS_SQL
