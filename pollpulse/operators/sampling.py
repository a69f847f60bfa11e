"""Reproducible sampling, global ranks, stratified splits and folds.

Randomness comes from a seeded MD5 of the key, so a sample does not depend on partitioning
or on the order rows arrive in, and the same draw can be reproduced anywhere.

Global ranks (row numbers over the whole table, or within a few large classes) are computed
without a single-partition window: Spark's range partitioner cuts the rows into ordered
ranges, range totals give each range's offset, and a window partitioned by range numbers
the rows within it. No task holds more than about ``1/buckets`` of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollpulse.operators.quantiles import range_buckets
from pollpulse.session import cut_lineage


def sample_key(user: Column, seed: int = 42) -> Column:
    """Lower-case hex MD5 of ``seed:user`` (decimal user id, no padding)."""
    return F.md5(F.concat(F.lit(f"{seed}:"), user.cast("string")))


def global_rank(df: DataFrame, order_col: str, partition_cols: Sequence[str] = (),
                out: str = "rank", buckets: int | None = None) -> DataFrame:
    """0-based position of each row ordered by ``order_col`` within ``partition_cols``.

    ``order_col`` must be unique within a partition (ties would be numbered arbitrarily).
    Without ``buckets`` the number of key ranges grows with the row count.
    """
    keys = list(partition_cols)
    if buckets is None:
        buckets = range_buckets(df.count())
    ordered = F.col(order_col)
    if dict(df.dtypes)[order_col] == "string":
        # A numeric prefix of hex keys keeps their order and makes range bounds cheap.
        sortable = F.conv(F.substring(ordered, 1, 15), 16, 10).cast("bigint")
    else:
        sortable = ordered.cast("double")
    # Spark's range partitioner cuts the (keys, order) sequence into ``buckets`` ranges; the
    # range number is kept as a column and checkpointed so every later step sees the same ranges.
    bucketed = cut_lineage(df.withColumn("_s", sortable).repartitionByRange(
        buckets, *keys, "_s", order_col).withColumn("_b", F.spark_partition_id()))
    totals = bucketed.groupBy(*keys, "_b").agg(F.count("*").alias("_bn"))
    wk = Window.partitionBy(*keys).orderBy("_b") if keys else Window.orderBy("_b")
    offsets = totals.select(*keys, "_b", (F.sum("_bn").over(wk) - F.col("_bn")).alias("_off"))
    wb = Window.partitionBy(*keys, "_b").orderBy("_s", order_col)
    return bucketed.join(F.broadcast(offsets), [*keys, "_b"]).withColumn(
        out, (F.col("_off") + F.row_number().over(wb) - 1).cast("bigint")
    ).drop("_s", "_b", "_off")


def sample_users(users: DataFrame, n: int = 10000, seed: int = 42, key: str = "user_id") -> DataFrame:
    """The ``n`` users with the smallest seeded MD5 keys (all of them if fewer).

    Keys are uniform, so a sketch quantile of the key at about ``n / N`` (with slack) is a
    threshold below which a little more than ``n`` users fall; only those candidates are
    ordered exactly. No step gathers more than about ``n`` keys, whatever ``N`` is. If the
    sketch undershoots, the slack widens and the filter is repeated.
    """
    keyed = users.select(key).distinct().withColumn("sample_key", sample_key(F.col(key), seed)).withColumn(
        "_num", F.conv(F.substring("sample_key", 1, 15), 16, 10).cast("bigint"))
    total = keyed.count()
    if total <= n:
        return keyed.select(key, "sample_key")
    slack = 1.2
    while True:
        p = min(1.0, slack * n / total + 1e-9)
        if p >= 1.0:
            candidates = keyed
        else:
            cut = keyed.agg(F.percentile_approx("_num", p, 100000)).first()[0]
            candidates = keyed.filter(F.col("_num") <= F.lit(cut))
        if p >= 1.0 or candidates.count() >= n:
            break
        slack *= 2
    return candidates.orderBy("sample_key", key).limit(n).select(key, "sample_key")


def bootstrap_draws(spark: SparkSession, users: DataFrame, n: int = 10000, seed: int = 42,
                    key: str = "user_id") -> DataFrame:
    """``n`` draws with replacement: draw i takes user number ``h(i) mod N``.

    Users are numbered 0..N−1 by ascending id (a distributed global rank); ``h(i)`` is the
    first 16 hex digits of ``md5(seed:i)`` as an unsigned integer.
    """
    distinct_users = users.select(key).distinct()
    total = distinct_users.count()
    numbered = global_rank(distinct_users, key, out="_idx")
    draws = spark.range(n).withColumnRenamed("id", "draw").withColumn(
        "_h", F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col("draw").cast("string"))), 1, 16),
                     16, 10).cast("decimal(20,0)"))
    picked = draws.select(
        "draw", F.pmod(F.col("_h"), F.lit(total).cast("decimal(20,0)")).cast("bigint").alias("_idx"))
    return picked.join(numbered, "_idx").select(F.col("draw").cast("bigint"), key)


def stratified_split(labelled: DataFrame, label: str = "label", test: float = 0.2, seed: int = 42,
                     key: str = "user_id") -> DataFrame:
    """Per label, the first ``round(test × size)`` users by sample key go to 'test'."""
    keyed = labelled.withColumn("_k", sample_key(F.col(key), seed))
    ranked = global_rank(keyed, "_k", [label], out="_pos")
    sizes = ranked.groupBy(label).agg(F.count("*").alias("_size"))
    return ranked.join(F.broadcast(sizes), label).select(
        key, F.col(label).alias("label"),
        F.when(F.col("_pos") < F.round(F.col("_size") * test), "test").otherwise("train").alias("split"),
    )


def assign_folds(train: DataFrame, label: str = "label", n_folds: int = 5, seed: int = 42,
                 key: str = "user_id") -> DataFrame:
    """Per label, order users by sample key and give position i fold ``i mod n_folds``."""
    keyed = train.withColumn("_k", sample_key(F.col(key), seed))
    ranked = global_rank(keyed, "_k", [label], out="_pos")
    return ranked.select(key, F.col(label).alias("label"),
                         F.pmod(F.col("_pos"), F.lit(n_folds)).cast("int").alias("fold"))
