"""De-duplication, ordering, and each raw source's cleaning recipe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollpulse.functions import scalars as S


def dedupe(df: DataFrame, ignore: Sequence[str] = ("id",)) -> DataFrame:
    """Drop the surrogate columns, then keep one of rows equal in every other column.

    Nulls compare equal. Spark pre-aggregates duplicates on the map side before the shuffle,
    so even a heavily repeated row costs one row per partition on the wire.
    """
    keep = [c for c in df.columns if c not in set(ignore)]
    return df.select(*keep).dropDuplicates()


def clean_source(df: DataFrame, table: str, dedupe_rows: bool = True) -> DataFrame:
    """The marts' cleaning recipe of one raw source, returning the cleaned rows.

    * accounts_attendance: each list element becomes a row at midnight of its date; ``id``
      dropped; rows with any null dropped (so None elements and empty lists vanish).
    * accounts_blockrecord: unchanged.
    * accounts_friendrequest: ``send_user_id`` becomes ``user_id``; ``id`` dropped; equal rows
      kept once; rows with any null dropped (pending requests vanish).
    * payments, points, timeline reports, votes, question reports: ``id`` dropped, equal rows
      kept once.
    * accounts_user: ``id`` becomes ``user_id``; rows with null gender dropped.

    ``dedupe_rows=False`` skips the de-duplication, for consumers that only count distinct
    users and would get the same answer without it (the null filters always apply).
    """
    if table == "accounts_attendance":
        exploded = df.select(
            "user_id",
            F.explode(S.parse_list("attendance_date_list", "date")).alias("created_at"),
            *[c for c in df.columns if c not in ("id", "user_id", "attendance_date_list")],
        ).withColumn("created_at", F.col("created_at").cast("timestamp_ntz"))
        return exploded.na.drop(how="any")
    if table == "accounts_blockrecord":
        return df
    if table == "accounts_friendrequest":
        renamed = df.withColumnRenamed("send_user_id", "user_id")
        out = dedupe(renamed) if dedupe_rows else renamed.drop("id")
        return out.na.drop(how="any")
    if table == "accounts_user":
        return df.withColumnRenamed("id", "user_id").filter(F.col("gender").isNotNull())
    return dedupe(df) if dedupe_rows else df.drop("id")


def activity_rows(df: DataFrame, table: str, dedupe_rows: bool = True) -> DataFrame:
    """Cleaned ``(user_id, created_at)`` activity rows of one source; null keys dropped."""
    cleaned = clean_source(df, table, dedupe_rows=dedupe_rows)
    return cleaned.select("user_id", "created_at").filter(
        F.col("user_id").isNotNull() & F.col("created_at").isNotNull()
    )


def sort_rows(df: DataFrame, by: Sequence[str], ascending: bool = True) -> DataFrame:
    """Sort on the given columns, nulls last either way."""
    order = [F.col(c).asc_nulls_last() if ascending else F.col(c).desc_nulls_last() for c in by]
    return df.orderBy(*order)


def head_tail(df: DataFrame, order: Sequence[str], n: int = 5, tail: bool = False) -> DataFrame:
    """First (or last) ``n`` rows under a unique order; each partition keeps its own ``n``."""
    cols = [F.col(c).desc_nulls_last() if tail else F.col(c).asc_nulls_last() for c in order]
    return df.orderBy(*cols).limit(n)
