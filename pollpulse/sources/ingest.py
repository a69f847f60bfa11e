"""Ingestion of the raw dump: typed tables, list parsing and a quarantine of bad rows.

Every row of every table is checked in one projection: a null ``id`` or a list cell that
does not follow the dump's grammar sends the row to the quarantine with the table name and
the reason; every other row is written with its list columns as typed arrays. Repeated rows
are kept. Rows are never dropped silently: written plus quarantined equals read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollpulse.functions import scalars as S
from pollpulse.sources.raw import LIST_COLUMNS


def flag_rows(df: DataFrame, table: str) -> DataFrame:
    """Add ``_reason``: null for a good row, else why it is quarantined (first failing check)."""
    checks = [(F.col("id").isNull(), "null id")]
    for col, elem in LIST_COLUMNS.get(table, {}).items():
        kind = "date" if elem == "date" else "int"
        checks.append((~S.is_valid_list(col, kind), f"invalid {col}"))
    reason = F.lit(None).cast("string")
    for cond, text in reversed(checks):
        reason = F.when(cond, F.lit(text)).otherwise(reason)
    return df.withColumn("_reason", reason)


def typed_rows(flagged: DataFrame, table: str) -> DataFrame:
    """Good rows with list text replaced by typed arrays."""
    lists = {col: S.parse_list(col, elem) for col, elem in LIST_COLUMNS.get(table, {}).items()}
    return flagged.filter(F.col("_reason").isNull()).drop("_reason").withColumns(lists)


def quarantined_rows(flagged: DataFrame, table: str) -> DataFrame:
    """Bad rows as ``table_name, reason, row`` with the raw row kept as JSON text."""
    cols = [c for c in flagged.columns if c != "_reason"]
    return flagged.filter(F.col("_reason").isNotNull()).select(
        F.lit(table).alias("table_name"),
        F.col("_reason").alias("reason"),
        F.to_json(F.struct(*cols)).alias("row"),
    )
