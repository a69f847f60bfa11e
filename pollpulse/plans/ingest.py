"""Ingestion and cleaning jobs: typed tables with a quarantine, and the marts' cleaned sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollpulse.operators.cleaning import clean_source
from pollpulse.session import default_output_root
from pollpulse.sources import ingest as I
from pollpulse.sources.raw import MART_SOURCES, RAW_TABLES, read_raw
from pollpulse.sources.sinks import publish_table, read_published


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def ingest_raw_dump(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load all eleven tables with declared schemas, parse lists, quarantine bad rows.

    Writes one typed table per source and one ``quarantine`` table, each as a new complete
    version replacing earlier output. Returns rows read, written and quarantined per table.
    """
    root = out_dir or default_output_root(spark, source_dir, "typed")
    quarantine = []
    counts = []
    for t in RAW_TABLES:
        raw = read_raw(spark, source_dir, t)
        flagged = I.flag_rows(raw, t)
        publish_table(I.typed_rows(flagged, t), root, t)
        quarantine.append(I.quarantined_rows(flagged, t))
        counts.append((t, raw))
    publish_table(_union(quarantine), root, "quarantine")
    bad = read_published(spark, root, "quarantine").groupBy("table_name").agg(
        F.count("*").alias("rows_quarantined"))
    read = _union([
        raw.agg(F.count("*").alias("rows_read")).select(F.lit(t).alias("table_name"), "rows_read")
        for t, raw in counts
    ])
    written = _union([
        read_published(spark, root, t).agg(F.count("*").alias("rows_written"))
        .select(F.lit(t).alias("table_name"), "rows_written")
        for t in RAW_TABLES
    ])
    return read.join(written, "table_name").join(bad, "table_name", "left").select(
        "table_name",
        F.col("rows_read").cast("bigint"),
        F.col("rows_written").cast("bigint"),
        F.coalesce(F.col("rows_quarantined"), F.lit(0)).cast("bigint").alias("rows_quarantined"),
    )


def clean_sources(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply each mart source's cleaning recipe and write the nine cleaned tables.

    Returns raw rows in and cleaned rows out per table (attendance counts exploded rows).
    """
    root = out_dir or default_output_root(spark, source_dir, "clean")
    parts = []
    for t in MART_SOURCES:
        raw = read_raw(spark, source_dir, t)
        publish_table(clean_source(raw, t), root, t)
        rows_in = raw.agg(F.count("*").alias("rows_in"))
        rows_out = read_published(spark, root, t).agg(F.count("*").alias("rows_out"))
        parts.append(rows_in.withColumn("_one", F.lit(1)).join(rows_out.withColumn("_one", F.lit(1)), "_one").select(
            F.lit(t).alias("table_name"), F.col("rows_in").cast("bigint"),
            F.col("rows_out").cast("bigint")))
    return _union(parts)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables registered as views under their names).

_INT_RE = r"^\[\s*(?:(?:-?\d+|None)(?:\s*,\s*(?:-?\d+|None))*)?\s*\]$"
_DATE_EL = r"""(?:'\d{4}-\d{2}-\d{2}'|"\d{4}-\d{2}-\d{2}"|None)"""
_DATE_RE = rf"^\[\s*(?:{_DATE_EL}(?:\s*,\s*{_DATE_EL})*)?\s*\]$"


def _elements_sql(col: str) -> str:
    inner = f"regexp_replace(trim({col}), '^\\[|\\]$', '', 'g')"
    return (f"CASE WHEN trim({inner}) = '' THEN []::VARCHAR[] "
            f"ELSE list_transform(string_split({inner}, ','), lambda x: trim(x)) END")


def _valid_int_sql(col: str) -> str:
    els = _elements_sql(col)
    return (f"({col} IS NULL OR (regexp_full_match(trim({col}), '{_INT_RE}') AND "
            f"len(list_filter({els}, lambda x: x <> 'None' AND TRY_CAST(x AS BIGINT) IS NULL)) = 0))")


def _valid_date_sql(col: str) -> str:
    els = _elements_sql(col)
    pattern = _DATE_RE.replace("'", "''")
    return (f"({col} IS NULL OR (regexp_full_match(trim({col}), '{pattern}') AND "
            f"len(list_filter({els}, lambda x: x <> 'None' AND "
            f"TRY_CAST(replace(replace(x, '''', ''), '\"', '') AS DATE) IS NULL)) = 0))")


def _bad_sql(table: str) -> str:
    conds = ["id IS NULL"]
    if table == "accounts_attendance":
        conds.append(f"NOT {_valid_date_sql('attendance_date_list')}")
    elif table == "accounts_user":
        conds += [f"NOT {_valid_int_sql('friend_id_list')}", f"NOT {_valid_int_sql('block_user_id_list')}"]
    elif table == "polls_questionset":
        conds.append(f"NOT {_valid_int_sql('question_piece_id_list')}")
    return " OR ".join(f"({c})" for c in conds)


INGEST_RAW_DUMP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS rows_read, "
    f"count_if(NOT ({_bad_sql(t)}))::BIGINT AS rows_written, "
    f"count_if({_bad_sql(t)})::BIGINT AS rows_quarantined FROM {t}"
    for t in RAW_TABLES
)

CLEAN_SOURCES_SQL = r"""
WITH
att AS (
  SELECT user_id,
         TRY_CAST(trim(replace(replace(e, '''', ''), '"', '')) AS DATE) AS created_at
  FROM (SELECT user_id,
               unnest(string_split(regexp_replace(trim(attendance_date_list), '^\[|\]$', '', 'g'), ',')) AS e
        FROM accounts_attendance)
)
SELECT 'accounts_attendance' AS table_name, (SELECT count(*) FROM accounts_attendance)::BIGINT AS rows_in,
       (SELECT count(*) FROM att WHERE user_id IS NOT NULL AND created_at IS NOT NULL)::BIGINT AS rows_out
UNION ALL SELECT 'accounts_blockrecord', (SELECT count(*) FROM accounts_blockrecord),
       (SELECT count(*) FROM accounts_blockrecord)
UNION ALL SELECT 'accounts_friendrequest', (SELECT count(*) FROM accounts_friendrequest),
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (id) FROM accounts_friendrequest)
        WHERE send_user_id IS NOT NULL AND receive_user_id IS NOT NULL AND status IS NOT NULL
          AND created_at IS NOT NULL AND updated_at IS NOT NULL)
UNION ALL SELECT 'accounts_paymenthistory', (SELECT count(*) FROM accounts_paymenthistory),
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (id) FROM accounts_paymenthistory))
UNION ALL SELECT 'accounts_pointhistory', (SELECT count(*) FROM accounts_pointhistory),
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (id) FROM accounts_pointhistory))
UNION ALL SELECT 'accounts_timelinereport', (SELECT count(*) FROM accounts_timelinereport),
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (id) FROM accounts_timelinereport))
UNION ALL SELECT 'accounts_user', (SELECT count(*) FROM accounts_user),
       (SELECT count(*) FROM accounts_user WHERE gender IS NOT NULL)
UNION ALL SELECT 'accounts_userquestionrecord', (SELECT count(*) FROM accounts_userquestionrecord),
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (id) FROM accounts_userquestionrecord))
UNION ALL SELECT 'polls_questionreport', (SELECT count(*) FROM polls_questionreport),
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (id) FROM polls_questionreport))
"""
