"""Raw app tables: declared schemas and readers.

The dump is one table per app database table, stored as Parquet (or headered CSV). Columns
named here are cast to their declared types; any other columns pass through unchanged.
List columns stay as text here; ``pollpulse.sources.ingest`` turns them into typed arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared columns of the eleven raw tables, as the app database exports them.
RAW_SCHEMAS: dict[str, str] = {
    "accounts_user": (
        "id bigint, gender string, grade bigint, created_at timestamp_ntz, "
        "friend_id_list string, block_user_id_list string, report_count bigint, "
        "pending_chat bigint, pending_votes bigint, point bigint"
    ),
    "accounts_attendance": "id bigint, user_id bigint, attendance_date_list string",
    "accounts_blockrecord": (
        "id bigint, user_id bigint, block_user_id bigint, reason string, created_at timestamp_ntz"
    ),
    "accounts_friendrequest": (
        "id bigint, send_user_id bigint, receive_user_id bigint, status string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "accounts_paymenthistory": (
        "id bigint, user_id bigint, productId string, phone_type string, created_at timestamp_ntz"
    ),
    "accounts_pointhistory": (
        "id bigint, user_id bigint, delta_point bigint, created_at timestamp_ntz"
    ),
    "accounts_timelinereport": (
        "id bigint, user_id bigint, reported_user_id bigint, reason string, "
        "created_at timestamp_ntz"
    ),
    "accounts_userquestionrecord": (
        "id bigint, user_id bigint, question_id bigint, chosen_user_id bigint, "
        "opened_times bigint, has_read boolean, created_at timestamp_ntz"
    ),
    "polls_questionreport": (
        "id bigint, user_id bigint, question_id bigint, reason string, created_at timestamp_ntz"
    ),
    "polls_questionset": (
        "id bigint, user_id bigint, question_piece_id_list string, status string, "
        "created_at timestamp_ntz"
    ),
    "polls_usercandidate": (
        "id bigint, question_piece_id bigint, user_id bigint, created_at timestamp_ntz"
    ),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# The nine sources that count as user activity for the dashboard marts.
MART_SOURCES = (
    "accounts_attendance",
    "accounts_blockrecord",
    "accounts_friendrequest",
    "accounts_paymenthistory",
    "accounts_pointhistory",
    "accounts_timelinereport",
    "accounts_user",
    "accounts_userquestionrecord",
    "polls_questionreport",
)

# The eight sources of the segmentation log (the marts' nine without question reports).
SEGMENTATION_SOURCES = tuple(t for t in MART_SOURCES if t != "polls_questionreport")

# What the CSV reader puts in place of an empty cell. It must differ from "", which stands for a
# quoted empty cell, and from any text; a NUL character occurs in none.
NULL_CELL = "\u0000"

# List-text columns and the element type each one holds.
LIST_COLUMNS: dict[str, dict[str, str]] = {
    "accounts_attendance": {"attendance_date_list": "date"},
    "accounts_user": {"friend_id_list": "bigint", "block_user_id_list": "bigint"},
    "polls_questionset": {"question_piece_id_list": "bigint"},
}


def declared_schema(table: str) -> StructType:
    return StructType.fromDDL(RAW_SCHEMAS[table])


def table_path(source_dir: str, table: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{table}.{fmt}"


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast declared columns to their declared types, keeping undeclared columns as they are."""
    declared = {f.name: f.dataType for f in declared_schema(table).fields}
    cols = []
    for name in df.columns:
        if name in declared and df.schema[name].dataType != declared[name]:
            cols.append(F.col(name).try_cast(declared[name]).alias(name))
        else:
            cols.append(F.col(name))
    missing = [n for n in declared if n not in df.columns]
    if missing:
        raise ValueError(f"{table}: missing declared columns {missing}")
    return df.select(*cols)


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one raw Parquet table of the dump with its declared column types."""
    return conform(spark.read.parquet(table_path(source_dir, table)), table)


def read_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a headered UTF-8 CSV export of a raw table; quoted cells may hold list text.

    Every cell is read as text and cast to the declared type, so a malformed time or number
    becomes null instead of failing the job. An empty cell is null, a quoted empty one (``""``)
    empty text. Lines end in a line feed; quoted cells may hold line breaks.
    """
    df = spark.read.csv(path, header=True, escape='"', multiLine=True, lineSep="\n",
                        nullValue=NULL_CELL, emptyValue="", inferSchema=False)
    return conform(df, table)
