"""Sinks: publication of tables as immutable versions with commit markers.

A published table is a folder of versions. A run writes a complete new version folder,
then creates an empty commit marker named after that version; readers take the newest
committed version. A job stopped part way leaves an uncommitted folder that no reader
sees, a rerun commits another complete version, and nothing that exists is ever
overwritten or deleted: publishing only adds files.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

MARKERS = "_committed"


def new_version() -> str:
    """Version names sort in creation order (nanosecond clock, then a random suffix)."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_mart_csv(df: DataFrame, root: str, name: str, version: str | None = None) -> str:
    """Publish a (small) mart as headered CSV, the format dashboards load.

    Same versioned layout as ``publish_table``: a complete new folder, then its commit marker. A
    mart has at most one row per day or cohort, so it goes into one file.
    """
    return publish_table(df.coalesce(1), root, name, version, fmt="csv")


def _hadoop(spark: SparkSession):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jvm, conf


def _commit(spark: SparkSession, folder: str, version: str) -> None:
    """Create the empty commit marker of ``version`` (a new file; never replaces one)."""
    jvm, conf = _hadoop(spark)
    marker = jvm.org.apache.hadoop.fs.Path(f"{folder}/{MARKERS}/{version}")
    fs = marker.getFileSystem(conf)
    fs.create(marker, False).close()


def _latest_commit(spark: SparkSession, folder: str) -> str | None:
    jvm, conf = _hadoop(spark)
    path = jvm.org.apache.hadoop.fs.Path(f"{folder}/{MARKERS}")
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(path)]
    names = [n for n in names if n.startswith("v")]
    return max(names) if names else None


def publish_table(df: DataFrame, root: str, name: str, version: str | None = None,
                  fmt: str = "parquet") -> str:
    """Write ``df`` as a new complete version of table ``name`` under ``root``, then make it current.

    Nothing existing is overwritten or removed. Returns the version folder. Readers use
    ``read_published``.
    """
    version = version or new_version()
    folder = f"{root.rstrip('/')}/{name}"
    path = f"{folder}/{version}"
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer.csv(path, header=True)
    else:
        writer.parquet(path)
    _commit(df.sparkSession, folder, version)
    return path


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """The newest committed version of table ``name``, or None before the first publication."""
    return _latest_commit(spark, f"{root.rstrip('/')}/{name}")


def published_path(spark: SparkSession, root: str, name: str) -> str:
    """Folder of the current version of a published table."""
    version = current_version(spark, root, name)
    if version is None:
        raise FileNotFoundError(f"table {name} has not been published under {root}")
    return f"{root.rstrip('/')}/{name}/{version}"


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the current version of a published table."""
    return spark.read.parquet(published_path(spark, root, name))


def read_mart_csv(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the current version of a mart published as CSV; every column is text."""
    return spark.read.csv(published_path(spark, root, name), header=True)


def name_published(spark: SparkSession, root: str, name: str, database: str) -> None:
    """Make the current version of a published table readable as ``database.name`` in SQL.

    The name is a view over that version's files. Replacing the view swaps the whole table at once;
    queries already running keep the version they started with.
    """
    path = published_path(spark, root, name).replace("`", "``")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT * FROM parquet.`{path}`")
