"""Session helpers: building a session, and locating shared folders for state and output."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession


def get_session(app_name: str = "pollpulse", master: str | None = None) -> SparkSession:
    """Return the active session or build one with adaptive execution switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Lineage is cut by ``DataFrame.checkpoint()`` into this folder. When the session has no
    checkpoint folder yet but the configuration names one, it is applied to the context.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, object store)"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def default_output_root(spark: SparkSession, source_dir: str, job: str) -> str:
    """Output folder for a job when the caller gives none.

    It lies under the session's warehouse folder (a shared location on a cluster) and is keyed
    by the input folder and the library version, so runs over different inputs (or by
    versions whose state layout may differ) never share state or tables.
    """
    from pollpulse import __version__

    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    source = source_dir if "://" in source_dir else os.path.abspath(source_dir)
    key = hashlib.sha1(f"{source}|{__version__}".encode()).hexdigest()[:12]
    return f"{warehouse.rstrip('/')}/pollpulse/{key}/{job}"


def cut_lineage(df):
    """Materialise ``df`` into the shared checkpoint folder and return the checkpointed frame.

    Used where a result is reused several times or at the end of an iterative step, so a
    lost executor recomputes from the checkpoint instead of the whole plan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
