"""Shared fixtures: a local Spark session and a DuckDB comparison helper.

The folder holding the sf0.001, sf0.01 and sf0.1 table folders comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import inspect
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from pollpulse.sources.raw import RAW_TABLES


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of one scale; 'odd' is the small copy with nulls, repeats and repeated keys."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if not os.path.isdir(path):
        pytest.skip(f"no {scale} tables")
    return path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pollpulse-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("pollpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="pollpulse-out-")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v, places):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return round(v, places) + 0.0
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v))
    if isinstance(v, (bool,)):
        return bool(v)
    try:
        import numpy as np
        if isinstance(v, np.generic):
            return _norm(v.item(), places)
    except ImportError:
        pass
    return v


def rows_of(pdf: pd.DataFrame, places: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, places) for v in r) for r in pdf.astype(object).itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def run_job(job, spark, source_dir: str, out_dir: str):
    """Call a job, giving it the output folder when it takes one."""
    if "out_dir" in inspect.signature(job).parameters:
        return job(spark, source_dir, out_dir)
    return job(spark, source_dir)


def assert_same(spark_df, sql: str, source_dir: str, places: int = 6):
    got = spark_df.toPandas()
    want = duck(source_dir).execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got, places), rows_of(want, places)
    assert len(g) == len(w), (len(g), len(w))
    assert g == w, [(a, b) for a, b in zip(g, w) if a != b][:5]
