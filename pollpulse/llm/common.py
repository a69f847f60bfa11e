"""Helpers shared by the corpus operators: Arrow mapping, word numbering, shared storage."""

from __future__ import annotations

import ctypes
import os
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pollpulse.session import checkpoint_dir

#: Words of the corpus statistics: runs of anything but ASCII white space.
WORDS = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One corpus table of a source folder."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a new Parquet table in the shared checkpoint folder and read it back.

    Later steps restart from the table when an executor is lost. Compared with a checkpoint
    the columns stay compressed and later reads fetch only the columns they need.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give back what Arrow and the C library keep for later: Spark uses its Python processes again for other tasks."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries have it
        trim(0)


def map_batches(df: DataFrame, function: Callable[[dict[str, list]], dict[str, Iterable]],
                schema: str, rows: int | None = None) -> DataFrame:
    """Apply ``function`` to the column lists of each Arrow batch; it returns new columns.

    ``rows`` splits batches further, for functions that need much memory per row.
    """
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            step = rows or max(whole.num_rows, 1)
            for at in range(0, whole.num_rows, step):
                batch = whole.slice(at, step)
                made = function(batch.to_pydict())
                yield pa.RecordBatch.from_arrays([pa.array(made[f.name], f.type) for f in target], schema=target)
        release_memory()

    return df.mapInArrow(run, schema)


def parts(texts: list[str | None], size: int = 4_000_000) -> Iterator[slice]:
    """Slices of ``texts`` of about ``size`` characters, or of one longer text."""
    begin, length = 0, 0
    for i, text in enumerate(texts):
        if i > begin and length + len(text or "") > size:
            yield slice(begin, i)
            begin, length = i, 0
        length += len(text or "")
    if texts:
        yield slice(begin, len(texts))


class Numbering(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __missing__(self, key):
        number = self[key] = len(self)
        return number

    def of(self, keys: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, keys), np.int64, len(keys))


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file; the folder defaults to the setting TOKENIZER_DIR.

    It is read once where the job is defined and sent to the tasks, whose machines need no copy.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()
